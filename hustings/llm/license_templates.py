"""Default templates for the licence scanner, labelled with SPDX identifiers."""

from pathlib import Path

# Directory and file names of the full licence texts on Debian-based systems.
SYSTEM_TEXTS = "/usr/share/common-licenses"
_TEXT_FILES = {
    "Apache-2.0": "Apache-2.0",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-2.0": "MPL-2.0",
}

# Standard texts and notices of common licences, as published by the licence stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = "is free software: you can redistribute it and/or modify it under the terms of the GNU "
_GNU_PUBLISHER = " as published by the Free Software Foundation"
_GNU_HEADERS = [
    ("only", _GNU_GRANT + "{name} version {version}" + _GNU_PUBLISHER),
    (
        "only",
        _GNU_GRANT + "{name}" + _GNU_PUBLISHER + ", version {version} of the License",
    ),
    (
        "or-later",
        _GNU_GRANT
        + "{name}"
        + _GNU_PUBLISHER
        + ", either version {version} of the License, "
        "or (at your option) any later version",
    ),
]
_GNU_WARRANTY = """.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{name} for more details. You should have received a copy of the GNU {name} along with this program
"""
_GNU_NOTICES = [
    ("only", "Licensed under the GNU {name}, version {version}"),
    ("or-later", "Licensed under the GNU {name}, version {version} or later"),
    (
        "or-later",
        "Licensed under the GNU {name}, version {version} or any later version",
    ),
    *((scope, header + _GNU_WARRANTY) for scope, header in _GNU_HEADERS),
    *_GNU_HEADERS,
]
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (licence ID, text) pairs, where the text is full terms, a header or a short notice."""
    templates = [
        ("MIT", _MIT),
        ("MIT", "Released under the MIT License"),
        ("MIT", "Licensed under the MIT License"),
        ("Apache-2.0", _APACHE),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        ("BSD-2-Clause", _BSD_TWO_CLAUSES + _BSD_DISCLAIMER),
        ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
        ("BSD-2-Clause", _BSD_TWO_CLAUSES),
        ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
        ("ISC", _ISC),
        ("MPL-2.0", _MOZILLA),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain",
        ),
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    for code, (name, version) in _GNU_LICENSES.items():
        for scope, notice in _GNU_NOTICES:
            templates.append(
                (f"{code}-{scope}", notice.format(name=name, version=version))
            )
    for code, name in _CREATIVE_COMMONS_LICENSES.items():
        for version in ("2.0", "3.0", "4.0"):
            templates.append(
                (f"CC-{code}-{version}", f"Licensed under CC {code} {version}")
            )
            templates.append(
                (f"CC-{code}-{version}", f"Creative Commons {name} {version}")
            )
    return templates


def read_license_texts(directory: str = SYSTEM_TEXTS) -> list[tuple[str, str]]:
    """Read full licence texts from a local directory, or return an empty list if it is missing.

    Only files with a known Debian name or an SPDX-style ``IDENTIFIER.txt`` name are read.
    """
    license_files = [
        (file.stem if file.suffix == ".txt" else _TEXT_FILES.get(file.name), file)
        for file in sorted(Path(directory).glob("*"))
    ]
    return [(name, file.read_text("utf-8")) for name, file in license_files if name]
