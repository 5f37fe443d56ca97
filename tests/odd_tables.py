"""Generate small, low-cardinality input tables with many nulls, ties, duplicates and hot keys.

All names, posts and intentionally malformed documents are synthetic test data.
"""

import json
import random
from collections.abc import Mapping
from datetime import date, timedelta
from pathlib import Path

from hustings.sources.tables import SCHEMAS
from tests.support import parse_utc, write_table

MP = "Member_of_UK_Parliament"

_SUBTYPES = [MP] * 6 + [
    MP.lower(),
    f"{MP}  ",
    f" {MP}",
    f"{MP},Peer",
    "Trade Body",
    "",
    None,
]
_FIRST_NAMES = ["Ann", "ann ", "Bo", "Zoë", "Mary Ann", " ", None]
_LAST_NAMES = ["Lee", "LEE", "Ng", "Ox", None]
_POSTCODES = [
    *[
        "AB1 2CD",
        "ab12cd",
        "\tAB1  2CD\xa0\r\n",
        "EF3 4GH",
        "ef34gh",
        "JK5 6LM",
        "NP7 8QR",
    ],
    *[
        "AB1 2CX",
        "AB12C",
        "AB1 2CDE",
        "BA1 2CD",
        "AB1\t2CD",
        "ÜF3 4GH",
        "ST9 0UV",
        "ZZ9 9ZZ",
    ],
    *["SW1A 0AA", "sw19 1aa", " SW1A 0AA", "", "  ", "x", None],
]
_HANDLES = ["ann", "Ann", " a nn ", "@ann", "bo", "BO", "cy", "@Di", "ed\t", "flo"]
_HANDLES += ["@", " ", "", None]
_AUTHORS = ["ann"] * 4 + ["ANN", "bo", "Bo", "cy", "di", "ed", "gus", ""]
_NUMBERS = ["n/a", "3.5", "-4", "", "  ", None, "7.", "1" * 19, "9" * 18, "\t5", "٣"]
_DAYS = [date(2020, 6, 1), date(2021, 1, 1), date(2021, 9, 27), date(2022, 3, 15)]
_DAYS += [
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2024, 2, 1),
    date(2025, 1, 1),
    None,
]
_JOB_DATES = [f"{day}T00:00:00" for day in _DAYS if day] + [
    "2022-02-30",
    "2021-1-1",
    "",
    None,
]
_JOB_NAMES = [
    "Roads Committee",
    "Roads Sub-committee",
    "Member of the Panel",
    "Éire",
    "",
    None,
]
_TIMES = [
    "2021-09-26 23:59:59.999999",
    "2021-09-27",
    "2022-03-15 03:00",
    "2022-03-15 21:00",
]
_TIMES += ["2022-12-31 23:59:59", "2023-01-01", "2023-10-31 23:30", "2023-11-01"]
_WORDS = [
    *[
        "electric car",
        "Electric Vehicles",
        "electric vehicle's",
        "EV CHARGING!",
        "range anxiety",
    ],
    *[
        "electric cargo",
        "dev charging",
        "charge  point",
        "éelectric car",
        "_electric car",
    ],
    *["grid lock"] * 4,
    *["van", "vans", "van's", "van’s", "bus", "buss", "busss", "s"],
    *["it's", "the", "42", "٣٤", "4x4"],
    *[
        "&amp;",
        "&amp;amp;",
        "&",
        '"',
        "\\",
        ",",
        "\n",
        "\r\n",
        "\r",
        "🚗",
        "ロヴタ",
        "ŵ",
        "Жук",
    ],
    *["@bo", "@ANN", "@cy,", "x@gus", "@@di", "https://t.co/x1"],
]
_REPORT_LINES = [
    "Filesystem Size Used Avail Use% Mounted on",
    "df: /mnt/share: no answer from the server",
    "sharefs - - - - /mnt/share",
    "/dev/sdc 1G 1G 0 1000% /wide",
    "/dev/sdd 1G 1G 0 50%",
    "",
]
_BROKEN_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"value":null}',
    '{"value":7}',
    "<html>",
]
_BROKEN_BODIES += [
    '{"value":{"id":1}',
    '{"value":{"id":1}} x',
    '{"value":[]}{"value":[]}',
]


def make_profile_page(href: str) -> str:
    """Return an HTML profile page whose social link is ``href``."""
    links = "".join(f'\n<a href="{link}">Link</a>' for link in ("/a", "/b", "/c", href))
    return f'<html><body><div class="col-sm-12 text-center mt-0">{links}\n</div></body></html>'


def write(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate random rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _RowGenerator(random.Random):
    def contact(self) -> int:
        return 1 if self.random() < 0.3 else self.randint(1, 45)

    def time(self):
        return parse_utc(self.choice(_TIMES))

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def contacts(self):
        random_rows = [
            (
                contact_id,
                self.choice(["Individual", "Organization", "", None]),
                self.choice(_SUBTYPES),
                self.choice([f"Contact {contact_id}", None]),
                self.choice(_FIRST_NAMES),
                self.choice(_LAST_NAMES),
                self.choice([9, 9, 9, 3, None]),
                self.choice([0] * 7 + [1, 2]),
            )
            for contact_id in [*range(2, 41), 700, 800]
        ]
        return [(1, "Individual", MP, "Ann Lee", "Ann", "Lee", 9, 0), *random_rows]

    def addresses(self):
        contact_ids = [self.choice([self.contact()] * 9 + [None]) for _ in range(150)]
        return [
            (n, contact_id, self.choice(_POSTCODES), self.time())
            for n, contact_id in enumerate(contact_ids)
        ]

    def links(self):
        def make_link(index):
            link_type = self.choice([16, 16, 16, 5])
            target_id = (
                self.choice([700, 700, 800, 900, 950])
                if link_type == 16
                else self.contact()
            )
            date_range = self.choice(_DAYS), self.choice([*_DAYS, None, None, None])
            is_active = self.choice([1, 1, 0, 0, 0, 2, None])
            note = self.choice(
                [None, "", " padded ", 'say "no",\nthen \\', "geprüft ✓"]
            )
            other_fields = 1, None, self.choice([None, 2**40])
            return (
                3 * index + 2**33,
                self.contact(),
                target_id,
                link_type,
                *date_range,
                is_active,
                note,
                *other_fields,
            )

        return [make_link(index) for index in range(220)]

    def area_codes(self):
        return [
            (700, "A"),
            (700, "A"),
            (800, "B"),
            (900, "B"),
            (910, "C"),
            (920, None),
            (930, "Z"),
        ]

    def postcode_directory(self):
        return [
            *[("AB1 2CD", "A"), ("ab12cd", "A"), ("AB1 2CE", "A"), ("EF3 4GH", "B")],
            *[("JK5 6LM", "C"), ("NP7 8QR", "A"), ("NP7 8QR", "C"), ("SW1A 0AA", "C")],
            *[("ST9 0UV", "a"), ("ST9 0UV", None), (None, "A"), (" ", "C")],
        ]

    def social_handles(self):
        notes = [None, "", "two\nlines"]
        rows = [
            (self.contact(), self.choice(_HANDLES), self.choice(notes))
            for _ in range(45)
        ]
        return self.with_repeats(rows)

    def tag_definitions(self):
        assigned_tags = [
            (1, "Donor", None),
            (2, "Donor", ""),
            (3, 'A, "b"', "c\nd"),
            (4, "Old", "x"),
        ]
        return [*assigned_tags, (9, "", "")]

    def tag_assignments(self):
        return [(self.randint(1, 5), self.contact()) for _ in range(90)]

    def roster(self):
        def make_member_number():
            template = self.choice(["{}", "{}", "{}.00", " {} ", "00{}"])
            return self.choice([template.format(self.randint(1, 16))] * 30 + _NUMBERS)

        statuses = ["Active"] * 6 + ["ACTIVE ", " Active", "Former", None]
        return [
            (row_id, self.contact(), make_member_number(), self.choice(statuses))
            for row_id in range(70)
        ]

    def responses(self):
        def make_response(response_id):
            endpoint = self.choice(["member", "contact", "biography", "profile"])
            if endpoint == "profile":
                key = f"{self.choice(_FIRST_NAMES)}-{self.choice(_LAST_NAMES)}"
                base_url = self.choice(
                    ["https://twitter.example/"] * 4 + ["http://twitter.example/"]
                )
                body = make_profile_page(
                    base_url + self.choice(["ann", "bo", "hal?a=1&amp;b=2", "ivy/"])
                )
            else:
                key = self.choice(["1"] * 4 + ["01", "x", *map(str, range(2, 20))])
                value = getattr(self, f"{endpoint}_document")(key)
                body = json.dumps(
                    {"links": [], "value": value}, indent=self.choice([None, 1])
                )
            body = self.choice(_BROKEN_BODIES) if self.random() < 0.15 else body
            status = self.choice([200] * 9 + [404, 503, None])
            return response_id, endpoint, key, self.time(), status, body

        return [
            make_response(response_id) for response_id in self.sample(range(5000), 260)
        ]

    def sparse(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.93}

    def member_document(self, key):
        party = self.sparse(
            id=self.choice([1, 1, 2, 2, 3, "2", None]),
            name=self.choice(["Red", "red", "Émeraude", None]),
            abbreviation=self.choice(["R", "", None]),
        )
        membership = self.sparse(
            membershipFrom='North,\n"Vale"',
            house=self.choice([1, 1, 2, None]),
            membershipStartDate=self.choice(_JOB_DATES),
            membershipEndDate=self.choice(
                [None, None, None, "", "2020-01-01T00:00:00"]
            ),
        )
        return self.sparse(
            id=self.choice(
                [int(key) if key.isdigit() else 2] * 8 + [2, "3", 4.5, None]
            ),
            nameDisplayAs=self.choice(["Zoë 🚗", "", None]),
            latestParty=self.choice([party] * 7 + [None, "none", ""]),
            latestHouseMembership=self.choice([membership] * 8 + [None, []]),
            unlisted={"id": 99},
        )

    def contact_document(self, key):
        emails = ["a@mail.example", "B@mail.example", "", None]
        entries = [
            self.sparse(
                type="Office",
                line1=" 1 Way\r\n",
                postcode="",
                email=self.choice(emails),
            )
            for _ in range(2)
        ]
        return self.choices([*entries, *entries, None, "x"], k=self.randint(0, 4))

    def biography_document(self, key):
        def make_jobs():
            entries = [
                self.sparse(
                    id=self.choice([1, 1, 2, None]),
                    name=self.choice(_JOB_NAMES),
                    startDate=self.choice(_JOB_DATES[:4] + _JOB_DATES),
                    endDate=self.choice(_JOB_DATES),
                    additionalInfo=self.choice(["Chaired", "chaired", "", None]),
                )
                for _ in range(4)
            ]
            sampled_entries = self.choices(
                [*entries * 3, None, None, 7, []], k=self.randint(0, 6)
            )
            return self.choice([sampled_entries] * 6 + [None])

        return self.sparse(
            governmentPosts=make_jobs(),
            oppositionPosts=make_jobs(),
            committeeMemberships=make_jobs(),
        )

    def posts(self):
        def make_post(index):
            text = " ".join(self.choices(_WORDS, k=self.randint(0, 12)))
            tweet_id = 2**60 + (index if self.random() < 0.7 else self.randint(0, 5))
            return (
                tweet_id,
                self.time(),
                self.choice([text] * 19 + [None]),
                self.choice(_AUTHORS),
            )

        return self.with_repeats([make_post(index) for index in range(250)])

    def disk_reports(self):
        def make_line():
            used_pct = self.choice([0, 5, 59, 60, 79, 80, 100])
            mount = self.choice(["/", "/", "/old  backups ", "/data"])
            return self.choice(
                [f" /dev/sda  50G 3 9G  {used_pct}% {mount}"] * 12 + _REPORT_LINES
            )

        def make_report():
            text = self.choice(["\n", "\r\n"]).join(
                make_line() for _ in range(self.randint(0, 5))
            )
            timestamp = parse_utc("2024-01-01") + timedelta(
                days=self.choice([0, 1, 2, 3, 6, 7])
            )
            timestamp += timedelta(hours=self.choice([0, 12, 23]))
            return (
                self.choice(["a", "a", "A", "b"]),
                timestamp,
                self.choice([text] * 9 + [None]),
            )

        return self.with_repeats(
            [make_report() for _ in range(70)]
            + [("mute", parse_utc("2024-01-03"), None)]
        )
