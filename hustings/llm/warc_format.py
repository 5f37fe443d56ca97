"""Serialize and parse WARC records (ISO 28500) and their Zstandard frames (RFC 8878).

An archive may begin with a skippable frame containing a dictionary, either raw or compressed.
Every other frame contains one record, or is a skippable frame that readers ignore.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Mapping

import zstandard

# The magic numbers of skippable frames, and the one among them that marks a dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("response", "request", "resource", "conversion"), ("warc-target-uri",)
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_FIELD_VALUE_PATTERNS = {
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC_RANGE[0], 0)


class ArchiveError(ValueError):
    """Raised when an archive is malformed or corrupt."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading skippable frame that stores an archive's compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def read_dictionary(archive: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Return an archive's dictionary (empty if absent) and the offset of the remaining frames."""
    if _number(archive[:4]) != _DICTIONARY_FRAME_MAGIC:
        return b"", 0
    end = find_frame_end(archive, 0)
    dictionary = bytes(archive[8:end])
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = decode_frame(dictionary, zstandard.ZstdDecompressor(), max_bytes)
    if not dictionary.startswith(_DICTIONARY_MAGIC):
        raise ArchiveError("the leading frame holds no dictionary")
    return dictionary, end


def is_skippable(frame: memoryview) -> bool:
    """Return whether the frame starts with a skippable-frame magic number."""
    return _number(frame[:4]) in _SKIPPABLE_MAGIC_RANGE


def find_frame_end(archive: memoryview, start: int) -> int:
    """Find the end offset of the frame at ``start`` from its block sizes, without decoding it."""
    header = archive[start : start + _FRAME_HEADER_BYTES]
    if is_skippable(header):
        end = start + 8 + _number(header[4:8])
    elif header[:4] == zstandard.FRAME_HEADER:
        checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        end = start + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = _number(archive[end : end + 3])
            is_last = block_header & 1
            end += 3 + (
                1 if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK else block_header >> 3
            )
        end += checksum_bytes
    else:
        raise ArchiveError("no frame begins here")
    if end > len(archive):
        raise ArchiveError("the frame is cut off")
    return end


def decode_frame(
    frame: bytes | memoryview, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one frame, verifying its checksum and declared size if present."""
    decoded = bytearray()
    for chunk in decoder.read_to_iter(frame):
        decoded += chunk
        if len(decoded) > max_bytes:
            raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return bytes(decoded)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines]).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its fields, keyed by lowercase name, and its block."""
    header, separator, rest = record.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise ArchiveError("the frame holds no WARC header")
    fields = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise ArchiveError(f"the header line {line[:80]!r} is no field")
        name, value = match[1].lower(), match[2].strip(" \t")
        if name in _REQUIRED_FIELDS and name in fields:
            raise ArchiveError(f"the header repeats {name}")
        if name in _FIELD_VALUE_PATTERNS and not _FIELD_VALUE_PATTERNS[name].fullmatch(
            value
        ):
            raise ArchiveError(f"the header has a malformed {name}")
        fields[name] = value
    required = *_REQUIRED_FIELDS, *_REQUIRED_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    )
    if missing := [name for name in required if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"the record does not end after its content-length of {length}"
        )
    block = rest[:length]
    check_digest(fields.get("warc-block-digest"), block, "block")
    return fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body if the block is an HTTP message, otherwise the whole block."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    header_end = _HTTP_HEAD_END.search(block)
    return block[header_end.end() :] if header_end else b""


def compute_labelled_digest(data: bytes) -> str:
    """Return a SHA-1 digest in the ``sha1:<Base32>`` format conventional in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(labelled_digest: str | None) -> tuple[str, bytes] | tuple[None, None]:
    """Parse a hex or Base32 digest into its algorithm and bytes, if the algorithm is supported."""
    label, _, value = (labelled_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise ArchiveError(
            f"the digest {labelled_digest[:80]!r} is malformed"
        ) from error


def check_digest(labelled_digest: str | None, data: bytes, description: str) -> None:
    """Raise if ``data`` does not match the digest; missing or unsupported digests are skipped."""
    algorithm, expected = parse_digest(labelled_digest)
    if algorithm and hashlib.new(algorithm, data).digest() != expected:
        raise ArchiveError(f"the {description} does not match its digest")


def _number(data: memoryview) -> int:
    return int.from_bytes(data, "little")
