"""WARC read/write round-trip tests. All pages and corrupt archives are synthetic."""

import hashlib
import struct
from pathlib import Path
from random import Random

import pytest
import zstandard

from hustings.llm.warc import WarcWriteOptions, read_warc, resolve_revisits, write_warc
from tests.llm.corpora import generate_words, text_of
from tests.support import assert_rows, parse_utc, failing, make_df, collect_tuples

CAPTURED_AT = parse_utc("2024-02-01 09:30")
LONG_HTML = "<p>" + "é" * 498 + "!"
HEADER = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-02-01T09:30:00Z",
    "WARC-Target-URI": "https://site.example/",
    "Content-Length": "5",
}


def make_pages_df(spark, rows: list[tuple], num_partitions: int = 3):
    pages_df = make_df(
        spark, "page_id long, url string, html string", rows
    ).repartition(num_partitions)
    conflicting_columns = "content file n original page payload place".split()
    return pages_df.selectExpr(
        "*", *[f"'own' AS {name}" for name in conflicting_columns]
    )


def make_page_rows(count: int) -> list[tuple]:
    template = "<html><head><title>A site</title></head><body><nav>Home, news</nav>{}</body></html>"
    htmls = [template.format(text_of(generate_words(n, 20))) for n in range(count)]
    return [(n, f"https://site.example/{n}", html) for n, html in enumerate(htmls)]


def make_warc_record(
    block: bytes = b"hello", version: str = "WARC/1.1", **overrides: str | None
) -> bytes:
    fields = HEADER | {
        name.replace("_", "-"): value for name, value in overrides.items()
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{version}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def compress_zstd_frames(*records: bytes, **options) -> bytes:
    return b"".join(
        map(zstandard.ZstdCompressor(write_checksum=True, **options).compress, records)
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, configure, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0 😀"
    huge_html = text_of(generate_words(0, 900_000))
    htmls = [
        None,
        "",
        LONG_HTML,
        LONG_HTML,
        LONG_HTML,
        LONG_HTML[:-1],
        LONG_HTML[:-1],
        warc_like_html,
        huge_html,
    ]
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[2],
        rows[4],
        (None, None, LONG_HTML),
        (-(2**63), "", "x"),
        *make_page_rows(40)[20:],
    ]
    write_warc(make_pages_df(spark, rows), f"{tmp_path}/crawl", CAPTURED_AT)

    def make_expected_row(page_id, _, html) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == LONG_HTML and page_id != 4
        type_and_ref = ("revisit", 4) if is_revisit else ("response", None)
        return (
            page_id,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            None,
        )

    records_df = read_warc(spark, f"{tmp_path}/crawl")
    assert records_df.where("payload_bytes = 1000").count() == 2
    columns = "page_id payload payload_bytes payload_digest record_type refers_to fault".split()
    assert_rows(
        resolve_revisits(records_df).select(*columns),
        [make_expected_row(*row) for row in rows],
    )


def test_urls_are_escaped_to_prevent_header_injection(spark, tmp_path):
    expected_urls = {
        None: "about:blank",
        "https://é.example/a%20b": "https://é.example/a%20b",
        "x\r\nWARC-Type: revisit": "x%0D%0AWARC-Type:%20revisit",
    }
    write_warc(
        make_pages_df(spark, [(1, url, "") for url in expected_urls]),
        f"{tmp_path}/crawl",
        CAPTURED_AT,
    )
    actual_df = read_warc(spark, f"{tmp_path}/crawl").select(
        "url", "record_type", "date"
    )
    assert_rows(
        actual_df,
        [(url, "response", "2024-02-01T09:30:00Z") for url in expected_urls.values()],
    )


def test_failed_write_preserves_output_and_empty_write_clears_it(spark, tmp_path):
    path = f"{tmp_path}/crawl"
    write_warc(make_pages_df(spark, make_page_rows(2)), path, CAPTURED_AT)
    with pytest.raises(Exception, match="planned failure"):
        write_warc(failing(make_pages_df(spark, make_page_rows(3))), path, CAPTURED_AT)
    assert read_warc(spark, path).count() == 2
    write_warc(make_pages_df(spark, []), path, CAPTURED_AT)
    assert_rows(resolve_revisits(read_warc(spark, path)), [])


def test_archive_size_is_bounded_and_records_decompress_independently_with_dictionary(
    spark, tmp_path
):
    rows = make_page_rows(600)
    path = f"{tmp_path}/crawl"
    write_warc(
        make_pages_df(spark, rows, 1),
        path,
        CAPTURED_AT,
        WarcWriteOptions(archive_bytes=50_000),
    )
    archives = {file.name: file.read_bytes() for file in Path(path).glob("*.warc.zst")}
    assert len(archives) > 2 and max(map(len, archives.values())) < 51_000
    locations = collect_tuples(
        read_warc(spark, path).select("page_id", "archive", "offset", "frame_bytes")
    )
    assert sorted(page_id for page_id, *_ in locations) == list(range(600))
    for page_id, archive_path, offset, size in locations[::25]:
        archive = archives[Path(archive_path).name]
        magic, length = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + length])
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[offset:][:size]
        )
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(f"\r\n\r\n{rows[page_id][2]}\r\n\r\n".encode())
        with pytest.raises(zstandard.ZstdError):
            zstandard.decompress(archive[offset:][:size])
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    assert reader.read().count(b"WARC/1.1\r\n") == sum(
        row[1] == archive_path for row in locations
    )


def test_reads_third_party_archives(spark, tmp_path):
    binary_payload = (
        Random(0).randbytes(300_000) + zstandard.FRAME_HEADER + bytes(300_000)
    )
    samples = [
        make_warc_record(WARC_Record_ID=f"<urn:example:{n}>") for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(1_000, samples)
    records = [
        make_warc_record(
            version="WARC/1.0",
            WARC_Type="warcinfo",
            WARC_Target_URI=None,
            Note="a\r\n\tb",
        ),
        make_warc_record(
            binary_payload, Content_Length=None, content_length=str(len(binary_payload))
        ),
        make_warc_record(
            WARC_Block_Digest="SHA-256:" + hashlib.sha256(b"hello").hexdigest()
        ),
    ]
    (tmp_path / "plain.warc.zst").write_bytes(
        compress_zstd_frames(*records, write_content_size=False)
    )
    (tmp_path / "trained.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + make_skippable_frame(0x184D2A51, compress_zstd_frames(make_warc_record()))
        + compress_zstd_frames(*records, dict_data=dictionary)
    )
    (tmp_path / "notes.txt").write_text("no archive")
    actual_df = read_warc(spark, str(tmp_path)).select("record_type", "payload")
    assert_rows(
        actual_df,
        [("warcinfo", b"hello"), ("resource", binary_payload), ("resource", b"hello")]
        * 2,
    )


def test_corrupt_records_are_reported_without_affecting_adjacent_records(
    spark, tmp_path
):
    valid_frame = compress_zstd_frames(make_warc_record())
    corrupt_frames = {
        "content-length of 4": compress_zstd_frames(
            make_warc_record(Content_Length="4")
        ),
        "content-length of 6": compress_zstd_frames(
            make_warc_record(Content_Length="6")
        ),
        "content-length of 5": compress_zstd_frames(
            make_warc_record() + make_warc_record()
        ),
        "malformed content-length": compress_zstd_frames(
            make_warc_record(Content_Length="-5")
        ),
        "malformed warc-date": compress_zstd_frames(
            make_warc_record(WARC_Date="today")
        ),
        "repeats content-length": compress_zstd_frames(
            make_warc_record(content_length="5")
        ),
        "lacks warc-record-id": compress_zstd_frames(
            make_warc_record(WARC_Record_ID=None)
        ),
        "lacks warc-profile": compress_zstd_frames(
            make_warc_record(WARC_Type="revisit")
        ),
        "is no field": compress_zstd_frames(make_warc_record(Note="a\r\nstray words")),
        "no WARC header": compress_zstd_frames(make_warc_record(version="HTTP/1.1")),
        "block does not match": compress_zstd_frames(
            make_warc_record(WARC_Block_Digest="sha1:" + "A" * 32)
        ),
        "payload does not match": compress_zstd_frames(
            make_warc_record(WARC_Payload_Digest="md5:" + "0" * 32)
        ),
        "is malformed": compress_zstd_frames(
            make_warc_record(WARC_Block_Digest="sha1:?")
        ),
        "more than 9000 bytes": compress_zstd_frames(
            make_warc_record(bytes(10**6), Content_Length=str(10**6))
        ),
        "checksum": flip_bit(valid_frame, len(valid_frame) - 1),
        "no frame begins": b"stray bytes",
    }
    for i, corrupt_frame in enumerate(corrupt_frames.values()):
        (tmp_path / f"{i:02}.warc.zst").write_bytes(
            valid_frame + corrupt_frame + valid_frame
        )
    records_df = read_warc(spark, str(tmp_path), strict=False, max_record_bytes=9_000)
    errors = [
        error
        for *_, error in sorted(
            collect_tuples(records_df.select("archive", "offset", "fault"))
        )
    ]
    assert errors[0::3] == errors[2::3] == [None] * len(corrupt_frames)
    for expected_message, error in zip(corrupt_frames, errors[1::3], strict=True):
        assert expected_message in error


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            compress_zstd_frames(make_warc_record(), make_warc_record())[:-9],
            r"byte \d+: the frame is cut off",
        ),
        (
            compress_zstd_frames(make_warc_record()) + zstandard.FRAME_HEADER,
            r"byte \d+: ",
        ),
        (
            make_skippable_frame(0x184D2A5D, b"no dictionary")
            + compress_zstd_frames(make_warc_record()),
            "byte 0: unusable dictionary",
        ),
    ],
    ids=["cut in a block", "cut in a header", "dictionary"],
)
def test_corrupt_archive_raises_with_file_name_and_offset(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.warc.zst").write_bytes(content)
    with pytest.raises(Exception, match=f"bad.warc.zst, {complaint}"):
        read_warc(spark, str(tmp_path), payloads=False).count()


def test_revisit_requires_original_with_matching_id_and_digest(spark, tmp_path):
    def make_revisit(page_id: int, refers_to: str, payload: bytes) -> bytes:
        digest = "sha1:" + hashlib.sha1(payload).hexdigest()
        headers = {
            "WARC_Profile": "any",
            "WARC_Refers_To": refers_to,
            "WARC_Payload_Digest": digest,
        }
        return make_warc_record(
            WARC_Type="revisit", WARC_Record_ID="<urn:x:y>", Page_ID=page_id, **headers
        )

    known_id = HEADER["WARC-Record-ID"]
    missing_id = "<urn:example:2>"
    revisits = (
        make_revisit(2, known_id, b"hello"),
        make_revisit(3, known_id, b"bye"),
        make_revisit(4, missing_id, b"hello"),
    )
    (tmp_path / "a.warc.zst").write_bytes(
        compress_zstd_frames(make_warc_record(Page_ID="1"), *revisits)
    )
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    actual_df = resolved_df.selectExpr("page_id", "refers_to", "fault IS NULL")
    assert_rows(
        actual_df, [(1, None, True), (2, 1, True), (3, None, False), (4, None, False)]
    )
