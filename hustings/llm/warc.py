"""Read and write web pages as Zstandard-compressed WARC archives.

Each record is a separate frame, so it can be fetched by offset, and a dictionary at the start of
the archive compensates for the limited context of small frames. I/O goes through Spark's built-in
file sink and source, so archives can be on any file system and task retries leave no duplicates.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hustings.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from hustings.llm.warc_format import (
    EMPTY_FRAME,
    ArchiveError,
    check_digest,
    decode_frame,
    build_dictionary_frame,
    format_record,
    find_frame_end,
    is_skippable,
    compute_labelled_digest,
    read_dictionary,
    parse_record,
    extract_payload,
    parse_digest,
)
from hustings.operators.joins import skew_join
from hustings.operators.rows import union_all
from hustings.sources.files import write_binary_files
from hustings.sources.scratch import materialize, scratch_scope

SUFFIX = ".warc.zst"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_FRAME_MAGIC_PATTERN = re.compile(re.escape(zstandard.FRAME_HEADER))
_ROW_OVERHEAD_BYTES = 512
_FRAME_SCHEMA = pa.schema(
    {"file": pa.int64(), "place": pa.int64(), "content": pa.binary()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "revisited_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcWriteOptions:
    """Options for writing WARC archives.

    Only payloads of at least ``min_revisit_bytes`` are deduplicated. An archive rolls over when it
    reaches ``archive_bytes``. The dictionary is trained on the first ``sample_chars`` characters
    of ``sample_pages`` pages, which affects the archive size but not the records.
    """

    min_revisit_bytes: int = 1_000
    archive_bytes: int = 32 << 20
    level: int = 3
    dictionary_bytes: int = 112 << 10
    sample_pages: int = 2_000
    sample_chars: int = 8_192


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    archiving: WarcWriteOptions = WarcWriteOptions(),
) -> None:
    """Overwrite ``path`` with archives of one record per (``page_id``, ``url``, ``html``) row.

    The payload is the full HTML in UTF-8, with null treated as empty. Among pages with identical,
    sufficiently large payloads, the one with the largest id (then URL) is written as a response
    and the others as revisits. A null id ranks last and is omitted from the header, and duplicate
    rows produce identical records. A null or empty URL becomes ``about:blank``, and characters
    that are unsafe in a header are percent-encoded. Other columns are ignored, and empty input
    produces a directory with no archives.
    """
    limit_arrow_batch_size(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= archiving.min_revisit_bytes, F.sha2(payload, 256)
    )
    page = F.struct(F.col("page_id").cast("long").alias("id"), "url").alias("page")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    sample = pages.withColumn("html", F.left("html", F.lit(archiving.sample_chars)))
    sample = sample.select(page, payload).take(archiving.sample_pages)
    dictionary = _train_dictionary(
        [_record(date, metadata, bytes(html)) for metadata, html in sample], archiving
    )

    hashed_pages = pages.select(
        page, payload.alias("payload"), F.unhex(content_hash).alias("content")
    )
    with scratch_scope(pages.sparkSession):
        groups = hashed_pages.groupBy("content").agg(
            F.max("page").alias("original"), F.count("*").alias("n")
        )
        duplicate_groups = materialize(groups.where("n > 1").drop("n"))
        records = skew_join(hashed_pages, duplicate_groups, "content", "left").drop(
            "content"
        )
        compress = partial(
            _compress_pages, date=date, dictionary=dictionary, archiving=archiving
        )
        frames = records.mapInArrow(compress, from_arrow_schema(_FRAME_SCHEMA))
        archive_id = F.shiftleft(F.spark_partition_id().cast("long"), 20) + F.col(
            "file"
        )
        write_binary_files(
            frames.withColumn("file", archive_id), path, SUFFIX, EMPTY_FRAME
        )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Return one row per record of the ``.warc.zst`` files in ``path``, if there are any.

    Each row has the ``archive``, the ``offset`` and ``frame_bytes`` of its frame, ``record_id``,
    ``record_type``, ``page_id``, ``url``, ``date``, ``payload``, ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1). A revisit has no payload, only its declared digest and the id
    of the ``revisited_record``. If ``payloads`` is false, payloads are validated but not returned.

    Checksums, headers, lengths and digests are all validated, and a failure raises an error with
    the archive and offset. If ``strict`` is false, it instead produces a row with a ``fault``, and
    reading resumes at the next frame. A task holds one compressed archive in memory at a time,
    which Spark limits to 2 GB.
    """
    limit_arrow_batch_size(spark)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                archive = memoryview(content.as_buffer()).cast("B")
                for row in _read_archive(archive, max_record_bytes):
                    if strict and "fault" in row:
                        raise ArchiveError(
                            f"{name}, byte {row['offset']}: {row['fault']}"
                        )
                    yield row | {"archive": name}

    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    rows = files.select("path", "content").mapInArrow(
        lambda batches: _to_record_batches(read_records(batches), schema, "payload"),
        from_arrow_schema(schema),
    )
    return rows.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit from ``read_warc`` with the payload of its original record.

    ``refers_to`` is set to the original's page id. A revisit whose original is missing or has a
    different digest gets a ``fault`` instead. Other records are unchanged, and an original that
    was archived twice is matched only once.
    """
    records = materialize(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("revisited_record"),
        F.struct("page_id", *payload_columns).alias("original"),
    )
    referenced_ids = materialize(revisits.select("revisited_record").distinct())
    originals = skew_join(originals, referenced_ids, "revisited_record", "left_semi")
    resolved = skew_join(
        revisits,
        originals.dropDuplicates(["revisited_record"]),
        "revisited_record",
        "left",
        where=F.expr("(payload_digest = original.payload_digest) IS NOT FALSE"),
    ).withColumns(
        {
            **{name: F.coalesce(f"original.{name}", name) for name in payload_columns},
            "fault": F.when(
                F.isnull("original"), "no such original is in the archives"
            ),
            "refers_to": F.col("original.page_id"),
        }
    )
    return union_all(records.where(~is_revisit), resolved.drop("original"))


def _train_dictionary(samples: list[bytes], archiving: WarcWriteOptions) -> bytes:
    """Train a Zstandard dictionary, or return empty bytes if there are too few samples."""
    size = min(archiving.dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(
            size, samples, k=256, d=8, level=archiving.level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _record(
    date: str, page: dict, payload: bytes, original: dict | None = None
) -> bytes:
    digest = compute_labelled_digest(payload)
    http_headers = _HTTP_HEAD % len(payload)

    def build_target_uri(metadata: dict) -> str:
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), metadata["url"] or "about:blank"
        )

    def build_record_id(metadata: dict) -> str:
        name = f"{build_target_uri(metadata)} {metadata['id']} {date} {digest}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return format_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_headers)


def _compress_pages(
    batches: Iterable[pa.RecordBatch],
    date: str,
    dictionary: bytes,
    archiving: WarcWriteOptions,
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's pages into frames, numbering its archives from 0."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    encoder = zstandard.ZstdCompressor(archiving.level, zstd_dict, write_checksum=True)
    dictionary_frame = build_dictionary_frame(dictionary) if dictionary else b""

    def generate_frames() -> Iterator[dict]:
        archive_index = offset = 0
        for batch in batches:
            for row in batch.to_pylist():
                frame = (b"" if offset else dictionary_frame) + encoder.compress(
                    _record(date, **row)
                )
                yield {"file": archive_index, "place": offset, "content": frame}
                offset += len(frame) + len(EMPTY_FRAME)
                if offset >= archiving.archive_bytes:
                    archive_index, offset = archive_index + 1, 0

    return _to_record_batches(generate_frames(), _FRAME_SCHEMA, "content")


def _read_archive(archive: memoryview, max_bytes: int) -> Iterator[dict]:
    try:
        dictionary, start = read_dictionary(archive, max_bytes)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decoder = zstandard.ZstdDecompressor(zstd_dict)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {
            "offset": 0,
            "frame_bytes": len(archive),
            "fault": f"unusable dictionary: {error}",
        }
        return
    while start < len(archive):
        try:
            end, row = find_frame_end(archive, start), None
            if not is_skippable(frame := archive[start:end]):
                row = _record_to_row(decode_frame(frame, decoder, max_bytes))
        except (ArchiveError, zstandard.ZstdError) as error:
            next_frame = _FRAME_MAGIC_PATTERN.search(archive, start + 1)
            end, row = next_frame.start() if next_frame else len(archive), {
                "fault": str(error)
            }
        if row:
            yield row | {"offset": start, "frame_bytes": end - start}
        start = end


def _record_to_row(record: bytes) -> dict:
    fields, block = parse_record(record)
    declared_digest = fields.get("warc-payload-digest")
    row = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields["warc-date"],
    }
    if row["record_type"] == "revisit":
        algorithm, digest = parse_digest(declared_digest)
        digest = digest.hex() if algorithm == "sha1" else None
        return row | {
            "revisited_record": fields.get("warc-refers-to"),
            "payload_digest": digest,
        }
    payload = extract_payload(fields, block)
    # Truncated or segmented records declare the digest of the full payload, so skip the check.
    if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        check_digest(declared_digest, payload, "payload")
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, data_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about ``BATCH_BYTES``, estimating size from ``data_field``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(data_field, b"")) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
