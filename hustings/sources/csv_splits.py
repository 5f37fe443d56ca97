"""Parallel record parsing for large multiline CSV files, using multiple tasks per file.

A newline terminates a record if an even number of quotes precede it in the file. The first pass
counts the quotes in each split to determine which splits start inside a quoted value, and saves
the lines at the split boundaries. The second pass assembles lines into records within each split,
so only records that span a split boundary are shuffled.
"""

import csv
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.fetching import file_id
from hustings.session import temporary_settings
from hustings.sources.scratch import materialize

_MAX_EDGE_BYTES = 1 << 20
_QUOTE, _COMMA, _RETURN, _FEED = b'",\r\n'
# Spark's single-record CSV parser treats this character as a line separator.
_SENTINEL_LINE_SEP = chr(0xFFFF).encode()
_SPLIT_PROFILE_TYPE = pa.struct(
    {
        "quotes": pa.int64(),
        "toggles": pa.bool_(),
        "regular": pa.list_(pa.bool_()),
        "crlf": pa.bool_(),
        "head": pa.binary(),
        "tail": pa.binary(),
    }
)
_SPLIT_PROFILE_DDL = """_survey struct<
    quotes: long, toggles: boolean, regular: array<boolean>, crlf: boolean,
    head: binary, tail: binary
>"""

Split = tuple[int, int]


def split_records(
    lines: DataFrame, headings: list[str], split_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Assemble the scanned lines in column ``_text`` into CSV records, excluding the header.

    Also returns the ``file_id`` of each file skipped because it cannot be split safely by counting
    quotes: it has a misplaced quote, a header that differs from ``headings``, or an oversized
    record at a split boundary.
    """
    start = F.col("_metadata.file_block_start")
    split_cols = {
        "_file": file_id(),
        "_start": start,
        "_text": F.col("_text").cast("binary"),
    }
    split_lines = _with_fixed_splits(lines.withColumns(split_cols), split_bytes)
    splits = _profile_splits(split_lines, headings)
    flagged = splits.where("_inside OR _irregular OR _crlf AND _start = 0")
    flagged = flagged.select(
        "_file", "_start", "_inside", "_crlf", "_irregular"
    ).collect()
    skipped_file_ids = sorted(
        {split["_file"] for split in flagged if split["_irregular"]}
    )
    assemble_records = partial(
        _iter_complete_records,
        inside={split[:2] for split in flagged if split["_inside"]},
        crlf={split["_file"] for split in flagged if split["_crlf"]},
    )
    can_split = ~F.col("_file").isin(skipped_file_ids)
    records = split_lines.where(can_split).mapInArrow(
        assemble_records, split_lines.schema
    )
    records = records.withColumn("_text", F.col("_text").cast("string")).select(
        *lines.columns
    )
    boundary_df = _reassemble_boundary_records(
        splits.where(can_split), lines.drop("_text").columns
    )
    return records.unionByName(boundary_df).where("_text != ''"), skipped_file_ids


def _with_fixed_splits(df: DataFrame, split_bytes: int) -> DataFrame:
    """Pin a scan's split boundaries, which Spark would recompute as the executor count changes."""
    spark = df.sparkSession
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        pinned_jdf = spark._jsparkSession.createDataFrame(
            df._jdf.javaRDD(), df._jdf.schema()
        )
    return DataFrame(pinned_jdf, spark)


def _profile_splits(split_lines: DataFrame, headings: list[str]) -> DataFrame:
    """Return one row per split, flagging whether it starts or ends inside a quoted value."""
    schema = f"{split_lines.drop('_text').schema.toDDL()}, {_SPLIT_PROFILE_DDL}"
    splits = split_lines.mapInArrow(
        partial(_profile_split_batches, headings=headings), schema
    )
    file_window = Window.partitionBy("_file").orderBy("_start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumns(
        {
            "_inside": F.coalesce(F.sum("_survey.quotes").over(preceding), F.lit(0)) % 2
            == 1,
            "_opens": (F.sum("_survey.quotes").over(file_window) % 2 == 1)
            & F.col("_survey.toggles"),
            "_opener": F.max(F.when(F.col("_survey.toggles"), F.col("_start"))).over(
                preceding
            ),
            "_crlf": F.first("_survey.crlf").over(file_window),
        }
    )
    unsplittable_sql = """
        NOT _survey.regular[int(_inside)]
        OR _inside AND _survey.head IS NULL
        OR _opens AND _survey.tail IS NULL
    """
    return materialize(splits.withColumn("_irregular", F.expr(unsplittable_sql)))


def _reassemble_boundary_records(
    splits: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Rebuild records that span splits by concatenating each tail with its continuation heads."""
    fragments = splits.selectExpr(
        "*",
        """stack(2,
            _opener, if(_inside, _survey.head, NULL),
            _start, if(_opens, _survey.tail, NULL)
        ) AS (_record, _piece)""",
    )
    joined = "array_join(sort_array(collect_list(struct(_start, string(_piece) AS text))).text, '')"
    text = F.expr(f"replace({joined}, if(_crlf, '\r\n', '\n'), '\n')")
    return (
        fragments.where("_piece IS NOT NULL")
        .groupBy("_file", "_record", "_crlf", *passthrough_cols)
        .agg(F.regexp_replace(text, r"\n\z", "").alias("_text"))
        .select("_text", *passthrough_cols)
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator]]:
    """Group a task's lines by file ID and split start offset."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = np.diff(batch["_file"].to_numpy()) | np.diff(
                batch["_start"].to_numpy()
            )
            offsets = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            yield from (batch[start:end] for start, end in pairwise(offsets))

    return groupby(
        iter_chunks(),
        lambda chunk: (chunk["_file"][0].as_py(), chunk["_start"][0].as_py()),
    )


def _profile_split_batches(
    batches: Iterable[pa.RecordBatch], headings: list[str]
) -> Iterator:
    for (_, start), chunks in _group_by_split(batches):
        first_chunk = next(chunks)
        profile = _survey(chunk["_text"] for chunk in chain([first_chunk], chunks))
        first_line = first_chunk["_text"][0].as_py().decode(errors="replace")
        profile["crlf"] = first_line.endswith("\r")
        if start == 0 and list(csv.reader(first_line.splitlines())) != [headings]:
            profile["regular"] = [False, False]
        yield first_chunk[:1].drop_columns("_text").append_column(
            "_survey", pa.array([profile], _SPLIT_PROFILE_TYPE)
        )


def _survey(line_batches: Iterable[pa.Array]) -> dict:
    """Profile a split's lines without knowing whether the split starts inside a quoted value.

    ``regular`` records, for each initial quote state, whether every quote opens a value, closes
    one or is escaped by doubling. Only a line with an odd quote count ``toggles`` the state, so
    adjacent splits need at most the ``head`` (through the first such line) and the ``tail`` (from
    the last such line onward).
    """
    quote_count = 0
    toggles = False
    is_valid = [True, True]
    head = b""
    tail = b""
    for lines in line_batches:
        text = b"\n" + _join_lines(lines, [0, len(lines)])[0].as_py() + b"\n\n"
        data = np.frombuffer(text, np.uint8)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        can_open = np.isin(data[quote_offsets - 1], [_COMMA, _FEED, _QUOTE])
        can_close = np.isin(data[quote_offsets + 1], [_COMMA, _FEED, _QUOTE])
        can_close |= (data[quote_offsets + 1] == _RETURN) & (
            data[quote_offsets + 2] == _FEED
        )
        for in_quotes in (0, 1):
            is_opening = (
                in_quotes + quote_count + np.arange(len(quote_offsets))
            ) % 2 == 0
            is_batch_valid = (
                np.where(is_opening, can_open, can_close).all()
                and _SENTINEL_LINE_SEP not in text
            )
            is_valid[in_quotes] &= bool(is_batch_valid)

        line_starts = np.flatnonzero(data[:-1] == _FEED) + 1
        toggle_lines = np.flatnonzero(
            np.diff(np.searchsorted(quote_offsets, line_starts)) % 2
        )
        if not toggles:
            head = _extend_fragment(
                head,
                text[1 : line_starts[toggle_lines[0] + 1] if len(toggle_lines) else -1],
            )
        if len(toggle_lines):
            tail, toggles = b"", True
        tail = _extend_fragment(
            tail, text[line_starts[toggle_lines[-1]] if len(toggle_lines) else 1 : -1]
        )
        quote_count += len(quote_offsets)
    return {
        "quotes": quote_count,
        "toggles": toggles,
        "regular": is_valid,
        "head": head,
        "tail": tail,
    }


def _extend_fragment(fragment: bytes | None, data: bytes) -> bytes | None:
    return (
        None
        if fragment is None or len(fragment) + len(data) > _MAX_EDGE_BYTES
        else fragment + data
    )


def _iter_complete_records(
    batches: Iterable[pa.RecordBatch], inside: set[Split], crlf: set[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the records fully contained in a single split, excluding the header."""
    for (file, start), chunks in _group_by_split(batches):
        in_quotes = (file, start) in inside
        skip_count = int(in_quotes or start == 0)
        pending_lines = pa.array([], pa.binary())
        for chunk in chunks:
            lines = chunk["_text"]
            if file in crlf:
                lines = pc.if_else(
                    pc.ends_with(lines, "\r"), pc.binary_slice(lines, 0, -1), lines
                )
            lines = pa.concat_arrays([pending_lines, lines])
            cumulative_quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            offsets = np.append(
                0, np.flatnonzero((in_quotes + cumulative_quotes) % 2 == 0) + 1
            )
            pending_lines = lines[offsets[-1] :]
            if len(offsets) > 1:
                records = _join_lines(lines, offsets[skip_count:])
                in_quotes, skip_count = False, 0
                text_index = chunk.schema.get_field_index("_text")
                yield chunk[: len(records)].set_column(text_index, "_text", records)


def _join_lines(lines: pa.Array, offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
