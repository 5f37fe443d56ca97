"""Late materialization: fetch wide rows by file and row index to avoid shuffling them.

A first pass over the narrow columns selects the rows. Only their addresses are passed to a second
scan, which skips files with no selected rows and filters out all other rows as they are read.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.partitions import fits_broadcast
from hustings.operators.sequences import number_rows
from hustings.sources.scratch import materialize, materialize_counted, new_scratch_path

ROW_ADDRESS_COLUMNS = ["_file", "_row"]
# Matches the number of bits in a Spark bitmap.
_BLOCK_ROWS = 32_768
_IS_BIT_SET_SQL = """
    getbit(int(conv(hex(substring(_marks, int(_bit DIV 8) + 1, 1)), 16, 10)), int(_bit % 8)) = 1
"""


def file_id(metadata_field: str = "file_path") -> Column:
    """Return a 64-bit hash of the ``file_path`` or ``file_name`` of a row's source file."""
    return F.xxhash64(f"_metadata.{metadata_field}")


def with_row_address(df: DataFrame, metadata_field: str = "file_path") -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS``, materializing ``df`` first if it is not from a Parquet scan."""
    address_columns = {
        "_file": file_id(metadata_field),
        "_row": F.col("_metadata.row_index"),
    }
    try:
        return df.withColumns(address_columns)
    except AnalysisException:
        return materialize(df).withColumns(address_columns)


def fetch_by_address(
    df: DataFrame,
    addresses: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    max_blocks: int = 8_192,
) -> DataFrame:
    """Filter ``df`` to ``addresses`` by ``ROW_ADDRESS_COLUMNS`` and apply a row-wise ``transform``.

    Unless the table itself is small enough to broadcast, the addresses are encoded as one 4 kB
    bitmap per block of 32,768 rows. At most ``max_blocks`` are broadcast at a time; more are fetched
    in batches, each of which scans only its own files and writes out its transformed rows.
    """
    if fits_broadcast(df):
        return transform(
            df.join(
                F.broadcast(addresses.select(*ROW_ADDRESS_COLUMNS)),
                ROW_ADDRESS_COLUMNS,
                "left_semi",
            )
        )
    position_columns = {
        "_block": F.expr(f"_row DIV {_BLOCK_ROWS}"),
        "_bit": F.col("_row") % _BLOCK_ROWS,
    }

    def fetch_batch(bitmaps: DataFrame) -> DataFrame:
        file_ids_sql = ", ".join(
            f"{file_hash}L"
            for (file_hash,) in bitmaps.select("_file").distinct().collect()
        )
        scanned_df = df.where(f"_file IN ({file_ids_sql or 'NULL'})").withColumns(
            position_columns
        )
        matched_df = scanned_df.join(F.broadcast(bitmaps), ["_file", "_block"]).where(
            _IS_BIT_SET_SQL
        )
        return transform(matched_df.select(*df.columns))

    # Repartition by block first so that tasks do not each build a sparse partial bitmap for it.
    bitmaps, block_count = materialize_counted(
        addresses.withColumns(position_columns)
        .repartition("_file", "_block")
        .groupBy("_file", "_block")
        .agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    )
    if block_count <= max_blocks:
        return fetch_batch(bitmaps)
    numbered_bitmaps = number_rows(bitmaps, ["_file", "_block"], "_number", first=0)
    path = new_scratch_path(df.sparkSession, "fetched")
    for offset in range(0, block_count, max_blocks):
        batch_df = fetch_batch(
            numbered_bitmaps.where(
                F.col("_number").between(offset, offset + max_blocks - 1)
            )
        )
        batch_df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(batch_df.schema).parquet(path)
