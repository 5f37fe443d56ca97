"""Tests for the data that incremental updates write to and read from a ParquetTable."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hustings.sources.filesystem import get_size_in_bytes
from hustings.sources.stored import ParquetTable
from hustings.streaming import addresses
from tests.support import assert_rows, parse_utc, make_df, write_table

KEY_VALUE_SCHEMA = "k bigint, v string"


def make_large_table(spark, path: Path, **layout) -> ParquetTable:
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS k", "sha2(string(id), 256) AS v"
    )
    return ParquetTable(str(path), df, ["k"], **layout).prepared()


def test_bytes_written_scale_with_replaced_key_count(spark, tmp_path):
    table = make_large_table(spark, tmp_path)
    sizes = []
    for num_deleted in (10, 2_000):
        sizes.append(get_size_in_bytes(spark, str(tmp_path)))
        table.replace_where(
            spark.range(num_deleted).toDF("k"),
            make_df(spark, KEY_VALUE_SCHEMA, [(0, "new")]),
        )
        assert table.read().count() == 20_001 - num_deleted
    base_size = sizes[0]
    small_patch_size = sizes[1] - sizes[0]
    large_patch_size = get_size_in_bytes(spark, str(tmp_path)) - sizes[1]
    assert 2 * small_patch_size < large_patch_size < base_size / 20


@pytest.mark.parametrize("bucket_by", [None, "v"])
def test_compaction_preserves_deletes_and_inserts(spark, tmp_path, bucket_by):
    table = make_large_table(
        spark, tmp_path, max_patches=2, bucket_by=bucket_by, buckets=3
    )
    expected, rng = [
        tuple(row) for row in table.read().where("k < 8").collect()
    ], Random(3)
    for step in range(6):
        deleted_keys, new_rows = rng.sample(range(8), 1 + step % 2), [
            (rng.randrange(8), str(step))
        ]
        table.replace_where(
            make_df(spark, "k int", zip(deleted_keys)),
            make_df(spark, KEY_VALUE_SCHEMA, new_rows),
        )
        expected = [row for row in expected if row[0] not in deleted_keys] + new_rows
    assert len(list(tmp_path.glob("*-full"))) == 1 and list(tmp_path.glob("*-fold*"))
    assert_rows(table.read().where("k < 8"), expected)
    values = spark.range(8).selectExpr(
        "explode(array(string(id), sha2(string(id), 256))) AS v"
    )
    assert_rows(table.rows_for(values), expected)


def test_reads_directories_with_mixed_bucket_layouts(spark, tmp_path):
    for step, layout in enumerate(
        [{}, *({"bucket_by": "k", "buckets": n} for n in (2, 7))]
    ):
        table = ParquetTable(
            str(tmp_path), make_df(spark, KEY_VALUE_SCHEMA, []), ["k"], **layout
        )
        table.merge(
            make_df(
                spark,
                KEY_VALUE_SCHEMA,
                [(key, str(step)) for key in range(step, 5 - step)],
            )
        )
    assert_rows(
        table.rows_for(spark.range(3).toDF("k")), [(0, "0"), (1, "1"), (2, "2")]
    )
    assert table.highest_key() == 4
