"""Tests for reading a multiline CSV file in parallel splits. All data is synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hustings.schemas import build_struct
from hustings.sources import csv_splits
from hustings.sources.files import read_csv, write_csv
from tests.support import assert_rows, parse_utc, make_df, collect_tuples

KEY_VALUE_SCHEMA = build_struct(k=LongType(), v=StringType())


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_arbitrary_text_round_trips_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng, fragments = Random(0), [
        *'a ,"\\\r\n\n\t#\0\N{BOM}🚗',
        "\n1,a,b\n",
        '\n"",""\n',
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 5]
        )

    rows = [
        (n, random_text(), random_text(), parse_utc("2023-03-12 10:30:00.000001"), "01")
        for n in range(500)
    ]
    rows[250] = (250, "a line\n" * 1_000, None, None, "01")
    source_df = make_df(
        spark, "k bigint, a string, b string, time timestamp, site string", rows
    )
    write_csv(
        source_df.coalesce(1), f"{tmp_path}/out", partition_by=["site"], index=True
    )
    result_df = read_csv(spark, f"{tmp_path}/out", source_df.schema, split_bytes=1_500)
    # Split boundaries must stay the same across both read passes, or records would be corrupted.
    configure({"spark.sql.files.maxPartitionBytes": "777"})
    assert_rows(result_df, rows)
    assert count_nonempty_partitions(result_df) > 20


def test_split_read_matches_unsplit_read_for_third_party_files(spark, tmp_path):
    body = "".join(f'{n},{n},"two\nlines, ""{n}"""\n\n{n},{n},\n' for n in range(30))
    contents = {
        "plain": ",k,v\n" + body,
        "unfinished last line": ",k,v\n" + body + '0,0,"a\nb"',
        "marked and quoted header": '\N{BOM},"k","v"\n' + body,
        "crlf": (",k,v\n" + body).replace("\n", "\r\n"),
        "one crlf": ",k,v\n0,0,a\r\n" + body,
        "stray quotes": ',k,v\n0,0,a 5" disk\n' + body + '0,0,a 3" disk\n',
        "late header": "\n,k,v\n" + body,
        "small": ",k,v\n0,0,a\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    expected = collect_tuples(read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA))
    assert len(expected) == 7 * 60 + 5
    assert_rows(
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, split_bytes=333), expected
    )


def test_oversized_record_at_split_boundary_falls_back_to_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "_MAX_EDGE_BYTES", 50)
    (tmp_path / "a.csv").write_text('k,v\n1,a\n2,"' + "b\n" * 200 + '"\n3,c\n')
    result_df = read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, split_bytes=100)
    assert_rows(result_df, [(1, "a"), (2, "b\n" * 200), (3, "c")])
    assert count_nonempty_partitions(result_df) == 1


@pytest.mark.parametrize("flawed", ['x,"a\nb"', "1,a,b", "1"])
def test_malformed_record_raises(spark, tmp_path, flawed):
    (tmp_path / "a.csv").write_text("k,v\n" + '1,"a\nb"\n' * 40 + flawed + "\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, split_bytes=100).count()
