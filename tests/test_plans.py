"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings import catalog, schemas
from hustings.operators import graphs
from hustings.operators.joins import skew_join
from hustings.plans.posts import archive, attribution, search
from hustings.sources.scratch import materialize
from hustings.sources.tables import Tables
from hustings.streaming.runner import StreamConfig
from tests.support import parse_utc, data_dir, make_df


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical plan (final if already collected)."""

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, plan_of):
    return lambda name: plan_of(
        catalog.QUERIES[name](spark, data_dir("sf0.001")), "formatted"
    )


@pytest.fixture
def small_means_skewed(configure, many_partitions):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_unlike_plain_join(
    spark, plan_of, small_means_skewed, how
):
    facts = spark.range(0, 60_000, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    for joined_df, expect_split in (
        (skew_join(facts, lookup, "key", how), True),
        (facts.join(lookup, "key", how), False),
    ):
        aggregated_df = joined_df.groupBy("key").max()
        aggregated_df.collect()
        assert ("skew=true" in plan_of(aggregated_df)) is expect_split


def test_micro_batch_joins_use_adaptive_execution(spark, odd_dir, tmp_path, plan_of):
    tables, plans = Tables(spark, odd_dir), []

    def record_plan(batch_df: DataFrame) -> None:
        plans.append(plan_of(skew_join(materialize(batch_df), tables.contacts, "id")))

    address_stream = tables.stream("addresses")
    for i, stream in enumerate([address_stream, address_stream.groupBy("id").count()]):
        StreamConfig(f"{tmp_path}/{i}").for_each_batch(
            stream, record_plan
        ).awaitTermination()
    assert ["AdaptiveSparkPlan" in plan for plan in plans] == [True, True]


@pytest.mark.parametrize("source", ["id % 5000", "if(id % 3 = 0, 0, id)"])
def test_propagation_does_not_shuffle_edges(
    spark, plan_of, many_partitions, configure, source
):
    configure({"spark.sql.shuffle.partitions": "20"})
    edges = spark.range(160_000).selectExpr(f"{source} AS source", "id AS target")
    with graphs._partitioned_edge_propagator(edges, 160_000) as propagate:
        partition_ids = propagate(spark.range(160_000).toDF("node")).select(
            F.spark_partition_id()
        )
        plan_above_cache = plan_of(partition_ids).partition("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache and "Sort " not in plan_above_cache
        sizes = [
            size
            for _, size in partition_ids.groupBy(*partition_ids.columns)
            .count()
            .collect()
        ]
    assert sum(sizes) == 160_000 and max(sizes) < 160_000 / 4


def test_per_author_limit_is_applied_before_shuffle(query_plan):
    assert re.search(r"row_number\(\), 301, Partial", query_plan("cap_per_author"))


def test_start_date_filter_is_pushed_down(query_plan):
    assert "GreaterThanOrEqual(posted_at" in query_plan("since_filter")


def test_get_latest_posts_pushes_down_timestamp_filter(spark, plan_of):
    latest_posts = search.get_latest_posts(Tables(spark, data_dir("sf0.001")).posts, 10)
    assert "GreaterThanOrEqual(posted_at" in plan_of(latest_posts, "formatted")


def test_endpoint_and_status_filters_are_pushed_down(query_plan):
    assert "EqualTo(endpoint,member), EqualTo(status,200)" in query_plan(
        "member_parties"
    )


def test_activity_prunes_text_column(query_plan):
    assert "text:string" not in query_plan("tracked_handle_activity")


def test_activity_filters_to_tracked_handles_before_aggregating(query_plan):
    tree = query_plan("tracked_handle_activity").partition("\n\n")[0]
    assert "LeftSemi" in tree.partition("Expand")[2]


def test_limit_rows_does_not_shuffle(query_plan):
    plan = query_plan("limit_rows")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["keyword_reach_by_tag", "keyword_posts_by_constituency"]
)
def test_hot_handle_posts_do_not_fan_out_per_group(run_on, monkeypatch, name):
    joins = []

    def record_join(*args) -> DataFrame:
        joins.append(skew_join(*args))
        return joins[-1]

    monkeypatch.setattr(attribution, "skew_join", record_join)
    result = run_on(
        catalog.QUERIES[name],
        posts=[
            (n, parse_utc("2023-01-01"), "ev charging", "feed") for n in range(2_000)
        ],
        social_handles=[(n, "feed") for n in range(50)],
        tag_definitions=[(n, "tag") for n in range(50)],
        tag_assignments=[(n, n) for n in range(50)],
        links=[(n, n, 100 + n, 16, None, None, 1) for n in range(50)],
    )
    assert [row.matching_posts for row in result.collect()] == [2_000] * 50
    assert max(join.count() for join in joins) == 50


def test_archive_append_scans_only_incoming_dates_and_writes_only_new_posts(
    spark, tmp_path, plan_of, monkeypatch
):
    def make_posts(*days: str) -> DataFrame:
        return make_df(
            spark, schemas.POSTS, [(1, parse_utc(day), "a", "ann") for day in days]
        )

    plans = []
    original_materialize_counted = archive.materialize_counted
    table = archive.open_archive(spark, str(tmp_path))
    assert (
        archive.append_missing_posts(
            table, make_posts("2021-01-01", "2022-01-01", "2023-01-01")
        )
        == 3
    )
    monkeypatch.setattr(
        archive,
        "materialize_counted",
        lambda df: plans.append(plan_of(df, "formatted"))
        or original_materialize_counted(df),
    )
    assert (
        archive.append_missing_posts(table, make_posts("2021-01-01", "2023-01-01")) == 0
    )
    assert archive.append_missing_posts(table, make_posts()) == 0
    assert len(list(tmp_path.iterdir())) == 1
    assert re.search(
        r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(posted_at", plans[0]
    )


@pytest.mark.parametrize(
    "name", ["profile_links", "drop_not_found", "member_service_days"]
)
def test_response_bodies_are_parsed_before_any_shuffle(query_plan, name):
    plan = query_plan(name)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) <= 1


def test_capacity_alerts_use_no_shuffle_or_python_udf(query_plan):
    assert not re.search("Exchange|Python", query_plan("capacity_alerts"))
