"""Usage trends for each search phrase over time, across all authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import utc_day
from hustings.functions.phrases import Phrases, distinct_phrases
from hustings.plans.posts.authors import with_handle
from hustings.plans.posts.search import find_phrase_occurrences


def count_weekly_posts(
    posts: DataFrame,
    phrases: Phrases,
    baseline_weeks: int = 8,
    spike_factor: float = 2,
    min_spike_posts: int = 5,
) -> DataFrame:
    """Count posts per phrase for every week in the input's date range, and flag spikes.

    A week is a spike if it has at least ``min_spike_posts`` posts and more than ``spike_factor``
    times the mean of the preceding ``baseline_weeks`` weeks.
    """
    week = F.trunc(utc_day("posted_at"), "week")
    weekly_counts = (
        find_phrase_occurrences(posts, phrases)
        .groupBy("phrase", week.alias("week_start"))
        .agg(F.count_distinct("tweet_id").alias("matching_posts"))
    )
    date_spine = (
        posts.agg(F.min(week).alias("first_week"), F.max(week).alias("last_week"))
        .selectExpr(
            "explode(sequence(first_week, last_week, INTERVAL 7 DAYS)) AS week_start"
        )
        .withColumn("phrase", F.explode(F.lit(distinct_phrases(phrases))))
    )
    trailing_window = (
        Window.partitionBy("phrase")
        .orderBy("week_start")
        .rowsBetween(-baseline_weeks, -1)
    )
    count = F.col("matching_posts")
    baseline = F.when(
        F.count("*").over(trailing_window) == baseline_weeks,
        F.avg(count).over(trailing_window),
    )
    is_spike = (count >= min_spike_posts) & (count > spike_factor * F.col("baseline"))
    return (
        date_spine.join(weekly_counts, ["phrase", "week_start"], "left")
        .fillna({"matching_posts": 0})
        .withColumn("baseline", baseline)
        .withColumn("is_spike", is_spike.eqNullSafe(True))
    )


def estimate_monthly_authors(
    posts: DataFrame, phrases: Phrases, sketch_bits: int = 14
) -> DataFrame:
    """Estimate monthly and cumulative distinct author counts for each phrase.

    Both use the same monthly HyperLogLog sketches. With 14 bits the standard error is under 1%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("handle"), sketch_bits)
    cumulative_window = Window.partitionBy("phrase").orderBy("month_start")
    return (
        with_handle(find_phrase_occurrences(posts, phrases))
        .groupBy("phrase", F.trunc(utc_day("posted_at"), "month").alias("month_start"))
        .agg(sketch.alias("sketch"))
        .select(
            "phrase",
            "month_start",
            F.hll_sketch_estimate("sketch").alias("authors"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("authors_to_date"),
        )
    )
