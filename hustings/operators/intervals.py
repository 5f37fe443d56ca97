"""Day intervals, stored as the integer columns ``start`` (inclusive) and ``end`` (exclusive)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.partitions import repartition_by_key


def find_covered_intervals(
    intervals: DataFrame, key_columns: Sequence[str], depth: int = 1
) -> DataFrame:
    """Return the maximal ranges per key that are covered by at least ``depth`` intervals.

    With the default depth this merges overlapping and adjacent intervals. Starts and ends are
    pre-aggregated by day, so a key's window has at most one row per day regardless of input size.
    """
    daily_deltas = (
        intervals.where("start < end")
        .selectExpr(*key_columns, "stack(2, start, 1, end, -1) AS (start, step)")
        .groupBy(*key_columns, "start")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*key_columns).orderBy("start")
    return (
        daily_deltas.withColumn("cover", F.sum("step").over(window))
        .where(f"(cover >= {depth}) != (cover - step >= {depth})")
        .withColumn("end", F.lead("start").over(window))
        .where(f"cover >= {depth}")
        .select(*key_columns, "start", "end")
    )


def find_overlapping_pairs(
    intervals: DataFrame,
    group: str,
    owner: str,
    cell_days: int = 64,
    starts_per_task: int = 256,
) -> DataFrame:
    """Return each group's overlapping pairs, as ``owner_a < owner_b``, with their intersection.

    An owner's intervals within a group must not overlap each other. Two intervals overlap exactly
    when the later one starts inside the other, so this is a binned range join: an interval is
    compared only with those starting in the ``cell_days``-wide bins it covers, rather than with
    its whole group. Bins in which many intervals start are salted across several tasks.
    """
    bin_keys = [group, "cell"]
    starts = intervals.selectExpr(
        group,
        f"floor(start / {cell_days}) AS cell",
        f"{owner} AS later_owner",
        "start AS later_start",
        "end AS later_end",
    )
    salt_counts = starts.groupBy(*bin_keys).agg(
        F.ceil(F.count("*") / starts_per_task).alias("shares")
    )
    starts = skew_join(starts, salt_counts, bin_keys).withColumn(
        "share", F.expr("pmod(xxhash64(later_owner), shares)")
    )
    covered_bins_sql = (
        f"sequence(floor(start / {cell_days}), floor((end - 1) / {cell_days}))"
    )
    binned = skew_join(
        intervals.withColumn("cell", F.expr(f"explode({covered_bins_sql})")),
        salt_counts,
        bin_keys,
    ).withColumn("share", F.expr("explode(sequence(0L, shares - 1))"))

    keys = [*bin_keys, "share"]
    candidates = repartition_by_key(binned, *keys).join(
        repartition_by_key(starts, *keys).hint("merge"), keys
    )
    return candidates.where(
        f"later_start < end AND (start, {owner}) < (later_start, later_owner)"
    ).selectExpr(
        group,
        f"least({owner}, later_owner) AS owner_a",
        f"greatest({owner}, later_owner) AS owner_b",
        "later_start AS start",
        "least(end, later_end) AS end",
    )
