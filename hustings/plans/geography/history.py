"""Reports on the effective-dated history of constituency links."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import MAX_DAY_NUMBER
from hustings.functions.text import is_filled
from hustings.operators.intervals import find_covered_intervals
from hustings.operators.joins import skew_join
from hustings.operators.rows import filter_equals, union_all
from hustings.operators.sequences import detect_value_changes
from hustings.plans.contacts.people import filter_undeleted_contacts
from hustings.plans.contacts.tags import join_tag_definitions
from hustings.plans.geography.links import (
    LINK_CONTACT_COLUMNS,
    filter_current_links,
    get_residence_intervals,
)
from hustings.settings import CONSTITUENCY_LINK_TYPE


def count_contacts_by_constituency(
    area_codes: DataFrame,
    contacts: DataFrame,
    links: DataFrame,
    social_handles: DataFrame,
    tag_assignments: DataFrame,
    tag_definitions: DataFrame,
    link_type: int = CONSTITUENCY_LINK_TYPE,
) -> DataFrame:
    """Count each constituency's undeleted contacts, and those with a handle or a defined tag."""
    flag_rows = union_all(
        filter_undeleted_contacts(contacts).selectExpr(
            "id AS entity_id", "true AS is_live"
        ),
        social_handles.where(is_filled("twitter_handle_9")).selectExpr(
            "entity_id", "true AS has_handle"
        ),
        join_tag_definitions(tag_assignments, tag_definitions).selectExpr(
            "entity_id", "true AS has_tag"
        ),
    )
    contact_flags = (
        flag_rows.groupBy(F.col("entity_id").alias("contact_id_a"))
        .agg(
            *[
                F.bool_or(flag).alias(flag)
                for flag in ("is_live", "has_handle", "has_tag")
            ]
        )
        .where("is_live")
    )
    residents = (
        filter_current_links(links, link_type).select(*LINK_CONTACT_COLUMNS).distinct()
    )
    counts = (
        skew_join(residents, contact_flags, "contact_id_a")
        .groupBy(F.col("contact_id_b").alias("constituency_id"))
        .agg(
            F.count("*").alias("constituents"),
            F.count("has_handle").alias("with_handle"),
            F.count("has_tag").alias("with_tag"),
        )
    )
    contact_names = contacts.selectExpr(
        "id AS constituency_id", "display_name AS constituency_name"
    )
    constituencies = area_codes.selectExpr("entity_id AS constituency_id").distinct()
    constituency_names = contact_names.join(
        constituencies, "constituency_id", "left_semi"
    )
    return (
        constituencies.join(constituency_names, "constituency_id", "left")
        .join(counts, "constituency_id", "left")
        .fillna(0, ["constituents", "with_handle", "with_tag"])
    )


def count_constituency_moves(
    links: DataFrame, link_type: int = CONSTITUENCY_LINK_TYPE
) -> DataFrame:
    """Count moves between constituencies per year, with the mean length of the preceding stay."""
    dated_links = (
        filter_equals(links, relationship_type_id=link_type)
        .where("start_date IS NOT NULL")
        .select("id", *LINK_CONTACT_COLUMNS, "start_date")
    )
    moves = detect_value_changes(
        dated_links,
        ["contact_id_a"],
        ["start_date", "id"],
        "contact_id_b",
        carry=["start_date"],
    )
    return moves.groupBy(
        F.year("start_date").alias("move_year"),
        F.col("previous.contact_id_b").alias("from_constituency"),
        F.col("contact_id_b").alias("to_constituency"),
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("contact_id_a").alias("movers"),
        F.avg(F.datediff("start_date", "previous.start_date")).alias("mean_stay_days"),
    )


def compute_monthly_headcount(
    links: DataFrame,
    first_month: date,
    last_month: date,
    link_type: int = CONSTITUENCY_LINK_TYPE,
) -> DataFrame:
    """Compute each constituency's headcount and net change on the first day of each month.

    Each residence interval becomes a +1 and a -1 event rather than one row per month, and the
    headcount is the running sum of those events.
    """
    first_snapshot = F.lit(first_month.replace(day=1))
    last_snapshot = F.lit(last_month.replace(day=1))
    deltas = (
        find_covered_intervals(
            get_residence_intervals(links, link_type), LINK_CONTACT_COLUMNS
        )
        .selectExpr(
            "contact_id_b AS constituency_id",
            "stack(2, start, 1, end, -1) AS (day, step)",
        )
        .where(F.col("day") <= F.unix_date(last_snapshot))
        .groupBy(
            "constituency_id",
            _next_snapshot_day("day", first_snapshot).alias("census_day"),
        )
        .agg(F.sum("step").alias("change"))
    )
    snapshot_days = F.explode(
        F.sequence(first_snapshot, last_snapshot, F.expr("INTERVAL 1 MONTH"))
    )
    date_spine = (
        filter_equals(links, relationship_type_id=link_type)
        .selectExpr("contact_id_b AS constituency_id")
        .distinct()
        .withColumn("census_day", snapshot_days)
    )
    cumulative_window = Window.partitionBy("constituency_id").orderBy("census_day")
    return (
        date_spine.join(deltas, ["constituency_id", "census_day"], "left")
        .fillna({"change": 0})
        .select(
            "census_day",
            "constituency_id",
            F.sum("change").over(cumulative_window).alias("headcount"),
            F.when(F.col("census_day") > first_snapshot, F.col("change")).alias(
                "net_change"
            ),
        )
    )


def audit_links(
    links: DataFrame, as_of: date, link_type: int = CONSTITUENCY_LINK_TYPE
) -> DataFrame:
    """Return one row per link and ``problem``: invalid dates or flags, duplicates and overlaps."""
    links = filter_equals(links, relationship_type_id=link_type)
    first_active_ids = (
        links.where("is_active = 1")
        .groupBy(*LINK_CONTACT_COLUMNS)
        .agg(F.min("id").alias("first_active_id"))
    )
    rules = {
        "ends_before_start": "end_date < start_date",
        "active_but_ended": f"is_active = 1 AND end_date < DATE'{as_of.isoformat()}'",
        "closed_without_end": "is_active = 0 AND end_date IS NULL",
        "bad_flag": "is_active IS NULL OR is_active NOT IN (0, 1)",
        "doubled": "is_active = 1 AND id > first_active_id",
    }
    failed_rules = F.array(
        *[F.when(F.expr(rule), problem) for problem, rule in rules.items()]
    )
    violations = (
        skew_join(links, first_active_ids, LINK_CONTACT_COLUMNS, "left")
        .select("id", F.explode(failed_rules).alias("problem"), "contact_id_a")
        .where("problem IS NOT NULL")
    )
    overlaps = _find_overlapping_links(links).selectExpr(
        "id", "'overlap' AS problem", "contact_id_a"
    )
    return union_all(violations, overlaps)


def _find_overlapping_links(links: DataFrame) -> DataFrame:
    """Find links that overlap in time with the same contact's link to another constituency."""
    intervals = links.selectExpr(
        "id",
        *LINK_CONTACT_COLUMNS,
        "unix_date(start_date) AS start",
        f"coalesce(unix_date(end_date), if(is_active = 1, {MAX_DAY_NUMBER}, NULL)) AS end",
    ).where("start < end")
    overlaps = find_covered_intervals(
        find_covered_intervals(intervals, LINK_CONTACT_COLUMNS),
        ["contact_id_a"],
        depth=2,
    )
    return skew_join(
        intervals,
        overlaps.withColumnsRenamed(
            {"start": "contested_from", "end": "contested_until"}
        ),
        "contact_id_a",
        "left_semi",
        where=F.expr("start < contested_until AND contested_from < end"),
    )


def _next_snapshot_day(day_column: str, first_snapshot: Column) -> Column:
    """Return the first monthly snapshot date on or after the epoch day in ``day_column``."""
    day = F.date_from_unix_date(F.greatest(day_column, F.unix_date(first_snapshot)))
    return F.date_add(F.last_day(F.date_sub(day, 1)), 1)
