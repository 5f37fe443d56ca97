"""Parse disk report text into usage readings, severity bands and alert messages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.columns import with_pushdown_barrier
from hustings.settings import ACTION_RECOMMENDED_PCT, ACTION_REQUIRED_PCT

FILE_SYSTEM_KEY = ["host", "mount"]

_FIRST_FIVE_FIELDS = r"\A *(?:[^ ]+ +){5}"
_PERCENT_OR_DASH = r"\A(?:[0-9]{1,3}%|-)\z"
_ADVICE_BY_BAND = {
    "ok": "Nothing needs doing.",
    "recommended": "Plan to add or clear space.",
    "required": "Add or clear space now, before writes start to fail.",
}


@dataclass(frozen=True)
class UsageThresholds:
    """Disk usage percentages at or above which action is recommended or required."""

    recommended: int = ACTION_RECOMMENDED_PCT
    required: int = ACTION_REQUIRED_PCT

    def of(self, used_pct: Column) -> Column:
        """Classify a percentage as ``ok``, ``recommended`` or ``required``, preserving nulls."""
        return (
            F.when(used_pct >= self.required, "required")
            .when(used_pct >= self.recommended, "recommended")
            .when(used_pct.isNotNull(), "ok")
        )


def parse_report_lines(reports: DataFrame) -> DataFrame:
    """Parse reports into one row per file system line, skipping headers and error lines.

    ``used_pct`` is null where the report has a dash instead of a percentage.
    """
    text = F.replace(F.concat("report", F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    # Splitting on a single character is several times faster than splitting on a regex.
    lines = reports.select(
        "*", F.posexplode(F.split(text, "\n")).alias("place", "line")
    )
    candidates = lines.where("contains(line, '% ') OR contains(line, '- ')")
    mount = F.when(F.size("fields") == 6, F.get("fields", 5)).otherwise(
        F.rtrim(F.regexp_replace("line", _FIRST_FIVE_FIELDS, ""))
    )
    return (
        with_pushdown_barrier(
            candidates, "fields", F.array_remove(F.split("line", " "), "")
        )
        .where((F.size("fields") >= 6) & F.get("fields", 4).rlike(_PERCENT_OR_DASH))
        .withColumn("mount", mount)
        .selectExpr(
            "host",
            "reported_at",
            "place + 1 AS line_no",
            "get(fields, 0) AS filesystem",
            "get(fields, 1) AS size",
            "get(fields, 2) AS used",
            "get(fields, 3) AS free",
            "try_cast(replace(get(fields, 4), '%') AS int) AS used_pct",
            "mount",
        )
    )


def extract_usage_samples(reports: DataFrame) -> DataFrame:
    """Return every non-null ``used_pct`` sample in the reports, including duplicates."""
    lines = parse_report_lines(reports).where("used_pct IS NOT NULL")
    return lines.select(*FILE_SYSTEM_KEY, "reported_at", "used_pct")


def get_deduplicated_readings(reports: DataFrame) -> DataFrame:
    """Return one reading per file system and timestamp, keeping the highest usage."""
    grouped_samples = extract_usage_samples(reports).groupBy(
        *FILE_SYSTEM_KEY, "reported_at"
    )
    return grouped_samples.agg(F.max("used_pct").alias("used_pct"))


def with_alerts(
    lines: DataFrame, thresholds: UsageThresholds = UsageThresholds()
) -> DataFrame:
    """Add a severity ``band`` and an alert ``message`` to each report line."""
    advice = F.create_map(
        *[F.lit(text) for entry in _ADVICE_BY_BAND.items() for text in entry]
    )
    usage_summary = F.expr(
        "mount || ' on ' || host || ' is ' || string(used_pct) || '% full: '"
        " || used || ' of ' || size || ' taken, ' || free || ' left. '"
    )
    classified = lines.withColumn("band", thresholds.of(F.col("used_pct")))
    return classified.withColumn(
        "message", F.concat(usage_summary, advice[F.col("band")])
    )
