"""Resolve user-entered postcodes to constituencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import normalize_postcode
from hustings.operators.joins import skew_join
from hustings.operators.spelling import find_one_edit_matches
from hustings.settings import EXCLUDED_POSTCODE_PREFIX
from hustings.sources.scratch import materialize


def with_constituencies(directory: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Join each postcode directory row to every constituency with the same area code."""
    return skew_join(
        directory, area_codes.selectExpr("ons_code_7 AS pcon", "entity_id"), "pcon"
    )


def build_lookup(directory: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Map normalised postcodes (``pcd``) to constituencies (``entity_id``), keeping duplicates."""
    normalized = directory.select(normalize_postcode("pcd").alias("pcd"), "pcon")
    return with_constituencies(normalized, area_codes).drop("pcon")


def filter_eligible_addresses(
    addresses: DataFrame, excluded_prefix: str = EXCLUDED_POSTCODE_PREFIX
) -> DataFrame:
    """Keep addresses whose raw postcode is non-null and does not start with the excluded prefix."""
    return addresses.where(
        F.col("postal_code").isNotNull() & ~_is_excluded(excluded_prefix)
    )


def join_postcode_lookup(
    addresses: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join addresses to the lookup on their normalised postcode, which is added as ``pcd``."""
    normalized = addresses.withColumn("pcd", normalize_postcode("postal_code"))
    return skew_join(normalized, lookup, "pcd", how)


def build_desired_links(
    addresses: DataFrame,
    lookup: DataFrame,
    excluded_prefix: str = EXCLUDED_POSTCODE_PREFIX,
) -> DataFrame:
    """Map contacts (``contact_id_a``) to the constituencies (``contact_id_b``) they live in.

    ``matches`` counts the (eligible address, lookup row) pairs that produce each link.
    """
    contact_addresses = filter_eligible_addresses(addresses, excluded_prefix).where(
        "contact_id IS NOT NULL"
    )
    return (
        join_postcode_lookup(
            contact_addresses, lookup.groupBy("pcd", "entity_id").count()
        )
        .withColumnsRenamed({"contact_id": "contact_id_a", "entity_id": "contact_id_b"})
        .groupBy("contact_id_a", "contact_id_b")
        .agg(F.sum("count").alias("matches"))
    )


def diagnose_address_matches(
    addresses: DataFrame,
    directory: DataFrame,
    area_codes: DataFrame,
    excluded_prefix: str = EXCLUDED_POSTCODE_PREFIX,
) -> DataFrame:
    """Report whether each address resolves to exactly one constituency, and the reason if not."""
    area_id_ranges = area_codes.groupBy(F.col("ons_code_7").alias("pcon")).agg(
        *_id_range("entity_id")
    )
    postcode_stats = (
        skew_join(directory, area_id_ranges, "pcon", "left")
        .groupBy(normalize_postcode("pcd").alias("pcd"))
        .agg(F.count("*").alias("listings"), *_id_range("lowest", "highest"))
    )
    outcome = (
        F.when(F.isnull("postal_code"), "no_postcode")
        .when(_is_excluded(excluded_prefix), "excluded")
        .when(F.isnull("contact_id"), "no_contact")
        .when(F.isnull("listings"), "unknown_postcode")
        .when(F.isnull("lowest"), "unknown_area")
        .when(F.expr("lowest < highest"), "ambiguous")
        .otherwise("resolved")
    )
    return (
        join_postcode_lookup(addresses, postcode_stats, "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "id",
            "contact_id",
            "pcd AS postcode",
            "outcome",
            "if(outcome = 'resolved', lowest, NULL) AS constituency_id",
        )
    )


def suggest_corrections(addresses: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each postcode missing from the lookup, find known postcodes at edit distance 1.

    ``suggestion`` is set only if there is exactly one candidate, and ``constituency_id`` only if
    all candidates map to the same constituency.
    """
    known_postcodes = materialize(
        lookup.where("pcd IS NOT NULL")
        .groupBy(F.col("pcd").alias("known"))
        .agg(*_id_range("entity_id"))
    )
    input_postcodes = (
        addresses.groupBy(normalize_postcode("postal_code").alias("typed"))
        .agg(F.count("*").alias("address_count"))
        .where("typed != ''")
    )
    unmatched = materialize(
        input_postcodes.join(known_postcodes, F.expr("typed = known"), "left_anti")
    )
    candidates = (
        find_one_edit_matches(
            unmatched.select("typed"), known_postcodes.select("known")
        )
        .join(known_postcodes, "known")
        .groupBy("typed")
        .agg(
            F.count("*").alias("candidates"),
            F.min("known").alias("known"),
            *_id_range("lowest", "highest"),
        )
    )
    return unmatched.join(candidates, "typed", "left").selectExpr(
        "typed AS postcode",
        "address_count",
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, known, NULL) AS suggestion",
        "if(lowest = highest, lowest, NULL) AS constituency_id",
    )


def _is_excluded(prefix: str) -> Column:
    return F.lower("postal_code").startswith(prefix.lower()) if prefix else F.lit(False)


def _id_range(min_col: str, max_col: str | None = None) -> list[Column]:
    """Return min (``lowest``) and max (``highest``) aggregates, equal for a single distinct id."""
    return [F.min(min_col).alias("lowest"), F.max(max_col or min_col).alias("highest")]
