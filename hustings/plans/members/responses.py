"""Filter, parse and validate the crawl log, which has one row per fetch of an endpoint and key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from hustings.functions.payloads import is_json_object, parse_payload
from hustings.operators.columns import with_pushdown_barrier
from hustings.operators.fetching import (
    ROW_ADDRESS_COLUMNS,
    fetch_by_address,
    with_row_address,
)
from hustings.operators.joins import semi_join
from hustings.operators.ranking import latest_per_key

HTTP_OK = 200
HTTP_NOT_FOUND = 404
REQUEST_COLUMNS = ["endpoint", "request_key"]


def filter_successful(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the HTTP 200 responses for an endpoint."""
    return responses.where(
        (F.col("endpoint") == endpoint) & (F.col("status") == HTTP_OK)
    )


def parse_payloads(
    responses: DataFrame, endpoint: str, value_type: DataType
) -> DataFrame:
    """Parse a JSON endpoint's successful responses; ``value`` is null for invalid payloads."""
    value = parse_payload("body", value_type).alias("value")
    return filter_successful(responses, endpoint).select(
        "request_key", "response_id", "fetched_at", value
    )


def get_latest_responses(
    responses: DataFrame,
    endpoint: str,
    value_expr: Column,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Evaluate ``value_expr`` as ``value`` on the latest successful response per ``request_key``.

    If ``keys_df`` is given, only its ``request_key`` values are included. The latest responses are
    selected without reading their bodies and then fetched by row address, which avoids shuffling
    bodies or parsing ones that would be discarded.
    """
    successful = with_row_address(filter_successful(responses, endpoint))
    row_addresses = successful.select(
        "request_key", "response_id", *ROW_ADDRESS_COLUMNS
    )
    if keys_df is not None:
        row_addresses = semi_join(row_addresses, keys_df, "request_key")

    def extract_value(latest: DataFrame) -> DataFrame:
        return with_pushdown_barrier(latest, "value", value_expr).select(
            "request_key", "value"
        )

    return fetch_by_address(
        successful,
        latest_per_key(row_addresses, ["request_key"], "response_id"),
        extract_value,
    )


def get_latest_payloads(
    responses: DataFrame,
    endpoint: str,
    value_type: DataType,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Parse ``value`` from each key's latest successful response, dropping invalid payloads."""
    value_expr = parse_payload("body", value_type)
    return get_latest_responses(responses, endpoint, value_expr, keys_df).where(
        "value IS NOT NULL"
    )


def verdict() -> Column:
    """Return a response's validation result: ``ok`` or the first failure reason."""
    return (
        F.when(F.isnull("status"), "no_answer")
        .when(F.col("status") != HTTP_OK, "http_error")
        .when(F.expr("body IS NULL OR body = ''"), "empty")
        .when(F.col("endpoint") == "profile", "ok")
        .when(parse_payload("body", StringType()).isNotNull(), "ok")
        .when(is_json_object("body"), "no_value")
        .otherwise("invalid_json")
    )


def with_is_current(responses: DataFrame) -> DataFrame:
    """Flag the latest successful response per endpoint and key, which downstream jobs read."""
    latest = (
        responses.where(F.col("status") == HTTP_OK)
        .groupBy(*REQUEST_COLUMNS)
        .agg(F.max("response_id").alias("response_id"))
        .selectExpr("response_id", "true AS is_current")
    )
    return responses.join(latest, "response_id", "left").fillna({"is_current": False})
