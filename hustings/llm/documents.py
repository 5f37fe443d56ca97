"""Key documents by id and content hash, and filter full rows by those keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import anti_join


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_sha256() -> Column:
    """Return the SHA-256 digest of the full UTF-8 text as lowercase hex."""
    return F.sha2(text_or_empty(), 256)


def document_key(digest: Column | str = "text_sha256") -> Column:
    """Return a non-null composite key built from ``doc_id`` and the text digest."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), digest)


def select_distinct_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one full row for each (``doc_id``, ``text_sha256``) pair in ``selected``."""
    deduped = (
        _wrap_with_key(documents).groupBy("key").agg(F.any_value("row").alias("row"))
    )
    return deduped.join(
        selected.select(document_key().alias("key")).distinct(), "key"
    ).select("row.*")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join with ``excluded`` on ``doc_id`` and ``text_sha256``, leaving rows unchanged."""
    excluded_keys = excluded.select(document_key().alias("key"))
    return anti_join(_wrap_with_key(documents), excluded_keys, "key").select("row.*")


def _wrap_with_key(documents: DataFrame) -> DataFrame:
    """Add a join key and nest each row in a struct to avoid column name collisions with it."""
    return documents.select(
        document_key(text_sha256()).alias("key"), F.struct("*").alias("row")
    )
