"""Five-stage pipeline that filters and deduplicates raw documents, then tokenizes them.

Every stage processes full texts of any length and returns no rows for empty input. The first four
are filters: retained rows pass through unchanged, including any extra columns and null values.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.bpe import encode_and_decode
from hustings.llm.decontamination import drop_contaminated
from hustings.llm.documents import text_or_empty
from hustings.llm.exact_dedup import drop_exact_duplicates
from hustings.llm.jaccard_join import drop_near_duplicates
from hustings.llm.queries import standard_vocabulary, toxicity_model
from hustings.llm.steps import SHUFFLE_CLEANUP_CONF
from hustings.llm.tables import read_table
from hustings.llm.toxicity import drop_toxic
from hustings.session import temporary_settings
from hustings.sources.scratch import LoopState, scratch_scope

log = logging.getLogger(__name__)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the highest id.

    Null and empty texts are treated as equal. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and whether they decode back to the original text.

    Null and empty texts have no tokens. Duplicate rows are preserved and extra columns are dropped.
    """
    return encode_and_decode(docs, standard_vocabulary()).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Files go to the shared checkpoint directory, and each stage cleans up the previous one's output.
    """
    docs = read_table(spark, sf_dir, "documents")
    state = LoopState(spark)
    for name, stage in STAGES:
        with scratch_scope(spark), temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
            docs, count = state.advance(stage(spark, docs, sf_dir), F.count("*"))
        log.info("%d documents after %s", count, name)
    return docs
