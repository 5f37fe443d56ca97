"""Corpus operators with production settings, each exposed as a function of (spark, data_dir)."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.bpe import Vocabulary, encode_and_decode, read_vocabulary
from hustings.llm.decontamination import find_benchmark_items
from hustings.llm.documents import text_sha256
from hustings.llm.exact_dedup import find_exact_duplicates
from hustings.llm.jaccard_join import similarity_groups
from hustings.llm.language_model import score_texts, train_language_model
from hustings.llm.license_templates import (
    SYSTEM_TEXTS,
    read_license_texts,
    standard_templates,
)
from hustings.llm.licenses import scan_licenses
from hustings.llm.main_text import (
    extract_main_text,
    self_labelled_pages,
    train_extractor,
)
from hustings.llm.page_layouts import generate_example_pages
from hustings.llm.quality import score_quality, train_quality
from hustings.llm.substring_dedup import remove_repeated_passages
from hustings.llm.tables import read_table, table_path
from hustings.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from hustings.llm.warc import read_warc, resolve_revisits, write_warc
from hustings.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    held_out = _in_fold(2, of=4).alias("held_out")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(documents.where(~held_out))
    return score_texts(documents, model, trained_on=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    duplicates_df = find_exact_duplicates(spark, table_path(data_dir, "documents"))
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and its position."""
    documents = read_table(spark, data_dir, "documents")
    return find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group."""
    return similarity_groups(read_table(spark, data_dir, "documents")).drop(
        "text_sha256"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_and_decode(documents, standard_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents and return a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_sha256().alias("kept_sha256")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_table(spark, data_dir, "pages")
    model = train_extractor([*generate_example_pages(), *self_labelled_pages(pages)])
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = train_quality(documents, labels.withColumnRenamed("quality", "label"))
    scored_df = score_quality(documents, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_scan(
    spark: SparkSession, data_dir: str, texts_dir: str = SYSTEM_TEXTS
) -> DataFrame:
    """Find license texts and notices in the documents, with their coverage and spans."""
    templates = standard_templates() + read_license_texts(texts_dir)
    return scan_licenses(read_table(spark, data_dir, "documents"), templates)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the record metadata."""
    path = new_scratch_path(spark, "archives")
    write_warc(
        read_table(spark, data_dir, "pages"), path, captured_at=datetime.now(UTC)
    )
    records = resolve_revisits(read_warc(spark, path, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all but the held-out fold; non-toxic labels are used only for the class prior."""
    is_training = ~_in_fold(2, of=4)
    labels = (
        labels.where(is_training & F.isnotnull("doc_id"))
        .select("doc_id", "toxic")
        .distinct()
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity(
        documents.where(is_training), labels.where("toxic = 1"), prior
    )


def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_vocabulary(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
