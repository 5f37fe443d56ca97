"""Tests for the corpus queries and pipeline, using generated and small handcrafted tables."""

import hashlib
import html
import os
import re
import zlib
from itertools import starmap

import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from hustings.llm import queries
from hustings.llm.tables import SCHEMAS, read_table
from hustings.plain_sql import load_statement
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    text_of,
)
from tests.llm.test_main_text import (
    ARTICLE,
    FIRST_PARAGRAPH,
    MAIN_TEXT,
    SECOND_PARAGRAPH,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    fetch_sql_rows,
    collect_tuples,
    write_table,
)


@pytest.fixture
def corpus_of(spark, tmp_path):
    """Return a factory that writes corpus tables to a directory; omitted tables are empty."""

    def write_corpus(**rows_by_table) -> str:
        for name, schema in SCHEMAS.items():
            path = tmp_path / f"{name}.parquet"
            write_table(path, StructType.fromDDL(schema), rows_by_table.get(name, []))
        return str(tmp_path)

    return write_corpus


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.exact_dedup, "exact_copy_groups"),
        (queries.substring_dedup, "repeated_passages_removed"),
        (queries.warc_round_trip, "archived_pages"),
    ],
)
def test_query_matches_reference_sql(spark, query, name):
    assert_matches_sql(
        query(spark, data_dir("sf0.01")), data_dir("sf0.01"), load_statement(name)
    )


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.toxicity, "toxic", 1), (queries.quality, "quality", 0)],
)
def test_precision_and_recall_on_held_out_documents(spark, query, label, rare):
    input_dir = data_dir("sf0.1")
    labels_df = read_table(spark, input_dir, "labels")
    held_out_df = query(spark, input_dir).where("held_out").join(labels_df, "doc_id")
    pairs = collect_tuples(held_out_df.select(label, "predicted"))
    true_positives = pairs.count((rare, rare))
    assert true_positives > 0.9 * sum(actual == rare for actual, _ in pairs)
    assert true_positives > 0.9 * sum(predicted == rare for _, predicted in pairs)


def test_language_model_beats_baseline_on_held_out_documents(spark):
    scored_df = queries.language_model_scores(spark, data_dir("sf0.01")).where(
        "held_out"
    )
    assert scored_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_main_text_extracts_article_from_generated_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = fetch_sql_rows(data_dir("sf0.1"), "SELECT page_id, html FROM pages")
    extracted_df = queries.main_text(spark, data_dir("sf0.1")).select("page_id", "text")
    assert_rows(
        extracted_df, [(page_id, extract_article(page)) for page_id, page in pages]
    )


def test_main_text_handles_unclosed_tags_and_boilerplate_like_ids(spark, corpus_of):
    article_tail = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>"
    bodies = [
        f"<div><button>Menu</div><article>{ARTICLE}</article>",
        f"<div><svg><path d='M0 0'></div><article>{ARTICLE}</article>",
        f"<article><h1>Bridge to reopen</h1><video src='a.mp4'>{article_tail}",
        *(
            f"<article><h1>Bridge to reopen</h1><p>{FIRST_PARAGRAPH}</p><section id='{section_id}'><p>{SECOND_PARAGRAPH}</p>"
            "</section><div class='related-posts'><p>Boats are back</p></div></article>"
            for section_id in ("side-effects", "related-work")
        ),
    ]
    pages = [
        (n, None, f"<html><body>{body}<footer>Gazette") for n, body in enumerate(bodies)
    ]
    extracted_df = queries.main_text(spark, corpus_of(pages=pages)).select(
        "page_id", "text"
    )
    assert_rows(extracted_df, [(n, MAIN_TEXT) for n in range(len(bodies))])


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.toxicity, 2, 4),
        (queries.quality, 1, 3),
        (queries.language_model_scores, 2, 7),
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, corpus_of, query, fold, folds):
    held_out_ids = {
        n for n in range(300) if zlib.crc32(str(n).encode()) % folds == fold
    }

    def get_training_scores(flipped_ids: set[int]) -> dict[int, float]:
        is_toxic = [(n % 5 == 0) != (n in flipped_ids) for n in range(300)]
        input_dir = corpus_of(
            documents=[
                (n, text_of(generate_words(n, 30, 90), ["ZORP!!"] * 9 * is_toxic[n]))
                for n in range(300)
            ],
            labels=[(n, 1 - is_toxic[n], int(is_toxic[n])) for n in range(300)],
        )
        rows = query(spark, input_dir).collect()
        assert {row.doc_id for row in rows if row.held_out} == held_out_ids
        return {row.doc_id: row.score for row in rows if not row.held_out}

    assert get_training_scores(set()) == get_training_scores(held_out_ids)


def test_token_digests_match_tokenizers_library(spark):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    rows = fetch_sql_rows(data_dir("sf0.001"), "SELECT doc_id, text FROM documents")
    assert_rows(
        queries.bpe_round_trip(spark, data_dir("sf0.001")),
        starmap(make_expected_row, rows),
    )


def test_decontamination_finds_all_documents_containing_benchmark_items(spark):
    expected_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    actual_df = queries.decontamination(spark, data_dir("sf0.01")).select(
        "doc_id", "item_id"
    )
    assert_rows(actual_df, fetch_sql_rows(data_dir("sf0.01"), expected_sql))


def test_license_scan_finds_all_documents_with_license_notices(spark):
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, 'License|rights reserved')"
    actual_df = (
        queries.license_scan(spark, data_dir("sf0.01")).select("doc_id").distinct()
    )
    assert_rows(actual_df, fetch_sql_rows(data_dir("sf0.01"), expected_sql))


def test_pipeline_applies_every_stage(spark, corpus_of):
    clean = {n: generate_words(n, 100) for n in range(200)}
    toxic = {n: [*generate_words(n, 100), "zorp", "blargh"] for n in range(200, 240)}
    benchmark_item = generate_words(999, 30)
    injected = {
        300: clean[0],
        301: clean[1][:95],
        302: generate_words(302, 50) + benchmark_item,
    }
    input_dir = corpus_of(
        documents=[
            (n, text_of(words)) for n, words in (clean | toxic | injected).items()
        ],
        labels=[(n, 1, int(n in toxic)) for n in range(235)],
        benchmark=[(0, text_of(benchmark_item))],
    )
    result_df = corpus_pipeline.run(spark, input_dir).select("doc_id", "round_trips")
    assert_rows(result_df, [(n, True) for n in [*range(1, 200), 300]])


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(make_edge_case_documents(), [20, 15, 11, 10, 10]), ([], [0] * 5)],
    ids=["odd rows", "no rows"],
)
def test_stages_filter_rows_without_modifying_them(
    spark, corpus_of, tmp_path, rows, counts
):
    input_dir = corpus_of(benchmark=[(0, "one"), (1, None)])
    documents_df = make_documents_df(spark, rows)
    input_rows = set(collect_tuples(documents_df))
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, counts, strict=True
    ):
        assert set(collect_tuples(documents_df)) <= input_rows
        stage(spark, documents_df, input_dir).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert documents_df.count() == expected_count
