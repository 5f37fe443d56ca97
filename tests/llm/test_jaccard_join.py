from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm import jaccard_join, postings
from hustings.llm.arrays import mix64
from hustings.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_groups,
)
from hustings.llm.segments import Segmentation
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    split_words,
    text_of,
)
from tests.support import assert_rows, collect_tuples


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text, fold=True)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingles = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                groups[a] | groups[b],
            )
            for member in merged:
                groups[member] = merged
    ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (doc_id, len(shingles[n]), min(ids[n], default=None), degrees[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def assert_matches_brute_force(
    spark, rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> None:
    documents_df = make_documents_df(spark, rows)
    expected = brute_force_jaccard_groups(rows, similarity)
    link_counts_df = similarity_groups(documents_df, similarity, count_links=True)
    assert_rows(link_counts_df.drop("text_sha256"), expected)
    groups_df = similarity_groups(documents_df, similarity)
    assert_rows(groups_df.drop("text_sha256"), [row[:-1] for row in expected])


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_words(9, 44)
    boundary_rows = [
        (20, text_of(words)),
        (21, text_of(words[:34])),
        (22, text_of(words[11:])),
    ]
    assert_matches_brute_force(spark, make_edge_case_documents() + boundary_rows)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 75, 900), SimilarityConfig(2, 50, 900)]
)
def test_near_duplicate_clusters_spanning_many_blocks(spark, monkeypatch, similarity):
    monkeypatch.setattr(postings, "_PORTION_BYTES", 2_000)
    rng = Random(0)
    originals = [
        generate_words(n, rng.choice([3, 6, 12, 19, 36, 68, 130]), 50)
        for n in range(30)
    ]
    originals += [generate_words(99, 70)] * 15
    texts = [
        text_of(apply_random_edits(rng.choice(originals), rng.randrange(5), n))
        for n in range(400)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), similarity)


def test_multi_block_cluster_generates_no_intra_cluster_probes(spark, monkeypatch):
    original_probes = jaccard_join._probes
    probe_counts = []

    def probes_spy(*args):
        probes_df = original_probes(*args)
        probe_counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(jaccard_join, "_probes", probes_spy)
    rows = [(n, text_of(generate_words(1, 100), [f"ending{n}"])) for n in range(2_000)]
    groups_df = similarity_groups(
        make_documents_df(spark, rows), SimilarityConfig(block_shingles=10_000)
    )
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 2_000)])
    assert probe_counts == [0]


def test_links_similar_clusters_and_their_outliers(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_GUESTS_PER_PART", 0)
    monkeypatch.setattr(jaccard_join, "_SETS_PER_FAMILY", 2)
    words = generate_words(2, 140)
    starts = [0] * 50 + [10] + [20] * 50 + [36] * 50
    texts = [
        text_of(words[start : start + 100], [f"ending{n}"])
        for n, start in enumerate(starts)
    ]
    texts += [text_of(apply_random_edits(words[:100], 2 + n % 4, n)) for n in range(40)]
    rows = list(enumerate(texts))
    similarity = SimilarityConfig(block_shingles=1_000)
    groups_df = similarity_groups(make_documents_df(spark, rows), similarity).drop(
        "text_sha256"
    )
    assert_rows(
        groups_df, [row[:-1] for row in brute_force_jaccard_groups(rows, similarity)]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    words = generate_words(0, 100)
    chain = [(n, text_of(words[8 * n : 8 * n + 70])) for n in (3, 1, 2)]
    documents_df = make_documents_df(
        spark, [*chain, chain[1], (4, None), (5, ""), (None, "alone")]
    )
    expected_df = documents_df.where("doc_id IS NULL OR doc_id IN (1, 4, 5)").distinct()
    assert_rows(drop_near_duplicates(documents_df), collect_tuples(expected_df))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 140),
    st.sampled_from([30, 75, 90, 100]),
    st.randoms(use_true_random=False),
)
def test_allocation_has_no_false_negatives_at_threshold(size, percent, rng):
    overlap = rng.randint(-(-size * percent // 100), size)
    extra = min(overlap * 100 // percent - size, size - overlap)
    tokens = mix64(np.arange(size + extra) + rng.randrange(2**40))
    probe = tokens[:size]
    candidate = tokens[size - overlap :]
    segmentation = Segmentation(percent)
    _, units, keys = segmentation.lookups(probe, np.array([0, size]))
    _, index_keys = segmentation.index_keys(candidate, np.array([0, len(candidate)]))
    is_hit = np.isin(keys, index_keys)
    assert is_hit[segmentation.allocate(size, units, costs=is_hit * 1.0)].any()


def test_allocation_avoids_long_posting_lists():
    units = np.arange(10)
    costs = np.array([900, 1, 1, 1, 2, 700, 500, 500, 3, 3])
    assert units[Segmentation(75).allocate(8, units, costs)].tolist() == [2, 3, 4]
