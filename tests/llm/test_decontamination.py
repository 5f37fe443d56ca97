from collections import Counter
from random import Random

import pytest
import regex

from hustings.llm import decontamination
from hustings.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
    join_within_radius,
)
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    text_of,
)
from tests.support import assert_rows, make_df, collect_tuples

ITEM_SCHEMA = "item_id long, text string"
MATCH_ANY_FINGERPRINT = MatchConfig(radius=64, blocks=32)


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def weights(words: list[str]) -> Counter:
    shingles = Counter(
        " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
    )
    return Counter(
        {shingle: len(shingle) * count for shingle, count in shingles.items()}
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    matches = []
    for doc_id, text in rows:
        for item_id, item in items:
            words, item_weights, size = (
                tokenize_words(text),
                weights(tokenize_words(item)),
                len(tokenize_words(item)),
            )
            windows = (
                weights(words[n : n + size]) for n in range(len(words) - size + 1)
            )
            scores = [
                (window & item_weights).total() / (window | item_weights).total()
                for window in windows
            ]
            if max(scores, default=0) >= 0.75:
                matches.append(
                    (doc_id, item_id, max(scores), scores.index(max(scores)))
                )
    return matches


def found(
    spark, rows: list[tuple], items: list[tuple], config=MatchConfig()
) -> list[tuple]:
    result = find_benchmark_items(
        make_documents_df(spark, rows), make_df(spark, ITEM_SCHEMA, items), config
    )
    return collect_tuples(
        result.select("doc_id", "item_id", "similarity", "start_word")
    )


@pytest.fixture(scope="module")
def leaks() -> tuple[list[tuple], list[tuple], list[tuple]]:
    prompt = "answer the following question in one word".split()
    items = [
        generate_words(n, size, 40) for n, size in enumerate([2, 5, 9, 30, 45, 60])
    ]
    items += [
        prompt + generate_words(7, 40),
        prompt + generate_words(8, 40),
        ["ha"] * 12 + ["ho"] * 12,
    ]
    texts = [
        text_of(
            generate_words(n, n % 11, 40),
            apply_random_edits(items[n % 9], n % 4, n),
            generate_words(-n, n % 5, 40),
        )
        for n in range(150)
    ]
    rows, items = list(enumerate(texts)), list(enumerate(map(text_of, items)))
    return rows, items, brute_force_contamination(rows, items)


def test_max_radius_matches_brute_force(spark, monkeypatch, leaks):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ANCHORS", 40)
    rows, items, expected = leaks
    assert_rows(found(spark, rows, items, MATCH_ANY_FINGERPRINT), expected)


def test_default_radius_finds_all_exact_and_most_near_duplicates(spark, leaks):
    rows, items, expected = leaks
    pairs = {row[:2] for row in found(spark, rows, items)}
    exact, near = (
        {row[:2] for row in expected if (row[2] == 1) == is_exact}
        for is_exact in (True, False)
    )
    assert exact <= pairs <= exact | near
    assert len(near) > 20 and len(near & pairs) >= 0.95 * len(near)


def test_handles_edge_case_documents_and_items(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "So: WHAT is, in the end, two plus two?!"),
    ]
    question = "What is in the end two plus two"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, text_of(generate_words(1, 40))),
    ]
    expected = [(20, 1, 1.0, 1), (10, None, 1.0, 29_000)]
    expected += [(doc_id, None, 1.0, 0) for doc_id in (7, 8, None)]
    assert_rows(found(spark, rows, items), expected)


def test_finds_near_duplicate_of_long_item(spark):
    item = generate_words(0, 5_000)
    edited = [f"other{n}" if n % 200 == 100 else word for n, word in enumerate(item)]
    similarity = (weights(edited) & weights(item)).total() / (
        weights(edited) | weights(item)
    ).total()
    rows = [(1, text_of(generate_words(1, 3_000), edited, generate_words(2, 3_000)))]
    assert_rows(found(spark, rows, [(7, text_of(item))]), [(1, 7, similarity, 3_000)])


def test_drops_only_contaminated_rows(spark):
    item = text_of(generate_words(0, 20))
    rows = [
        (1, item),
        (1, "clean"),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
    ]
    documents = make_documents_df(spark, rows)
    clean_df = documents.where("text IS NULL OR text = 'clean'")
    assert_rows(
        drop_contaminated(documents, make_df(spark, ITEM_SCHEMA, [(0, item)])),
        collect_tuples(clean_df),
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert found(spark, rows, items) == []


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, blocks=4)])
def test_blocking_finds_each_pair_within_hamming_radius_once(spark, matching):
    rng = Random(0)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    distances = (matching.radius + rng.randint(-2, 1) for _ in range(2_000))
    bit_flips = (rng.sample(range(64), distance) for distance in distances)
    probes = {rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    expected_pairs = [
        (a, b)
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= matching.radius
    ]
    join_inputs = (
        make_df(
            spark,
            "size int, fingerprint long",
            [(0, value - 2**63) for value in values],
        )
        for values in (probes, indexed)
    )
    result = join_within_radius(*join_inputs, ["size"], matching).select(
        "fingerprint", "neighbour"
    )
    assert_rows(result, [(a - 2**63, b - 2**63) for a, b in expected_pairs])
