"""Tests for table operators against brute-force results, with rows spread over many partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hustings.operators import columns, intervals, joins, ranking, rows, sequences
from hustings.operators.spelling import find_one_edit_matches
from tests.support import assert_rows, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events() -> list[tuple]:
    """Return shuffled (key, time, value) rows with one hot key that has some very long runs."""
    rng = random.Random(1)
    values = [rng.choice("ab") for _ in range(100)] + ["c"] * 250 + list("aabba") * 10
    hot_events = [("hot", time, value) for time, value in enumerate(values)]
    other_events = [
        (rng.choice([None, *"pqrstuvw"]), time, rng.choice("ab")) for time in range(60)
    ]
    return rng.sample(hot_events + other_events, len(hot_events) + len(other_events))


def group_ordered_events(events: list[tuple]) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1]):
        by_key[event[0]].append(event)
    return list(by_key.values())


def test_flatten_struct_and_clean_column_names(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('Party', named_struct('n', 2), 'l', array(3)) AS v"
    )
    flat_df = columns.flatten_struct(nested_df)
    assert flat_df.columns == ["id", "v.Party.n", "v.l"]
    assert collect_tuples(flat_df) == [(1, 2, [3])]
    assert columns.clean_column_names(flat_df).columns == ["id", "vpartyn", "vl"]
    assert columns.project_rename(flat_df, {"v.Party.n": "n", "id": "key"}).columns == [
        "n",
        "key",
    ]


def test_clean_column_names_raises_on_collision(spark):
    nested_df = spark.sql("SELECT 1 AS partyName, named_struct('name', 2) AS party")
    with pytest.raises(ValueError, match="partyname"):
        columns.clean_column_names(columns.flatten_struct(nested_df))


def test_cast_to_integers_raises_on_malformed_text(spark):
    valid_df = make_df(spark, "n string", zip(["172.0", " 7", " ", None]))
    assert_rows(columns.cast_to_integers(valid_df, "n"), zip([172, 7, None, None]))
    with pytest.raises(PySparkException, match="n is not a whole number: 1.5"):
        columns.cast_to_integers(make_df(spark, "n string", [("1.5",)]), "n").collect()


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = make_df(
        spark,
        "x string, n bigint",
        [("none", 0), ("one", 1), ("ten", 10), ("hot", 995)],
    )
    repeated = collect_tuples(
        rows.repeat_rows(counts_df, "n", 10).select("x", F.spark_partition_id())
    )
    assert Counter(x for x, _ in repeated) == {"one": 1, "ten": 10, "hot": 995}
    assert max(Counter(partition for _, partition in repeated).values()) < 330


def test_null_join_keys_never_match(spark):
    left = make_df(
        spark, "k int, a string", [(1, "x"), (1, "y"), (2, "z"), (None, "n")]
    )
    right = make_df(spark, "k int, b string", [(1, "p"), (3, "q"), (None, "r")])
    assert_rows(joins.skew_join(left, right, "k"), [(1, "x", "p"), (1, "y", "p")])
    assert_rows(joins.semi_join(left, right, "k"), [(1, "x"), (1, "y")])
    assert_rows(joins.anti_join(left, right, "k"), [(2, "z"), (None, "n")])
    assert_rows(
        joins.full_join_with_origin(left, right, "k"),
        [
            (1, "x", "p", "both"),
            (1, "y", "p", "both"),
            (2, "z", None, "left_only"),
            (None, "n", None, "left_only"),
            (3, None, "q", "right_only"),
            (None, None, "r", "right_only"),
        ],
    )


def test_filter_if_exists(spark):
    assert joins.filter_if_exists(spark.range(3), spark.range(5)).count() == 3
    assert (
        joins.filter_if_exists(spark.range(3), spark.range(5).where("id > 9")).count()
        == 0
    )


def test_latest_per_key_keeps_null_from_latest_version(spark):
    versions = make_df(
        spark, "k int, v int, x string", [(1, 1, "old"), (1, 2, None), (2, 1, "only")]
    )
    assert_rows(
        ranking.latest_per_key(versions, ["k"], "v"), [(1, 2, None), (2, 1, "only")]
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group(spark, limit):
    df = spark.range(3000).selectExpr("id", "id < 2 AS is_small")
    top_df = ranking.top_per_group(df, ["is_small"], [F.desc("id")], limit)
    large_group_rows = [(3000 - rank, False, rank) for rank in range(1, limit + 1)]
    assert_rows(top_df, [(1, True, 1), (0, True, 2), *large_group_rows])


def test_number_rows_has_no_gaps(spark, events):
    df = make_df(spark, "key string, time int, value string", events)
    numbered_df = sequences.number_rows(
        df, [F.desc("time"), F.asc_nulls_last("key")], first=2**40
    )
    ordered = sorted(events, key=lambda event: (-event[1], event[0] or "~"))
    assert_rows(
        numbered_df, [(number, *event) for number, event in enumerate(ordered, 2**40)]
    )


def test_number_rows_per_group_restarts_in_each_group(spark, events):
    events = [event for event in events if event[0]]
    df = make_df(spark, "key string, time int, value string", events)
    expected = [
        (n, *event)
        for group in group_ordered_events(events)
        for n, event in enumerate(group, 1)
    ]
    assert_rows(sequences.number_rows_per_group(df, ["key"], ["time"]), expected)


def test_detect_value_changes_across_partitions(spark, events):
    df = make_df(spark, "key string, time int, value string", events)
    changes = sequences.detect_value_changes(
        df, ["key"], ["time"], "value", carry=["time"]
    )
    expected = [
        (*current, previous[2], previous[1])
        for group in group_ordered_events(events)
        for previous, current in pairwise(group)
        if previous[2] != current[2]
    ]
    assert_rows(
        changes.select("key", "time", "value", "previous.*").toDF(*"abcde"), expected
    )


def test_collapse_runs_across_partitions(spark, events):
    df = make_df(spark, "key string, time int, value string", events).withColumn(
        "n", F.lit(1)
    )
    expected = []
    for group in group_ordered_events(events):
        runs = [list(run) for _, run in groupby(group, key=lambda event: event[2])]
        next_values = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (*run[0], len(run), value) for run, value in zip(runs, next_values)
        ]
    assert_rows(
        sequences.collapse_runs(df, ["key"], "time", "value", {"n": F.sum}), expected
    )


@pytest.mark.parametrize("depth", [1, 2])
def test_find_covered_intervals(spark, depth):
    rng = random.Random(depth)
    starts = [(rng.randint(1, 4), rng.randint(-40, 40)) for _ in range(70)]
    input_rows = [(key, start, start + rng.randint(-2, 8)) for key, start in starts]
    coverage = Counter(
        (key, day) for key, start, end in input_rows for day in range(start, end)
    )
    covered = sorted(key_day for key_day, count in coverage.items() if count >= depth)
    expected = []
    island_rows = [(key, day - i, day) for i, (key, day) in enumerate(covered)]
    for (key, _), island in groupby(island_rows, lambda item: item[:2]):
        days = [day for *_, day in island]
        expected.append((key, days[0], days[-1] + 1))
    df = make_df(
        spark, "key int, start int, end int", [*input_rows, (1, None, 3), (1, 3, None)]
    )
    assert_rows(intervals.find_covered_intervals(df, ["key"], depth), expected)


def test_find_overlapping_pairs_returns_each_pair_once(spark):
    rng = random.Random(3)
    starts = [rng.choice([0, rng.randint(-50, 50)]) for _ in range(60)]
    input_rows = [
        (n % 2, n, start, start + rng.randint(1, 30)) for n, start in enumerate(starts)
    ]
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(input_rows, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    df = make_df(spark, "club int, member int, start int, end int", input_rows)
    pairs = intervals.find_overlapping_pairs(
        df, "club", "member", cell_days=8, starts_per_task=3
    )
    assert_rows(pairs, expected)


def test_find_one_edit_matches(spark):
    def generate_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + letter + rest
            for head, tail in splits
            for letter, rest in product(["", *"a🚗"], [tail, tail[1:]])
        } - {word}

    words = [
        "".join(letters) for size in range(5) for letters in product("a🚗", repeat=size)
    ]
    input_df = make_df(spark, "typed string", zip([*words, "a" * 5000]))
    matches = find_one_edit_matches(
        input_df, make_df(spark, "known string", zip(words))
    )
    assert_rows(
        matches,
        [
            (word, other)
            for word in words
            for other in generate_edits(word) & set(words)
        ],
    )
