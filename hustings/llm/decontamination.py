"""Detect benchmark contamination in documents using only built-in Spark functions.

A window is a sequence of consecutive document words with the same length as a benchmark item.
Windows and items get 64-bit SimHash fingerprints of their shingles (Charikar, 2002). Fingerprints
are split into blocks. Two fingerprints within Hamming distance ``radius`` differ in at most
``radius // blocks`` bits of some block, so an equi-join on blocks finds every such pair (Norouzi,
Punjani and Fleet, 2012). Candidates are then verified by exact weighted Jaccard similarity.

Each shingle occurrence is weighted by its length in characters. Windows that contain no anchor
shingle of any item provably cannot reach the threshold and are pruned before fingerprinting. The
rest are grouped into tiles of adjacent windows, where fingerprints and similarities are running
sums, so the cost of a match scales with its length rather than length times number of windows.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.documents import exclude_documents, text_sha256
from hustings.llm.steps import stored_step
from hustings.operators.joins import skew_join
from hustings.operators.partitions import repartition_by_key
from hustings.operators.rows import union_all
from hustings.operators.sequences import number_rows
from hustings.sources.scratch import materialize, materialize_with

MAX_BROADCAST_ANCHORS = 2_000_000
_BITS = 64


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching a document window to a benchmark item.

    At a similarity of 0.75, fingerprints differ in 11 bits on average and in at most 17 bits about
    98% of the time. Identical word sequences always have identical fingerprints.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 2 <= self.blocks <= _BITS:
            raise ValueError(
                "the threshold must lie in (0, 1] and the blocks between 2 and 64"
            )


@stored_step
def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window for each ``benchmark`` item found in each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters
    and digits, and an item shorter than the shingle width is treated as a single shingle. The
    output columns are ``doc_id``, ``item_id``, ``similarity``, ``hamming_distance``,
    ``start_word`` (zero-based), ``n_words`` and the document's ``text_sha256``. Ties in similarity
    go to the earliest window.

    Texts and items that are null or have no words never match. Both inputs are deduplicated, null
    ids are preserved and other columns are ignored. Empty input returns an empty DataFrame.
    """
    width = matching.shingle_words
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .where("size(words) > 0")
        .distinct()
    )
    items = _with_row_ids(items.withColumn("n_words", F.size("words")), "item")
    shingles = materialize(_explode_shingles(items, width).drop("words"))
    fingerprints = materialize(
        shingles.groupBy("item", "item_id", "n_words").agg(
            _simhash_fingerprint(lambda bit: F.sum(_simhash_vote(bit))),
            F.sum("weight").alias("item_weight"),
        )
    )
    tiles = _with_row_ids(
        _candidate_tiles(documents, _select_anchors(shingles, matching), width), "tile"
    )
    candidates = materialize(
        join_within_radius(
            _fingerprint_windows(tiles, width), fingerprints, ["n_words"], matching
        )
    )
    scored = _with_similarity(candidates, tiles, shingles, width)
    best_match = F.expr("""min(struct(
        -similarity AS rank, first + start AS start_word, n_words, hamming_distance
    ))""")
    return (
        scored.where(F.col("similarity") >= matching.threshold)
        .join(tiles.select("tile", "doc_id", "text_sha256", "first"), "tile")
        .groupBy("doc_id", "text_sha256", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id",
            "item_id",
            (-F.col("best.rank")).alias("similarity"),
            "best.hamming_distance",
            "best.start_word",
            "best.n_words",
            "text_sha256",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item anywhere in their text.

    Null and empty texts are kept, as are clean rows that are duplicates or share an id with a
    dropped row. All columns pass through unchanged, regardless of name. Nothing is dropped if
    either input is empty.
    """
    return exclude_documents(
        documents, find_benchmark_items(documents, benchmark, matching)
    )


def join_within_radius(
    probes: DataFrame, indexed: DataFrame, key: list[str], matching: MatchConfig
) -> DataFrame:
    """Join rows on ``key`` where their ``fingerprint`` values are within the Hamming radius.

    Each pair is returned once, with its ``hamming_distance`` and the indexed fingerprint as
    ``neighbour``.
    """
    block_radius = matching.radius // matching.blocks
    boundaries = [
        _BITS * block // matching.blocks for block in range(matching.blocks + 1)
    ]
    blocks = [range(start, end) for start, end in pairwise(boundaries)]
    masks = [_bitmask(block) for block in blocks]
    bit_flips_sql = ", ".join(
        f"named_struct('mask', {mask}L, 'flips', {_bitmask(bits)}L)"
        for mask, block in zip(masks, blocks)
        for n_flips in range(block_radius + 1)
        for bits in combinations(block, n_flips)
    )
    index = (
        indexed.withColumnRenamed("fingerprint", "neighbour")
        .selectExpr("*", f"inline(array({bit_flips_sql}))")
        .withColumn("bits", F.expr("(neighbour & mask) ^ flips"))
    )
    probe_blocks = probes.withColumn(
        "mask", F.explode(F.array(*[F.expr(f"{m}L") for m in masks]))
    )
    probe_blocks = probe_blocks.withColumn("bits", F.expr("fingerprint & mask"))
    diff_bits = F.expr("fingerprint ^ neighbour")
    first_matching_mask = F.coalesce(
        *[
            F.when(F.bit_count(diff_bits.bitwiseAND(mask)) <= block_radius, mask)
            for mask in masks
        ]
    )
    return (
        skew_join(probe_blocks, index, [*key, "mask", "bits"])
        .withColumn("hamming_distance", F.bit_count(diff_bits))
        .where(F.col("hamming_distance") <= matching.radius)
        .where(F.col("mask") == first_matching_mask)
        .drop("mask", "bits", "flips")
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _words() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")


def _with_row_ids(df: DataFrame, name: str) -> DataFrame:
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def _shingle_at(place: Column, width: int, prefix: str = "") -> dict[str, Column]:
    words = F.slice("words", place + 1, F.least("n_words", F.lit(width)))
    text = F.array_join(words, " ")
    columns = {"shingle": text, "hash": F.xxhash64(words), "weight": F.length(text)}
    return {prefix + name: column for name, column in columns.items()}


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its start position in ``place``.

    ``span`` is the number of shingles in a window of ``n_words`` words.
    """
    capped_width = F.least("n_words", F.lit(width))
    exploded = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - capped_width))
    )
    span = F.col("n_words") - capped_width + 1
    return exploded.withColumns({"span": span, **_shingle_at(F.col("place"), width)})


def _simhash_vote(bit: int, prefix: str = "") -> Column:
    return F.expr(f"{prefix}weight * (2 * getbit({prefix}hash, {bit}) - 1)")


def _simhash_fingerprint(sum_votes: Callable[[int], Column]) -> Column:
    """Build a SimHash fingerprint by setting each bit whose weighted vote sum is positive."""
    bits = [
        F.when(sum_votes(bit) > 0, _bitmask([bit])).otherwise(0) for bit in range(_BITS)
    ]
    return reduce(operator.add, [bit.cast("long") for bit in bits]).alias("fingerprint")


def _select_anchors(shingles: DataFrame, matching: MatchConfig) -> DataFrame:
    """Select each item's rarest shingles until the remaining weight share is below the threshold.

    This is prefix filtering: a window with none of these anchors cannot reach the threshold.
    Phrases common to many items, such as prompt templates, rank last and are rarely selected.
    """
    frequencies = shingles.groupBy("hash").agg(F.count("*").alias("holders"))
    item_window = Window.partitionBy("item")
    frequency_window = item_window.orderBy(F.desc("holders"), F.desc("place"))
    cumulative_share = F.sum("weight").over(frequency_window) / F.sum("weight").over(
        item_window
    )
    ranked = skew_join(shingles, frequencies, "hash").withColumn(
        "share", cumulative_share
    )
    return (
        ranked.where(F.col("share") >= matching.threshold)
        .select("hash", "n_words")
        .distinct()
    )


def _candidate_tiles(documents: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """Return tiles of the windows containing an anchor, as ``words`` starting at index ``first``.

    Anchors are broadcast in batches of bounded size. Each batch needs one scan of the documents,
    and its result is materialized before the next batch is broadcast.
    """
    anchors, (n_anchors, widths) = materialize_with(
        anchors, F.struct(F.count("*"), F.collect_set(F.least("n_words", F.lit(width))))
    )
    hashes = [
        F.xxhash64(
            *[
                F.get("words", F.col("place") + offset)
                for offset in range(shingle_width)
            ]
        )
        for shingle_width in widths or [width]
    ]
    shingles = (
        documents.select(
            "doc_id", text_sha256().alias("text_sha256"), _words().alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("hash", F.explode(F.array(*hashes)))
    )
    if n_anchors <= MAX_BROADCAST_ANCHORS:
        return _group_into_tiles(shingles.join(F.broadcast(anchors), "hash"), width)
    numbered = number_rows(anchors, ["hash"], "number", first=0)
    results = []
    for start in range(0, n_anchors, MAX_BROADCAST_ANCHORS):
        batch = numbered.where(
            F.col("number").between(start, start + MAX_BROADCAST_ANCHORS - 1)
        )
        results.append(
            materialize(
                _group_into_tiles(shingles.join(F.broadcast(batch), "hash"), width)
            )
        )
    return union_all(*results)


def _group_into_tiles(hits: DataFrame, width: int) -> DataFrame:
    """Bucket the windows around each anchor hit by start position, into tiles of ``n_words``."""
    size = F.col("n_words")
    min_start = F.expr(f"greatest(place - greatest(n_words - {width}, 0), 0)")
    first_tile_start, last_tile_start = (
        pos - pos % size for pos in (min_start, F.col("place"))
    )
    group_keys = ["doc_id", "text_sha256", "n_words"]
    return (
        hits.withColumn(
            "edge", F.explode(F.sequence(first_tile_start, last_tile_start, size))
        )
        .groupBy(
            *group_keys,
            "edge",
            F.slice("words", F.col("edge") + 1, 2 * size).alias("context"),
        )
        .agg(
            F.min(F.greatest(min_start, "edge")).alias("first"),
            F.max(F.least("place", F.col("edge") + size - 1)).alias("last"),
        )
        .selectExpr(
            *group_keys,
            "first",
            "slice(context, first - edge + 1, last - first + n_words) AS words",
        )
        .where("size(words) >= n_words")
    )


def _fingerprint_windows(tiles: DataFrame, width: int) -> DataFrame:
    """Compute the ``fingerprint`` and ``window_weight`` of the window at each ``start`` in a tile.

    Uses rolling sums: each step adds one shingle and, once the window is full, evicts the oldest.
    """
    evicted = _shingle_at(F.expr("greatest(place - span, 0)"), width, "old_")
    evicted["old_weight"] *= (F.col("place") >= F.col("span")).cast("int")
    cumulative = (
        Window.partitionBy("tile")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _explode_shingles(repartition_by_key(tiles, "tile"), width)
        .withColumns(evicted)
        .select(
            "tile",
            "n_words",
            F.expr("place - span + 1 AS start"),
            _simhash_fingerprint(
                lambda bit: F.sum(_simhash_vote(bit) - _simhash_vote(bit, "old_")).over(
                    cumulative
                )
            ),
            F.expr("sum(weight - old_weight)").over(cumulative).alias("window_weight"),
        )
        .where("start >= 0")
    )


def _with_similarity(
    candidates: DataFrame, tiles: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Add the exact weighted Jaccard ``similarity`` of each candidate window and its item.

    If a shingle occurs k times in the item, its first k occurrences in a window count towards the
    intersection. Each occurrence therefore adds its weight to a contiguous range of window starts.
    """
    pair_keys = ["tile", "item"]
    counts = item_shingles.groupBy("item", "shingle").agg(
        F.count("*").cast("int").alias("times")
    )
    tile_shingles = _explode_shingles(
        skew_join(candidates.select(*pair_keys).distinct(), tiles, "tile"), width
    )
    deltas = (
        skew_join(tile_shingles, counts, ["item", "shingle"])
        .groupBy(*pair_keys, "shingle", "times", "span")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .select("*", F.posexplode("places").alias("number", "place"))
        .selectExpr(
            *pair_keys,
            """stack(2,
                greatest(place - span, get(places, number - times)) + 1, length(shingle),
                place + 1, -length(shingle)
            ) AS (start, change)""",
        )
    )
    intersection_weight = F.sum("change").over(
        Window.partitionBy(*pair_keys).orderBy("start")
    )
    return (
        union_all(candidates, deltas)
        .withColumn("shared", intersection_weight)
        .where("change IS NULL")
        .withColumn(
            "similarity", F.expr("shared / (window_weight + item_weight - shared)")
        )
    )
