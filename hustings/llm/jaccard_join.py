"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into one shingle set. Prune sets whose overlap with the union of all
   other sets is too small to reach the threshold with any of them.
2. Partition the remaining sets into bounded-size blocks, co-locating similar sets. Self-join each
   block through a segment index (see ``segments``) to find clusters of near-duplicates (families).
3. Build a global index of segments and one-deletion neighbourhoods. Each set probes the posting
   lists with the fewest sets from outside its family.
4. Replicate each set to the blocks where a probe matches such a set. Look up its candidates there
   and verify them exactly, skipping those it is already known to be connected to.
5. Emit a spanning forest per block, never all pairs, and merge the forests.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    from_lists,
    list_sums,
    matches,
    mix64,
    numbered,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from hustings.llm.batches import BATCH_BYTES, SLICE_BYTES, map_texts, cogroup_in_batches
from hustings.llm.documents import document_key, select_distinct_documents, text_sha256
from hustings.llm.postings import (
    RecordLayout,
    Records,
    bucket_count,
    assign_buckets,
    reduce_buckets,
    salt_repeated_keys,
    with_lowest_owner,
)
from hustings.llm.segments import Segmentation
from hustings.llm.shingles import hashed_shingles, numbered_shingles
from hustings.llm.steps import stored_step
from hustings.operators.graphs import connected_components
from hustings.operators.joins import skew_join
from hustings.operators.partitions import repartition_by_key
from hustings.sources.scratch import materialize, materialize_with

_SHINGLES = RecordLayout(key=4, owner=8)
_POSTING_LISTS = RecordLayout(key=8, home=4, family=8, length=4)
_LOOKUPS = RecordLayout(key=8, set_id=8, family=8, unit=4)
_EDGE_SCHEMA = "source long, target long, links long"
_INDEX_BYTES_PER_SHINGLE = 32
_NUM_MINHASHES = 4
_GUESTS_PER_PART = 8
_INITIAL_ATTEMPTS = 4
# Smaller trees have too few pairs to be worth indexing separately, so they are assigned family 0.
_SETS_PER_FAMILY = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two texts match if their Jaccard similarity is at least ``percent``.

    ``block_shingles`` is the approximate shingle count per block; it does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    block_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")


@stored_step
def similarity_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Label each row with the minimum ``doc_id`` in its connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``text_sha256``. Texts are tokenised on
    ASCII whitespace, with A to Z lowercased. They are never truncated, and a text shorter than the
    shingle size forms a single shingle.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches. Components
    are unchanged, but every pair in a family is then verified, which is quadratic in family size.

    Texts that are null or have no words match nothing. Duplicate rows match each other, and rows
    that share only an id are separate documents. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    documents = documents.withColumns(
        {"text_sha256": text_sha256(), "owner": F.xxhash64("text")}
    )
    signatures, total_bytes = materialize_with(
        _compute_signatures(documents, similarity), F.sum("bytes")
    )
    distinct_texts = materialize(
        signatures.where("size > 0")
        .groupBy("text_sha256", "owner", "size", "min_hashes")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    overlap_bounds = _shared_counts(
        documents, similarity, bucket_count(documents, total_bytes or 0)
    )
    candidates = distinct_texts.join(overlap_bounds, "owner").where(
        f"100 * shared >= {similarity.percent} * size"
    )
    candidates, total_shingles = materialize_with(
        candidates, F.coalesce(F.sum("size"), F.lit(0))
    )
    sets = _in_blocks(candidates, documents, total_shingles, similarity, count_links)
    buckets = bucket_count(documents, total_shingles * _INDEX_BYTES_PER_SHINGLE)
    index = materialize(_build_index(sets, buckets, similarity))
    probes = _probes(sets, index, buckets, similarity)
    clusters = _assign_clusters(
        sets, _links(sets, index, probes, similarity, count_links)
    )
    assignments = distinct_texts.join(clusters, "text_sha256", "left").selectExpr(
        "text_sha256",
        "coalesce(component_id, doc_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return skew_join(signatures, assignments, "text_sha256", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "text_sha256",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum ``doc_id`` per similarity group.

    If that id has several distinct texts, one row is kept for each. One row is also kept for each
    id with a null or empty text. All columns are preserved, and empty input produces empty output.
    """
    groups = similarity_groups(documents, similarity)
    return select_distinct_documents(documents, groups.where("doc_id <=> component_id"))


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace each text with its shingle set ``size`` and MinHash signature (``min_hashes``)."""

    def compute_batch_signatures(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = hashed_shingles(rows["text"], similarity.shingle_words)
        non_empty, minima = np.diff(offsets) > 0, []
        for _ in range(_NUM_MINHASHES):
            hashes = mix64(hashes)
            minima.append(
                np.minimum.reduceat(hashes.view(np.int64), offsets[:-1][non_empty])
            )
        min_hashes = to_lists(
            np.column_stack(minima).ravel(),
            _NUM_MINHASHES * lengths_to_offsets(non_empty),
        )
        rows_with_size = rows.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        return rows_with_size.append_column("min_hashes", min_hashes)

    return map_texts(
        documents.withColumn("bytes", F.octet_length("text")),
        compute_batch_signatures,
        "doc_id long, text_sha256 string, owner long, bytes int, size long, min_hashes array<long>",
    )


@stored_step
def _shared_counts(
    documents: DataFrame, similarity: SimilarityConfig, buckets: int
) -> DataFrame:
    """Compute an upper bound on the number of shingles each text shares with other texts."""

    def build_postings(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.take(np.unique(rows["owner"].to_numpy(), return_index=True)[1])
        hashes, offsets = hashed_shingles(rows["text"], similarity.shingle_words)
        owners = np.repeat(rows["owner"].to_numpy(), np.diff(offsets))
        selected, keys = salt_repeated_keys(hashes, owners)
        return _SHINGLES.pack(
            assign_buckets(keys, buckets), key=keys, owner=owners[selected]
        )

    def count_shared_shingles(
        _: int, bucket: Iterator[Records]
    ) -> Iterator[pa.RecordBatch]:
        for records, min_owner_indices in with_lowest_owner(bucket):
            owners = records["owner"]
            is_shared = np.zeros(len(min_owner_indices), bool)
            is_shared[min_owner_indices[owners != owners[min_owner_indices]]] = True
            shared_postings = pa.table(records).filter(is_shared[min_owner_indices])
            counts = shared_postings.group_by("owner", use_threads=False).aggregate(
                [("key", "count")]
            )
            yield from counts.rename_columns({"key_count": "shared"}).to_batches()

    texts = documents.select("owner", "text")
    packed_postings = map_texts(
        texts, build_postings, _SHINGLES.schema, 2 * SLICE_BYTES
    )
    partial_counts = reduce_buckets(
        _SHINGLES, packed_postings, count_shared_shingles, "owner long, shared long"
    )
    return partial_counts.groupBy("owner").agg(F.sum("shared").alias("shared"))


@stored_step
def _in_blocks(
    sets: DataFrame,
    documents: DataFrame,
    shingles: int,
    similarity: SimilarityConfig,
    apart: bool,
) -> DataFrame:
    """Add ``set_id``, ``text``, ``block``, ``tree`` and ``family`` to each set and partition by block.

    Sets in the same tree are known to be connected. If ``apart`` is true, each gets its own tree.
    """
    set_metadata = sets.select(
        document_key().alias("key"), "size", "copies", "min_hashes"
    )
    keyed_documents = documents.withColumn("key", document_key())
    sets_with_text = skew_join(
        keyed_documents, materialize(set_metadata), "key"
    ).dropDuplicates(["key"])
    sets_with_text = repartition_by_key(sets_with_text, "key").drop("key", "owner")
    sets = materialize(
        sets_with_text.withColumn("set_id", F.monotonically_increasing_id())
    )
    labels = sets.selectExpr(
        "set_id", "size", "min_hashes", "set_id AS tree", "0L AS family"
    )
    if not apart:
        components = _first_trees(
            sets.join(_assign_blocks(labels, shingles, similarity), "set_id"),
            similarity,
        )
        family = F.when(
            F.col("members") >= _SETS_PER_FAMILY, F.col("component") + 1
        ).otherwise(0)
        label_updates = {"tree": F.coalesce("component", "tree"), "family": family}
        labels = materialize(
            labels.join(components, "set_id", "left").withColumns(label_updates)
        )
    block_assignments = _assign_blocks(labels, shingles, similarity).drop("hosts")
    sets_with_block = sets.drop("min_hashes").join(block_assignments, "set_id")
    return repartition_by_key(sets_with_block, "block").sortWithinPartitions("block")


def _assign_blocks(
    sets: DataFrame, shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set a primary ``block`` and the blocks it may be replicated to (``hosts``).

    The blocking key is the set's most common MinHash within its family, weighted by set size, so
    near-duplicates occupy few blocks. Keys that exceed half a block are salted into partitions,
    and a sample of their sets is replicated to a second partition to connect the partitions.
    """
    capacity = similarity.block_shingles
    num_partitions = F.ceil(2 * F.col("weight") / capacity)

    def compute_block_id(salt: Column) -> Column:
        return F.pmod(
            F.xxhash64("anchor", F.pmod(salt, num_partitions)),
            F.lit(1 + shingles // capacity),
        )

    blocking_keys = sets.withColumn("anchor", F.explode("min_hashes"))
    blocking_keys = blocking_keys.withColumn("anchor", F.xxhash64("anchor", "family"))
    key_weights = blocking_keys.groupBy("anchor").agg(F.sum("size").alias("weight"))
    sample_hash = F.pmod(F.xxhash64("anchor", "set_id"), F.lit(capacity))
    should_replicate = (num_partitions > 1) & (
        sample_hash < 2 * _GUESTS_PER_PART * F.col("size")
    )
    candidate_block = F.struct(
        "weight", "anchor", compute_block_id(F.xxhash64("set_id")).alias("block")
    )
    replica_block = F.when(
        should_replicate, compute_block_id(F.xxhash64("set_id", "anchor"))
    )
    return materialize(
        skew_join(blocking_keys, key_weights, "anchor")
        .groupBy("set_id", "tree", "family")
        .agg(
            F.max(candidate_block)["block"].alias("block"),
            F.collect_set(replica_block).alias("hosts"),
        )
    )


@stored_step
def _first_trees(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Self-join each block and return each matched set's ``component`` and its size (``members``).

    Matches missed here are found later through the global index.
    """
    segmentation = Segmentation(similarity.percent)

    def self_join_block(block: pa.Table) -> pa.Table:
        rows = pa.concat_batches(block.to_batches())
        shingles = hashed_shingles(rows["text"], similarity.shingle_words)
        candidates = _candidates(
            shingles, segmentation.filled_segments(*shingles), segmentation
        )
        return pa.table(
            _verify_candidates(
                rows, enumerate(candidates), similarity, count_links=False
            )
        )

    block_expr = "explode(array_union(array(block), hosts)) AS block"
    rows = sets.selectExpr(block_expr, "set_id", "tree", "copies", "text")
    edges = (
        repartition_by_key(rows, "block")
        .groupBy("block")
        .applyInArrow(self_join_block, _EDGE_SCHEMA)
    )
    components = connected_components(edges.drop("links"))
    return components.selectExpr("node AS set_id", "component", "size AS members")


def _build_index(
    sets: DataFrame, buckets: int, similarity: SimilarityConfig
) -> DataFrame:
    """Build a packed index of posting list lengths by key, block (``home``) and family."""

    def count_postings(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingles = hashed_shingles(rows["text"], similarity.shingle_words)
        row_indices, keys = Segmentation(similarity.percent).index_keys(*shingles)
        block_ids = rows["block"].to_numpy()
        families = rows["family"].to_numpy()
        codes, first_indices = numbered(
            keys + mix64(mix64(block_ids) + families.view(np.uint64))[row_indices]
        )
        keys = keys[first_indices]
        row_indices = row_indices[first_indices]
        fields = {
            "home": block_ids[row_indices],
            "family": families[row_indices],
            "length": np.bincount(codes),
        }
        return _POSTING_LISTS.pack(assign_buckets(keys, buckets), key=keys, **fields)

    return map_texts(
        sets.select("block", "family", "text"), count_postings, _POSTING_LISTS.schema
    )


@stored_step
def _probes(
    sets: DataFrame, index: DataFrame, buckets: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's required probe keys, keeping only those that match outside its family."""
    segmentation = Segmentation(similarity.percent)

    def build_lookups(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingles = hashed_shingles(rows["text"], similarity.shingle_words)
        row_indices, units, keys = segmentation.lookups(*shingles)
        fields = {
            name: rows[name].to_numpy()[row_indices] for name in ("set_id", "family")
        }
        return _LOOKUPS.pack(
            assign_buckets(keys, buckets), key=keys, unit=units, **fields
        )

    def select_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lookups, offsets = from_lists(rows["offers"])
            units, keys, costs = (field.to_numpy() for field in lookups.flatten())
            is_selected = np.zeros(len(keys), bool)
            for size, (start, end) in zip(rows["size"].to_pylist(), pairwise(offsets)):
                is_selected[start:end] = segmentation.allocate(
                    size, units[start:end], costs[start:end]
                )
            probe_rows = rows.select(["set_id", "family"]).take(
                parent_indices(offsets)[is_selected]
            )
            columns = [
                keys[is_selected],
                assign_buckets(keys[is_selected].view(np.uint64), buckets),
            ]
            yield pa.record_batch(
                probe_rows.columns + columns, ["set_id", "family", "key", "bucket"]
            )

    candidate_lookups = map_texts(
        sets.select("set_id", "family", "text"), build_lookups, _LOOKUPS.schema
    )
    cost_schema = "key long, set_id long, unit long, cost long"
    lookup_costs = cogroup_in_batches(
        index,
        candidate_lookups,
        "bucket",
        _estimate_lookup_costs,
        cost_schema,
        BATCH_BYTES,
    )
    return (
        repartition_by_key(lookup_costs, "set_id")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("unit", "key", "cost")).alias("offers"))
        .join(sets.select("set_id", "family", "size"), "set_id")
        .mapInArrow(select_probes, "set_id long, family long, key long, bucket long")
    )


def _estimate_lookup_costs(
    index: pa.RecordBatch, lookups: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the ``cost`` of each lookup and return those with a positive cost.

    The cost is the number of matching sets, excluding the probing set and its family.
    """
    posting_lists = _POSTING_LISTS.unpack(index)
    queries = _LOOKUPS.unpack(lookups)
    posting_indices = np.flatnonzero(posting_lists["family"])
    query_indices = np.flatnonzero(queries["family"])
    # Exclude self-matches: a set appears in the posting list of each of its full segments.
    excluded_counts = (queries["unit"] % 2 == 0).astype(np.int64)
    excluded_counts[query_indices] = _posting_list_lengths(
        _family_keys(posting_lists, posting_indices),
        posting_lists["length"][posting_indices],
        _family_keys(queries, query_indices),
    )
    costs = (
        _posting_list_lengths(
            posting_lists["key"], posting_lists["length"], queries["key"]
        )
        - excluded_counts
    )
    return (
        pa.record_batch({**queries, "cost": costs})
        .drop_columns("family")
        .filter(costs > 0)
    )


def _family_keys(records: Records, indices: np.ndarray) -> np.ndarray:
    return records["key"][indices].view(np.uint64) + mix64(records["family"][indices])


def _posting_list_lengths(
    keys: np.ndarray, lengths: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    codes, _ = numbered(np.append(keys, query_keys))
    index_codes, query_codes = np.split(codes, [len(keys)])
    return np.bincount(index_codes, lengths, len(codes))[query_codes].astype(np.int64)


def _probed_blocks(index: pa.RecordBatch, probes: pa.RecordBatch) -> pa.RecordBatch:
    """Return each ``block`` where a probe ``key`` matches a set outside the probing ``family``."""
    posting_lists = pa.record_batch(_POSTING_LISTS.unpack(index))
    probe_keys = probes["probed"]
    posting_lists = posting_lists.filter(
        pc.is_in(posting_lists["key"], probe_keys)
    ).sort_by("key")
    probe_indices, posting_indices = matches(
        posting_lists["key"].to_numpy(), probe_keys.to_numpy()
    )
    families = probes["asker"].to_numpy()[probe_indices]
    posting_lists = posting_lists.take(posting_indices)
    blocks = pa.record_batch(
        {
            "key": posting_lists["key"],
            "family": families,
            "block": posting_lists["home"],
        }
    )
    return blocks.filter(
        (families == 0) | (families != posting_lists["family"].to_numpy())
    )


@stored_step
def _links(
    sets: DataFrame,
    index: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Replicate each set to the blocks its probes match and run ``_verify_candidates`` per block."""

    def probe_block(
        block_rows: pa.RecordBatch, probe_rows: pa.RecordBatch
    ) -> pa.RecordBatch:
        shingles = hashed_shingles(block_rows["text"], similarity.shingle_words)
        keys, offsets = from_lists(probe_rows["keys"])
        probe_keys = keys.to_numpy().view(np.uint64), offsets
        candidates = _candidates(shingles, probe_keys, Segmentation(similarity.percent))
        rows = pa.concat_batches([block_rows, probe_rows])
        return _verify_candidates(
            rows, enumerate(candidates, len(block_rows)), similarity, count_links
        )

    distinct_probes = probes.selectExpr(
        "bucket", "key AS probed", "family AS asker"
    ).distinct()
    matched_blocks = cogroup_in_batches(
        index,
        distinct_probes,
        "bucket",
        _probed_blocks,
        "key long, family long, block long",
    )
    block_probes = (
        skew_join(probes, matched_blocks.distinct(), ["key", "family"])
        .groupBy("set_id", "block")
        .agg(F.collect_list("key").alias("keys"))
    )
    block_sets = sets.select("block", "set_id", "tree", "copies", "text")
    return cogroup_in_batches(
        block_sets,
        block_probes.join(block_sets.drop("block"), "set_id"),
        "block",
        probe_block,
        _EDGE_SCHEMA,
    )


def _verify_candidates(
    rows: pa.RecordBatch,
    candidates: Iterable[tuple[int, np.ndarray]],
    similarity: SimilarityConfig,
    count_links: bool,
) -> pa.RecordBatch:
    """Check each row's exact Jaccard similarity to the candidates that precede it by size and id.

    Returns edges between trees, from ``source`` to ``target``. Candidates are verified in growing
    batches, skipping those already in the row's tree. With ``count_links``, all are verified, and
    additional rows with a null ``target`` hold each set's match count in ``links``.
    """
    set_ids = rows["set_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    shingles, offsets = numbered_shingles(rows["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    in_current_set = np.zeros(len(shingles), bool)
    percent = similarity.percent
    link_counts = np.zeros(len(rows), np.int64)
    tree_ids = rows["tree"].to_numpy().copy()
    edges = []
    for row, pending in candidates:
        size = sizes[row]
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        precedes_row = (sizes[pending] < size) | (sizes[pending] == size) & (
            set_ids[pending] < set_ids[row]
        )
        pending = pending[precedes_row & (100 * sizes[pending] >= percent * size)]
        in_current_set[row_shingles], batch_size = True, (
            len(pending) if count_links else _INITIAL_ATTEMPTS
        )
        while len(
            pending := pending[count_links | (tree_ids[pending] != tree_ids[row])]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            is_shared = in_current_set[
                shingles[concat_ranges(offsets[batch], sizes[batch])]
            ]
            intersection_sizes = list_sums(is_shared, lengths_to_offsets(sizes[batch]))
            matched = batch[
                100 * intersection_sizes
                >= percent * (size + sizes[batch] - intersection_sizes)
            ]
            if count_links:
                link_counts[matched] += copies[row]
                link_counts[row] += copies[matched].sum()
            root, *trees_to_merge = np.unique(
                np.append(tree_ids[matched], tree_ids[row])
            )
            if trees_to_merge:
                tree_ids[np.isin(tree_ids, trees_to_merge)] = root
                edges += [(tree, root) for tree in trees_to_merge]
        in_current_set[row_shingles] = False
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    linked_indices = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "source": np.append(sources, set_ids[linked_indices]),
            "target": pa.concat_arrays(
                [pa.array(targets), pa.nulls(len(linked_indices), pa.int64())]
            ),
            "links": np.append(np.zeros_like(sources), link_counts[linked_indices]),
        }
    )


def _candidates(
    shingles: tuple[np.ndarray, np.ndarray],
    probes: tuple[np.ndarray, np.ndarray],
    segmentation: Segmentation,
) -> Iterator[np.ndarray]:
    """Index the sets and yield candidate indices for each probe key list, by descending hit count."""
    set_indices, keys = segmentation.index_keys(*shingles)
    order = np.argsort(keys)
    set_indices = set_indices[order]
    keys = keys[order]
    probe_keys, offsets = probes
    for row_keys in np.split(probe_keys, offsets[1:-1]):
        hit_counts = np.bincount(set_indices[matches(keys, row_keys)[1]])
        candidate_indices = np.flatnonzero(hit_counts)
        yield candidate_indices[np.argsort(-hit_counts[candidate_indices])]


def _assign_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Label each text with its component's minimum ``doc_id`` and, if counted, its ``links``."""
    components = connected_components(links.where("target IS NOT NULL").drop("links"))
    link_counts = links.groupBy(F.col("source").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    nodes = sets.selectExpr("set_id", "tree AS node", "text_sha256", "doc_id")
    nodes = skew_join(
        nodes.join(link_counts, "set_id", "left"), components, "node", "left"
    )
    labelled_nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(labelled_nodes, component_ids, "component").select(
        "text_sha256", "component_id", "links"
    )
