"""Graph algorithms over an edge DataFrame with ``source`` and ``target`` columns.

Each algorithm iterates joins and aggregations, keeping state in the shared checkpoint directory.
Messages to a node are combined before the shuffle and the edges of a hub are spread over many
tasks, so a node may have any degree.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import anti_join, skew_join
from hustings.operators.partitions import partitions_for
from hustings.operators.rows import union_all
from hustings.sources.scratch import LoopState, materialize, materialize_counted

_EDGE_COLUMNS = ("source", "target")
_EDGES_PER_PARTITION = 20_000
_LAYERS_PER_MERGE = 6
_MIN_NODE_BY_HASH_SQL = """
    min(least(
        struct(xxhash64({seed}, source) AS hash, source AS node),
        struct(xxhash64({seed}, target) AS hash, target AS node)
    )).node
"""

_Layer = tuple[DataFrame, int]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node and the size of its component.

    Each iteration contracts every node into the minimum of itself and its neighbours. Ordering by
    hash shrinks any graph, including long chains, by a constant factor, so the iteration count is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Alternate iterations use natural order, which collapses a star around a low node id at once.
    """
    remaining_edges = edges.where("source != target")
    label_mappings = []
    for iteration in count():
        remaining_edges, edge_count = materialize_counted(remaining_edges)
        if label_mappings and not edge_count:
            break
        label_sql = (
            _MIN_NODE_BY_HASH_SQL.format(seed=iteration)
            if iteration % 2
            else "min(least(source, target))"
        )
        neighbourhoods = _symmetrize_edges(remaining_edges).groupBy(
            F.col("source").alias("node")
        )
        label_mappings.append(
            materialize(neighbourhoods.agg(F.expr(label_sql).alias("label")))
        )
        for endpoint in _EDGE_COLUMNS:
            remaining_edges = _relabel(remaining_edges, endpoint, label_mappings[-1])
        remaining_edges = (
            remaining_edges.where("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "label", labels)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "label").drop("label")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    Edges are undirected, and ties go to the lowest origin. ``origins`` has a single column,
    ``node``. Leaves are pruned and chains contracted first, so the search takes one iteration per
    remaining branch node on the longest shortest path, rather than one per hop. Each iteration
    stores only its frontier: the nodes reached for the first time or by a better path.
    """
    initial_paths = origins.distinct().selectExpr("node", "0 AS hops", "node AS origin")
    frontier, size = materialize_counted(initial_paths)
    core_edges, leaf_edges, leaf_count = _prune_leaves(
        _symmetrize_edges(edges.where("source != target")), frontier
    )
    paths, path_count = _contract_chains(core_edges, frontier)
    state = LoopState(edges.sparkSession)
    layers = [(frontier, size)]
    with _partitioned_edge_propagator(
        union_all(paths, *leaf_edges), path_count + leaf_count
    ) as propagate:
        while size:
            candidates = propagate(frontier).selectExpr(
                "node", "hops + length AS hops", "origin"
            )
            candidates, _ = state.advance(
                _shortest_path_per_node(candidates), F.count("*")
            )
            frontier, size = materialize_counted(
                _filter_improved_paths(candidates, _union_layers(layers))
            )
            layers = _append_and_compact_layers(layers, frontier, size)
    return _shortest_path_per_node(_union_layers(layers))


def _shortest_path_per_node(paths: DataFrame) -> DataFrame:
    shortest_path = F.min(F.struct("hops", "origin")).alias("best")
    return paths.groupBy("node").agg(shortest_path).select("node", "best.*")


def _union_layers(layers: list[_Layer]) -> DataFrame:
    return union_all(*(df for df, _ in layers))


def _filter_improved_paths(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Keep the candidates that improve on every known path to their node.

    With few candidates, ``known_paths`` is only scanned, not shuffled.
    """
    matching_paths = known_paths.join(candidates.select("node"), "node", "left_semi")
    is_dominated = "node = rival.node AND (rival.hops, rival.origin) <= (hops, origin)"
    return candidates.join(
        matching_paths.select(F.struct("*").alias("rival")),
        F.expr(is_dominated),
        "left_anti",
    )


def _append_and_compact_layers(
    layers: list[_Layer], df: DataFrame, size: int
) -> list[_Layer]:
    """Append a materialized layer, and compact the newest layers once enough are similar in size.

    Size-tiered compaction keeps both the layer count and the write amplification logarithmic.
    """
    layers = [*layers, (df, size)] if size else layers
    start, total_size = len(layers) - 1, size
    while start and layers[start - 1][1] <= 2 * total_size:
        start, total_size = start - 1, total_size + layers[start - 1][1]
    if len(layers) - start < _LAYERS_PER_MERGE:
        return layers
    return [
        *layers[:start],
        materialize_counted(_shortest_path_per_node(_union_layers(layers[start:]))),
    ]


def _prune_leaves(
    edges: DataFrame, protected_nodes: DataFrame
) -> tuple[DataFrame, list[DataFrame], int]:
    """Prune leaves not in ``protected_nodes`` while each pass shrinks the graph by at least 10%.

    Returns the remaining edges, the edges leading to pruned leaves, and the pruned leaf count.
    """
    (core_edges, edge_count), leaf_edges, pruned_count = (
        materialize_counted(edges.distinct()),
        [],
        0,
    )
    while edge_count:
        leaves = (
            core_edges.groupBy(F.col("source").alias("node")).count().where("count = 1")
        )
        leaves, leaf_count = materialize_counted(
            anti_join(leaves, protected_nodes, "node").select("node")
        )
        if 20 * leaf_count < edge_count:
            break
        outgoing_edges = skew_join(
            core_edges, leaves.toDF("source"), "source", "left_anti"
        )
        edges_to_leaves = skew_join(
            outgoing_edges, leaves.toDF("target"), "target", "left_semi"
        )
        internal_edges = skew_join(
            outgoing_edges, leaves.toDF("target"), "target", "left_anti"
        )
        leaf_edges.append(edges_to_leaves.withColumn("length", F.lit(1)))
        (core_edges, edge_count), pruned_count = (
            materialize_counted(internal_edges),
            pruned_count + leaf_count,
        )
    return core_edges, leaf_edges, pruned_count


def _contract_chains(
    edges: DataFrame, protected_nodes: DataFrame
) -> tuple[DataFrame, int]:
    """Extend each edge backwards until its source is a branch node, a leaf or a protected node.

    Returns the edges with their ``length``, and the edge count. Each edge tracks the node ``after``
    its source and the one ``before`` its target, so it can be joined to the path entering its
    source from the other side. Path lengths double on each iteration (pointer jumping).
    """
    chain_nodes = (
        edges.groupBy(F.col("source").alias("node")).count().where("count = 2")
    )
    chain_nodes = anti_join(chain_nodes, protected_nodes, "node").selectExpr(
        "node AS source", "true AS open"
    )
    paths = skew_join(edges, chain_nodes, "source", "left").selectExpr(
        *_EDGE_COLUMNS,
        "1 AS length",
        "target AS after",
        "source AS before",
        "open IS TRUE AS open",
    )
    state = LoopState(edges.sparkSession)
    counts_expr = F.array(F.count_if("open"), F.count("*"))
    paths, (open_count, total_count) = state.advance(paths, counts_expr)
    previous_open_count = None
    # If an iteration closes no paths, the open ones all lie on cycles unreachable from a protected node.
    while open_count not in (0, previous_open_count):
        incoming_paths = paths.select(
            F.col("target").alias("source"), F.struct("*").alias("lead")
        )
        extended_paths = skew_join(
            paths.where("open"),
            incoming_paths,
            "source",
            where=F.expr("lead.before != after"),
        ).selectExpr(
            "lead.source",
            "target",
            "length + lead.length AS length",
            "lead.after",
            "before",
            "lead.open",
        )
        previous_open_count = open_count
        paths, (open_count, _) = state.advance(
            union_all(paths.where("NOT open"), extended_paths), counts_expr
        )
    return (
        paths.where("NOT open").select(*_EDGE_COLUMNS, "length"),
        total_count - open_count,
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and its PageRank ``score`` after ``iterations``.

    ``edges`` must not contain duplicates. Rank lost to damping or dangling nodes in an iteration
    is redistributed evenly across all nodes.
    """
    edges, edge_count = materialize_counted(edges)
    nodes, node_count = materialize_counted(
        edges.selectExpr(
            "stack(2, source, 1, 0, target, 0, 1) AS (node, outgoing, incoming)"
        )
        .groupBy("node")
        .agg(
            F.sum("outgoing").alias("out_degree"), F.sum("incoming").alias("in_degree")
        )
    )
    weighted_edges = union_all(
        skew_join(
            edges, nodes.withColumnRenamed("node", "source"), "source"
        ).selectExpr(*_EDGE_COLUMNS, f"{damping}D / out_degree AS share"),
        # Zero-weight self-loops keep nodes with no incoming edges in the scores.
        nodes.where("in_degree = 0").selectExpr(
            "node AS source", "node AS target", "0D AS share"
        ),
    )

    def redistribute_rank(
        raw_scores: DataFrame, total_score: float | None
    ) -> DataFrame:
        residual_per_node = (1 - (total_score or 0)) / max(node_count, 1)
        return raw_scores.selectExpr("node", f"score + {residual_per_node!r}D AS score")

    state = LoopState(edges.sparkSession)
    scores = redistribute_rank(nodes.selectExpr("node", "0D AS score"), 0)
    with _partitioned_edge_propagator(
        materialize(weighted_edges), edge_count
    ) as propagate:
        for _ in range(iterations):
            raw_scores = (
                propagate(scores)
                .groupBy("node")
                .agg(F.expr("sum(score * share) AS score"))
            )
            scores = redistribute_rank(*state.advance(raw_scores, F.sum("score")))
    return scores.join(nodes.select("node", "in_degree"), "node")


@contextmanager
def _partitioned_edge_propagator(
    edges: DataFrame, edge_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition materialized edges once, and yield a function that propagates messages along them.

    The function sends each message to every target of its ``node``, shuffling only the messages.
    A hub is a source with more edges than the average partition, so there are fewer hubs than
    partitions. A hub's edges are salted and its message is replicated to every salt.
    """
    num_partitions = partitions_for(
        edges.sparkSession, edge_count, _EDGES_PER_PARTITION
    )
    degrees = edges.groupBy("source").count()
    hubs = [
        row.source
        for row in degrees.where(F.col("count") > edge_count / num_partitions).collect()
    ]
    num_salts = F.when(F.col("source").isin(hubs), 4 * num_partitions).otherwise(1)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    join_keys = ["source", "salt"] if hubs else ["source"]
    salted_edges = edges.withColumn("salt", F.pmod(F.hash("target"), num_salts))
    salted_edges = (
        salted_edges.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def propagate(messages: DataFrame) -> DataFrame:
        messages = messages.withColumnRenamed("node", "source")
        messages = messages.withColumn("salt", exploded_salts) if hubs else messages
        return salted_edges.join(messages, join_keys).withColumnRenamed(
            "target", "node"
        )

    try:
        salted_edges.count()
        yield propagate
    finally:
        salted_edges.unpersist()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from ``labels``, if it has one."""
    lookup_df = labels.selectExpr(f"node AS {column}", "label AS _label")
    joined_df = skew_join(df, lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
