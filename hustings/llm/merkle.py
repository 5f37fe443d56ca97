"""Build a Merkle manifest of a dataset: a single root hash and an inclusion proof for each row.

Each group's rows form a tree, and the groups' subroots form a top-level tree. Each group is split
into aligned partitions whose leaves make up a whole subtree. In a butterfly exchange, partitions
whose indices differ in one digit then swap their current nodes, and each computes the common parent
hash independently. After the last digit, every partition has the root and all siblings on the path
to it, so no top-down pass is needed. The exchange involves only one row per partition.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import to_lists
from hustings.llm.batches import limit_arrow_batch_size
from hustings.llm.steps import stored_step
from hustings.operators.joins import skew_join
from hustings.operators.partitions import repartition_by_key
from hustings.operators.sequences import number_rows
from hustings.sources.scratch import LoopState, materialize, materialize_with

_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PARTITION_KEYS = ["tree", "part"]


@dataclass(frozen=True)
class TreeLayout:
    """The columns hashed into each leaf and the shape of the trees.

    A node has up to ``fanout`` children. A partition holds as many complete levels as fit within
    ``partition_leaves``; this setting does not affect the result.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 2
    partition_leaves: int = 4_096

    def __post_init__(self):
        if self.fanout < 2 or self.partition_leaves < 1:
            raise ValueError(
                "a node needs room for two children, and a partition for one leaf"
            )

    def height(self, node_count: int) -> int:
        """Return the number of levels needed to reduce ``node_count`` nodes to a single root."""
        return next(level for level in range(64) if self.fanout**level >= node_count)

    @property
    def partition_height(self) -> int:
        """The number of levels within a full partition."""
        return self.height(self.partition_leaves + 1) - 1


def leaf_digest(*fields: Column | str) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def build_manifest(
    documents: DataFrame, layout: TreeLayout = TreeLayout(), note: Column | None = None
) -> DataFrame:
    """Compute each row's ``leaf`` hash, group ``subroot``, ``root`` and inclusion ``proof``.

    Leaves are sorted by ``doc_id`` within a ``group``, and groups by their UTF-8 text; ``position``
    is a leaf's zero-based index in its group. A parent is the SHA-256 of its children's hex
    digests, even if it has only one child, but a single-node tree is its own root. A proof has one
    step per level, listing the siblings ``before`` and ``after`` the node. ``note`` is optional
    text stored alongside each leaf.

    Null ids and the null group sort first, and null and empty fields hash differently. Rows with
    the same id are ordered by leaf hash, and duplicate rows each get a leaf. Texts of any length
    are hashed in full before any shuffle. Other columns are ignored, and empty input produces
    empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    leaves = documents.select(
        F.struct(F.col(layout.group).cast("string").alias("name")).alias("group"),
        F.col("doc_id").cast("long"),
        leaf_digest(*layout.fields).alias("leaf"),
        F.lit(note).cast("string").alias("note"),
    )
    partitions = _partitions(leaves, layout)
    proofs_df = repartition_by_key(partitions, *_PARTITION_KEYS).join(
        _upper_proofs(partitions, layout), _PARTITION_KEYS
    )
    proofs_df = proofs_df.select(
        "group.name", "part", "parts", "leaves", "subroot", "root", "proof"
    )
    return proofs_df.mapInArrow(
        partial(_leaf_proofs, layout=layout),
        f"""doc_id long, leaf string, note string, group string, position long,
        subroot string, root string, proof {_PROOF_SCHEMA}""",
    )


def verify_proofs(entries: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
    """Add ``folded_root``, recomputed from each leaf and proof, and a ``verified`` flag."""
    computed_root = F.aggregate("proof", leaf, _parent)
    return entries.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("(folded_root = root) IS TRUE")
    )


def audit_dataset(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Compare a copy of a dataset with its manifest and a trusted ``root``, by ``doc_id``.

    An id's ``status`` is ``unlisted`` if it is not in the manifest, ``forged`` if any of its proofs
    fails verification, ``missing`` if it is not in the copy, ``altered`` if its row contents or
    counts differ, and ``intact`` otherwise. Null ids form one group, and other columns are ignored.
    """
    expected_df = verify_proofs(manifest.withColumn("root", F.lit(root)))
    actual_df = documents.select(
        F.col("doc_id").cast("long"), leaf_digest(*layout.fields).alias("leaf")
    )
    status_expr = """
        CASE
            WHEN sum(entries) = 0 THEN 'unlisted'
            WHEN NOT bool_and(verified) THEN 'forged'
            WHEN sum(copies) = 0 THEN 'missing'
            WHEN bool_or(entries != copies) THEN 'altered'
            ELSE 'intact'
        END AS status
    """
    return (
        expected_df.select("doc_id", "leaf", "verified")
        .unionByName(actual_df, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count("verified").alias("entries"),
            F.count_if(F.isnull("verified")).alias("copies"),
            F.bool_and("verified").alias("verified"),
        )
        .groupBy("doc_id")
        .agg(F.expr(status_expr))
    )


def _parent(node: Column, step: Column) -> Column:
    return F.sha2(F.concat(step["before"], node, step["after"]), 256)


@stored_step
def _partitions(leaves: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return one row per ``tree`` and ``part``, with its ``leaves`` and subtree root ``node``."""
    partition_size = layout.fanout**layout.partition_height
    numbered_df = number_rows(
        materialize(leaves), ["group.name", "doc_id", "leaf", "note"], "place"
    )
    groups_df = numbered_df.groupBy("group").agg(
        F.min("place").alias("first"),
        F.expr(f"(count(*) - 1) DIV {partition_size} + 1 AS parts"),
    )

    @F.arrow_udf("string")
    def compute_subtree_root(digests: pa.Array, partition_counts: pa.Array) -> pa.Array:
        subtrees = zip(digests.to_pylist(), partition_counts.to_pylist())
        return pa.array(
            [_hash_subtree_levels(*subtree, layout)[-1][0] for subtree in subtrees],
            pa.string(),
        )

    sorted_leaves = F.sort_array(F.collect_list(F.struct("doc_id", "leaf", "note")))
    return (
        skew_join(
            numbered_df,
            number_rows(groups_df, ["group.name"], "tree", first=0),
            "group",
        )
        .withColumn("part", F.expr(f"(place - first) DIV {partition_size}"))
        .repartition(*_PARTITION_KEYS)
        .groupBy(*_PARTITION_KEYS, "group", "parts")
        .agg(sorted_leaves.alias("leaves"))
        .withColumn("node", compute_subtree_root("leaves.leaf", "parts"))
    )


@stored_step
def _upper_proofs(partitions: DataFrame, layout: TreeLayout) -> DataFrame:
    """Compute each partition's ``subroot``, ``root`` and the ``proof`` for its subtree root."""
    state_df, (max_partitions, tree_count) = materialize_with(
        partitions.select(
            *_PARTITION_KEYS,
            "parts",
            "node",
            F.array().cast(_PROOF_SCHEMA).alias("proof"),
        ),
        F.expr("array(coalesce(max(parts), 0), coalesce(max(tree) + 1, 0))"),
    )
    state_df = _butterfly_exchange(
        state_df.withColumn("speaks", F.lit(True)),
        "part",
        ["tree"],
        max_partitions,
        layout,
    )
    # All partitions of a tree now hold the same node, so only the first needs to send it.
    state_df = state_df.withColumns(
        {
            "subroot": F.col("node"),
            "speaks": F.col("part") == 0,
            "trees": F.lit(tree_count).cast("long"),
        }
    )
    state_df = _butterfly_exchange(state_df, "tree", [], tree_count, layout)
    return state_df.select(
        *_PARTITION_KEYS, "subroot", F.col("node").alias("root"), "proof"
    )


def _butterfly_exchange(
    state_df: DataFrame,
    index_col: str,
    group_cols: list[str],
    max_size: int,
    layout: TreeLayout,
) -> DataFrame:
    """Run one exchange round per digit of ``index_col``; column ``{index_col}s`` is its cardinality.

    Empty partitions pad the index range to a power of the fanout. They participate like the others
    once they receive a node, so every partition has a peer even if the last subtree is incomplete.
    """
    fanout = layout.fanout
    size = F.col(f"{index_col}s")
    copy_ids = F.sequence(F.lit(0), F.when(F.col("speaks"), fanout - 1).otherwise(0))
    state_df = state_df.withColumn("copy", F.explode(copy_ids)).withColumns(
        {
            index_col: F.col(index_col) + F.col("copy") * size,
            "node": F.expr("if(copy = 0, node, NULL)"),
        }
    )
    loop_state = LoopState(state_df.sparkSession)
    columns = state_df.columns
    for stride in (fanout**level for level in range(layout.height(max_size))):
        digit = F.expr(f"{index_col} DIV {stride} % {fanout}")
        state_df = state_df.withColumns(
            {"digit": digit, "team": F.col(index_col) - digit * stride}
        )
        siblings_df = (
            state_df.where("speaks AND node IS NOT NULL")
            .groupBy(*group_cols, "team")
            .agg(F.sort_array(F.collect_list(F.struct("digit", "node"))).alias("heard"))
        )
        step = F.expr("""struct(
            array_join(filter(heard, offer -> offer.digit < digit).node, '') AS before,
            array_join(filter(heard, offer -> offer.digit > digit).node, '') AS after
        )""")
        next_level_df = skew_join(
            state_df, siblings_df, [*group_cols, "team"], "left", where=size > stride
        )
        next_level_df = next_level_df.withColumns(
            {
                "node": F.coalesce(F.sha2(F.array_join("heard.node", ""), 256), "node"),
                "proof": F.nvl2("heard", F.array_append("proof", step), "proof"),
            }
        )
        state_df, _ = loop_state.advance(next_level_df.select(*columns), F.count("*"))
    return state_df.where("copy = 0").drop("copy")


def _hash_subtree_levels(
    digests: list[str], partition_count: int, layout: TreeLayout
) -> list[list[str]]:
    """Hash each level of a partition's subtree, to full height if its tree has other partitions."""
    levels = [digests]
    for _ in range(
        layout.partition_height if partition_count > 1 else layout.height(len(digests))
    ):
        groups = _sibling_groups(levels[-1], layout.fanout)
        levels.append(
            [
                hashlib.sha256("".join(siblings).encode()).hexdigest()
                for siblings in groups
            ]
        )
    return levels


def _sibling_groups(nodes: list[str], fanout: int) -> Iterator[list[str]]:
    return (nodes[start : start + fanout] for start in range(0, len(nodes), fanout))


def _leaf_proofs(
    batches: Iterable[pa.RecordBatch], layout: TreeLayout
) -> Iterator[pa.RecordBatch]:
    """Build each leaf's proof from its steps within the subtree, followed by the partition's proof."""
    for partition in (row for batch in batches for row in batch.to_struct_array()):
        leaves = partition["leaves"].values
        leaf_indices = np.arange(len(leaves))
        steps = []
        step_indices = []
        levels = _hash_subtree_levels(
            leaves.field("leaf").to_pylist(), partition["parts"].as_py(), layout
        )
        for height, nodes in enumerate(levels[:-1]):
            step_indices.append(len(steps) + leaf_indices // layout.fanout**height)
            steps += [
                ("".join(siblings[:i]), "".join(siblings[i + 1 :]))
                for siblings in _sibling_groups(nodes, layout.fanout)
                for i in range(len(siblings))
            ]
        for step in partition["proof"].as_py():
            step_indices.append(np.full(len(leaves), len(steps)))
            steps.append((step["before"], step["after"]))
        proofs = pa.array(steps, _PROOF_STEP_TYPE).take(
            np.array(step_indices, np.int64).T.ravel()
        )
        offset = partition["part"].as_py() * layout.fanout**layout.partition_height
        yield pa.record_batch(
            {
                **{name: leaves.field(name) for name in ("doc_id", "leaf", "note")},
                "group": pa.repeat(partition["name"], len(leaves)),
                "position": offset + leaf_indices,
                "subroot": pa.repeat(partition["subroot"], len(leaves)),
                "root": pa.repeat(partition["root"], len(leaves)),
                "proof": to_lists(
                    proofs, len(step_indices) * np.arange(len(leaves) + 1)
                ),
            }
        )
