"""Tests comparing the Merkle manifest with reference trees built in memory."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hustings.llm.merkle import TreeLayout, audit_dataset, build_manifest, verify_proofs
from hustings.llm.tables import SCHEMAS
from hustings.sources.scratch import materialize
from tests.llm.corpora import make_edge_case_documents
from tests.support import assert_rows, make_df, collect_tuples


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    """Return the Merkle leaf hash of a document row."""
    values = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(nodes: list[str], fanout: int) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each node's inclusion proof (left and right siblings per level)."""
    proofs, stride = [()] * len(nodes), 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for position, proof in enumerate(proofs):
            parent, offset = divmod(position // stride, fanout)
            step = "".join(sibling_groups[parent][:offset]), "".join(
                sibling_groups[parent][offset + 1 :]
            )
            proofs[position] = (*proof, step)
        nodes, stride = [
            digest(*siblings) for siblings in sibling_groups
        ], stride * fanout
    return nodes[0], proofs


def brute_force_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return the id, group, position, leaf, subroot, root and proof of every row."""

    def sort_key(row: tuple) -> tuple:
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            compute_leaf_hash(*row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        build_reference_tree([compute_leaf_hash(*row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = (
        build_reference_tree([subroot for subroot, _ in trees], fanout)
        if rows
        else (None, [])
    )
    return [
        (
            row[0],
            row[2],
            position,
            compute_leaf_hash(*row),
            subroot,
            root,
            leaf_proofs[position] + subroot_proof,
        )
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]


def make_dataset_df(spark, rows: list[tuple]):
    documents_df = make_df(spark, SCHEMAS["documents"], rows).repartition(3)
    conflicting_columns = (
        "group leaf name node note part parts place proof root tree".split()
    )
    return documents_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("own")))


def make_grouped_rows(*sizes: int) -> list[tuple]:
    langs = [
        f"l{group_index}" for group_index, size in enumerate(sizes) for _ in range(size)
    ]
    return [
        (n * 37 % 1009 - 500, f"text {n}", lang, "web", n)
        for n, lang in enumerate(langs)
    ]


def assert_matches_brute_force(spark, rows: list[tuple], layout: TreeLayout) -> None:
    verified_df = verify_proofs(build_manifest(make_dataset_df(spark, rows), layout))
    columns = "doc_id group position leaf subroot root proof verified".split()
    actual = [
        (*values, tuple(tuple(step.values()) for step in proof), verified)
        for *values, proof, verified in collect_tuples(verified_df.select(*columns))
    ]
    assert_rows(
        actual, [(*entry, True) for entry in brute_force_manifest(rows, layout.fanout)]
    )


@pytest.mark.parametrize(
    ("fanout", "partition_leaves"), [(2, 4), (2, 4_096), (3, 1), (5, 7)]
)
def test_partially_filled_trees_with_varying_fanout(
    spark, many_partitions, fanout, partition_leaves
):
    rows = make_grouped_rows(1, 2, 3, 4, 5, 8, 9, 16, 17, 26, 28)
    assert_matches_brute_force(
        spark, rows, TreeLayout(fanout=fanout, partition_leaves=partition_leaves)
    )


@pytest.mark.parametrize("sizes", [(), (1,), (5,)])
def test_empty_single_row_and_single_group_inputs(spark, sizes):
    assert_matches_brute_force(
        spark, make_grouped_rows(*sizes), TreeLayout(partition_leaves=2)
    )


def test_edge_case_rows_and_group_ordering(spark):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_documents()
    ]
    rows += [(1, "-", lang, "", 0) for lang in ("", "-", "Z", "a", "é", "\uffff", "😀")]
    assert_matches_brute_force(spark, rows, TreeLayout(partition_leaves=4))


def test_audit_reports_status_of_each_document(spark):
    rows = [(n, f"text {n}", "en", "web", 6) for n in range(6)] + [
        (None, None, None, None, None)
    ]
    manifest_df = materialize(build_manifest(make_dataset_df(spark, rows)))
    altered = (1, "text 1!", "en", "web", 6)
    forged = (4, "planted", "en", "web", 7)
    modified_rows = [
        rows[0],
        altered,
        rows[3],
        rows[3],
        forged,
        *rows[5:],
        (9, "new", "en", "web", 3),
    ]
    tampered_manifest_df = manifest_df.replace(
        compute_leaf_hash(*rows[4]), compute_leaf_hash(*forged), "leaf"
    )
    audit_df = audit_dataset(
        make_dataset_df(spark, modified_rows),
        tampered_manifest_df,
        manifest_df.first().root,
    )
    expected = ["intact", "altered", "missing", "altered", "forged", "intact"]
    assert_rows(audit_df, [*enumerate(expected), (None, "intact"), (9, "unlisted")])


def test_rejects_fanout_below_two():
    with pytest.raises(ValueError, match="two children"):
        TreeLayout(fanout=1)
