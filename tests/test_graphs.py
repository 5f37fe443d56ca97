"""Tests comparing graph algorithms and queries with brute-force reference implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise
from threading import current_thread, main_thread

import pytest

from hustings.operators import graphs
from hustings.plans.contacts.queries import (
    contact_hops_to_mp,
    duplicate_contact_clusters,
)
from hustings.plans.posts.queries import mention_influence_rank
from hustings.sources import scratch
from tests.odd_tables import MP
from tests.support import assert_rows, make_df, fetch_sql_rows

EDGE_SCHEMA = "source bigint, target bigint"
DATASETS = ["sf0.01", "odd"]


@pytest.fixture(params=DATASETS)
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(scope="module", autouse=True)
def rows_of(start_queries):
    queries = [mention_influence_rank, contact_hops_to_mp, duplicate_contact_clusters]
    return start_queries(queries, DATASETS)


def reference_nearest_origins(edges, origins) -> dict:
    """Map each reachable node to (hops, nearest origin) by relaxing edges until convergence."""
    nearest = {origin: (0, origin) for origin in origins}
    undirected_edges = [*edges, *(edge[::-1] for edge in edges)]
    while True:
        previous = dict(nearest)
        for source, target in undirected_edges:
            if source in nearest:
                candidate = (nearest[source][0] + 1, nearest[source][1])
                nearest[target] = min(nearest.get(target, candidate), candidate)
        if nearest == previous:
            return nearest


def reference_connected_components(edges) -> list[tuple]:
    component_by_node = {}
    for node in sorted({node for edge in edges if edge[0] != edge[1] for node in edge}):
        if node not in component_by_node:
            reachable = reference_nearest_origins(edges, [node])
            component_by_node |= dict.fromkeys(reachable, (node, len(reachable)))
    return [(node, *component) for node, component in component_by_node.items()]


def reference_pagerank(edges, iterations: int = 20) -> dict:
    adjacency = {node: [] for edge in edges for node in edge}
    for source, target in edges:
        adjacency[source].append(target)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        next_scores = dict.fromkeys(
            adjacency, (0.15 + 0.85 * dangling_mass) / len(adjacency)
        )
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / len(adjacency[source])
        scores = next_scores
    return scores


def test_connected_components_with_long_chain_star_and_self_loops(spark):
    chain = list(pairwise([*random.Random(1).sample(range(75), 75), *range(75, 150)]))
    edges = [
        *chain,
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (900, 900),
        (901, 902),
    ] * 2
    assert_rows(
        graphs.connected_components(make_df(spark, EDGE_SCHEMA, edges)),
        reference_connected_components(edges),
    )


def test_nearest_origin_prefers_fewest_hops_then_lowest_id(spark):
    rng = random.Random(2)
    edges = [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(110)]
    origins = [80, 3, 41, 999]
    result_df = graphs.find_nearest_origins(
        make_df(spark, EDGE_SCHEMA, edges),
        make_df(spark, "node bigint", zip(origins * 2)),
    )
    assert_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_origins(edges, origins).items()
        ],
    )


@pytest.mark.parametrize("leaves", [0, 1000])
def test_long_chain_converges_in_far_fewer_iterations_than_hops(
    spark, monkeypatch, leaves
):
    advance_calls = []
    original_advance = graphs.LoopState.advance
    monkeypatch.setattr(
        graphs.LoopState,
        "advance",
        lambda *args: advance_calls.append(1) or original_advance(*args),
    )
    attached_cycle = pairwise([400, 2001, 2002, 2003, 400])
    isolated_cycle = pairwise([3000, 3001, 3002, 3000])
    edges, origins = [*pairwise(range(1001)), *attached_cycle, *isolated_cycle], [
        0,
        1000,
    ]
    edges += [(node, 5000 + node) for node in range(leaves)]
    result_df = graphs.find_nearest_origins(
        make_df(spark, EDGE_SCHEMA, edges), make_df(spark, "node bigint", zip(origins))
    )
    assert_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_origins(edges, origins).items()
        ],
    )
    assert len(advance_calls) < 20


def test_search_iteration_materializes_only_its_frontier(spark, monkeypatch):
    row_counts = []
    original_materialize = scratch.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        if "hops" in df.columns and current_thread() is main_thread():
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", materialize_and_count)
    chain_edges = [*pairwise(range(14)), *pairwise(range(100, 114))]
    ladder_edges = chain_edges + [(node, 100 + node) for node in range(14)]
    edges = ladder_edges + [(0, leaf) for leaf in range(1000, 3000)]
    result_df = graphs.find_nearest_origins(
        make_df(spark, EDGE_SCHEMA, edges), make_df(spark, "node bigint", [(0,)])
    )
    assert_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_origins(edges, [0]).items()
        ],
    )
    assert len(row_counts) > 20 and sum(row_counts) < 3 * 2000


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_after_few_iterations(spark, iterations):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4)]
    scores_df = graphs.page_rank(make_df(spark, EDGE_SCHEMA, edges), iterations).select(
        "node", "score"
    )
    assert_rows(scores_df, reference_pagerank(edges, iterations).items())


def test_traverses_all_salted_edges_of_high_degree_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "partitions_for", lambda *_: 8)
    edges = [(0, leaf) for leaf in range(1, 80)] + [
        (leaf, leaf + 100) for leaf in range(1, 20)
    ]
    edges_df = make_df(spark, EDGE_SCHEMA, edges)
    assert_rows(
        graphs.page_rank(edges_df, 2).select("node", "score"),
        reference_pagerank(edges, 2).items(),
    )
    result_df = graphs.find_nearest_origins(
        edges_df, make_df(spark, "node bigint", [(101,)])
    )
    assert_rows(
        result_df,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_origins(edges, [101]).items()
        ],
    )


def test_duplicate_contact_clusters(rows_of, folder):
    ids_by_match_key = defaultdict(set)
    non_deleted_join = "JOIN contacts ON contacts.id = {} WHERE is_deleted = 0"
    handles_sql = f"SELECT entity_id, twitter_handle_9 FROM social_handles {non_deleted_join.format('entity_id')}"
    for contact_id, handle in fetch_sql_rows(folder, handles_sql):
        ids_by_match_key[(re.sub("[@ ]", "", handle or "").lower(),)].add(contact_id)
    addresses_sql = (
        "SELECT contact_id, postal_code, first_name, last_name FROM addresses"
    )
    for contact_id, postcode, *names in fetch_sql_rows(
        folder, f"{addresses_sql} {non_deleted_join.format('contact_id')}"
    ):
        key_parts = [
            (postcode or "").strip().replace(" ", ""),
            *((n or "").strip(" ") for n in names),
        ]
        ids_by_match_key[tuple(part.lower() for part in key_parts)].add(contact_id)
    edges = [
        pair
        for key, ids in ids_by_match_key.items()
        if all(key)
        for pair in combinations(ids, 2)
    ]
    assert_rows(
        rows_of(duplicate_contact_clusters, folder),
        reference_connected_components(edges),
    )


def test_contact_hops_to_mp(rows_of, folder):
    subtype_by_id = dict(
        fetch_sql_rows(
            folder, "SELECT id, contact_sub_type FROM contacts WHERE is_deleted = 0"
        )
    )
    mp_ids = [
        n
        for n, subtype in subtype_by_id.items()
        if (subtype or "").rstrip().lower() == MP.lower()
    ]
    personal_link_filter = "is_active = 1 AND relationship_type_id <> 16"
    links = fetch_sql_rows(
        folder,
        f"SELECT contact_id_a, contact_id_b FROM links WHERE {personal_link_filter}",
    )
    reachable = reference_nearest_origins(
        [link for link in links if subtype_by_id.keys() >= set(link)], mp_ids
    )
    assert_rows(
        rows_of(contact_hops_to_mp, folder),
        [(n, *nearest) for n, nearest in reachable.items()],
    )


def test_mention_influence_rank(rows_of, folder):
    edges = {
        (author.lower(), mention.lower())
        for author, text in fetch_sql_rows(folder, "SELECT user_name, text FROM posts")
        for mention in re.findall(r"(?<!\w)@(\w+)", text or "", re.ASCII)
        if author.lower() != mention.lower()
    }
    handle_rows = fetch_sql_rows(folder, "SELECT twitter_handle_9 FROM social_handles")
    tracked_handles = {
        (handle or "").replace(" ", "").lower() for (handle,) in handle_rows
    } - {""}
    expected = [
        (
            handle,
            score,
            sum(target == handle for _, target in edges),
            handle in tracked_handles,
        )
        for handle, score in reference_pagerank(edges).items()
    ]
    assert_rows(rows_of(mention_influence_rank, folder), expected)
