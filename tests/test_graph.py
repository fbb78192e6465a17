import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatmart.network.queries import member_communities, member_influence
from chatmart.operators import graph
from chatmart.operators.links import PartitionedEdges
from tests.support import (
    multiset,
    connect_duckdb,
    make_df,
    make_page,
    physical_plan,
    collect_rows,
    write_dataset,
)


def reference_page_rank(edges) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def make_undirected_edges(spark, pairs):
    return graph.symmetrize_edges(make_df(spark, "source int, target int", pairs))


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 1)],
        [(n, 0, 1) for n in range(1, 60)] + [(0, n, n) for n in range(1, 30)],
        [(n, n + 1, 1) for n in range(14)]
        + [(14, 11, 2), (14, 20, 1), (30, 31, 1), (31, 30, 1)],
    ],
    ids=["one edge", "a hub", "chain into a ring"],
)
def test_page_rank_matches_exact_solution(spark, edges):
    scores = graph.page_rank(
        make_df(spark, "source int, target int, weight int", edges)
    )
    assert dict(scores.collect()) == pytest.approx(reference_page_rank(edges), rel=2e-7)


def test_page_rank_iterations_do_not_shuffle_edges(split_session, monkeypatch):
    plans, original_checkpoint = [], graph.checkpoint
    monkeypatch.setattr(
        graph,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or original_checkpoint(df),
    )
    edges = [(1, 2, 1), (1, 3, 2), (2, 3, 1)]
    scores = graph.page_rank(
        make_df(split_session, "source int, target int, weight int", edges)
    )

    assert dict(scores.collect()) == pytest.approx(reference_page_rank(edges), rel=2e-7)
    no_shuffle_join = r"SortMergeJoin \[source.*\n(?:.*- (?:Sort|Filter|Project) .*\n)*.*- InMemoryTableScan \[source"
    assert len(re.findall(no_shuffle_join, plans[0])) == graph._STEPS_PER_BLEND


def test_member_influence_matches_reference_on_sample_data(spark, sample_dir):
    folder = sample_dir("sf0.01")
    edges = (
        connect_duckdb(folder)
        .sql("""
        SELECT r.member_id AS source, m.member_id AS target, count(*)
        FROM stored_reactions r JOIN stored_messages m USING (message_id)
        WHERE source <> target AND source <> '' AND target <> '' GROUP BY ALL""")
        .fetchall()
    )
    actual = member_influence(spark, folder).collect()

    assert {r.member_id: r.influence for r in actual} == pytest.approx(
        reference_page_rank(edges), rel=2e-7
    )
    for row in actual:
        assert row.received == sum(
            weight for _, target, weight in edges if target == row.member_id
        )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(400), 400)
    pairs = [*pairwise(chain), *((600, n) for n in range(500, 550)), (700, 701)]
    assert collect_rows(
        graph.connected_components(make_undirected_edges(spark, pairs)),
        "node",
        "component",
        "size",
    ) == multiset(
        *((n, 0, 400) for n in chain),
        *((n, 500, 51) for n in [*range(500, 550), 600]),
        (700, 700, 2),
        (701, 700, 2),
    )


def test_nearest_origin_along_a_long_chain(spark):
    edges = make_undirected_edges(spark, [*pairwise(range(39)), (50, 51)])
    reached = graph.find_nearest_origin(
        edges, make_df(spark, "node int", [(38,), (0,), (99,)])
    )
    assert collect_rows(reached, "node", "hops", "origin") == multiset(
        *((n, *min((n, 0), (38 - n, 38))) for n in range(39)), (99, 0, 99)
    )


def test_label_propagation_converges(spark):
    # A label advances one node per iteration along the chain. Synchronous updates would make the
    # labels of the bipartite subgraph oscillate indefinitely.
    chain = [(n, n + 1, 1) for n in range(12)]
    bipartite = [(left, right, 1) for left in (20, 21, 22) for right in (23, 24, 25)]
    seed_edges = [
        (18, 20, 1),
        (18, 21, 1),
        (18, 22, 1),
        (19, 23, 1),
        (19, 24, 1),
        (19, 25, 1),
    ]
    edges = graph.symmetrize_edges(
        make_df(
            spark, "source int, target int, weight int", chain + bipartite + seed_edges
        )
    )
    labels = dict(graph.propagate_labels(edges).collect())

    assert {labels[n] for n in range(13)} == {0}
    for node, node_label in labels.items():
        votes = Counter({node_label: 1})
        for source, target, weight in chain + bipartite + seed_edges:
            if node in (source, target):
                votes[labels[source + target - node]] += weight
        assert node_label == min(votes, key=lambda label: (-votes[label], label))


def test_label_propagation_skips_converged_nodes(spark, monkeypatch):
    cliques = [
        (offset + a, offset + b, 1)
        for offset in range(10, 210, 10)
        for a, b in combinations(range(10), 2)
    ]
    chain = [(n, n + 1, 1) for n in range(3)]
    edges = graph.symmetrize_edges(
        make_df(spark, "source int, target int, weight int", cliques + chain)
    )
    edge_counts = []
    original_heaviest_label = graph.heaviest_label

    def record_edge_count(active_edges, *args):
        edge_counts.append(active_edges.filter("source != target").count())
        return original_heaviest_label(active_edges, *args)

    monkeypatch.setattr(graph, "heaviest_label", record_edge_count)
    assert dict(graph.propagate_labels(edges).collect()) == {
        n: n // 10 * 10 for n in [*range(4), *range(10, 210)]
    }
    assert edge_counts[0] == 2 * len(cliques + chain) and edge_counts[-1] <= 2 * len(
        chain
    )


def test_hub_edges_span_partitions_and_reach_each_neighbour_once(spark):
    pairs = [("hub", f"n{n}") for n in range(200)]
    edges = graph.symmetrize_edges(
        make_df(spark, "source string, target string", pairs)
    )
    with PartitionedEdges(edges, links_per_part=10) as partitioned:
        messages = partitioned.with_name(
            partitioned.send(partitioned.edges, partitioned.nodes), "target", "receiver"
        )
        assert collect_rows(messages, "name", "receiver") == collect_rows(edges)
        assert (
            partitioned.edges.filter("source = 1")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
    assert not partitioned.edges.storageLevel.useMemory


def test_communities_are_detected_and_matched_to_groups(spark, tmp_path):
    # Two synthetic teams, one connected by reactions and the other by mentions, bridged by a single mention.
    reaction_team = ["A1", "A2", "A3", "A4"]
    mention_team = ["B1", "B2", "B3"]
    mentions = [*combinations(mention_team, 2)] * 2 + [("B1", "A1")]
    groups = [
        {"id": "S1", "users": ["A1", "A2", "A3", "X"]},
        {"id": "S2", "users": ["A4"]},
    ]
    folder = write_dataset(
        tmp_path,
        messages=[(n, "C1", author, str(n)) for n, author in enumerate(reaction_team)]
        + [
            (n, "C1", author, str(n), f"<@{mentioned}>")
            for n, (author, mentioned) in enumerate(mentions, 10)
        ],
        reactions=[(n, "tada", reactor) for n in range(4) for reactor in reaction_team],
        group_pages=[make_page(1, usergroups=groups)],
    )
    actual = member_communities(spark, folder)
    assert collect_rows(
        actual, "member_id", "community_size", "closest_group_id", "group_similarity"
    ) == multiset(
        *((member, 4, "S1", 0.6) for member in reaction_team),
        *((member, 3, None, None) for member in mention_team),
    )
