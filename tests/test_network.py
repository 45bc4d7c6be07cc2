"""Tests for the zone graph algorithms against dense-matrix reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import df_from_tuples, collect_tuples
from tripmart.operators import graphs
from tripmart.plans import analytics
from tripmart.schemas import LOCATION_ID_COLUMNS
from tripmart.warehouse.staging import valid_trips

EDGES_SCHEMA = "source bigint, target bigint, weight bigint"


@pytest.fixture(params=["ordinary", "awkward"])
def inputs(request):
    return request.getfixturevalue(request.param)


def collect_trip_edges(inputs) -> list[tuple[int, int, int]]:
    return collect_tuples(
        valid_trips(inputs.raw()).dropna(subset=LOCATION_ID_COLUMNS),
        *LOCATION_ID_COLUMNS,
        "seconds",
    )


def to_adjacency_matrix(
    weights: dict, fill_value: float = 0
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in weights for node in edge})
    return nodes, np.array(
        [[weights.get((a, b), fill_value) for b in nodes] for a in nodes], float
    )


def reference_pagerank(weights: dict) -> dict[int, float]:
    nodes, matrix = to_adjacency_matrix(weights)
    matrix[matrix.sum(axis=1) == 0] = 1
    transition_matrix = matrix / matrix.sum(axis=1, keepdims=True)
    n_nodes = len(nodes)
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    return dict(zip(nodes, scores))


def assert_locally_optimal(
    weights: dict, communities: dict, initial_labels: dict, min_gain: float
) -> None:
    nodes, matrix = to_adjacency_matrix(weights)
    degrees = matrix.sum(axis=1)
    total_weight = matrix.sum()
    modularity_matrix = (
        matrix - np.outer(degrees, degrees) / total_weight
    ) / total_weight

    def one_hot_encode(labels: dict) -> np.ndarray:
        distinct_labels = list({labels.get(node) for node in nodes})
        return np.array(
            [
                [labels.get(node) == label for label in distinct_labels]
                for node in nodes
            ],
            float,
        )

    def compute_modularity(labels: dict) -> float:
        return np.trace(
            one_hot_encode(labels).T @ modularity_matrix @ one_hot_encode(labels)
        )

    assert (
        compute_modularity(communities)
        >= max(compute_modularity(initial_labels), 0) - 1e-12
    )
    membership = one_hot_encode(communities)
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (
        2 * (affinity - (affinity * membership).sum(axis=1, keepdims=True)).max()
        <= min_gain
    )
    assert (
        2 * np.triu(membership.T @ modularity_matrix @ membership, 1).max() <= min_gain
    )
    assert all(
        label == min(n for n in nodes if communities[n] == label)
        for label in communities.values()
    )


def test_zone_rank_matches_reference_pagerank(spark, inputs):
    trips = [(source, target) for source, target, _ in collect_trip_edges(inputs)]
    ranked_zones = analytics.zone_rank(spark, inputs.folder).collect()

    scores = {row.locationid: row.score for row in ranked_zones}
    assert scores == pytest.approx(reference_pagerank(Counter(trips)), abs=1e-9)
    departures, arrivals = (Counter(endpoints) for endpoints in zip(*trips))
    for row in ranked_zones:
        assert row.departures == departures[row.locationid]
        assert row.arrivals == arrivals[row.locationid]


def test_pagerank_handles_dangling_nodes(spark):
    weights = {(0, target): target + 1 for target in range(12)}
    edges_df = df_from_tuples(
        spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )
    assert dict(collect_tuples(graphs.page_rank(edges_df))) == pytest.approx(
        reference_pagerank(weights), abs=1e-9
    )


def test_travel_times_match_floyd_warshall(spark, inputs):
    durations = defaultdict(list)
    for source, target, seconds in collect_trip_edges(inputs):
        durations[source, target].append(seconds)
    median_seconds = {
        (source, target): sorted(times)[(len(times) - 1) // 2]
        for (source, target), times in durations.items()
        if source != target and len(times) >= 3
    }
    nodes, cost = to_adjacency_matrix(
        {edge: seconds * 1000 + 1 for edge, seconds in median_seconds.items()}, np.inf
    )
    for via in range(len(nodes)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])

    assert sorted(
        collect_tuples(analytics.zone_travel_times(spark, inputs.folder))
    ) == [
        (a, b, *divmod(int(cost[i, j]), 1000), median_seconds.get((a, b)))
        for i, a in enumerate(nodes)
        for j, b in enumerate(nodes)
        if a != b and cost[i, j] < np.inf
    ]


def test_shortest_paths_handles_long_paths_and_breaks_ties_by_fewest_hops(spark):
    path_edges = [(n, n + 1, 1) for n in range(9)]
    paths_df = graphs.shortest_paths(
        df_from_tuples(spark, EDGES_SCHEMA, [*path_edges, (0, 2, 2), (0, 9, 10)])
    )
    assert paths_df.count() == 45
    assert collect_tuples(
        paths_df.filter("source = 0 AND target = 9"), "weight", "hops"
    ) == [(9, 8)]


def test_community_modularity_is_locally_optimal(spark, inputs):
    weights = Counter()
    for source, target, _ in collect_trip_edges(inputs):
        if source != target:
            weights.update([(source, target), (target, source)])

    zones = analytics.zone_communities(spark, inputs.folder).collect()

    boroughs = dict(collect_tuples(inputs.lookup(), "locationid", "borough"))
    assert_locally_optimal(
        weights, {z.locationid: z.community for z in zones}, boroughs, 1e-3
    )
    nodes, matrix = to_adjacency_matrix(weights)
    assert {z.locationid: z.degree for z in zones} == dict(
        zip(nodes, matrix.sum(axis=1))
    )


def test_planted_communities_are_recovered_from_singletons(spark):
    rng = random.Random(4)
    pairs = [
        (a, b)
        for a in range(15)
        for b in range(a)
        if a // 5 == b // 5 or rng.random() < 0.1
    ]
    edges_df = df_from_tuples(
        spark,
        EDGES_SCHEMA,
        [(*edge, 1) for pair in pairs for edge in (pair, pair[::-1])],
    )

    communities_df = graphs.detect_communities(
        edges_df, spark.range(15).selectExpr("id AS node", "id AS label")
    )

    assert dict(collect_tuples(communities_df, "node", "community")) == {
        n: n // 5 * 5 for n in range(15)
    }
