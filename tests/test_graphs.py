"""Check the graph operators against brute-force reference implementations."""

import math
import random

import pytest

from dinelink.operators import range_sum
from dinelink.operators.assignment import greedy_matching
from dinelink.operators.components import connected_components
from dinelink.operators.density import density_clusters
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import (
    DEFAULT_POINT,
    make_df,
    great_circle_distance_m,
    offset_point,
)


def reference_components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def run_connected_components(spark, edges, node_type, **options):
    edges_df = make_df(spark, f"a {node_type}, b {node_type}", edges)
    node_labels = collect_sorted_tuples(
        connected_components(edges_df, "a", "b", **options)
    )
    assert len(dict(node_labels)) == len(node_labels)
    return {
        node: min(other for other, label in node_labels if label == component)
        for node, component in node_labels
    }


def test_components_of_chains_stars_and_loops_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(300)),
        *zip(shuffled, shuffled[1:]),
        *((2**62, 2**62 + leaf) for leaf in range(1, 200)),
        *((-rng.randrange(1, 200), -rng.randrange(1, 200)) for _ in range(90)),
        (5000, 5000),
    ]
    rng.shuffle(edges)
    assert run_connected_components(
        spark, edges, "long", edges_per_chunk=60
    ) == reference_components(edges)


@pytest.mark.parametrize("edges", [[], [("a", "b"), ("c", "b"), ("", "é"), ("a", "b")]])
def test_components_with_string_node_ids(spark, edges):
    assert run_connected_components(spark, edges, "string") == reference_components(
        edges
    )


def reference_greedy_matching(edges):
    matched = []
    for edge in sorted(edges, key=lambda edge: (edge[2], edge[0], edge[1])):
        if all(edge[0] != other[0] and edge[1] != other[1] for other in matched):
            matched.append(edge)
    return sorted(matched)


@pytest.mark.parametrize("links_per_walk", [100_000, 120])
def test_greedy_matching_with_long_chain_tied_costs_and_random_edges(
    spark, links_per_walk
):
    rng = random.Random(2)
    chain_edges = [(f"chain{step // 2}", (step + 1) // 2, step) for step in range(200)]
    tied_edges = [
        (f"block{left}", 1000 + right, 7) for left in range(12) for right in range(12)
    ]
    random_edges = {
        (f"noise{rng.randrange(30)}", 2000 + rng.randrange(30)): rng.randrange(5)
        for _ in range(60)
    }
    edges = (
        chain_edges
        + tied_edges
        + [(*nodes, cost) for nodes, cost in random_edges.items()]
    )
    matched_df = greedy_matching(
        make_df(spark, "a string, b long, cost long", edges),
        "a",
        "b",
        ["cost"],
        links_per_walk,
    )
    assert collect_sorted_tuples(matched_df) == reference_greedy_matching(edges)


@pytest.mark.parametrize("points_per_box", [500, 20])
def test_density_clusters(spark, monkeypatch, points_per_box):
    monkeypatch.setattr(range_sum, "POINTS_PER_BOX", points_per_box)
    rng = random.Random(3)
    centres = [DEFAULT_POINT, (0.0, 90.0), (180.0, 10.0)]
    line_points = [offset_point((5.0, 45.0), 22 * step, 1.0) for step in range(60)]
    random_points = [
        offset_point(rng.choice(centres), rng.uniform(0, 260), rng.uniform(0, math.tau))
        for _ in range(200)
    ]
    points = dict(
        enumerate(
            rng.sample(
                line_points + random_points + [(7.0, 7.0)] * 6 + [(8.0, 8.0)] * 4, 270
            )
        )
    )

    neighbours = {
        a: [b for b in points if great_circle_distance_m(points[a], points[b]) <= 50]
        for a in points
    }
    core_ids = {a for a in points if len(neighbours[a]) >= 5}
    core_labels = reference_components(
        [(a, b) for a in core_ids for b in neighbours[a] if b in core_ids]
    )
    labels = {
        a: min((core_labels[b] for b in neighbours[a] if b in core_ids), default=None)
        for a in points
    }
    expected = [(a, len(neighbours[a]), a in core_ids, labels[a]) for a in points]

    points_df = make_df(
        spark,
        "id long, p struct<lon: double, lat: double>",
        [*points.items(), (-1, None)],
    )
    assert (
        collect_sorted_tuples(density_clusters(points_df, "id", "p", 50, 5).drop("p"))
        == expected
    )
