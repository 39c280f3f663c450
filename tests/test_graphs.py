"""Tests for graph traversal, connected components and spaceport clustering against brute force."""

import itertools
import math
import random
from collections import Counter

import pytest

from launchyard.operators.graph import (
    BLOCK_BITS,
    connected_components,
    find_terminal_nodes,
)
from launchyard.reports.spaceports import spaceport_clusters
from tests.support.compare import assert_rows, connect_duckdb


def reference_terminal_node(targets, node):
    for hops in range(len(targets)):
        if targets[node] is None:
            return node, hops
        node = targets[node]
    return None, None


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("block_bits", [5, BLOCK_BITS])
def test_find_terminal_nodes_handles_chains_trees_and_cycles(
    spark, scratch, block_bits
):
    rng = random.Random(0)
    targets = {node: node + 1 for node in range(-20, 300)} | {300: None, 301: 301}
    targets |= {node: 400 + (node + 37) % 100 for node in range(400, 500)}
    targets |= {
        node: rng.choice([0, 0, 301, 450, None, node - 1]) for node in range(500, 900)
    }
    edges_df = spark.createDataFrame(targets.items(), "node bigint, target bigint")
    expected = [(node, *reference_terminal_node(targets, node)) for node in targets]
    assert_rows(find_terminal_nodes(edges_df, scratch, block_bits), expected)


def test_connected_components_of_shuffled_path_and_star_graphs(spark, scratch):
    nodes = random.Random(1).sample(range(5000), 400)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), scratch
    )
    assert_rows(components_df, reference_connected_components(nodes, edges).items())


def brute_force_clusters(data_dir):
    with connect_duckdb(data_dir) as connection:
        launches_per_pad = dict(
            connection.sql(
                "SELECT pad_id, count(*) FROM launches GROUP BY 1"
            ).fetchall()
        )
        pads = connection.sql("SELECT pad_id, latitude, longitude FROM pads").fetchall()
    geolocated_pads = [
        (pad_id, math.radians(lat), math.radians(lon))
        for pad_id, lat, lon in pads
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180
    ]

    def haversine_km(a, b):
        lon_term = math.cos(a[1]) * math.cos(b[1]) * math.sin((a[2] - b[2]) / 2) ** 2
        return (
            2
            * 6371
            * math.asin(min(1, math.sqrt(math.sin((a[1] - b[1]) / 2) ** 2 + lon_term)))
        )

    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(geolocated_pads, 2)
        if haversine_km(a, b) <= 10
    ]
    cluster_by_pad = reference_connected_components([pad[0] for pad in pads], edges)
    sizes = Counter(cluster_by_pad.values())
    launch_counts = Counter()
    for pad_id, cluster_id in cluster_by_pad.items():
        launch_counts[cluster_id] += launches_per_pad.get(pad_id, 0)
    return [
        (pad_id, cluster_id, sizes[cluster_id], launch_counts[cluster_id])
        for pad_id, cluster_id in cluster_by_pad.items()
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_spaceport_clusters_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(spaceport_clusters(spark, data_dir), brute_force_clusters(data_dir))


def test_clustering_handles_dense_points_threshold_distances_poles_and_antimeridian(
    spark, data
):
    rng = random.Random(2)
    ten_km_deg = math.degrees(10 / 6371)

    def generate_points(lat, lon, spread, count):
        return [
            tuple(coord + rng.random() * spread for coord in (lat, lon))
            for _ in range(count)
        ]

    points = [(0.0, 0.0)] * 300 + generate_points(30, 30, 1.2, 200)
    for index, gap_factor in enumerate([0.95, 1.08, 1.1, 1.11, 1.12, 1.2]):
        points += generate_points(10, index, 0.01, 40) + generate_points(
            10 + gap_factor * ten_km_deg, index, 0.01, 40
        )
    points += [(-20 + step * ten_km_deg * 0.999, 50.0) for step in range(60)]
    points += [(-20 + step * ten_km_deg * 1.001, 60.0) for step in range(20)]
    points += [
        (5.0, 179.97),
        (5.0, -179.97),
        (89.97, 0.0),
        (89.97, 180.0),
        (-90.0, 12.0),
    ]
    pads = [
        {"pad_id": pad_id, "latitude": lat, "longitude": lon}
        for pad_id, (lat, lon) in enumerate(rng.sample(points, len(points)))
    ]
    data_dir = data(pads=pads)
    assert_rows(spaceport_clusters(spark, data_dir), brute_force_clusters(data_dir))
