from collections import defaultdict
from itertools import pairwise
from random import Random

from fleetlens.operators import graphs
from tests.comparing import to_sorted_rows


def compute_shortest_distances(start, neighbours: dict) -> dict:
    distances, frontier, distance = {}, {start}, 0
    while (
        frontier := {n for node in frontier for n in neighbours[node]}
        - distances.keys()
    ):
        distance += 1
        distances |= dict.fromkeys(frontier, distance)
    return distances


def build_adjacency_list(edges) -> dict:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    return neighbours


def test_shortest_paths_match_breadth_first_search(spark):
    rng = Random(3)
    random_edges = [
        (rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(45)
    ]
    edges = [*pairwise(range(40)), (5, 20), (39, 30), (50, 50), (0, 1), *random_edges]
    neighbours = build_adjacency_list(edges)
    paths_df = graphs.shortest_paths(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert sorted(to_sorted_rows(paths_df)) == sorted(
        (source, *target_and_distance)
        for source in list(neighbours)
        for target_and_distance in compute_shortest_distances(
            source, neighbours
        ).items()
    )


def test_connected_components_match_breadth_first_search_per_scope(spark):
    rng = Random(4)
    edges_by_scope = {
        "chain": list(pairwise(rng.sample(range(120), 120))),
        "hub": [(50, spoke) for spoke in range(100)],
        "sparse": [(rng.randrange(120), rng.randrange(120)) for _ in range(70)],
    }
    expected = []
    for scope, edges in edges_by_scope.items():
        neighbours = build_adjacency_list([*edges, *(edge[::-1] for edge in edges)])
        roots = {
            node: min(compute_shortest_distances(node, neighbours))
            for node in neighbours
        }
        expected += [
            (scope, node, root) for node, root in roots.items() if root != node
        ]
    edge_rows = [
        (scope, *edge) for scope, edges in edges_by_scope.items() for edge in edges
    ]
    edges_df = spark.createDataFrame(edge_rows, "scope string, node int, other int")
    assert sorted(
        to_sorted_rows(graphs.connected_components(edges_df, ["scope"]))
    ) == sorted(expected)
