import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.arrays import split_by_weight, minimizers, spanning_forest_edges
from fleetlens.llm.batches import map_groups, columns_to_numpy


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_minimizers_select_leftmost_minimum_per_window(values, window_size):
    hashes = np.array(values, np.uint64) << 40
    windows = [
        values[start : start + window_size]
        for start in range(len(values) - window_size + 1)
    ]
    expected = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert minimizers(hashes, window_size).tolist() == expected


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_split_by_weight_covers_all_items_within_limit(weights, limit):
    ranges = split_by_weight(np.array(weights, np.int64), limit)
    assert [i for start, end in ranges for i in range(start, end)] == list(
        range(len(weights))
    )
    assert all(sum(weights[start : end - 1]) <= limit for start, end in ranges)


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_spanning_forest_links_nodes_to_component_minimum(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    nodes, roots = spanning_forest_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_by_key(batch):
        yield dict(
            zip(
                ["key", "rows"],
                np.unique(*columns_to_numpy(batch, "key"), return_counts=True),
            )
        )

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    result = map_groups(df, ["key"], count_by_key, "key long, rows long")
    assert sorted(result.collect()) == [(key, 2 * key + 1) for key in range(20)]
