"""Tests that windows computed over slices of a key match a single window over the whole key."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from fleetlens.operators import ordering


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = Random(7)
    group_sizes = {"busy": 300, "pair": 2, "single": 1, None: 20}
    return {
        key: [
            (position, rng.choice([1, 1, 1, 1, 1, 2, None]))
            for position in sorted(rng.sample(range(-200, 200), size))
        ]
        for key, size in group_sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    return spark.createDataFrame(records[::-1], "key string, position int, value int")


@pytest.fixture(params=[1, 7, 1000, "sampled size"], ids="slices of {}".format)
def order(request, configure) -> ordering.Ordering:
    if request.param == "sampled size":
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        return ordering.Ordering(["key"], ["position"])
    return ordering.Ordering(
        ["key"], ["position"], floor(col("position") / request.param)
    )


def test_rows_with_identical_timestamps_are_split_by_tiebreaker(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(8000).selectExpr(
        "id", "id DIV 8000 AS key", "timestamp_seconds(key) AS at"
    )
    sliced_df = ordering.Ordering.by_time(["key"], "at", "id").sliced(
        skewed_df, "slice"
    )
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 2000


def test_previous_row(rows, groups, order):
    actual = ordering.with_previous_row(rows, order, ["position", "value"]).collect()
    assert {(r.key, r.position): r.previous and tuple(r.previous) for r in actual} == {
        (key, position): previous
        for key, group_rows in groups.items()
        for (position, _), previous in zip(group_rows, [None, *group_rows])
    }


def test_running_sum(rows, groups, order):
    actual = ordering.with_running_aggregates(
        rows, order, sums={"total": col("position")}
    ).collect()
    assert {(r.key, r.position): r.total for r in actual} == {
        (key, position): total
        for key, group_rows in groups.items()
        for (position, _), total in zip(
            group_rows, accumulate(p for p, _ in group_rows)
        )
    }


def test_running_max_skips_nulls(rows, groups, order):
    matching_position = when(col("value") == 2, col("position"))
    actual = ordering.with_running_aggregates(
        rows, order, maxima={"latest": matching_position}
    ).collect()
    assert {(r.key, r.position): r.latest for r in actual} == {
        (key, position): max(
            (p for p, v in group_rows if v == 2 and p <= position), default=None
        )
        for key, group_rows in groups.items()
        for position, _ in group_rows
    }


def test_groups_consecutive_equal_values(rows, groups, order):
    expected = {}
    for key, group_rows in groups.items():
        segments = [
            list(segment) for _, segment in groupby(group_rows, key=lambda row: row[1])
        ]
        starts = [segment[0][0] for segment in segments]
        for segment, start, next_start in zip(segments, starts, [*starts[1:], None]):
            expected[key, start] = (len(segment), next_start)
    actual = ordering.stretches(rows, order, ["value"], ["position"]).collect()
    assert {
        (r.key, r.position): (r.length, r.next and r.next.position) for r in actual
    } == expected
