"""Check that sketch-based estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from fleetlens.plans.catalog import JOBS
from fleetlens.plans.statements import build_query
from tests.builders import DAY, write_input_tables, submission
from tests.comparing import to_sorted_rows, run_duckdb_query


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a dataset with high enough cardinality to put the sketches in estimation mode."""
    rows = [
        submission(n, n % 35 * DAY, user_labels={"n": str(n % 9000)})
        for n in range(20_000)
    ]
    return write_input_tables(tmp_path_factory.mktemp("busy"), submissions=rows)


def get_exact_results(data_dir: str, query_name: str) -> list[dict]:
    return run_duckdb_query(data_dir, build_query(query_name)).to_pylist()


def approx_distinct_count(distinct_values: set):
    return pytest.approx(len(distinct_values), rel=0.05, abs=2)


@pytest.mark.parametrize("fleet", ["odd_dir", "sample_dir", "busy_dir"])
def test_label_cardinality(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    rows_by_label = defaultdict(list)
    for row in get_exact_results(data_dir, "requests"):
        for label in row["label_list"]:
            rows_by_label[label["key"]].append(
                (label["value"], row["namespace"], row["pod_name"])
            )
    assert {
        key: counts
        for key, *counts in to_sorted_rows(JOBS["label_cardinality"](spark, data_dir))
    } == {
        key: [
            len(rows),
            approx_distinct_count({row[0] for row in rows}),
            approx_distinct_count({row[1:] for row in rows}),
        ]
        for key, rows in rows_by_label.items()
    }


@pytest.mark.parametrize("fleet", ["odd_dir", "sample_dir", "busy_dir"])
def test_rolling_active_identities(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    identities_by_day = defaultdict(list)
    for row in get_exact_results(data_dir, "requests"):
        identities_by_day[row["submitted_at"].date()].append(
            (row["namespace"], row["selector"])
        )

    def get_active_identities(last_day, window_days: int) -> set:
        days = [
            day for day in identities_by_day if 0 <= (last_day - day).days < window_days
        ]
        return {identity for day in days for identity in identities_by_day[day]}

    estimates = to_sorted_rows(JOBS["rolling_active_identities"](spark, data_dir))
    assert {day: counts for day, *counts in estimates} == {
        day: [
            len(requests),
            *(
                approx_distinct_count(get_active_identities(day, window_days))
                for window_days in (1, 7, 28)
            ),
        ]
        for day, requests in identities_by_day.items()
    }


@pytest.mark.parametrize("fleet", ["odd_dir", "sample_dir"])
def test_run_latency_quantiles(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    latencies = defaultdict(list)
    startups = {
        row["run_id"]: row for row in get_exact_results(data_dir, "startup_outcomes")
    }
    for run in get_exact_results(data_dir, "run_outcomes"):
        for scope in (run["namespace"], None):
            if startups[run["run_id"]]["startup"] == "STARTED":
                latencies["startup", scope].append(startups[run["run_id"]]["elapsed_s"])
            if run["outcome"] == "SUCCEEDED":
                latencies["completion", scope].append(run["elapsed_s"])
    estimates = to_sorted_rows(JOBS["run_latency_quantiles"](spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        k: len(v) for k, v in latencies.items()
    }
    for metric, scope, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = math.floor((probability - 0.005) * count)
            high = math.ceil((probability + 0.005) * count)
            assert (
                estimate in sorted(latencies[metric, scope])[max(low - 1, 0) : high + 1]
            )
