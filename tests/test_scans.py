"""Tests that large logs are either scanned in small partitions or aggregated before sorting."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from fleetlens.operators import runs
from fleetlens.plans.catalog import JOBS
from fleetlens.session import scan_partitions_within_limit
from fleetlens.sources.files import max_file_bytes, literal_path
from fleetlens.sources.fleet import Fleet
from fleetlens.streaming.outcomes import OutcomeStream
from tests.builders import HOUR, at, write_input_tables, exited, make_df, read, waiting
from tests.comparing import assert_matches_sql, to_sorted_rows

LOG_BYTES = 64 << 20
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
LOG_SCAN_PATTERN = (
    r"FileScan parquet.*observations\.parquet|Scan ExistingRDD.*first_read"
)


@pytest.fixture(scope="module")
def long_log_dir(tmp_path_factory, odd_tables) -> str:
    """Write input tables with the log as one large file, padded with a column no job reads."""
    data_dir = write_input_tables(tmp_path_factory.mktemp("long"), **odd_tables)
    (path,) = Path(data_dir, "observations.parquet").iterdir()
    table = pq.read_table(path)
    padded = table.append_column(
        "padding", pa.repeat(bytes(LOG_BYTES // len(table)), len(table))
    )
    pq.write_table(
        padded, path, len(table) // 64, compression="none", use_dictionary=False
    )
    return data_dir


@pytest.fixture
def busy_session(spark):
    """Create a default session that does not split scans further to use idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def max_partition_fraction(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_user_max_partition_bytes_is_preserved(busy_session, long_log_dir):
    busy_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        max_partition_fraction(Fleet(busy_session, long_log_dir)["observations"]) == 1
    )


def test_large_backlog_is_split_into_small_partitions(
    busy_session, long_log_dir, monkeypatch
):
    fractions = []
    original_reduce_batch = OutcomeStream.reduce_batch

    def spy_reduce_batch(job, batch):
        fractions.append(max_partition_fraction(batch))
        return original_reduce_batch(job, batch)

    monkeypatch.setattr(OutcomeStream, "reduce_batch", spy_reduce_batch)
    JOBS["stream_run_outcomes"](busy_session, long_log_dir)
    assert max(fractions) < 1 / 3


@pytest.mark.parametrize(
    "name",
    [
        "incremental_run_outcomes",
        "run_outcomes",
        "startup_timeout_comparison",
        "execute_submissions",
        "resume_interrupted_runs",
        "top_failure_signatures",
    ],
)
def test_large_log_is_split_into_small_partitions(
    busy_session, long_log_dir, monkeypatch, name
):
    fractions = []
    original_with_milestones = runs.with_milestones

    def spy_with_milestones(observations_df, timeout_s):
        fractions.append(max_partition_fraction(observations_df))
        return original_with_milestones(observations_df, timeout_s)

    monkeypatch.setattr(runs, "with_milestones", spy_with_milestones)
    JOBS[name](busy_session, long_log_dir)
    assert max(fractions) < 1 / 3


@pytest.mark.parametrize(
    ("size", "small"),
    [
        ("16m", True),
        ("64KB", True),
        ("16777216b", True),
        ("16777217", False),
        ("1g", False),
    ],
)
def test_scan_partition_sizes_are_compared_in_bytes(spark, configure, size, small):
    configure({MAX_PARTITION_BYTES_KEY: size})
    assert scan_partitions_within_limit(spark) == small


def test_summaries_of_dirty_observations_are_independent_of_partition_size(configure):
    rng = random.Random(0)
    states = [
        waiting("ErrImagePull", "a"),
        waiting("ErrImagePull"),
        exited(0),
        exited(2, "Error"),
    ]
    timestamps = [None, *map(at, (-1.5, 0, 1, 301, HOUR - 0.000001, HOUR, 9 * HOUR))]
    rows = [
        read(
            rng.choice([None, *range(100)]),
            rng.choice([None, -(2**31), 2**31 - 1, *[0, 1, 2] * 9]),
            rng.choice([None, "Pending", "Running", "Failed", "Succeeded"]),
            0,
            *rng.sample(states, rng.choice([0, 0, 1, 2])),
            pod_name=rng.choice([None, "etl", "etl"]),
            observed_at=rng.choice(timestamps),
        )
        for _ in range(2000)
    ]
    observations_df = runs.with_milestones(make_df("observations", rows))
    results = []
    for size in ("16m", "1g"):
        configure({MAX_PARTITION_BYTES_KEY: size})
        results.append(
            to_sorted_rows(runs.summarize_reads(observations_df, ["run_id"]))
        )
    assert results[0] == results[1] and len(results[0]) == 101


@pytest.mark.parametrize(
    "name",
    [
        "stream_run_outcomes",
        "incremental_run_outcomes",
        "run_outcomes",
        "startup_timeout_comparison",
        "execute_submissions",
        "resume_interrupted_runs",
        "top_failure_signatures",
    ],
)
def test_large_scan_partitions_are_aggregated_before_sorting(
    spark, odd_dir, configure, plan_of, monkeypatch, name
):
    plans, original_write = [], DataFrame.write

    def capture_write_plan(df: DataFrame):
        plans.append(plan_of(df))
        return original_write.fget(df)

    configure({MAX_PARTITION_BYTES_KEY: "1g"})
    monkeypatch.setattr(DataFrame, "write", property(capture_write_plan))
    result_df = JOBS[name](spark, odd_dir)
    above_scans = re.split(LOG_SCAN_PATTERN, "".join([*plans, plan_of(result_df)]))[:-1]
    first_ops = {
        re.findall(r"Sort|HashAggregate|Exchange", part)[-1] for part in above_scans
    }
    assert first_ops == {"HashAggregate"}
    assert assert_matches_sql(result_df, name, odd_dir) > 0


@pytest.fixture(scope="module")
def unsplittable_dir(tmp_path_factory, odd_tables) -> str:
    """Write input tables with the log as one large row group, padded with a column no job reads."""
    data_dir = write_input_tables(tmp_path_factory.mktemp("unsplittable"), **odd_tables)
    (path,) = Path(data_dir, "observations.parquet").iterdir()
    table = pq.read_table(path)
    padded = table.append_column(
        "padding", pa.repeat(bytes(LOG_BYTES // len(table)), len(table))
    )
    pq.write_table(padded, path, compression="none", use_dictionary=False)
    return data_dir


@pytest.fixture
def thinned_plan(spark, odd_dir, unsplittable_dir, plan_of, monkeypatch):
    """Provide a function that runs a job on a large row group and returns its combined plans.

    The function asserts that the job aggregates before any sort and returns the correct result.
    """
    plans, original_write = [], DataFrame.write

    def capture_write_plan(df: DataFrame):
        plans.append(plan_of(df))
        return original_write.fget(df)

    def run_job(name: str) -> str:
        monkeypatch.setattr(DataFrame, "write", property(capture_write_plan))
        result_df = JOBS[name](spark, unsplittable_dir)
        plan = "".join([*plans, plan_of(result_df)])
        above_scans = re.split(LOG_SCAN_PATTERN, plan)[:-1]
        first_ops = {
            re.findall(r"Sort|HashAggregate|Exchange", part)[-1] for part in above_scans
        }
        assert scan_partitions_within_limit(spark) and first_ops == {"HashAggregate"}
        assert assert_matches_sql(result_df, name, odd_dir) > 0
        return plan

    return run_job


def test_execute_submissions_avoids_sorting_entire_row_group(thinned_plan):
    thinned_plan("execute_submissions")


@pytest.mark.parametrize("count", [3, 40])
def test_max_file_bytes_finds_largest_file_regardless_of_file_count(
    spark, tmp_path, count
):
    data_dir = tmp_path / "odd [name] 100%"
    data_dir.mkdir()
    for n in range(count):
        pq.write_table(
            pa.table({"n": range(1 + n * 7 % count)}), data_dir / f"{n}.parquet"
        )
    df = spark.read.parquet(literal_path(str(data_dir))).filter("n > 0")
    assert max_file_bytes(df) == max(path.stat().st_size for path in data_dir.iterdir())
    assert max_file_bytes(spark.range(count)) == 0


def test_resume_interrupted_runs_prunes_messages_from_large_row_group_scan(
    thinned_plan,
):
    (scan,) = re.findall(
        r"observations\.parquet.*", thinned_plan("resume_interrupted_runs")
    )
    assert "exit_code" in scan and "message" not in scan


def test_failure_signatures_prune_init_container_messages_from_large_row_group_scan(
    thinned_plan,
):
    (scan,) = re.findall(
        r"observations\.parquet.*", thinned_plan("top_failure_signatures")
    )
    regular_fields, init_fields = scan.split("init_container_statuses")
    assert "message" in regular_fields and "message" not in init_fields
