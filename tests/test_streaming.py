import pytest

from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output
from fleetlens.sources.versioned import NUM_BUCKETS_KEY, MAX_CHANGES_KEY
from fleetlens.streaming import jobs
from fleetlens.streaming.outcomes import READS_PER_BLOCK, OutcomeStream
from fleetlens.streaming.unwatched import EARLY_READ_SCHEMA
from tests.builders import (
    DAY,
    HOUR,
    at,
    change,
    write_input_tables,
    pod,
    pod_document,
    read,
    submission,
    waiting,
)
from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.stopping import stopped_while_writing

# Each entry is (job, streaming source tables, last table written in a micro-batch).
STREAMING_JOBS = [
    (jobs.stream_run_outcomes, ["observations"], "read_blocks/changes"),
    (jobs.stream_new_requests, ["submissions"], "request_bursts/changes"),
    (jobs.stream_submission_intake, ["submissions"], "intake/changes"),
    (jobs.stream_fatal_alerts, ["observations"], "fatal_alerts/changes"),
    (jobs.stream_pod_census, ["pod_changes"], "pod_census/snapshots"),
    (
        jobs.stream_unwatched_submissions,
        ["submissions", "observations"],
        "early_reads/changes",
    ),
]


@pytest.fixture
def receive(spark, tmp_path):
    """Return a function that appends input files and resumes a job from its checkpoint."""

    def run_job(job, options: dict | None = None, **tables: list[dict]):
        return job(
            spark,
            write_input_tables(tmp_path, **tables),
            str(tmp_path / "out"),
            **(options or {}),
        )

    return run_job


@pytest.mark.parametrize(("job", "tables", "last_write"), STREAMING_JOBS)
def test_results_are_independent_of_batching_arrival_order_and_restarts(
    receive, configure, tmp_path, odd_tables, odd_dir, job, tables, last_write
):
    # Compact at the start of every micro-batch so the interrupted batch replays right after
    # a compaction.
    configure({NUM_BUCKETS_KEY: "3", MAX_CHANGES_KEY: "1"})
    splits = [
        {table: odd_tables[table][offset::3] for table in tables} for offset in range(3)
    ]
    write_input_tables(tmp_path, pods=odd_tables["pods"], **splits[0])
    with stopped_while_writing(f"{last_write}/version=2"):
        receive(job, {"files_per_batch": 1}, **splits[1])
    assert_matches_sql(
        receive(job, {"files_per_batch": 1}, **splits[2]), job.__name__, odd_dir
    )


def test_outcome_is_emitted_once_after_all_earlier_observations_arrive(receive):
    def ingest_and_get_outcomes(*observations: dict) -> list[tuple]:
        outcomes_df = receive(jobs.stream_run_outcomes, observations=list(observations))
        return to_sorted_rows(outcomes_df, "run_id", "outcome")

    block_size = READS_PER_BLOCK
    long_run = [read(2, seq, "Running", seq) for seq in range(3 * block_size)]
    long_run.append(read(2, 3 * block_size, "Failed", 999))
    fatal_row = read(1, 0, "Pending", 1, waiting("ErrImagePull"))
    assert (
        ingest_and_get_outcomes(
            read(1, 1, "Succeeded", 9),
            *long_run[:block_size],
            *long_run[2 * block_size :],
        )
        == []
    )
    assert ingest_and_get_outcomes(fatal_row) == [(1, "FATAL")]
    assert ingest_and_get_outcomes(
        fatal_row, *long_run[block_size : 2 * block_size]
    ) == [(1, "FATAL"), (2, "FAILED")]


def test_late_request_merges_adjacent_bursts(receive):
    def ingest_and_get_bursts(*rows: dict) -> list[tuple]:
        bursts_df = receive(jobs.stream_new_requests, submissions=list(rows))
        return to_sorted_rows(bursts_df, "first_submitted_at", "suppressed")

    assert ingest_and_get_bursts(submission(1, 0), submission(2, 2 * HOUR)) == [
        (at(0), 0),
        (at(2 * HOUR), 0),
    ]
    assert ingest_and_get_bursts(submission(1, 0), submission(3, HOUR)) == [(at(0), 2)]


def test_pod_census_drops_groups_with_zero_count(receive):
    updates = [change(2, "MODIFIED", pod_document("etl", None))]
    counts_df = receive(
        jobs.stream_pod_census, pods=[pod(1, "etl")], pod_changes=updates
    )
    assert to_sorted_rows(counts_df) == [("prod", None, 1, 1)]
    late_changes = [
        change(3, "DELETED", pod_document("etl")),
        change(1, "ADDED", pod_document("etl")),
    ]
    assert (
        to_sorted_rows(receive(jobs.stream_pod_census, pod_changes=late_changes)) == []
    )


def test_fatal_alerts_count_late_and_duplicate_observations_once(receive):
    def ingest_and_get_alerts(*observations: tuple[int, int, float]) -> list[tuple]:
        rows = [
            read(*key, "Pending", seconds, waiting("ErrImagePull"))
            for *key, seconds in observations
        ]
        alerts_df = receive(jobs.stream_fatal_alerts, observations=rows)
        return to_sorted_rows(
            alerts_df.filter(alerts_df.window_start == at(0)).drop(
                "namespace", "reason"
            )
        )

    assert ingest_and_get_alerts((1, 0, 5), (9, 0, 400 * DAY)) == [(at(0), 1, 1, at(5))]
    late_observations = (1, 0, 5), (1, 64, HOUR - 1), (1, 65, HOUR), (2, 63, 0)
    assert ingest_and_get_alerts(*late_observations) == [(at(0), 3, 2, at(0))]


def test_observations_for_invalid_submission_are_dropped_from_state(
    spark, receive, tmp_path
):
    def ingest_and_get_buffered_ids(submissions: list[dict], seq: int) -> list[tuple]:
        rows = [read(run_id, seq, "Running", seq) for run_id in (1, 2)]
        receive(
            jobs.stream_unwatched_submissions,
            submissions=submissions,
            observations=rows,
        )
        key_columns = ["submission_id", "observed_at"]
        output = Output(spark, str(tmp_path / "out"))
        state_table = output.table("state/early_reads", EARLY_READ_SCHEMA, key_columns)
        return to_sorted_rows(state_table.read(), "submission_id")

    assert ingest_and_get_buffered_ids([], 0) == [(1,), (2,)]
    assert ingest_and_get_buffered_ids([submission(1, namespace=None)], 1) == [(2,)] * 2
    assert ingest_and_get_buffered_ids([], 2) == [(2,)] * 3


def test_stream_deletes_old_versions_and_evicts_state_of_finished_runs(
    spark, configure, tmp_path
):
    configure({NUM_BUCKETS_KEY: "1", MAX_CHANGES_KEY: "2"})
    for run_id in range(8):
        observations = [
            read(run_id, 0, "Running", 1),
            read(run_id - 1, 1, "Succeeded", 2),
        ]
        write_input_tables(tmp_path, observations=observations[: run_id + 1])
    stream_df = Fleet(spark, str(tmp_path)).stream("observations", files_per_batch=1)
    job = OutcomeStream(stream_df, Output(spark, str(tmp_path / "out")))
    assert to_sorted_rows(job.run(), "run_id") == [(run_id,) for run_id in range(7)]
    assert to_sorted_rows(job.blocks.read(), "run_id") == [(7,)]
    assert min(job.blocks.versions()) >= 5 and min(job.outcomes.versions()) >= 5


def test_stream_rejects_existing_tables_with_missing_checkpoint(
    spark, tmp_path, odd_dir
):
    job = OutcomeStream(
        Fleet(spark, odd_dir).stream("observations"), Output(spark, str(tmp_path))
    )
    job.outcomes.write(job.read(), version=1)
    with pytest.raises(ValueError, match="is gone"):
        job.run()


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    stream_df = Fleet(spark, write_input_tables(tmp_path, observations=[])).stream(
        "observations"
    )
    job = OutcomeStream(stream_df, Output(spark, str(tmp_path / "out")))
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        write_input_tables(tmp_path, observations=[read(1, 0, "Succeeded", 9)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_rows(job.read(), "outcome") == [("SUCCEEDED",)]
