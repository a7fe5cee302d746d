import pytest

from fleetlens.operators import concurrency, runs, status_log
from fleetlens.plans.runs.jobs import publish_run_reports
from tests.builders import DAY, MONDAY, at, exited, make_df, read, run, waiting
from tests.comparing import assert_matches_sql, to_sorted_rows

IMAGE_PULL_ERROR = waiting("ErrImagePull", " no answer\n")

# Each scenario lists observations as (phase, seconds, containers...), then outcome and elapsed_s.
RUN_SCENARIOS = {
    "on the deadline": ([("Pending", 300)], "PENDING", None),
    "just past the deadline": ([("Pending", 300.000001)], "TIMEOUT", 300),
    "started past the deadline": (
        [("Pending", 299), ("Running", 400)],
        "RUNNING",
        None,
    ),
    "no phase counts as started": ([(None, 1), ("Pending", 999)], "RUNNING", None),
    "fatal in any phase": ([("Succeeded", 5, IMAGE_PULL_ERROR)], "FATAL", 5),
    "fatal is final": (
        [("Pending", 5, IMAGE_PULL_ERROR), ("Succeeded", 9)],
        "FATAL",
        5,
    ),
    "timeout is final": ([("Pending", 301), ("Succeeded", 400)], "TIMEOUT", 301),
    "stuck after the start": (
        [("Running", 1), ("Running", 2, IMAGE_PULL_ERROR), ("Succeeded", 3)],
        "SUCCEEDED",
        3,
    ),
    "an exit code beats the phase": (
        [("Succeeded", 7, exited(0), exited(2))],
        "FAILED",
        7,
    ),
    "order is by seq, not time": ([("Failed", 50), ("Succeeded", 10)], "FAILED", 50),
    "clock set back": ([("Succeeded", -1.9)], "SUCCEEDED", -1),
}


@pytest.fixture(scope="module")
def outcomes() -> dict:
    rows = [
        read(run_id, seq, *step, pod_name=name)
        for run_id, (name, (steps, *_)) in enumerate(RUN_SCENARIOS.items())
        for seq, step in enumerate(steps)
    ]
    outcomes_df = runs.run_outcomes(make_df("observations", rows[::-1] * 2))
    return {row.pod_name: row for row in outcomes_df.collect()}


@pytest.mark.parametrize("story", RUN_SCENARIOS)
def test_outcome(outcomes, story):
    _, outcome, elapsed_s = RUN_SCENARIOS[story]
    row = outcomes[story]
    assert (row.outcome, row.elapsed_s) == (outcome, elapsed_s)
    assert row.cleanup == (outcome in ("SUCCEEDED", "FAILED"))


def test_startup_timeout_is_configurable():
    df = make_df(
        "observations", [read(1, 0, "Pending", 200), read(1, 1, "Succeeded", 250)]
    )
    assert to_sorted_rows(runs.run_outcomes(df, timeout_s=180), "outcome") == [
        ("TIMEOUT",)
    ]
    assert to_sorted_rows(runs.compare_timeouts(df, 180, 300)) == [
        ("prod", "TIMEOUT", "STARTED", 1, 1)
    ]


def test_details_list_regular_containers_first_and_ignore_init_exit_codes():
    crash_loop = waiting("CrashLoopBackOff", name=None)
    rows = [
        read(
            1,
            0,
            "Pending",
            1,
            IMAGE_PULL_ERROR,
            None,
            init_container_statuses=[crash_loop],
        ),
        read(
            2,
            0,
            "Succeeded",
            1,
            exited(2, name="side"),
            exited(137, "OOMKilled", "\u3000x "),
        ),
        read(3, 0, "Failed", 1, init_container_statuses=[exited(1)]),
    ]
    details = to_sorted_rows(
        runs.run_outcomes(make_df("observations", rows)), "run_id", "detail"
    )
    assert [detail for _, detail in details] == [
        "main reason=ErrImagePull message=no answer; <unknown> reason=CrashLoopBackOff message=",
        "side=exit_code:2 reason: message:; main=exit_code:137 reason:OOMKilled message:x",
        "",
    ]


def test_long_run_is_tracked_across_sequence_slices():
    seqs = [0, 65_535, 65_536, 500_000, 2**31 - 1]
    phases = ["Pending", "Running", "Running", "Running", None]
    seconds = [0, 9, 8, 7, 20]
    df = make_df(
        "observations", [read(1, *step) for step in zip(seqs, phases, seconds)]
    )
    intervals_df = status_log.phase_intervals(df)
    assert set(
        to_sorted_rows(intervals_df, "first_seq", "read_count", "duration_us")
    ) == {
        (0, 1, 9_000_000),
        (65_535, 3, 11_000_000),
        (2**31 - 1, 1, None),
    }
    audit_df = status_log.audit_log(df, make_df("submissions", []))
    assert to_sorted_rows(
        audit_df, "missing_reads", "clock_steps", "no_submission"
    ) == [(2**31 - 5, 2, True)]


@pytest.mark.parametrize(("first", "shuffles"), [(0, 1), (65_533, 2), (-65_538, 2)])
def test_phase_intervals_deduplicate_and_shuffle_twice_only_for_long_runs(
    plan_of, first, shuffles
):
    phases = ["Pending", None, None, None, "Pending", "Pending"]
    rows = [read(1, first + n, phase, n) for n, phase in enumerate(phases)]
    rows += [read(None, 0, "Running", 0, observed_at=None), read(None, 1, "Running", 1)]
    rows += [read(None, 1, "Running", 2)]
    intervals_df = status_log.phase_intervals(make_df("observations", rows * 2))
    assert plan_of(intervals_df).count("Exchange") == shuffles
    assert set(
        to_sorted_rows(
            intervals_df, "run_id", "first_seq", "phase", "read_count", "duration_us"
        )
    ) == {
        (1, first, "Pending", 1, 1_000_000),
        (1, first + 1, None, 3, 3_000_000),
        (1, first + 4, "Pending", 2, None),
        (None, 0, "Running", 3, None),
    }


def test_phase_intervals_handle_empty_log_and_null_seq():
    assert status_log.phase_intervals(make_df("observations", [])).isEmpty()
    df = make_df(
        "observations", [read(1, None, "Running", 0), read(1, 0, "Running", 1)] * 2
    )
    assert to_sorted_rows(
        status_log.phase_intervals(df), "first_seq", "read_count"
    ) == [(None, 2)]


def test_adjacent_runs_do_not_overlap():
    periods = {1: (0, 100), 2: (100, 200), 3: (100, 150), 4: (120, 120), 5: (149, 300)}
    df = make_df(
        "observations", [run(n, "Running", *period) for n, period in periods.items()]
    )
    overlaps_df = concurrency.overlapping_runs(concurrency.run_spans(df))
    assert to_sorted_rows(overlaps_df, "run_id", "overlap_count", "earlier_count") == [
        (2, 2, 0),
        (3, 2, 0),
        (5, 2, 2),
    ]


def test_runs_spanning_midnight_count_toward_next_daily_peak():
    rows = [
        run(1, "Running", 10, 3 * DAY),
        run(2, "Running", 500, DAY + 1, namespace="test"),
    ]
    peaks_df = concurrency.daily_peaks(
        concurrency.run_spans(make_df("observations", rows))
    )
    assert to_sorted_rows(
        peaks_df.filter("namespace IS NULL"), "day", "peak_runs", "peak_at"
    ) == [
        (MONDAY.date(), 2, at(500)),
        (at(DAY).date(), 2, at(DAY)),
        (at(2 * DAY).date(), 1, at(2 * DAY)),
    ]


def test_reports_from_materialized_run_table_match_reports_from_log(
    spark, odd_dir, tmp_path
):
    row_counts = to_sorted_rows(publish_run_reports(spark, odd_dir, str(tmp_path)))
    assert len(row_counts) == 12
    for name, row_count in row_counts:
        assert (
            assert_matches_sql(spark.read.parquet(str(tmp_path / name)), name, odd_dir)
            == row_count
        )
