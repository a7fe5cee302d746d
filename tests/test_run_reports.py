from fleetlens.operators import failures, resources, run_reports, specs
from fleetlens.operators.runs import run_outcomes
from tests.builders import DAY, HOUR, exited, make_df, run, submission
from tests.comparing import to_sorted_rows


def create_run_outcomes_df(*observations: dict):
    return run_outcomes(make_df("observations", list(observations)))


def test_in_progress_runs_neither_extend_nor_break_failure_streak():
    phases = ["Failed", "Running", "Failed", "Succeeded", "Failed"]
    runs_df = create_run_outcomes_df(
        *(run(n, phase, 100 * n, 100 * n + 10) for n, phase in enumerate(phases))
    )
    streaks_df = failures.failure_streaks(runs_df)
    assert to_sorted_rows(
        streaks_df, "first_run_id", "failed_runs", "recovery_run_id", "recovery_s"
    ) == [
        (0, 2, 3, 300),
        (4, 1, None, None),
    ]


def test_baseline_is_latest_success_as_of_run_start():
    runs_df = create_run_outcomes_df(
        run(1, "Failed", 0, 999),
        run(2, "Succeeded", 0, 100),
        run(3, "Succeeded", 0, 100),
        run(4, "Succeeded", 50, 101),
        run(5, "Failed", 100, 999),
    )
    rows = [
        *map(submission, range(5)),
        submission(5, image=None, cpu_request="1", secrets_csv="a"),
    ]
    assert to_sorted_rows(
        specs.changes_since_last_success(runs_df, make_df("submissions", rows))
    ) == [
        (1, "FAILED", None, None),
        (5, "FAILED", 3, "image,secrets_csv"),
    ]


def test_rolling_success_rate_covers_seven_calendar_days():
    phase_by_day = {0: "Succeeded", 6: "Failed", 7: "Failed", 20: "Running"}
    runs_df = create_run_outcomes_df(
        *(
            run(day, phase, day * DAY, day * DAY + 1)
            for day, phase in phase_by_day.items()
        )
    )
    daily_rates = sorted(
        to_sorted_rows(run_reports.daily_health(runs_df), "day", "success_rate_7d")
    )
    assert [rate for _, rate in daily_rates] == [1.0, 0.5, 0.0, None]


def test_run_is_overdue_only_above_three_times_median_duration():
    runs_df = create_run_outcomes_df(
        *(run(n, "Succeeded", 0, end) for n, end in enumerate([1, 10, 20, 500])),
        run(5, "Running", 0, 45),
        run(6, "Running", 0, 46),
        run(7, "Running", 0, 46, pod_name="new"),
    )
    assert to_sorted_rows(
        run_reports.overdue_runs(runs_df), "run_id", "typical_s", "overdue"
    ) == [
        (5, 15.0, False),
        (6, 15.0, True),
        (7, None, None),
    ]


def test_memory_recommendations_compare_bytes_not_strings():
    oom = exited(137, "OOMKilled")
    attempts = [
        ("1G", oom),
        ("1.5Gi", oom),
        ("1536Mi", None),
        ("1.7G", None),
        ("2e9", None),
    ]
    runs_df = create_run_outcomes_df(
        *(run(n, "Succeeded", 0, 9, status) for n, (_, status) in enumerate(attempts))
    )
    rows = [
        submission(n, memory_request=memory) for n, (memory, _) in enumerate(attempts)
    ]
    assert to_sorted_rows(
        resources.memory_recommendations(runs_df, make_df("submissions", rows))
    ) == [("prod", "etl", 5, 2, 1536 * 2**20, 1_700_000_000)]


def test_run_accrues_no_resource_hours_when_either_request_is_invalid():
    runs_df = create_run_outcomes_df(
        run(1, "Failed", 0, 2 * HOUR), run(2, "Succeeded", 0, HOUR)
    )
    rows = [
        submission(1, cpu_request="500m", memory_request="2Gi"),
        submission(2, cpu_request="8", memory_request="4g"),
    ]
    usage_df = resources.driver_resource_hours(runs_df, make_df("submissions", rows))
    assert to_sorted_rows(usage_df) == [("prod", None, 2, 1, 1.0, 4.0)]
