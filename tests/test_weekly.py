from datetime import timedelta
from pathlib import Path

from fleetlens.operators.runs import STARTUP_TIMEOUT_S, run_outcomes
from fleetlens.plans.runs.jobs import incremental_run_outcomes
from fleetlens.plans.runs.weekly import WeeklyOutcomeTable
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output
from tests.builders import DAY, MONDAY, at, write_input_tables, read, waiting
from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.stopping import stopped_while_writing


def test_restart_keeps_committed_weeks_and_processes_only_remaining_weeks(
    spark, tmp_path, odd_dir
):
    with stopped_while_writing("20250331"):
        incremental_run_outcomes(spark, odd_dir, str(tmp_path))
    observations_df = Fleet(spark, odd_dir)["observations"]
    weekly_outcomes = WeeklyOutcomeTable(
        Fleet(spark, odd_dir), Output(spark, str(tmp_path)), STARTUP_TIMEOUT_S
    )
    assert weekly_outcomes.finished_weeks() == [
        MONDAY.date() - timedelta(weeks=1),
        MONDAY.date(),
    ]
    expected_df = run_outcomes(
        observations_df.filter(observations_df.received_at < at(7 * DAY))
    )
    columns = "run_id", "outcome", "elapsed_s", "detail", "cleanup"
    assert to_sorted_rows(weekly_outcomes.read(), *columns) == to_sorted_rows(
        expected_df, *columns
    )

    committed_files = set(tmp_path.glob("*/changes/version=*20250324/*/part-*"))
    resumed_df = incremental_run_outcomes(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, "incremental_run_outcomes", odd_dir)
    assert (
        set(tmp_path.glob("*/changes/version=*20250324/*/part-*"))
        == committed_files
        != set()
    )

    versions = weekly_outcomes.table.versions()
    incremental_run_outcomes(spark, odd_dir, str(tmp_path))
    assert weekly_outcomes.table.versions() == versions


def test_late_observations_update_outcome_in_same_and_later_weeks(spark, tmp_path):
    def ingest_and_get_outcomes(row: dict) -> list[tuple]:
        data_dir = write_input_tables(tmp_path, observations=[row])
        outcomes_df = incremental_run_outcomes(spark, data_dir, str(tmp_path / "out"))
        return to_sorted_rows(outcomes_df, "outcome", "first_outcome", "last_batch")

    assert ingest_and_get_outcomes(read(1, 1, "Running", 5)) == [
        ("RUNNING", "RUNNING", MONDAY.date())
    ]
    assert ingest_and_get_outcomes(read(1, 2, "Succeeded", DAY)) == [
        ("SUCCEEDED", "SUCCEEDED", MONDAY.date())
    ]
    late_row = read(
        1, 0, "Pending", 1, waiting("ErrImagePull"), received_at=at(7 * DAY)
    )
    assert ingest_and_get_outcomes(late_row) == [
        ("FATAL", "SUCCEEDED", at(7 * DAY).date())
    ]


def test_new_file_backfills_already_committed_week(spark, tmp_path):
    def run_incremental_job() -> list[tuple]:
        outcomes_df = incremental_run_outcomes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return to_sorted_rows(
            outcomes_df,
            "run_id",
            "outcome",
            "first_outcome",
            "first_batch",
            "last_batch",
        )

    write_input_tables(
        tmp_path,
        observations=[read(1, 1, "Succeeded", 9), read(2, 1, "Failed", 7 * DAY)],
    )
    run_incremental_job()
    fatal_row = read(1, 0, "Pending", 1, waiting("ErrImagePull"))
    write_input_tables(
        tmp_path,
        observations=[fatal_row, read(2, 0, "Pending", 1), read(3, 0, "Running", 1)],
    )
    for table in ("weekly_run_outcomes", "applied_status_files"):
        with stopped_while_writing(table):
            run_incremental_job()
    first_week = MONDAY.date()
    second_week = at(7 * DAY).date()
    assert run_incremental_job() == [
        (1, "FATAL", "FATAL", first_week, first_week),
        (2, "FAILED", "PENDING", first_week, second_week),
        (3, "RUNNING", "RUNNING", first_week, first_week),
    ]


def test_second_file_with_same_size_and_week_is_processed(spark, tmp_path):
    for run_id in (1, 2):
        data_dir = write_input_tables(
            tmp_path / f"day {run_id}", observations=[read(run_id, 0, "Failed", 1)]
        )
        outcomes_df = incremental_run_outcomes(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(outcomes_df, "run_id") == [(1,), (2,)]


def test_file_overwritten_in_place_is_reprocessed(spark, tmp_path):
    input_file = Path(
        write_input_tables(tmp_path, observations=[]),
        "observations.parquet",
        "part-0.parquet",
    )
    for run_id in (1, 2):
        write_input_tables(
            tmp_path / str(run_id), observations=[read(run_id, 0, "Failed", 1)]
        )
        input_file.write_bytes(next(tmp_path.glob(f"{run_id}/*/part-*")).read_bytes())
        outcomes_df = incremental_run_outcomes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert to_sorted_rows(outcomes_df, "run_id") == [(1,), (2,)]
