"""Tests for the jobs that classify individual observations, using inline test data."""

from fleetlens.plans.runs import jobs
from tests.builders import at, exited, read, waiting


def test_any_phase_other_than_exact_pending_counts_as_started(result_of):
    phases = ["Pending", "pending", None, "Unknown", "Failed", "Succeeded", "Failed "]
    rows = [read(1, seq, phase, 0, exited(1)) for seq, phase in enumerate(phases)]
    assert result_of(jobs.classify_phases, observations=rows * 2) == [
        (1, 0, "Pending", False, False),
        (1, 1, "pending", True, False),
        (1, 2, None, True, False),
        (1, 3, "Unknown", True, False),
        (1, 4, "Failed", True, True),
        (1, 5, "Succeeded", True, True),
        (1, 6, "Failed ", True, False),
    ]


def test_fatal_reasons_list_regular_containers_before_init_containers(result_of):
    init_statuses = [waiting("CrashLoopBackOff", name="setup")]
    pull_error = waiting("ErrImagePull", "\u3000no\nsuch \x1f", name=None)
    rows = [
        read(
            1, 0, "Running", 0, None, pull_error, init_container_statuses=init_statuses
        ),
        read(
            1,
            1,
            "Pending",
            0,
            *map(waiting, ["ContainerCreating", "errimagepull", None])
        ),
        read(1, 2, "Pending", 0),
    ]
    detail = "<unknown> reason=ErrImagePull message=no\nsuch; "
    detail += "setup reason=CrashLoopBackOff message="
    assert result_of(jobs.fatal_waiting_reasons, observations=rows * 2) == [
        (1, 0, 2, detail)
    ]


def test_failed_phase_or_nonzero_regular_container_exit_counts_as_failure(result_of):
    rows = [
        read(
            1,
            0,
            "Succeeded",
            0,
            exited(0),
            exited(None),
            init_container_statuses=[exited(9)],
        ),
        read(1, 1, "Failed", 0),
        read(1, 2, "Succeeded", 0, exited(-1, " Error", " x ", None), None, exited(2)),
        read(1, 3, None, 0),
    ]
    detail = "<unknown>=exit_code:-1 reason: Error message:x; main=exit_code:2 reason: message:"
    assert result_of(jobs.exit_verdicts, observations=rows * 2) == [
        (1, 0, False, None),
        (1, 1, True, ""),
        (1, 2, True, detail),
        (1, 3, False, None),
    ]


def test_first_terminal_observation_is_selected_by_seq_not_timestamp(result_of):
    rows = [
        read(1, 0, "Pending", 1, waiting("ErrImagePull")),
        read(1, 4, "Succeeded", 900, exited(0), exited(None), None, exited(7)),
        read(1, 5, "Failed", 2),
        read(2, 3, "Failed", 5),
        read(3, 0, "Running", 5),
    ]
    assert result_of(jobs.completion_snapshots, observations=rows * 2) == [
        (1, 4, "prod", "etl", at(900), "Succeeded", "0,7"),
        (2, 3, "prod", "etl", at(5), "Failed", ""),
    ]
