"""Tests for run outcome and time breakdown reports, using handwritten input rows."""

from fleetlens.plans.api import jobs as api_jobs
from fleetlens.plans.runs import jobs
from tests.builders import at, attempt, exited, read, run, session, submission, waiting

IMAGE_PULL_ERROR = waiting("ErrImagePull")


def test_namespace_report_counts_outcomes_and_remaining_pods(result_of):
    observations = [
        run(1, "Succeeded", 0, 10.9),
        run(2, "Succeeded", 5, 2),
        run(3, "Pending", 0, 300),
        run(4, "Pending", 0, 300.000001),
        run(5, "Running", 0, 7, namespace="Prod"),
    ]
    assert result_of(jobs.namespace_outcome_report, observations=observations * 2) == [
        ("Prod", "RUNNING", 1, None, 1, 1.0),
        ("prod", "PENDING", 1, None, 1, 0.25),
        ("prod", "SUCCEEDED", 2, 7, 0, 0.5),
        ("prod", "TIMEOUT", 1, 300, 1, 0.25),
    ]


def test_image_failures_count_once_per_run_and_reason_in_deciding_observation(
    result_of,
):
    observations = [
        read(
            1,
            0,
            "Pending",
            5,
            IMAGE_PULL_ERROR,
            IMAGE_PULL_ERROR,
            waiting("InvalidImageName"),
        ),
        read(1, 1, "Pending", 6, waiting("CrashLoopBackOff")),
        read(2, 0, "Pending", 9, IMAGE_PULL_ERROR, namespace="test"),
        read(3, 0, "Running", 1),
        read(4, 0, "Pending", 999),
        *(read(run_id, 0, "Pending", 1, IMAGE_PULL_ERROR) for run_id in (5, 6)),
    ]
    submissions = [submission(4, classpath=None), submission(5, image=None)]
    submissions += map(submission, [1, 1, 2, 3])
    assert result_of(
        jobs.startup_failures_by_image,
        observations=observations,
        submissions=submissions,
    ) == [
        ("etl:1", "ErrImagePull", 2, 2, at(5), at(9), 4, 0.5),
        ("etl:1", "InvalidImageName", 1, 1, at(5), at(5), 4, 0.25),
    ]


def test_failure_signatures_mask_numbers_and_break_ties_by_lowest_exit_code(result_of):
    observations = [
        run(
            1,
            "Failed",
            0,
            1,
            exited(9, "Error", " row 12\nof 3"),
            exited(9, "Error", "row 7"),
        ),
        run(2, "Succeeded", 0, 1, exited(9, "Error", "row 345")),
        run(3, "Failed", 0, 1, *map(exited, [10, 2, 3, 4, 5])),
        run(4, "Failed", 0, 1),
    ]
    assert result_of(jobs.top_failure_signatures, observations=observations * 2) == [
        ("prod", 1, 9, "Error", "row #", 2, 1),
        *(("prod", rank, rank, "", "", 1, 3) for rank in (2, 3, 4, 5)),
    ]


def test_abandoned_startups_count_completions_only_after_deciding_observation(
    result_of,
):
    observations = [
        *(read(run_id, 0, "Failed", 1, IMAGE_PULL_ERROR) for run_id in (1, 2)),
        read(2, 1, "Succeeded", 2),
        read(2, 2, "Failed", 3),
        read(3, 0, "Pending", 301),
        read(3, 1, "Succeeded", 400, exited(1)),
        read(4, 0, "Succeeded", 1),
    ]
    assert result_of(jobs.abandoned_startups, observations=observations * 2) == [
        ("ErrImagePull", 2, 1, 0, 2),
        ("TIMEOUT", 1, 0, 1, None),
    ]


def test_cleanup_audit_reports_each_status(result_of):
    phases = ["Succeeded", "Failed", "Succeeded", "Running", "Running", "Pending"]
    attempts = [
        attempt(1, 1, False, verb="delete", http_status=404),
        attempt(2, 1, False, verb="delete"),
        attempt(3, 1, True, verb="Delete"),
        *(attempt(4, attempt_number, False) for attempt_number in (1, 2, 3)),
        *(attempt(5, attempt_number, False) for attempt_number in (1, 2, 2)),
        *(attempt(call_id, 1, True, verb="delete") for call_id in (6, 7)),
    ]
    observations = [run(run_id, phase, 0, 1) for run_id, phase in enumerate(phases, 1)]
    assert result_of(
        api_jobs.cleanup_audit, observations=observations, attempts=attempts
    ) == [
        (1, "SUCCEEDED", True, "CLEANED"),
        (2, "FAILED", True, "DELETE_FAILED"),
        (3, "SUCCEEDED", True, "NOT_ATTEMPTED"),
        (4, "RUNNING", True, "NOT_ATTEMPTED"),
        (5, "RUNNING", False, "NOT_OWED"),
        (6, "PENDING", False, "UNEXPECTED_DELETE"),
    ]


def test_placement_failures_report_invalid_fields_or_latest_conflicting_submission(
    result_of,
):
    def make_attempt(
        call_id: int,
        submission_id: int,
        seconds: float,
        status: int | None,
        verb="create",
    ) -> dict:
        columns = {"submission_id": submission_id, "verb": verb, "http_status": status}
        return attempt(call_id, 1, status == 201, seconds, **columns)

    attempts = [
        *(
            make_attempt(10 + submission_id, submission_id, 10, 201)
            for submission_id in (1, 2)
        ),
        make_attempt(13, 3, 10, 409),
        make_attempt(14, 4, 9, 409),
        *(
            make_attempt(n, 5, n, status)
            for n, status in [(20, 201), (21, 201), (22, 409)]
        ),
        make_attempt(31, 6, 1, 500),
        make_attempt(30, 6, 1, 422),
        make_attempt(40, 7, 1, None, "list"),
        make_attempt(41, 8, 1, 403),
        make_attempt(42, 1, 1, 500, "read"),
    ]
    submissions = [*map(submission, range(1, 6)), submission(8, image=None)]
    submissions.append(submission(6, application_name="Bad Name", memory_request="4g"))
    actual = result_of(
        api_jobs.placement_failures, attempts=attempts * 2, submissions=submissions * 2
    )
    invalid_fields = "label_value,memory_request,pod_name"
    assert actual == [
        (3, "prod", "etl", 13, "create", at(10), 409, None, "NAME_TAKEN", "", 2),
        (4, "prod", "etl", 14, "create", at(9), 409, None, "NAME_TAKEN", "", None),
        (5, "prod", "etl", 22, "create", at(22), 409, None, "NAME_TAKEN", "", 2),
        (
            6,
            "prod",
            "Bad Name",
            30,
            "create",
            at(1),
            422,
            None,
            "REFUSED",
            invalid_fields,
            None,
        ),
        (7, None, None, 40, "list", at(1), None, None, "NO_ANSWER", "", None),
        (8, None, None, 41, "create", at(1), 403, None, "API_ERROR", "", None),
    ]


def test_run_time_breakdown_has_no_gaps_overlaps_or_negative_durations(result_of):
    observations = [
        read(1, 0, "Running", 10),
        read(1, 1, "Succeeded", 100),
        read(2, 0, "Running", 20),
        read(2, 1, "Failed", 15),
        read(3, 0, "Running", 1),
        read(4, 0, "Succeeded", 1),
    ]
    intervals = [
        (5, at(20)),
        (15, at(30)),
        (16, at(17)),
        (30, at(35)),
        (60, at(50)),
        (90, None),
    ]
    sessions = [
        session(session_id, opened_s, submission_id=1, closed_at=closed_at)
        for session_id, (opened_s, closed_at) in enumerate(intervals, 10)
    ]
    sessions += [session(1, 0, namespace=""), session(2, 0)]
    actual = result_of(
        jobs.run_time_breakdown,
        submissions=[submission(1, -3), submission(2, 4), submission(3)] * 2,
        observations=observations * 2,
        spark_sessions=sessions * 2,
    )
    assert actual == [
        (1, "prod", "etl", "SUCCEEDED", 3_000_000, 10_000_000, 35_000_000, 55_000_000),
        (2, "prod", "etl", "FAILED", 0, 16_000_000, 0, 0),
    ]
