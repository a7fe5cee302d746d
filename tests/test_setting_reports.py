"""Tests for the session configuration reports, using inline test data."""

from fleetlens.operators.setting_reports import COMMIT_ALGORITHM_KEY
from fleetlens.operators.settings import (
    EXECUTOR_CORES_KEY,
    EXECUTOR_INSTANCES_KEY,
    PACKAGES_KEY,
)
from fleetlens.plans.sessions import jobs
from tests.builders import DAY, HOUR, at, run, session


def defaults(conf: dict[str, str]) -> list[dict]:
    return [{"conf_key": key, "conf_value": value} for key, value in conf.items()]


def test_user_settings_are_classified_as_shadowed_added_redundant_or_changed(result_of):
    sessions = [
        session(
            1,
            executor_cores=2,
            extra_conf={EXECUTOR_CORES_KEY: "2", PACKAGES_KEY: "b", "own": None},
        ),
        session(
            2,
            jars_packages="g:a:1",
            extra_conf={EXECUTOR_CORES_KEY: "4", PACKAGES_KEY: "a"},
        ),
        session(3, extra_conf={EXECUTOR_CORES_KEY: "4", EXECUTOR_INSTANCES_KEY: None}),
        session(4, namespace=None, extra_conf={"refused": "1"}),
    ]
    tables = {
        "spark_sessions": sessions * 2,
        "conf_defaults": defaults({EXECUTOR_CORES_KEY: "4"}),
    }
    assert result_of(jobs.config_override_report, **tables) == [
        ("own", 1, 0, 1, 0, 0, None),
        (EXECUTOR_CORES_KEY, 3, 0, 0, 2, 1, "4"),
        (EXECUTOR_INSTANCES_KEY, 1, 0, 0, 1, 0, None),
        (PACKAGES_KEY, 2, 1, 1, 0, 0, "a"),
    ]


def test_core_hours_use_effective_executor_config_and_split_at_midnight(result_of):
    def make_session(
        session_id: int, start: int, end: int | None, **extra_conf: str
    ) -> dict:
        columns = {
            "executor_instances": 3,
            "executor_cores": 1,
            "extra_conf": extra_conf,
        }
        return session(
            session_id, start * HOUR, closed_at=end and at(end * HOUR), **columns
        )

    sessions = [
        make_session(1, 23, 26),
        make_session(2, 22, 24, **{EXECUTOR_INSTANCES_KEY: "010"}),
        make_session(3, 48, 49, **{EXECUTOR_CORES_KEY: " 2"}),
        make_session(4, 1, None),
        make_session(5, 2, 2),
    ]
    tables = {
        "spark_sessions": sessions * 2,
        "conf_defaults": defaults({EXECUTOR_CORES_KEY: "2"}),
    }
    assert result_of(jobs.executor_core_hours, **tables) == [
        ("prod", at(0).date(), 2, 0, 46.0),
        ("prod", at(DAY).date(), 1, 0, 12.0),
        ("prod", at(2 * DAY).date(), 1, 1, 0.0),
    ]


def test_package_usage_ignores_malformed_coordinates_and_counts_version_conflicts(
    result_of,
):
    sessions = [
        session(1, 1, jars_packages=" g:a:1 ,g:a:1,g:a:2,g:b,g::1,g:c:1:x"),
        session(
            2, 2, app_name="other", jars_packages="", extra_conf={PACKAGES_KEY: "g:a:1"}
        ),
        session(3, 3),
        session(4, 4, extra_conf={PACKAGES_KEY: None}),
    ]
    tables = {
        "spark_sessions": sessions * 2,
        "conf_defaults": defaults({PACKAGES_KEY: "g:usual:9"}),
    }
    assert result_of(jobs.package_version_usage, **tables) == [
        ("g:a", "1", 2, 2, at(2), 1),
        ("g:a", "2", 1, 1, at(1), 1),
        ("g:usual", "9", 1, 1, at(3), 0),
    ]


def test_commit_algorithm_v2_risks_partial_output_until_later_run_succeeds(result_of):
    observations = [
        run(1, "Failed", 0, 10),
        run(2, "Failed", 0, 9),
        run(3, "Succeeded", 10, 20),
    ]
    sessions = [
        session(1),
        session(2, extra_conf={COMMIT_ALGORITHM_KEY: None}),
        session(3),
    ]
    sessions.append(
        session(4, submission_id=1, extra_conf={COMMIT_ALGORITHM_KEY: "2 "})
    )
    tables = {
        "spark_sessions": sessions * 2,
        "conf_defaults": defaults({COMMIT_ALGORITHM_KEY: "2"}),
    }
    assert result_of(
        jobs.partial_output_risks, observations=observations, **tables
    ) == [
        (1, 1, "2", None, True, False),
        (2, 2, None, None, False, True),
        (4, 1, "2 ", None, False, False),
    ]
