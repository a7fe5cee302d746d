"""Tests for the pod inventory and label reports, using inline test data."""

from fleetlens.plans.pods import jobs
from fleetlens.plans.submissions.jobs import merge_labels
from tests.builders import at, pod, read, run, submission, waiting
from tests.odd_fleet import build_driver_labels


def named(submission_id: int, name: str, **columns) -> dict:
    return submission(submission_id, application_name=name, **columns)


def make_application_pod(pod_id: int, application: str, **columns) -> dict:
    return pod(
        pod_id,
        f"pod-{pod_id}",
        build_driver_labels(application, "prod", None),
        **columns,
    )


def test_user_labels_apply_only_to_driver_and_override_even_when_equal(result_of):
    labels = {"namespace": "prod", "Namespace": None}
    submissions = [named(1, None, user_labels=labels)] * 2 + [
        submission(2, namespace="")
    ]
    assert result_of(merge_labels, submissions=submissions) == [
        (1, "driver", "Namespace", "None", "USER"),
        (1, "driver", "application_name", "spark-app", "SYSTEM"),
        (1, "driver", "namespace", "prod", "OVERRIDE"),
        (1, "driver", "spark-role", "driver", "SYSTEM"),
        (1, "executor", "application_name", "spark-app", "SYSTEM"),
        (1, "executor", "namespace", "prod", "SYSTEM"),
        (1, "executor", "spark-role", "executor", "SYSTEM"),
    ]


def test_lookup_handles_zero_one_or_multiple_matching_pods(result_of):
    submissions = [
        named(1, "none"),
        named(2, "one"),
        named(3, "two"),
        named(4, "one", image=None),
    ]
    pods = [
        pod(1, "none"),
        make_application_pod(2, "one", phase="Failed"),
        make_application_pod(3, "two"),
        make_application_pod(4, "two"),
    ]
    pods.append(make_application_pod(5, "one", namespace="test"))
    assert result_of(jobs.lookup_unique, submissions=submissions * 2, pods=pods) == [
        (1, 0, "ABSENT", None),
        (2, 1, "FOUND", "pod-2"),
        (3, 2, "AMBIGUOUS", None),
    ]


def test_reuse_is_stale_when_pod_has_finished_or_spec_strings_differ(result_of):
    spec = {"image": "etl:1", "memory_request": "1G", "cpu_request": "1"}
    pods = [
        make_application_pod(1, "a", **spec, phase=None),
        make_application_pod(
            2, "b", **spec | {"cpu_request": "0.5", "memory_request": None}
        ),
        make_application_pod(3, "c", **spec, phase="Succeeded"),
        *(make_application_pod(pod_id, "d") for pod_id in (4, 5)),
    ]
    submissions = [
        named(1, "a"),
        named(2, "b", cpu_request="500m"),
        named(3, "c"),
        named(4, "d"),
    ]
    submissions.append(named(5, "a", image="etl:2"))
    assert result_of(jobs.stale_pod_reuse, submissions=submissions * 2, pods=pods) == [
        (2, 2, False, True, True, False),
        (3, 3, False, False, False, True),
        (5, 1, True, False, False, False),
    ]


def test_fingerprint_check_covers_all_drivers_and_treats_user_override_as_intact(
    result_of,
):
    overrides = {"deterministic_pod_id": "mine"}
    base_labels = build_driver_labels("etl", "prod", None)
    overridden_labels = build_driver_labels("etl", "prod", overrides)
    label_sets = {
        "plain": base_labels,
        "overwritten": overridden_labels,
        "other role": build_driver_labels("etl", "prod", {"spark-role": "leader"}),
        "extended": base_labels | {"owner": "x"},
        "overwritten and extended": overridden_labels | {"owner": "x"},
        "stripped": {
            key: value for key, value in base_labels.items() if key not in overrides
        },
        "executor": {"spark-role": "executor"},
        "bare": None,
    }
    pods = [pod(pod_id, *entry) for pod_id, entry in enumerate(label_sets.items())]
    submissions = [
        submission(1, user_labels=overrides),
        submission(2, user_labels=overrides),
    ]
    result = result_of(jobs.pod_fingerprint_check, submissions=submissions, pods=pods)
    assert [(row[2], row[-1]) for row in result] == [
        ("plain", "INTACT"),
        ("overwritten", "INTACT"),
        ("other role", "INTACT"),
        ("extended", "EDITED"),
        ("overwritten and extended", "EDITED"),
        ("stripped", "FINGERPRINT_REMOVED"),
    ]


def test_distinct_label_sets_with_same_string_form_are_counted_separately(result_of):
    cases = [
        {"a": "b", "c": "d"},
        {"c": "d", "a": "b"},
        {"a": "b,c=d"},
        {"a": None},
        {"a": "None"},
    ]
    pods = [
        pod(pod_id, str(pod_id), labels)
        for pod_id, labels in enumerate([*cases, {}, None])
    ]
    assert result_of(jobs.pod_label_sets, pods=pods) == [
        ("prod", "", 2, 5),
        ("prod", "a=None", 1, 3),
        ("prod", "a=None", 1, 4),
        ("prod", "a=b,c=d", 1, 2),
        ("prod", "a=b,c=d", 2, 0),
    ]


def test_pod_is_leaked_when_all_its_terminal_runs_failed_to_start(result_of):
    pull_error = waiting("ErrImagePull")
    observations = [
        run(1, "Succeeded", -9, -1),
        run(2, "Pending", -400, 0),
        run(3, "Pending", -1, 0, pull_error),
        run(4, "Running", 0, 5),
        run(5, "Pending", 0, 1, pull_error, pod_name="reused"),
        run(6, "Failed", 2, 3, pod_name="reused"),
        run(7, "Pending", 0, 8, pull_error, pod_name="unvisited"),
    ]
    result = result_of(
        jobs.leaked_pods,
        pods=[pod(1, "etl"), pod(2, "reused"), pod(3, "unvisited"), pod(4, "idle")],
        observations=observations * 2,
        submissions=[
            submission(8, 0),
            submission(9, 0.000001),
            submission(10, 5, image=None),
        ]
        * 2,
    )
    assert result == [
        (1, "prod", "etl", 2, "TIMEOUT", at(0), 1),
        (3, "prod", "unvisited", 7, "FATAL", at(8), 0),
    ]


def test_active_executor_without_active_driver_is_orphaned(result_of):
    def make_executor(pod_id: int, application: str | None, **columns) -> dict:
        labels = {"spark-role": "executor", "application_name": application}
        return pod(pod_id, f"e{pod_id}", labels, **columns)

    pods = [
        pod(1, "live", phase=None),
        pod(2, "done", phase="Failed"),
        make_executor(3, "live"),
        make_executor(4, "done", phase=None),
        make_executor(5, "live", namespace="test"),
        make_executor(6, None),
        make_executor(7, "done", phase="Succeeded"),
    ]
    assert result_of(jobs.orphaned_executors, pods=pods) == [
        (4, "prod", "e4", "done", "DRIVER_FINISHED", 2),
        (5, "test", "e5", "live", "DRIVER_GONE", None),
        (6, "prod", "e6", None, "NO_LABEL", None),
    ]


def test_resume_interrupted_runs_covers_every_recovery_action(result_of):
    names = dict(enumerate(["old", "unasked", "twin", "alive", "taken", "free"], 1))
    rows = [
        read(run_id, run_id, "Running", 1, pod_name=name)
        for run_id, name in names.items()
    ]
    rows += [
        run(7, "Failed", 1, 2, pod_name="old"),
        run(8, "Pending", 0, 1, pod_name="free"),
    ]
    result = result_of(
        jobs.resume_interrupted_runs,
        observations=rows * 2,
        submissions=[
            named(run_id, name) for run_id, name in names.items() if name != "unasked"
        ],
        pods=[
            make_application_pod(1, "twin"),
            make_application_pod(2, "twin"),
            make_application_pod(3, "alive"),
            pod(4, "taken"),
        ],
    )
    assert result == [
        (1, "RUNNING", 1, "SUPERSEDED", None),
        (2, "RUNNING", 2, "NO_REQUEST", None),
        (3, "RUNNING", 3, "AMBIGUOUS", None),
        (4, "RUNNING", 4, "REATTACH", "pod-3"),
        (5, "RUNNING", 5, "CONFLICT", None),
        (6, "RUNNING", 6, "RECREATE", "free"),
        (8, "PENDING", 0, "NO_REQUEST", None),
    ]
