from fleetlens.operators import admission, specs, submissions
from fleetlens.plans.submissions import jobs
from tests.builders import at, write_input_tables, make_df, submission
from tests.comparing import to_sorted_rows


def test_defaults_replace_nulls_but_not_empty_strings():
    rows = [
        submission(1, application_name=None, classpath="a.b.C"),
        submission(
            2, application_name="", memory_request="", cpu_request="", classpath="."
        ),
    ]
    normalized_df = submissions.normalize_submissions(make_df("submissions", rows))
    columns = (
        "application_name",
        "memory_request",
        "cpu_request",
        "module_path",
        "class_name",
    )
    assert to_sorted_rows(normalized_df, "submission_id", *columns, "is_valid") == [
        (1, "spark-app", "1G", "1", "a.b", "C", True),
        (2, "", "", "", "", "", True),
    ]


def test_invalid_submissions_are_quarantined_once_with_all_their_errors(
    spark, tmp_path
):
    invalid_row = submission(2, image=None, namespace="", classpath=None)
    rows = [submission(1), invalid_row, invalid_row, submission(3, classpath="Main")]
    jobs.build_pod_requests(
        spark, write_input_tables(tmp_path, submissions=rows), str(tmp_path / "out")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/submissions"))
    assert to_sorted_rows(quarantined_df, "submission_id", "errors") == [
        (2, "missing_image,missing_namespace,missing_classpath"),
        (3, "bad_classpath"),
    ]
    (pod_request,) = spark.read.parquet(str(tmp_path / "out/pod_requests")).collect()
    assert pod_request.labels["deterministic_pod_id"] == "87ec48c1"


def test_secrets_are_bound_to_driver_and_executor_without_trimming():
    rows = [
        submission(1, secrets_csv="a, b,,a"),
        submission(2, secrets_csv=""),
        submission(3),
    ]
    assert to_sorted_rows(
        submissions.secret_bindings(make_df("submissions", rows))
    ) == [
        (1, role, pos, name)
        for role in ("driver", "executor")
        for pos, name in enumerate(["a", " b", "", "a"])
    ]


def test_reverting_to_previous_spec_creates_new_version():
    rows = [
        submission(1, 0),
        submission(2, 100, memory_request="1G", secrets_csv=""),
        submission(3, 200, image="etl:2"),
        submission(4, 200),
    ]
    history_df = specs.spec_history(make_df("submissions", rows * 2))
    assert to_sorted_rows(
        history_df, "version", "image", "valid_from", "valid_to", "submission_count"
    ) == [
        (1, "etl:1", at(0), at(200), 2),
        (2, "etl:2", at(200), at(200), 1),
        (3, "etl:1", at(200), None, 1),
    ]


def test_admission_errors_report_syntax_and_length_violations():
    rows = [
        submission(1, namespace="n" * 63, memory_request=".5Pi", secrets_csv="s" * 253),
        submission(2, user_labels={"example.test/Team_1": "", "tier": None}),
        submission(
            3, application_name="a" * 64, cpu_request="-1", secrets_csv="db,,DB,"
        ),
        submission(4, namespace="a.b", user_labels={"a/b/c": "fine", "note": "ends\n"}),
    ]
    errors_df = admission.admission_errors(
        submissions.build_requests(make_df("submissions", rows))
    )
    assert to_sorted_rows(errors_df) == [
        (3, "cpu_request", "-1"),
        (3, "label_value", "a" * 64),
        (3, "secret_name", ""),
        (3, "secret_name", "DB"),
        (4, "label_key", "a/b/c"),
        (4, "label_value", "ends\n"),
        (4, "namespace", "a.b"),
    ]
