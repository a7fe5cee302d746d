from pyspark.sql.functions import col

from fleetlens.operators import matching
from fleetlens.operators.submissions import build_requests
from fleetlens.plans.pods import jobs
from fleetlens.sources.fleet import Fleet
from tests.builders import make_df, pod, submission
from tests.comparing import to_sorted_rows
from tests.odd_fleet import build_driver_labels

EXPECTED_LABELS = build_driver_labels("etl", "prod", None)


def apply_operator(operator, submissions: list[dict], pods: list[dict]):
    return operator(
        build_requests(make_df("submissions", submissions)), make_df("pods", pods)
    )


def test_pod_matches_with_extra_labels_but_not_by_fingerprint_alone():
    pods = [
        pod(1, "renamed", EXPECTED_LABELS | {"node": "n1"}, phase="Failed"),
        pod(2, "elsewhere", EXPECTED_LABELS, namespace="test"),
        pod(
            3, "bare", {"deterministic_pod_id": EXPECTED_LABELS["deterministic_pod_id"]}
        ),
        pod(4, "emptied", EXPECTED_LABELS | {"spark-role": None}),
        pod(5, "unlabelled"),
    ]
    assert to_sorted_rows(
        apply_operator(matching.match_selectors, [submission(1)] * 2, pods), "pod_id"
    ) == [(1,)]


def test_reconcile_requests_assigns_each_action():
    duplicate_labels = build_driver_labels("twin", "prod", None)
    pods = [
        pod(1, "moved", EXPECTED_LABELS),
        pod(2, "twin", duplicate_labels),
        pod(3, "copy", duplicate_labels),
        pod(4, "taken"),
    ]
    submissions = [
        submission(1),
        submission(2, application_name="twin"),
        submission(3, application_name="taken"),
        submission(4, application_name="free"),
        submission(5, application_name="free", image="etl:2"),
        submission(6, application_name="free", user_labels={"team": "data"}),
        submission(7, application_name="free", user_labels={"spark-role": "driver"}),
    ]
    placements_df = apply_operator(matching.reconcile_requests, submissions[::-1], pods)
    assert to_sorted_rows(placements_df, "submission_id", "action", "pod_name") == [
        (1, "REUSE", "moved"),
        (2, "AMBIGUOUS", None),
        (3, "CONFLICT", "taken"),
        (4, "CREATE", "free"),
        (5, "REUSE", "free"),
        (6, "CONFLICT", "free"),
        (7, "REUSE", "free"),
    ]


def test_created_pod_is_reused_by_labels_despite_nulls_and_duplicates(
    spark, result_of, tmp_path
):
    # Submissions 4 and 5 share a fingerprint: their labels differ but serialize to the same string.
    submissions = [
        submission(1, user_labels={"team": None}),
        submission(2, user_labels={"team": "None"}),
        submission(3, user_labels={}),
        submission(4, application_name=None, user_labels={"x": "1y-2"}),
        submission(5, application_name=None, user_labels={"x": "1", "y": "2"}),
        submission(6, namespace=None),
        submission(None, application_name="no-id"),
    ]
    options = {"output_dir": str(tmp_path / "out")}
    pods = [pod(1, None), pod(2, "etl", namespace=None)]
    assert result_of(
        jobs.reconcile_requests, options, submissions=submissions * 2, pods=pods
    ) == [
        (1, "prod", "CREATE", "etl"),
        (2, "prod", "REUSE", "etl"),
        (3, "prod", "CONFLICT", "etl"),
        (4, "prod", "CREATE", "spark-app"),
        (5, "prod", "CONFLICT", "spark-app"),
        (None, "prod", "CONFLICT", "no-id"),
    ]
    pods_to_create_df = spark.read.parquet(str(tmp_path / "out/pods_to_create"))
    assert to_sorted_rows(pods_to_create_df, "submission_id", "image") == [
        (1, "etl:1"),
        (4, "etl:1"),
    ]


def test_reconcile_emits_no_create_actions_once_planned_pods_exist(
    spark, odd_dir, tmp_path
):
    tables = Fleet(spark, odd_dir)
    placements_df = jobs.reconcile_requests(spark, odd_dir, str(tmp_path))
    pods_to_create_df = spark.read.parquet(str(tmp_path / "pods_to_create"))
    assert (
        pods_to_create_df.count()
        == placements_df.filter("action = 'CREATE'").count()
        > 0
    )
    columns = "namespace", "pod_name", "labels"
    pods_df = tables["pods"].select(*columns).union(pods_to_create_df.select(*columns))
    rerun_df = matching.reconcile_requests(
        build_requests(tables["submissions"]), pods_df
    )
    assert rerun_df.filter(col("action") == "CREATE").isEmpty()
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/placements"))
    assert set(to_sorted_rows(quarantined_df, "action")) == {
        ("AMBIGUOUS",),
        ("CONFLICT",),
    }
