from random import Random

import pytest

from fleetlens.operators import inventory, pod_feed
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.runs import run_outcomes
from fleetlens.plans.pods import jobs
from fleetlens.sources.output import Output
from tests.builders import (
    at,
    change,
    write_input_tables,
    make_df,
    pod,
    pod_document,
    run,
    submission,
)
from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.stopping import stopped_while_writing

VALID_POD_DOCUMENT = pod_document("etl")

# Deliberately malformed test documents.
MALFORMED = [
    None,
    "",
    "null",
    '"text"',
    VALID_POD_DOCUMENT[:-1],
    f"[{VALID_POD_DOCUMENT}]",
    f"{VALID_POD_DOCUMENT} trailing",
    f"{VALID_POD_DOCUMENT}\n{VALID_POD_DOCUMENT}",
    f"{VALID_POD_DOCUMENT},{VALID_POD_DOCUMENT}",
    VALID_POD_DOCUMENT + "]}",
    VALID_POD_DOCUMENT + '],"items":[' + VALID_POD_DOCUMENT,
    VALID_POD_DOCUMENT + '],"other":[{}',
    VALID_POD_DOCUMENT.replace('"', "'"),
    VALID_POD_DOCUMENT[:-1] + ', "extra": NaN}',
    VALID_POD_DOCUMENT[:-1] + ', "extra": 01}',
    VALID_POD_DOCUMENT[:-1] + ', "extra": "raw\nbreak"}',
    VALID_POD_DOCUMENT[:-1] + ', "extra": "\\q"}',
    VALID_POD_DOCUMENT[:-1] + ",}",
    VALID_POD_DOCUMENT.replace('"Running"', "Running"),
]


def test_parse_changes_requires_exactly_one_json_object():
    expected_statuses = dict.fromkeys(MALFORMED, "MALFORMED") | {
        "{}": "NO_KEY",
        VALID_POD_DOCUMENT.replace("metadata", "Metadata"): "NO_KEY",
        VALID_POD_DOCUMENT.replace("metadata", "\\u006detadata"): "OK",
        VALID_POD_DOCUMENT[:-1] + ', "broken": "x", "items": [1]}': "OK",
        f"\r\n {VALID_POD_DOCUMENT}\t": "OK",
    }
    rows = [
        change(change_id, "ADDED", document)
        for change_id, document in enumerate(expected_statuses)
    ]
    parsed_df = pod_feed.parse_changes(make_df("pod_changes", rows))
    statuses = dict(to_sorted_rows(parsed_df, "change_id", "status"))
    assert {
        document: statuses[n] for n, document in enumerate(expected_statuses)
    } == expected_statuses


def test_invalid_documents_are_quarantined_with_raw_text(spark, tmp_path):
    rows = [
        change(1, "ADDED", VALID_POD_DOCUMENT),
        change(2, "ADDED", "{cut"),
        change(3, "BOOKMARK", "{cut"),
    ]
    jobs.ingest_pod_documents(
        spark, write_input_tables(tmp_path, pod_changes=rows * 2), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/pod_documents"))
    assert to_sorted_rows(quarantined_df) == [(2, "ADDED", "MALFORMED", "{cut")]


def test_late_arriving_change_does_not_restore_deleted_pod(spark, tmp_path):
    def merge_batch(*changes: dict) -> list[tuple]:
        batch_dir = tmp_path / f"delivery-{changes[0]['change_id']}"
        data_dir = write_input_tables(
            batch_dir, pods=[pod(1, "etl")], pod_changes=list(changes)
        )
        merged_df = jobs.merge_pod_changes(spark, data_dir, str(tmp_path / "out"))
        return to_sorted_rows(merged_df, "pod_name", "last_change_id")

    assert (
        merge_batch(
            change(5, "DELETED", VALID_POD_DOCUMENT),
            change(6, "DELETED", pod_document("unseen")),
        )
        == []
    )
    assert merge_batch(change(4, "MODIFIED", VALID_POD_DOCUMENT)) == []
    assert merge_batch(change(7, "ADDED", VALID_POD_DOCUMENT)) == [("etl", 7)]


def test_merge_result_is_independent_of_batching(spark, tmp_path, odd_tables, odd_dir):
    changes = Random(1).sample(
        odd_tables["pod_changes"], len(odd_tables["pod_changes"])
    )
    for batch_id, batch in enumerate([changes[:200], changes[150:]]):
        data_dir = write_input_tables(
            tmp_path / str(batch_id), pods=odd_tables["pods"], pod_changes=batch
        )
        merged_df = jobs.merge_pod_changes(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(merged_df, "merge_pod_changes", odd_dir)


def test_duplicate_pod_names_resolve_to_latest_pod(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        pods=[
            pod(2, "etl", image="old"),
            pod(1, "etl", image="new", created_at=at(60)),
        ],
        submissions=[submission(5)],
        observations=[run(4, "Succeeded", 0, 30)],
        pod_changes=[],
    )
    assert to_sorted_rows(jobs.sync_pod_inventory(spark, data_dir), "image") == [
        ("new",)
    ]
    assert to_sorted_rows(jobs.merge_pod_changes(spark, data_dir), "image") == [
        ("new",)
    ]
    assert set(
        to_sorted_rows(jobs.name_conflict_labels(spark, data_dir), "pod_id")
    ) == {(1,)}


def test_purge_retains_newer_pods_and_failed_startups_and_is_idempotent():
    pods = [
        pod(1, "done"),
        pod(2, "newer", created_at=at(11)),
        pod(3, "slow"),
        pod(4, "idle"),
    ]
    observations = [
        run(1, "Failed", -5, 0, pod_name="done"),
        run(2, "Succeeded", 0, 10, pod_name="newer"),
        run(3, "Pending", 0, 999, pod_name="slow"),
        run(4, "Succeeded", 0, 10, pod_name="already gone"),
    ]
    runs_df = run_outcomes(make_df("observations", observations))
    remaining_df = inventory.purge_completed(make_df("pods", pods), runs_df)
    assert to_sorted_rows(remaining_df, "pod_id") == [(2,), (3,), (4,)]
    assert inventory.pods_to_delete(remaining_df, runs_df).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.execute_submissions, "submission_results"),
        (jobs.sync_pod_inventory, "pod_inventory"),
    ],
)
def test_reruns_are_idempotent_after_interrupted_write(
    spark, tmp_path, odd_dir, job, table
):
    with stopped_while_writing(f"{table}/changes"):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, odd_dir, str(tmp_path)), job.__name__, odd_dir)


def test_results_are_upserted_by_submission(spark, tmp_path):
    output_dir = tmp_path / "out"
    initial_submissions = [submission(1, application_name="old"), submission(2)]
    first_batch_dir = write_input_tables(
        tmp_path / "first", submissions=initial_submissions, observations=[], pods=[]
    )
    jobs.execute_submissions(spark, first_batch_dir, str(output_dir))
    second_batch_dir = write_input_tables(
        tmp_path / "second",
        submissions=[submission(2)],
        observations=[run(2, "Succeeded", 0, 9)],
        pods=[pod(7, "etl")],
    )
    result_df = jobs.execute_submissions(spark, second_batch_dir, str(output_dir))
    assert to_sorted_rows(result_df, "submission_id", "result") == [
        (1, "CREATE"),
        (2, "SUCCEEDED"),
    ]
    assert to_sorted_rows(
        spark.read.parquet(str(output_dir / "pods_to_delete")), "pod_id"
    ) == [(7,)]


def test_interrupted_rerun_preserves_previous_inventory(spark, tmp_path):
    def write_batch(name: str, *submissions: dict) -> str:
        tables = {"pods": [pod(1, "etl")], "observations": [run(1, "Succeeded", 0, 9)]}
        return write_input_tables(
            tmp_path / name, submissions=list(submissions), **tables
        )

    output_dir = str(tmp_path / "out")
    jobs.sync_pod_inventory(
        spark, write_batch("a", submission(2, application_name="first")), output_dir
    )
    second_batch_dir = write_batch("b", submission(3, application_name="second"))
    with stopped_while_writing("pod_inventory"):
        jobs.sync_pod_inventory(spark, second_batch_dir, output_dir)
    schema = "namespace string, pod_name string"
    inventory_table = Output(spark, output_dir).table("pod_inventory", schema, POD_KEY)
    assert to_sorted_rows(inventory_table.read()) == [("prod", "first")]
    assert to_sorted_rows(
        jobs.sync_pod_inventory(spark, second_batch_dir, output_dir), "pod_name"
    ) == [("second",)]
    assert inventory_table.versions() == [0, 1]
