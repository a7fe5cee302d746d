"""Match requests to pods, process submissions end to end, and maintain the pod inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions import labels
from fleetlens.operators import execution, identities, inventory, matching, pod_feed
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.runs import STARTUP_TIMEOUT_S, run_outcomes
from fleetlens.operators.submissions import build_requests, rejected_submissions
from fleetlens.session import BLOOM_FILTER_JOIN_CONF, overridden
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import staged


def _load_requests_and_pods(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    fleet = Fleet(spark, data_dir)
    return build_requests(fleet["submissions"]), fleet["pods"]


def _serialize_labels(pods: DataFrame) -> DataFrame:
    return pods.withColumn("labels", labels.selector_string(col("labels")))


def match_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to every pod in its namespace that matches its label selector."""
    return matching.match_selectors(*_load_requests_and_pods(spark, data_dir))


def lookup_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request matches zero, one or multiple pods."""
    lookups = matching.lookup_unique(*_load_requests_and_pods(spark, data_dir))
    return lookups.select("submission_id", "match_count", "status", "pod.pod_name")


def name_conflict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels that prevent a request from reusing the pod with the same name."""
    return matching.name_conflict_labels(*_load_requests_and_pods(spark, data_dir))


def stale_pod_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that would reuse a finished pod or one with a different image or resources."""
    return matching.stale_pod_reuse(*_load_requests_and_pods(spark, data_dir))


def pod_fingerprint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each driver pod's fingerprint to detect manually edited labels."""
    requests, pods = _load_requests_and_pods(spark, data_dir)
    return identities.verify_fingerprints(pods, requests)


def pod_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pods per distinct label set, formatting each set as a selector."""
    return identities.label_sets(Fleet(spark, data_dir)["pods"])


def reconcile_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide for every request whether to reuse a pod, create one or report a problem.

    Writes ``placements``, ``pods_to_create`` and, for name conflicts and ambiguous matches,
    ``quarantine/placements``.
    """
    fleet = Fleet(spark, data_dir)
    output = Output(spark, output_dir)
    submissions = fleet["submissions"]
    with staged(
        spark, build_requests(submissions).select(*matching.REQUEST_COLUMNS)
    ) as requests:
        reconciled = matching.reconcile_requests(requests, fleet["pods"])
        placements = output.publish("placements", reconciled)
    with overridden(spark, BLOOM_FILTER_JOIN_CONF):
        output.publish(
            "pods_to_create", matching.pods_to_create(submissions, placements)
        )
    unplaced = placements.filter(
        col("action").isin(matching.CONFLICT, matching.AMBIGUOUS)
    )
    output.quarantine("placements", unplaced)
    return placements


def purge_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pods that remain in the listing after removing those of finished runs."""
    fleet = Fleet(spark, data_dir)
    remaining = inventory.purge_completed(
        fleet["pods"], run_outcomes(fleet["observations"])
    )
    return remaining.select("pod_id", *POD_KEY, "created_at", "phase")


def leaked_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pods leaked by failed startups and count the later submissions each one affected."""
    fleet = Fleet(spark, data_dir)
    runs = run_outcomes(fleet["observations"])
    return inventory.leaked_pods(fleet["pods"], runs, fleet["submissions"])


def orphaned_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executor pods that still hold resources after their driver finished or disappeared."""
    return inventory.orphaned_executors(Fleet(spark, data_dir)["pods"])


def resume_interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a restarted client's action per unfinished run: reattach, recreate the pod or stop."""
    fleet = Fleet(spark, data_dir)
    runs = run_outcomes(fleet["observations"], explained=())
    return execution.resume_actions(runs, fleet["submissions"], fleet["pods"])


def execute_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Compute one result per submission, covering validation, placement, waiting and cleanup.

    Writes ``quarantine/submissions`` and ``pods_to_delete``, then upserts ``submission_results``
    by submission ID. Results are committed last, as a single version, so an interrupted job is
    safe to rerun.
    """
    fleet = Fleet(spark, data_dir)
    output = Output(spark, output_dir)
    submissions = fleet["submissions"]
    pods = fleet["pods"]
    output.quarantine("submissions", rejected_submissions(submissions))
    outcomes = run_outcomes(fleet["observations"], timeout_s)
    projected = outcomes.select(
        "run_id", *POD_KEY, "outcome", "decided_at", "detail", "cleanup"
    )
    with (
        staged(spark, projected) as runs,
        staged(spark, inventory.with_cleanup_due(pods, runs)) as flagged_pods,
        staged(spark, execution.pending_requests(submissions, runs)) as pending,
    ):
        output.publish("pods_to_delete", flagged_pods.filter("due").drop("due"))
        placements = matching.reconcile_requests(
            pending, flagged_pods.filter("NOT due")
        )
        results = execution.submission_results(submissions, runs, placements)
        table = output.table("submission_results", results.schema, ["submission_id"])
        table.write_differences(results)
    return table.read()


def sync_pod_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the pods of finished runs from the inventory and insert newly requested pods.

    Maintains ``pod_inventory``. Deletes and inserts are committed atomically as a single version,
    so readers see either the old or the new inventory, even if the job is interrupted.
    """
    fleet = Fleet(spark, data_dir)
    required_columns = ["run_id", *POD_KEY, "decided_at", "cleanup"]
    outcomes = run_outcomes(fleet["observations"]).select(*required_columns)
    with (
        staged(spark, outcomes) as runs,
        staged(spark, inventory.purge_completed(fleet["pods"], runs)) as remaining,
        staged(
            spark, execution.pending_requests(fleet["submissions"], runs)
        ) as pending,
        staged(
            spark, execution.inventory_after_placement(pending, remaining)
        ) as desired_pods,
    ):
        table = Output(spark, output_dir).table(
            "pod_inventory", desired_pods.schema, POD_KEY
        )
        table.write_differences(desired_pods, delete_others=True)
    return _serialize_labels(table.read())


def ingest_pod_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw pod documents from the watch feed into typed rows.

    Writes ``pod_documents`` and ``quarantine/pod_documents``. Returns a row for every change
    event, including events skipped because they contain no pod.
    """
    changes = Fleet(spark, data_dir)["pod_changes"]
    output = Output(spark, output_dir)
    with staged(
        spark, pod_feed.parse_changes(changes).dropDuplicates(["change_id"])
    ) as parsed:
        valid = parsed.filter(col("status") == pod_feed.OK).drop("document")
        pods = output.publish("pod_documents", valid)
        invalid = output.quarantine("pod_documents", pod_feed.invalid_changes(parsed))
    excluded = invalid.select("change_id", "status").union(
        pod_feed.skipped_changes(changes)
    )
    return _serialize_labels(pods.drop("change_type")).unionByName(
        excluded, allowMissingColumns=True
    )


def merge_pod_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pod create, update and delete events into the stored inventory.

    Maintains ``tracked_pods``, seeded from the pod listing on the first run, and
    ``quarantine/unmerged_changes``. Later runs tolerate out-of-order and replayed events.
    """
    fleet = Fleet(spark, data_dir)
    output = Output(spark, output_dir)
    snapshot = pod_feed.inventory_from_listing(fleet["pods"])
    table = output.table("tracked_pods", snapshot.schema, POD_KEY)
    table.start_with(snapshot)
    with staged(spark, pod_feed.parse_changes(fleet["pod_changes"])) as parsed:
        invalid = pod_feed.invalid_changes(parsed)
        output.table(
            "quarantine/unmerged_changes", invalid.schema, ["change_id"]
        ).write(invalid)
        table.write(pod_feed.inventory_updates(parsed, table.read()))
    return _serialize_labels(table.read().filter("NOT removed").drop("removed"))
