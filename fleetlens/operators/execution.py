"""The submission lifecycle: validation, placement, waiting and cleanup.

``runs`` is the result of ``run_outcomes``. A run's ``run_id`` is the ID of its submission.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from fleetlens.functions.status import PENDING_PHASE
from fleetlens.operators import matching
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY, get_latest_pods
from fleetlens.operators.pod_feed import POD_STATE_COLUMNS
from fleetlens.operators.runs import PENDING, RUNNING, SUCCEEDED, outcome_is
from fleetlens.operators.submissions import build_requests, normalize_submissions
from fleetlens.sources.scratch import materialize

UNFINISHED_STATES = (PENDING, RUNNING, matching.CREATE, matching.REUSE)


def _key_by_submission_id(runs: DataFrame, *columns: str) -> DataFrame:
    return runs.select(col("run_id").alias("submission_id"), *columns)


def pending_requests(submissions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the requests that have no run yet."""
    pending = skew_join(
        submissions, _key_by_submission_id(runs), ["submission_id"], "left_anti"
    )
    return build_requests(pending)


def inventory_after_placement(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Return one row per pod key, with an ``origin`` of ``KEPT`` (existing) or ``CREATED``."""
    create_actions = matching.reconcile_requests(requests, pods).filter(
        col("action") == matching.CREATE
    )
    initial_state = {"created_at": col("submitted_at"), "phase": lit(PENDING_PHASE)}
    new_pods = requests.join(create_actions, "submission_id", "left_semi").withColumns(
        initial_state
    )

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select(*POD_KEY, lit(origin).alias("origin"), *POD_STATE_COLUMNS)

    return with_origin(get_latest_pods(pods), "KEPT").union(
        with_origin(new_pods, "CREATED")
    )


def submission_results(
    submissions: DataFrame, runs: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return each submission's current ``stage`` and its ``result`` at that stage.

    ``placements`` holds the action for each request returned by ``pending_requests``.
    """
    is_invalid = ~col("is_valid")
    result = col("result")
    stage = (
        when(is_invalid, "VALIDATE")
        .when(isnotnull("outcome"), "RUN")
        .otherwise("PLACE")
    )
    return (
        normalize_submissions(submissions)
        .join(_key_by_submission_id(runs, "outcome", "detail"), "submission_id", "left")
        .join(placements.select("submission_id", "action"), "submission_id", "left")
        .select(
            "submission_id",
            "namespace",
            col("application_name").alias("pod_name"),
            stage.alias("stage"),
            coalesce(when(is_invalid, "INVALID"), "outcome", "action").alias("result"),
            when(is_invalid, col("errors")).otherwise(col("detail")).alias("detail"),
        )
        .withColumn(
            "succeeded", when(~result.isin(*UNFINISHED_STATES), result == SUCCEEDED)
        )
    )


def resume_actions(
    runs: DataFrame, submissions: DataFrame, pods: DataFrame
) -> DataFrame:
    """Determine the action and target pod for each unfinished run after a client restart."""
    runs = materialize(
        runs.select("run_id", *POD_KEY, "wait_started_at", "outcome", "last_seq")
    )
    latest_starts = runs.groupBy(*POD_KEY).agg(
        F.max("wait_started_at").alias("newest_start")
    )
    unfinished = runs.filter(outcome_is(PENDING, RUNNING))
    resubmitted = skew_join(
        submissions, _key_by_submission_id(unfinished), ["submission_id"], "left_semi"
    )
    lookups = matching.lookup_unique(build_requests(resubmitted), pods)
    placements = matching.with_name_taken(lookups, pods).select(
        col("submission_id").alias("run_id"),
        "status",
        "name_taken",
        coalesce("pod.pod_name", "pod_name").alias("target"),
    )
    status = col("status")
    action = (
        when(col("newest_start") > col("wait_started_at"), "SUPERSEDED")
        .when(status.isNull(), "NO_REQUEST")
        .when(status == matching.AMBIGUOUS, matching.AMBIGUOUS)
        .when(status == matching.FOUND, "REATTACH")
        .when(col("name_taken"), matching.CONFLICT)
        .otherwise("RECREATE")
    )
    target_pod = when(col("action").isin("REATTACH", "RECREATE"), col("target"))
    return (
        skew_join(unfinished, latest_starts, POD_KEY)
        .join(placements, "run_id", "left")
        .withColumn("action", action)
        .select(
            "run_id", "outcome", "last_seq", "action", target_pod.alias("target_pod")
        )
    )
