"""Pod inventory cleanup and leak detection. ``runs`` is the result of ``run_outcomes``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from fleetlens.functions.labels import APPLICATION_LABEL, EXECUTOR, ROLE_LABEL
from fleetlens.functions.status import is_terminal
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.submissions import valid_submissions


def with_cleanup_due(pods: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a ``due`` flag marking pods that a finished run should clean up.

    Pod names are reused, so a run that finished before a pod was created refers to an older pod.
    """
    finish_times = (
        runs.filter("cleanup")
        .groupBy(*POD_KEY)
        .agg(F.max("decided_at").alias("done_at"))
    )
    is_due = (col("done_at") >= col("created_at")).eqNullSafe(True)
    return pods.join(finish_times, POD_KEY, "left").select(
        *pods.columns, is_due.alias("due")
    )


def pods_to_delete(pods: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pods that are due for cleanup by a finished run."""
    return with_cleanup_due(pods, runs).filter("due").drop("due")


def purge_completed(pods: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pods remaining after cleanup. Runs whose pod is already deleted have no effect."""
    return with_cleanup_due(pods, runs).filter("NOT due").drop("due")


def leaked_pods(pods: DataFrame, runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """Find pods whose decided runs all failed to start, and count later submissions for each."""
    first_failure = F.min(
        struct(col("decided_at").alias("leaked_at"), "run_id", "outcome")
    )
    leak_cols = ["pod_id", *POD_KEY, "run_id", "outcome", "leaked_at"]
    leaks = (
        skew_join(runs, pods.select("pod_id", *POD_KEY, "created_at"), POD_KEY)
        .filter(col("decided_at") >= col("created_at"))
        .groupBy("pod_id", *POD_KEY)
        .agg(first_failure.alias("first"), bool_or("cleanup").alias("cleaned"))
        .filter("NOT cleaned")
        .select("pod_id", *POD_KEY, "first.*")
    )
    # Add a null-timestamp placeholder per pod so the inner join keeps leaks with no submissions.
    # An outer join would stop Spark from splitting skewed partitions on the submissions side.
    submission_times = (
        valid_submissions(submissions)
        .select("namespace", col("application_name").alias("pod_name"), "submitted_at")
        .unionByName(pods.select(*POD_KEY), allowMissingColumns=True)
    )
    later_count = count_if(col("submitted_at") > col("leaked_at"))
    return (
        skew_join(submission_times, leaks, POD_KEY)
        .groupBy(*leak_cols)
        .agg(later_count.alias("later_submissions"))
    )


def orphaned_executors(pods: DataFrame) -> DataFrame:
    """Find active executor pods whose driver has finished, is missing or cannot be identified."""
    labels = col("labels")
    is_finished = is_terminal(col("phase"))
    executors = pods.filter((labels[ROLE_LABEL] == EXECUTOR) & ~is_finished).select(
        "pod_id", *POD_KEY, labels[APPLICATION_LABEL].alias("application_name")
    )
    drivers = pods.groupBy("namespace", col("pod_name").alias("application_name")).agg(
        F.min("pod_id").alias("driver_pod_id"), bool_and(is_finished).alias("finished")
    )
    reason = (
        when(isnull("application_name"), "NO_LABEL")
        .when(isnull("driver_pod_id"), "DRIVER_GONE")
        .when(col("finished"), "DRIVER_FINISHED")
    )
    return (
        skew_join(executors, drivers, ["namespace", "application_name"], "left")
        .select(*executors.columns, reason.alias("reason"), "driver_pod_id")
        .filter(isnotnull("reason"))
    )
