"""Driver resource requests and memory sizing. ``runs`` is the result of ``run_outcomes``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from fleetlens.functions.quantities import (
    BINARY_SUFFIXES,
    parse_quantity,
    parse_quantity_bytes,
)
from fleetlens.functions.status import OUT_OF_MEMORY
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.runs import FINISHED_OUTCOMES, SUCCEEDED, outcome_is
from fleetlens.operators.submissions import normalize_submissions
from fleetlens.sources.scratch import materialize

TEAM_LABEL = "team"
MAX_PLAUSIBLE_BYTES = 10**15


def _finished_runs_with_requests(
    runs: DataFrame, submissions: DataFrame, *run_cols
) -> DataFrame:
    requests = normalize_submissions(submissions).select(
        col("submission_id").alias("run_id"),
        "cpu_request",
        "memory_request",
        col("user_labels")[TEAM_LABEL].alias("team"),
    )
    return (
        runs.filter(outcome_is(*FINISHED_OUTCOMES))
        .select("run_id", *run_cols)
        .join(requests, "run_id")
    )


def driver_resource_hours(runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """Sum the requested core-hours and GiB-hours of finished runs per namespace and team.

    Whole seconds are pre-aggregated per distinct request, so each quantity is parsed only once.
    """
    is_parseable = col("cores").isNotNull() & col("gib").isNotNull()

    def sum_resource_hours(resource_col: str) -> Column:
        return (
            F.sum(when(is_parseable, col(resource_col) * col("seconds")).otherwise(0))
            / 3600
        )

    return (
        _finished_runs_with_requests(runs, submissions, "namespace", "elapsed_s")
        .groupBy("namespace", "team", "cpu_request", "memory_request")
        .agg(
            count("*").alias("runs"),
            F.sum(greatest("elapsed_s", lit(0))).alias("seconds"),
        )
        .withColumn("cores", parse_quantity(col("cpu_request")))
        .withColumn(
            "gib", parse_quantity(col("memory_request")) / BINARY_SUFFIXES["Gi"]
        )
        .groupBy("namespace", "team")
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum(when(is_parseable, 0).otherwise(col("runs"))).alias(
                "unreadable_runs"
            ),
            sum_resource_hours("cores").alias("core_hours"),
            sum_resource_hours("gib").alias("gib_hours"),
        )
    )


def memory_recommendations(runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """Recommend a memory request for each application that ran out of memory.

    The recommendation is the smallest successful request above the largest OOM-killed one.
    """
    is_oom_killed = array_contains(
        "crashed.state.terminated.reason", OUT_OF_MEMORY
    ).alias("killed")
    request_bytes = col("bytes")
    largest_killed_bytes = col("largest_killed_bytes")
    request_stats = materialize(
        _finished_runs_with_requests(
            runs, submissions, *POD_KEY, "outcome", is_oom_killed
        )
        .groupBy(*POD_KEY, "memory_request")
        .agg(
            count("*").alias("runs"),
            count_if("killed").alias("killed"),
            bool_or(outcome_is(SUCCEEDED)).alias("worked"),
        )
        .withColumn("bytes", parse_quantity_bytes(col("memory_request")))
        .filter(request_bytes <= MAX_PLAUSIBLE_BYTES)
    )
    max_bytes = F.max(request_bytes).alias("largest_killed_bytes")
    oom_applications = (
        request_stats.filter(col("killed") > 0).groupBy(*POD_KEY).agg(max_bytes)
    )
    return (
        skew_join(request_stats, oom_applications, POD_KEY)
        .groupBy(*POD_KEY)
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum("killed").alias("killed_runs"),
            F.max(largest_killed_bytes).alias("largest_killed_bytes"),
            F.min(
                when(
                    col("worked") & (request_bytes > largest_killed_bytes),
                    request_bytes,
                )
            ).alias("advised_bytes"),
        )
    )
