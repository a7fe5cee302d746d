"""Run failure causes and recovery times. ``runs`` is the result of ``run_outcomes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from fleetlens.functions.status import has_failed, is_terminal
from fleetlens.functions.text import message_pattern, string_or_empty
from fleetlens.functions.times import seconds_between
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.ordering import Ordering, stretches
from fleetlens.operators.runs import (
    DECIDED_OUTCOMES,
    FAILURE_OUTCOMES,
    FAILED,
    STARTUP_FAILURE_OUTCOMES,
    outcome_is,
)
from fleetlens.sources.scratch import materialize


def startup_failures_by_image(runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count failed runs per image and fatal waiting reason, with their share of the image's runs.

    Every run is also counted under a null reason to get the image's total in the same pass.
    """
    images = (
        submissions.select(col("submission_id").alias("run_id"), "image")
        .dropna()
        .distinct()
    )
    reasons = coalesce(array_distinct("stuck.state.waiting.reason"), array())
    return (
        runs.select("run_id", "namespace", "decided_at", reasons.alias("reasons"))
        .join(images, "run_id")
        .withColumn(
            "reason", explode(array_append("reasons", lit(None).cast("string")))
        )
        .groupBy("image", "reason")
        .agg(
            count("*").alias("fatal_runs"),
            count_distinct("namespace").alias("namespace_count"),
            F.min("decided_at").alias("first_seen_at"),
            F.max("decided_at").alias("last_seen_at"),
        )
        .withColumn("image_runs", F.max("fatal_runs").over(Window.partitionBy("image")))
        .filter(col("reason").isNotNull())
        .withColumn("fatal_share", col("fatal_runs") / col("image_runs"))
    )


def abandoned_startups(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Count abandoned startups per reason, and how many of their pods later succeeded or failed.

    A run is counted under each fatal waiting reason in the read that determined its outcome, or
    under TIMEOUT if there is none. The first subsequent terminal read gives its final status.
    """
    reasons = coalesce(array_distinct("stuck.state.waiting.reason"), array("outcome"))
    abandoned = runs.filter(outcome_is(*STARTUP_FAILURE_OUTCOMES))
    abandoned = materialize(
        abandoned.select("run_id", "decided_seq", reasons.alias("reasons"))
    )
    phase, failed = col("phase"), col("failed")
    terminal_reads = observations.filter(is_terminal(phase)).select(
        "run_id", "seq", has_failed(phase, col("container_statuses")).alias("failed")
    )
    later_reads = skew_join(terminal_reads, abandoned, ["run_id"]).filter(
        "seq > decided_seq"
    )
    final_statuses = later_reads.groupBy("run_id").agg(
        min_by(failed, "seq").alias("failed")
    )
    return (
        abandoned.join(final_statuses, "run_id", "left")
        .withColumn("reason", explode("reasons"))
        .groupBy("reason")
        .agg(
            count("*").alias("run_count"),
            count_if(~failed).alias("succeeded_anyway"),
            count_if(failed).alias("failed_anyway"),
            F.min(when(~failed, col("run_id"))).alias("example_run_id"),
        )
    )


def top_failure_signatures(runs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent (exit code, reason, message pattern) signatures per namespace."""
    signature_cols = ["exit_code", "reason", "pattern"]
    signatures = transform(
        "crashed.state.terminated",
        lambda state: struct(
            state["exit_code"],
            string_or_empty(state["reason"]),
            message_pattern(state["message"]),
        ),
    )
    rank_window = Window.partitionBy("namespace").orderBy(
        desc("run_count"), *signature_cols
    )
    return (
        runs.filter(outcome_is(FAILED))
        .select(
            "namespace",
            "run_id",
            inline(array_distinct(signatures)).alias(*signature_cols),
        )
        .groupBy("namespace", *signature_cols)
        .agg(count("*").alias("run_count"), F.min("run_id").alias("example_run_id"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("namespace", "place", *signature_cols, "run_count", "example_run_id")
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per application, and the success that ended each."""
    decided_runs = runs.filter(outcome_is(*DECIDED_OUTCOMES)).select(
        *POD_KEY,
        "wait_started_at",
        "run_id",
        "decided_at",
        outcome_is(*FAILURE_OUTCOMES).alias("bad"),
    )
    ordering = Ordering.by_time(POD_KEY, "wait_started_at", "run_id")
    return (
        stretches(decided_runs, ordering, ["bad"], ["run_id", "decided_at"])
        .filter("bad")
        .select(
            col("run_id").alias("first_run_id"),
            *POD_KEY,
            col("decided_at").alias("began_at"),
            col("length").alias("failed_runs"),
            col("next.run_id").alias("recovery_run_id"),
            seconds_between("decided_at", "next.decided_at").alias("recovery_s"),
        )
    )
