"""Breakdown of a job's duration from submission to final outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack

from fleetlens.functions.text import is_non_empty
from fleetlens.functions.times import micros_between
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.ordering import Ordering, with_running_aggregates
from fleetlens.operators.runs import FINISHED_OUTCOMES, outcome_is
from fleetlens.sources.scratch import materialize


def _run_timestamps(runs: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return each finished run's four timestamps, made non-decreasing to handle clock skew."""
    submission_times = submissions.selectExpr(
        "submission_id AS run_id", "submitted_at"
    ).distinct()
    timestamp_cols = ["submitted_at", "placed_at", "started_at", "ended_at"]
    return (
        runs.filter(outcome_is(*FINISHED_OUTCOMES))
        .join(submission_times, "run_id")
        .withColumn("placed_at", greatest("submitted_at", "wait_started_at"))
        .withColumn("started_at", greatest("placed_at", "startup_read.observed_at"))
        .withColumn("ended_at", greatest("started_at", "decided_at"))
        .select("run_id", *POD_KEY, "outcome", *timestamp_cols)
    )


def _time_in_sessions(run_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute how long each run had at least one open session, using a sweep line."""
    intervals = sessions.filter(is_non_empty(col("namespace")))
    intervals = intervals.select(
        col("submission_id").alias("run_id"), "opened_at", "closed_at"
    )
    start = greatest("opened_at", "started_at")
    end = least("closed_at", "ended_at")
    deltas = (
        skew_join(intervals, run_times, ["run_id"])
        .filter(start < end)
        .select("*", stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "step"))
        .groupBy("run_id", "started_at", "at")
        .agg(F.sum("step").alias("step"))
    )
    open_counts = with_running_aggregates(
        deltas, Ordering.by_time(["run_id"], "at"), sums={"open": col("step")}
    )
    boundary_sign = (col("open") > col("step")).cast("long") - (col("open") > 0).cast(
        "long"
    )
    covered_us = F.sum(boundary_sign * micros_between("started_at", "at"))
    return open_counts.groupBy("run_id").agg(covered_us.alias("covered_us"))


def time_breakdown(
    runs: DataFrame, submissions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Split each finished run into placement, startup, Spark session and other microseconds."""
    run_times = materialize(_run_timestamps(runs, submissions))
    spark_us = coalesce("covered_us", lit(0))
    return run_times.join(
        _time_in_sessions(run_times, sessions), "run_id", "left"
    ).select(
        "run_id",
        *POD_KEY,
        "outcome",
        micros_between("submitted_at", "placed_at").alias("placement_us"),
        micros_between("placed_at", "started_at").alias("startup_us"),
        spark_us.alias("spark_us"),
        (micros_between("started_at", "ended_at") - spark_us).alias("outside_us"),
    )
