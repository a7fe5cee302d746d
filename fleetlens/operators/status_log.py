"""Status log analysis: per-read classification, phase intervals and data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from fleetlens.functions import status
from fleetlens.functions.times import HOUR_US, micros_between
from fleetlens.operators.keys import READ_KEY
from fleetlens.operators.ordering import Ordering, spans_multiple_slices, stretches


def classify_phases(observations: DataFrame) -> DataFrame:
    """Flag whether each read's phase is past Pending and whether it is terminal."""
    phase = col("phase")
    flags = {
        "has_started": status.has_started(phase),
        "is_terminal": status.is_terminal(phase),
    }
    return observations.select(*READ_KEY, phase).distinct().withColumns(flags)


def fatal_waiting_reasons(observations: DataFrame) -> DataFrame:
    """Return the reads that have stuck containers, with a count and description of them."""
    containers = col("container_statuses"), col("init_container_statuses")
    return (
        observations.filter(status.has_fatal_waiting_reason(*containers))
        .withColumn(
            "stuck", status.stuck_containers(status.all_containers(*containers))
        )
        .select(
            *READ_KEY,
            size("stuck").alias("hit_count"),
            status.describe_stuck(col("stuck")).alias("fatal_detail"),
        )
        .distinct()
    )


def classify_exits(observations: DataFrame) -> DataFrame:
    """Flag whether each read indicates a failure, and describe any crashed containers."""
    containers = col("container_statuses")
    failed = status.has_failed(col("phase"), containers)
    detail = when(
        failed, status.describe_crashed(status.crashed_containers(containers))
    )
    exits = observations.select(
        *READ_KEY, failed.alias("failed"), detail.alias("exit_detail")
    )
    return exits.distinct()


def completion_snapshots(observations: DataFrame) -> DataFrame:
    """Return each run's first terminal read, if any, with its container exit codes."""
    codes = col("container_statuses.state.terminated.exit_code").cast("array<string>")
    exit_codes = concat_ws(",", codes).alias("exit_codes")
    snapshot = struct(
        "seq", "namespace", "pod_name", "observed_at", "phase", exit_codes
    )
    return (
        observations.filter(status.is_terminal(col("phase")))
        .groupBy("run_id")
        .agg(F.min(snapshot).alias("snapshot"))
        .select("run_id", "snapshot.*")
    )


def phase_intervals(observations: DataFrame) -> DataFrame:
    """Return one row per interval a run spent in a phase, ending at the next phase's first read."""
    reads = observations.select(*READ_KEY, "phase", "observed_at")
    intervals = stretches(
        reads,
        Ordering.by_number(["run_id"], "seq"),
        ["phase"],
        ["observed_at"],
        copies=True,
        across_slices=spans_multiple_slices(reads, "seq"),
    )
    return intervals.select(
        "run_id",
        col("seq").alias("first_seq"),
        "phase",
        col("observed_at").alias("entered_at"),
        col("next.observed_at").alias("left_at"),
        micros_between("observed_at", "next.observed_at").alias("duration_us"),
        col("length").alias("read_count"),
    )


def audit_log(
    observations: DataFrame, submissions: DataFrame, max_delay_us: int = HOUR_US
) -> DataFrame:
    """Find runs with duplicate, missing or late reads, clock regressions, or no submission.

    Clock regressions are counted within each slice of a run and then between adjacent slices.
    """
    ordering = Ordering.by_number(["run_id"], "seq")
    is_late = micros_between("observed_at", "received_at") > max_delay_us
    slice_stats = (
        observations.groupBy(*READ_KEY, "observed_at", is_late.alias("late"))
        .agg((count("*") - 1).alias("repeats"))
        .withColumn("slice", ordering.slice_number)
        .withColumn("before", lag("observed_at").over(ordering.window("slice")))
        .groupBy("run_id", "slice")
        .agg(
            count("*").alias("reads"),
            count_if(col("seq") >= 0).alias("numbered"),
            F.max("seq").cast("long").alias("last_seq"),
            F.sum("repeats").alias("repeats"),
            count_if("late").alias("late"),
            count_if(col("observed_at") < col("before")).alias("steps"),
            min_by("observed_at", "seq").alias("opened_at"),
            max_by("observed_at", "seq").alias("closed_at"),
        )
    )
    checks = {
        "repeated_rows": F.sum("repeats"),
        "missing_reads": greatest(F.max("last_seq") + 1 - F.sum("numbered"), lit(0)),
        "late_reads": F.sum("late"),
        "clock_steps": F.sum("steps") + count_if(col("opened_at") < col("before")),
    }
    previous_slice_end = lag("closed_at").over(
        Window.partitionBy("run_id").orderBy("slice")
    )
    submission_ids = submissions.select("submission_id").distinct()
    return (
        slice_stats.withColumn("before", previous_slice_end)
        .groupBy("run_id")
        .agg(
            F.sum("reads").alias("read_count"),
            *(agg.alias(name) for name, agg in checks.items()),
        )
        .join(submission_ids, col("run_id") == col("submission_id"), "left")
        .withColumn("no_submission", col("submission_id").isNull())
        .filter(col("no_submission") | (greatest(*checks) > 0))
        .drop("submission_id")
    )
