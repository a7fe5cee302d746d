"""Classify status observations, derive run outcomes, and report on failures, time and resources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fleetlens.operators import (
    concurrency,
    failures,
    launch_costs,
    resources,
    run_reports,
    runs,
    specs,
    status_log,
)
from fleetlens.operators.runs import STARTUP_TIMEOUT_S
from fleetlens.plans.runs.bundle import publish_bundle
from fleetlens.plans.runs.weekly import WeeklyOutcomeTable
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir)["observations"]


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_outcomes(_reads(spark, data_dir))


def _load_runs_and_submissions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_runs(spark, data_dir), Fleet(spark, data_dir)["submissions"]


def classify_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each observation's phase is past Pending and whether it is terminal."""
    return status_log.classify_phases(_reads(spark, data_dir))


def fatal_waiting_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations in which a container has an unrecoverable waiting reason."""
    return status_log.fatal_waiting_reasons(_reads(spark, data_dir))


def exit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observation as failed or not, based on its phase and exit codes."""
    return status_log.classify_exits(_reads(spark, data_dir))


def completion_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first terminal observation for each run."""
    return status_log.completion_snapshots(_reads(spark, data_dir))


def phase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run's consecutive observations of the same phase into one interval."""
    return status_log.phase_intervals(_reads(spark, data_dir))


def observation_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose log has repeated, missing, late or time-reversed reads, or no submission."""
    fleet = Fleet(spark, data_dir)
    return status_log.audit_log(fleet["observations"], fleet["submissions"])


def startup_outcomes(
    spark: SparkSession, data_dir: str, *, timeout_s: int = STARTUP_TIMEOUT_S
) -> DataFrame:
    """Report whether each run's pod started, hit a fatal waiting reason or timed out."""
    return runs.startup_outcomes(_reads(spark, data_dir), timeout_s)


def startup_timeout_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    short_s: int = 180,
    long_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Compare startup outcomes under two timeouts, including healthy runs each would abandon."""
    return runs.compare_timeouts(_reads(spark, data_dir), short_s, long_s)


def run_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Compute each run's outcome and whether its pod is cleaned up.

    Writes ``run_outcomes``.
    """
    outcomes = runs.run_outcomes(_reads(spark, data_dir), timeout_s)
    return Output(spark, output_dir).publish(
        "run_outcomes", outcomes.select(*runs.OUTCOME_COLUMNS)
    )


def incremental_run_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Incrementally update run outcomes from weekly batches, including late-arriving observations.

    Maintains ``weekly_run_outcomes`` and resumes from the first unfinished week. Later invocations
    read only new files, which may contain observations for any week.
    """
    outcomes = WeeklyOutcomeTable(
        Fleet(spark, data_dir), Output(spark, output_dir), timeout_s
    )
    outcomes.catch_up()
    return outcomes.read()


def namespace_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, durations and leftover pods per namespace."""
    return run_reports.namespace_outcomes(_load_runs(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day success rates per namespace."""
    return run_reports.daily_health(_load_runs(spark, data_dir))


def run_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency for startup and completion, per namespace and overall."""
    return run_reports.latency_quantiles(_load_runs(spark, data_dir))


def overdue_runs(spark: SparkSession, data_dir: str, *, factor: float = 3) -> DataFrame:
    """Compare active runs with their application's typical duration; completion has no timeout."""
    return run_reports.overdue_runs(_load_runs(spark, data_dir), factor)


def abandoned_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often pods finished after the client gave up, so a rerun would duplicate work."""
    return failures.abandoned_startups(
        _load_runs(spark, data_dir), _reads(spark, data_dir)
    )


def top_failure_signatures(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the most frequent failure signatures in each namespace."""
    outcomes = runs.run_outcomes(_reads(spark, data_dir), explained=[runs.FAILED])
    return failures.top_failure_signatures(outcomes, top)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each application's streaks of consecutive failed runs and their time to recovery."""
    return failures.failure_streaks(_load_runs(spark, data_dir))


def startup_failures_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize startup failures by container image and reason, with their first occurrence."""
    return failures.startup_failures_by_image(
        *_load_runs_and_submissions(spark, data_dir)
    )


def changes_since_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each failed run's submission against its application's last successful one."""
    return specs.changes_since_last_success(
        *_load_runs_and_submissions(spark, data_dir)
    )


def driver_resource_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requested driver CPU and memory hours by namespace and team."""
    return resources.driver_resource_hours(*_load_runs_and_submissions(spark, data_dir))


def oom_memory_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the next larger memory request known to work for each OOM-killed application."""
    return resources.memory_recommendations(
        *_load_runs_and_submissions(spark, data_dir)
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs watching the same pod, where one's cleanup could disrupt the other."""
    return concurrency.overlapping_runs(concurrency.run_spans(_reads(spark, data_dir)))


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak run concurrency, per namespace and fleet-wide."""
    return concurrency.daily_peaks(concurrency.run_spans(_reads(spark, data_dir)))


def run_time_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each finished job's duration into placement, startup, Spark session and other time.

    Writes ``run_time_breakdown``.
    """
    sessions = Fleet(spark, data_dir)["spark_sessions"]
    durations = launch_costs.time_breakdown(
        *_load_runs_and_submissions(spark, data_dir), sessions
    )
    return Output(spark, output_dir).publish("run_time_breakdown", durations)


def publish_run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Publish the main run reports, deriving run outcomes from the status log only once.

    Writes ``runs`` and each report under its job's name. Returns the row count of each report.
    """
    reports = publish_bundle(
        Fleet(spark, data_dir), Output(spark, output_dir), timeout_s
    )
    row_counts = (
        df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, row_counts)
