"""Streaming jobs that incrementally process new files in the input tables.

Without ``interval``, a job processes all available files and returns the stored result; rerunning
it with the same ``output_dir`` resumes from the checkpoint. With a trigger interval such as
``"1 minute"``, it runs until stopped. ``files_per_batch`` limits the size of a micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.runs import STARTUP_TIMEOUT_S
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output
from fleetlens.streaming.alerts import AlertStream
from fleetlens.streaming.bursts import BurstStream
from fleetlens.streaming.census import PodCountStream
from fleetlens.streaming.intake import IntakeStream
from fleetlens.streaming.outcomes import OutcomeStream
from fleetlens.streaming.unwatched import WATCH_TIMEOUT_S, WatchStream


def stream_run_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_s: int = STARTUP_TIMEOUT_S,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit each run's outcome exactly once, in the batch where it becomes final."""
    observations = Fleet(spark, data_dir).stream("observations", files_per_batch)
    return OutcomeStream(observations, Output(spark, output_dir), timeout_s).run(
        interval
    )


def stream_new_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate requests by job identity, keeping only the first request of each burst."""
    submissions = Fleet(spark, data_dir).stream("submissions", files_per_batch)
    return BurstStream(submissions, Output(spark, output_dir)).run(interval)


def stream_submission_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming submissions, look up their pods, and store or quarantine them."""
    fleet = Fleet(spark, data_dir)
    submissions = fleet.stream("submissions", files_per_batch)
    return IntakeStream(submissions, fleet["pods"], Output(spark, output_dir)).run(
        interval
    )


def stream_fatal_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count runs per fatal waiting reason over sliding one-hour windows."""
    observations = Fleet(spark, data_dir).stream("observations", files_per_batch)
    return AlertStream(observations, Output(spark, output_dir)).run(interval)


def stream_pod_census(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain live pod counts per namespace and phase from the pod change feed."""
    fleet = Fleet(spark, data_dir)
    changes = fleet.stream("pod_changes", files_per_batch)
    return PodCountStream(changes, fleet["pods"], Output(spark, output_dir)).run(
        interval
    )


def stream_unwatched_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_s: int = WATCH_TIMEOUT_S,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join submissions with observations to flag jobs whose pod was not observed in time."""
    fleet = Fleet(spark, data_dir)
    streams = (
        fleet.stream(table, files_per_batch)
        for table in ("submissions", "observations")
    )
    return WatchStream(*streams, Output(spark, output_dir), within_s).run(interval)
