"""Report on retries, load, outages, pod deletions and failed placements."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import api_calls
from fleetlens.operators.placement_failures import explain_failed_placements
from fleetlens.operators.runs import run_outcomes
from fleetlens.operators.submissions import build_requests
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output


def retry_outcomes(
    spark: SparkSession, data_dir: str, *, max_attempts: int = api_calls.MAX_ATTEMPTS
) -> DataFrame:
    """Report the outcome of each status call under bounded retries with exponential backoff."""
    return api_calls.retry_outcomes(Fleet(spark, data_dir)["attempts"], max_attempts)


def api_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load, failures, retries and tail latency of the cluster API."""
    return api_calls.hourly_health(Fleet(spark, data_dir)["attempts"])


def api_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of fleet-wide status call failures and the number of jobs affected."""
    return api_calls.outage_windows(Fleet(spark, data_dir)["attempts"])


def cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every run requiring cleanup deleted its pod, and that no other run did."""
    fleet = Fleet(spark, data_dir)
    return api_calls.cleanup_audit(
        run_outcomes(fleet["observations"]), fleet["attempts"]
    )


def placement_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the submissions that ended in a failed list or create call, with the cause.

    Writes ``placement_failures``.
    """
    fleet = Fleet(spark, data_dir)
    failures = explain_failed_placements(
        fleet["attempts"], build_requests(fleet["submissions"])
    )
    return Output(spark, output_dir).publish("placement_failures", failures)
