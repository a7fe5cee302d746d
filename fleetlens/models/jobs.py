"""Jobs that train and apply models on run history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.models import forecasts, incidents, profiles
from fleetlens.operators.runs import run_outcomes
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output

DEFAULT_CUTOFF = "2025-04-01"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def predict_run_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on runs before the cutoff and predict each later submission's failure probability.

    Saves ``failure_model`` and scores with the saved copy. ``cutoff`` is an ISO date or timestamp,
    in UTC unless it has an offset.
    """
    fleet = Fleet(spark, data_dir)
    model = Output(spark, output_dir).below("failure_model")
    runs = run_outcomes(fleet["observations"])
    return forecasts.forecast_failure(
        fleet["submissions"], runs, _parse_timestamp(cutoff), model
    )


def predict_run_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on runs before the cutoff and predict later submissions' durations, to set deadlines.

    Saves ``duration_model`` and scores with the saved copy. ``cutoff`` is an ISO date or timestamp,
    in UTC unless it has an offset.
    """
    fleet = Fleet(spark, data_dir)
    model = Output(spark, output_dir).below("duration_model")
    runs = run_outcomes(fleet["observations"])
    return forecasts.forecast_duration(
        fleet["submissions"], runs, _parse_timestamp(cutoff), model
    )


def cluster_application_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster applications into workload types by run frequency, duration and failure rate."""
    runs = run_outcomes(Fleet(spark, data_dir)["observations"])
    return profiles.cluster_profiles(profiles.application_profiles(runs), clusters)


def failure_cause_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quiet_hours: int = incidents.INCIDENT_GAP_HOURS,
) -> DataFrame:
    """Group the fleet's failed runs into incidents, each with one likely root cause.

    Writes and returns ``incident_runs``, and writes one row per incident to ``incidents``.
    """
    fleet = Fleet(spark, data_dir)
    output = Output(spark, output_dir)
    runs = run_outcomes(fleet["observations"])
    incident_runs = incidents.assign_incidents(runs, fleet["submissions"], quiet_hours)
    published = output.publish("incident_runs", incident_runs)
    output.publish("incidents", incidents.summarize_incidents(published))
    return published
