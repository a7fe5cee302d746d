"""Resolve and report on session configuration, and render executor pod templates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fleetlens.functions.documents import from_yaml_line, to_yaml_line
from fleetlens.functions.labels import selector_string
from fleetlens.operators import manifests, setting_reports, settings
from fleetlens.operators.runs import run_outcomes
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output


def _load_layered_config(spark: SparkSession, data_dir: str) -> settings.LayeredConfig:
    fleet = Fleet(spark, data_dir)
    return settings.build_layered_config(
        fleet["spark_sessions"], fleet["conf_defaults"]
    )


def resolve_session_config(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each session's effective Spark settings and their source layers.

    Writes ``effective_settings`` and ``quarantine/sessions``.
    """
    sessions = Fleet(spark, data_dir)["spark_sessions"]
    output = Output(spark, output_dir)
    output.quarantine("sessions", settings.rejected_sessions(sessions))
    effective = settings.effective_settings(_load_layered_config(spark, data_dir))
    return output.publish("effective_settings", effective)


def contested_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session settings defined in multiple layers, with effective and overridden values."""
    entries = settings.config_entries(
        _load_layered_config(spark, data_dir), uncontested_defaults=False
    )
    return settings.resolve_config(entries).filter(col("layer_count") > 1)


def executor_templates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    in_cluster: bool = True
) -> DataFrame:
    """Render each session's executor pod template, with labels, secrets and node placement.

    Writes ``executor_templates`` as YAML streams with one document per line, and
    ``quarantine/sessions``. The result is read back from the written templates.
    """
    sessions = Fleet(spark, data_dir)["spark_sessions"]
    output = Output(spark, output_dir)
    output.quarantine("sessions", settings.rejected_sessions(sessions))
    pods = manifests.executor_templates(
        settings.accepted_sessions(sessions), in_cluster
    )
    lines = pods.select(to_yaml_line(struct(*pods.columns)).alias("value"))
    stored = output.publish("executor_templates", lines, "text")
    node_selector = (
        selector_string(col("spec.nodeSelector")) if in_cluster else lit(None)
    )
    return stored.select(
        inline(array(from_yaml_line(col("value"), pods.schema)))
    ).select(
        manifests.source_id().alias("session_id"),
        selector_string(col("metadata.labels")).alias("labels"),
        manifests.pod_secret_names().alias("env_from"),
        node_selector.cast("string").alias("node_selector"),
    )


def config_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user setting overrides, duplicates or is overridden by another value."""
    return setting_reports.override_report(_load_layered_config(spark, data_dir))


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find effective settings that changed between consecutive sessions of an application."""
    return setting_reports.config_drift(_load_layered_config(spark, data_dir))


def executor_core_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute executor core-hours per namespace and day from each session's effective sizing."""
    return setting_reports.executor_core_hours(_load_layered_config(spark, data_dir))


def package_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JAR package versions in use and the sessions that load conflicting versions."""
    return setting_reports.package_usage(_load_layered_config(spark, data_dir))


def partial_output_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of failed runs whose committer may have left partial output visible."""
    runs = run_outcomes(Fleet(spark, data_dir)["observations"])
    return setting_reports.partial_output_risks(
        _load_layered_config(spark, data_dir), runs
    )
