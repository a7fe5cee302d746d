"""Validate submissions, turn them into pod requests, and report on their identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_from_entries

from fleetlens.functions.labels import selector_string
from fleetlens.functions.text import safe_folder_name
from fleetlens.operators import admission, identities, manifests, specs, submissions
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output


def _load_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir)["submissions"]


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.build_requests(_load_submissions(spark, data_dir))


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults, split the class path and report validation errors for each submission."""
    normalized = submissions.normalize_submissions(_load_submissions(spark, data_dir))
    return normalized.drop("submitted_at", "classpath", "secrets_csv", "user_labels")


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's driver and executor labels, flagging user overrides of system labels."""
    return submissions.role_labels(_load_submissions(spark, data_dir))


def build_pod_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a pod request, with final labels and fingerprint, for every valid submission.

    Writes ``pod_requests`` and ``quarantine/submissions``.
    """
    submissions_df = _load_submissions(spark, data_dir)
    output = Output(spark, output_dir)
    output.quarantine("submissions", submissions.rejected_submissions(submissions_df))
    stored = output.publish("pod_requests", submissions.build_requests(submissions_df))
    return stored.select(
        "submission_id", "namespace", "pod_name", "fingerprint", "selector"
    )


def driver_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    in_cluster: bool = True
) -> DataFrame:
    """Render a ready-to-apply JSON driver pod manifest for every valid submission.

    Writes ``driver_manifests`` as JSON Lines partitioned by namespace, and
    ``quarantine/submissions``. The result is read back from the written manifests.
    """
    submissions_df = _load_submissions(spark, data_dir)
    output = Output(spark, output_dir)
    output.quarantine("submissions", submissions.rejected_submissions(submissions_df))
    pods = manifests.driver_manifests(
        submissions.build_requests(submissions_df), in_cluster=in_cluster
    )
    pods_with_namespace = pods.withColumn(
        "namespace", safe_folder_name(col("metadata.namespace"))
    )
    container = manifests.pod_container()
    return output.publish(
        "driver_manifests", pods_with_namespace, "json", ["namespace"]
    ).select(
        manifests.source_id().alias("submission_id"),
        "metadata.namespace",
        col("metadata.name").alias("pod_name"),
        selector_string(col("metadata.labels")).alias("selector"),
        container["image"].alias("image"),
        container["resources"]["requests"]["memory"].alias("memory_request"),
        container["resources"]["requests"]["cpu"].alias("cpu_request"),
        F.slice(container["command"], -3, 3).alias("job_args"),
        manifests.pod_secret_names().alias("env_from"),
        map_from_entries(container["env"])[manifests.SECRETS_ENV_VAR].alias(
            "secrets_env"
        ),
    )


def admission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, labels and quantities in valid submissions that the cluster API would reject."""
    return admission.admission_errors(_load_requests(spark, data_dir))


def application_spec_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the version history of each application's image, class, resources and secrets.

    Writes ``application_spec_history``. A late submission can split an old version and renumber
    later ones, so the history is recomputed from the full log. Reloading the log is idempotent.
    """
    history = specs.spec_history(_load_submissions(spark, data_dir))
    return Output(spark, output_dir).publish("application_spec_history", history)


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label sets that share a fingerprint due to ambiguous serialization or hash collision."""
    return identities.fingerprint_collisions(_load_requests(spark, data_dir))


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct values per label key to find high-cardinality keys that block pod reuse."""
    return identities.label_cardinality(_load_requests(spark, data_dir))


def rolling_active_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct job identities per day, trailing week and trailing four weeks.

    Writes ``identity_sketches``, one compact sketch per day, and computes the estimates from those
    sketches alone.
    """
    sketches = identities.daily_identity_sketches(_load_requests(spark, data_dir))
    stored = Output(spark, output_dir).publish("identity_sketches", sketches)
    return identities.rolling_distinct_identities(stored)
