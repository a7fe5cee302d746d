"""Report on secret bindings and on missing, unused and shared secrets."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import secrets, submissions
from fleetlens.sources.fleet import Fleet


def secret_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the secrets bound to each job's driver and executors."""
    return submissions.secret_bindings(Fleet(spark, data_dir)["submissions"])


def missing_secret_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions whose pod cannot start because a secret was missing at submission time."""
    fleet = Fleet(spark, data_dir)
    return secrets.missing_secrets(fleet["submissions"], fleet["secret_catalog"])


def secret_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how recently each secret was used, so unused ones can be retired."""
    fleet = Fleet(spark, data_dir)
    return secrets.secret_usage(fleet["submissions"], fleet["secret_catalog"])


def secret_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications transitively by shared secrets to scope a leak or rotation."""
    return secrets.sharing_groups(Fleet(spark, data_dir)["submissions"])
