"""Analyze which jobs reference which secrets. Only secret names are processed, never values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    isnull,
    lit,
    struct,
    when,
)

from fleetlens.functions.text import split_commas
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import APPLICATION, SECRET
from fleetlens.operators.ordering import Ordering, with_running_aggregates
from fleetlens.operators.ranges import count_events_in_periods
from fleetlens.operators.submissions import validate_submissions, valid_submissions
from fleetlens.sources.scratch import materialize


def secret_references(submissions: DataFrame) -> DataFrame:
    """Return one row per valid submission and distinct secret name that it references."""
    secret_name = explode(array_distinct(split_commas(col("secrets_csv"))))
    return valid_submissions(submissions).select(
        "submission_id", "submitted_at", *APPLICATION, secret_name.alias("secret_name")
    )


def missing_secrets(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find references to secrets that did not exist at submission time, with the reason.

    Creations and references are unioned into one timeline per secret. Each reference is checked
    against the running maximum of lifetime end times, no matter how often the secret was recreated.
    """
    references = secret_references(submissions).select(
        *SECRET, col("submitted_at").alias("at"), "submission_id"
    )
    lifetime_end = struct(col("deleted_at").isNull().alias("endless"), "deleted_at")
    creations = catalog.groupBy(*SECRET, col("created_at").alias("at")).agg(
        F.max(lifetime_end).alias("end")
    )
    # Creations have a null submission_id, so they sort before references with the same timestamp.
    timeline = with_running_aggregates(
        references.unionByName(creations, allowMissingColumns=True),
        Ordering.by_time(SECRET, "at", "submission_id"),
        maxima={"farthest": col("end")},
    )
    max_end = col("farthest")
    missing = timeline.filter(col("submission_id").isNotNull()).filter(
        max_end.isNull() | (max_end["deleted_at"] <= col("at"))
    )
    known_secrets = catalog.select(*SECRET).distinct().withColumn("known", lit(True))
    reason = when(max_end.isNotNull(), "DELETED").when(col("known"), "NOT_YET_CREATED")
    return skew_join(missing, known_secrets, SECRET, "left").select(
        "submission_id",
        "secret_name",
        "namespace",
        reason.otherwise("UNKNOWN").alias("reason"),
        "farthest.deleted_at",
    )


def secret_usage(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the submissions and applications that used a secret during each of its lifetimes."""
    period_renames = {"secret_id": "id", "created_at": "start", "deleted_at": "end"}
    event_renames = {
        "submission_id": "id",
        "submitted_at": "at",
        "application_name": "member",
    }
    usage = count_events_in_periods(
        catalog.withColumnsRenamed(period_renames),
        secret_references(submissions).withColumnsRenamed(event_renames),
        SECRET,
    )
    return catalog.join(usage, col("secret_id") == col("id"), "left").select(
        "secret_id",
        *SECRET,
        coalesce("event_count", lit(0)).alias("submission_count"),
        coalesce("member_count", lit(0)).alias("application_count"),
        col("last_at").alias("last_used_at"),
        (isnull("deleted_at") & isnull("event_count")).alias("unused"),
    )


def sharing_groups(submissions: DataFrame) -> DataFrame:
    """Group applications into connected components linked by shared secrets.

    Applications using a secret are linked to the first of them by name instead of pairwise, which
    gives the same components with one edge per reference.
    """
    secret_name = explode_outer(array_remove(split_commas(col("secrets_csv")), ""))
    usage = validate_submissions(submissions).filter("is_valid")
    usage = materialize(
        usage.select(*APPLICATION, secret_name.alias("secret_name")).distinct()
    )
    references = usage.filter(col("secret_name").isNotNull())
    first_apps = references.groupBy(*SECRET).agg(
        F.min("application_name").alias("other")
    )
    edges = skew_join(references, first_apps, SECRET).withColumnRenamed(
        "application_name", "node"
    )
    roots = connected_components(edges, ["namespace"]).withColumnRenamed(
        "node", "application_name"
    )
    grouped = skew_join(usage, roots, APPLICATION, "left").withColumn(
        "group_name", coalesce("root", "application_name")
    )
    keys = ["namespace", "group_name"]
    sizes = grouped.groupBy(*keys).agg(
        count_distinct("application_name").alias("group_size"),
        count_distinct("secret_name").alias("group_secrets"),
    )
    members = grouped.select(*APPLICATION, "group_name").distinct()
    return skew_join(members, sizes, keys).select(
        *members.columns, "group_size", "group_secrets"
    )
