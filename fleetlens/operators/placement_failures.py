"""Submissions that ended on a failed list or create call, which a client never retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    nullif,
    struct,
    when,
)

from fleetlens.operators.admission import invalid_field_names
from fleetlens.operators.joins import skew_join
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.ordering import (
    Ordering,
    with_previous_row,
    with_running_aggregates,
)
from fleetlens.sources.scratch import materialize

LIST, CREATE = "list", "create"
NAME_TAKEN = "NAME_TAKEN"

# HTTP status codes returned when the cluster API rejects a pod.
HTTP_CONFLICT = 409
INVALID_POD_STATUS_CODES = (400, 422)


def _get_first_failures(attempts: DataFrame, requests: DataFrame) -> DataFrame:
    failed = attempts.filter(col("verb").isin(LIST, CREATE) & ~col("ok"))
    attempt = struct(
        "attempted_at", "call_id", "attempt", "verb", "http_status", "error"
    )
    status = col("first.http_status")
    cause = (
        when(status == HTTP_CONFLICT, NAME_TAKEN)
        .when(status.isin(*INVALID_POD_STATUS_CODES), "REFUSED")
        .when(status.isNull(), "NO_ANSWER")
        .otherwise("API_ERROR")
    )
    first_failures = failed.groupBy("submission_id").agg(F.min(attempt).alias("first"))
    return first_failures.join(requests, "submission_id", "left").select(
        "submission_id",
        *POD_KEY,
        "first.call_id",
        "first.verb",
        col("first.attempted_at").alias("failed_at"),
        status,
        "first.error",
        cause.alias("cause"),
        array_join(invalid_field_names(), ",").alias("bad_fields"),
    )


def _get_latest_creators(
    conflicts: DataFrame, attempts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find the last other submission to create a same-named pod, as of each name conflict.

    Creations and conflicts are unioned into one timeline per pod name. Only changes of creator are
    kept, each with the previous creator as a fallback in case the latest creator is the
    conflicting submission itself.
    """
    creations = attempts.filter((col("verb") == CREATE) & col("ok"))
    creations = creations.select(
        "submission_id", col("attempted_at").alias("at")
    ).distinct()
    same_name_requests = skew_join(
        requests, conflicts.select(*POD_KEY).distinct(), POD_KEY, "left_semi"
    )
    creations = skew_join(
        creations,
        same_name_requests.select("submission_id", *POD_KEY),
        ["submission_id"],
    )
    ordering = Ordering.by_time(POD_KEY, "at", "submission_id")
    creator_changes = (
        with_previous_row(creations, ordering, ["submission_id"])
        .filter("NOT submission_id <=> previous.submission_id")
        .withColumn("turn", struct("at", "submission_id", "previous"))
        .select(*POD_KEY, "at", "submission_id", "turn")
    )
    conflict_events = conflicts.select(
        *POD_KEY, col("failed_at").alias("at"), "submission_id"
    )
    timeline = with_running_aggregates(
        creator_changes.unionByName(
            conflict_events, allowMissingColumns=True
        ).withColumn("asks", isnull("turn")),
        Ordering.by_time(POD_KEY, "at", "asks", "submission_id"),
        maxima={"latest": col("turn")},
    )
    other_creator = nullif("latest.submission_id", "submission_id")
    creator = coalesce(other_creator, "latest.previous.submission_id").alias(
        "last_creator_id"
    )
    return timeline.filter("asks").select("submission_id", creator)


def explain_failed_placements(attempts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each submission's first failed list or create call, with ``cause`` and diagnostics."""
    failures = materialize(_get_first_failures(attempts, requests))
    creators = _get_latest_creators(
        failures.filter(col("cause") == NAME_TAKEN), attempts, requests
    )
    return failures.join(creators, "submission_id", "left")
