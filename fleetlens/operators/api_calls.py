"""Cluster API call metrics: retries, load, outages and pod cleanup auditing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from fleetlens.functions.times import (
    HOUR_US,
    MINUTE_US,
    int_divide,
    add_micros,
    slot_start,
    utc_day,
)
from fleetlens.operators.joins import skew_join
from fleetlens.operators.ordering import (
    Ordering,
    with_previous_row,
    with_running_aggregates,
)
from fleetlens.operators.quantiles import values_at_ranks
from fleetlens.operators.runs import FINISHED_OUTCOMES, RUNNING, outcome_is

READ, DELETE = "read", "delete"
HTTP_NOT_FOUND = 404
MAX_ATTEMPTS = 3
EXHAUSTED = "EXHAUSTED"


def _is_successful_attempt() -> Column:
    """Return whether an attempt succeeded, treating a 404 on delete as success."""
    return col("ok") | (
        (col("verb") == DELETE) & col("http_status").eqNullSafe(HTTP_NOT_FOUND)
    )


def retry_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the outcome of each status read within ``max_attempts`` attempts.

    Assumes exponential backoff between attempts (1, 2, 4... seconds).
    """
    first_success = col("first_ok")
    last_attempt = col("last")
    attempts_used = coalesce(first_success, last_attempt["attempt"])
    status = when(first_success.isNotNull(), "OK").when(
        attempts_used == max_attempts, EXHAUSTED
    )
    return (
        attempts.filter((col("verb") == READ) & col("attempt").between(1, max_attempts))
        .groupBy("call_id")
        .agg(
            F.min(when(col("ok"), col("attempt"))).alias("first_ok"),
            F.max(struct("attempt", "error")).alias("last"),
        )
        .select(
            "call_id",
            status.otherwise("INCOMPLETE").alias("status"),
            attempts_used.alias("attempts_used"),
            (F.pow(2, attempts_used - 1) - 1).cast("int").alias("backoff_s"),
            when(first_success.isNull(), last_attempt["error"]).alias("error"),
        )
    )


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Compute attempt, call, retry and failure counts and exact p95 latency per hour and verb."""
    keys = ["hour_start", "verb"]
    distinct_attempts = attempts.select(
        "call_id",
        "attempt",
        slot_start("attempted_at", HOUR_US).alias("hour_start"),
        "verb",
        "latency_ms",
        _is_successful_attempt().alias("worked"),
        col("http_status").isNull().alias("silent"),
    ).distinct()
    counts = distinct_attempts.groupBy(*keys).agg(
        count("*").alias("attempt_count"),
        count_distinct("call_id").alias("call_count"),
        count_if(col("attempt") > 1).alias("retries"),
        count_if(~col("worked")).alias("failures"),
        count_if("silent").alias("unanswered"),
    )
    p95_latency = values_at_ranks(
        distinct_attempts,
        keys,
        "latency_ms",
        p95_latency_ms=lambda n: int_divide(95 * n + 99, 100),
    )
    # A full outer join pushes no filter down to either side, so both reuse the same scan and
    # deduplication.
    return counts.join(p95_latency.drop("value_count"), keys, "full")


def outage_windows(
    attempts: DataFrame, slot_us: int = 5 * MINUTE_US, min_attempts: int = 5
) -> DataFrame:
    """Detect API outages and count the submissions affected by each.

    An outage is a sequence of consecutive time slots in which most status reads failed.
    """
    slot = slot_start("attempted_at", slot_us).alias("slot")
    reads = attempts.filter(col("verb") == READ)
    failing_slots = (
        reads.select("call_id", "attempt", "ok", slot)
        .distinct()
        .groupBy("slot")
        .agg(count("*").alias("tried"), count_if(~col("ok")).alias("failed"))
        .filter((col("tried") >= min_attempts) & (2 * col("failed") > col("tried")))
        .withColumn("slot_end", add_micros("slot", slot_us))
    )
    ordering = Ordering([], ["slot"], utc_day("slot"))
    outage_start = when(~col("previous.slot_end").eqNullSafe(col("slot")), col("slot"))
    lagged_slots = with_previous_row(failing_slots, ordering, ["slot_end"])
    outages = with_running_aggregates(
        lagged_slots, ordering, maxima={"outage_start": outage_start}
    )
    read_attempts = reads.select("call_id", "attempt", "submission_id", "ok", slot)
    affected_submission_id = when(~col("ok"), col("submission_id"))
    return (
        skew_join(
            read_attempts, outages.select("slot", "slot_end", "outage_start"), ["slot"]
        )
        .distinct()
        .groupBy("outage_start")
        .agg(
            F.max("slot_end").alias("outage_end"),
            count("*").alias("attempt_count"),
            count(affected_submission_id).alias("failures"),
            count_distinct(affected_submission_id).alias("affected_submissions"),
        )
    )


def cleanup_audit(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Report whether each run required a pod deletion and whether the pod was deleted.

    Deletion is required when a run finishes, or when it has started and its client exhausts the
    retries for a status read.
    """
    exhausted_calls = (
        retry_outcomes(attempts).filter(col("status") == EXHAUSTED).select("call_id")
    )
    exhausted_attempts = skew_join(attempts, exhausted_calls, ["call_id"], "left_semi")
    deletes = attempts.filter(col("verb") == DELETE)
    cleanup_flags = (
        exhausted_attempts.select("submission_id", lit(True).alias("gave_up"))
        .unionByName(
            deletes.select("submission_id", _is_successful_attempt().alias("deleted")),
            allowMissingColumns=True,
        )
        .groupBy(col("submission_id").alias("run_id"))
        .agg(bool_or("gave_up").alias("gave_up"), bool_or("deleted").alias("deleted"))
    )
    deleted = col("deleted")
    needs_cleanup = outcome_is(*FINISHED_OUTCOMES) | (
        outcome_is(RUNNING) & col("gave_up").isNotNull()
    )
    status = (
        when(~needs_cleanup & deleted.isNull(), "NOT_OWED")
        .when(~needs_cleanup, "UNEXPECTED_DELETE")
        .when(deleted.isNull(), "NOT_ATTEMPTED")
        .when(deleted, "CLEANED")
        .otherwise("DELETE_FAILED")
    )
    return runs.join(cleanup_flags, "run_id", "left").select(
        "run_id", "outcome", needs_cleanup.alias("owed"), status.alias("status")
    )
