"""Daily reports on the status archive. ``archive`` is the archive as loaded from storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from fleetlens.functions.times import utc_day
from fleetlens.operators.keys import READ_KEY


def is_late() -> Column:
    """Return whether a read was received after the UTC day on which it was observed."""
    return utc_day("received_at") > utc_day("observed_at")


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Compute read, run and container counts and the time range per day and namespace."""

    def count_statuses(array_col: str) -> Column:
        # A single leaf field has the same length as the full array and is much cheaper to read.
        return coalesce(array_size(f"{array_col}.state.terminated.exit_code"), lit(0))

    container_count = count_statuses("container_statuses") + count_statuses(
        "init_container_statuses"
    )
    has_null_statuses = isnull("container_statuses.state.terminated.exit_code")
    return archive.groupBy("day", "namespace").agg(
        count("*").alias("read_count"),
        count_distinct("run_id").alias("run_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.sum(container_count).alias("container_count"),
        count_if(has_null_statuses).alias("null_lists"),
    )


def lateness_by_day(archive: DataFrame) -> DataFrame:
    """Count on-time reads, late-arriving reads and runs with late reads per day."""
    return archive.groupBy("day").agg(
        count_if(~is_late()).alias("on_time_reads"),
        count_if(is_late()).alias("late_reads"),
        count("*").alias("stored_reads"),
        count_distinct(when(is_late(), col("run_id"))).alias("late_runs"),
    )


def verify_archive(archive: DataFrame, observations: DataFrame) -> DataFrame:
    """Reconcile the archive with the log. A day is ``intact`` if row counts and checksums match."""
    row_hash = xxhash64(*observations.columns).alias("digest")

    def compute_daily_totals(reads: DataFrame, prefix: str) -> DataFrame:
        return reads.groupBy("day").agg(
            count("*").alias(f"{prefix}_reads"),
            bit_xor("digest").alias(f"{prefix}_checksum"),
        )

    logged = observations.select(
        *READ_KEY, utc_day("observed_at").alias("day"), row_hash
    ).distinct()
    is_intact = expr(
        "logged_reads = stored_reads AND logged_checksum = stored_checksum"
    )
    return (
        compute_daily_totals(logged, "logged")
        .join(
            compute_daily_totals(archive.select("day", row_hash), "stored"),
            "day",
            "full",
        )
        .fillna(0)
        .select("day", "logged_reads", "stored_reads", is_intact.alias("intact"))
    )
