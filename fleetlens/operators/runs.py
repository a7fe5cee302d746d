"""Derive each run's startup verdict and final outcome from pod status reads.

A client polls until the first read that meets a condition. To model this, each read is mapped to
*milestones*: one struct per condition, with ``seq`` as its first field, or null if the condition is
not met. The minimum of each milestone is then the first matching read. ``min`` is unaffected by
duplicates and arrival order, supports partial aggregation before the shuffle, and can be reapplied
to earlier results, so batch, incremental and streaming jobs all share this definition.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from fleetlens.functions import status
from fleetlens.functions.times import (
    HOUR_US,
    SECOND_US,
    micros_between,
    int_divide,
    seconds_between,
    slot_start,
)
from fleetlens.session import scan_partitions_within_limit
from fleetlens.sources.files import max_file_bytes

STARTUP_TIMEOUT_S = 300

PENDING = "PENDING"
STARTED = "STARTED"
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
FATAL = "FATAL"
TIMEOUT = "TIMEOUT"

FINISHED_OUTCOMES = (SUCCEEDED, FAILED)
STARTUP_FAILURE_OUTCOMES = (FATAL, TIMEOUT)
FAILURE_OUTCOMES = (FAILED, *STARTUP_FAILURE_OUTCOMES)
DECIDED_OUTCOMES = (SUCCEEDED, *FAILURE_OUTCOMES)

MILESTONES = (
    "first_read",
    "startup_read",
    "terminal_read",
    "stuck_read",
    "crashed_read",
)
OUTCOME_COLUMNS = (
    "run_id",
    "namespace",
    "pod_name",
    "wait_started_at",
    "outcome",
    "decided_at",
    "elapsed_s",
    "detail",
    "cleanup",
)

_CONTAINER_COLUMN_BY_OUTCOME = {FATAL: "stuck", FAILED: "crashed"}


def outcome_is(*outcomes: str) -> Column:
    """Return whether a run's outcome is one of ``outcomes``."""
    return col("outcome").isin(*outcomes)


def _milestone_columns(containers: Column) -> dict[str, Column]:
    """Build the milestone expressions. Requires the ``verdict`` and ``failed`` columns."""
    elapsed_s = int_divide(micros_between("wait_started_at", "observed_at"), SECOND_US)
    timing_cols = "seq", "observed_at", elapsed_s.alias("elapsed_s")
    all_containers = containers.alias("containers")
    return {
        "first_read": struct("seq", "namespace", "pod_name", "wait_started_at"),
        "startup_read": when(isnotnull("verdict"), struct(*timing_cols, "verdict")),
        "terminal_read": when(isnotnull("failed"), struct(*timing_cols, "failed")),
        "stuck_read": when(col("verdict") == FATAL, struct("seq", all_containers)),
        "crashed_read": when(col("failed"), struct("seq", "container_statuses")),
    }


def with_milestones(
    observations: DataFrame, timeout_s: int = STARTUP_TIMEOUT_S
) -> DataFrame:
    """Add the milestone columns to each read.

    A fatal waiting reason takes precedence over a start, and a start over a timeout. The container
    lists are separate milestones so that Spark can prune them unless details are selected.
    """
    phase = col("phase")
    containers = col("container_statuses"), col("init_container_statuses")
    elapsed_us = micros_between("wait_started_at", "observed_at")
    verdict = (
        when(status.has_fatal_waiting_reason(*containers), FATAL)
        .when(status.has_started(phase), STARTED)
        .when(elapsed_us > timeout_s * SECOND_US, TIMEOUT)
    )
    failed = when(status.is_terminal(phase), status.has_failed(phase, containers[0]))
    classified = observations.withColumns({"verdict": verdict, "failed": failed})
    return classified.withColumns(
        _milestone_columns(status.all_containers(*containers))
    )


def earliest_milestones() -> list[Column]:
    """Return a ``min`` aggregate per milestone, applicable to reads or to earlier summaries."""
    return [F.min(name).alias(name) for name in MILESTONES]


def _preaggregate_reads(
    reads: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the first per hour of reads differing only in ``seq`` and time, with ``extra_aggs``.

    Only numeric values are aggregated, so Spark uses hash aggregation, with one entry per group.
    Bucketing by hour lets ``seq`` and the timestamp fit into a single numeric sort key.
    """
    seq = col("first_read.seq")
    observed_at = col("startup_read.observed_at")
    order = zeroifnull(seq) * HOUR_US + zeroifnull(
        pmod(unix_micros(observed_at), HOUR_US)
    )
    grouped = reads.groupBy(
        *keys,
        "first_read.namespace",
        "first_read.pod_name",
        "first_read.wait_started_at",
        "startup_read.verdict",
        "terminal_read.failed",
        "stuck_read.containers",
        "crashed_read.container_statuses",
        seq.isNull().alias("unnumbered"),
        slot_start(observed_at, HOUR_US).alias("hour"),
    )
    first_aggs = F.min(seq).alias("seq"), min_by(observed_at, order).alias(
        "observed_at"
    )
    return grouped.agg(*first_aggs, *extra_aggs).withColumns(
        _milestone_columns(col("containers"))
    )


def summarize_reads(
    reads: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate reads by key into their earliest milestones and the numeric ``extra_aggs``.

    Like the milestone aggregates, ``extra_aggs`` must be safe to reapply to their own output.

    Taking ``min`` over structs makes each task sort all its rows, which is cheapest for small scan
    partitions. If the session config or file sizes allow larger ones, redundant reads are
    pre-aggregated first so that no task buffers its entire input. This adds a second shuffle and
    reads the status messages even when they are not needed.
    """
    if not scan_partitions_within_limit(reads.sparkSession, max_file_bytes(reads)):
        reads = _preaggregate_reads(reads, keys, *extra_aggs)
    return reads.groupBy(*keys).agg(*earliest_milestones(), *extra_aggs)


def derive_outcome(startup_read: Column, terminal_read: Column) -> Column:
    """Derive a run's outcome from its startup and terminal milestones."""
    startup = coalesce(startup_read["verdict"], lit(PENDING))
    return (
        when(startup != STARTED, startup)
        .when(terminal_read.isNull(), RUNNING)
        .when(terminal_read["failed"], FAILED)
        .otherwise(SUCCEEDED)
    )


def with_outcome(summaries: DataFrame) -> DataFrame:
    """Add the outcome columns derived from each run's earliest milestones.

    Besides ``OUTCOME_COLUMNS``, this adds ``startup``, ``decided_seq``, and the ``stuck`` or
    ``crashed`` containers of the deciding read. Pods of runs that never start are not cleaned up.
    """
    start = col("startup_read")
    end = col("terminal_read")
    startup = coalesce(start["verdict"], lit(PENDING))
    outcome = derive_outcome(start, end)
    finished = outcome_is(*FINISHED_OUTCOMES)
    never_started = outcome_is(*STARTUP_FAILURE_OUTCOMES)
    fatal = outcome_is(FATAL)
    failed = outcome_is(FAILED)

    def get_decision_field(field: str) -> Column:
        return when(never_started, start[field]).when(finished, end[field])

    stuck = status.stuck_containers(col("stuck_read.containers"))
    crashed = status.crashed_containers(col("crashed_read.container_statuses"))
    detail = when(fatal, status.describe_stuck(stuck)).when(
        failed, status.describe_crashed(crashed)
    )
    return summaries.withColumns({"startup": startup, "outcome": outcome}).withColumns(
        {
            "namespace": col("first_read.namespace"),
            "pod_name": col("first_read.pod_name"),
            "wait_started_at": col("first_read.wait_started_at"),
            "decided_seq": get_decision_field("seq"),
            "decided_at": get_decision_field("observed_at"),
            "elapsed_s": get_decision_field("elapsed_s"),
            "detail": detail,
            "cleanup": finished,
            "stuck": when(fatal, stuck),
            "crashed": when(failed, crashed),
        }
    )


def run_outcomes(
    observations: DataFrame,
    timeout_s: int = STARTUP_TIMEOUT_S,
    *,
    explained: Collection[str] = (FATAL, FAILED),
) -> DataFrame:
    """Return one row per run via ``summarize_reads``. Other operators take this as ``runs``.

    The result has the ``with_outcome`` columns, plus ``last_seq`` and ``age_s`` from the latest
    read. Small scan partitions need one shuffle and benefit from column pruning. Large ones buffer
    the container lists of all ``explained`` outcomes, so pass fewer outcomes to save memory.
    ``stuck`` requires FATAL, ``crashed`` requires FAILED and ``detail`` requires both; each is
    dropped otherwise.
    """
    cols = {
        "last_seq": col("seq"),
        "age_s": seconds_between("wait_started_at", "observed_at"),
    }
    latest_aggs = F.max("last_seq").alias("last_seq"), max_by(
        "age_s", "last_seq"
    ).alias("age_s")
    excluded = [
        name
        for outcome, name in _CONTAINER_COLUMN_BY_OUTCOME.items()
        if outcome not in explained
    ]
    null_cols = {
        f"{name}_read": when(lit(False), col(f"{name}_read")) for name in excluded
    }
    reads = with_milestones(observations, timeout_s).withColumns(cols | null_cols)
    outcomes = with_outcome(summarize_reads(reads, ["run_id"], *latest_aggs))
    return outcomes.drop("detail", *excluded, *null_cols) if excluded else outcomes


def startup_outcomes(
    observations: DataFrame, timeout_s: int = STARTUP_TIMEOUT_S
) -> DataFrame:
    """Return each run's startup verdict and the read that determined it."""
    return run_outcomes(observations, timeout_s).select(
        "run_id",
        "startup",
        "startup_read.seq",
        "startup_read.elapsed_s",
        when(outcome_is(FATAL), status.describe_stuck(col("stuck"))).alias(
            "fatal_detail"
        ),
    )


def compare_timeouts(observations: DataFrame, *timeouts_s: int) -> DataFrame:
    """Count runs by namespace and startup verdict under each of several timeouts, in one pass.

    A shorter timeout changes a verdict only if a read exceeds it before the deciding read.
    """
    elapsed_us = micros_between("wait_started_at", "observed_at")
    limits = {f"startup_{limit}": limit for limit in timeouts_s}
    overdue_seq_cols = {
        name: when(elapsed_us > limit * SECOND_US, col("seq"))
        for name, limit in limits.items()
    }
    reads = with_milestones(observations, max(timeouts_s)).withColumns(overdue_seq_cols)
    startup_read = col("startup_read")
    max_timeout_verdict = coalesce(startup_read["verdict"], lit(PENDING))

    def derive_verdict(name: str) -> Column:
        timed_out = coalesce(col(name) < startup_read["seq"], col(name).isNotNull())
        return when(timed_out, TIMEOUT).otherwise(max_timeout_verdict).alias(name)

    return (
        summarize_reads(
            reads, ["run_id"], *(F.min(name).alias(name) for name in limits)
        )
        .groupBy("first_read.namespace", *map(derive_verdict, limits))
        .agg(
            count("*").alias("run_count"),
            count_if(~col("terminal_read.failed")).alias("finished_well"),
        )
    )
