"""Run concurrency metrics, computed with a sweep line over start and end events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from fleetlens.operators.intervals import split_at_midnight
from fleetlens.operators.keys import POD_KEY
from fleetlens.operators.ordering import Ordering, with_running_aggregates

# Tie-break order for simultaneous events. Ends sort first so adjacent intervals do not overlap.
_ENDS, _IS_DUE, _STARTS = range(3)


def run_spans(observations: DataFrame) -> DataFrame:
    """Return each run's interval from wait start to latest read, if its duration is positive."""
    first_read = F.min(
        struct("seq", *POD_KEY, col("wait_started_at").alias("started_at"))
    )
    return (
        observations.groupBy("run_id")
        .agg(first_read.alias("first"), F.max("observed_at").alias("ended_at"))
        .select(
            "run_id",
            "first.namespace",
            "first.pod_name",
            "first.started_at",
            "ended_at",
        )
        .filter(col("ended_at") > col("started_at"))
    )


def _explode_events(code_col: str, *event_specs: tuple[str, int]) -> Column:
    """Explode (timestamp column, code) pairs into rows with columns ``at`` and ``code_col``."""
    events = [
        struct(col(ts_col).alias("at"), lit(code).alias(code_col))
        for ts_col, code in event_specs
    ]
    return inline(array(*events))


def overlapping_runs(spans: DataFrame) -> DataFrame:
    """For each run, count the overlapping runs on the same pod and how many started earlier.

    Running counts avoid a self-join: a run overlaps all other runs that start before it ends,
    minus those that have ended by its start time.
    """
    event = col("event")
    running_counts = with_running_aggregates(
        spans.select(
            "run_id",
            *POD_KEY,
            _explode_events(
                "event",
                ("ended_at", _ENDS),
                ("started_at", _IS_DUE),
                ("started_at", _STARTS),
            ),
        ),
        Ordering.by_time(POD_KEY, "at", "event", "run_id"),
        sums={
            "started": (event == _STARTS).cast("long"),
            "ended": (event == _ENDS).cast("long"),
        },
    )

    def get_count_at(event_type: int, count_col: str) -> Column:
        return F.max(when(event == event_type, col(count_col)))

    ended_by_start = get_count_at(_IS_DUE, "ended")
    return (
        running_counts.groupBy("run_id", *POD_KEY)
        .agg(
            (get_count_at(_ENDS, "started") - ended_by_start - 1).alias(
                "overlap_count"
            ),
            (get_count_at(_IS_DUE, "started") - ended_by_start).alias("earlier_count"),
        )
        .filter(col("overlap_count") > 0)
    )


def daily_peaks(spans: DataFrame) -> DataFrame:
    """Compute peak run concurrency per day and namespace. A null namespace means fleet-wide.

    Each time slice is swept independently and reduced to its net change and maximum running sum,
    so the final task processes one row per slice rather than a full day of fleet-wide events.
    """
    keys = ["namespace", "day"]
    ordering = Ordering.by_time(keys, "at")
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    prior_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_peak_aggs(value_col: str) -> list[Column]:
        first_peak_at = min_by("at", struct(-col(value_col), "at"))
        return [F.max(value_col).alias(value_col), first_peak_at.alias("at")]

    return (
        split_at_midnight(spans, "started_at", "ended_at")
        .withColumn("namespace", explode(array("namespace", lit(None))))
        .select(*keys, _explode_events("step", ("started_at", 1), ("ended_at", -1)))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .transform(ordering.sliced, "slice")
        .withColumn("rise", F.sum("step").over(ordering.window("slice")))
        .groupBy(*keys, "slice")
        .agg(F.sum("step").alias("net"), *build_peak_aggs("rise"))
        .withColumn(
            "peak_runs", col("rise") + coalesce(F.sum("net").over(prior_slices), lit(0))
        )
        .groupBy(*keys)
        .agg(*build_peak_aggs("peak_runs"))
        .withColumnRenamed("at", "peak_at")
    )
