"""Count the events that fall within time periods.

Most keys have few periods and use a simple range join. That would be quadratic for keys with many
periods, so those use a sweep line instead. It costs one sort of their events, with an extra
factor of log(periods) for the few events that are a member's first since a period started.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    posexplode,
    stack,
    when,
)

from fleetlens.functions.times import DAY_US, add_micros
from fleetlens.operators.joins import skew_join
from fleetlens.operators.ordering import (
    Ordering,
    with_previous_row,
    with_running_aggregates,
)
from fleetlens.sources.scratch import materialize

# Tiebreak order for equal timestamps, which makes a period's start inclusive and its end exclusive.
_START, _END, _EVENT = range(3)
_OPEN_END_US = 1_000_000 * DAY_US


def count_events_in_periods(
    periods: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    sweep_threshold: int = 16,
) -> DataFrame:
    """Return ``event_count``, distinct ``member_count`` and ``last_at`` per period with events.

    Periods have an ``id``, a ``start`` and an ``end`` that is null while they are open. Events have
    an ``id`` that is unique within a key, a timestamp ``at`` and a ``member``. Keys with more than
    ``sweep_threshold`` periods use the sweep line instead of the join; both give the same result.
    """
    hot_keys = periods.groupBy(*keys).count().filter(col("count") > sweep_threshold)
    if hot_keys.isEmpty():
        return _count_by_join(periods, events, keys)

    def filter_by_hot_keys(how: str) -> list[DataFrame]:
        return [skew_join(df, hot_keys, keys, how) for df in (periods, events)]

    join_counts = _count_by_join(*filter_by_hot_keys("left_anti"), keys)
    return join_counts.unionByName(
        _count_by_sweep(*filter_by_hot_keys("left_semi"), keys)
    )


def _count_by_join(
    periods: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    event_time = col("at")
    return (
        skew_join(events.select(*keys, "at", "member"), periods, keys)
        .filter(
            (event_time >= col("start")) & (isnull("end") | (event_time < col("end")))
        )
        .groupBy("id")
        .agg(
            count("*").alias("event_count"),
            F.max(event_time).alias("last_at"),
            count_distinct("member").alias("member_count"),
        )
    )


def _count_by_sweep(
    periods: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    timeline = materialize(_sweep_timeline(periods, events, keys))
    is_event = col("kind") == _EVENT
    non_empty_periods = (
        timeline.filter(~is_event)
        .groupBy(*keys, "id")
        .agg(
            F.min("started").alias("number"),
            F.max("at").alias("at"),
            (F.max("seen") - F.min("seen")).alias("event_count"),
            F.max("last_at").alias("last_at"),
        )
        .filter(col("event_count") > 0)
    )
    max_periods = timeline.agg(F.max("started")).first()[0] or 1
    return _with_member_counts(
        non_empty_periods, timeline.filter(is_event), keys, max_periods.bit_length()
    )


def _sweep_timeline(
    periods: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge period boundaries and events into one timeline per key.

    Adds running counts of periods ``started`` and events ``seen``. Only each member's first event
    between consecutive period starts is kept.
    """
    bounded_periods = periods.withColumn(
        "end", coalesce("end", add_micros("start", _OPEN_END_US))
    )
    boundaries = bounded_periods.filter(col("end") > col("start")).select(
        *keys, "id", posexplode(array("start", "end")).alias("kind", "at")
    )
    event_rows = events.select(*keys, "id", lit(_EVENT).alias("kind"), "at", "member")
    is_event = col("kind") == _EVENT
    timeline = with_running_aggregates(
        event_rows.unionByName(boundaries, allowMissingColumns=True),
        Ordering.by_time(keys, "at", "kind", "id"),
        sums={
            "started": (col("kind") == _START).cast("long"),
            "seen": is_event.cast("long"),
        },
        maxima={"last_at": when(is_event, col("at"))},
    )
    period_id = when(~is_event, col("id")).alias("id")
    min_aggs = [F.min(name).alias(name) for name in ("at", "seen", "last_at")]
    return timeline.groupBy(*keys, "kind", period_id, "member", "started").agg(
        *min_aggs
    )


def _with_member_counts(
    periods: DataFrame, first_events: DataFrame, keys: Sequence[str], num_bits: int
) -> DataFrame:
    """Count distinct members per period by counting each member's first event in the period.

    With periods numbered by start time, an event is its member's first since the start of period
    ``n`` if ``previous.started < n <= started``, where ``previous`` is the member's prior event.
    Each inequality is rewritten as an equality on a binary prefix: of two different numbers, the
    larger has a 1 and the smaller a 0 immediately after their common prefix.
    """
    prefix_keys = [*keys, "bit", "leading"]

    def explode_bit_prefixes(
        df: DataFrame, number: Column, bit_value: int
    ) -> DataFrame:
        return (
            df.withColumn("bit", explode(lit(list(range(num_bits)))))
            .filter(bit_get(number, "bit") == bit_value)
            .withColumn("leading", call_function("shiftright", number, col("bit") + 1))
        )

    lagged = with_previous_row(
        first_events, Ordering.by_number([*keys, "member"], "started"), ["started"]
    )
    signed_bounds = stack(lit(2), "started", lit(1), "previous.started", lit(-1))
    deltas = (
        explode_bit_prefixes(
            lagged.select(*keys, "at", signed_bounds.alias("limit", "step")),
            col("limit"),
            1,
        )
        .groupBy(*prefix_keys, "at", lit(_EVENT).alias("kind"))
        .agg(F.sum("step").alias("step"))
    )
    period_ends = periods.withColumns({"kind": lit(_END), "step": lit(0)})
    running_counts = with_running_aggregates(
        explode_bit_prefixes(period_ends, col("number") - 1, 0).unionByName(
            deltas, allowMissingColumns=True
        ),
        Ordering.by_time(prefix_keys, "at", "kind", "id"),
        sums={"members": col("step")},
    )
    return (
        running_counts.filter(col("kind") == _END)
        .groupBy("id", "event_count", "last_at")
        .agg(F.sum("members").alias("member_count"))
    )
