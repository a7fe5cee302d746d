"""Time interval operations: splitting at day boundaries and sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    sequence,
    unix_date,
    when,
)

from fleetlens.functions.times import day_start, micros_between, add_micros, utc_day


def split_at_midnight(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each interval into one row per UTC ``day``, clipping its start and end to that day.

    The end is exclusive, so intervals with a zero or negative duration are dropped.
    """
    days = sequence(
        unix_date(utc_day(start_col)), unix_date(utc_day(add_micros(end_col, -1)))
    )
    midnight = day_start("day")
    next_midnight = day_start(date_add("day", 1))
    return (
        df.filter(col(end_col) > col(start_col))
        .withColumn("day", explode(days))
        .withColumn("day", date_from_unix_date("day"))
        .withColumns(
            {
                start_col: greatest(start_col, midnight),
                end_col: least(end_col, next_midnight),
            }
        )
    )


def sessionize_periods(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_us: int,
) -> DataFrame:
    """Group periods at most ``max_gap_us`` apart, adding ``episode_start`` and ``episode_end``.

    Pre-aggregate events by time slot first. The row count per key is then bounded by the time
    range rather than the event volume, which makes a single window partition per key safe.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        micros_between(max_prior_end, start_col) > max_gap_us
    )
    return (
        periods.withColumn("episode_start", when(is_new_session, col(start_col)))
        .withColumn("episode_start", F.max("episode_start").over(window))
        .withColumn(
            "episode_end",
            F.max(end_col).over(Window.partitionBy(*keys, "episode_start")),
        )
    )
