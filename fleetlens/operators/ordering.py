"""Skew-resistant window operations for groups that are too large for one task.

A plain window sends all rows of a key to one task. Here each key is split into ordered slices.
A first window runs within each slice. A second one groups only the boundary rows of a key's
slices, at most two per slice, to propagate results between them; all other rows stay partitioned
by slice. The input is scanned once and no joins are needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dense_rank,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fleetlens.functions.times import int_divide

NUMBERS_PER_SLICE = 65_536

_SLICE = "_slice"
_LANE = "_lane"
_FIRST = "_first"
_LAST = "_last"


@dataclass(frozen=True)
class Ordering:
    """A total ordering of each key's rows. ``slice_number`` must be non-decreasing in that order.

    If ``slice_number`` is omitted, slices are roughly equal-sized range partitions that Spark
    derives by sampling. This costs a shuffle, but splits any burst, even within one timestamp.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None = None

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_col: str, *tiebreakers: str
    ) -> "Ordering":
        """Order by a timestamp, then by the tiebreaker columns."""
        return cls(keys, [time_col, *tiebreakers])

    @classmethod
    def by_number(cls, keys: Sequence[str], sequence_col: str) -> "Ordering":
        """Order by a sequence number that is unique within a key."""
        return cls(
            keys, [sequence_col], int_divide(col(sequence_col), NUMBERS_PER_SLICE)
        )

    def sliced(self, df: DataFrame, slice_col: str = _SLICE) -> DataFrame:
        """Add a column with each row's slice number."""
        if self.slice_number is not None:
            return df.withColumn(slice_col, self.slice_number)
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return partitioned.withColumn(slice_col, spark_partition_id())

    def window(self, *partition_cols: str) -> WindowSpec:
        """Return a window with this ordering, partitioned by the keys and ``partition_cols``."""
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(*self.order)


def spans_multiple_slices(df: DataFrame, sequence_col: str) -> bool:
    """Check whether ``Ordering.by_number`` could split a key into multiple slices.

    File statistics let the scan skip data that falls entirely within the first slice.
    """
    return not df.filter(
        isnull(sequence_col) | ~col(sequence_col).between(0, NUMBERS_PER_SLICE - 1)
    ).isEmpty()


def _running_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_subpartition(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Put a key's boundary rows in a shared null subpartition; other rows use their slice."""
    return df.withColumn(_LANE, when(~is_boundary, col(_SLICE)))


def with_previous_row(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's columns; null for a key's first row."""
    slice_window = ordering.window(_SLICE)
    subpartition_window = ordering.window(_LANE)
    previous_row = lag(struct(*columns))
    sliced = ordering.sliced(df).withColumns(
        {
            "previous": previous_row.over(slice_window),
            _LAST: lead(_SLICE).over(slice_window).isNull(),
        }
    )
    return (
        _with_subpartition(sliced, col("previous").isNull() | col(_LAST))
        .withColumn(
            "previous", coalesce("previous", previous_row.over(subpartition_window))
        )
        .drop(_SLICE, _LANE, _LAST)
    )


def with_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, including the current row. Only maxima skip nulls.

    Aggregates are first computed within each slice. The last row of a slice then receives the
    aggregate of all earlier slices, which is propagated to the rest of its slice.
    """
    sums, maxima = sums or {}, maxima or {}
    slice_window = ordering.window(_SLICE)
    subpartition_window = ordering.window(_LANE)
    partial_exprs = {_LAST: lead(_SLICE).over(slice_window).isNull()}
    carry_exprs = {}
    final_exprs = {}
    for name, value in {**sums, **maxima}.items():
        aggregate, combine = (F.sum, _add_carry) if name in sums else (F.max, greatest)
        carry = f"_before_{name}"
        partial_exprs[name] = aggregate(value).over(_running_frame(slice_window))
        carry_exprs[carry] = when(
            col(_LAST), aggregate(name).over(_running_frame(subpartition_window, -1))
        )
        final_exprs[name] = combine(
            col(name), F.max(carry).over(_unbounded_frame(slice_window))
        )
    sliced = ordering.sliced(df).withColumns(partial_exprs)
    return (
        _with_subpartition(sliced, col(_LAST))
        .withColumns(carry_exprs)
        .withColumns(final_exprs)
        .drop(_SLICE, _LANE, _LAST, *carry_exprs)
    )


def _add_carry(total: Column, carry: Column) -> Column:
    return total + coalesce(carry, lit(0))


def stretches(
    df: DataFrame,
    ordering: Ordering,
    compare_cols: Sequence[str],
    lead_cols: Sequence[str],
    *,
    copies: bool = False,
    across_slices: bool = True,
) -> DataFrame:
    """Run-length encode consecutive rows with equal ``compare_cols`` (gaps and islands).

    Comparison is null-safe. Returns the first row of each island with ``length``, its row count,
    and ``next``, a struct of the ``lead_cols`` of the row after it (null at the end of a key).

    With ``copies``, exact duplicate rows count once. Disable ``across_slices`` if no key has more
    than one slice, which avoids the second shuffle.
    """
    sliced = ordering.sliced(df)
    rank_expr = row_number()
    if copies:
        tiebreakers = df.drop(*ordering.keys, *ordering.order).columns
        ordering = replace(ordering, order=[*ordering.order, *tiebreakers])
        rank_expr = dense_rank()
        # An explicit count stops AQE from coalescing partitions by compressed size before the sort.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sliced = sliced.repartition(num_partitions, *ordering.keys, _SLICE)
    slice_window = ordering.window(_SLICE)
    subpartition_window = ordering.window(_LANE)
    island_window = _unbounded_frame(ordering.window(_LANE, "_stretch"))
    value = struct(*compare_cols)
    next_row = lead(struct(*lead_cols))
    next_position = coalesce(lead("_position").over(slice_window), col("_size") + 1)
    slice_islands = (
        sliced.withColumns(
            {
                "_position": rank_expr.over(slice_window),
                "_opens": ~value.eqNullSafe(lag(value).over(slice_window)),
                _LAST: lead(lit(False), default=True).over(slice_window),
            }
        )
        .filter(col("_opens") | col(_LAST))
        .withColumn(
            "_size",
            F.max("_position").over(_unbounded_frame(slice_window)).cast("long"),
        )
        .filter("_opens")
        .withColumns(
            {
                "length": next_position - col("_position"),
                "next": next_row.over(slice_window),
                _FIRST: col("_position") == 1,
            }
        )
    )
    if not across_slices:
        return slice_islands.select(*df.columns, "length", "next")
    is_continuation = col(_FIRST) & value.eqNullSafe(
        lag(value).over(subpartition_window)
    )
    return (
        _with_subpartition(slice_islands, col(_FIRST) | col("next").isNull())
        .withColumns(
            {
                "_opens": ~is_continuation,
                "next": coalesce("next", next_row.over(subpartition_window)),
            }
        )
        .withColumn(
            "_stretch", count_if("_opens").over(_running_frame(subpartition_window))
        )
        .withColumns(
            {
                "length": F.sum("length").over(island_window),
                "next": last("next").over(island_window),
            }
        )
        .filter("_opens")
        .select(*df.columns, "length", "next")
    )
