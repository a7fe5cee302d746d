"""Exact order statistics for integer measurements."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from fleetlens.functions.times import int_divide

VALUES_PER_SLICE = 4096


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's ``value_count`` and the value at each of the named ``ranks``.

    Ranks are 1-based, ascending, and given as functions of the non-null value count. Rows are
    aggregated into a histogram, which is split into slices of bounded size. Only a group's
    per-slice counts are shuffled to a single task, to compute each slice's rank offset.
    """
    group_window = Window.partitionBy("group")
    slice_window = Window.partitionBy("group", "slice")
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(count(value_col).alias("count"))
        .select(struct(*keys).alias("group"), value_col, "count")
        .withColumn(
            "slice", coalesce(int_divide(col(value_col), VALUES_PER_SLICE), lit(0))
        )
    )
    slices = histogram.groupBy("group", "slice").agg(F.sum("count").alias("size"))
    rank_offset = F.sum("size").over(group_window.orderBy("slice")) - col("size")
    slices = slices.withColumns(
        {"before": rank_offset, "total": F.sum("size").over(group_window)}
    )
    running_count = col("before") + F.sum("count").over(slice_window.orderBy(value_col))
    cumulative = histogram.join(slices, ["group", "slice"]).withColumn(
        "reached", running_count
    )
    rank_aggs = [
        F.min(when(col("reached") >= rank_fn(col("total")), col(value_col))).alias(name)
        for name, rank_fn in ranks.items()
    ]
    aggregated = cumulative.groupBy("group").agg(
        F.max("total").alias("value_count"), *rank_aggs
    )
    return aggregated.select("group.*", "value_count", *ranks)
