"""Utilities for zero-based, half-open ``[start, end)`` spans within documents."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def merge_spans(spans_df: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed_spans`` array."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.select(
        *keys, "start", "end", (col("start") > prev_max_end).alias("after_gap")
    )
    merged_df = (
        flagged_df.withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged_df.groupBy(*keys).agg(sorted_spans.alias("removed_spans"))


def join_by_id(docs: DataFrame, arrays_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join the last column of ``arrays_df`` onto ``docs``, using its other columns as join keys.

    The arrays grow with the corpus, so a sort-merge join is forced. They compress so well that
    Spark would otherwise underestimate the size of a large table and broadcast it.
    """
    return docs.join(arrays_df.hint("merge"), arrays_df.columns[:-1], how)


def with_spans(docs: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Add the ``removed_spans`` column from ``merge_spans``, defaulting to an empty array."""
    joined_df = join_by_id(docs.drop("removed_spans"), merged_df, "left")
    return joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_SCHEMA))
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def apply_if_has_spans(
    udf: Callable[[Column, Column], Column], text: Column, spans: Column
) -> Column:
    """Apply ``udf`` to texts that have spans, without sending the others to the Python worker."""
    has_spans = size(spans) > 0
    return when(has_spans, udf(when(has_spans, text), spans)).otherwise(text)


def iter_parts_outside_spans(
    sequence: Sequence, spans: Sequence[dict]
) -> Iterator[Sequence]:
    """Yield the slices of ``sequence`` before, between and after the sorted ``spans``."""
    position = 0
    for span in spans:
        yield sequence[position : span["start"]]
        position = span["end"]
    yield sequence[position:]
