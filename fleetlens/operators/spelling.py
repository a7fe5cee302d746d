"""Fuzzy matching by edit distance, without a cross join of words and candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substring,
)

from fleetlens.functions.times import int_divide
from fleetlens.operators.joins import skew_join


def _segment(text_col: str, num_parts: int, shift: Column) -> Column:
    """Extract segment ``part`` from ``text_col``, sized by candidate ``length`` and shifted."""
    start = int_divide(col("length") * col("part"), num_parts)
    end = int_divide(col("length") * (col("part") + 1), num_parts)
    return substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def find_closest_matches(
    words: DataFrame, candidates: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Find each ``word``'s closest ``candidate`` with the same ``keys``, within ``max_distance``.

    Ties are broken by code-point order. Candidates are split into ``max_distance + 1`` segments,
    so a matching word must contain one of them at nearly the same position. The edit ``distance``
    is computed only for pairs that share such a segment, with no false negatives; see Li et al.,
    "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
    """
    num_parts = max_distance + 1
    probes = [
        struct(lit(length_diff), lit(part), lit(shift))
        for length_diff in range(-max_distance, num_parts)
        for part in range(num_parts)
        for shift in range(-part, part + 1)
        if abs(length_diff - shift) <= max_distance - part
    ]
    word_segments = (
        words.select(
            *keys, "word", inline(array(*probes)).alias("extra", "part", "shift")
        )
        .withColumn("length", length("word") - col("extra"))
        .withColumn("segment", _segment("word", num_parts, col("shift")))
    )
    candidate_segments = (
        candidates.select(*keys, "candidate", length("candidate").alias("length"))
        .withColumn("part", explode(lit(list(range(num_parts)))))
        .withColumn("segment", _segment("candidate", num_parts, lit(0)))
    )
    return (
        skew_join(
            word_segments, candidate_segments, [*keys, "length", "part", "segment"]
        )
        .withColumn("distance", levenshtein("word", "candidate", max_distance))
        .filter(col("distance") >= 0)
        .groupBy(*keys, "word")
        .agg(F.min(struct("distance", "candidate")).alias("nearest"))
        .select(*keys, "word", "nearest.candidate", "nearest.distance")
    )
