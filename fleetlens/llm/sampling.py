"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64


def uniform(salt: str | int, key: str = "doc_id") -> Column:
    """Hash the key to a uniform value between 0 and 1; different salts give independent values."""
    return (shiftrightunsigned(xxhash64(lit(salt), key), 12) + 0.5) / float(1 << 52)


def bounded_sample(
    df: DataFrame,
    stratum_size: Column | int,
    max_rows: int,
    key: str = "doc_id",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct keys, as evenly as possible across strata.

    Each row is ranked by a random position within its stratum, and the lowest ranks are selected.
    Only ranks likely to qualify are shuffled to find the cutoff, which is then applied as a filter.
    If keys are expensive to compute, pass the stored keys and strata as ``keys_df`` to save a scan.
    """
    rank = uniform("sample", key) * stratum_size
    ranks = (df if keys_df is None else keys_df).select(rank.alias("rank"))
    candidates = ranks.filter(col("rank") <= 2 * max_rows + 64).distinct()
    cutoff = candidates.orderBy("rank").limit(max_rows).agg(F.max("rank")).first()[0]
    return df.filter(rank <= lit(cutoff)).dropDuplicates([key])
