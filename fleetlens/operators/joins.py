"""Helpers for skewed joins and broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

_KEY_HASH_COLUMN = "_key_hash"
_ROW_OVERHEAD_BYTES = 32


def skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split hot keys in ``df``.

    Spark splits a skewed partition only if both inputs are shuffled immediately before the join and
    no downstream operator relies on its partitioning. Aggregating by the same keys before or after
    the join silently disables this. Adding a hash of the keys to the join condition gives the join
    its own partitioning and a numeric rather than string sort key. Join keys must have the same
    types on both sides.
    """
    key_hash = xxhash64(*join_keys)
    left = df.withColumn(_KEY_HASH_COLUMN, key_hash)
    right = lookup.withColumn(_KEY_HASH_COLUMN, key_hash)
    return left.join(right, [_KEY_HASH_COLUMN, *join_keys], how).drop(_KEY_HASH_COLUMN)


def has_hot_key(df: DataFrame, keys: Sequence[Column | str], max_rows: int) -> bool:
    """Return whether any key has more than ``max_rows`` rows. Scans only the key columns."""
    return not df.groupBy(*keys).count().filter(col("count") > max_rows).isEmpty()


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``, erring on the high side. Triggers a full scan."""
    total_bytes = F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
    return df.agg(total_bytes).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = 8 << 20) -> DataFrame:
    """Scan a materialized table and add a broadcast hint if it fits within ``max_bytes``.

    AQE makes the same decision, but only after it has shuffled the other side of the join.
    """
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df
