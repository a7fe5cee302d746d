"""Multi-index hashing of binary codes (Norouzi, Punjani and Fleet, 2012).

Each code is a list of ``segments``, with one hash table per segment. Similar codes must match
closely in at least one segment, so they are found by probing a small Hamming ball in each table.

Balls are enumerated per bucket, not per code. Each pair of matching buckets is split into *tiles*
of bounded size, so a skewed bucket is spread over many tasks and its candidate pairs are only
materialized as arrays within those tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import split_by_weight, expand_lengths, runs
from fleetlens.llm.batches import (
    Columns,
    map_groups,
    to_padded_matrix,
    columns_to_numpy,
)
from fleetlens.operators.joins import skew_join

TILE_KEYS = ["scope", "segment", "low", "high", "low_slice", "high_slice"]

_BUCKET_KEYS = ["scope", "segment", "value"]
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MultiIndex:
    """Finds code pairs within ``max_distance`` bits that have a segment within ``radius`` bits."""

    segment_bits: int
    radius: int
    max_distance: int
    tile_rows: int = 256

    def near_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of matching pairs. Each pair appears exactly once across tiles."""
        ids, is_high, segment = columns_to_numpy(batch, "id", "is_high", "segment")
        is_cross_bucket = np.not_equal(*columns_to_numpy(batch, "low", "high"))
        codes = to_padded_matrix(batch["segments"])
        starts, sizes = runs(*columns_to_numpy(batch, *TILE_KEYS))
        high_counts = np.add.reduceat(is_high, starts)
        first_candidate = np.repeat(starts + sizes - high_counts, sizes)
        candidate_counts = np.repeat(high_counts, sizes) * (1 - is_high)
        for start, end in split_by_weight(candidate_counts, _PAIRS_PER_BATCH):
            rows, offsets = expand_lengths(candidate_counts[start:end])
            left = start + rows
            right = first_candidate[start + rows] + offsets
            distances = np.bitwise_count(codes[left] ^ codes[right])
            keep = distances.sum(axis=1) <= self.max_distance
            keep &= (distances <= self.radius).argmax(axis=1) == segment[left]
            keep &= is_cross_bucket[left] | (ids[left] < ids[right])
            yield left[keep], right[keep]


def _hamming_ball(index: MultiIndex, value: Column) -> Column:
    distances = range(index.radius + 1)
    bit_flips = (
        bits for n in distances for bits in combinations(range(index.segment_bits), n)
    )
    masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_flips)
    return transform(expr(f"array({masks})"), lambda mask: value.bitwiseXOR(mask))


def assign_tiles(index: MultiIndex, codes: DataFrame) -> DataFrame:
    """Replicate each code's ``id`` and ``segments`` to every tile side it belongs to.

    Tiles are identified by ``TILE_KEYS``. IDs must be unique, and only codes with the same numeric
    ``scope`` are compared.
    """
    entries = codes.select("*", posexplode("segments").alias("segment", "value"))
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("codes"))
    probes = buckets.withColumnsRenamed({"value": "high", "codes": "high_codes"})
    probes = probes.withColumn("value", explode(_hamming_ball(index, col("high"))))
    probes = probes.filter("value < high OR value = high AND high_codes > 1")
    bucket_pairs = probes.join(buckets, _BUCKET_KEYS).selectExpr(
        "scope",
        "segment",
        "value AS low",
        "high",
        f"ceil(codes / {index.tile_rows}) AS low_slices",
        f"ceil(high_codes / {index.tile_rows}) AS high_slices",
        "posexplode(array(value, high)) AS (is_high, value)",
    )
    tiled_df = skew_join(entries, bucket_pairs, _BUCKET_KEYS)
    for is_high, side in enumerate(["low", "high"]):
        count = col(f"{side}_slices")
        salt = array(pmod(xxhash64("id"), count))
        all_salts = sequence(lit(0), count - 1)
        slice_ids = when(col("is_high") == is_high, salt).otherwise(all_salts)
        tiled_df = tiled_df.withColumn(f"{side}_slice", explode(slice_ids))
    return tiled_df.select(*TILE_KEYS, "is_high", "id", "segments")


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, as required by ``MultiIndex.near_pairs``.

    Rows are sorted in a total order, so a retried task produces identical output.
    """
    return map_groups(
        tiled_df, TILE_KEYS, func, schema, order=["is_high", "id", "segments"]
    )
