"""Exact top-k inner products by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks. Each shard-block pair is
processed within a task, so neither side has to fit in memory. A shard has a sorted list per
dimension. Weights can have either sign, so the lists are scanned from both ends inwards, and every
unread value lies between the two cursors. This gives a lower and an upper bound for each score. A
query terminates early once no candidate outside its top k can still qualify, and exact scores are
computed only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from fleetlens.llm.arrays import runs
from fleetlens.llm.batches import (
    Columns,
    map_groups,
    to_padded_matrix,
    columns_to_numpy,
)
from fleetlens.llm.vectors import is_finite

_CELL_KEY = ["shard", "block"]
_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` as doubles if inner products stay exact, else as Python ints."""
    with np.errstate(over="ignore"):
        quantized = np.nan_to_num(np.floor(vectors.astype(np.float64) * scale))
    if np.abs(quantized).max() < math.sqrt(2**52 / quantized.shape[1]):
        return quantized
    return np.frompyfunc(int, 1, 1)(quantized)


class SortedDimensionIndex:
    """A shard's vector components, sorted ascending per dimension, with their row indices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def _readings(self) -> Iterator[tuple]:
        """Scan half the remaining values per step; yield known values, unread mask and bounds."""
        known = np.zeros_like(self.values)
        unread = np.ones_like(self.values)
        low, high = 0, len(self.ids)
        while low < high:
            step = math.ceil((high - low) / 4)
            for chunk in (slice(low, low + step), slice(high - step, high)):
                np.put_along_axis(known, self.rows[chunk], self.values[chunk], axis=0)
                np.put_along_axis(unread, self.rows[chunk], 0, axis=0)
            low, high = low + step, high - step
            yield known, unread, self.values[low - 1], self.values[high]

    def qualifiers(
        self, query_ids, queries, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the row indices of its top k candidates, including ties."""
        active = np.arange(len(queries))
        kth_index = max(len(self.ids) - k, 0)
        for known, unread, floor, ceiling in self._readings():
            exhausted, unfinished = not unread.any(), []
            for start in range(0, len(active), _QUERY_BATCH_SIZE):
                batch = active[start : start + _QUERY_BATCH_SIZE]
                weights = queries[batch]
                is_self = query_ids[batch, None] == self.ids
                partial_scores = weights @ known.T
                lower = (
                    partial_scores
                    + np.minimum(weights * floor, weights * ceiling) @ unread.T
                )
                upper = (
                    partial_scores
                    + np.maximum(weights * floor, weights * ceiling) @ unread.T
                )
                lower[is_self] = -np.inf
                lower.partition(kth_index, axis=1)
                eligible = (upper >= lower[:, kth_index, None]) & ~is_self
                done = exhausted | (eligible.sum(axis=1) <= k)
                yield from zip(batch[done], map(np.flatnonzero, eligible[done]))
                unfinished.extend(batch[~done])
            if not unfinished:
                return
            active = np.array(unfinished)


def _search_top_k(k: int, scale: int, cells: pa.RecordBatch) -> Iterator[Columns]:
    for start, size in zip(*runs(*columns_to_numpy(cells, *_CELL_KEY))):
        cell = cells.slice(start, size)
        cell = cell.take(runs(*columns_to_numpy(cell, "is_query", "vec_id"))[0])
        ids, is_query = columns_to_numpy(cell, "vec_id", "is_query")
        if is_query.all() or not is_query.any():
            continue
        vectors = _quantize(to_padded_matrix(cell["embedding"]), scale)
        query_ids = ids[is_query]
        queries = vectors[is_query]
        candidates = vectors[~is_query]
        index = SortedDimensionIndex(ids[~is_query], candidates)
        hits = {"query_id": [], "vec_id": [], "score": []}
        for query_idx, rows in index.qualifiers(query_ids, queries, k):
            scores = candidates[rows] @ queries[query_idx]
            top_k = np.argsort(-scores, kind="stable")[:k]
            hits["query_id"] += [query_ids[query_idx]] * len(top_k)
            hits["vec_id"] += index.ids[rows[top_k]].tolist()
            hits["score"] += [
                min(max(int(s), _INT64_INFO.min), _INT64_INFO.max)
                for s in scores[top_k]
            ]
        yield hits


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    *,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Components are quantized to ``floor(scale * x)``, and the score is their exact inner product,
    clamped to the range of a long. Ties are broken by the smaller ``vec_id``, and self-matches are
    excluded. Shorter vectors are zero-padded. Rows are dropped if their id or vector is null, or a
    component is null or not finite. Rows are deduplicated by id, keeping the vector that sorts
    first. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets))

    def all_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))

    def assign_cells(
        df: DataFrame, is_query: bool, shard: Column, block: Column
    ) -> DataFrame:
        valid_df = df.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
        cell_cols = [
            shard.alias("shard"),
            block.alias("block"),
            lit(is_query).alias("is_query"),
        ]
        return valid_df.select("vec_id", "embedding", *cell_cols)

    cells = assign_cells(
        queries, True, all_buckets(num_shards), hash_bucket(num_blocks)
    ).unionByName(
        assign_cells(
            candidates, False, hash_bucket(num_shards), all_buckets(num_blocks)
        )
    )
    schema = "query_id long, vec_id long, score long"
    sort_cols = ["is_query", "vec_id", "embedding"]
    hits = map_groups(
        cells, _CELL_KEY, partial(_search_top_k, k, scale), schema, sort_cols
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
