"""Find documents that share an unexplained seed and partition them into tiles of bounded size.

Duplicated text has one seed per word, and nearly all of them are explained. Seeds are therefore
shuffled as packed arrays, one row per document slice and hash bucket, and only those that need
rechecking are expanded into rows.

Seeds whose first occurrences are adjacent usually come from the same line and appear in the same
documents. They are grouped into a *family* and processed in one task, so each document's words are
shuffled only once per family. That data can still be many times the size of the corpus, so tiles
are processed in *waves*, one shuffle at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    greatest,
    least,
    pmod,
    struct,
    xxhash64,
)

from fleetlens.llm.arrays import runs, splitmix64
from fleetlens.llm.batches import Columns, flatten_bytes, map_batches, map_groups

TILE_KEYS = ["family", "low", "high"]

_SEEDS_PER_BUCKET = 1 << 18
_FAMILY_WORDS = 16
_MIN_WAVE_CONTEXTS = 1 << 18
_FIELD_DTYPES = {
    "seed": "<i8",
    "doc_id": "<i8",
    "region": "u1",
    "count": "<u2",
    "unexplained": "?",
}
_PACKED_SCHEMA = "bucket long, " + ", ".join(f"{name} binary" for name in _FIELD_DTYPES)
_POSTINGS_SCHEMA = "doc_id long, seed long, family long, block int, blocks int"


class SeedOccurrences(NamedTuple):
    """Parallel arrays of seed occurrences, grouped by document."""

    seed: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    unexplained: np.ndarray


def _pack_seeds(seeds: SeedOccurrences, buckets: int) -> Columns:
    """Pack seeds into one row per hash bucket, with one entry per (seed, document) pair."""
    order = np.argsort(seeds.seed, kind="stable")
    starts, counts = runs(seeds.seed[order], seeds.doc_id[order])
    count = np.zeros(len(order), np.uint16)
    unexplained = np.zeros(len(order), bool)
    count[order[starts]] = np.minimum(counts, np.iinfo(count.dtype).max)
    unexplained[order[starts]] = np.logical_or.reduceat(
        seeds.unexplained[order], starts
    )

    # Preserve document order within each bucket so that the document IDs compress well.
    idx = np.flatnonzero(count)
    sorted_keys = np.sort((seeds.seed[idx] >> 16) % buckets << 32 | idx)
    bucket = sorted_keys >> 32
    idx = sorted_keys & 0xFFFFFFFF
    starts, counts = runs(bucket)
    ranges = list(zip(starts.tolist(), counts.tolist()))
    packed = {"bucket": bucket[starts]}
    columns = seeds.seed, seeds.doc_id, seeds.start // _FAMILY_WORDS, count, unexplained
    for (name, dtype), column in zip(_FIELD_DTYPES.items(), columns):
        values = column[idx].astype(dtype)
        packed[name] = [
            values[start : start + size].tobytes() for start, size in ranges
        ]
    return packed


def _build_postings(block_seeds: int, buckets: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each seed's posting list, up to the last document in which it is unexplained.

    Seeds that are not unexplained in any document after their first are dropped.
    """
    seed, doc_id, region, count, unexplained = (
        flatten_bytes(buckets[name])[0].view(dtype)
        for name, dtype in _FIELD_DTYPES.items()
    )
    idx = np.argsort(seed)
    sizes = runs(seed[idx])[1]
    idx = idx[np.repeat(sizes > 1, sizes)]
    idx = idx[np.lexsort((doc_id[idx], seed[idx]))]
    idx = idx[runs(seed[idx], doc_id[idx])[0]]

    (starts, sizes), positions = runs(seed[idx]), np.arange(len(idx))
    last = np.maximum.reduceat(np.where(unexplained[idx], positions, -1), starts)
    idx = idx[positions <= np.repeat(np.where(last > starts, last, -1), sizes)]

    (starts, sizes), weight = runs(seed[idx]), np.minimum(
        count[idx].astype(np.int64), block_seeds
    )
    first = np.repeat(starts, sizes)
    offsets = np.cumsum(weight) - weight
    block = (offsets - offsets[first]) // block_seeds
    yield {
        "doc_id": doc_id[idx],
        "seed": seed[idx],
        "family": (splitmix64(doc_id[idx[first]]) + region[idx[first]]).view(np.int64),
        "block": block,
        "blocks": np.repeat(block[starts + sizes - 1] + 1, sizes),
    }


def find_seeds_to_recheck(
    docs: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], Iterable[SeedOccurrences]],
    count: int,
    block_seeds: int,
) -> DataFrame:
    """Collect each document's shared seeds that are unexplained in it or in a later document.

    The seeds are returned in the ``wanted`` column. Each seed's posting list is split, in order,
    into ``blocks`` of about ``block_seeds`` occurrences. ``count`` is the total number of seeds and
    determines the number of hash buckets.
    """
    pack = partial(_pack_seeds, buckets=count // _SEEDS_PER_BUCKET + 1)
    packed = map_batches(
        docs, lambda batch: map(pack, extract_seeds(batch)), _PACKED_SCHEMA
    )
    postings = map_groups(
        packed, ["bucket"], partial(_build_postings, block_seeds), _POSTINGS_SCHEMA
    )
    entry = struct("seed", "family", "block", "blocks")
    return postings.groupBy("doc_id").agg(collect_list(entry).alias("wanted"))


class Wave(NamedTuple):
    """One of ``total`` roughly equal hash partitions of the tiles."""

    number: int
    total: int

    def wanted(self, docs: DataFrame) -> DataFrame:
        """Keep ``wanted`` entries that may have a tile in this wave; drop documents with none."""

        def may_be_in_wave(entry: Column) -> Column:
            return (entry.blocks > 1) | self._has(
                entry.family, entry.block, entry.block
            )

        return docs.withColumn("wanted", F.filter("wanted", may_be_in_wave)).filter(
            "size(wanted) > 0"
        )

    def in_tiles(self, df: DataFrame) -> DataFrame:
        """Replicate each row to this wave's (``low``, ``high``) block pairs with its block."""
        exploded = df.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        pair = {"low": least("block", "other"), "high": greatest("block", "other")}
        return (
            exploded.withColumns(pair)
            .drop("other", "blocks")
            .filter(self._has(*TILE_KEYS))
        )

    def _has(self, *tile_keys: Column | str) -> Column:
        return pmod(xxhash64(*tile_keys), self.total) == self.number


def plan_waves(spans_df: DataFrame, contexts_per_wave: int) -> list[Wave]:
    """Plan waves that each shuffle about ``contexts_per_wave`` contexts of the ``wanted`` spans."""
    blocks = spans_df.select(explode("wanted.blocks").alias("blocks"))
    total_contexts = blocks.agg(F.sum("blocks")).first()[0] or 0
    num_waves = total_contexts // max(contexts_per_wave, _MIN_WAVE_CONTEXTS) + 1
    return [Wave(number, num_waves) for number in range(num_waves)]
