"""Filter seeds to those with enough shared seeds nearby to be part of a passage.

One edit destroys at most k of an alignment's k-mers, and the rest occur in both documents, so
shared seeds are dense in both a passage and its source. Isolated chance matches are pruned here
for a few bytes each, before their context words are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.arrays import runs, splitmix64
from fleetlens.llm.batches import Columns, map_batches, map_groups
from fleetlens.llm.contexts import ContextSearch
from fleetlens.llm.packing import pack_by_bucket, unpack_columns
from fleetlens.llm.spans import SPANS_SCHEMA

# Parallel arrays holding the 64-bit hash, doc_id and start position of each seed occurrence.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]

_BUCKET_TEXT_BYTES = 4 << 20
_FAR = 1 << 16
_EPSILON = 1e-3
_LOCATION_DTYPES = ("<i8", "<i4")
_PACKED_SCHEMA = "bucket long, entries binary"


def _partition_by_seed(buckets: int, occurrences: Occurrences) -> Columns:
    """Bucket occurrences by the upper 32 bits of the seed hash, shuffling only the lower 32.

    Hash collisions can only cause false positives.
    """
    seed, doc_id, start = occurrences
    location = map(np.ndarray.astype, (doc_id, start), _LOCATION_DTYPES)
    return pack_by_bucket((seed >> 32) * buckets >> 32, seed.astype("<u4"), *location)


def _shared_locations_by_document(
    buckets: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the locations of seeds that occur in multiple documents, bucketed by document."""
    seed, doc_id, start = unpack_columns(rows, "<u4", *_LOCATION_DTYPES)
    sorted_keys = np.sort(seed.astype(np.int64) << 32 | np.arange(len(seed)))
    indices = sorted_keys & 0xFFFFFFFF
    same_seed = np.diff(sorted_keys >> 32) == 0
    group = np.append(0, np.cumsum(~same_seed))
    pairs = np.flatnonzero(same_seed)
    is_shared = np.zeros(len(seed), bool)
    is_shared[group[pairs[doc_id[indices[pairs]] != doc_id[indices[pairs + 1]]]]] = True
    indices = np.sort(indices[is_shared[group]])
    yield pack_by_bucket(
        splitmix64(doc_id[indices]) % buckets, doc_id[indices], start[indices]
    )


def crowded(doc_id: np.ndarray, start: np.ndarray, search: ContextSearch) -> np.ndarray:
    """Return a mask of the shared seeds in regions dense enough to contain a passage.

    Locations must be sorted and distinct. An alignment of n words preserves at least
    ``min_density * n - (k - 1)`` of its k-mers.
    """
    k = search.seed_words
    indices = np.arange(len(start))
    min_density = max(1 - k * (1 - search.min_similarity), 0)
    min_neighbours = max(math.ceil(min_density * search.min_words - k - _EPSILON), 0)
    gaps = np.diff(start, prepend=0)
    gaps[runs(doc_id)[0]] = _FAR
    positions = np.cumsum(gaps)
    surplus = np.append(indices - min_density * positions, 0)

    def reduce_windows(
        ufunc: np.ufunc, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(surplus, np.column_stack([starts, ends]).ravel())[::2]

    low = reduce_windows(
        np.minimum, np.searchsorted(positions, positions - search.reach), indices + 1
    )
    high = reduce_windows(
        np.maximum,
        indices,
        np.searchsorted(positions, positions + search.reach, "right"),
    )
    low = np.append(np.full(min_neighbours, np.inf), low)
    high = np.append(high, np.full(min_neighbours, -np.inf))
    dense_counts = np.append(
        0, np.cumsum(high - low >= (min_density - 1) * k - _EPSILON)
    )
    return dense_counts[indices + min_neighbours + 1] > dense_counts[indices]


def _find_crowded_ranges(
    search: ContextSearch, rows: pa.RecordBatch
) -> Iterator[Columns]:
    doc_id, start = unpack_columns(rows, *_LOCATION_DTYPES)
    encoded_ids = pa.array(doc_id).dictionary_encode()
    locations = np.sort(encoded_ids.indices.to_numpy().astype(np.int64) << 32 | start)
    locations = locations[runs(locations)[0]]
    locations = locations[crowded(locations >> 32, locations & 0xFFFFFFFF, search)]
    run_starts, lengths = runs(locations - np.arange(len(locations)))
    doc_idx = locations[run_starts] >> 32
    start = locations[run_starts].astype(np.int32)
    ranges = pa.StructArray.from_arrays(
        [start, start + lengths.astype(np.int32)], ["start", "end"]
    )
    run_starts = runs(doc_idx)[0]
    yield {
        "doc_id": encoded_ids.dictionary.take(doc_idx[run_starts]),
        "crowded": pa.ListArray.from_arrays(
            np.append(run_starts, len(doc_idx)), ranges
        ),
    }


def find_crowded_seeds(
    texts_df: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], Iterable[Occurrences]],
    text_bytes: int,
    search: ContextSearch,
) -> DataFrame:
    """Return the word ranges where ``crowded`` seeds start, for each document that has any."""
    buckets = text_bytes // _BUCKET_TEXT_BYTES + 1
    pack = partial(_partition_by_seed, buckets)
    packed_df = map_batches(
        texts_df, lambda batch: map(pack, extract_seeds(batch)), _PACKED_SCHEMA
    )
    shared_df = map_groups(
        packed_df,
        ["bucket"],
        partial(_shared_locations_by_document, buckets),
        _PACKED_SCHEMA,
    )
    find_ranges = partial(_find_crowded_ranges, search)
    return map_groups(
        shared_df, ["bucket"], find_ranges, f"doc_id long, crowded {SPANS_SCHEMA}"
    )
