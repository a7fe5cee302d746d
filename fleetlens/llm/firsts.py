"""Join seeds shared by multiple documents with their first occurrences.

Shuffling one row per seed would cost more than computing the seeds, so they are shuffled as packed
arrays. Each *part* of the corpus (a slice of documents) sends one lookup request per distinct seed
and receives responses for the shared ones. This bounds skew: however frequent a seed is, its bucket
holds at most one entry for it per part.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fleetlens.llm.arrays import runs, splitmix64
from fleetlens.llm.batches import (
    Columns,
    value_lengths,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from fleetlens.llm.packing import pack_by_bucket, unpack_columns

SHARED_SEED_DTYPE = np.dtype(
    [(name, "<i8") for name in ("seed", "source_id")]
    + [(name, "<i4") for name in ("source_start", "start", "lead", "windows")]
)

# A response holds a seed's index in its part, the seed, and its first doc_id and start. A request has
# the same fields, local to the part, plus a flag for whether several of its documents have the seed.
_RESPONSE_DTYPES = ("<i4", "<i8", "<i8", "<i4")
_REQUEST_DTYPES = (*_RESPONSE_DTYPES, "?")

# Each part retains one row (``kept``) to join with the responses. It stores seed indices, not seeds.
_RETAINED_DTYPES = ("<i4", "<i8", "<i4", "<i4", "<i4")
_RESPONSES_SCHEMA = "part long, kept boolean, entries binary"
_REQUESTS_SCHEMA = f"bucket long, {_RESPONSES_SCHEMA}"


class WinnowedSeeds(NamedTuple):
    """Seeds grouped by document and ordered by ``start``.

    ``windows`` is the number of passage-length windows in which the seed is the minimizer. The first
    of these windows starts ``lead`` words before the seed.
    """

    seed: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    windows: np.ndarray


def _build_lookup_requests(
    buckets: int, parts: Iterable[WinnowedSeeds]
) -> Iterator[Columns]:
    for seeds in parts:
        idx = np.lexsort((seeds.start, seeds.doc_id))
        idx = idx[runs(seeds.doc_id[idx], seeds.start[idx])[0]]
        seed, doc_id, start, *window_cols = (column[idx] for column in seeds)
        unique_seeds, first_idx, seed_idx = np.unique(
            seed, return_index=True, return_inverse=True
        )
        is_multi_doc = np.zeros(len(first_idx), bool)
        is_multi_doc[seed_idx[doc_id != doc_id[first_idx[seed_idx]]]] = True
        part_id = xxhash.xxh3_64_intdigest(np.concatenate([seed, doc_id])) >> 1

        requests = (
            np.arange(len(first_idx)),
            unique_seeds,
            doc_id[first_idx],
            start[first_idx],
            is_multi_doc,
        )
        retained = map(
            np.ndarray.astype, (seed_idx, doc_id, start, *window_cols), _RETAINED_DTYPES
        )
        for is_retained, rows in (
            (
                False,
                pack_by_bucket(
                    splitmix64(unique_seeds) % buckets,
                    *map(np.ndarray.astype, requests, _REQUEST_DTYPES),
                ),
            ),
            (True, pack_by_bucket(np.full(len(seed), part_id % buckets), *retained)),
        ):
            num_rows = len(rows["bucket"])
            yield rows | {
                "part": np.full(num_rows, part_id),
                "kept": np.full(num_rows, is_retained),
            }


def _resolve_lookup_requests(rows: pa.RecordBatch) -> Iterator[Columns]:
    (is_retained,) = columns_to_numpy(rows, "kept")
    yield {name: rows[name].filter(is_retained) for name in ("part", "kept", "entries")}
    if not len(rows := rows.filter(~is_retained)):
        return
    seed_idx, seed, doc_id, start, is_multi_doc = unpack_columns(rows, *_REQUEST_DTYPES)
    request_counts = value_lengths(rows["entries"]) // sum(
        np.dtype(dtype).itemsize for dtype in _REQUEST_DTYPES
    )
    idx = np.argsort(seed)
    run_lengths = runs(seed[idx])[1]
    idx = idx[np.repeat(run_lengths > 1, run_lengths) | is_multi_doc[idx]]
    idx = idx[np.lexsort((doc_id[idx], seed[idx]))]
    run_starts, run_lengths = runs(seed[idx])
    first_idx = idx[np.repeat(run_starts, run_lengths)]
    is_shared = np.logical_or.reduceat(
        is_multi_doc[idx] | (doc_id[idx] > doc_id[first_idx]), run_starts
    )
    idx, first_idx = (
        column[np.repeat(is_shared, run_lengths)] for column in (idx, first_idx)
    )
    request_row = np.repeat(np.arange(len(rows)), request_counts)[idx]
    responses = pack_by_bucket(
        request_row, seed_idx[idx], seed[idx], doc_id[first_idx], start[first_idx]
    )
    part_ids = rows["part"].take(responses["bucket"])
    yield {
        "part": part_ids,
        "kept": np.zeros(len(part_ids), bool),
        "entries": responses["entries"],
    }


def _group_by_document(rows: pa.RecordBatch) -> Iterator[Columns]:
    for offset, count in zip(*runs(*columns_to_numpy(rows, "part"))):
        part_rows = rows[offset : offset + count]
        (is_retained,) = columns_to_numpy(part_rows, "kept")
        if is_retained.all():
            continue
        # Parts with the same ID are duplicates, so only the first retained row is needed.
        seed_idx, doc_id, *position_cols = unpack_columns(
            part_rows.slice(is_retained.argmax(), 1), *_RETAINED_DTYPES
        )
        shared_seed_idx, *source_cols = unpack_columns(
            part_rows.filter(~is_retained), *_RESPONSE_DTYPES
        )
        response_idx = np.full(len(seed_idx), -1)
        response_idx[shared_seed_idx] = np.arange(len(shared_seed_idx))
        matched = np.flatnonzero(response_idx[seed_idx] >= 0)
        columns = [column[response_idx[seed_idx[matched]]] for column in source_cols]
        seeds = np.rec.fromarrays(
            columns + [column[matched] for column in position_cols], SHARED_SEED_DTYPE
        )
        doc_starts = runs(doc_id[matched])[0]
        packed = [
            doc_seeds.tobytes()
            for doc_seeds in np.split(np.asarray(seeds), doc_starts[1:])
        ]
        yield {"doc_id": doc_id[matched[doc_starts]], "seeds": packed}


def find_shared_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], Iterable[WinnowedSeeds]],
    buckets: int,
) -> DataFrame:
    """Return each document's shared ``seeds`` in order, packed as ``SHARED_SEED_DTYPE``.

    Documents without shared seeds are omitted. A document with duplicate input rows may appear more
    than once, with the same seeds each time.
    """
    build_requests = partial(_build_lookup_requests, buckets)
    requests = map_batches(
        texts, lambda batch: build_requests(extract_seeds(batch)), _REQUESTS_SCHEMA
    )
    responses = map_groups(
        requests, ["bucket"], _resolve_lookup_requests, _RESPONSES_SCHEMA
    )
    return map_groups(
        responses, ["part"], _group_by_document, "doc_id long, seeds binary"
    )
