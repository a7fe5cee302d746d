"""NumPy utilities for ragged arrays: many short sequences concatenated into one flat array."""

from itertools import pairwise

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive 64-bit hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        combined += hashes[offset : offset + num_ngrams]
        combined *= np.uint64(0x9E3779B97F4A7C15)
    return combined


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and offset in that sequence."""
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    return seq_ids, np.arange(len(seq_ids)) - (np.cumsum(lengths) - lengths)[seq_ids]


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def running(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Compute ``ufunc.accumulate`` in place, row by row, which is many times faster."""
    for prev_row, row in pairwise(values):
        ufunc(prev_row, row, out=row)
    return values


def pack_positions(hashes: np.ndarray, position_bits: int) -> np.ndarray:
    """Replace the low bits of each hash with its position, which acts as a tiebreaker."""
    return hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window.

    Hashes are compared on their upper 32 bits, and ties go to the leftmost. The choice depends
    only on the window's content, so identical windows select the same minimizer.
    """
    minima, span = pack_positions(hashes, 32), 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return index ranges whose total weight, excluding the last element, is at most ``limit``."""
    starts, lengths = runs((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    return list(zip(starts.tolist(), (starts + lengths).tolist()))


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to its root, the minimum node of its component.

    This reduces the number of edges while preserving the connected components.
    """
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
