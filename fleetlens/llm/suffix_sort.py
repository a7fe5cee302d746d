"""Suffix array construction using a mergesort that compares suffixes by polynomial hashes.

A comparison finds the longest common prefix (LCP) of two suffixes by binary search on prefix hashes
and then compares one byte, so it takes logarithmic time. The result is verified against the bytes.
"""

from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import expand_lengths, splitmix64


class Polynomial:
    """Polynomial rolling hash of byte strings with an odd base, modulo 2**64."""

    def __init__(self, base: int) -> None:
        self.base = base
        self._powers = self._inverses = np.empty(0, np.uint64)

    @classmethod
    def seeded(cls, seed: int) -> "Polynomial":
        """Create a hasher with a pseudo-random base derived from ``seed``."""
        return cls(int(splitmix64(np.array([seed], np.uint64))[0]) | 1)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix of ``data``, starting with the empty prefix."""
        if len(self._powers) <= len(data):
            capacity = len(data) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, self.base, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(self.base, -1, 1 << 64), np.uint64)
            )
            self._inverses *= np.uint64(self.base)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=sums[1:])
        return np.cumsum(sums, out=sums)

    def between(self, prefix_hashes: np.ndarray, starts, ends) -> np.ndarray:
        """Return position-independent hashes of the substrings from ``starts`` to ``ends``."""
        return (prefix_hashes[ends] - prefix_hashes[starts]) * self._inverses[starts]

    def sliding(self, data: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` bytes."""
        return self.between(
            self.prefixes(data), slice(len(data) - width + 1), slice(width, None)
        )


def substrings_equal(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Check bytewise equality of the substrings of these ``lengths`` at offsets ``a`` and ``b``."""
    width = int(lengths.max(initial=0)) + 1
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    mismatches = windows[a] != windows[b]
    mismatches[:, -1] = True
    return mismatches.argmax(axis=1) >= lengths


class SuffixArray(NamedTuple):
    """Suffixes in sorted ``order``, and each one's LCP length with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Assign each suffix an equivalence class id by its bucket and first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


class _SuffixComparator:
    """Vectorized comparison of suffix pairs, where each suffix has its own end offset."""

    def __init__(self, data, starts, ends, polynomial: Polynomial) -> None:
        self.data = np.pad(data, (0, 1))
        self.starts = starts
        self.lengths = ends - starts
        self.polynomial = polynomial
        self.prefixes = polynomial.prefixes(data)

    def _hash(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        starts = self.starts[suffixes]
        return self.polynomial.between(self.prefixes, starts, starts + lengths)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        mismatched = np.flatnonzero(self._hash(a, lcp) != self._hash(b, lcp))
        a = a[mismatched]
        b = b[mismatched]
        low = np.zeros_like(mismatched)
        high = lcp[mismatched]
        while (high - low > 1).any():
            mid = (low + high) >> 1
            is_equal = self._hash(a, mid) == self._hash(b, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lcp[mismatched] = low
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        is_less = self.data[self.starts[a] + lcp] < self.data[self.starts[b] + lcp]
        return (lcp == self.lengths[a]) | (lcp < self.lengths[b]) & is_less

    def confirms(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        is_equal = substrings_equal(self.data, self.starts[a], self.starts[b], lcp)
        return bool((is_equal & self.in_order(a, b, lcp)).all())


def _mergesort(comparator: _SuffixComparator, offsets: np.ndarray) -> np.ndarray:
    """Mergesort all buckets at once, bottom up; ``offsets`` are zero-based within each bucket.

    Each suffix of a right run finds its insertion point in the left run by binary search. The
    suffixes of the left runs then fill the remaining slots in their existing order.
    """
    order, width = np.arange(len(offsets)), 1
    while (in_right_run := offsets & width > 0).any():
        right = np.flatnonzero(in_right_run)
        high = right - offsets[right] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            a, b = order[mid], order[right[active]]
            is_after = comparator.in_order(a, b, comparator.extension(a, b))
            low[active[is_after]], high[active[~is_after]] = (
                mid[is_after] + 1,
                mid[~is_after],
            )
        merged = np.full(len(order), -1)
        merged[low + offsets[right] % width] = order[right]
        merged[merged < 0] = order[~in_right_run]
        order, width = merged, width * 2
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bucket_sizes: np.ndarray,
    polynomial: Polynomial,
    max_attempts: int = 8,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within consecutive buckets of the given sizes.

    The first suffix of each bucket has an LCP of -1. If bytewise verification shows that a hash
    collision corrupted the result, the sort is retried with a different base.
    """
    offsets = expand_lengths(bucket_sizes)[1]
    non_first = np.flatnonzero(offsets)
    for _ in range(max_attempts):
        comparator = _SuffixComparator(data, starts, ends, polynomial)
        order = _mergesort(comparator, offsets)
        lcp = np.full(len(offsets), -1)
        lcp[non_first] = comparator.extension(order[non_first - 1], order[non_first])
        if comparator.confirms(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)
        polynomial = Polynomial.seeded(polynomial.base)
    raise ArithmeticError(f"suffix hashes collided in {max_attempts} different bases")
