"""Find a passage containing a seed by comparing its context with those of earlier occurrences.

A *context* is a row of hashed words centred on the seed and zero-padded past the ends of the text.
One edit destroys at most one word and two bigrams, so a source must share most of both. This count
filter prunes nearly all occurrences of a common phrase before alignment, with no false negatives.

Throughout this module, ``own`` is the query context and ``other`` is the candidate source.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import (
    split_by_weight,
    expand_lengths,
    running,
    runs,
    splitmix64,
)

_BATCH_ROWS = 512
_COMPARE_BATCH_ROWS = 32
_FEW_ROWS = 64
_BATCH_PAIRS = 2048
_HASH_SLOTS = 1021
_BATCH_SOURCES = 8192
_BATCH_HITS = 1 << 16
_EPSILON = 1e-6
_FIXED_POINT_SCALE = 20
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCE_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Ranges(NamedTuple):
    """Candidate ranges sorted by ``rows``: ``counts`` consecutive sources from ``firsts``."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Ranges":
        """Return the ranges selected by ``indices``."""
        return self._make(column[indices] for column in self)


def _iter_chunks(rows: np.ndarray, size: int = _BATCH_ROWS) -> Iterator[np.ndarray]:
    return (rows[n : n + size] for n in range(0, len(rows), size))


def _pack_row_indices(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return keys | rows.astype(np.uint64).reshape(-1, 1, 1, 1)


def _remaining_budget(missing: np.ndarray, rate: float) -> np.ndarray:
    """Return the budget left after each prefix length, allowing ``rate`` misses per word."""
    misses = np.zeros((*missing.shape[:-1], missing.shape[-1] + 1), np.int32)
    np.cumsum(missing, axis=-1, dtype=np.int32, out=misses[..., 1:])
    return rate * np.arange(misses.shape[-1]) - misses


def _occurrence_ranks(keys: np.ndarray) -> np.ndarray:
    """Count earlier occurrences of each key's upper 32 bits along the last axis."""
    width = keys.shape[-1]
    ordered = np.sort(keys & ~_LOW_32_MASK | np.arange(width, dtype=np.uint64)).ravel()
    repeats = np.flatnonzero(ordered[1:] ^ ordered[:-1] <= _LOW_32_MASK) + 1
    repeats = repeats[repeats % width > 0]
    ranks = np.zeros(keys.size, np.uint64)
    offsets = expand_lengths(runs(repeats - np.arange(len(repeats)))[1])[1]
    ranks[
        repeats - repeats % width + (ordered[repeats] & _LOW_32_MASK).view(np.int64)
    ] = (offsets + 1)
    return ranks.reshape(keys.shape)


def _match_bitmasks(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a bitmask of the matching ``other`` positions for each row and ``own`` word."""
    other = np.pad(other, ((0, 0), (0, -other.shape[1] % 64)))
    bits = []
    for n in range(0, len(own), _COMPARE_BATCH_ROWS):
        batch = slice(n, n + _COMPARE_BATCH_ROWS)
        bits.append(
            np.packbits(own[batch, :, None] == other[batch, None], bitorder="little")
        )
    return (
        np.concatenate(bits).view("<u8").reshape(*own.shape, -1)
        * (own != 0)[:, :, None]
    )


def _myers_edit_distances(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return match positions from ``_match_bitmasks`` and the edit distance through each.

    Uses Myers's bit-parallel algorithm: each line of the DP table is stored as bit vectors of
    positive and negative deltas, in 64-bit blocks. Only the better of two adjacent matches is
    returned, so a run of one repeated word produces few positions.
    """
    masks = np.ascontiguousarray(masks.T)
    _, width, n_rows = masks.shape
    vp_table, vn_table = np.empty((2, *masks.shape), np.uint64)
    hp_carry = np.ones_like(masks[0])
    hn_carry = np.zeros_like(masks[0])
    for block, block_masks in enumerate(masks):
        vp = ~np.zeros(n_rows, np.uint64)
        vn = np.zeros(n_rows, np.uint64)
        for i, eq in enumerate(block_masks):
            xv, eq_with_carry = eq | vn, eq | hn_carry[i]
            xh = ((eq_with_carry & vp) + vp ^ vp) | eq_with_carry
            hp, hn = vn | ~(xh | vp), vp & xh
            hp_shifted = hp << 1 | hp_carry[i]
            hn_shifted = hn << 1 | hn_carry[i]
            hp_carry[i], hn_carry[i] = hp >> 63, hn >> 63
            vp = hn_shifted | ~(xv | hp_shifted)
            vn = hp_shifted & xv
            vp_table[block, i], vn_table[block, i] = vp, vn
    deltas = np.bitwise_count(vp_table).astype(np.int32) - np.bitwise_count(vn_table)
    base = (
        np.cumsum(deltas, axis=0, dtype=np.int32)
        - deltas
        + np.arange(1, width + 1)[:, None]
    )
    best = masks & ~((masks & ~vp_table) >> 1 | masks << 1 & vp_table)
    bits = np.unpackbits(np.ascontiguousarray(best.T).view(np.uint8), bitorder="little")
    positions = np.flatnonzero(bits.view(bool))
    block_idx = positions >> 6
    shift = (63 - (positions & 63)).view(np.uint64)
    hp, hn = (
        np.bitwise_count(bits.T.ravel()[block_idx] << shift)
        for bits in (vp_table, vn_table)
    )
    return positions, base.T.ravel()[block_idx] + hp - hn


def _best_ends(
    own: np.ndarray, other: np.ndarray, rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best ``other`` prefix length and its edits per row, metric and ``own`` length.

    Alignments must end on a matching word; the edit count is infinite if there is none. The best
    alignment leaves the most of a budget of ``rate`` edits per word. Metric 0 bases that budget on
    the ``own`` length, and metric 1 on the ``other`` length.
    """
    (n_rows, width), masks = own.shape, _match_bitmasks(own, other)
    positions, distances = _myers_edit_distances(masks)
    word, j = np.divmod(positions, 64 * masks.shape[2])
    cell = word + word // width + 1
    starts, counts = runs(cell)
    lengths = np.zeros((2, n_rows * (width + 1)), int)
    edits = np.full((2, n_rows * (width + 1)), np.inf)
    edits[:, :: width + 1] = 0
    for metric, cost in enumerate((distances, distances - rate * j)):
        best = np.flatnonzero(
            cost == np.repeat(np.minimum.reduceat(cost, starts), counts)
        )
        lengths[metric, cell[best]], edits[metric, cell[best]] = (
            j[best] + 1,
            distances[best],
        )
    return lengths.reshape(2, n_rows, -1).swapaxes(0, 1), edits.reshape(
        2, n_rows, -1
    ).swapaxes(0, 1)


def _select_best_extensions(lengths: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Return, per pair, the first (metric, left, right) that maximises ``words - 3 * edits``.

    The inputs are the ``_best_ends`` of all left sides followed by all right sides. The selected
    ends usually form a valid passage, but not always; each side can be optimised independently.
    """
    width = lengths.shape[2]
    scores = np.stack([np.arange(width) - 3 * edits, lengths - 3 * edits], axis=1)
    (left, right), (i, j) = np.split(scores.max(axis=3), 2), np.split(
        scores.argmax(axis=3), 2
    )
    cells = (np.arange(2) * width + i) * width + j
    shape = (2, width, width)
    is_best = left + right == (left + right).max(axis=(1, 2), keepdims=True)
    first = cells.min(axis=(1, 2), where=is_best, initial=math.prod(shape))
    return np.array(np.unravel_index(first, shape))


def _remaining_budget_bound(
    own: np.ndarray, other: np.ndarray, rate: float
) -> np.ndarray:
    """Return a tight upper bound on the budget ``_best_ends`` leaves, per row and ``own`` length.

    The DP table is filled by antidiagonals, using narrow integers and vectorised across rows. This
    is much cheaper than finding the ends, regardless of how many words match.
    """
    n_rows, width = own.shape
    sides = own, np.where(other == 0, ~other, other)[:, ::-1]
    own, other = (side.T.astype(np.uint16, order="C") for side in sides)
    dtype = np.min_scalar_type(2 * width + 1).type
    steps = np.arange(width + 1)
    extra_budget = np.ceil(
        rate * (np.arange(2 * width + 1)[:, None] - 2 * steps).clip(0)
    ).astype(dtype)
    prev2, prev, curr = np.zeros((3, width + 1, n_rows), dtype)
    prev[:2], min_cost = 1, np.full_like(curr, ~dtype(0))
    for diag in range(2, 2 * width + 1):
        low = max(diag - width, 1)
        high = min(diag, width + 1)
        cells = slice(low, high)
        above = slice(low - 1, high - 1)
        offset = width - diag
        mismatch = (own[above] != other[offset + low : offset + high]).view(np.uint8)
        np.minimum(
            np.minimum(prev[above], prev[cells]) + 1,
            prev2[above] + mismatch,
            out=curr[cells],
        )
        curr[::diag] = diag
        cost = curr[cells] - extra_budget[diag, cells, None] | np.negative(
            mismatch, dtype=dtype
        )
        np.minimum(min_cost[cells], cost, out=min_cost[cells])
        prev2, prev, curr = prev, curr, prev2
    min_cost[0] = 0
    return np.where(min_cost.T <= width, rate * steps - min_cost.T, -np.inf)


def _hash_slots(words: np.ndarray) -> np.ndarray:
    """Map each word to a slot in a small hash table, reserving slot 0 for padding."""
    return (words % _HASH_SLOTS + 1).astype(np.uint16) * (words != 0)


def _count_shared_words(
    sides: np.ndarray, own: np.ndarray, other: np.ndarray
) -> list[np.ndarray]:
    """Count the words that each prefix of an ``own`` side shares with its ``other`` side.

    Returns the counts, whether each prefix's last word occurs in ``other``, and the counts with the
    roles swapped, with one column per pair. Repeated words count as in a multiset intersection.
    Hash collisions can only overcount.
    """
    (n_sides, width), dtype = sides.shape, np.min_scalar_type(sides.shape[1])
    slots = _hash_slots(sides)
    offsets = np.arange(n_sides) * (_HASH_SLOTS + 1)
    table, ranks = np.zeros(n_sides * (_HASH_SLOTS + 1), dtype), np.empty(
        (width, n_sides), dtype
    )
    for rank_row, positions in zip(ranks, np.add(slots.T, offsets, order="C")):
        table[positions] = table.take(positions, out=rank_row) + 1
    table[offsets], ranks = 0, ranks.T.copy()

    def count_overlap(
        rows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        flags = np.full((width + 1, len(rows)), 2, dtype)
        for n in range(0, len(rows), _BATCH_ROWS):
            batch = slice(n, n + _BATCH_ROWS)
            counts = table.take(slots[rows[batch]] + offsets[targets[batch], None])
            flags[1:, batch] = (
                (counts > ranks[rows[batch]]) | (counts > 0) * np.uint8(2)
            ).T
        return running(np.add, flags & 1), flags > 1

    return [*count_overlap(own, other), count_overlap(other, own)[0]]


def _source_ranges_by_document(
    rows: np.ndarray, sources: np.ndarray, group: np.ndarray, doc_start: np.ndarray
) -> Ranges:
    """Return one range of the sorted ``sources`` per row and earlier document in its group."""
    firsts, counts = runs(doc_start[sources])
    begin = np.searchsorted(group[sources[firsts]], group[rows])
    row_idx, offsets = expand_lengths(
        np.searchsorted(sources[firsts], doc_start[rows]) - begin
    )
    return Ranges(
        rows[row_idx],
        firsts[begin[row_idx] + offsets],
        counts[begin[row_idx] + offsets],
    )


def _iter_pending_batches(own: np.ndarray, pending: np.ndarray) -> Iterator[np.ndarray]:
    """Batch sorted pairs: each row's first source, then growing batches while it is ``pending``."""
    rank = expand_lengths(runs(own)[1])[1]
    low = 0
    high = 1
    while (
        remaining := np.flatnonzero(pending[own] & (rank >= low))
    ).size > _BATCH_ROWS // 4:
        yield from _iter_chunks(remaining[rank[remaining] < high])
        low, high = high, 4 * high
    yield from _iter_chunks(remaining)


@dataclass(frozen=True)
class ContextSearch:
    """Seed-and-extend search for passages that meet ``min_words`` and ``min_similarity``."""

    min_words: int
    min_similarity: float
    seed_words: int

    @property
    def reach(self) -> int:
        """Number of context words on each side of a seed, enough to cover any minimal passage.

        A passage can be split at any matching word ``min_words`` from both ends, and one half is
        still a passage. A passage with no such word has fewer than ``2 * min_words`` matches.
        """
        return (
            math.ceil(2 * (self.min_words - 1) / self.min_similarity)
            + 1
            - self.seed_words
        )

    def passages(
        self,
        seeds: np.ndarray,
        doc_ids: np.ndarray,
        unexplained: np.ndarray,
        words: np.ndarray,
        offered: np.ndarray | None = None,
        likely: Callable[[np.ndarray, np.ndarray, np.ndarray], Ranges] | None = None,
        linked: (
            Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None
        ) = None,
    ) -> Iterator[tuple[int, ...]]:
        """Yield one passage for each ``unexplained`` seed occurrence that has a matching source.

        Occurrences must be sorted by seed and document. Each result holds the row, the source row,
        and the ``Match`` fields relative to the two seeds. Sources are tried in growing batches, so
        heavily duplicated passages exit early. Identical contexts within a document are searched
        only once.

        If given, ``offered`` masks the occurrences eligible as sources, ``likely`` returns each
        row's first candidates, which are tried without an index, and ``linked`` filters the
        remaining rows and sources to those that can match.
        """
        group = expand_lengths(runs(seeds)[1])[0]
        doc_start = np.repeat(*runs(seeds, doc_ids))
        digests = np.einsum("ij,j->i", words, splitmix64(np.arange(words.shape[1])))
        eligible = np.arange(len(words)) if offered is None else np.flatnonzero(offered)
        source_keys = digests[eligible] + splitmix64(group[eligible])
        distinct = eligible[np.sort(np.unique(source_keys, return_index=True)[1])]
        rank = expand_lengths(runs(group[distinct])[1])[1]
        queries = np.flatnonzero(unexplained)
        query_keys = digests[queries] + splitmix64(doc_start[queries])
        _, first, inverse = np.unique(
            query_keys, return_index=True, return_inverse=True
        )
        pending = np.zeros(len(words), bool)
        results = {}
        low = 0
        high = 16
        pending[queries[first]] = True
        if likely:
            for batch in _iter_chunks(np.flatnonzero(pending), _BATCH_PAIRS):
                aligned = self._among(
                    likely(batch, distinct, group), distinct, words, pending
                )
                results |= {row: passage for row, *passage in aligned}
        while (sources := distinct[(rank >= low) & (rank < high)]).size:
            first_source = np.full(group[-1] + 1, len(words))
            np.minimum.at(first_source, group[sources], sources)
            rows = np.flatnonzero(pending & (doc_start > first_source[group]))
            sources = sources[np.isin(group[sources], group[rows])]
            if linked:
                rows, sources = linked(rows, sources)
            in_small_group = np.bincount(group[rows])[group[rows]] <= _FEW_ROWS
            ranges = _source_ranges_by_document(
                rows[in_small_group], sources, group, doc_start
            )
            aligned = self._among(ranges, sources, words, pending)
            results |= {row: passage for row, *passage in aligned}
            rows, sources = (
                rows[~in_small_group],
                sources[np.isin(group[sources], group[rows[~in_small_group]])],
            )
            rows = self._promising(rows, sources, words, group)
            index = self._index(
                sources[np.isin(group[sources], group[rows])], words, group
            )
            for batch in _iter_chunks(rows):
                keys = self._keys(words[batch], group[batch])
                row_idx, other = self._candidates(keys, doc_start[batch], index)
                same_group = group[batch[row_idx]] == group[other]
                own = batch[row_idx[same_group]]
                other = other[same_group]
                for pairs in self._alignable(own, other, words, pending):
                    aligned = self._aligned(own[pairs], other[pairs], words, pending)
                    results |= {row: passage for row, *passage in aligned}
            low = high
            high = min(8 * high, high + _BATCH_SOURCES)
        for row, representative in zip(
            queries.tolist(), queries[first[inverse]].tolist()
        ):
            if representative in results:
                yield row, *results[representative]

    def _among(
        self,
        ranges: Ranges,
        sources: np.ndarray,
        words: np.ndarray,
        pending: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``_aligned`` results, scanning each row's ``ranges`` only until it has a match."""
        starts, sizes = runs(ranges.rows)
        rows = ranges.rows[starts]
        scanned = np.zeros_like(sizes)
        min_candidates = 1
        while (active := np.flatnonzero(pending[rows] & (scanned < sizes))).size:
            candidates = [np.zeros(0, int)]
            n_candidates = np.zeros(len(words), int)
            while active.size:
                step = np.minimum(
                    scanned[active].clip(1, _FEW_ROWS), (sizes - scanned)[active]
                )
                row_idx, offsets = expand_lengths(step)
                indices = (starts + scanned)[active[row_idx]] + offsets
                for batch in _iter_chunks(
                    indices[np.argsort(ranges.firsts[indices])], _BATCH_PAIRS
                ):
                    for own, other in self._pairs(ranges.take(batch), sources, words):
                        candidates.append(own << 32 | other)
                        np.add.at(n_candidates, own, 1)
                scanned[active] += step
                active = active[
                    (n_candidates[rows[active]] < min_candidates)
                    & (scanned < sizes)[active]
                ]
            own, other = np.divmod(np.sort(np.concatenate(candidates)), 1 << 32)
            for pairs in self._alignable(own, other, words, pending):
                yield from self._aligned(own[pairs], other[pairs], words, pending)
            min_candidates = min(16 * min_candidates, _BATCH_ROWS)

    def _pairs(
        self, ranges: Ranges, sources: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (row, source) pairs that pass ``_alike``, pruning whole ranges first."""
        keep = ranges.counts == 1
        if not keep.all():
            keep[~keep] = self._known(ranges.take(~keep), sources, words)
        ranges = ranges.take(keep)
        for start, end in split_by_weight(ranges.counts, _BATCH_PAIRS):
            rows, firsts, counts = ranges.take(slice(start, end))
            range_idx, offsets = expand_lengths(counts)
            own = rows[range_idx]
            other = sources[firsts[range_idx] + offsets]
            is_similar = self._alike(own, other, words)
            yield own[is_similar], other[is_similar]

    def _known(
        self, ranges: Ranges, sources: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Check whether the union of each range's sources contains enough of its row's words."""
        firsts, unique_idx, inverse = np.unique(
            ranges.firsts, return_index=True, return_inverse=True
        )

        def get_slots(rows: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
            table_offsets = np.append(table_ids, table_ids + len(firsts)) * (
                _HASH_SLOTS + 1
            )
            return (
                np.concatenate(self._sides(_hash_slots(words[rows])))
                + table_offsets[:, None]
            )

        table = np.zeros(2 * len(firsts) * (_HASH_SLOTS + 1), bool)
        range_idx, offsets = expand_lengths(ranges.counts[unique_idx])
        for rows, table_ids in zip(
            _iter_chunks(sources[firsts[range_idx] + offsets]), _iter_chunks(range_idx)
        ):
            table[get_slots(rows, table_ids)] = True
        table[:: _HASH_SLOTS + 1] = False
        present = np.zeros((self.reach + 1, 2 * len(inverse)), bool)
        present[1:] = table.take(get_slots(ranges.rows, inverse)).T
        overlap, present[0] = (
            running(np.add, present.astype(np.min_scalar_type(self.reach))),
            True,
        )
        return self._enough_equal(overlap, present)

    def _alike(
        self, own: np.ndarray, other: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Check whether two contexts share enough words near their seeds, in both directions."""
        rows, inverse = np.unique([own, other], return_inverse=True)
        sides = np.concatenate(self._sides(words[rows]))
        inverse = inverse.reshape(2, -1)
        return self._enough_equal(
            *_count_shared_words(sides, *np.hstack([inverse, inverse + len(rows)]))
        )

    def _enough_equal(
        self,
        overlap: np.ndarray,
        present: np.ndarray,
        source_overlap: np.ndarray | None = None,
    ) -> np.ndarray:
        """Apply the ``_long_enough`` check to ``_count_shared_words`` output, in fixed point.

        Columns hold all left sides followed by all right sides. Each unmatched word on the longer
        side costs one edit, and the last word must be present in the source.
        """
        steps = np.arange(self.reach + 1)
        penalty = _FIXED_POINT_SCALE * (2 * self.reach + self.seed_words + 1)
        scaled_rate = math.ceil(_FIXED_POINT_SCALE * (1 - self.min_similarity))
        dtype = np.min_scalar_type(-4 * penalty).type
        required = ((_FIXED_POINT_SCALE - scaled_rate) * steps[:, None]).astype(dtype)
        budget = overlap.astype(dtype) * dtype(_FIXED_POINT_SCALE) - required
        if source_overlap is not None:
            source_budget = (
                source_overlap.astype(dtype) * dtype(_FIXED_POINT_SCALE) - required
            )
            np.minimum(
                budget, running(np.maximum, source_budget[::-1])[::-1], out=budget
            )
        left, right = np.split(budget - ~present * dtype(penalty), 2, axis=1)
        running(np.maximum, right[::-1])
        left += right[np.maximum(self.min_words - self.seed_words - steps, 0)]
        return left.max(axis=0) + scaled_rate * self.seed_words >= 0

    def _promising(
        self,
        rows: np.ndarray,
        sources: np.ndarray,
        words: np.ndarray,
        group: np.ndarray,
    ) -> np.ndarray:
        """Cheaply prefilter to rows that share enough bigrams with all earlier sources combined."""

        def hash_bigrams(batch: np.ndarray) -> np.ndarray:
            salt = splitmix64(group[batch]).astype(np.uint32)[:, None]
            return (words[batch, :-1] * np.uint32(31) + words[batch, 1:] + salt) % len(
                first_seen
            )

        first_seen = np.full(
            4 * len(sources) * words.shape[1] + 1, len(words), np.int32
        )
        for batch in _iter_chunks(sources):
            valid = (words[batch, :-1] != 0) & (words[batch, 1:] != 0)
            source_rows = np.repeat(batch.astype(np.int32), valid.sum(axis=1))
            np.minimum.at(first_seen, hash_bigrams(batch)[valid], source_rows)
        rate = 2 * (1 - self.min_similarity)
        candidates = [rows[:0]]
        for batch in _iter_chunks(rows):
            missing = first_seen[hash_bigrams(batch)] >= batch[:, None]
            budgets = (_remaining_budget(side, rate) for side in self._sides(missing))
            candidates.append(batch[self._long_enough(*budgets, rate)])
        return np.concatenate(candidates)

    def _sides(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns left and right of the seed, each ordered outward from it."""
        return values[:, : self.reach][:, ::-1], values[:, -self.reach :]

    def _keys(self, words: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Return hash keys in the upper 32 bits, indexed by row, key type, side and distance.

        The key types are word, word with occurrence rank, and bigram with occurrence rank. Ranks
        stop a short run of a repeated word from matching a long one. Plain words are still needed
        because an alignment can end on any word present in the source.
        """
        words = words.astype(np.uint64)
        features = words, words, words[:, :-1] << 32 | words[:, 1:]
        keys = np.stack(
            [np.stack(self._sides(feature), axis=1) for feature in features], axis=1
        )
        keys += splitmix64(2 * group[:, None] + np.arange(2))[:, None, :, None]
        keys = keys * _HASH_MULTIPLIER & ~_LOW_32_MASK
        keys[:, 1:] += _occurrence_ranks(keys[:, 1:]) * _OCCURRENCE_MULTIPLIER
        return keys & ~_LOW_32_MASK

    def _index(
        self, sources: np.ndarray, words: np.ndarray, group: np.ndarray
    ) -> np.ndarray:
        """Build an inverted index of sorted source keys, with the row in the lower 32 bits."""
        entries = [np.zeros(0, np.uint64)]
        for batch in _iter_chunks(sources):
            keys = _pack_row_indices(self._keys(words[batch], group[batch]), batch)
            valid = np.stack(self._sides(words[batch] != 0), axis=1)[:, None]
            keys = np.sort(keys[np.broadcast_to(valid, keys.shape)])
            entries.append(keys[runs(keys)[0]])
        index = np.concatenate(entries)
        index.sort()
        return index

    def _can_end(
        self, side: np.ndarray, opposite: np.ndarray, rate: float
    ) -> np.ndarray:
        """Flag where a passage can end on ``side``, given both sides' budgets by prefix length."""
        needed = np.maximum(
            self.min_words - self.seed_words - np.arange(self.reach + 1), 0
        )
        suffix_max = np.maximum.accumulate(opposite[:, ::-1], axis=1)[:, ::-1]
        return side + suffix_max[:, needed] + rate * self.seed_words >= -_EPSILON

    def _long_enough(
        self, left: np.ndarray, right: np.ndarray, rate: float
    ) -> np.ndarray:
        """Check whether any extension reaches ``min_words`` within the edit budget."""
        return self._can_end(left, right, rate).any(axis=1)

    def _possible(self, missing: np.ndarray) -> np.ndarray:
        """Check whether each context can still match a source that lacks the ``missing`` keys."""
        rate = 1 - self.min_similarity
        word_budget = np.where(
            np.insert(missing[:, 0], 0, False, -1),
            -np.inf,
            _remaining_budget(missing[:, 1], rate),
        )
        feasible = self._long_enough(word_budget[:, 0], word_budget[:, 1], rate)
        bigram_budget = _remaining_budget(missing[feasible, 2], 2 * rate)
        feasible[feasible] = self._long_enough(
            bigram_budget[:, 0], bigram_budget[:, 1], 2 * rate
        )
        return feasible

    def _candidates(
        self, keys: np.ndarray, doc_start: np.ndarray, index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (``keys`` row, source before ``doc_start``) pairs that share enough keys.

        Uses prefix filtering: each row probes its rarest keys, taking enough of them that the
        remaining keys cannot form a passage on their own.
        """
        order = np.argsort(keys, axis=None)
        starts, ends = np.empty((2, *keys.shape), np.int64)
        for bounds, probes in (
            (starts, keys),
            (ends, _pack_row_indices(keys, doc_start)),
        ):
            bounds.ravel()[order] = np.searchsorted(index, probes.ravel()[order])
        counts = ends - starts
        rows = np.flatnonzero(self._possible(counts == 0))
        starts, counts = starts[rows], counts[rows]
        limits = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        limit = 1
        while active.size and limit <= 2 * len(index):
            limits[active] = 2 * limit
            active = active[self._possible(counts[active] <= limit)]
            limit = 2 * limit
        is_rare = counts <= limits.reshape(-1, 1, 1, 1)
        counts, candidates = counts * is_rare, [rows[:0]]
        for start, end in split_by_weight(counts.sum(axis=(1, 2, 3)), _BATCH_HITS):
            entry, offsets = expand_lengths(counts[start:end].ravel())
            sources = (
                index[starts[start:end].ravel()[entry] + offsets] & _LOW_32_MASK
            ).view(np.int64)
            row, key_idx = np.divmod(entry, keys[0].size)
            pairs, pair_idx = np.unique(
                (start + row) << 32 | sources, return_inverse=True
            )
            missing = is_rare[pairs >> 32]
            missing.reshape(len(pairs), keys[0].size)[pair_idx, key_idx] = False
            batches = zip(_iter_chunks(pairs), _iter_chunks(missing))
            candidates += [
                batch[self._possible(batch_missing)] for batch, batch_missing in batches
            ]
        pairs = np.concatenate(candidates)
        return rows[pairs >> 32], pairs & 0xFFFFFFFF

    def _alignable(
        self, own: np.ndarray, other: np.ndarray, words: np.ndarray, pending: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Batch sorted pairs, taking each ``pending`` row's next source within the edit bound."""
        rate, (tested, feasible) = 1 - self.min_similarity, np.zeros(
            (2, len(own)), bool
        )
        while (remaining := np.flatnonzero(pending[own] & ~tested)).size:
            needs_candidate = pending.copy()
            for pairs in (
                remaining[batch]
                for batch in _iter_pending_batches(own[remaining], needs_candidate)
            ):
                sides = (
                    np.concatenate(self._sides(words[rows[pairs]]))
                    for rows in (own, other)
                )
                feasible[pairs] = self._long_enough(
                    *np.split(_remaining_budget_bound(*sides, rate), 2), rate
                )
                tested[pairs], needs_candidate[own[pairs[feasible[pairs]]]] = (
                    True,
                    False,
                )
            remaining = remaining[feasible[remaining]]
            yield from (
                remaining[batch]
                for batch in _iter_pending_batches(own[remaining], pending)
            )

    def _aligned(
        self, own: np.ndarray, other: np.ndarray, words: np.ndarray, pending: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield each row's best passage with its first matching source, clearing ``pending``."""
        rate = 1 - self.min_similarity
        steps = np.arange(self.reach + 1)
        sides = (np.concatenate(self._sides(words[rows])) for rows in (own, other))
        lengths, costs = _best_ends(*sides, rate)
        budgets = np.split((rate * np.maximum(steps, lengths) - costs).max(axis=1), 2)
        (left_lengths, right_lengths), (left_edits, right_edits) = np.split(
            lengths, 2
        ), np.split(costs, 2)
        can_start = self._can_end(*budgets, rate)
        can_end = self._can_end(*budgets[::-1], rate)

        def score_ends(
            n: np.ndarray, metric: np.ndarray, i: np.ndarray, j: np.ndarray
        ) -> np.ndarray:
            """Score extensions as in chaining, where two matching words offset one edit."""
            length = i + self.seed_words + j
            source_length = (
                left_lengths[n, metric, i]
                + self.seed_words
                + right_lengths[n, metric, j]
            )
            size = np.maximum(length, source_length)
            edits = left_edits[n, metric, i] + right_edits[n, metric, j]
            valid = (length >= self.min_words) & (
                1 - edits / size >= self.min_similarity
            )
            return np.where(valid, size - 3 * edits, -np.inf)

        ends = _select_best_extensions(lengths, costs)
        is_valid = np.isfinite(score_ends(np.arange(len(own)), *ends))
        metrics = np.arange(2)
        for n in np.flatnonzero(can_start.any(axis=1)).tolist():
            if not pending[own[n]]:
                continue
            metric, i, j = ends[:, n].tolist()
            if not is_valid[n]:
                (left,), (right,) = can_start[n].nonzero(), can_end[n].nonzero()
                scores = score_ends(n, metrics[:, None, None], left[:, None], right)
                metric, i, j = np.unravel_index(scores.argmax(), scores.shape)
                if scores[metric, i, j] == -np.inf:
                    continue
                i, j = left[i], right[j]
            source_span = (
                -left_lengths[n, metric, i],
                self.seed_words + right_lengths[n, metric, j],
            )
            edits = int(left_edits[n, metric, i] + right_edits[n, metric, j])
            pending[own[n]] = False
            yield own[n], other[n], -i, self.seed_words + j, *source_span, edits
