"""Prefilter clusters of nearby seeds before comparing each seed with its other occurrences.

A shared line has about as many seeds as words, and in a run of one repeated word each seed also
matches every seed of the other run. Nearby seeds are therefore grouped into a *cluster*, whose
words are the union of their contexts. Two clusters can share a passage only if each has a long
window of words that nearly all occur in the other. This filter never rejects a true source.

Most clusters that contain the same line share little else. An inverted index of their *n-grams*,
which are one word shorter than seeds, finds the few that do without enumerating all pairs. Only
those are tested word by word: a hash table stores one bitmask per word for each group of 64
consecutive clusters (one *lane* each), so a cluster is tested against a whole group at once. In
both steps a hash collision can only cause a false positive.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import (
    split_by_weight,
    expand_lengths,
    running,
    runs,
    splitmix64,
)
from fleetlens.llm.contexts import ContextSearch, Ranges

_CLUSTER_WORDS = 48
_LANES = 64
_SHELF = 32 * _LANES
_SLOT_BITS = 14
_MAX_TESTED = 1024
_GROUPS_PER_BATCH = 8
_MANY_SOURCES = (16, 128)
_FIXED_POINT_SCALE = 20
_BATCH_ENTRIES = 1 << 17
_RARE_GRAM_THRESHOLD = 16
_DISTINCTIVE_GRAMS = 5
_HITS_PER_PAIR = 8
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_OCCURRENCE_MULTIPLIER = np.uint32(0x85EBCA6B)


def _count_preceding_repeats(values: np.ndarray) -> np.ndarray:
    """Count the equal values immediately preceding each value in its column."""
    row_idx = np.arange(len(values), dtype=np.uint32)[:, None]
    run_starts = np.zeros(values.shape, np.uint32)
    run_starts[1:] = (values[1:] != values[:-1]) * row_idx[1:]
    return row_idx - running(np.maximum, run_starts)


def _hash_slots(words: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash each word, salted with an occurrence index or a second word, to a table slot.

    Padding outside the text maps to slot 0.
    """
    mixed = words + salt * _OCCURRENCE_MULTIPLIER
    return (
        ((mixed * _HASH_MULTIPLIER_32 >> 32 - _SLOT_BITS) + 1) * (words != 0)
    ).astype(np.uint16)


def _match_shortfall(
    matches: Sequence[np.ndarray],
    endpoints: tuple[np.ndarray, np.ndarray],
    length: int,
    max_miss_rate: float,
    spare: int = 0,
) -> np.ndarray:
    """Return, per column, how many more matches a window needs to stay within ``max_miss_rate``.

    A window covers at least ``length`` rows. The two ``endpoints`` masks mark the leading rows
    where it can start and the trailing rows where it can end. The first ``matches`` mask is used
    for the prefix sum before the window and the second for the prefix sum up to its end. Another
    ``spare`` rows count as matches.
    """
    (can_start, can_end), width = endpoints, len(matches[1])
    match_score = min(math.ceil(max_miss_rate * _FIXED_POINT_SCALE), _FIXED_POINT_SCALE)
    penalty = _FIXED_POINT_SCALE * (width + spare)
    dtype = np.min_scalar_type(-3 * penalty).type

    def scale_mask(mask: np.ndarray, factor: int, offset: int) -> np.ndarray:
        values = mask.view(np.uint8).astype(dtype)
        values *= factor
        values += offset
        return values

    min_prefix = scale_mask(can_start, -penalty, penalty)
    min_prefix[1:] += running(
        np.add,
        scale_mask(
            matches[0][: len(can_start) - 1],
            _FIXED_POINT_SCALE,
            match_score - _FIXED_POINT_SCALE,
        ),
    )
    running(np.minimum, min_prefix)
    first_end = max(width - len(can_end), length - 1)
    scores = running(
        np.add,
        scale_mask(matches[1], _FIXED_POINT_SCALE, match_score - _FIXED_POINT_SCALE),
    )[first_end:]
    scores += scale_mask(can_end[first_end - width :], penalty, -penalty)
    aligned_min = min_prefix[first_end + 1 - length :][: len(scores)]
    scores[: len(aligned_min)] -= aligned_min
    scores[len(aligned_min) :] -= min_prefix[-1]
    return -((scores.max(axis=0) + match_score * spare) // _FIXED_POINT_SCALE)


def _window_endpoints(
    reach: int, allowed: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``allowed`` window starts (up to the last seed) and ends (from the first seed)."""
    can_start = allowed[: reach + _CLUSTER_WORDS].copy()
    can_start[reach:] &= (
        np.arange(len(can_start) - reach, dtype=np.int32)[:, None] <= spans
    )
    return can_start, allowed[reach - 1 :]


class _Clusters(NamedTuple):
    """Seed clusters sorted by tile and document, each with seeds at most ``spans`` words apart.

    ``asks`` marks the query clusters and ``offers`` marks the candidate sources.
    """

    places: np.ndarray
    spans: np.ndarray
    tile: np.ndarray
    doc_ids: np.ndarray
    asks: np.ndarray
    offers: np.ndarray

    def earlier(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per cluster, the index range of clusters from earlier documents in its tile."""
        return np.repeat(*runs(self.tile)), np.repeat(*runs(self.tile, self.doc_ids))

    def take(self, indices: np.ndarray) -> "_Clusters":
        return self._make(field[indices] for field in self)


class _GramIndex(NamedTuple):
    """Inverted index from each n-gram to the earlier clusters that contain it.

    ``firsts`` and ``counts`` give, by cluster and position, the offset and length of the n-gram's
    posting list in ``holders``.
    """

    holders: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, clusters: _Clusters, width: int, size: int
    ) -> "_GramIndex":
        offsets = np.arange(width + clusters.spans.max(initial=0))
        num_clusters = len(clusters.tile)
        num_grams = len(offsets) - size + 1
        cell_mask = np.uint64((1 << (num_clusters * num_grams).bit_length()) - 1)
        keys = np.empty(num_clusters * num_grams, np.uint64)
        num_keys = 0
        for chunk in _iter_chunks(
            np.arange(num_clusters), _BATCH_ENTRIES // num_grams + 1
        ):
            contexts = words.take(clusters.places[chunk, None] + offsets, mode="clip")
            hashes = np.repeat(
                splitmix64(clusters.tile[chunk])[:, None], num_grams, axis=1
            )
            for shift in range(size):
                hashes += contexts[:, shift : shift + num_grams]
                hashes *= _HASH_MULTIPLIER_64
            is_valid = (contexts[:, :num_grams] != 0) & (contexts[:, size - 1 :] != 0)
            is_valid &= offsets[size - 1 :] < width + clusters.spans[chunk, None]
            valid_idx = np.flatnonzero(is_valid)
            cells = (valid_idx + chunk[0] * num_grams).view(np.uint64)
            keys[num_keys : num_keys + len(valid_idx)] = (
                hashes.take(valid_idx) & ~cell_mask | cells
            )
            num_keys += len(valid_idx)
        keys = keys[:num_keys]
        keys.sort()

        firsts, counts = np.zeros((2, num_clusters * num_grams), np.int32)
        doc_starts = clusters.earlier()[1]
        postings = [np.zeros(0, np.int32)]
        num_postings = 0
        for batch in np.split(
            keys,
            np.searchsorted(keys, keys[_BATCH_ENTRIES::_BATCH_ENTRIES] & ~cell_mask),
        ):
            is_repeat = np.zeros(len(batch) + 1, bool)
            is_repeat[1:-1] = batch[1:] ^ batch[:-1] <= cell_mask
            batch = batch[is_repeat[1:] | is_repeat[:-1]]
            gram = batch & ~cell_mask
            cell = (batch & cell_mask).view(np.int64)
            cluster = cell // num_grams
            is_posting = np.zeros(len(batch), bool)
            is_posting[runs(gram, cluster)[0]] = True
            is_posting &= clusters.offers[cluster]
            posting_offsets = num_postings + np.cumsum(is_posting) - is_posting
            list_starts = posting_offsets[np.repeat(*runs(gram))]
            firsts[cell] = list_starts
            counts[cell] = (
                posting_offsets[np.repeat(*runs(gram, doc_starts[cluster]))]
                - list_starts
            )
            postings.append(cluster[is_posting].astype(np.int32))
            num_postings += len(postings[-1])
        return cls(
            np.concatenate(postings),
            firsts.reshape(-1, num_grams),
            counts.reshape(-1, num_grams),
        )

    def sharing(
        self, rows: np.ndarray, max_postings: np.ndarray, min_hits: np.ndarray
    ) -> np.ndarray:
        """Return the (row, source) pairs that share at least ``min_hits`` of the row's n-grams.

        Only n-grams with at most ``max_postings`` postings are counted.
        """
        counts = self.counts[rows]
        row, position = np.nonzero((counts > 0) & (counts <= max_postings[rows, None]))
        entry, offsets = expand_lengths(counts[row, position])
        sources = self.holders[self.firsts[rows[row], position][entry] + offsets]
        pairs = np.sort((rows[row] << 32)[entry] | sources)
        starts, hits = runs(pairs)
        pairs = pairs[starts[hits >= min_hits[pairs[starts] >> 32]]]
        return np.array([pairs >> 32, pairs & 0xFFFFFFFF])


def _filter_by_gram_overlap(
    search: ContextSearch, words: np.ndarray, clusters: _Clusters
) -> list[_Clusters]:
    """Narrow the queries and sources to those that can share enough n-grams for a passage.

    An edit breaks at most n n-grams. Frequent n-grams are assumed to be shared, and a source must
    make up the shortfall from the rare ones, which are looked up in the index.

    Returns two copies of the clusters with updated flags. The first covers the queries resolved
    through the index; the second covers those for which a lookup would be slower than testing all
    earlier clusters.
    """
    size = max(search.seed_words - 1, 1)
    index = _GramIndex.of(words, clusters, search.seed_words + 2 * search.reach, size)
    (tile_start, end), num_clusters = clusters.earlier(), len(clusters.tile)
    length = search.min_words - size + 1
    max_miss_rate = size * (1 - search.min_similarity)

    def gram_shortfall(rows: np.ndarray, matches: np.ndarray) -> np.ndarray:
        by_position = matches.T.copy()
        endpoints = _window_endpoints(
            search.reach, np.ones_like(by_position), clusters.spans[rows]
        )
        return _match_shortfall(
            (by_position, by_position), endpoints, length, max_miss_rate, spare=size - 1
        )

    is_query, (max_postings, min_hits, costs) = np.zeros(num_clusters, bool), np.zeros(
        (3, num_clusters), int
    )
    for rows in _iter_chunks(
        np.flatnonzero(clusters.asks & (tile_start < end)), 4 * _MAX_TESTED
    ):
        rows, limit = (
            rows[gram_shortfall(rows, index.counts[rows] > 0) <= 0],
            _RARE_GRAM_THRESHOLD,
        )
        is_query[rows] = True
        while rows.size:
            counts = index.counts[rows]
            num_earlier = end[rows] - tile_start[rows]
            cost = (counts * (counts <= limit)).sum(axis=1)
            shortfall = gram_shortfall(rows, counts > limit)
            is_cheap = cost <= _HITS_PER_PAIR * num_earlier + counts.shape[1]
            improved = is_cheap & (shortfall > min_hits[rows])
            updated = rows[improved]
            max_postings[updated], min_hits[updated], costs[updated] = (
                limit,
                shortfall[improved],
                cost[improved],
            )
            rows, limit = (
                rows[
                    is_cheap & (shortfall < _DISTINCTIVE_GRAMS) & (limit < num_earlier)
                ],
                4 * limit,
            )

    (has_source, has_query), rows = np.zeros((2, num_clusters), bool), np.flatnonzero(
        min_hits
    )
    for start, stop in split_by_weight(
        costs[rows] + index.counts.shape[1], _BATCH_ENTRIES
    ):
        queries, sources = index.sharing(rows[start:stop], max_postings, min_hits)
        has_source[queries] = has_query[sources] = True
    is_query &= min_hits == 0
    start_counts, end_counts = (
        np.bincount(bound[is_query], minlength=num_clusters)
        for bound in (tile_start, end)
    )
    return [
        clusters._replace(asks=has_source, offers=has_query),
        clusters._replace(
            asks=is_query,
            offers=clusters.offers & (np.cumsum(start_counts - end_counts) > 0),
        ),
    ]


class _Shelf(NamedTuple):
    """A block of consecutive clusters, with their lookup ``slots`` and a membership ``table``.

    Words are inserted with their occurrence index, so a short run of one word does not match a long
    one. They are looked up unindexed, indexed from either end of their run, and as bigrams.
    """

    slots: np.ndarray
    table: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, positions: np.ndarray, spans: np.ndarray, width: int
    ) -> "_Shelf":
        offsets = np.arange(width + _CLUSTER_WORDS)
        contexts = words.take(positions[:, None] + offsets, mode="clip") * (
            offsets < width + spans[:, None]
        )
        by_position = np.ascontiguousarray(contexts.T)
        sorted_words = np.ascontiguousarray(np.sort(contexts).T)
        salts = (
            0,
            _count_preceding_repeats(by_position[::-1])[::-1],
            _count_preceding_repeats(by_position),
            ~np.roll(by_position, -1, axis=0),
        )
        slots = np.array(
            [_hash_slots(by_position, salt).T for salt in salts], order="C"
        )
        occupied_slots = np.hstack(
            [
                _hash_slots(sorted_words, _count_preceding_repeats(sorted_words)).T,
                slots[-1],
            ]
        )
        table = np.empty((-(-len(contexts) // _LANES), (1 << _SLOT_BITS) + 1), "<u8")
        for bitmasks, chunk in zip(table, _iter_chunks(occupied_slots, _LANES)):
            bits = np.zeros(len(bitmasks) * _LANES, bool)
            bits[chunk.astype(np.intp) * _LANES + np.arange(len(chunk))[:, None]] = True
            bitmasks[:] = np.packbits(bits, bitorder="little").view("<u8")
        table[:, 0] = 0
        return cls(slots, table, spans)

    def holders(
        self, slots: np.ndarray, group: np.ndarray, lanes: np.ndarray
    ) -> np.ndarray:
        """Return, by position and row of ``slots``, a bitmask of the group's matching ``lanes``."""
        bitmasks = self.table.ravel().take(slots.T.copy() + self.table.shape[1] * group)
        return np.bitwise_and(bitmasks, lanes, out=bitmasks)

    def word_holders(self, slots: np.ndarray, *among: np.ndarray) -> list[np.ndarray]:
        """Return the ``holders`` bitmasks of unindexed, backward-indexed and forward-indexed words.

        Matches before a window are subtracted from its score. To keep collisions from inflating
        them, a backward index matches only if all lower indices in its run also match.
        """
        unindexed, backward, forward = (
            self.holders(variant, *among) for variant in slots
        )
        same_as_next = (slots[0, :, :-1] == slots[0, :, 1:]).T.copy()
        for i in reversed(range(len(same_as_next))):
            backward[i] &= backward[i + 1] | same_as_next[i] - np.uint64(1)
        return [unindexed, backward, forward]


def _any_lane_masks(bitmasks: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [bitmask != 0 for bitmask in bitmasks]


def _per_lane_masks(
    bitmasks: Sequence[np.ndarray], rows: np.ndarray
) -> list[np.ndarray]:
    packed = (bitmask.take(rows, axis=1).view(np.uint8) for bitmask in bitmasks)
    return [
        np.unpackbits(bitmask, axis=1, bitorder="little").view(bool)
        for bitmask in packed
    ]


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[i : i + size] for i in range(0, len(rows), size))


class _ClusterPrefilter(NamedTuple):
    """Tests query clusters (``own``) against candidate source clusters (``other``)."""

    search: ContextSearch
    own: _Shelf
    other: _Shelf

    def pairs(
        self, rows: np.ndarray, group: np.ndarray, lanes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query ``rows`` paired with the possible sources among their group's ``lanes``."""
        candidates = [np.zeros(0, int)]
        for chunk in _iter_chunks(np.argsort(group, kind="stable"), _MAX_TESTED):
            bigram_hits = self.other.holders(
                self.own.slots[-1, rows[chunk]], group[chunk], lanes[chunk]
            )
            chunk = chunk[
                self._enough_pairs(bigram_hits != 0, self.own.spans[rows[chunk]])
            ]
            slots = self.own.slots[:-1, rows[chunk]]
            spans = self.own.spans[rows[chunk]]
            word_hits = self.other.word_holders(slots, group[chunk], lanes[chunk])
            remaining = np.flatnonzero(
                self._enough_words(_any_lane_masks(word_hits), spans)
            )
            for subchunk in _iter_chunks(remaining, 4 * _MAX_TESTED // _LANES):
                passes = self._enough_words(
                    _per_lane_masks(word_hits, subchunk), spans[subchunk].repeat(_LANES)
                )
                candidates.append(
                    (chunk[subchunk, None] * _LANES + np.arange(_LANES)).ravel()[passes]
                )
        for chunk in _iter_chunks(np.concatenate(candidates), _MAX_TESTED):
            queries = rows[chunk // _LANES]
            sources = group[chunk // _LANES] * _LANES + chunk % _LANES
            lane_bit = np.uint64(1) << (queries % _LANES).astype(np.uint64)
            word_hits = self.own.word_holders(
                self.other.slots[:-1, sources], queries // _LANES, lane_bit
            )
            is_mutual = self._enough_in_source(
                _any_lane_masks(word_hits), self.other.spans[sources]
            )
            yield queries[is_mutual], sources[is_mutual]

    def _enough_pairs(self, matches: np.ndarray, spans: np.ndarray) -> np.ndarray:
        search = self.search
        max_miss_rate = 2 * (1 - self.search.min_similarity)
        endpoints = _window_endpoints(search.reach, np.ones_like(matches), spans)
        return (
            _match_shortfall(
                (matches, matches),
                endpoints,
                search.min_words - 1,
                max_miss_rate,
                spare=1,
            )
            <= 0
        )

    def _enough_words(
        self, matches: Sequence[np.ndarray], spans: np.ndarray
    ) -> np.ndarray:
        search = self.search
        endpoints = _window_endpoints(self.search.reach, matches[0], spans)
        return (
            _match_shortfall(
                matches[1:], endpoints, search.min_words, 1 - search.min_similarity
            )
            <= 0
        )

    def _enough_in_source(
        self, matches: Sequence[np.ndarray], spans: np.ndarray
    ) -> np.ndarray:
        """Check the source, which may be shorter than a passage but needs as many matches."""
        search = self.search
        max_miss_rate = 1 - self.search.min_similarity
        min_matches = math.floor(search.min_words * search.min_similarity)
        is_dense = (
            _match_shortfall(
                matches[1:],
                _window_endpoints(search.reach, matches[0], spans),
                min_matches,
                max_miss_rate,
            )
            <= 0
        )
        all_endpoints = _window_endpoints(search.reach, np.ones_like(matches[0]), spans)
        return is_dense & (
            _match_shortfall(
                matches[1:], all_endpoints, search.min_words, max_miss_rate
            )
            <= 0
        )


def _lane_mask_below(limits: np.ndarray) -> np.ndarray:
    return np.array([(1 << n) - 1 for n in range(_LANES + 1)], np.uint64)[
        limits.clip(0, _LANES)
    ]


class ClusterLinks(NamedTuple):
    """Each seed's ``cluster``, and links from queries (``own``) to candidate sources (``other``).

    The links are sorted. Each cluster is also linked to all clusters in its ``[begin, end)`` range,
    which come after its explicit links and were not tested.
    """

    cluster: np.ndarray
    own: np.ndarray
    other: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def between(
        self, rows: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter both lists of seeds to those with a link from ``rows`` to ``sources``."""
        num_clusters = len(self.end)
        is_query, is_source = np.zeros((2, num_clusters), bool)
        is_query[self.cluster[rows]] = is_source[self.cluster[sources]] = True
        sources_before = np.append(0, np.cumsum(is_source))
        is_active = is_query[self.own] & is_source[self.other]
        start_counts, end_counts = (
            np.bincount(bound[is_query], minlength=num_clusters)
            for bound in (self.begin, self.end)
        )
        has_source = sources_before[self.end] > sources_before[self.begin]
        has_query = np.cumsum(start_counts - end_counts) > 0
        has_source[self.own[is_active]] = has_query[self.other[is_active]] = True
        return (
            rows[has_source[self.cluster[rows]]],
            sources[has_query[self.cluster[sources]]],
        )

    def untested(
        self, rows: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``between``, but use only the untested links."""
        return self._replace(own=self.own[:0], other=self.other[:0]).between(
            rows, sources
        )

    def tested(self, rows: np.ndarray, sources: np.ndarray, seed: np.ndarray) -> Ranges:
        """Return ordered ranges of sorted ``sources`` that have a row's seed and pass its test."""
        starts, ends = np.searchsorted(self.own, self.cluster[rows] + [[0], [1]])
        row_idx, offsets = expand_lengths(ends - starts)
        lookup_keys = seed[rows[row_idx]] << 32 | self.other[starts[row_idx] + offsets]
        source_keys = seed[sources] << 32 | self.cluster[sources]
        starts, ends = np.searchsorted(source_keys, [lookup_keys, lookup_keys + 1])
        return Ranges(
            *(
                column[ends > starts]
                for column in (rows[row_idx], starts, ends - starts)
            )
        )


def _find_candidate_cluster_pairs(
    search: ContextSearch, words: np.ndarray, clusters: _Clusters
) -> Sequence[np.ndarray]:
    """Return the cluster pairs that pass the prefilter and each cluster's untested source range."""
    (positions, spans, _, _, is_query, is_source), (tile_start, end) = (
        clusters,
        clusters.earlier(),
    )
    source_lanes = np.packbits(
        np.pad(is_source, (0, -len(end) % _LANES)), bitorder="little"
    ).view("<u8")
    begin = np.where(is_query, tile_start, end)
    source_counts = np.zeros(len(positions), int)
    links, blocks = [np.zeros((2, 0), np.int32)], {}

    def build_block(start: int) -> _Shelf:
        block = slice(start, start + _SHELF)
        return _Shelf.of(
            words, positions[block], spans[block], search.seed_words + 2 * search.reach
        )

    def filter_pending(rows: np.ndarray) -> np.ndarray:
        max_sources = ((begin[rows] - tile_start[rows]) // 4).clip(*_MANY_SOURCES)
        return rows[(begin[rows] < end[rows]) & (source_counts[rows] < max_sources)]

    for query_base in range(0, len(positions), _SHELF):
        rows, step = (
            query_base + np.flatnonzero(is_query[query_base : query_base + _SHELF]),
            2,
        )
        while (rows := filter_pending(rows)).size:
            source_base = begin[rows].min() // _SHELF * _SHELF
            blocks = {
                start: blocks.get(start) or build_block(start)
                for start in {query_base, source_base}
            }
            active = rows[begin[rows] < source_base + _SHELF]
            first_group = begin[active] // _LANES
            stop = np.minimum(
                end[active],
                np.minimum((first_group + step) * _LANES, source_base + _SHELF),
            )
            active_idx, offsets = expand_lengths((stop - 1) // _LANES + 1 - first_group)
            row, group = active[active_idx], first_group[active_idx] + offsets
            lanes = source_lanes[group] & _lane_mask_below(end[row] - group * _LANES)
            lanes &= ~_lane_mask_below(begin[row] - group * _LANES)
            probes = (
                values[lanes != 0]
                for values in (row - query_base, group - source_base // _LANES, lanes)
            )
            for queries, sources in _ClusterPrefilter(
                search, blocks[query_base], blocks[source_base]
            ).pairs(*probes):
                np.add.at(source_counts, query_base + queries, 1)
                links.append(
                    np.array([query_base + queries, source_base + sources], np.int32)
                )
            begin[active], step = stop, _GROUPS_PER_BATCH
    return np.hstack(links), begin, end


def screen(
    search: ContextSearch,
    words: np.ndarray,
    positions: np.ndarray,
    tile: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    query_mask: np.ndarray,
    source_mask: np.ndarray,
) -> ClusterLinks:
    """Link query seeds to the earlier seeds in the same tile that can be their source.

    ``positions`` holds the ascending offsets of the seeds' contexts in ``words``. Once many
    candidates pass for a cluster, the rest are kept untested, because the search stops at the first
    true source.
    """
    nearby_runs = runs(
        tile, doc_ids, np.cumsum(np.diff(positions, prepend=0) >= _CLUSTER_WORDS)
    )
    run_origin = positions[np.repeat(*nearby_runs)]
    cluster_starts, sizes = runs(run_origin, (positions - run_origin) // _CLUSTER_WORDS)
    order = np.lexsort(
        (starts[cluster_starts], doc_ids[cluster_starts], tile[cluster_starts])
    )
    is_query, is_source = (
        np.logical_or.reduceat(mask, cluster_starts)[order]
        for mask in (query_mask, source_mask)
    )
    first_seeds = cluster_starts[order]
    spans = (positions[first_seeds + sizes[order] - 1] - positions[first_seeds]).astype(
        np.int32
    )
    clusters = _Clusters(
        positions[first_seeds],
        spans,
        tile[first_seeds],
        doc_ids[first_seeds],
        is_query,
        is_source,
    )
    links, (begin, end) = [], np.zeros((2, len(first_seeds)), int)
    for filtered in _filter_by_gram_overlap(search, words, clusters):
        active = np.flatnonzero(filtered.asks | filtered.offers).astype(np.int32)
        pairs, untested_begin, untested_end = _find_candidate_cluster_pairs(
            search, words, filtered.take(active)
        )
        links.append(active[pairs])
        has_untested = untested_begin < untested_end
        begin[active[has_untested]], end[active[has_untested]] = (
            active[untested_begin[has_untested]],
            active[untested_end[has_untested] - 1] + 1,
        )
    links = np.hstack(links)
    return ClusterLinks(
        np.argsort(order).repeat(sizes), *links[:, np.lexsort(links[::-1])], begin, end
    )
