"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. *Seeds* are word k-mers sampled by winnowing. Each is joined with its first occurrence (the one
   in the lowest ``doc_id``), so a passage in n documents produces n - 1 pairs instead of n squared.
2. The seeds shared by two documents are chained in order, with a gap penalty.
3. Only the words around each chain are fetched and aligned by edit distance.

A seed's first occurrence is not necessarily the source of its passage. Wherever a shared seed is
not covered by a passage, the same steps therefore run again with every passage-length k-mer as a
seed. This guarantees that no word of an exact duplicate is missed, however common its phrases are.

An edited passage can also be masked by earlier fragments, or retain too few winnowed seeds to form
a chain. A final pass therefore uses every k-mer, with k small enough that each passage contains an
unedited one. Each uncovered k-mer is extended against the earlier documents that contain it, until
one yields a passage or none remain. K-mers with too few shared k-mers nearby cannot be part of a
passage and are pruned. Adjacent k-mers are shuffled with a single copy of their context words. The
occurrences of a frequent k-mer are compared in tiles across many tasks: first all adjacent k-mers
together, then the few remaining ones individually. Tiles are processed in waves so that their disk
usage stays within roughly the size of the input text.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    element_at,
    exists,
    expr,
    get,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fleetlens.llm.arrays import (
    split_by_weight,
    expand_lengths,
    minimizers,
    ngram_hashes,
    runs,
    splitmix64,
)
from fleetlens.llm.batches import (
    SLICE_SIZE,
    Columns,
    flatten_bytes,
    value_lengths,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from fleetlens.llm.chaining import (
    Match,
    align_chain,
    collinear_chains,
    minimal_cover,
    merge_seeds,
)
from fleetlens.llm.contexts import ContextSearch
from fleetlens.llm.crowding import Occurrences, find_crowded_seeds
from fleetlens.llm.firsts import SHARED_SEED_DTYPE, WinnowedSeeds, find_shared_seeds
from fleetlens.llm.holders import (
    TILE_KEYS,
    SeedOccurrences,
    Wave,
    find_seeds_to_recheck,
    plan_waves,
)
from fleetlens.llm.screening import screen
from fleetlens.llm.spans import (
    total_span_length,
    apply_if_has_spans,
    join_by_id,
    merge_spans,
    iter_parts_outside_spans,
    with_spans,
)
from fleetlens.llm.words import Spellings, find_word_offsets
from fleetlens.operators.joins import broadcast_if_small, skew_join
from fleetlens.sources.scratch import materialize, staged

_BLOCK_WORDS = 128
_CONTEXT_ROWS = 4096
_WORD_BYTES = np.dtype(np.uint32).itemsize
_PAIR_KEYS = ["doc_id", "source_id"]

_WINDOWS_SCHEMA = "seed long, doc_id long, source_id long, first int, last int"
_LONG_SEEDS_SCHEMA = "seed long, doc_id long, start int"
_REGIONS_SCHEMA = """doc_id long, words binary, wanted array<struct<family: long, block: int,
    blocks: int, seeds: array<long>, starts: array<int>, unexplained: array<boolean>>>"""
_BLOCKS_SCHEMA = "owner long, block long, words binary"
_CHAINS_SCHEMA = (
    "doc_id long, source_id long, number int, bounds array<int>, matches binary"
)
_PASSAGES_SCHEMA = "doc_id long, source_id long, " + ", ".join(
    f"{name} int" for name in Match._fields
)
_EXTENSIONS_SCHEMA = f"{_PASSAGES_SCHEMA}, seed_start int, source_seed_start int"


def _iter_word_hashes(
    docs: pa.RecordBatch, hash_fn: Callable[[Spellings], np.ndarray] = Spellings.keys
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of documents with their flattened word hashes and per-document offsets.

    The choice of hash function only affects winnowing. All other steps just test words for equality.
    """
    for start, end in split_by_weight(value_lengths(docs["text"]) + 1, 2 * SLICE_SIZE):
        words = Spellings.of(docs["text"][start:end])
        yield docs[start:end], hash_fn(words), np.append(0, np.cumsum(words.counts))


def _unpack_shared_seeds(shared_seeds: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a batch from ``find_shared_seeds`` into parent row indices and seed records."""
    data, offsets = flatten_bytes(shared_seeds["seeds"])
    return expand_lengths(np.diff(offsets) // SHARED_SEED_DTYPE.itemsize)[0], data.view(
        SHARED_SEED_DTYPE
    )


def _extract_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
    for docs, hashes, offsets in _iter_word_hashes(batch):
        row = pc.list_parent_indices(docs["wanted"]).to_numpy()
        blocks = docs["wanted"].flatten()
        starts = offsets[row] + blocks.to_numpy() * _BLOCK_WORDS
        ends, hashes32 = np.minimum(
            starts + _BLOCK_WORDS, offsets[row + 1]
        ), hashes.astype(np.uint32)
        words = [
            hashes32[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield {"owner": docs["doc_id"].take(row), "block": blocks, "words": words}


def _flatten_structs(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs into parent list indices and a batch of the struct fields."""
    parent_idx = pc.list_parent_indices(lists).to_numpy()
    return parent_idx, pa.RecordBatch.from_struct_array(lists.flatten())


def _expand_ranges(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Expand lists of word ranges into the parent list index and position of every word."""
    parent_idx, spans = _flatten_structs(ranges)
    starts, ends = columns_to_numpy(spans, "start", "end")
    span_idx, offset_in_span = expand_lengths(ends - starts)
    return parent_idx[span_idx], starts[span_idx] + offset_in_span


def _flag_crowded_seeds(
    docs: pa.RecordBatch, hashes: np.ndarray, offsets: np.ndarray, words: int
) -> SeedOccurrences:
    """Return the ``crowded`` k-mers, flagged ``unexplained`` if any word is outside ``removed_spans``."""
    (removed_row, removed_pos), (row, start) = _expand_ranges(
        docs["removed_spans"]
    ), _expand_ranges(docs["crowded"])
    uncovered = np.ones(len(hashes), bool)
    uncovered[offsets[removed_row] + removed_pos] = False
    uncovered = np.append(0, np.cumsum(uncovered))
    positions = offsets[row] + start
    seeds = ngram_hashes(hashes, words)[positions].view(np.int64)
    return SeedOccurrences(
        seeds,
        docs["doc_id"].to_numpy()[row],
        start,
        uncovered[positions + words] > uncovered[positions],
    )


def _drop_redundant_passages(passages: pa.RecordBatch) -> Iterator[Columns]:
    """Reduce each document pair's sorted passages to the fewest that cover the same words."""
    rows = np.column_stack(
        columns_to_numpy(passages, *_PAIR_KEYS, *Match._fields)
    ).tolist()
    results = []
    for start, count in zip(*runs(*columns_to_numpy(passages, *_PAIR_KEYS))):
        matches = [Match(*row[2:]) for row in rows[start : start + count]]
        matches.sort(key=lambda match: (match.start, -match.end, match.edits))
        results += [(*rows[start][:2], *match) for match in minimal_cover(matches)]
    yield dict(zip([*_PAIR_KEYS, *Match._fields], zip(*results)))


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and tuning parameters for the duplicate passage search.

    A passage has at least ``min_words`` words, and ``min_similarity`` is the minimum fraction that
    must be unedited. Matching is case-insensitive. The first pass selects one seed from every
    ``seed_window`` consecutive k-mers of ``seed_words`` words. Anything it misses is handled by the
    final pass, which uses every k-mer and compares its occurrences in blocks of about
    ``block_seeds``. The block size does not affect the result.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_window: int = 16
    block_seeds: int = 16384

    def __post_init__(self) -> None:
        if (
            not 0
            < self.seed_words
            < self.seed_words + self.seed_window
            <= self.min_words + 1
        ):
            raise ValueError(
                "a passage must be long enough to hold a whole window of seeds"
            )

    def seeds(self, batch: pa.RecordBatch) -> Iterator[WinnowedSeeds]:
        """Yield the winnowed k-mers of a batch of documents."""
        for docs, hashes, offsets in _iter_word_hashes(batch, Spellings.hashes):
            kmers, (row, _) = ngram_hashes(hashes, self.seed_words), expand_lengths(
                np.diff(offsets)
            )
            words_left = offsets[row + 1] - np.arange(len(row))

            minimizer_pos = minimizers(kmers, self.seed_window)
            minimizer_pos = minimizer_pos[
                words_left[: len(minimizer_pos)]
                >= self.seed_words + self.seed_window - 1
            ]
            seed_pos = minimizer_pos[runs(minimizer_pos)[0]]

            window_starts = np.flatnonzero(words_left >= self.min_words)
            min_pos = minimizers(kmers, self.min_words - self.seed_words + 1)[
                window_starts
            ]
            first, window_counts = runs(min_pos)
            window_cols = np.zeros((2, len(seed_pos)), np.int32)
            window_cols[:, np.searchsorted(seed_pos, min_pos[first])] = (
                min_pos[first] - window_starts[first],
                window_counts,
            )
            doc_ids = docs["doc_id"].to_numpy()[row[seed_pos]]
            yield WinnowedSeeds(
                kmers[seed_pos].view(np.int64),
                doc_ids,
                seed_pos - offsets[row[seed_pos]],
                *window_cols,
            )

    def possible_windows(self, shared_seeds: pa.RecordBatch) -> Iterator[Columns]:
        """Yield shared seeds with their range of candidate duplicate windows, ``first`` to ``last``.

        All seeds in a duplicate window are shared, and they are at most ``seed_window`` words apart.
        The window therefore cannot extend far beyond a run of such seeds, which filters out matches
        that are only common phrases.
        """
        row, seeds = _unpack_shared_seeds(shared_seeds)
        start = seeds["start"]
        slack = self.seed_window - 1
        run_starts, run_lengths = runs(
            row, np.cumsum(np.diff(start, prepend=0) > self.seed_window)
        )
        max_start = (
            start[run_starts + run_lengths - 1]
            + slack
            + self.seed_words
            - self.min_words
        )
        first = np.maximum(
            start - seeds["lead"], np.repeat(start[run_starts] - slack, run_lengths)
        )
        last = np.minimum(
            start - seeds["lead"] + seeds["windows"] - 1,
            np.repeat(max_start, run_lengths),
        )
        idx = np.flatnonzero(first <= last)
        windows = {
            "doc_id": shared_seeds["doc_id"].take(row[idx]),
            "first": first[idx],
            "last": last[idx],
        }
        yield windows | {name: seeds[name][idx] for name in ("seed", "source_id")}

    def long_seeds(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the passage-length k-mers in the ``wanted`` ranges of each document's sorted ``blocks``."""
        (row, ranges), (block_row, blocks) = _flatten_structs(
            docs["wanted"]
        ), _flatten_structs(docs["blocks"])
        firsts, lasts = columns_to_numpy(ranges, "first", "last")
        range_idx, offset_in_range = expand_lengths(lasts - firsts + 1)
        row = row[range_idx]
        starts = firsts[range_idx] + offset_in_range
        data, offsets = flatten_bytes(blocks["words"])
        words = data.view(np.uint32)
        block_keys = block_row << 32 | blocks["block"].to_numpy()
        block_idx = np.searchsorted(block_keys, row << 32 | starts // _BLOCK_WORDS)
        positions = offsets[block_idx] // words.itemsize + starts % _BLOCK_WORDS
        seeds = ngram_hashes(splitmix64(words), self.min_words)[positions]
        yield {
            "seed": seeds.view(np.int64),
            "doc_id": docs["doc_id"].take(row),
            "start": starts,
        }

    @property
    def around_seeds(self) -> ContextSearch:
        """The final-pass search, with seeds short enough to fit between any distribution of edits."""
        min_matching = self.min_words * self.min_similarity
        min_unedited_run = math.ceil(
            round(min_matching / (self.min_words - min_matching + 1), 6)
        )
        return ContextSearch(
            self.min_words, self.min_similarity, min(self.seed_words, min_unedited_run)
        )

    def all_seeds(self, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """Yield every k-mer of the documents as a seed for the final pass."""
        seed_words = self.around_seeds.seed_words
        for docs, hashes, offsets in _iter_word_hashes(batch):
            row, start = expand_lengths(
                np.maximum(np.diff(offsets) - seed_words + 1, 0)
            )
            seeds = ngram_hashes(hashes, seed_words)[offsets[row] + start]
            yield seeds, docs["doc_id"].to_numpy()[row], start

    def marked_seeds(self, batch: pa.RecordBatch) -> Iterator[SeedOccurrences]:
        """Yield the ``crowded`` subset of ``all_seeds``, flagging those not yet covered by a passage."""
        return (
            _flag_crowded_seeds(*chunk, self.around_seeds.seed_words)
            for chunk in _iter_word_hashes(batch)
        )

    def stretches(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each document's ``wanted`` seeds grouped into regions, and its zero-padded word hashes."""
        seed_words = self.around_seeds.seed_words
        reach = self.around_seeds.reach
        for docs, hashes, offsets in _iter_word_hashes(batch):
            seeds, (lookup_row, lookup) = _flag_crowded_seeds(
                docs, hashes, offsets, seed_words
            ), _flatten_structs(docs["wanted"])
            row = _expand_ranges(docs["crowded"])[0]
            salt = splitmix64(np.arange(len(docs))).view(np.int64)
            lookup_keys = pa.array(lookup["seed"].to_numpy() + salt[lookup_row])
            lookup_idx = (
                pc.index_in(seeds.seed + salt[row], lookup_keys)
                .fill_null(-1)
                .to_numpy()
            )
            idx = np.flatnonzero(lookup_idx >= 0)
            key_names = ["family", "block", "blocks"]
            keys = np.array(
                [*columns_to_numpy(lookup.take(lookup_idx[idx]), *key_names), row[idx]]
            )
            order = np.lexsort(keys)
            idx, keys = idx[order], keys[:, order]

            starts = seeds.start[idx].astype(np.int32)
            region_starts = runs(
                *keys, np.cumsum(np.diff(starts, prepend=0) > 2 * reach)
            )[0]
            to_list_array = partial(
                pa.ListArray.from_arrays, np.append(region_starts, len(idx))
            )
            list_cols = map(
                to_list_array, (seeds.seed[idx], starts, seeds.unexplained[idx])
            )
            fields = [
                *lookup.take(lookup_idx[idx[region_starts]]).select(key_names).columns,
                *list_cols,
            ]
            regions = pa.StructArray.from_arrays(
                fields, [*key_names, "seeds", "starts", "unexplained"]
            )
            region_offsets = np.searchsorted(
                row[idx[region_starts]], np.arange(len(offsets))
            )
            words = np.split(hashes.astype(np.uint32).clip(1), offsets[1:-1])
            padding = bytes(reach * _WORD_BYTES)
            yield {
                "doc_id": docs["doc_id"],
                "words": [
                    b"".join([padding, doc_words, padding]) for doc_words in words
                ],
                "wanted": pa.ListArray.from_arrays(region_offsets, regions),
            }

    def extensions(self, regions: pa.RecordBatch) -> Iterator[Columns]:
        """Per tile, yield a passage for each uncovered seed that extends to match an earlier document."""
        context_search = self.around_seeds
        row = pc.list_parent_indices(regions["seeds"]).to_numpy()
        seeds, starts, is_uncovered = (
            regions[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("seeds", "starts", "unexplained")
        )
        columns = columns_to_numpy(regions, "doc_id", "block", "low", "high")
        doc_ids, block, low, high = (column[row] for column in columns)
        is_query = is_uncovered & (block == high)
        is_source = block == low
        tile = expand_lengths(runs(*columns_to_numpy(regions, *TILE_KEYS))[1])[0][row]
        data, offsets = flatten_bytes(regions["words"])
        words = data.view(np.uint32)
        width = context_search.seed_words + 2 * context_search.reach
        positions = (
            offsets[row] // words.itemsize + starts - starts[np.repeat(*runs(row))]
        )
        links = screen(
            context_search, words, positions, tile, doc_ids, starts, is_query, is_source
        )
        candidates = np.union1d(
            *links.between(np.flatnonzero(is_query), np.flatnonzero(is_source))
        )
        order = candidates[
            np.lexsort(
                [column[candidates] for column in (starts, doc_ids, seeds, tile)]
            )
        ]
        group_starts, group_sizes = runs(tile[order], seeds[order])
        for start, end in split_by_weight(group_sizes, _CONTEXT_ROWS):
            group = expand_lengths(group_sizes[start:end])[0]
            idx = order[group_starts[start] : group_starts[start] + len(group)]
            contexts = np.lib.stride_tricks.sliding_window_view(words, width)[
                positions[idx]
            ]
            chunk_links = links._replace(cluster=links.cluster[idx])
            source_args = is_source[idx], chunk_links.tested, chunk_links.untested
            matches = list(
                context_search.passages(
                    group, doc_ids[idx], is_query[idx], contexts, *source_args
                )
            )
            if matches:
                query_idx, source_idx, *relative_bounds, edits = np.array(matches).T
                query_idx = idx[query_idx]
                source_idx = idx[source_idx]
                bounds = (
                    starts[np.array([query_idx, query_idx, source_idx, source_idx])]
                    + relative_bounds
                )
                passages = doc_ids[query_idx], doc_ids[source_idx], *bounds, edits
                seed_cols = {
                    "seed_start": starts[query_idx],
                    "source_seed_start": starts[source_idx],
                }
                yield dict(zip([*_PAIR_KEYS, *Match._fields], passages)) | seed_cols

    def first_chains(self, shared_seeds: pa.RecordBatch) -> Iterator[Columns]:
        """Build the first-pass ``chains`` from a batch of ``find_shared_seeds`` output."""
        row, seeds = _unpack_shared_seeds(shared_seeds)
        columns = {name: seeds[name] for name in ("source_id", "start", "source_start")}
        seed_pairs = pa.record_batch(
            {"doc_id": shared_seeds["doc_id"].take(row)} | columns
        )
        seed_pairs = seed_pairs.filter(
            pc.greater(seed_pairs["doc_id"], seed_pairs["source_id"])
        )
        return self.chains(
            self.seed_words,
            seed_pairs.take(np.lexsort(columns_to_numpy(seed_pairs, *_PAIR_KEYS))),
        )

    def chains(self, seed_words: int, seed_pairs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each document pair's seed chains that are long enough to be part of a passage."""
        doc_ids, source_ids, *positions = columns_to_numpy(
            seed_pairs, *_PAIR_KEYS, "start", "source_start"
        )
        seeds, results = np.column_stack(positions), []
        is_exact = seed_words == self.min_words
        min_span = max(self.seed_words + 1, self.min_words - 2 * (self.seed_window - 1))
        starts, counts = runs(doc_ids, source_ids)
        min_start, max_start = (
            ufunc.reduceat(seeds[:, 0], starts) for ufunc in (np.minimum, np.maximum)
        )
        is_long_enough = is_exact | (max_start + seed_words - min_start >= min_span)
        for start, count in zip(
            starts[is_long_enough].tolist(), counts[is_long_enough].tolist()
        ):
            matches = merge_seeds(seeds[start : start + count].tolist(), seed_words)
            chains = collinear_chains(minimal_cover(matches) if is_exact else matches)
            for chain_idx, chain in enumerate(chains):
                first, last = chain[0], chain[-1]
                if is_exact or last.end - first.start >= min_span:
                    bounds = [
                        first.start,
                        last.end,
                        first.source_start,
                        last.source_end,
                    ]
                    packed = np.array(chain, np.int32).tobytes()
                    results.append(
                        (doc_ids[start], source_ids[start], chain_idx, bounds, packed)
                    )
        if results:
            yield dict(zip([*_PAIR_KEYS, "number", "bounds", "matches"], zip(*results)))

    def alignments(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Align each chain using its surrounding word ``blocks`` and yield the resulting passages."""
        results = []
        for row in map(pa.StructScalar.as_py, batch.to_struct_array()):
            words, origins = [], []
            for side in (0, 1):
                blocks = {
                    b["block"]: b["words"] for b in row["blocks"] if b["side"] == side
                }
                words.append(
                    np.frombuffer(b"".join(blocks.values()), np.uint32).tolist()
                )
                origins += [min(blocks) * _BLOCK_WORDS] * 2
            shift = np.array([*origins, 0])
            matches = (
                np.frombuffer(row["matches"], np.int32).reshape(-1, len(shift)) - shift
            )
            chain = list(map(Match._make, matches.tolist()))
            for passage in align_chain(
                chain, *words, self.min_words, self.min_similarity
            ):
                results.append(
                    (row["doc_id"], row["source_id"], *(shift + passage).tolist())
                )
        if results:
            yield dict(zip([*_PAIR_KEYS, *Match._fields], zip(*results)))


def _filter_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Keep seeds found in multiple documents, adding the first occurrence's ``source_id`` and position."""
    # A single decimal sorts like (doc_id, start) but, unlike a struct, allows hash aggregation.
    sort_key = expr("CAST(doc_id AS DECIMAL(19)) * 2147483648 + start")
    first_occurrences = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last"),
        F.min(sort_key).alias("at"),
    )
    first_occurrences = first_occurrences.filter("source_id < last").selectExpr(
        "seed", "source_id", "CAST(pmod(at, 2147483648) AS INT) AS source_start"
    )
    return skew_join(seeds, first_occurrences, ["seed"])


def _build_long_chains(shared_seeds: DataFrame, search: PassageSearch) -> DataFrame:
    seed_pairs = shared_seeds.filter("doc_id > source_id").select(
        *_PAIR_KEYS, "start", "source_start"
    )
    return map_groups(
        seed_pairs, _PAIR_KEYS, partial(search.chains, search.min_words), _CHAINS_SCHEMA
    )


def _explode_nearby_blocks(start: str, end: str, search: PassageSearch) -> Column:
    """Explode to one row per ``block`` within ``min_words`` of the given word range."""
    first_block = f"greatest({start} - {search.min_words}, 0) DIV {_BLOCK_WORDS}"
    last_block = f"({end} + {search.min_words}) DIV {_BLOCK_WORDS}"
    return expr(f"explode(sequence({first_block}, {last_block}))").alias("block")


def _get_required_blocks(chains: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the ``owner`` and ``block`` keys needed to align each ``side`` of each chain."""
    sides = chains.select("*", posexplode(array(*_PAIR_KEYS)).alias("side", "owner"))
    block = _explode_nearby_blocks("bounds[2 * side]", "bounds[2 * side + 1]", search)
    return sides.select(*_PAIR_KEYS, "number", "side", "owner", block)


def _build_word_blocks(
    texts: DataFrame, chains: DataFrame, windows: DataFrame, search: PassageSearch
) -> DataFrame:
    """Build blocks of hashed ``words`` around chains and from each document's first to last window."""
    window_bounds = windows.groupBy(col("doc_id").alias("owner")).agg(
        F.min("first").alias("first"),
        (F.max("last") + search.min_words).alias("beyond"),
    )
    required = _get_required_blocks(chains, search).select("owner", "block")
    required = required.unionByName(
        window_bounds.select("owner", _explode_nearby_blocks("first", "beyond", search))
    )
    blocks_by_doc = required.groupBy(col("owner").alias("doc_id"))
    blocks_by_doc = blocks_by_doc.agg(collect_set("block").alias("wanted"))
    return map_batches(
        join_by_id(texts, blocks_by_doc), _extract_blocks, _BLOCKS_SCHEMA
    )


def _aligned(chains: DataFrame, blocks: DataFrame, search: PassageSearch) -> DataFrame:
    sorted_blocks = sort_array(collect_list(struct("side", "block", "words"))).alias(
        "blocks"
    )
    chain_blocks = skew_join(
        _get_required_blocks(chains, search), blocks, ["owner", "block"]
    )
    joined = chains.join(
        chain_blocks.groupBy(*_PAIR_KEYS, "number").agg(sorted_blocks),
        [*_PAIR_KEYS, "number"],
    )
    return materialize(map_batches(joined, search.alignments, _PASSAGES_SCHEMA))


def _filter_uncovered_seeds(
    seeds: DataFrame, covered_spans: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Keep later seed occurrences whose word range is not contained in any of ``covered_spans``."""
    is_covered = exists(
        "removed_spans", lambda span: (span.start <= start) & (span.end >= end)
    )
    return with_spans(seeds.filter("doc_id > source_id"), covered_spans).filter(
        ~is_covered
    )


def _select_windows_to_recheck(
    blocks: DataFrame,
    windows: DataFrame,
    covered_spans: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Collect as ``wanted`` each document's windows whose seed has an uncovered occurrence anywhere."""
    uncovered = _filter_uncovered_seeds(
        windows, covered_spans, col("first"), col("last") + search.min_words
    )
    recheck_windows = skew_join(windows, uncovered.select("seed").distinct(), ["seed"])
    ranges = collect_set(struct("first", "last")).alias("wanted")
    sorted_blocks = sort_array(array_distinct(collect_list(struct("block", "words"))))
    blocks_by_doc = blocks.groupBy(col("owner").alias("doc_id")).agg(
        sorted_blocks.alias("blocks")
    )
    return join_by_id(blocks_by_doc, recheck_windows.groupBy("doc_id").agg(ranges))


def _find_missed_passages(
    blocks: DataFrame, windows: DataFrame, passages: DataFrame, search: PassageSearch
) -> DataFrame:
    """Find passages around exact duplicates that ``passages`` does not yet cover."""
    spark, start = blocks.sparkSession, col("start")
    with (
        staged(spark, merge_spans(passages)) as covered_spans,
        staged(
            spark, _select_windows_to_recheck(blocks, windows, covered_spans, search)
        ) as docs,
        staged(
            spark, map_batches(docs, search.long_seeds, _LONG_SEEDS_SCHEMA)
        ) as seeds,
    ):
        uncovered = _filter_uncovered_seeds(
            _filter_shared_seeds(seeds), covered_spans, start, start + search.min_words
        )
        with staged(spark, _build_long_chains(uncovered, search)) as chains:
            return _aligned(
                chains, docs.selectExpr("doc_id AS owner", "inline(blocks)"), search
            )


def _extend_wave_seeds(
    regions: DataFrame, wave: Wave, search: PassageSearch
) -> DataFrame:
    """Extend the seeds in one wave's tiles. Materializing frees the disk space used by the contexts."""
    context_search = search.around_seeds
    first_start = get("starts", 0)
    last_start = element_at("starts", -1)
    num_words = (
        last_start - first_start + context_search.seed_words + 2 * context_search.reach
    )
    words = col("words").substr(first_start * _WORD_BYTES + 1, num_words * _WORD_BYTES)
    contexts = wave.wanted(regions).selectExpr("doc_id", "words", "inline(wanted)")
    tiles = wave.in_tiles(contexts.withColumn("words", words))
    return materialize(
        map_groups(tiles, TILE_KEYS, search.extensions, _EXTENSIONS_SCHEMA)
    )


def _find_additional_passages(
    texts: DataFrame, text_bytes: int, passages: DataFrame, search: PassageSearch
) -> DataFrame:
    """Find passages by extending seeds not yet covered by ``passages`` against any earlier document."""
    spark = texts.sparkSession
    context_search = search.around_seeds
    context_bytes = (context_search.seed_words + 2 * context_search.reach) * _WORD_BYTES
    crowded = find_crowded_seeds(texts, search.all_seeds, text_bytes, context_search)
    with staged(spark, with_spans(crowded, merge_spans(passages))) as doc_spans:
        docs = texts.join(doc_spans.hint("merge"), "doc_id")
        seed_count = (
            doc_spans.agg(F.sum(total_span_length(col("crowded")))).first()[0] or 0
        )
        recheck_seeds = find_seeds_to_recheck(
            docs, search.marked_seeds, seed_count, search.block_seeds
        )
        with staged(spark, recheck_seeds) as staged_seeds:
            regions = map_batches(
                join_by_id(docs, staged_seeds), search.stretches, _REGIONS_SCHEMA
            )
            with staged(spark, regions) as staged_regions:
                waves = plan_waves(staged_regions, text_bytes // context_bytes)
                matches = reduce(
                    DataFrame.union,
                    [_extend_wave_seeds(staged_regions, w, search) for w in waves],
                )
    earliest = F.min(struct("source_id", "source_seed_start", *Match._fields)).alias(
        "first"
    )
    matches = (
        matches.groupBy("doc_id", "seed_start")
        .agg(earliest)
        .select("doc_id", "first.*")
    )
    return materialize(
        map_groups(
            matches,
            _PAIR_KEYS,
            _drop_redundant_passages,
            _PASSAGES_SCHEMA,
            Match._fields,
        )
    )


def _drop_ambiguous_ids(texts: DataFrame) -> DataFrame:
    """Drop rows with nulls and rows whose ``doc_id`` maps to more than one distinct text."""
    text_hash = xxhash64("text")
    conflict_flags = texts.groupBy("doc_id").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("varied")
    )
    ambiguous_ids = materialize(conflict_flags.filter("varied").select("doc_id"))
    return texts.dropna().join(broadcast_if_small(ambiguous_ids), "doc_id", "left_anti")


def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that duplicates a passage in a lower ``source_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based word offsets; ``edits`` and
    ``similarity`` measure how the two passages differ. Passages from different sources may overlap.
    Repeats within a document or between duplicate rows are not reported. Null, empty and short texts
    are skipped, as are rows that cannot be uniquely identified: those without a ``doc_id``, and
    different texts with the same ``doc_id``. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").dropna(subset="doc_id")
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(spark, df))

        valid_texts = _drop_ambiguous_ids(texts)
        text_bytes = valid_texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_buckets = text_bytes // (search.seed_window * SLICE_SIZE) + 1
        shared_seeds = stage(find_shared_seeds(valid_texts, search.seeds, num_buckets))
        chains = stage(
            map_batches(shared_seeds, search.first_chains, _CHAINS_SCHEMA).distinct()
        )
        windows = stage(
            map_batches(shared_seeds, search.possible_windows, _WINDOWS_SCHEMA)
        )
        blocks = stage(_build_word_blocks(texts, chains, windows, search))
        fuzzy_passages = _aligned(chains, blocks, search)
        passages = fuzzy_passages.unionByName(
            _find_missed_passages(blocks, windows, fuzzy_passages, search)
        )
    passages = passages.unionByName(
        _find_additional_passages(valid_texts, text_bytes, passages, search)
    )
    similarity = expr("1 - edits / greatest(end - start, source_end - source_start)")
    return passages.distinct().withColumn("similarity", similarity)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: pa.Scalar, removed_spans: pa.Scalar) -> bytes:
        if not text.is_valid:
            return b""
        data = text.as_buffer().to_pybytes()
        offsets = np.append(find_word_offsets(data)[0], len(data))
        offsets[0] = 0
        remaining_ranges = iter_parts_outside_spans(
            range(len(offsets) - 1), removed_spans.as_py()
        )
        return b"".join(
            data[offsets[word_range.start] : offsets[word_range.stop]]
            for word_range in remaining_ranges
        )

    return pa.array(map(remove_spans, texts, spans), pa.string(), size=len(texts))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages returned by ``find_passages``, keeping their first occurrences.

    ``removed_spans`` lists the removed word ranges, each including its trailing whitespace. No rows
    are dropped, and null texts remain null. Other columns are preserved, but an existing
    ``removed_spans`` column is replaced.
    """
    remove_spans_udf = arrow_udf(_remove_word_spans, "string")
    deduplicated_text = apply_if_has_spans(
        remove_spans_udf, col("text"), col("removed_spans")
    )
    return with_spans(docs, merge_spans(passages)).withColumn("text", deduplicated_text)
