"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the substring of a
fixed shorter length with the smallest hash. Equal windows have equal anchors at equal offsets.
Consecutive windows that share an anchor form a *segment*. Only suffixes at anchors need sorting, and
only against those with the same anchor, which partitions the suffix array into independent buckets:

1. Count anchors by hash and drop those that occur once. This step shuffles no text.
2. Shuffle the segments of the remaining anchors to their anchor's bucket.
3. In each bucket, sort the suffixes that start at the anchor and the reversed prefixes that end
   there. Two windows are equal if their prefixes and suffixes both match in the sorted arrays.

An oversized bucket is salted into parts. Each part resolves its own duplicates and forwards one
occurrence of every distinct window to another pass, whose longer anchors are more selective. The
result is exact regardless of bucket size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import minimizers, runs
from fleetlens.llm.batches import (
    Columns,
    flatten_bytes,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from fleetlens.llm.spans import (
    total_span_length,
    apply_if_has_spans,
    merge_spans,
    iter_parts_outside_spans,
    with_spans,
)
from fleetlens.llm.suffix_sort import Polynomial, substrings_equal, sort_suffixes
from fleetlens.operators.joins import skew_join
from fleetlens.sources.scratch import materialize, staged

# At 1,024 bytes or more, some strings have polynomial hashes that collide modulo 2**64 in every base.
MAX_WINDOW_BYTES = 1000

_WINDOWS_PER_BATCH = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 13
_TEXT_KEYS = ["doc_id", "version"]
_PIECE_KEYS = [*_TEXT_KEYS, "origin"]
_BUCKET_KEYS = ["anchor", "part"]
_WHOLE_BUCKET = -1

# ``version`` is a hash of the full text that distinguishes different texts with the same ID.
# ``origin`` is a piece's byte offset in its document; ``lead`` is the anchor's offset in its segment.
_TEXT_KEY_SCHEMA = "doc_id long, version long"
_ANCHORS_SCHEMA = f"{_TEXT_KEY_SCHEMA}, anchor long, origin int, start int, size int, lead int, run_end int"
_SEGMENTS_SCHEMA = (
    f"{_TEXT_KEY_SCHEMA}, anchor long, part long, start int, lead int, data binary"
)
_MATCHES_SCHEMA = f"{_TEXT_KEY_SCHEMA}, start int, end int, unsettled binary"


def _take_text_keys(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in _TEXT_KEYS}


class _AnchorPass:
    """Executor-side logic for one pass with a fixed anchor length."""

    def __init__(self, window_bytes: int, pass_index: int) -> None:
        self.window = window_bytes
        self.anchor_bytes = max(
            1, min(window_bytes, window_bytes * (1 + 3 * pass_index) // 5)
        )
        self.polynomial = Polynomial.seeded(pass_index)

    def anchors(self, pieces: pa.RecordBatch) -> Iterator[Columns]:
        """Yield one row per segment, collapsing runs of identical segments (as in periodic text)."""
        all_bytes, offsets = flatten_bytes(pieces["data"])
        (origins,) = columns_to_numpy(pieces, "origin")
        boundaries = np.concatenate([offsets, offsets - self.window + 1])
        for base in range(0, len(all_bytes) - self.window + 1, _WINDOWS_PER_BATCH):
            data = all_bytes[base : base + _WINDOWS_PER_BATCH + self.window - 1]
            hashes = self.polynomial.sliding(data, self.anchor_bytes)
            anchor_pos = minimizers(hashes, self.window - self.anchor_bytes + 1)
            batch_boundaries = (
                boundaries[(boundaries > base) & (boundaries < base + len(anchor_pos))]
                - base
            )
            starts = np.union1d(runs(anchor_pos)[0], batch_boundaries)
            sizes = np.diff(starts, append=len(anchor_pos)) + self.window - 1
            piece_idx = np.searchsorted(offsets, base + starts, "right") - 1
            within_piece = base + starts + sizes <= offsets[piece_idx + 1]
            starts = starts[within_piece]
            sizes = sizes[within_piece]
            piece_idx = piece_idx[within_piece]
            anchors = hashes[anchor_pos[starts]].view(np.int64)

            is_new = np.zeros(len(starts), bool)
            is_new[runs(anchors, sizes, piece_idx)[0]] = True
            candidates = np.flatnonzero(~is_new)
            is_new[candidates] = ~substrings_equal(
                data, starts[candidates - 1], starts[candidates], sizes[candidates]
            )
            run_starts, run_lengths = runs(np.cumsum(is_new))
            doc_offsets = base + starts - offsets[piece_idx] + origins[piece_idx]
            yield {
                **_take_text_keys(pieces, piece_idx[run_starts]),
                "anchor": anchors[run_starts],
                "origin": origins[piece_idx[run_starts]],
                "start": doc_offsets[run_starts],
                "size": sizes[run_starts],
                "lead": (anchor_pos[starts] - starts)[run_starts],
                "run_end": pa.array(
                    (doc_offsets + sizes)[run_starts + run_lengths - 1],
                    mask=run_lengths == 1,
                ),
            }

    def findings(self, segments: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each segment's repeated span, then the bytes that salted buckets forward to the next pass."""
        data, offsets = flatten_bytes(segments["data"])
        starts, leads, parts = columns_to_numpy(segments, "start", "lead", "part")
        is_repeated, is_first = self._judge(
            data, offsets, leads, columns_to_numpy(segments, *_BUCKET_KEYS)
        )
        is_forwarded = is_first & (parts != _WHOLE_BUCKET)
        for window_mask, include_bytes in ((is_repeated, False), (is_forwarded, True)):
            rows = np.flatnonzero(window_mask.any(axis=0))
            span_starts = (
                leads - len(window_mask) + 1 + window_mask[::-1].argmax(axis=0)
            )[rows]
            span_ends = (leads - window_mask.argmax(axis=0))[rows] + self.window
            yield {
                **_take_text_keys(segments, rows),
                "start": starts[rows] + span_starts,
                "end": starts[rows] + span_ends,
                "unsettled": (
                    _substrings(
                        data, offsets[rows] + span_starts, offsets[rows] + span_ends
                    )
                    if include_bytes
                    else pa.nulls(len(rows), pa.binary())
                ),
            }

    def _judge(self, data, offsets, leads, buckets) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of repeated windows and of first occurrences, indexed by ``[lead, segment]``."""
        bucket_sizes = runs(*buckets)[1]
        anchor_pos = offsets[:-1] + leads
        suffixes = sort_suffixes(
            data, anchor_pos, offsets[1:], bucket_sizes, self.polynomial
        )
        reversed_bounds = len(data) - anchor_pos, len(data) - offsets[:-1]
        prefixes = sort_suffixes(
            data[::-1], *reversed_bounds, bucket_sizes, self.polynomial
        )
        is_repeated, is_first = np.zeros((2, leads.max() + 1, len(leads)), bool)
        for lead in range(len(is_repeated)):
            rows = np.flatnonzero(
                (leads >= lead) & (anchor_pos - lead + self.window <= offsets[1:])
            )
            class_ids = (
                prefixes.classes(lead)[rows] << 32
                | suffixes.classes(self.window - lead)[rows]
            )
            order = np.argsort(class_ids, kind="stable")
            run_starts, run_lengths = runs(class_ids[order])
            is_repeated[lead, rows[order]] = np.repeat(run_lengths > 1, run_lengths)
            is_first[lead, rows[order[run_starts]]] = True
        return is_repeated, is_first


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        view[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _extract_segments(pieces: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = flatten_bytes(pieces["data"])
    piece_idx = pc.list_parent_indices(pieces["wanted"]).to_numpy()
    (origins,) = columns_to_numpy(pieces, "origin")
    segments = pa.RecordBatch.from_struct_array(pieces["wanted"].flatten())
    anchors, parts, starts, sizes, leads = columns_to_numpy(
        segments, *_BUCKET_KEYS, "start", "size", "lead"
    )
    positions = offsets[piece_idx] + starts - origins[piece_idx]
    for batch_start in range(0, len(positions), _SEGMENTS_PER_BATCH):
        rows = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
        yield {
            **_take_text_keys(pieces, piece_idx[rows]),
            "anchor": anchors[rows],
            "part": parts[rows],
            "start": starts[rows],
            "lead": leads[rows],
            "data": _substrings(data, positions[rows], positions[rows] + sizes[rows]),
        }


def _find_shared_segments(anchors: DataFrame, bucket_rows: int) -> DataFrame:
    """Collect each piece's segments whose anchor occurs more than once, with their bucket keys."""
    counts = anchors.groupBy("anchor").count().filter("count > 1")
    salt = pmod(xxhash64(*_TEXT_KEYS, "start"), ceil(col("count") / bucket_rows))
    part = when(col("count") > bucket_rows, salt).otherwise(_WHOLE_BUCKET)
    segment = struct("anchor", part.alias("part"), "start", "size", "lead")
    shared = skew_join(anchors, counts, ["anchor"])
    return shared.groupBy(*_PIECE_KEYS).agg(collect_set(segment).alias("wanted"))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = 2048
) -> DataFrame:
    """Add a ``removed_spans`` column with the byte ranges covered by repeated strings.

    A string is repeated if it has at least ``min_bytes`` bytes of UTF-8 and also starts at another
    position, in the same document or a different one. Occurrences may overlap, and all of them are
    covered. Duplicate rows count as repeats of each other, and different texts with the same
    ``doc_id`` each get their own spans. Null, empty and shorter texts, and rows without a ``doc_id``,
    are not matched and get no spans. Other columns are preserved, but an existing ``removed_spans``
    column is replaced.

    ``bucket_rows`` is the approximate maximum number of suffixes sorted together. It does not affect
    the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES or bucket_rows < 2:
        raise ValueError(
            f"min_bytes must be 1 to {MAX_WINDOW_BYTES}, and bucket_rows at least 2"
        )
    spark = docs.sparkSession
    docs = docs.drop("removed_spans")
    span_dfs = []
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    pieces = keyed_docs.filter(col("doc_id").isNotNull()).select(
        *_TEXT_KEYS,
        lit(0).alias("origin"),
        col("row.text").cast("binary").alias("data"),
    )
    while not span_dfs or not pieces.isEmpty():
        anchor_pass = _AnchorPass(min_bytes, len(span_dfs))
        with (
            staged(
                spark, map_batches(pieces, anchor_pass.anchors, _ANCHORS_SCHEMA)
            ) as anchors,
            staged(
                spark, _find_shared_segments(anchors, bucket_rows)
            ) as shared_segments,
        ):
            segments = map_batches(
                pieces.join(shared_segments, _PIECE_KEYS),
                _extract_segments,
                _SEGMENTS_SCHEMA,
            )
            matches = map_groups(
                segments,
                _BUCKET_KEYS,
                anchor_pass.findings,
                _MATCHES_SCHEMA,
                [*_TEXT_KEYS, "start"],
            )
            periodic_spans = anchors.select(
                *_TEXT_KEYS, "start", col("run_end").alias("end")
            ).dropna()
            matches = materialize(
                matches.unionByName(periodic_spans, allowMissingColumns=True)
            )
        span_dfs.append(matches.filter(col("unsettled").isNull()))
        pieces = matches.selectExpr(
            *_TEXT_KEYS, "start AS origin", "unsettled AS data"
        ).dropna()
    merged_spans = merge_spans(reduce(DataFrame.unionByName, span_dfs), _TEXT_KEYS)
    return with_spans(keyed_docs, merged_spans).select("row.*", "removed_spans")


def _iter_remaining_parts(
    texts: pa.Array, spans: pa.Array
) -> Iterator[Iterator[bytes]]:
    for text, text_spans in zip(texts.cast(pa.large_binary()), spans):
        yield iter_parts_outside_spans(text.as_py() or b"", text_spans.as_py())


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans, which may not be valid UTF-8. Null is treated as empty."""

    def remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_remaining_parts(texts, removed_spans)),
            pa.binary(),
            size=len(texts),
        )

    text_bytes = coalesce(text, lit("")).cast("binary")
    return apply_if_has_spans(arrow_udf(remove_spans, "binary"), text_bytes, spans)


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text outside the spans, dropping characters split by a span. Nulls are preserved."""

    def remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        remaining_parts = _iter_remaining_parts(texts, removed_spans)
        decoded = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remaining_parts
        )
        return pa.array(decoded, pa.string(), size=len(texts))

    return apply_if_has_spans(arrow_udf(remove_spans, "string"), text, spans)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, drop_emptied: bool = False
) -> DataFrame:
    """Return the rows of ``find_repeated_spans`` with the spans removed from ``text``.

    If ``drop_emptied`` is set, documents that consist entirely of repeated spans are dropped.
    """
    annotated = find_repeated_spans(docs, min_bytes)
    spans = col("removed_spans")
    if drop_emptied:
        annotated = annotated.filter(
            (size(spans) == 0) | (total_span_length(spans) < octet_length("text"))
        )
    return annotated.withColumn("text", text_outside_spans(col("text"), spans))
