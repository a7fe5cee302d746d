"""SentencePiece encoding and decoding of text columns, without a shuffle.

Each task pre-tokenizes its texts into words with space markers, tokenizes only the distinct words
that are not cached yet, and assembles the documents from their token ids. The ``sentencepiece``
package is used only for the model's text normalization.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.batches import flatten_bytes, value_lengths, sliced_udf
from fleetlens.llm.piece_model import SPACE_MARKER, NORMAL, UNKNOWN, PieceModel
from fleetlens.llm.viterbi import WordTokenizer

_SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20

# Map Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs that span a character boundary and occur in no piece."""
    split_table = np.arange(1 << 16) & 0xC0 != 0x80
    pieces = b"\xff".join(piece.encode() for piece in model.ids())
    split_table[_byte_pairs(np.frombuffer(pieces, np.uint8))] = False
    return split_table


def _pretokenize(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words with each text's offset into them.

    A word starts at each run of space markers and at any other position that no piece can span.
    This separates most punctuation from the words, which leaves far fewer distinct words.
    """
    data, text_offsets = flatten_bytes(texts)
    first, second, third = SPACE_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table[_byte_pairs(data)]
    is_boundary[markers[np.diff(markers, prepend=-3) != 3]] = is_boundary[
        text_offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_offsets)


def _empty_word_cache() -> dict[str, pa.Array]:
    return {
        "words": pa.array([], pa.large_string()),
        "ids": pa.array([], pa.list_(pa.int32())),
    }


class _Encoder:
    """Encodes batches of texts, sharing a bounded cache of tokenized words across batches."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.breaks = _build_split_table(model)
        # Each Python worker keeps its copy of a broadcast value across tasks and evicts it when
        # running unrelated work, so words tokenized by one task stay cached for the next.
        self.known = SparkSession.active().sparkContext.broadcast(_empty_word_cache())

    @cached_property
    def splitter(self) -> WordTokenizer:
        return WordTokenizer(self.model)

    @cached_property
    def normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.serialized)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache = self.known.value
        if sum(column.nbytes for column in cache.values()) > _MAX_CACHE_BYTES:
            cache.update(_empty_word_cache())
        batch_indices = (
            pc.index_in(cache["words"], distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(cache["words"]) + np.arange(len(misses))
        words = distinct_words.take(misses)
        ids = pa.array(
            list(self.splitter.split_sorted(words.to_pylist())), cache["ids"].type
        )
        new_entries = {"words": words, "ids": ids}
        cache.update(
            {
                name: pa.concat_arrays([cache[name], new_entries[name]])
                for name in new_entries
            }
        )
        return cache["ids"].take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self.normalizer.normalize(text or "") for text in texts.to_pylist()
        ]
        words, word_offsets = _pretokenize(
            pa.array(normalized, pa.large_string()), self.breaks
        )
        words = words.dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        ids = ids_per_word.flatten().to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[word_offsets]
        if not self.splitter.byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into one token.
            unknown_indices = np.flatnonzero(ids == self.splitter.unknown_id)
            duplicates = np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
            )
            ids = np.delete(ids, duplicates)
            offsets = offsets - np.searchsorted(duplicates, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )


class _Decoder:
    """Decodes batches of token id lists using a lookup table."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        self.count = len(surfaces)
        self.unknown_id = model.types.index(UNKNOWN)
        strip_leading_space = model.adds_prefix or model.trims_spaces
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and type_ == NORMAL
                else surface
            )
            for surface, type_ in zip(surfaces, model.types)
        ]
        # The second half of the table holds each piece as decoded at the start of a text.
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.opens = np.array(
            list(map(bool, initial_surfaces if model.trims_spaces else surfaces))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        counts = value_lengths(id_lists)
        ids = np.where((ids >= 0) & (ids < self.count), ids, self.unknown_id)
        offsets = np.append(0, np.cumsum(counts))
        nonempty_cumsum = np.append(0, np.cumsum(self.opens[ids], dtype=np.int32))
        ids[
            nonempty_cumsum[:-1] == np.repeat(nonempty_cumsum[offsets[:-1]], counts)
        ] += self.count
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        byte_offsets, view = byte_offsets[offsets].tolist(), memoryview(data)
        texts = [
            _decode_utf8(view[start:end])
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8(encoded: memoryview) -> str:
    try:
        return str(encoded, "utf-8")
    except UnicodeDecodeError:
        return str(encoded, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text as SentencePiece token ids, without BOS or EOS. Nulls are preserved."""
    return sliced_udf(_Encoder(model).encode, "array<int>", _SLICE_BYTES)(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids are dropped, null and out-of-vocabulary ids decode as the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    return sliced_udf(_Decoder(model).decode, "string")(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns for the full text of each document.

    Empty text yields an empty array; null text yields null ``token_ids`` and 0 tokens. Rows are
    encoded independently, so document ids may be null or duplicated. Existing columns with the
    output names are overwritten, and all others are preserved.
    """
    encoded = docs.withColumn("token_ids", encode(col("text"), model))
    return encoded.withColumn("n_tokens", coalesce(array_size("token_ids"), lit(0)))
