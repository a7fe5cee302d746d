"""Word tokenization and hashing, with words delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from fleetlens.llm.arrays import expand_lengths, splitmix64
from fleetlens.llm.batches import flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_CACHE_SIZE = 1 << 14


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded against ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        words = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, with each word's ``text`` index and the ``counts`` per text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.greater(pc.binary_length(token_lists.flatten()), 0)
    words = token_lists.flatten().filter(non_empty).dictionary_encode()
    text_idx = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    counts = np.bincount(text_idx, minlength=len(texts))
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy().astype(np.int64), text_idx, counts
    )


def find_word_offsets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in a UTF-8 text."""
    values = np.frombuffer(data, np.uint8)
    is_space = np.ones(len(data) + 2, bool)
    np.logical_or(values == 0x20, values - 0x09 <= 0x0D - 0x09, out=is_space[1:-1])
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


class Spellings(NamedTuple):
    """The lowercased words of a batch of texts as byte ranges, with the ``counts`` per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        """Lowercase and tokenize the texts, treating null as empty."""
        values, offsets = flatten_bytes(pc.utf8_lower(texts))
        data = b" ".join([*np.split(values, offsets[1:-1]), b" " * 7])
        starts, ends = find_word_offsets(data)
        counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        return cls(data, starts, ends, counts)

    def keys(self) -> np.ndarray:
        """Return a 64-bit key per word that distinguishes words like ``hashes`` but is faster."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            """Hash up to eight bytes at each offset with the word's ``remaining`` byte count."""
            shift = np.maximum(64 - 8 * remaining, 0).view(np.uint64)
            return splitmix64(
                (chunks[offsets] << shift)
                + remaining.view(np.uint64) * 0xD6E8FEB86659FD93
            )

        keys = [np.zeros(0, np.uint64)]
        for batch_start in range(0, len(self.starts), _WORD_CACHE_SIZE):
            starts = self.starts[batch_start : batch_start + _WORD_CACHE_SIZE]
            lengths = self.ends[batch_start : batch_start + _WORD_CACHE_SIZE] - starts
            keys.append(hash_chunks(starts, lengths))
            long_words = np.flatnonzero(lengths > 8)
            word, chunk_idx = expand_lengths(lengths[long_words] - 1 >> 3)
            word, offset = long_words[word], 8 * chunk_idx + 8
            np.add.at(
                keys[-1],
                word,
                hash_chunks(starts[word] + offset, lengths[word] - offset),
            )
        return np.concatenate(keys)

    def hashes(self) -> np.ndarray:
        """Return the same hashes as ``TokenizedTexts.hashes``."""
        encoded = pa.array(self.keys()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        word_idx = np.empty(len(encoded.dictionary), np.intp)
        word_idx[codes] = np.arange(len(codes))
        bounds = zip(self.starts[word_idx].tolist(), self.ends[word_idx].tolist())
        data = self.data
        words = [data[start:end] for start, end in bounds]
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(word_idx)
        )[codes]
