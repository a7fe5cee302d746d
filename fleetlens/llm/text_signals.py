"""Inputs to the text quality classifier: labeling function votes and hashed features.

The signals are language-agnostic, but assume that words are separated by whitespace.
"""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import ngram_hashes, runs, splitmix64, pack_positions
from fleetlens.llm.label_model import ABSTAIN, BAD, GOOD
from fleetlens.llm.linear import SparseRows
from fleetlens.llm.words import split_words

FEATURE_BITS = 18

# Punctuation that can directly precede or follow a word in ordinary prose.
_PUNCTUATION = ".,;:!?¡¿'\"()[]«»„“”‘’…"

_LOWER, _TITLE, _CAPITALS, _MIXED, _NUMBER, _CLUTTERED, _SYMBOLS = range(7)


class TextProfile:
    """Per-word features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.counts, self.hashes = self.words.counts, self.words.hashes()
        vocabulary = self.words.vocabulary
        stripped = pc.utf8_trim(vocabulary, _PUNCTUATION)
        lengths = pc.utf8_length(stripped).to_numpy()
        punctuation_counts = pc.utf8_length(vocabulary).to_numpy() - lengths
        self.kind = _classify_words(stripped, lengths)[self.words.codes]
        self.letters = np.minimum(lengths, 255).astype(np.uint8)[self.words.codes]
        self.marks = np.minimum(punctuation_counts, 2).astype(np.uint8)[
            self.words.codes
        ]
        salted_hashes = self.hashes + splitmix64(np.arange(len(texts)))[self.words.text]
        self.stutters = np.append(False, salted_hashes[1:] == salted_hashes[:-1])[
            : len(salted_hashes)
        ]
        self.own_hashes = salted_hashes

    @cached_property
    def known_word(self) -> np.ndarray:
        """Whether each word occurred earlier in the same text."""
        return _flag_repeated_hashes(self.own_hashes)

    @cached_property
    def known_phrase(self) -> np.ndarray:
        """Whether the trigram starting at each word occurred earlier in the same text."""
        is_repeat = _flag_repeated_hashes(ngram_hashes(self.own_hashes, 3))
        return np.pad(is_repeat, (0, len(self.hashes) - len(is_repeat)))

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``."""
        match_counts = np.bincount(self.words.text[mask], minlength=len(self.counts))
        return match_counts / np.maximum(self.counts, 1)

    def variety(self) -> np.ndarray:
        """Return each text's lexical diversity as a smoothed log type-token ratio."""
        distinct_counts = self.share(~self.known_word) * self.counts
        return np.log1p(distinct_counts) / np.log1p(np.maximum(self.counts, 1))


def _classify_words(stripped: pa.Array, lengths: np.ndarray) -> np.ndarray:
    def evaluate(
        predicate: Callable, words: pa.Array = stripped, *options: str
    ) -> np.ndarray:
        return predicate(words, *options).to_numpy(zero_copy_only=False)

    is_all_caps = evaluate(pc.utf8_is_upper) & (lengths > 1)
    kinds = np.select(
        [is_all_caps, evaluate(pc.utf8_is_title)], [_CAPITALS, _TITLE], _LOWER
    )
    non_alpha = np.flatnonzero(~evaluate(pc.utf8_is_alpha))
    patterns = [r"^[^\pL\pN]*$", r"[^\pL\pM\pN]{3}|[^\pL\pM\pN]{2}$", r"^\PL*$"]
    matches = [
        evaluate(pc.match_substring_regex, stripped.take(non_alpha), pattern)
        for pattern in patterns
    ]
    kinds[non_alpha] = np.select(matches, [_SYMBOLS, _CLUTTERED, _NUMBER], _MIXED)
    return kinds.astype(np.uint8)


def _flag_repeated_hashes(hashes: np.ndarray) -> np.ndarray:
    position_bits = len(hashes).bit_length()
    sorted_keys = np.sort(pack_positions(hashes, position_bits))
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[
        sorted_keys[runs(sorted_keys >> position_bits)[0]] & (1 << position_bits) - 1
    ] = False
    return is_repeat


class LabelingFunction(NamedTuple):
    """A heuristic that votes on text quality by thresholding a metric.

    Votes ``GOOD`` if ``measure`` is at ``good`` or better, and ``BAD`` if at ``bad`` or worse.
    """

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good: float
    bad: float
    min_words: int = 8

    def votes(self, profile: TextProfile) -> np.ndarray:
        """Return one vote per text, abstaining between the thresholds or below ``min_words``."""
        badness = (self.measure(profile) - self.good) / (self.bad - self.good)
        conditions = [profile.counts < self.min_words, badness <= 0, badness >= 1]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


def _is_plain_word(profile: TextProfile) -> np.ndarray:
    return (profile.kind <= _TITLE) & (profile.marks < 2)


def _is_running_prose(profile: TextProfile) -> np.ndarray:
    is_prose = _is_plain_word(profile) & ~profile.known_phrase
    return (
        is_prose
        & np.append(is_prose[1:] | (np.diff(profile.words.text) > 0), True)[
            : len(is_prose)
        ]
    )


# Each kind of low-quality text triggers several of these functions. That overlap is what allows
# their accuracies to be estimated.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "plain_words", lambda p: p.share(_is_plain_word(p)), good=0.8, bad=0.6
    ),
    LabelingFunction(
        "running_prose", lambda p: p.share(_is_running_prose(p)), good=0.6, bad=0.3
    ),
    LabelingFunction(
        "function_words",
        lambda p: p.share(_is_plain_word(p) & (p.letters <= 3)),
        0.2,
        0.08,
        30,
    ),
    LabelingFunction(
        "symbols", lambda p: p.share((p.kind >= _CLUTTERED) | (p.marks > 1)), 0.15, 0.35
    ),
    LabelingFunction(
        "letterless",
        lambda p: p.share(np.isin(p.kind, [_SYMBOLS, _NUMBER])),
        0.15,
        0.35,
    ),
    LabelingFunction(
        "shouting", lambda p: p.share(p.kind == _CAPITALS), good=0.15, bad=0.5
    ),
    LabelingFunction("stuttering", lambda p: p.share(p.stutters), good=0.1, bad=0.35),
    LabelingFunction(
        "repeated_phrases", lambda p: p.share(p.known_phrase), good=0.3, bad=0.65
    ),
    LabelingFunction("vocabulary", TextProfile.variety, good=0.8, bad=0.7),
)


def encode_vote_patterns(profile: TextProfile) -> np.ndarray:
    """Encode each text's votes as a base-3 integer, with the first vote as the lowest digit."""
    return sum(
        3**i * labeling_fn.votes(profile)
        for i, labeling_fn in enumerate(LABELING_FUNCTIONS)
    )


def decode_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    """Decode patterns into a vote matrix indexed by pattern and labeling function."""
    return patterns[:, None] // 3 ** np.arange(len(LABELING_FUNCTIONS)) % 3


def hashed_text_features(profile: TextProfile) -> SparseRows:
    """Return hashed square-root counts of words, word shapes and shape bigrams, L2-normalized.

    A shape encodes a word's kind, length bucket and punctuation count, and whether it starts a
    repeated trigram or repeats the previous word.
    """
    shapes = profile.kind.astype(np.uint16)
    length_bucket = (profile.letters > 3).astype(np.uint8) + (profile.letters > 15)
    for field in (
        length_bucket,
        profile.marks,
        profile.known_phrase + 2 * profile.stutters.view(np.uint8),
    ):
        shapes = shapes << 2 | field
    text_idx = profile.words.text
    prev_shapes = np.append(0, np.where(np.diff(text_idx) == 0, shapes[:-1] + 1, 0))[
        : len(text_idx)
    ]
    feature_hashes = [
        profile.hashes,
        splitmix64(shapes),
        splitmix64((prev_shapes + 1) << 16 | shapes),
    ]
    row_prefix = text_idx.astype(np.uint64) << FEATURE_BITS
    keys = np.concatenate(
        [row_prefix | hashes >> 64 - FEATURE_BITS for hashes in feature_hashes]
    )
    counts = SparseRows.counted(keys, len(profile.counts), FEATURE_BITS)
    return counts.normalized(np.sqrt(counts.values))
