"""Tokenize a batch of words with a single Viterbi pass over their prefix trie.

The forward state after a character (the best score and the last piece on that path) depends only
on the prefix so far. Sorted words are the leaves of a trie in depth-first order, so each word
reuses the states of its common prefix with the previous word and computes only the rest.

In a unigram model, a path's score is the sum of its piece scores. BPE has no additive score, but
its result is the unique path on which every adjacent pair, encoded on its own, yields the same two
pieces. The same pass therefore finds it by scoring such pairs 0 and all others negative infinity.
"""

import math
from collections.abc import Container, Iterable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np

from fleetlens.llm.piece_model import BPE, UNKNOWN, PieceModel

_UNKNOWN_PENALTY = 10
_CACHE_SIZE = 1 << 16

# Forward state after a character: the best score, the last piece on that path, and the longest
# suffix of the text so far that is a prefix of some piece.
_State = tuple[float, str, str]


def _match_suffix_pieces(
    pieces: Container, beginnings: Container, tail: str
) -> tuple[str, list[str]]:
    """Return the longest suffix that can start a piece, and the suffix pieces, longest first."""
    suffixes = [
        tail[start:] for start in range(len(tail) - 1) if tail[start:] in beginnings
    ]
    return [*suffixes, tail[-1]][0], [
        *(piece for piece in suffixes if piece in pieces),
        tail[-1],
    ]


def _is_valid_bpe_pair(scores: Mapping[str, float], before: str, piece: str) -> bool:
    """Return whether BPE reproduces the two pieces, merging by best score, leftmost on ties."""
    symbols = list(before + piece)
    merge_scores = [scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])]
    while merge_scores and (best_score := max(merge_scores)) > -math.inf:
        pos = merge_scores.index(best_score)
        symbols[pos] += symbols.pop(pos + 1)
        del merge_scores[pos]
        if pos:
            merge_scores[pos - 1] = scores.get(
                symbols[pos - 1] + symbols[pos], -math.inf
            )
        if pos < len(merge_scores):
            merge_scores[pos] = scores.get(symbols[pos] + symbols[pos + 1], -math.inf)
    return symbols == ([before, piece] if before else [piece])


class WordTokenizer:
    """Encodes boundary-marked words exactly as SentencePiece does."""

    def __init__(self, model: PieceModel) -> None:
        self.ids = model.ids()
        self.byte_ids = model.byte_ids()
        self.unknown_id = model.types.index(UNKNOWN)
        prefixes = {piece[: end + 1] for piece in self.ids for end in range(len(piece))}
        self.is_bpe = model.kind == BPE
        # Sum unigram scores in single precision so that near ties resolve as in SentencePiece.
        score_type = float if self.is_bpe else np.float32
        self.scores = {
            piece: score_type(model.scores[i]) for piece, i in self.ids.items()
        }
        self.unknown_score = min(self.scores.values(), default=0) - _UNKNOWN_PENALTY
        self.endings = lru_cache(_CACHE_SIZE)(
            partial(_match_suffix_pieces, self.ids, prefixes)
        )
        self.may_follow = lru_cache(_CACHE_SIZE)(
            partial(_is_valid_bpe_pair, self.scores)
        )

    def _advance(self, states: list[_State], character: str) -> _State:
        """Return the state after one more character, breaking ties by the longer piece."""
        suffix, pieces = self.endings(states[-1][2] + character)
        best = -math.inf, character, suffix
        for piece in pieces:
            score, prev_piece, _ = states[-len(piece)]
            if not self.is_bpe:
                score += self.scores.get(piece, self.unknown_score)
                best = (score, piece, suffix) if score > best[0] else best
            elif len(piece) == 1 or self.may_follow(prev_piece, piece):
                # BPE has exactly one valid path, so return on the first match.
                return score, piece, suffix
        return best

    def _backtrack(self, states: list[_State]) -> list[int]:
        ids, end = [], len(states) - 1
        while end:
            piece = states[end][1]
            if piece in self.ids or not self.byte_ids:
                ids.append(self.ids.get(piece, self.unknown_id))
            else:
                ids += [self.byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def split_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Any order works, but sorted input maximizes prefix reuse."""
        states, prev_word = [(0.0, "", "")], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :]
            for character in word[prefix_len:]:
                states.append(self._advance(states, character))
            prev_word = word
            yield self._backtrack(states)
