"""Chain the matches between two word sequences, and align the chains into passages."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

GAP_COST = 0.05

# X-drop extension: a match scores +1 and an edit -2. Paths are pruned once they fall more than
# _DROP_OFF below the best score.
_EDIT_LOSS = 2
_DROP_OFF = 24


class Match(NamedTuple):
    """A word span in a text aligned to a span in its source, with ``edits`` edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def size(self) -> int:
        """Length of the longer span, in words."""
        return max(self.end - self.start, self.source_end - self.source_start)


class FenwickTree:
    """Binary indexed tree with O(log n) updates and prefix-maximum queries."""

    def __init__(self, size: int, least: tuple) -> None:
        self.nodes = [least] * (size + 1)

    def put(self, position: int, value: tuple) -> None:
        """Store ``value`` at ``position`` if it exceeds the current value."""
        node = position + 1
        while node < len(self.nodes) and value > self.nodes[node]:
            self.nodes[node] = value
            node += node & -node

    def best_below(self, bound: int) -> tuple:
        """Return the maximum value over positions before ``bound``."""
        best = self.nodes[0]
        while bound:
            best = max(best, self.nodes[bound])
            bound &= bound - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int]], seed_words: int) -> list[Match]:
    """Merge (text position, source position) seeds that overlap or touch on the same diagonal."""
    merged = []
    for diag, start in sorted(
        (source_start - start, start) for start, source_start in seeds
    ):
        if merged and merged[-1][0] == diag and start <= merged[-1][2]:
            merged[-1][2] = start + seed_words
        else:
            merged.append([diag, start, start + seed_words])
    return sorted(
        Match(start, end, start + diag, end + diag) for diag, start, end in merged
    )


def _collinear_predecessors(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Fast path of ``best_predecessors`` for collinear matches, where the previous one is best."""
    scores = []
    predecessors = []
    prev_score = -math.inf
    for idx, (start, end, source_start, source_end, _) in enumerate(matches):
        gain = prev_score - GAP_COST * (start + source_start)
        scores.append(end - start + max(gain, 0))
        predecessors.append(idx - 1 if gain > 0 else -1)
        prev_score = scores[-1] + GAP_COST * (end + source_end)
    return scores, predecessors


def best_predecessors(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each match, and the match's predecessor index.

    ``matches`` must be sorted by start. A chain advances in both sequences and scores its matched
    words, minus ``GAP_COST`` per word skipped in either. The gap cost separates into one term per
    match, so the best predecessor is a prefix maximum over the source ends of the matches that the
    sweep line has passed.
    """
    if all(
        a.end <= b.start and a.source_end <= b.source_start
        for a, b in pairwise(matches)
    ):
        return _collinear_predecessors(matches)
    source_ends = sorted({match.source_end for match in matches})
    tree = FenwickTree(len(source_ends), (-math.inf, -1))
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    scores, predecessors = [], []
    for match in matches:
        while (prev := matches[pending[-1]]).end <= match.start:
            prev_score = scores[pending[-1]] + GAP_COST * (prev.end + prev.source_end)
            tree.put(
                bisect_left(source_ends, prev.source_end), (prev_score, pending.pop())
            )
        prev_score, prev_idx = tree.best_below(
            bisect_right(source_ends, match.source_start)
        )
        gain = prev_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(prev_idx if gain > 0 else -1)
    return scores, predecessors


def collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition matches into chains, best first. Backtracking stops at an already used match."""
    scores, predecessors = best_predecessors(matches)
    chains, visited = [], {-1}
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def minimal_cover(matches: Sequence[Match]) -> list[Match]:
    """Return the smallest subset of ``matches`` (sorted by start) that covers the same text."""
    cover = []
    for match in matches:
        if not cover or match.end > cover[-1].end:
            while len(cover) > 1 and cover[-2].end >= match.start:
                cover.pop()
            cover.append(match)
    return cover


def extend(
    a: Sequence[int], b: Sequence[int], to_ends: bool = False
) -> tuple[int, int, int]:
    """Align prefixes of ``a`` and ``b``, returning both prefix lengths and the edit count.

    Uses Ukkonen's furthest-reaching search by edit count, with X-drop pruning. Returns the
    best-scoring endpoint or, with ``to_ends``, the ends of both sequences if they are reached.
    """
    best, best_score, edits = (0, 0, 0), 0, 0
    frontier, n, m = {0: 0}, len(a), len(b)
    while frontier:
        next_frontier = {}
        penalty = (1 + _EDIT_LOSS) * edits
        for diag, i in frontier.items():
            j = i + diag
            while i < n and j < m and a[i] == b[j]:
                i, j = i + 1, j + 1
            if to_ends and i == n and j == m:
                return i, j, edits
            score = (j if diag > 0 else i) - penalty
            if score > best_score:
                best, best_score = (i, j, edits), score
            if score >= best_score - _DROP_OFF:
                if i < n and j < m and i >= next_frontier.get(diag, -1):
                    next_frontier[diag] = i + 1
                if i < n and i >= next_frontier.get(diag - 1, -1):
                    next_frontier[diag - 1] = i + 1
                if j < m and i > next_frontier.get(diag + 1, -1):
                    next_frontier[diag + 1] = i
        frontier, edits = next_frontier, edits + 1
    return best


def _iter_aligned_runs(
    chain: Sequence[Match], text: list, source: list
) -> Iterator[list[Match]]:
    """Align a chain's flanks and gaps, splitting it into runs wherever a gap cannot be aligned."""

    def extend_left(match: Match, start: int, source_start: int) -> Match:
        x, y = match.start, match.source_start
        i, j, edits = extend(text[start:x][::-1], source[source_start:y][::-1])
        return Match(x - i, x, y - j, y, edits)

    sentinel = Match(len(text), len(text), len(source), len(source))
    run = [extend_left(chain[0], 0, 0)]
    first = chain[0]
    for match, next_match in zip(chain, [*chain[1:], sentinel]):
        x, y = match.end, match.source_end
        gap = text[x : next_match.start], source[y : next_match.source_start]
        if next_match is not sentinel and gap[0] == gap[1]:
            continue
        i, j, edits = extend(*gap, to_ends=next_match is not sentinel)
        run += [
            Match(first.start, x, first.source_start, y),
            Match(x, x + i, y, y + j, edits),
        ]
        first = next_match
        if next_match is sentinel:
            yield run
        elif (i, j) != tuple(map(len, gap)):
            yield run
            run = [extend_left(next_match, x + i, y + j)]


def align_chain(
    chain: Sequence[Match],
    text: list,
    source: list,
    min_words: int,
    min_similarity: float,
) -> Iterator[Match]:
    """Yield the passages along a chain that meet ``min_words`` in the text and ``min_similarity``.

    A run with too many edits is split at its worst segment, and both sides are retried.
    """
    pending = list(_iter_aligned_runs(chain, text, source))
    while pending:
        parts = pending.pop()
        if not parts or parts[-1].end - parts[0].start < min_words:
            continue
        first = parts[0]
        last = parts[-1]
        edits = sum(part.edits for part in parts)
        passage = Match(
            first.start, last.end, first.source_start, last.source_end, edits
        )
        if 1 - edits / passage.size >= min_similarity:
            yield passage
        else:
            excess = [part.edits - (1 - min_similarity) * part.size for part in parts]
            worst = max(
                range(len(parts)), key=lambda n: (parts[n].edits > 0, excess[n])
            )
            pending += [parts[:worst], parts[worst + 1 :]]
