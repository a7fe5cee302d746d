"""Screening must prune most seeds from the fuzzy passage search without losing any matches."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import contexts, fuzzy_passages, screening
from fleetlens.llm.arrays import ngram_hashes, splitmix64
from fleetlens.llm.contexts import ContextSearch
from fleetlens.llm.fuzzy_passages import PassageSearch


def extensions(texts: list[list[int]], search: PassageSearch) -> list[tuple]:
    """Return the passages found in a single tile containing all seeds of the tokenized texts."""
    context_search, rows = search.around_seeds, []
    for doc_id, text in enumerate(texts):
        hashes = splitmix64(np.array(text))
        seeds = ngram_hashes(hashes, context_search.seed_words).view(np.int64).tolist()
        segment = {
            "doc_id": doc_id,
            "seeds": seeds,
            "starts": list(range(len(seeds))),
            "unexplained": [True] * len(seeds),
            "words": np.pad(hashes.astype(np.uint32), context_search.reach).tobytes(),
        }
        rows.append(dict.fromkeys(["family", "block", "low", "high"], 0) | segment)
    batches = search.extensions(pa.RecordBatch.from_pylist(rows))
    return sorted(row for columns in batches for row in zip(*columns.values()))


def test_long_single_word_runs_skip_per_seed_comparison(monkeypatch):
    texts = [
        [2 * n + 1] * 20 + [0] * (30 + n % 10) + [2 * n + 2] * 20 for n in range(100)
    ]
    compared_ids = set()
    original_passages = ContextSearch.passages

    def spy_passages(search, seeds, doc_ids, *args):
        compared_ids.update(doc_ids.tolist())
        return original_passages(search, seeds, doc_ids, *args)

    monkeypatch.setattr(ContextSearch, "passages", spy_passages)
    matches = extensions([*texts, texts[7][:52]], PassageSearch())
    assert {row[:2] for row in matches} == {(100, 7)}
    assert compared_ids == {7, 100}


@pytest.mark.parametrize("slot_bits", [8, 14])
@pytest.mark.parametrize(
    ("length", "similarity"), [(10, 0.8), (12, 0.7), (15, 0.93), (8, 1.0)]
)
def test_screening_does_not_change_results(monkeypatch, slot_bits, length, similarity):
    rng = random.Random(length)
    search = PassageSearch(length, similarity, 3, 2)

    def generate_segment() -> list[int]:
        phrase = rng.choices(range(40), k=rng.choice([1, 1, 2, 5]))
        repeat_counts = rng.randrange(length), rng.randrange(60) // len(phrase)
        return phrase * rng.choice([1, 1, 2, *repeat_counts])

    texts = [
        [100 + n] * 3 + [word for _ in range(4) for word in generate_segment()]
        for n in range(120)
    ]
    texts += [[w if rng.random() < 0.85 else 99 for w in text] for text in texts[:30]]
    texts += [[500 + n, *range(60, 60 + length), 600 + n] for n in range(150)]
    monkeypatch.setattr(screening, "_SLOT_BITS", slot_bits)
    monkeypatch.setattr(screening, "_SHELF", 128)
    screened = extensions(texts, search)

    def link_all(_search, _words, positions, *_):
        empty = np.zeros(0, int)
        return screening.ClusterLinks(
            np.zeros_like(positions), empty, empty, np.array([0]), np.array([1])
        )

    monkeypatch.setattr(fuzzy_passages, "screen", link_all)
    assert screened == extensions(texts, search) != []


@pytest.mark.parametrize("word", range(8))
def test_hash_collisions_do_not_hide_shortest_source_of_long_run(monkeypatch, word):
    monkeypatch.setattr(screening, "_SLOT_BITS", 10)
    matches = extensions(
        [[*range(10, 70), *[word] * 40], [word] * 400], PassageSearch()
    )
    assert sorted(row[-2] for row in matches) == list(range(397))


@pytest.mark.parametrize("width", [5, 64, 130])
def test_remaining_budget_bound_is_tight_upper_bound(width):
    targets, sources = np.random.default_rng(width).integers(
        0, 6, (2, 20, width), np.uint32
    )
    consumed, edits = contexts._best_ends(targets, sources, 0.25)
    exact = (0.25 * np.maximum(np.arange(width + 1), consumed) - edits).max(axis=1)
    bound = contexts._remaining_budget_bound(targets, sources, 0.25)
    assert (exact <= bound).all() and (bound <= exact + 1).all()


def test_documents_sharing_common_line_skip_all_pairs_comparison(monkeypatch):
    rng = np.random.default_rng(0)
    line = list(range(5000, 5013))
    texts = [
        [*text[:60], *line, *text[60:]] for text in rng.integers(0, 5000, (2000, 120))
    ]
    texts[1900][73:110] = [
        -1 if n % 4 == 1 else word for n, word in enumerate(texts[9][73:110])
    ]
    pair_counts = []
    original_pairs = screening._ClusterPrefilter.pairs

    def spy_pairs(prefilter, rows, group, lanes):
        pair_counts.append(int(np.bitwise_count(lanes).sum()))
        return original_pairs(prefilter, rows, group, lanes)

    monkeypatch.setattr(screening._ClusterPrefilter, "pairs", spy_pairs)
    assert {row[:2] for row in extensions(texts, PassageSearch())} == {(1900, 9)}
    assert sum(pair_counts) < len(texts)


@pytest.mark.parametrize("few_rows", [1, 64])
@pytest.mark.parametrize(("length", "similarity"), [(10, 0.8), (20, 0.85), (50, 0.8)])
def test_each_seed_matches_first_aligned_source(
    monkeypatch, few_rows, length, similarity
):
    rng = random.Random(length)
    search = PassageSearch(length, similarity, 5, 2)
    lines = [rng.choices(range(1, 300), k=length * n // 4) for n in (1, 2, 3, 4, 5)]
    edits = [lambda word: [], lambda word: [word, rng.randrange(300)], lambda word: [0]]

    def mutate(line: list[int]) -> list[int]:
        return [
            w
            for x in line
            for w in (rng.choice(edits)(x) if rng.random() < 0.1 else [x])
        ]

    texts = [
        mutate(rng.choice(lines)) + [0] * rng.randrange(6) + lines[0] for _ in range(45)
    ]
    texts = [[1000 + n, *lines[0], 2000 + n] for n in range(40)] + texts
    context_search = search.around_seeds
    occurrences_by_seed = {}
    expected = set()
    for doc_id, text in enumerate(texts):
        padded = np.pad(np.array(text, np.uint32) + 1, context_search.reach)
        width = 2 * context_search.reach + context_search.seed_words
        for start, row in enumerate(
            np.lib.stride_tricks.sliding_window_view(padded, width)
        ):
            seed = tuple(text[start : start + context_search.seed_words])
            occurrences_by_seed.setdefault(seed, []).append((doc_id, start, row))
    for occurrences in occurrences_by_seed.values():
        doc_ids, starts, words = map(np.array, zip(*occurrences))
        targets, sources = np.nonzero(doc_ids[:, None] > doc_ids)
        if targets.size:
            for row, source, *_ in context_search._aligned(
                targets, sources, words, np.ones(len(words), bool)
            ):
                expected.add(
                    (doc_ids[row], doc_ids[source], starts[row], starts[source])
                )

    monkeypatch.setattr(screening, "_MANY_SOURCES", (1, 1))
    monkeypatch.setattr(screening, "_SHELF", 64)
    monkeypatch.setattr(contexts, "_FEW_ROWS", few_rows)
    assert (
        {(*row[:2], *row[-2:]) for row in extensions(texts, search)}
        == expected
        != set()
    )
