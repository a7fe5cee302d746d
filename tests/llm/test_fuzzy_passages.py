import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import contexts, fuzzy_passages, holders
from fleetlens.llm.chaining import (
    GAP_COST,
    best_predecessors,
    extend,
    minimal_cover,
    merge_seeds,
)
from fleetlens.llm.contexts import ContextSearch
from fleetlens.llm.crowding import crowded
from fleetlens.llm.fuzzy_passages import PassageSearch, find_passages, remove_passages
from fleetlens.llm.inputs import read_documents
from fleetlens.llm.jobs import deduplicated_passages
from tests.llm.corpora import documents, with_extra_columns, words

SEEDS = st.lists(st.tuples(st.integers(0, 150), st.integers(0, 150)), max_size=30)


def edit_distance(a, b) -> int:
    row = offsets = np.arange(len(b) + 1)
    b_tokens = np.array(list(b), str)
    for i, x in enumerate(a, 1):
        row = np.append(i, np.minimum(row[:-1] + (b_tokens != x), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def find_exact_repeats(
    texts: dict[int, list[str]], length: int
) -> set[tuple[int, int]]:
    first_doc, repeated = {}, set()
    for doc_id, tokens in sorted(texts.items()):
        for pos in range(len(tokens) - length + 1):
            if (
                first_doc.setdefault(tuple(tokens[pos : pos + length]), doc_id)
                != doc_id
            ):
                repeated |= {(doc_id, pos + n) for n in range(length)}
    return repeated


def assert_valid_passages(passages, texts, search: PassageSearch) -> None:
    for row in passages:
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(target) >= search.min_words
        assert (
            edit_distance(target, source) <= row.edits
            and row.similarity >= search.min_similarity
        )


@given(SEEDS)
def test_fenwick_chaining_matches_quadratic_reference(seeds):
    matches, expected = merge_seeds(seeds, 5), []
    for match in matches:
        gains = [
            score
            - GAP_COST * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, expected)
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        expected.append(match.size + max([0, *gains]))
    assert best_predecessors(matches)[0] == pytest.approx(expected)


@given(SEEDS)
def test_minimal_cover_preserves_word_coverage(seeds):
    def get_coverage(matches):
        return {pos for match in matches for pos in range(match.start, match.end)}

    assert get_coverage(minimal_cover(merge_seeds(seeds, 20))) == get_coverage(
        merge_seeds(seeds, 20)
    )


@settings(deadline=None)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7))
def test_short_gap_alignment_matches_edit_distance(a, b):
    assert extend(a, b, to_ends=True) == (len(a), len(b), edit_distance(a, b))


@pytest.mark.parametrize("vocabulary", [3, 6, 20])
def test_candidates_are_pruned_only_if_no_alignment_qualifies(vocabulary):
    search = ContextSearch(10, 0.8, 2)
    rng = np.random.default_rng(vocabulary)
    count = 80
    rows = rng.integers(1, vocabulary + 1, (count, 2 * search.reach + 2), np.uint32)
    for n in range(count // 2, count):
        rows[n] = np.where(
            rng.random(rows.shape[1]) < 0.6, rows[n - rng.integers(1, 9)], rows[n]
        )
    rows[:, search.reach : -search.reach] = 1

    def find_alignment_ends(a, b) -> np.ndarray:
        ends, dp_row = [(0, 0, 0)], range(len(b) + 1)
        for i, x in enumerate(a, 1):
            prev, dp_row = dp_row, [i]
            for j, y in enumerate(b, 1):
                dp_row.append(
                    prev[j - 1] if x == y else 1 + min(prev[j - 1], prev[j], dp_row[-1])
                )
                ends += [(i, j, dp_row[-1])] * (x == y)
        return np.array(ends).T

    def is_passage(a, b) -> bool:
        left = find_alignment_ends(a[: search.reach][::-1], b[: search.reach][::-1])
        right = find_alignment_ends(a[-search.reach :], b[-search.reach :])
        i, j, edits = left[:, :, None] + right[:, None]
        return ((i + 2 >= 10) & (5 * edits <= np.maximum(i, j) + 2)).any()

    windows = rows.tolist()
    expected = {
        n for n, a in enumerate(windows) if any(is_passage(a, b) for b in windows[:n])
    }
    passages = search.passages(
        np.zeros(count), np.arange(count), np.ones(count, bool), rows
    )
    assert {row for row, *_ in passages} == expected != set()


@pytest.mark.parametrize("width", [5, 64, 130])
def test_alignment_ends_minimize_edit_distance_across_widths(width):
    target, source = np.random.default_rng(width).integers(
        1, 30, (2, 1, width), np.uint32
    )
    a, b = (list(map(str, side[0])) for side in (target, source))
    expected = [0]
    for i, word in enumerate(a, 1):
        ends = [j for j, source_word in enumerate(b, 1) if source_word == word]
        expected.append(
            min((edit_distance(a[:i], b[:j]) for j in ends), default=np.inf)
        )
    assert contexts._best_ends(target, source, 0.2)[1][0, 0].tolist() == expected


def test_skips_alignment_for_repeated_word_runs_below_min_length(monkeypatch):
    search, count = PassageSearch().around_seeds, 200
    width = 2 * search.reach + search.seed_words
    rows = np.arange(2, 2 + count * width, dtype=np.uint32).reshape(count, width)
    rows[:, search.reach - 15 : search.reach + 15] = 1
    rows[-1] = 1
    monkeypatch.setattr(
        contexts, "_best_ends", lambda *_: pytest.fail("aligned in vain")
    )
    assert not list(
        search.passages(np.zeros(count), np.arange(count), np.ones(count, bool), rows)
    )


def test_frequent_line_seeds_share_contexts_in_bounded_tiles(spark, monkeypatch):
    line = [f"w{n}" for n in range(19)]
    tile_sizes = []
    real_map_groups = fuzzy_passages.map_groups
    texts = [line + [f"own{n}w{pos}" for pos in range(31)] for n in range(40)]
    # Every 4-gram after the shared line has an edit, so only the line links a copy to its source.
    for copy_id in (25, 39):
        for pos in range(20, 50):
            if (pos - 19) % 4:
                texts[copy_id][pos] = texts[12][pos]

    def spy_map_groups(df, keys, *args):
        if "words" in df.columns:
            tile_sizes.extend(
                row["count"] for row in df.groupBy(*keys).count().collect()
            )
        return real_map_groups(df, keys, *args)

    monkeypatch.setattr(fuzzy_passages, "map_groups", spy_map_groups)
    passages = find_passages(
        documents(spark, map(" ".join, texts)), PassageSearch(block_seeds=10)
    )
    expected = [(copy_id, 12, 0, 50, 0, 50, 8) for copy_id in (25, 39)]
    assert sorted(passages.drop("similarity").collect()) == expected
    assert Counter(tile_sizes) == {10: 4, 20: 6}


@pytest.fixture
def contexts_sent(monkeypatch) -> list[int]:
    """Record the row count of each context shuffle."""
    row_counts = []
    real_map_groups = fuzzy_passages.map_groups

    def spy_map_groups(df, *args):
        if "words" in df.columns:
            row_counts.append(df.count())
        return real_map_groups(df, *args)

    monkeypatch.setattr(fuzzy_passages, "map_groups", spy_map_groups)
    return row_counts


def test_isolated_shared_phrase_shuffles_no_contexts(spark, contexts_sent):
    texts = [[f"own{n}w{pos}" for pos in range(80)] for n in range(20)]
    for text in texts:
        text[30:39] = [f"w{pos}" for pos in range(9)]
    assert find_passages(documents(spark, map(" ".join, texts))).count() == 0
    assert contexts_sent == [0]


def test_contexts_larger_than_corpus_are_shuffled_in_batches(
    spark, contexts_sent, monkeypatch
):
    texts = [[f"own{n}w{pos}" for pos in range(50)] for n in range(80)]
    # Only the first 19 words of each copy contain unedited 4-grams, too few for the earlier passes.
    for source_id, pos in product(range(40), range(50)):
        if pos < 19 or (pos - 19) % 4:
            texts[40 + source_id][pos] = texts[source_id][pos]
    monkeypatch.setattr(holders, "_MIN_WAVE_CONTEXTS", 50, raising=False)
    passages = find_passages(documents(spark, map(" ".join, texts))).drop("similarity")
    assert sorted(passages.collect()) == [
        (40 + n, n, 0, 50, 0, 50, 8) for n in range(40)
    ]
    assert sum(contexts_sent) == 80 and max(contexts_sent) < 60


def test_tiles_are_not_split_across_batches(spark):
    entries = [
        (family, block, 1 + family % 3) for family in range(9) for block in range(3)
    ]
    rows = [(n, [entry]) for n, entry in enumerate(entries) if entry[1] < entry[2]]
    schema = "doc_id long, wanted array<struct<family:long,block:int,blocks:int>>"
    requests_df = spark.createDataFrame(rows, schema)

    def count_by_tile(batch: holders.Wave) -> list:
        tiled_df = batch.in_tiles(
            batch.wanted(requests_df).selectExpr("inline(wanted)")
        )
        return tiled_df.groupBy(*holders.TILE_KEYS).count().collect()

    batches = [count_by_tile(holders.Wave(i, 3)) for i in range(3)]
    assert all(batches)
    assert sorted(tile for batch in batches for tile in batch) == sorted(
        count_by_tile(holders.Wave(0, 1))
    )


@settings(deadline=None)
@given(st.integers(50, 123), st.sampled_from([0.7, 0.8, 0.9, 1.0]), st.randoms())
def test_unedited_passage_seeds_pass_density_filter(length, similarity, rng):
    search = PassageSearch(min_similarity=similarity).around_seeds
    size = search.seed_words
    max_edits = int(round(length * (1 - similarity), 6))
    offset = rng.randrange(length)
    for edits in (
        rng.sample(range(length), max_edits),
        range(offset, offset + size * max_edits, size),
    ):
        edited_seeds = {pos % length - shift for pos in edits for shift in range(size)}
        starts = np.array(
            [pos for pos in range(length - size + 1) if pos not in edited_seeds], int
        )
        assert crowded(np.zeros_like(starts), starts, search).all()


def test_finds_edited_passages_without_false_positives(spark):
    rng = random.Random(0)
    texts = [words(rng, 400) for _ in range(120)]
    for n in range(40):
        passage = texts[n][100:250]
        for pos in range(140, 0, -15):
            passage[pos : pos + 1] = rng.choice(
                [[], ["changed"], ["added", passage[pos]]]
            )
        texts[80 + n][200:200] = passage
    passages = find_passages(documents(spark, map(" ".join, texts))).collect()
    assert_valid_passages(passages, texts, PassageSearch())
    assert {(row.doc_id, row.source_id) for row in passages} == {
        (80 + n, n) for n in range(40)
    }
    assert all(row.end - row.start >= 135 and row.edits >= 8 for row in passages)


def test_finds_all_exact_repeats_when_every_seed_is_frequent(spark):
    rng = random.Random(1)
    search = PassageSearch(min_words=16, seed_words=2, seed_window=6)
    texts = [rng.choices("abc", k=rng.randrange(90)) for _ in range(60)] + [
        ["a"] * 70,
        ["a"] * 300,
    ]
    for _ in range(40):
        source, target = rng.sample(texts[:60], 2)
        target[9:9] = source[5 : 5 + rng.choice([16, 17, 30])]
    passages = find_passages(documents(spark, map(" ".join, texts)), search).collect()
    assert_valid_passages(passages, texts, search)
    covered = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }
    assert covered >= find_exact_repeats(dict(enumerate(texts)), 16) != set()


def test_finds_distant_exact_repeats_despite_earlier_false_candidate(spark):
    rng = random.Random(3)
    passages = [[f"p{passage_id}w{n}" for n in range(70)] for passage_id in range(3)]
    # The first document contains every seed, but in an order that cannot form a passage.
    decoy = [
        w
        for passage in passages
        for pos in range(65, -1, -1)
        for w in passage[pos : pos + 5]
    ]
    texts = [decoy]
    for _ in range(3):
        texts.append(
            [
                w
                for passage in passages
                for w in words(rng, rng.randint(300, 700)) + passage
            ]
        )
    matches = find_passages(documents(spark, map(" ".join, texts))).collect()
    assert_valid_passages(matches, texts, PassageSearch())
    covered = {
        (row.doc_id, pos) for row in matches for pos in range(row.start, row.end)
    }
    assert covered >= find_exact_repeats(dict(enumerate(texts)), 50)
    assert Counter((row.doc_id, row.source_id) for row in matches) == {
        (2, 1): 3,
        (3, 1): 3,
    }


@pytest.mark.parametrize("quotes", [1, 80])
def test_finds_near_duplicate_despite_earlier_partial_matches(spark, quotes):
    passage = [f"w{n}" for n in range(70)]
    texts = [
        [f"own{n}", *part]
        for n in range(quotes)
        for part in (passage[:49], passage[21:])
    ]
    texts += [passage, [*passage[:34], "changed", *passage[35:]]]
    passages = find_passages(documents(spark, map(" ".join, texts))).drop("similarity")
    assert passages.collect() == [(len(texts) - 1, len(texts) - 2, 0, 70, 0, 70, 1)]


def test_finds_all_short_passages_at_similarity_threshold(spark):
    rng, texts, expected = random.Random(5), [], set()
    for size in (50, 51, 60, 75, 100):
        max_edits = size // 5
        edit_patterns = [rng.sample(range(1, size - 1), max_edits) for _ in range(10)]
        edit_patterns += [
            range(2, 5 * max_edits, 5),
            range(2 * max_edits, 3 * max_edits),
        ]
        for positions, edit_type in product(
            edit_patterns, ["replaced", "added", "dropped"]
        ):
            n = len(texts)
            target = [f"p{n}w{pos}" for pos in range(size)]
            source = list(target)
            for pos in sorted(positions, reverse=True):
                edits = {
                    "replaced": ["other"],
                    "added": [],
                    "dropped": ["other", source[pos]],
                }
                source[pos : pos + 1] = edits[edit_type]
            for passage in (source, target):
                padding = [f"own{len(texts)}w{pos}" for pos in range(60)]
                texts.append(padding[:30] + passage + padding[30:])
            expected.add((n + 1, n))
    passages = find_passages(documents(spark, map(" ".join, texts))).collect()
    assert_valid_passages(passages, texts, PassageSearch())
    actual = {(row.doc_id, row.source_id) for row in passages}
    assert actual == expected, f"{len(actual)} of {len(expected)}"


def test_distinct_texts_with_same_id_are_unchanged(spark):
    rng = random.Random(4)
    passage, other = (" ".join(words(rng, 80)) for _ in range(2))
    rows = [(1, passage), (2, passage), (2, other), (3, passage), (3, None)]
    docs = documents(spark, [*rows, (4, passage), (4, passage)])
    deduped_df = remove_passages(docs, find_passages(docs)).select("doc_id", "text")
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        [*rows, (4, ""), (4, "")]
    )


def test_frequent_passage_yields_one_pair_per_document(spark):
    rng = random.Random(2)
    passage = words(rng, 60)
    texts = [" ".join([f"own{n}"] * 9 + passage + [f"end{n}"] * 9) for n in range(300)]
    passages = find_passages(documents(spark, texts)).select(
        "doc_id", "source_id", "start", "end"
    )
    assert sorted(passages.collect()) == [(n, 0, 9, 69) for n in range(1, 300)]


def test_handles_length_threshold_nulls_long_texts_duplicates_and_column_collisions(
    spark,
):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    at_threshold = make_text("é", 50)
    short = make_text("b", 49)
    self_repeat = make_text("c", 60)
    rows = [
        (-1, f"{make_text('long', 200_000)} {at_threshold}"),
        (2, f" x\n{at_threshold.upper()}\t\ty\xa0z "),
    ]
    rows += [
        (3, short),
        (4, short),
        (5, None),
        (6, ""),
        (7, f"{self_repeat} {self_repeat}"),
        (7, f"{self_repeat} {self_repeat}"),
    ]
    rows += [(None, at_threshold)]
    docs = with_extra_columns(
        documents(spark, rows), "start", "seed", "wanted", "removed_spans"
    )
    deduped_df = remove_passages(docs, find_passages(docs))
    assert set(deduped_df.columns) == set(docs.columns)
    expected = [rows[0], (2, " x\ny\xa0z "), *rows[2:]]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_passages(documents(spark, [])).count() == 0


def test_sample_corpus_dedup_removes_all_exact_repeats_and_only_valid_passages(
    spark, sample_dir
):
    docs = read_documents(spark, sample_dir)
    texts = {row.doc_id: row.text.lower().split() for row in docs.collect()}
    rows = deduplicated_passages(spark, sample_dir).collect()
    passages = find_passages(docs).collect()
    removed = {
        (row.doc_id, i)
        for row in rows
        for span in row.removed_spans
        for i in range(*span)
    }
    assert len(rows) == len(texts) and removed >= find_exact_repeats(texts, 50)
    assert removed == {
        (row.doc_id, i) for row in passages for i in range(row.start, row.end)
    }
    assert_valid_passages(passages, texts, PassageSearch())
