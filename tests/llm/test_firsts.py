"""Tests for byte-level word keys and the first-occurrence lookup of shared seeds."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.firsts import SHARED_SEED_DTYPE, find_shared_seeds
from fleetlens.llm.fuzzy_passages import PassageSearch
from fleetlens.llm.words import Spellings, split_words
from tests.llm.corpora import documents

TEXT_FRAGMENTS = st.sampled_from(
    [*"aAéÉİẞ\0\x08\x0e\xa0 \t\n\v\f\r", "abcdefgh", "ABCDEFGH", "b" * 8]
)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6)
)
def test_spellings_match_lowercased_words(texts):
    texts = pa.array(["left out", *texts], pa.string())[1:]
    spellings = Spellings.of(texts)
    words = split_words(texts)
    keys = spellings.keys().tolist()
    hashes = words.hashes().tolist()
    assert spellings.counts.tolist() == words.counts.tolist()
    assert spellings.hashes().tolist() == hashes
    assert len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes)))


def test_shared_seeds_include_first_occurrence(spark):
    rng = random.Random(0)
    search = PassageSearch(8, 0.8, 3, 3)
    ids = rng.sample(range(-50, 50), 60) + [-(2**63), 2**63 - 1]
    rows = [
        (doc_id, " ".join(rng.choices("aabcdefghi", k=rng.randrange(40))))
        for doc_id in ids
    ]
    (seeds,) = search.seeds(
        pa.record_batch(list(map(list, zip(*rows))), ["doc_id", "text"])
    )
    occurrences = sorted(zip(*(column.tolist() for column in seeds)))
    first_seen = {}
    last_doc = {}
    for seed, doc_id, start, *_ in occurrences:
        first_seen.setdefault(seed, (doc_id, start))
        last_doc[seed] = doc_id
    expected = {}
    for seed, doc_id, *rest in sorted(
        occurrences, key=lambda occurrence: occurrence[2]
    ):
        if first_seen[seed][0] < last_doc[seed]:
            expected.setdefault(doc_id, []).append((seed, *first_seen[seed], *rest))

    docs = documents(spark, rows + rows[:20]).select("doc_id", "text").repartition(3)
    actual = find_shared_seeds(docs, search.seeds, 5).collect()
    assert {row.doc_id for row in actual} == set(expected) != set()
    for row in actual:
        assert (
            np.frombuffer(row.seeds, SHARED_SEED_DTYPE).tolist() == expected[row.doc_id]
        )
