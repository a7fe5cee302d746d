import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.exact_repeats import remove_repeats, find_repeated_spans
from fleetlens.llm.inputs import read_documents
from fleetlens.llm.jobs import repeated_bytes
from fleetlens.llm.suffix_sort import Polynomial, sort_suffixes
from tests.llm.corpora import documents, generate_text, with_extra_columns


def brute_force_repeated_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    doc_ngrams = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    spans = []
    for data, ngrams in zip(encoded, doc_ngrams):
        mask = bytearray(len(data))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def collect_removed_spans(df) -> list[list[tuple[int, int]]]:
    return [
        list(map(tuple, row.removed_spans)) for row in df.orderBy("doc_id").collect()
    ]


def build_full_suffix_array(data: bytes, polynomial: Polynomial, attempts: int = 8):
    starts = np.arange(len(data))
    ends = np.full(len(data), len(data))
    text = np.frombuffer(data, np.uint8)
    return sort_suffixes(text, starts, ends, ends[:1], polynomial, attempts)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=70).map(bytes))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    order, lcp = build_full_suffix_array(data, Polynomial.seeded(0))
    suffixes = sorted(data[i:] for i in range(len(data)))
    assert [data[i:] for i in order] == suffixes
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_suffix_sort_retries_on_hash_collision():
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    data, weak_hash = b"abxbaxabxbay", Polynomial(1)
    with pytest.raises(ArithmeticError):
        build_full_suffix_array(data, weak_hash, attempts=1)
    order = build_full_suffix_array(data, weak_hash).order
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize(("window", "bucket_rows"), [(1, 2048), (14, 2048), (14, 12)])
def test_small_alphabet_matches_brute_force_across_bucket_sizes(
    spark, window, bucket_rows
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab\0é", [8, 8, 1, 1], k=rng.randrange(120)))
        for _ in range(50)
    ]
    texts += ["a" * 90, "ab" * 50 + "c", *texts[:3]]
    spans_df = find_repeated_spans(documents(spark, texts), window, bucket_rows)
    assert collect_removed_spans(spans_df) == brute_force_repeated_spans(texts, window)


def test_finds_frequent_passage_across_split_buckets(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 45)
    line = generate_text(rng, 18)
    texts = [
        f"{generate_text(rng, 40)} {[passage, line, ''][n % 3]} {generate_text(rng, 40)}"
        for n in range(240)
    ]
    texts.append(texts[1][150:420])
    spans_df = find_repeated_spans(documents(spark, texts), bucket_rows=16)
    assert collect_removed_spans(spans_df) == brute_force_repeated_spans(texts, 200)


def test_handles_length_threshold_nulls_duplicates_and_column_collisions(spark):
    rng = random.Random(2)
    exact, short, duplicate, null_id_text = (
        generate_text(rng, 90)[:size] for size in (200, 199, 300, 300)
    )
    rows = [(1, f"<{exact}>"), (2, f"({exact})"), (3, f"<{short}>"), (4, f"({short})")]
    rows += [
        (5, None),
        (6, ""),
        (7, duplicate),
        (7, duplicate),
        (8, null_id_text),
        (None, null_id_text),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "start", "end", "data", "origin", "removed_spans"
    )
    deduped_df = remove_repeats(docs)
    assert set(deduped_df.columns) == set(docs.columns)
    expected = [(1, "<>"), (2, "()"), *rows[2:6], (7, ""), (7, ""), *rows[8:]]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_distinct_texts_with_same_id_get_separate_spans(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 45)
    texts = [
        f"{generate_text(rng, 5 * n)} {passage if n % 2 else ''} {generate_text(rng, 50)}"
        for n in range(40)
    ]
    texts += [None, "short"]
    docs = with_extra_columns(
        documents(spark, [(7, text) for text in texts]), "version", "row"
    )
    spans_df = find_repeated_spans(docs, bucket_rows=8)
    assert spans_df.columns == [*docs.columns, "removed_spans"]
    actual = {
        row.text: list(map(tuple, row.removed_spans)) for row in spans_df.collect()
    }
    assert actual == dict(zip(texts, brute_force_repeated_spans(texts, 200)))


def test_removes_partially_covered_characters_and_drops_emptied_documents(spark):
    texts = [
        "xäshared textäy",
        "xĤshared textöy",
        "a whole copy",
        "a whole copy",
        "",
        None,
    ]
    deduped_df = remove_repeats(documents(spark, texts), 10, drop_emptied=True)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: "xy",
        1: "xy",
        4: "",
        5: None,
    }


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    long_text = rng.randbytes(600_000).hex()
    texts = [long_text + long_text[70_000:70_200], "z" * 500_000]
    expected = [[(70_000, 70_200), (1_200_000, 1_200_200)], [(0, 500_000)]]
    assert (
        collect_removed_spans(find_repeated_spans(documents(spark, texts))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_corpus_digests_match_brute_force(spark, small_dir):
    ids, texts = zip(
        *read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = []
    for doc_id, text, spans in zip(ids, texts, brute_force_repeated_spans(texts, 200)):
        remaining = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(remaining), len(spans), digest)
        )
    assert sorted(repeated_bytes(spark, small_dir).collect()) == sorted(expected)
