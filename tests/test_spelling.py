from functools import cache
from random import Random

import pytest

from fleetlens.operators.spelling import find_closest_matches
from tests.comparing import to_sorted_rows


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_finds_every_closest_match_within_edit_distance_limit(spark, limit):
    rng = Random(limit)

    def generate_words(count: int) -> list[tuple[int, str]]:
        strings = ("".join(rng.choices("ab\U0001f600", k=n % 10)) for n in range(count))
        return sorted({(rng.randrange(4), text) for text in strings})

    words = generate_words(600)
    candidates = generate_words(40)
    expected = []
    for scope, word in words:
        distance, closest = min(
            (edits(word, c), c) for s, c in candidates if s == scope
        )
        expected += [(scope, word, closest, distance)] if distance <= limit else []
    matches_df = find_closest_matches(
        spark.createDataFrame(words, "scope int, word string"),
        spark.createDataFrame(candidates, "scope int, candidate string"),
        ["scope"],
        limit,
    )
    assert sorted(to_sorted_rows(matches_df)) == expected
