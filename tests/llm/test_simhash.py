import random
import re
from collections import Counter

import pytest
import xxhash

from fleetlens.llm.inputs import read_documents
from fleetlens.llm.jobs import simhash_groups
from fleetlens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.llm.corpora import documents, generate_text, with_extra_columns


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            neighbors = [
                n
                for n in fingerprints
                if (fingerprints[n] ^ fingerprints[node]).bit_count() <= max_distance
            ]
            queue += [n for n in neighbors if n not in component_ids]
            component_ids |= dict.fromkeys(neighbors, root)
    return component_ids


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 256), (3, 256), (3, 2), (5, 8)]
)
def test_components_match_brute_force_for_any_tile_size(spark, distance, tile_rows):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(range(rng.choice([12, 64])), rng.randint(0, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    result_df = link_fingerprints(df, distance, tile_rows).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == find_connected_components(
        dict(enumerate(fingerprints)), distance
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [None, "", " \t\r\n\v\f", "One", "one\vTWO", "a b c d"]
    texts += ["É é\xa0x\x1cy z", "a a a a a b"]
    texts.append(generate_text(random.Random(0), 70_000))
    docs = with_extra_columns(
        documents(spark, texts), "fingerprint", "component_id", "id"
    )
    rows = simhash_components(docs).orderBy("doc_id").collect()
    assert [row.fingerprint for row in rows] == [
        signed(fingerprint(text)) for text in texts
    ]
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    rng = random.Random(1)
    first, second, third = (generate_text(rng, 300) for _ in range(3))
    rows = [
        (5, first),
        (2, first.upper()),
        (7, second),
        (7, second),
        (None, third),
        (9, third),
    ]
    docs = with_extra_columns(documents(spark, rows), "fingerprint", "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        2: 1,
        7: 1,
        9: 1,
    }


@pytest.mark.parametrize("direction", [1, -1])
def test_duplicate_ids_share_component_and_keep_min_text(spark, direction):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (4, "d"),
        (5, None),
        (5, "e"),
    ]
    docs = with_extra_columns(documents(spark, rows[::direction]), "row")
    components = simhash_components(docs).select("doc_id", "component_id").collect()
    assert sorted(components) == [(n, 1 if n < 4 else n) for n, _ in rows]
    deduplicated_rows = drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(deduplicated_rows) == [(1, "a"), (4, "c"), (5, None)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, small_dir):
    docs = read_documents(spark, small_dir).collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints).items()
    ]
    assert sorted(simhash_groups(spark, small_dir).collect()) == sorted(expected)
