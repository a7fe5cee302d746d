import math

import numpy as np
import pytest

from fleetlens.llm.jobs import nearest_vectors
from fleetlens.llm.top_k import SortedDimensionIndex, top_inner_products
from tests.llm.comparing import assert_job_matches_sql
from tests.llm.corpora import embeddings, with_extra_columns


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    quantized = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        candidate_ids = quantized.keys() - {query_id}
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in candidate_ids
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize("coarseness", [1 / 1024, 2.0])
def test_sharding_and_blocking_preserve_exact_ranking_with_ties(spark, coarseness):
    points = (
        np.rint(np.random.default_rng(0).standard_normal((500, 5)) / coarseness)
        * coarseness
    )
    vectors = dict(enumerate(points.tolist(), -100))
    df = embeddings(spark, [(n, vector, 0) for n, vector in vectors.items()])
    result_df = top_inner_products(
        df.filter("vec_id % 20 = 0"), df, shard_rows=120, block_rows=7
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(-100, 400, 20), 10
    )


def test_scan_stops_early_when_no_unseen_vector_can_qualify():
    class CountingIndex(SortedDimensionIndex):
        rounds = 0

        def _readings(self):
            for batch in super()._readings():
                self.rounds += 1
                yield batch

    vectors = np.random.default_rng(1).integers(-10, 10, (4000, 8)).astype(float)
    vectors[:3] = [[900.0], [800.0], [700.0]]
    index = CountingIndex(np.arange(4000), vectors)
    [(_, rows)] = index.qualifiers(np.array([-1]), np.ones((1, 8)), 3)
    assert (rows.tolist(), index.rounds) == ([0, 1, 2], 1)


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid = {
        0: [2.0**20 + 1, -0.0001],
        1: [2.0**20 + 3, 0.001],
        2: [0.0, 0.0],
        3: [],
        4: [0.5],
    }
    invalid = [None, [None, 1.0], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [(n, vector, None) for n, vector in [*valid.items(), *enumerate(invalid, 5)]]
    df = embeddings(spark, [*rows, *rows[:2], (None, [1.0, 1.0], 0)])
    df = with_extra_columns(df, "score", "rank", "shard", "query_id")
    assert sorted(top_inner_products(df, df).collect()) == brute_force_top_k(
        valid, valid, 10
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_duplicate_ids_use_min_vector(spark, direction):
    rows = [(0, [1.0], 0), (0, [5.0], 0), (1, [2.0], 0), (1, [9.0], 0), (2, [3.0], 0)]
    df = embeddings(spark, rows[::direction])
    min_vectors = {0: [1.0], 1: [2.0], 2: [3.0]}
    assert sorted(top_inner_products(df, df).collect()) == brute_force_top_k(
        min_vectors, min_vectors, 10
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    df = embeddings(spark, [(0, [3e38], 0), (1, [3e38], 0), (2, [-3e38], 0)])
    result_df = top_inner_products(df.filter("vec_id = 0"), df)
    assert sorted(result_df.collect()) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        top_inner_products(embeddings(spark, rows), embeddings(spark, rows)).count()
        == 0
    )


def test_sample_vectors_match_sql(spark, small_dir):
    assert_job_matches_sql(nearest_vectors, spark, small_dir)
