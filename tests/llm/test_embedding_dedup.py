from collections import Counter

import numpy as np
import pytest

from fleetlens.llm.binary_codes import learn_rotation, normalize_rows
from fleetlens.llm.embedding_dedup import embedding_components
from fleetlens.llm.jobs import embedding_groups
from tests.llm.comparing import assert_job_matches_sql
from tests.llm.corpora import embeddings, with_extra_columns

NAN, INF = float("nan"), float("inf")


def rotate_vectors(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def exact_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = normalize_rows(vectors.astype(np.float32))
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def search(spark, vectors, labels, **options):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return (
        embedding_components(embeddings(spark, rows), **options)
        .orderBy("vec_id")
        .toPandas()
    )


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2000, 16)) * np.geomspace(2, 0.1, 16)
    rotations = [
        learn_rotation(vectors, np.random.default_rng(1), steps) for steps in (0, 30)
    ]
    errors = [np.square(np.abs(vectors @ rotation) - 1).sum() for rotation in rotations]
    assert np.allclose(rotations[1] @ rotations[1].T, np.eye(16))
    assert errors[1] < 0.95 * errors[0]
    assert np.abs((vectors @ rotations[1] > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(width)
    base_vectors = normalize_rows(rng.standard_normal((1200, width)) + offset)
    vectors = np.vstack(
        [
            base_vectors,
            3 * rotate_vectors(base_vectors, [0.931] * 1000 + [0.929] * 200, rng),
        ]
    )
    labels = np.arange(2400) % 3
    result = search(spark, vectors, labels)
    expected = exact_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (result.n_links <= expected).all()
    assert result.n_links.sum() >= 0.97 * expected.sum() > 0


def test_dense_cluster_links_are_counted_once_across_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.standard_normal((450, 32)))
    vectors[100:250] = rotate_vectors(np.tile(vectors[100], (150, 1)), 0.995, rng)
    vectors[250:280] = vectors[101]
    labels = np.zeros(450, int)
    result = search(spark, vectors, labels, tile_rows=16)
    assert (
        result.n_links.tolist()
        == exact_adjacency_matrix(vectors, labels).sum(axis=1).tolist()
    )
    assert result.component_id.tolist() == [
        100 if 100 <= n < 280 else n for n in range(450)
    ]


def test_invalid_rows_are_isolated_and_components_are_transitive(spark):
    x = [1.0, 0.0, 0.0]
    rotated = [[np.cos(a).item(), np.sin(a).item(), 0.0] for a in (0.25, 0.5)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, NAN, 0.0],
        [INF, 0.0, 0.0],
    ]
    rows = [(1, rotated[1], 0), (2, rotated[0], 0), (3, x, 0), (3, x, 0), (None, x, 0)]
    rows += [(4, x, 1), (5, x, None), (6, x, None), (7, [*x, 0.0], 0)]
    rows += [(8, [1e-30] * 3, 0), (9, [3e38] * 3, 0)]
    rows += [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    result = embedding_components(
        with_extra_columns(embeddings(spark, rows), "id", "scope", "n_links")
    )
    expected = [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (3, 1, 1, False)]
    expected += [(8, 1, 8, True), (9, 1, 8, False)]
    expected += [(n, 0, n, True) for n in (None, *range(4, 8), *range(10, 22))]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_duplicate_id_resolution_is_order_independent(spark):
    x, y = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, x, 0), (2, y, 0), (3, x, 0), (3, y, 0), (3, None, 0)]
    input_dfs = [embeddings(spark, rows), embeddings(spark, rows[::-1])]
    result, reversed_result = (
        sorted(embedding_components(df).collect()) for df in input_dfs
    )
    matched_id = result[-1].component_id
    expected = [(n, int(n == matched_id), n, True) for n in (1, 2)] + [
        (3, 1, matched_id, False)
    ] * 3
    assert result == reversed_result == expected


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [2.0], 0)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert (
        embedding_components(embeddings(spark, rows)).collect()
        == [(1, 0, 1, True)][: len(rows)]
    )


def test_embedding_groups_matches_sql_on_sample_data(spark, small_dir):
    assert_job_matches_sql(embedding_groups, spark, small_dir)
