"""Find near-duplicate embeddings using learned binary codes and exact cosine reranking."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, reverse, size, struct, when, xxhash64

from fleetlens.llm.arrays import spanning_forest_edges
from fleetlens.llm.batches import (
    Columns,
    to_padded_matrix,
    columns_to_numpy,
    sliced_udf,
)
from fleetlens.llm.binary_codes import Quantiser, fit_quantiser, normalize_rows
from fleetlens.llm.hamming import MultiIndex, map_tiles, assign_tiles
from fleetlens.llm.sampling import bounded_sample
from fleetlens.llm.vectors import is_finite
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import skew_join
from fleetlens.sources.scratch import materialize

_RADIUS = 1
_COMPONENTS_PER_BATCH = 1 << 20
_LINKS_SCHEMA = "node long, other long, links long"


def _encode(quantiser: Quantiser, vectors: pa.Array) -> pa.Array:
    segments = quantiser.segments(to_padded_matrix(vectors))
    offsets = np.arange(len(segments) + 1, dtype=np.int32) * segments.shape[1]
    return pa.ListArray.from_arrays(offsets, segments.ravel())


def _filter_candidate_members(
    index: MultiIndex, members: pa.RecordBatch
) -> Iterator[Columns]:
    """Keep members with a Hamming neighbour in their tile, as only those need their embedding."""
    is_candidate = np.zeros(len(members), bool)
    for a, b in index.near_pairs(members):
        is_candidate[a] = is_candidate[b] = True
    yield dict(zip(members.column_names, members.filter(is_candidate).columns))


def _rerank(
    index: MultiIndex, min_cosine: float, members: pa.RecordBatch
) -> Iterator[Columns]:
    """Filter candidate pairs by exact cosine, yielding node degrees and then a spanning forest."""
    ids, copies = columns_to_numpy(members, "id", "copies")
    vectors = normalize_rows(to_padded_matrix(members["embedding"]))
    for a, b in index.near_pairs(members):
        n_batches = len(a) * vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
        batches = zip(np.array_split(a, n_batches), np.array_split(b, n_batches))
        cosines = np.concatenate(
            [np.vecdot(vectors[i], vectors[j]) for i, j in batches]
        )
        a = a[cosines >= min_cosine]
        b = b[cosines >= min_cosine]
        nodes, inverse = np.unique(ids[np.concatenate([a, b])], return_inverse=True)
        degrees = np.bincount(inverse, copies[np.concatenate([b, a])]).astype(np.int64)
        yield {"node": nodes, "other": nodes, "links": degrees}
        nodes, roots = spanning_forest_edges(ids[a], ids[b])
        yield {"node": nodes, "other": roots, "links": np.zeros_like(nodes)}


def _add_scope_and_content_key(vectors: DataFrame) -> DataFrame:
    """Add a ``scope`` blocking key and a ``content`` hash, which is null for invalid rows."""
    vector = col("embedding")
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = has_keys & is_finite(vector) & exists(vector, lambda x: x != 0)
    scope = xxhash64("label", size(vector))
    content = struct(xxhash64(scope, vector), xxhash64(reverse(vector), scope))
    return vectors.select(
        "vec_id", vector, scope.alias("scope"), when(is_valid, content).alias("content")
    )


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    recall: float = 0.99,
    sample_rows: int = 8192,
    segment_bits: int | None = None,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept`` for each input row.

    Vectors with the same length and ``label`` are linked if their cosine similarity is at least
    ``min_cosine``. There are no false positives. The index covers every row, but is fitted on at
    most ``sample_rows`` distinct vectors. It targets ``recall`` for pairs at the threshold, with
    higher recall for closer pairs. By default, segments have 16 bits, or more if needed for one
    bucket per vector.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite component. Identical vectors are searched once and always linked.
    Duplicate rows count as one vector and are repeated in the output. The same applies to distinct
    rows that share an id, where the valid vector with the smallest hash is used. Other columns are
    ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    keyed_df = _add_scope_and_content_key(vectors)
    members_df = materialize(
        keyed_df.groupBy("vec_id").agg(F.min("content").alias("content"))
    )
    groups_df = members_df.dropna().groupBy("content")
    groups_df = materialize(
        groups_df.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    embeddings_df = keyed_df.selectExpr("vec_id AS id", "scope", "embedding", "content")
    distinct_df = materialize(
        embeddings_df.join(groups_df, ["id", "content"]).dropDuplicates(["id"])
    )

    links_df = vectors.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    if count := distinct_df.count():
        bits = segment_bits or max(16, count.bit_length())
        sample = bounded_sample(
            distinct_df.select("id", "embedding"), count, sample_rows, "id"
        )
        sample = to_padded_matrix(
            sample.toArrow().sort_by("id")["embedding"].combine_chunks()
        )
        quantiser, max_distance = fit_quantiser(
            sample, bits, _RADIUS, min_cosine, recall, seed
        )
        index = MultiIndex(bits, _RADIUS, max_distance, tile_rows)
        segments = sliced_udf(partial(_encode, quantiser), "array<long>")("embedding")
        codes_df = materialize(
            distinct_df.select("id", "scope", segments.alias("segments"))
        )
        tiles_df = assign_tiles(index, codes_df)
        tiles_df = map_tiles(
            tiles_df,
            partial(_filter_candidate_members, index),
            tiles_df.schema.simpleString(),
        )
        tiles_df = skew_join(
            tiles_df, distinct_df.select("id", "copies", "embedding"), ["id"]
        )
        links_df = materialize(
            map_tiles(tiles_df, partial(_rerank, index, min_cosine), _LINKS_SCHEMA)
        )

    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = degrees_df.join(connected_components(links_df, []), "node", "left")
    groups_df = groups_df.join(
        components_df.withColumnRenamed("node", "id"), "id", "left"
    )
    members_df = skew_join(members_df, groups_df, ["content"], "left")
    return skew_join(
        vectors.select("vec_id"), members_df, ["vec_id"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, id, vec_id) AS component_id",
        "coalesce(root, id, vec_id) <=> vec_id AS kept",
    )
