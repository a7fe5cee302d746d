"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and multi-index hashing."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from fleetlens.llm.arrays import spanning_forest_edges
from fleetlens.llm.batches import Columns, columns_to_numpy, sliced_udf
from fleetlens.llm.hamming import MultiIndex, map_tiles, assign_tiles
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import skew_join
from fleetlens.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "long")(text)


def _links_by_id(fingerprints_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Build edges from each id with multiple fingerprints to the minimum id of each fingerprint."""
    has_multiple = (F.min("fingerprint") != F.max("fingerprint")).alias("varied")
    reused_ids_df = fingerprints_df.groupBy("doc_id").agg(has_multiple).filter("varied")
    versions_df = skew_join(
        fingerprints_df, reused_ids_df, ["doc_id"], "left_semi"
    ).distinct()
    return skew_join(versions_df, distinct_df, ["fingerprint"]).selectExpr(
        "doc_id node", "id other"
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_rows: int = 256
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` row with the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. One of their two
    halves then differs in at most half as many bits, so the search is exact. Fingerprints are
    deduplicated before the search, and tasks emit a spanning forest instead of all their edges.
    """
    index = MultiIndex(32, max_distance // 2, max_distance, tile_rows)

    def iter_forest_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        (ids,) = columns_to_numpy(batch, "id")
        for a, b in index.near_pairs(batch):
            yield dict(zip(["node", "other"], spanning_forest_edges(ids[a], ids[b])))

    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).dropna()
    )
    segments_expr = "array(shiftrightunsigned(fingerprint, 32), fingerprint & 4294967295) AS segments"
    tiles_df = assign_tiles(
        index, distinct_df.selectExpr("id", "0L AS scope", segments_expr)
    )
    edges_df = map_tiles(tiles_df, iter_forest_edges, "node long, other long")
    roots_df = connected_components(
        edges_df.unionByName(_links_by_id(fingerprints_df, distinct_df)), []
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "id"), "id", "left"
    )
    components_df = components_df.select(
        "fingerprint", coalesce("root", "id").alias("least")
    )
    component_id = when(col("doc_id").isNotNull(), col("least"))
    joined_df = skew_join(fingerprints_df, components_df, ["fingerprint"], "left")
    return joined_df.select("doc_id", "fingerprint", component_id.alias("component_id"))


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and blank texts have fingerprint 0, which is linked like any other. Duplicate rows are
    preserved, and different texts with the same ``doc_id`` belong to one component. A row with a
    null ``doc_id`` is never linked and has a null component. Other columns are ignored.
    """
    fingerprints_df = docs.select(
        "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
    )
    return link_fingerprints(materialize(fingerprints_df), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``simhash_components`` component.

    All columns are preserved. If several rows have that id, one with the smallest text is kept
    (nulls first). Rows with a null ``doc_id`` are dropped.
    """
    components_df = simhash_components(docs, shingle_words, max_distance)
    canonical_ids_df = components_df.filter("doc_id = component_id").select("doc_id")
    candidates_df = docs.join(canonical_ids_df, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    min_text_row = min_by("row", struct("row.text")).alias("row")
    return candidates_df.groupBy("doc_id").agg(min_text_row).select("row.*")
