"""Jobs that run each operator with production settings on a full table in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from fleetlens.llm.embedding_dedup import embedding_components
from fleetlens.llm.exact_repeats import bytes_outside_spans, find_repeated_spans
from fleetlens.llm.fuzzy_passages import find_passages, remove_passages
from fleetlens.llm.inputs import load_piece_model, read_documents, read_embeddings
from fleetlens.llm.language import fit_language_model, identify_languages
from fleetlens.llm.mixing import allocate_copies, cyclic_weights
from fleetlens.llm.pieces import decode, encode_documents
from fleetlens.llm.quality import score_quality
from fleetlens.llm.simhash import simhash_components
from fleetlens.llm.spans import total_span_length
from fleetlens.llm.top_k import top_inner_products

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return per-document stats and a hash of the kept bytes."""
    docs = find_repeated_spans(read_documents(spark, data_dir))
    spans = col("removed_spans")
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(col("text"), spans), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, learned without labels, and its ``keep`` flag."""
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality_score", "keep"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash_components(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep in each group."""
    return embedding_components(read_embeddings(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of passages in earlier documents.

    ``n_passages`` also counts passages that later documents copy from this one. ``n_removed`` is
    measured in words.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    passages = find_passages(docs)
    spans = col("removed_spans")
    stacked = passages.selectExpr(
        "stack(2, doc_id, source_id, source_id, NULL) AS (doc_id, source)"
    )
    aggs = count("*").alias("n"), collect_set("source").alias("ids")
    # Join the stats before removing passages so that both joins share one shuffle of the texts.
    with_stats = docs.join(
        stacked.groupBy("doc_id").agg(*aggs).hint("merge"), "doc_id", "left"
    )
    return remove_passages(with_stats, passages).select(
        "doc_id",
        coalesce("n", lit(0)).alias("n_passages"),
        total_span_length(spans).alias("n_removed"),
        sort_array(coalesce("ids", array())).alias("source_ids"),
        spans,
        "text",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check whether decoding round-trips."""
    model = load_piece_model(model_path)
    encoded = encode_documents(read_documents(spark, data_dir), model)
    round_trips = decode(col("token_ids"), model).eqNullSafe(col("text"))
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_documents(spark, data_dir)
    mix = allocate_copies(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by integer inner product."""
    vectors = read_embeddings(spark, data_dir)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)
