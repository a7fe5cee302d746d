"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the schema of the documents table.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fleetlens.entrypoints import Job, Option
from fleetlens.llm.exact_repeats import remove_repeats
from fleetlens.llm.inputs import load_piece_model, read_documents
from fleetlens.llm.jobs import MAX_COPIES, MIX_SHARE, SOURCE_WEIGHTS
from fleetlens.llm.mixing import cyclic_weights, mix_sources
from fleetlens.llm.pieces import encode_documents
from fleetlens.llm.quality import drop_low_quality
from fleetlens.llm.simhash import drop_near_duplicates
from fleetlens.sources.output import Output
from fleetlens.sources.scratch import materialize, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents, using a classifier trained on this corpus."""
    return drop_low_quality(docs.select(COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the lowest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop any documents left empty."""
    deduped_df = remove_repeats(docs.select(COLUMNS), min_bytes=200, drop_emptied=True)
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; upsampled documents become duplicate rows."""
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs.select(COLUMNS), weights, MIX_SHARE, MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of each row with its SentencePiece token ids."""
    return encode_documents(docs.select(COLUMNS), load_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("mix_sources", mix),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, encode) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            docs = stack.enter_context(staged(spark, stage(spark, docs, sf_dir)))
        return materialize(encode(spark, docs, sf_dir))


class PrepareCorpus(Job):
    """Run the pipeline from the command line."""

    input_path = Option("folder that holds documents.parquet")
    output_path = Option("folder in which training_tokens replaces an earlier result")

    def run(self, spark: SparkSession) -> DataFrame:
        tokens_df = run(spark, self.input_path)
        published_df = Output(spark, self.output_path).publish(
            "training_tokens", tokens_df
        )
        return published_df.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"))
