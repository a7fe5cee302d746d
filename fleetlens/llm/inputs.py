"""Loaders for the input tables and tokenizer used by the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.piece_model import PieceModel
from fleetlens.session import configure
from fleetlens.sources.files import join_path, read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(configure(spark), join_path(data_dir, "documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``embeddings.parquet``: ``vec_id``, ``embedding`` and ``label``."""
    return read_table(configure(spark), join_path(data_dir, "embeddings.parquet"))


def load_piece_model(model_path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``model_path``, or the default one in ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        model_path or join_path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
