"""Synthetic documents and embeddings for tests."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "ed", "st", "ly"],
    "bb": ["sch", "ung", "ei", "ü", "keit", "ge", "en", "ß"],
    "cc": ["да", "но", "ст", "ов", "ий", "ра", "ть", "же"],
}
VOCABULARIES = {
    language: [
        "".join(parts) for n in range(1, 5) for parts in product(syllables, repeat=n)
    ]
    for language, syllables in SYLLABLES.items()
}


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    """Sample words from a synthetic language, with short words far more frequent than long ones."""
    vocabulary = VOCABULARIES[language]
    return [
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, grouped into sentences."""
    remaining_words = words(rng, num_words, language)
    sentences = []
    while remaining_words:
        sentence_length = rng.randint(4, 16)
        sentences.append(" ".join(remaining_words[:sentence_length]).capitalize() + ".")
        remaining_words = remaining_words[sentence_length:]
    return " ".join(sentences)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame from texts (with IDs starting at 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def embeddings(spark: SparkSession, rows, element_type: str = "float") -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding, label)`` tuples."""
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one with a dot in its name."""
    return df.withColumns({name: lit("clutter") for name in [*names, "odd.name"]})
