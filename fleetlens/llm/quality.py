"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labeling functions vote on every document. A label model estimates their accuracies from
their agreement, and its posteriors are used to train a linear classifier on hashed features. The
classifier also scores texts on which the labeling functions abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from fleetlens.llm.batches import sliced_udf
from fleetlens.llm.label_model import GOOD, LabelModel, fit_label_model
from fleetlens.llm.linear import Ftrl, SparseRows, softmax, sum_by_index
from fleetlens.llm.sampling import bounded_sample
from fleetlens.llm.text_signals import (
    FEATURE_BITS,
    LABELING_FUNCTIONS,
    TextProfile,
    hashed_text_features,
    encode_vote_patterns,
    decode_vote_patterns,
)
from fleetlens.sources.scratch import staged


def _extract_features(texts: pa.Array) -> SparseRows:
    return hashed_text_features(TextProfile(texts))


def _compute_vote_patterns(texts: pa.Array) -> pa.Array:
    return pa.array(encode_vote_patterns(TextProfile(texts)))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the classifier weights, indexed by class and hashed feature."""

    labels: LabelModel
    weights: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function, keyed by name."""
        return dict(
            zip(
                (lf.name for lf in LABELING_FUNCTIONS),
                self.labels.accuracies().tolist(),
            )
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            good_probs = softmax(features.logits(self.weights))[:, GOOD]
            return pa.array(np.where(np.diff(features.bounds) > 0, good_probs, 0.0))

        return sliced_udf(score_batch, "double")(text)


def fit_quality_model(
    docs: DataFrame, sample_rows: int = 20_000, learner: Ftrl = Ftrl()
) -> QualityModel:
    """Fit the label model on all documents' votes, and the classifier on ``sample_rows`` documents.

    Only one count per vote pattern is collected to the driver, regardless of the document count.
    The sample is deduplicated by text, so duplicates cannot dominate it and ids are ignored.
    """
    texts = docs.select("text", xxhash64("text").alias("key"))
    pattern = sliced_udf(_compute_vote_patterns, "long")("text").alias("pattern")
    with staged(docs.sparkSession, texts.select("key", pattern)) as votes:
        counts = sum_by_index(
            votes.select("pattern", lit(1).alias("texts")), 3 ** len(LABELING_FUNCTIONS)
        )
        distinct_count = votes.agg(approx_count_distinct("key")).first()[0]
        sample = bounded_sample(texts, distinct_count, sample_rows, "key", votes)
    patterns = np.flatnonzero(counts)
    label_model = fit_label_model(decode_vote_patterns(patterns), counts[patterns])

    def compute_posteriors(texts: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posteriors(
                decode_vote_patterns(encode_vote_patterns(TextProfile(texts)))
            ).tolist()
        )

    sample = sample.withColumn(
        "target", sliced_udf(compute_posteriors, "array<double>")("text")
    )
    with staged(docs.sparkSession, sample) as examples:
        return QualityModel(
            label_model,
            learner.fit(examples, _extract_features, (2, 1 << FEATURE_BITS)),
        )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` column and a ``keep`` flag for scores of at least ``min_score``.

    If no ``model`` is given, one is fitted on ``docs``. Texts that are null or have no words score
    0. Rows are scored on their text alone, so ids may be null or duplicated. Existing columns with
    the output names are overwritten, and all others are preserved.
    """
    score = (model or fit_quality_model(docs)).score(col("text"))
    return docs.withColumns({"quality_score": score, "keep": score >= min_score})


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` would keep, leaving the schema unchanged."""
    return docs.filter(
        (model or fit_quality_model(docs)).score(col("text")) >= min_score
    )
