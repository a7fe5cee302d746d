"""Language identification by logistic regression on TF-IDF vectors of character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    struct,
    transform,
    xxhash64,
)

from fleetlens.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    to_padded_matrix,
    sliced_udf,
    slices,
)
from fleetlens.llm.linear import Ftrl, SparseRows, softmax, sum_by_index
from fleetlens.llm.sampling import bounded_sample, uniform
from fleetlens.sources.scratch import staged

UNDETERMINED = "und"
FEATURE_BITS = 18
LONGEST_NGRAM = 3

_SLICE_BYTES = 1 << 18
_CALIBRATION_SHARE = 0.15
_TEMPERATURES = np.geomspace(1 / 16, 16, 81)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character 1- to 3-grams in each lowercased, space-padded text."""
    padded = [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    key_type = np.uint32 if len(texts) << FEATURE_BITS < 1 << 32 else np.uint64
    row = np.repeat(
        np.arange(len(texts), dtype=key_type) << FEATURE_BITS, list(map(len, padded))
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        start_row = row[: len(hashes)]
        keys.append(
            (start_row | hashes >> 32 - FEATURE_BITS)[start_row == row[offset:]]
        )
    return SparseRows.counted(np.concatenate(keys), len(texts), FEATURE_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with per-feature ``idf`` and ``weights`` by language and feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with sublinear term frequencies."""
        counts = count_ngrams(texts)
        return counts.normalized(
            (1 + np.log(counts.values)) * self.idf[counts.features]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its probability (``score``)."""
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        def predict_batch(texts: pa.Array) -> pa.Array:
            probs = softmax(
                self.features(texts).logits(self.weights) / self.temperature
            )
            has_letter = [
                any(map(str.isalpha, text or "")) for text in texts.to_pylist()
            ]
            label_ids = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
            labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
            scores = pa.array(probs.max(axis=1) * has_letter)
            return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

        return sliced_udf(
            predict_batch, "lang_pred string, score double", _SLICE_BYTES
        )(text)


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(1 << FEATURE_BITS, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in slices(batch["text"], _SLICE_BYTES)
        ):
            np.add.at(totals, count_ngrams(chunk).features, 1)
        yield {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}

    partial_counts = map_partitions(texts, count_doc_freqs, "feature long, texts long")
    doc_freqs = sum_by_index(partial_counts, 1 << FEATURE_BITS)
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature that minimizes cross-entropy on held-out examples.

    As in Platt scaling, the targets are smoothed with one pseudo-count. Otherwise a model that
    classifies every example correctly would become overconfident.
    """
    if not (count := examples.count()):
        return 1.0

    def compute_losses(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = slices(batch["text"], _SLICE_BYTES)
        logits = np.vstack(
            [model.features(chunk).logits(model.weights) for chunk in chunks]
        )
        targets = (to_padded_matrix(batch["target"]) * count + 1 / logits.shape[1]) / (
            count + 1
        )
        probs_by_temp = (
            np.maximum(softmax(logits / temp), 1e-300) for temp in _TEMPERATURES
        )
        losses = [-(targets * np.log(probs)).sum() for probs in probs_by_temp]
        yield {"step": np.arange(len(losses)), "loss": losses}

    batch_losses = map_batches(examples, compute_losses, "step long, loss double")
    total_losses = sum_by_index(batch_losses, len(_TEMPERATURES))
    return float(_TEMPERATURES[total_losses.argmin()])


def fit_language_model(
    docs: DataFrame, sample_rows: int = 20_000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the documents with non-null ``lang`` and ``text``.

    Document frequencies are computed over all of them. Weights and temperature are fitted on at
    most ``sample_rows`` distinct examples, balanced across languages as far as possible so that
    rare ones are learned. IDs are ignored, and the training and calibration sets share no text.
    The model uses 1 MB per language.
    """
    labelled = docs.select(
        "lang", "text", xxhash64("lang", "text").alias("key")
    ).dropna()
    with staged(docs.sparkSession, labelled.drop("text")) as keys:
        stats = (
            keys.groupBy("lang")
            .agg(F.count("*"), approx_count_distinct("key"))
            .collect()
        )
        class_sizes = {
            language: num_distinct for language, _, num_distinct in sorted(stats)
        }
        idf = _compute_idf(
            labelled.select("text"), sum(num_rows for _, num_rows, _ in stats)
        )
        model = LanguageModel(tuple(class_sizes), idf)
        if not class_sizes:
            return model
        languages = lit(list(class_sizes))
        class_size = map_from_arrays(languages, lit(list(class_sizes.values())))[
            col("lang")
        ]
        sample = bounded_sample(labelled, class_size, sample_rows, "key", keys)

    target = transform(languages, lambda name: (name == col("lang")).cast("double"))
    with staged(docs.sparkSession, sample.withColumn("target", target)) as examples:
        has_enough_rows = class_size * _CALIBRATION_SHARE > 1
        is_held_out = has_enough_rows & (
            uniform("calibration", "text") < _CALIBRATION_SHARE
        )
        shape = len(class_sizes), 1 << FEATURE_BITS
        weights = learner.fit(examples.filter(~is_held_out), model.features, shape)
        model = replace(model, weights=weights)
        return replace(
            model, temperature=_fit_temperature(model, examples.filter(is_held_out))
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its calibrated probability, ``score``.

    Predictions depend only on the full text, so IDs may be null or duplicated. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if the model had no training
    data. Ties are broken by language name. Existing ``lang_pred`` and ``score`` columns are
    overwritten, and all other columns are preserved.
    """
    prediction = model.predict(col("text"))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
