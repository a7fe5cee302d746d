import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.jobs import quality_scores
from fleetlens.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from fleetlens.llm.quality import drop_low_quality, fit_quality_model, score_quality
from fleetlens.llm.text_signals import (
    TextProfile,
    hashed_text_features,
    encode_vote_patterns,
    decode_vote_patterns,
)
from tests.llm.corpora import documents, generate_text, with_extra_columns, words

# Generators of synthetic, deliberately corrupted text.
JUNK_GENERATORS = [
    lambda rng: " ".join(word + rng.choice("#$%") * 3 for word in words(rng, 80)),
    lambda rng: " ".join(word.upper() + "!!" for word in words(rng, 80)),
    lambda rng: " | ".join(word * 3 for word in words(rng, 60)),
    lambda rng: " ".join(words(rng, 1) * 90),
    lambda rng: " ".join([generate_text(rng, 9)] * 15),
]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    y_true = (rng.random(50_000) < 0.7).astype(int)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, y_true[:, None], 1 - y_true[:, None]
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    y_pred = model.posteriors(votes).argmax(axis=1)
    assert (y_pred == y_true).mean() > (majority_vote == y_true).mean() + 0.03


def test_junk_triggers_multiple_heuristics_and_clean_text_triggers_none():
    rng = random.Random(0)
    texts = pa.array(
        [
            generate_text(rng, 200),
            generate_text(rng, 200, "cc"),
            *(make_junk(rng) for make_junk in JUNK_GENERATORS),
        ]
    )
    bad_vote_counts = (
        decode_vote_patterns(encode_vote_patterns(TextProfile(texts))) == BAD
    ).sum(axis=1)
    assert bad_vote_counts[:2].tolist() == [0, 0] and bad_vote_counts[2:].min() >= 3


def test_votes_and_features_are_independent_of_batching():
    texts = ["a a", "a a a b", None, "B a!! a", "", " a a a b ", "7"]
    batch_profile = TextProfile(pa.array(texts))
    row_profiles = [TextProfile(pa.array([text], pa.string())) for text in texts]
    assert encode_vote_patterns(batch_profile).tolist() == [
        encode_vote_patterns(profile)[0] for profile in row_profiles
    ]
    features = np.concatenate(
        [hashed_text_features(profile).features for profile in row_profiles]
    )
    assert hashed_text_features(batch_profile).features.tolist() == features.tolist()


def test_filters_unseen_junk_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    train_texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(300)]
    train_texts += [make_junk(rng) for make_junk in JUNK_GENERATORS * 12] + [None, ""]
    model = fit_quality_model(documents(spark, train_texts), sample_rows=300)
    assert min(model.accuracies().values()) > 0.8

    good_rows = [
        (None, generate_text(rng, 50)),
        (1, generate_text(rng, 6)),
        (2, generate_text(rng, 100_000)),
    ]
    good_rows += [(3, generate_text(rng, 80, "bb"))] * 2
    bad_rows = list(
        enumerate(
            [None, "", " \n", *(make_junk(rng) for make_junk in JUNK_GENERATORS)], 10
        )
    )
    docs = with_extra_columns(
        documents(spark, good_rows + bad_rows), "keep", "quality_score", "target"
    )
    predictions = (
        score_quality(docs, model).select("doc_id", "keep", "quality_score").collect()
    )
    assert [row.keep for row in predictions] == [True] * len(good_rows) + [False] * len(
        bad_rows
    )
    assert [row.quality_score for row in predictions[5:8]] == [0, 0, 0]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(good_rows)


def test_training_handles_null_ids_and_heavy_duplication(spark):
    rng = random.Random(3)
    good_texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(150)]
    texts = [
        *good_texts,
        *good_texts[:1] * 2000,
        *(make_junk(rng) for make_junk in JUNK_GENERATORS * 8),
    ]
    docs = documents(spark, [(None, text) for text in texts])
    filtered_df = drop_low_quality(docs, fit_quality_model(docs, sample_rows=200))
    assert {row.text for row in filtered_df.collect()} == set(good_texts)


def test_clean_corpus_retains_all_rows(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [generate_text(rng, rng.randint(1, 200)) for _ in range(200)]
    )
    assert drop_low_quality(docs).count() == 200


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert drop_low_quality(documents(spark, texts)).count() == 0


def test_sample_corpus_predictions_match_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(str(Path(sample_dir, "labels.parquet")))
    scored_pdf = quality_scores(spark, sample_dir).join(labels, "doc_id").toPandas()
    assert scored_pdf.keep[scored_pdf.quality == 1].mean() > 0.99
    assert scored_pdf.keep[scored_pdf.quality == 0].mean() < 0.05
