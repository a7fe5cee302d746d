import random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, col, expr, when

from fleetlens.llm.inputs import read_documents
from fleetlens.llm.jobs import predicted_languages
from fleetlens.llm.language import (
    FEATURE_BITS,
    fit_language_model,
    identify_languages,
    count_ngrams,
)
from fleetlens.llm.linear import Ftrl
from fleetlens.llm.sampling import bounded_sample
from tests.llm.corpora import SYLLABLES, documents, generate_text, with_extra_columns


def create_labelled_docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_ngrams_do_not_cross_document_boundaries():
    counts = count_ngrams(pa.array(["aAa", None, "b"]))
    by_text = np.split(counts.values, counts.bounds[1:-1])
    assert [sorted(values) for values in by_text] == [
        [1] * 5 + [2, 2, 3],
        [1, 2],
        [1] * 4 + [2],
    ]


def test_stronger_l1_penalty_increases_sparsity():
    rng = random.Random(0)
    texts = pa.array(
        [generate_text(rng, 20, "aa" if n % 2 else "bb") for n in range(64)]
    )
    batch = texts, np.eye(2)[np.arange(64) % 2]

    def featurize(batch_texts):
        counts = count_ngrams(batch_texts)
        return counts.normalized(counts.values)

    weights = [
        Ftrl(l1=l1).train([batch], featurize, (2, 1 << FEATURE_BITS)) for l1 in (0, 1)
    ]
    assert 0 < np.count_nonzero(weights[1]) < np.count_nonzero(weights[0]) / 2
    assert (
        featurize(texts).logits(weights[1]).argmax(axis=1) == np.arange(64) % 2
    ).all()


def test_sample_respects_size_limit_with_duplicate_and_null_ids(spark):
    docs = spark.range(3000).selectExpr(
        "IF(id < 1000, id, IF(id < 2000, 7, NULL)) AS doc_id"
    )
    assert bounded_sample(docs, 3000, 2500).count() <= 1001
    assert bounded_sample(docs.distinct(), 1001, 50).count() == 50


def test_handles_rare_languages_and_edge_case_texts(spark):
    rng = random.Random(1)
    languages = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 6
    rows = [
        (n, generate_text(rng, 30, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [(900, None, "dd"), (901, "some text", None), (None, "", "aa"), rows[0]]
    model = fit_language_model(
        create_labelled_docs(spark, rows), sample_rows=120, learner=Ftrl(shard_rows=60)
    )
    assert model.languages == ("aa", "bb", "cc")

    mixed_text = f"{generate_text(rng, 30, 'aa')} {generate_text(rng, 100_000, 'bb')}"
    texts = [
        *(generate_text(rng, 15, language) for language in SYLLABLES),
        mixed_text,
        None,
        "",
        "12 ½!",
    ]
    predictions = identify_languages(
        with_extra_columns(documents(spark, texts), "lang", "score"), model
    )
    _, labels, scores = zip(
        *sorted(predictions.select("doc_id", "lang_pred", "score").collect())
    )
    assert labels == ("aa", "bb", "cc", "bb", "und", "und", "und")
    assert all(1 / 3 < score <= 1 for score in scores[:4]) and scores[4:] == (0, 0, 0)


def test_training_handles_null_ids_and_heavy_duplication(spark):
    rng = random.Random(3)
    rows = [
        (None, generate_text(rng, 30, language), language)
        for language in ["aa", "bb"] * 40
    ]
    rows += rows[:1] * 3000 + [(None, generate_text(rng, 200, "cc"), "cc")] * 3000
    model = fit_language_model(create_labelled_docs(spark, rows), sample_rows=60)
    test_df = documents(
        spark, [generate_text(rng, 100, language) for language in SYLLABLES]
    )
    assert [
        row.lang_pred for row in identify_languages(test_df, model).collect()
    ] == list(SYLLABLES)


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(2)

    def make_noisy_row(doc_id: int) -> tuple:
        true_lang, wrong_lang = rng.sample(["aa", "bb"], 2)
        return (
            doc_id,
            generate_text(rng, 6, true_lang),
            wrong_lang if rng.random() < 0.2 else true_lang,
        )

    docs = create_labelled_docs(spark, list(map(make_noisy_row, range(4000))))
    model = fit_language_model(docs.filter("doc_id < 3000"))
    predictions = identify_languages(docs.filter("doc_id >= 3000"), model)
    confidence, accuracy = predictions.agg(
        avg("score"), expr("avg(int(lang = lang_pred))")
    ).first()
    assert accuracy > 0.7 and abs(confidence - accuracy) < 0.06


def test_handles_empty_training_and_prediction_inputs(spark):
    model = fit_language_model(create_labelled_docs(spark, []))
    assert identify_languages(documents(spark, ["abc"]), model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_sample_corpus_holdout_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    holdout_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(holdout_ids), "xx").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = [
        row
        for row in predicted_languages(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in rows} == holdout_ids
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.97
