import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetlens.llm.inputs import load_piece_model
from tests.llm.corpora import generate_text, with_extra_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts, passage = [generate_text(rng, 150) for _ in range(90)], generate_text(
        rng, 60
    )
    texts[10:13] = [f"{text}\n{passage}" for text in texts[10:13]]
    texts += [texts[0], texts[1].replace(" ", "  "), generate_text(rng, 60_000)]
    # Synthetic text, deliberately corrupted for this test.
    texts += [
        None,
        "",
        *(generate_text(rng, 80).upper().replace(" ", "### ") for _ in range(10)),
    ]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    rows += [rows[5], (None, generate_text(rng, 99), "aa", "a", 1)]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "keep", "token_ids"
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
        assert (
            docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes or len(results) == 5
        )
    filtered, deduplicated, trimmed, mixed, tokenized = results

    assert {row.doc_id for row in filtered} == {*range(93), None}
    assert sorted(row.doc_id for row in deduplicated) == [*range(90), 92]
    assert {row.doc_id for row in trimmed if row.text != texts[row.doc_id]} == {
        10,
        11,
        12,
    }
    assert all(
        row.n_chars == len(row.text) and passage[:200] not in row.text
        for row in trimmed
    )
    assert set(mixed) <= set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = SentencePieceProcessor(model_proto=load_piece_model().serialized)
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "token_ids" in result.columns
