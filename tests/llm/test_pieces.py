import random
import struct

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.inputs import load_piece_model, read_documents
from fleetlens.llm.jobs import encoded_documents
from fleetlens.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from fleetlens.llm.pieces import decode, encode_documents
from fleetlens.llm.viterbi import WordTokenizer
from tests.llm.corpora import documents, generate_text, with_extra_columns


def field(number: int, value: bytes) -> bytes:
    return bytes([number << 3 | 2, len(value)]) + value


def build_piece_model(
    model_type: int, scores: dict[str, float], last_type: int = NORMAL
) -> PieceModel:
    """Build a model from a hand-encoded protobuf, with default normalization and no byte fallback."""
    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [(piece, score, NORMAL) for piece, score in scores.items()] + [
        ("q", -9, last_type)
    ]
    pieces = [
        field(
            1,
            field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    ]
    return PieceModel.parse(b"".join(pieces) + field(2, bytes([0x18, model_type])))


def assert_matches_sentencepiece(spark, model: PieceModel, texts: list[str]) -> None:
    reference = SentencePieceProcessor(model_proto=model.serialized)
    encoded = encode_documents(documents(spark, texts), model)
    rows = encoded.withColumn("decoded", decode(col("token_ids"), model)).collect()
    assert [row.token_ids for row in rows] == reference.encode(texts)
    assert [row.decoded for row in rows] == [
        reference.decode(row.token_ids) for row in rows
    ]


def test_pretrained_bpe_model_matches_sentencepiece(spark):
    rng = random.Random(0)
    fragments = [
        *"aeinst.,;\n\r\t\0é梦😀𝒳▁",
        " ",
        "  ",
        " " * 17,
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "12",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        generate_text(rng, 50_000, "bb"),
        "a" * 5000,
        "".join(rng.choices("abc", k=20_000)),
    ]
    assert_matches_sentencepiece(spark, load_piece_model(), texts)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("grain", [1.0, 1 / 1024])
def test_random_vocabularies_match_sentencepiece_with_and_without_ties(
    spark, kind, grain
):
    rng = random.Random(kind)
    subwords = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = [*"▁abc", *subwords, *(f"▁{piece}" for piece in subwords[:20])]
    model = build_piece_model(
        kind, {piece: -round(rng.uniform(1, 8) / grain) * grain for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbcc x", k=rng.randrange(30))) for _ in range(1500)]
    assert_matches_sentencepiece(spark, model, texts)


def test_tokenizing_sorted_words_takes_one_step_per_trie_node():
    class CountingTokenizer(WordTokenizer):
        steps = 0

        def _advance(self, forward, character):
            self.steps += 1
            return super()._advance(forward, character)

    words = sorted(
        ["▁inter", "▁internal", "▁international", "▁internet", "▁into", "▁x"]
    )
    tokenizer = CountingTokenizer(load_piece_model())
    batch_tokens = list(tokenizer.split_sorted(words))
    assert tokenizer.steps == len(
        {word[:n] for word in words for n in range(1, len(word) + 1)}
    )
    assert batch_tokens == [next(tokenizer.split_sorted([word])) for word in words]


def test_handles_nulls_duplicates_and_column_collisions(spark):
    model = load_piece_model()
    docs = documents(spark, [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a")])
    encoded = encode_documents(with_extra_columns(docs, "token_ids", "n_tokens"), model)
    rows = encoded.select(
        "token_ids", "n_tokens", decode(col("token_ids"), model)
    ).collect()
    assert rows == [(None, 0, None), ([], 0, ""), *[([264], 1, "a")] * 3]
    assert encode_documents(documents(spark, []), model).count() == 0


def test_decodes_arbitrary_and_invalid_token_ids(spark):
    model, rng = load_piece_model(), random.Random(1)
    sequences = [
        rng.choices(range(limit), k=rng.randrange(9))
        for limit in [5, 300, 32_000] * 300
    ]
    ids_df = spark.createDataFrame(
        list(zip([*sequences, [None, -1, 99_999]])), "ids array<int>"
    )
    reference = SentencePieceProcessor(model_proto=model.serialized)
    expected = [reference.decode(ids) for ids in [*sequences, [0, 0, 0]]]
    assert [
        text for (text,) in ids_df.select(decode(col("ids"), model)).collect()
    ] == expected


@pytest.mark.parametrize(
    ("scores", "last_type"), [({"a▁b": -1}, NORMAL), ({}, USER_DEFINED)]
)
def test_rejects_models_incompatible_with_per_word_encoding(scores, last_type):
    with pytest.raises(ValueError):
        build_piece_model(UNIGRAM, scores, last_type)


def test_sample_corpus_round_trips_and_matches_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=load_piece_model().serialized)
    encoded = encoded_documents(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    for row in encoded.collect():
        assert row.round_trips and row.token_ids == reference.encode(row.text)
