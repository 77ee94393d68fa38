import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from trastienda.llm import pieces
from trastienda.llm.pieces import (
    DEFAULT_MODEL,
    EMPTY_WINDOW,
    PieceModel,
    PieceTokenizer,
)

# Protobuf fields to append to a serialized model: set the model type to unigram, and enable extra whitespace removal.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def serialized() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def make_varied_texts() -> list[str]:
    rng = random.Random(1)
    fragments = [
        "the",
        "ing",
        "a",
        "e",
        " ",
        "  ",
        "\n",
        "é",
        "梦",
        "😀",
        "🫠",
        "1",
        "=",
        "-",
        "<s>",
        "<0x41>",
        "tion",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        unit * count
        for unit in (" ", "a", "=", "ab", "-")
        for count in (2, 17, 33, 100, 2001)
    ]
    return [
        *EDGE_CASE_TEXTS[1:],
        *texts,
        *(row["text"] for row in read_sample_rows("documents", "sf0.001")),
    ]


@pytest.mark.parametrize("change", [b"", REMOVE_EXTRA_WHITESPACE_PROTO])
def test_bpe_model_matches_sentencepiece_library(serialized, change, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_STEPS", 5000)
    texts = make_varied_texts()
    reference = SentencePieceProcessor(model_proto=serialized + change)
    model = PieceModel(serialized + change)
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_unigram_model_finds_highest_scoring_segmentation(serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    model = PieceModel(serialized + UNIGRAM_MODEL_PROTO)
    scores = {
        reference.id_to_piece(piece_id): reference.get_score(piece_id)
        for piece_id in range(259, len(reference))
    }
    texts = [
        "a" * 501,
        "=" * 333,
        "internationalisation of the tokenizers",
        "thereinthe nationing  ofthe",
    ]
    ids = model.encode(pa.array(texts))
    for text, token_ids in zip(texts, ids.to_pylist()):
        normalized, best_scores = f" {text}".replace(" ", "▁"), [0.0]
        for end in range(1, len(normalized) + 1):
            best_scores.append(
                max(
                    best_scores[i] + scores.get(normalized[i:end], -1e30)
                    for i in range(max(end - 16, 0), end)
                )
            )
        assert sum(map(reference.get_score, token_ids)) == best_scores[-1]
    assert model.decode(ids).to_pylist() == texts


def test_streaming_encoder_emits_ids_incrementally_with_bounded_window(serialized):
    text = "withoutanyspacethepathsstillconverge" * 30
    model = PieceModel(serialized)
    window = EMPTY_WINDOW
    emitted_ids = []
    for character in f" {text}":
        ids, window = model.advance(window, character)
        emitted_ids += ids
        assert len(window) <= 16 and len(window[-1][1].pieces()) <= 8
    expected = SentencePieceProcessor(model_proto=serialized).encode(text)
    assert (
        emitted_ids == expected[: len(emitted_ids)]
        and len(emitted_ids) >= len(expected) - 8
    )


def test_edge_cases_and_duplicate_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "a ▁ b▁", " leading", "<s></s><unk>"]
    tokenizer = PieceTokenizer()
    df = with_conflicting_columns(documents(spark, texts), "ids", "n_tokens")
    encoded_df = tokenizer.encode(df.union(df))
    token_count_matches = F.col("n_tokens") == F.coalesce(F.array_size("ids"), F.lit(0))
    decoded_df = encoded_df.select(
        "doc_id", tokenizer.decode(F.col("ids")), "round_trip", token_count_matches
    )
    assert_rows(
        decoded_df,
        2 * [(doc_id, text, True, True) for doc_id, text in enumerate(texts)],
    )


def test_decode_handles_special_and_invalid_ids(spark):
    cases = [
        ([1, 264, 2], "a"),
        ([3 + 0xC3], "\N{REPLACEMENT CHARACTER}"),
        ([264, None, 99_999, -1], "a" + 3 * " ⁇ "),
    ]
    df = create_df(spark, "ids array<int>", [(ids,) for ids, _ in cases])
    assert_rows(df.withColumn("text", PieceTokenizer().decode(F.col("ids"))), cases)
