"""Test BPE dropout against SentencePiece and a naive encoder, and check lossless round trips."""

from __future__ import annotations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.batches import read_tokenizer_file
from tallylake.llm.pieces import PieceModel, decode, encode, is_merge_dropped
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    generate_text,
    records,
)
from tests.support import get_data_dir, table

TEXTS = [
    "The quick brown fox jumps over the international lazy dog.",
    "  two  spaces,\ttabs\r\nand      runs ",
    "Größe, déjà vu, 日本語のテキスト, 🦜 and \x00",
    " ",
    "",
    "a" * 64,
    "a" * 63 + " " + "ab" * 70 + " " * 90 + "x",
    "antidisestablishmentarianism" * 5,
    generate_text(0, 40),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.PIECE_MODEL)
    )


def naive_bpe_encode(processor, text, key, dropout):
    """Encode the whole text by applying the highest-scoring non-dropped merge until none remain."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if piece_id != processor.unk_id() and not is_merge_dropped(
                key, offset, piece_id, dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), index, offset, left + right)
                )
        if not candidates:
            break
        _, index, offset, merged = min(candidates)
        symbols[index : index + 2] = [(offset, merged)]
    ids = []
    for _, symbol in symbols:
        in_vocabulary = processor.piece_to_id(symbol) != processor.unk_id()
        ids += processor.piece_to_id(
            [symbol] if in_vocabulary else [f"<0x{b:02X}>" for b in symbol.encode()]
        )
    return ids


def collect_piece_ids(encoded_df):
    return [row["piece_ids"] for row in collect_sorted_by_id(encoded_df)]


def test_encoding_without_dropout_matches_sentencepiece(spark, model, library):
    texts = [*TEXTS, generate_text(1, 90_000), "xy" * 20_000]
    assert collect_piece_ids(
        encode(create_corpus(spark, texts), model, dropout=0)
    ) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.3, 1.0])
def test_encoding_with_dropout_matches_naive_bpe(spark, model, library, dropout):
    docs = create_corpus(spark, TEXTS).withColumn("key", F.xxhash64(F.lit(5), "doc_id"))
    for row in collect_sorted_by_id(encode(docs, model, dropout, seed=5)):
        assert row["piece_ids"] == naive_bpe_encode(
            library, row["text"], row["key"] % 2**64, dropout
        )


def test_encoding_depends_on_seed_but_not_partitioning(spark, model):
    docs = create_corpus(spark, [TEXTS[0] * 5] * 4)
    baseline_ids = collect_piece_ids(encode(docs, model, seed=1))
    assert baseline_ids == collect_piece_ids(encode(docs.coalesce(1), model, seed=1))
    assert (
        len(
            {
                tuple(ids)
                for ids in baseline_ids + collect_piece_ids(encode(docs, model, seed=2))
            }
        )
        == 8
    )


def test_segmentations_decode_to_original_text(spark, model, library):
    texts = [*TEXTS, "▁a literal ▁ mark", "<s> </s> <unk> <0x41>", None]
    rows = collect_sorted_by_id(
        decode(encode(create_corpus(spark, texts), model, 0.4), model)
    )
    assert [row["decoded"] for row in rows] == texts
    assert [library.decode(row["piece_ids"]) or "" for row in rows[:-1]] == texts[:-1]


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    ids = [1, *library.encode("hi"), None, -4, 10**6, 2, library.piece_to_id("<0xFF>")]
    encoded_df = table(spark, "piece_ids array<int>", [(ids,)])
    assert records(decode(encoded_df, model))[0]["decoded"] == "hi�"


def test_job_round_trips_every_document(spark):
    rows = records(queries.dropout_segmentations(spark, get_data_dir("sf0.001")))
    assert rows and all(
        r["round_trip"] and r["n_pieces"] == len(r["piece_ids"]) for r in rows
    )
