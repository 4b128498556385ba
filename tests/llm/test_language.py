"""Test PPM code lengths against a reference implementation, and accuracy on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallylake.llm import queries
from tallylake.llm.language import (
    compute_code_lengths,
    identify_language,
    filter_by_language_confidence,
    train_context_trees,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    records,
    run_reference_sql,
)
from tests.support import get_data_dir, table

TRAINING_SAMPLES = [
    ("en", "the cat sat on the mat with the other cats"),
    ("en", "a"),
    ("en", ""),
    ("fr", "le chat est assis là, près des autres chats"),
    ("de", None),
    (None, "unlabelled"),
]


@pytest.fixture(scope="module")
def trees(spark):
    return train_context_trees(
        table(spark, "lang string, text string", TRAINING_SAMPLES)
    )


def compute_reference_bits(training_texts, text, order=3):
    def iter_contexts(line):
        data = b"\xff" * order + line.encode()
        for pos in range(order, len(data)):
            yield [data[pos - length : pos] for length in range(order, -1, -1)], data[
                pos
            ]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(spark, trees):
    texts = ["the cats sat", "les chats là", "Zürich 日本", "t"]
    assert sorted(trees) == ["en", "fr"]
    for row in collect_sorted_by_id(
        identify_language(create_corpus(spark, texts), trees)
    ):
        bits = {
            lang: compute_reference_bits(
                [t for label, t in TRAINING_SAMPLES if label == lang], row["text"]
            )
            for lang in trees
        }
        best_lang = min(bits, key=bits.get)
        assert row["lang_pred"] == best_lang
        assert row["bits_per_byte"] * len(row["text"].encode()) == pytest.approx(
            bits[best_lang]
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - b) for b in bits.values())
        )


@pytest.mark.parametrize("context", [b"the", b"xat", b"zzz"])
def test_next_byte_probabilities_sum_to_one(trees, context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(-compute_code_lengths(trees["en"], ngrams)).sum() == pytest.approx(1)


def test_rejects_texts_in_unknown_languages(spark, trees):
    docs = create_corpus(
        spark, [None, "", "12 + 34", "日本語のテキスト", "the cat sat on the mat"]
    )
    rows = collect_sorted_by_id(identify_language(docs, trees))
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_by_language_confidence(docs, trees))
    ] == [4]
    assert {row["lang_pred"] for row in records(identify_language(docs, {}))} == {"und"}
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_by_language_confidence(docs, {}))
    ] == [3, 4]


def test_breaks_ties_by_language_name_and_caps_model_size(spark):
    identical_samples_df = table(
        spark, "lang string, text string", [("b", "abcdefgh"), ("a", "abcdefgh")]
    )
    trees = train_context_trees(identical_samples_df, max_grams=6)
    assert [len(tree[-1]["grams"]) for tree in trees.values()] == [3, 3]
    [row] = records(identify_language(create_corpus(spark, ["abc"]), trees))
    assert (row["lang_pred"], row["score"]) == ("a", 0.5)


def test_pruned_model_uses_counts_from_all_training_text(spark, trees):
    pruned_tree = train_context_trees(
        table(spark, "lang string, text string", TRAINING_SAMPLES), max_grams=10
    )["en"]
    for pruned_level, full_level in zip(pruned_tree[:-1], trees["en"]):
        assert all(
            np.array_equal(pruned_level[name], full_level[name]) for name in full_level
        )
    retained_ngrams = pruned_tree[-1]["grams"]
    assert compute_code_lengths(pruned_tree, retained_ngrams) == pytest.approx(
        compute_code_lengths(trees["en"], retained_ngrams)
    )
    for context in pruned_tree[-1]["contexts"]:
        bits = compute_code_lengths(pruned_tree, (context << 8) + np.arange(256))
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_retains_millions_of_ngrams_without_pruning(spark):
    # Synthetic text of random printable ASCII characters.
    text = (
        np.random.default_rng(0)
        .integers(32, 127, 2_100_000, np.uint8)
        .tobytes()
        .decode()
    )
    tree = train_context_trees(table(spark, "lang string, text string", [("x", text)]))[
        "x"
    ]
    assert len(tree[-1]["grams"]) > 2_000_000
    assert [level["counts"].sum() for level in tree] == [len(text)] * 4


@pytest.mark.parametrize("order", [0, 6])
def test_min_and_max_orders_match_reference(spark, order):
    trees = train_context_trees(
        table(spark, "lang string, text string", TRAINING_SAMPLES[:1]), order
    )
    [row] = records(identify_language(create_corpus(spark, ["the cats"]), trees))
    expected = compute_reference_bits([TRAINING_SAMPLES[0][1]], "the cats", order)
    assert row["bits_per_byte"] * 8 == pytest.approx(expected)


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    true_labels = dict(
        run_reference_sql(data_dir, "SELECT doc_id, lang FROM documents")
    )
    rows = records(queries.predicted_languages(spark, data_dir))
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(true_labels) and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )
