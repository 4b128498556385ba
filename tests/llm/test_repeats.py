"""Test byte- and word-level substring deduplication against a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from tallylake.llm import queries, statements
from tallylake.llm.substrings import remove_repeated_passages
from tallylake.llm.suffixes import remove_repeated_bytes, sort_suffixes
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    generate_text,
    run_reference_sql,
)
from tests.support import get_data_dir, collect_rows


def naive_remove_repeats(sequences, window_size, within_documents):
    """Yield the retained tokens (bytes or words) and the removed spans of each sequence."""
    first_doc_by_ngram = {}
    for doc_index, tokens in enumerate(sequences):
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            ngram = tokens[start : start + window_size]
            if ngram in first_doc_by_ngram and (
                within_documents or first_doc_by_ngram[ngram] < doc_index
            ):
                removal_mask[start : start + window_size] = [True] * window_size
            first_doc_by_ngram.setdefault(ngram, doc_index)
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(tokens)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        yield retained, [{"start": span[0], "length": len(span)} for span in spans]


def generate_overlapping_texts(seed, alphabet, num_texts, chunk_size):
    """Generate texts that mix random chunks with overlapping slices of earlier texts."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(num_texts):
        text = []
        for _ in range(rng.randrange(5)):
            source = rng.choice([*texts[:6], rng.choice(texts), text])
            start = rng.randint(0, len(source))
            text += source[start : start + rng.randrange(3 * chunk_size)]
            text += rng.choices(alphabet, k=rng.choice([0, 1, chunk_size]))
        texts.append(text)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("depth", [1, 8, 9, 21, 100])
def test_suffixes_are_sorted_and_bucketed_by_prefix(depth):
    data = bytes(random.Random(depth).choices(b"ab", k=150)) * 3 + b"a" * 130
    suffixes, bucket_pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(len(data)))
    assert list(bucket_pointers[suffixes]) == [
        prefixes.index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize(("window", "crowd"), [(100, 1_000), (12, 2)])
def test_byte_deduplication_matches_brute_force(spark, window, crowd):
    texts = [
        "".join(text)
        for text in generate_overlapping_texts(window, "abéè\x00日", 120, window)
    ]
    texts += [
        "z" * 5_000,
        "xy" * (window // 2 + 1),
        "q" * window,
        "q" * window,
        "q" * (window - 1),
    ]
    texts += [generate_text(1, 20_000), generate_text(1, 30_000)]
    rows = collect_sorted_by_id(
        remove_repeated_bytes(create_corpus(spark, texts), window, crowd)
    )
    expected = naive_remove_repeats(
        [text.encode() for text in texts], window, within_documents=True
    )
    for row, text, (retained, removed_spans) in zip(rows, texts, expected, strict=True):
        assert (row["removed"], row["kept_bytes"]) == (removed_spans, bytes(retained))
        assert row["n_bytes"] == len(text.encode()) == row["n_removed"] + len(retained)


def test_text_preserves_partially_removed_multibyte_characters(spark):
    shared_text = generate_text(0, 30)
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            create_corpus(spark, [f"é{shared_text}é", f"©{shared_text}è"])
        )
    )
    assert (rows[1]["kept_bytes"], rows[1]["text"]) == (b"\xc2\xa8", "©è")


@pytest.mark.parametrize(("window", "crowd"), [(50, 1_000), (9, 1_000), (12, 2)])
def test_passage_deduplication_matches_brute_force(spark, window, crowd):
    rng = random.Random(0)
    word_lists = generate_overlapping_texts(window, ["a", "A", "bé", "c,"], 150, window)
    word_lists += [
        ["z"] * 3_000,
        ["z"] * window,
        generate_text(1, window).split() * 2,
        generate_text(1, window).split(),
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in word_list)
        for word_list in word_lists
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_corpus(spark, texts), window, crowd)
    )
    expected = naive_remove_repeats(
        list(map(tuple, word_lists)), window, within_documents=False
    )
    for row, words, (retained, removed_spans) in zip(
        rows, word_lists, expected, strict=True
    ):
        assert (row["removed"], row["text"].split()) == (removed_spans, retained)
        assert row["n_words"] == len(words) == row["n_removed"] + len(retained)


def test_passage_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    expected = run_reference_sql(data_dir, statements.REPEATED_PASSAGE_REMOVALS)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert sorted(
        collect_rows(queries.repeated_passage_removals(spark, data_dir))
    ) == sorted(expected)


def test_byte_job_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    docs = run_reference_sql(
        data_dir, "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id"
    )
    expected = naive_remove_repeats(
        [data for _, data in docs], 100, within_documents=True
    )
    assert sorted(collect_rows(queries.repeated_byte_removals(spark, data_dir))) == [
        (
            doc_id,
            len(data),
            len(data) - len(retained),
            len(removed_spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for (doc_id, data), (retained, removed_spans) in zip(docs, expected)
    ]
