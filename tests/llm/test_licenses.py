"""Test the filtered containment join against a brute-force comparison of blocks and notices."""

from __future__ import annotations

import random
import re

import pytest

from tallylake.llm import queries
from tallylake.llm.license_notices import NOTICES, PHRASES, NoticeTemplate
from tallylake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_data_dir


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def tokens_of(text):
    words = split_words(text)
    return list(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)

    def generate_random_text(num_words):
        return " ".join(rng.choices("abcdef", [9, 6, 3, 2, 1, 1], k=num_words))

    notices = [
        NoticeTemplate(f"n{n}", "any", generate_random_text(rng.randint(3, 14)))
        for n in range(12)
    ]
    texts = [generate_random_text(rng.randrange(70)) for _ in range(60)]
    stride = max(len(tokens_of(notice.wording)) for notice in notices)
    expected = []
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        for start in range(0, len(tokens), stride):
            for notice_id, notice in enumerate(notices):
                notice_tokens = set(tokens_of(notice.wording))
                containment = len(
                    notice_tokens & set(tokens[start : start + 2 * stride])
                ) / len(notice_tokens)
                if containment >= threshold:
                    expected.append(
                        (doc_id, start, notice_id, notice.label, containment)
                    )
    assert len(expected) > 50
    assert_same_rows(
        scan_licenses(create_corpus(spark, texts), notices, {}, threshold).matches,
        expected,
    )


def test_labels_each_notice_regardless_of_position(spark):
    wrapped_notices = [
        notice.wording.upper().replace(" ", "\n * ", 2) for notice in NOTICES
    ]
    texts = [
        f"{generate_text(n, 7 * n)} {text}. {generate_text(-n, 9)}"
        for n, text in enumerate(wrapped_notices)
    ]
    texts += [
        NOTICES[2].wording.replace("person", "party"),
        "Keep the public license",
        None,
    ]
    rows = collect_sorted_by_id(scan_licenses(create_corpus(spark, texts)).documents)
    assert [row["labels"] for row in rows] == [
        *([n.label] for n in NOTICES),
        ["mit"],
        [],
        [],
    ]
    assert 0.8 <= rows[-3]["score"] < rows[0]["score"] == 1 and rows[-1]["score"] == 0


def test_job_phrase_counts_match_python_reference(spark):
    data_dir = get_data_dir("sf0.01")
    texts = dict(run_reference_sql(data_dir, "SELECT doc_id, text FROM documents"))
    rows = collect_sorted_by_id(queries.license_labels(spark, data_dir))
    assert len(rows) == len(texts) and any("gpl-3" in row["labels"] for row in rows)
    for row in rows:
        words = split_words(texts[row["doc_id"]])
        label_by_offset = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        labels = sorted(set(label_by_offset.values()))
        offset_bounds = [
            min(label_by_offset, default=None),
            max(label_by_offset, default=None),
        ]
        assert list(row.values())[1:6] == [
            len(words),
            len(label_by_offset),
            *offset_bounds,
            ",".join(labels),
        ]
        assert set(labels) <= set(row["labels"].split(","))
