"""Test that sequence packing preserves every token, leaves no gaps and groups related documents."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm.batches import read_tokenizer_file
from tallylake.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tallylake.llm.queries import PACKING_VOCABULARY
from tallylake.llm.token_ids import BatchTokenizer
from tests.llm.corpora import (
    create_corpus,
    generate_random_words,
    generate_text,
    records,
)

FRAGMENTS = [
    *"aZé1.,!?' \n\t\x1c\x85\xa0́ΣİK",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
    "日本",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer_file(PACKING_VOCABULARY)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def tokenizer(request):
    tokenizer = BatchTokenizer(read_tokenizer_file(request.param))
    assert tokenizer.goes_by_word == (request.param == PACKING_VOCABULARY)
    return tokenizer


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_cached_token_ids_match_reference_tokenizer(tokenizer, texts):
    ids, offsets = tokenizer.ids(pa.array(texts, pa.string()))
    expected = [
        tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_unicode_tokenization_matches_reference_tokenizer(tokenizer):
    text = " ".join(
        f"a{chr(code_point)}b {chr(code_point)}." for code_point in range(0x2200)
    )
    expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.ids(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def collect_in_sequence_order(packed_df):
    return sorted(
        records(packed_df),
        key=lambda segment: (segment["sequence_id"], segment["offset"]),
    )


def test_packs_every_token_once_without_gaps(spark, vocabulary):
    texts = [generate_text(n, n * n) for n in range(14)] + [None, "same", "same"]
    docs = create_corpus(spark, texts)
    reference_tokenizer = Tokenizer.from_buffer(vocabulary)
    packed_df = pack_documents(docs, vocabulary, separator_id=1, sequence_length=64)
    segments = collect_in_sequence_order(packed_df)
    token_stream = []
    ids_by_doc = [[] for _ in texts]
    for segment in segments:
        ids = np.frombuffer(segment["ids"], "<u4").tolist()
        assert (segment["sequence_id"], segment["offset"]) == divmod(
            len(token_stream), 64
        )
        assert segment["start"] == len(ids_by_doc[segment["doc_id"]])
        assert 0 < segment["length"] == len(ids) <= 64 - segment["offset"]
        token_stream += ids
        ids_by_doc[segment["doc_id"]] += ids
    assert ids_by_doc == [
        [*reference_tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for t in texts
    ]
    assert all(
        segment["doc_tokens"] == len(ids_by_doc[segment["doc_id"]])
        for segment in segments
    )
    assert all(
        prev["curve_key"] <= curr["curve_key"] for prev, curr in pairwise(segments)
    )
    assert segments == collect_in_sequence_order(
        pack_documents(docs.coalesce(1), vocabulary, 1, 64)
    )

    sequences = records(assemble_sequences(packed_df, 7, 64).orderBy("sequence_id"))
    padded_ids = np.frombuffer(
        b"".join(sequence["ids"] for sequence in sequences), "<u4"
    )
    assert padded_ids.tolist() == token_stream + [7] * (-len(token_stream) % 64)


def test_most_adjacent_documents_share_a_topic(spark, vocabulary):
    rng = random.Random(0)
    topics = [generate_random_words(rng, 60) for _ in range(6)]
    texts = [" ".join(rng.choices(topics[n % 6], k=150)) for n in range(180)]
    segments = collect_in_sequence_order(
        pack_documents(create_corpus(spark, texts), vocabulary, 1)
    )
    topic_ids = [segment["doc_id"] % 6 for segment in segments if segment["start"] == 0]
    assert sum(prev == curr for prev, curr in pairwise(topic_ids)) > 0.7 * len(
        topic_ids
    )
