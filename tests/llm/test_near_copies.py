"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallylake.llm import queries, set_join, statements
from tallylake.llm.near_copies import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    generate_random_words,
    generate_text,
    find_connected_components,
    run_reference_sql,
)
from tests.support import get_data_dir, collect_rows


def find_pairs_brute_force(texts, threshold_pct, shingle_size):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    pairs = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in edges
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    return [
        (i, len(shingles), component_ids[i], canonical_ids[i])
        for i, shingles in enumerate(shingle_sets)
    ], pairs


def generate_near_duplicates(seed, num_words):
    """Generate chains of variants with recurring edits, so many pairs lie near the threshold."""
    rng = random.Random(seed)
    replacement_words = generate_random_words(rng, 3)
    boilerplate = generate_random_words(rng, num_words // 3)
    texts = []
    for _ in range(8):
        variants = [generate_random_words(rng, num_words) + boilerplate]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = rng.sample(
                    replacement_words, rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, rng.sample(variants, 30))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "width", "length"), [(80, 5, 70), (70, 2, 14)])
def test_clusters_and_pairs_match_brute_force(
    spark, monkeypatch, percent, width, length
):
    monkeypatch.setattr(set_join, "_BLOCK_ENTRIES", 2)
    monkeypatch.setattr(set_join, "_TILE_TOKENS", 64)
    texts = [
        *generate_near_duplicates(percent, length),
        None,
        "",
        " ",
        "A b",
        "a\nB",
        "É",
        "é",
        "a b a",
    ]
    docs, (expected_clusters, expected_pairs) = create_corpus(
        spark, texts
    ), find_pairs_brute_force(texts, percent, width)
    assert (
        sorted(collect_rows(cluster_near_duplicates(docs, percent / 100, width)))
        == expected_clusters
    )
    assert (
        sorted(collect_rows(find_similar_pairs(docs, percent / 100, width)))
        == expected_pairs
    )


def test_deduplicates_transitively_with_inclusive_threshold(spark, as_if_large):
    words = generate_text(0, 54).split()
    texts = [" ".join(words[:count]) for count in (54, 36, 44, 29)]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            drop_near_duplicates(create_corpus(spark, texts))
        )
    ] == [0, 3]


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    expected = run_reference_sql(data_dir, statements.NEAR_COPY_COMPONENTS)
    assert any(doc_id != component for doc_id, _, component, _ in expected)
    assert sorted(
        collect_rows(queries.near_copy_components(spark, data_dir))
    ) == sorted(expected)
