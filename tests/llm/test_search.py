"""Test that block-max search prunes blocks and matches brute-force search exactly."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm import queries, statements
from tallylake.llm.search import (
    search_blocks,
    build_block_index,
    quantize,
    search_top_k,
)
from tests.llm.corpora import run_reference_sql
from tests.support import get_data_dir, collect_rows, table

SCHEMA = "vec_id long, weights array<long>"


def search_brute_force(vectors, query_vectors, k):
    hits = []
    for query_id, query in query_vectors:
        candidates = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in vectors
            if i != query_id
        ]
        hits += [
            (query_id, rank + 1, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:k])
        ]
    return sorted(hits)


@pytest.mark.parametrize("magnitude", [1, 40, 2**29])
def test_search_matches_brute_force_with_ties_and_large_weights(spark, magnitude):
    weights = np.random.default_rng(1).integers(-magnitude, magnitude + 1, (300, 5))
    vectors = [(7 * n - 500, row) for n, row in enumerate(weights.tolist())]
    index = build_block_index(
        table(spark, SCHEMA, vectors), block_rows=8, shard_rows=90
    )
    hits_df = search_top_k(index, table(spark, SCHEMA, vectors[::9]), k=6)
    assert sorted(collect_rows(hits_df)) == search_brute_force(vectors, vectors[::9], 6)


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [0.25]), (3, []), (4, [-0.01, 1.0, 2.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [1e30]),
    ]
    rows = [*valid_rows, valid_rows[0], *invalid_rows, (None, [1.0])]
    vectors_df = table(spark, "vec_id long, score array<double>", rows).withColumns(
        {"weights": quantize(F.col("score"), 64), "shard": F.lit("clash")}
    )
    quantized = [(i, [math.floor(64 * x) for x in vector]) for i, vector in valid_rows]
    index = build_block_index(vectors_df)
    empty_df = vectors_df.limit(0)
    assert sorted(
        collect_rows(search_top_k(index, vectors_df, 20))
    ) == search_brute_force(quantized, quantized, 20)
    assert (
        search_top_k(index, empty_df, 3).isEmpty()
        and search_top_k(build_block_index(empty_df), vectors_df, 3).isEmpty()
    )


def test_prunes_blocks_below_kth_score():
    forward_index = (
        np.repeat(np.eye(16)[:, None, :], 4, axis=1) * np.arange(1, 5)[:, None]
    )
    block_bounds = forward_index.max(axis=1), forward_index.min(axis=1)
    top_k, num_scored = search_blocks(
        np.eye(16), None, forward_index, np.arange(64), block_bounds, k=3
    )
    assert num_scored == 16 and np.isfinite(top_k).all()


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    expected = run_reference_sql(data_dir, statements.NEAREST_EMBEDDINGS)
    assert (
        sorted(collect_rows(queries.nearest_embeddings(spark, data_dir)))
        == sorted(expected)
        != []
    )
