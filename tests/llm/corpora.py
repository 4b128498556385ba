"""Test helpers for generating small synthetic corpora and collecting results."""

from __future__ import annotations

import random
import string

import duckdb

from tests.support import table

SCHEMA = "doc_id long, text string"


def generate_random_words(rng, num_words):
    """Generate random words that are unique with high probability."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate a string of space-separated random words."""
    return " ".join(generate_random_words(random.Random(seed), num_words))


def create_corpus(spark, texts):
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return table(spark, SCHEMA, list(enumerate(texts))).repartition(3)


def records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_by_id(df):
    """Collect rows sorted by `doc_id`, with nulls last."""
    return sorted(
        records(df), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )


def run_reference_sql(data_dir, query):
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
