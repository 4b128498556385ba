"""Near-duplicate document clustering by Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import to_struct_array
from tallylake.llm.batches import batch_column, slice_batches
from tallylake.llm.documents import (
    KEY_COLUMNS,
    add_document_key,
    restore_doc_id,
    run_staged_steps,
    restore_columns,
    filter_repeated_values,
)
from tallylake.llm.set_join import find_all_edges, find_spanning_edges
from tallylake.llm.shingles import iter_shingle_sets
from tallylake.operators.components import find_component_roots
from tallylake.operators.joins import lookup_join
from tallylake.operators.staging import stage, stage_result

# The initial prefix filter extends each prefix by one shingle per this many shingles in the set.
_PREFIX_EXTENSION = 32


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its cluster.

    Two documents match if their shingle sets have a Jaccard similarity of at least `threshold`. The
    join is exact, with shingles stored as 64-bit hashes. Null texts and texts with no words have no
    shingles and no matches. Rows that share an id are each compared on their own text. Null ids sort
    last, so `component_id` is null only if every id in the cluster is. Other columns are ignored.
    `representative_id` is the earliest document with an identical shingle set.
    """
    return _assign_clusters(docs, threshold, shingle_words).select(
        restore_doc_id(F.col("doc")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        restore_doc_id(F.col("root.doc")).alias("component_id"),
        restore_doc_id(F.col("node.doc")).alias("representative_id"),
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return every matching pair as `doc_id`, the later `other_id`, and their `jaccard` similarity.

    These are the edges underlying `cluster_near_duplicates`. Documents with identical shingle sets
    appear once, as their representative. Distinct near duplicates of one text are all paired with
    each other, so the output can be quadratic in their number.
    """
    fraction = _validate_parameters(threshold, shingle_words)
    texts = add_document_key(docs).select(*KEY_COLUMNS, "text")

    def build_pairs() -> DataFrame:
        screened = stage_result(
            partial(_screen_candidates, texts, shingle_words, fraction)
        )
        return find_all_edges(
            _build_candidate_sets(texts, screened, shingle_words), fraction
        ).select(
            restore_doc_id(F.col("id.doc")).alias("doc_id"),
            restore_doc_id(F.col("other_id.doc")).alias("other_id"),
            "jaccard",
        )

    return run_staged_steps(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the earliest row of each cluster from `cluster_near_duplicates`, unchanged.

    Rows with the same id and text are deduplicated, with a hash of the other columns as tiebreaker.
    """
    roots = _assign_clusters(docs, threshold, shingle_words).filter(
        F.struct(*KEY_COLUMNS) == F.col("root")
    )
    canonical_row = F.min_by(
        F.struct("text", "rest"), F.xxhash64(F.col("rest").cast("string"))
    )
    documents = (
        add_document_key(docs).groupBy(*KEY_COLUMNS).agg(canonical_row.alias("row"))
    )
    return restore_columns(
        documents.join(roots.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS).select(
            "row.*"
        ),
        docs,
    )


def _assign_clusters(docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """Return each row's key, shingle set `size` and `root`, the earliest key in its cluster."""
    threshold = _validate_parameters(similarity, width)
    texts = add_document_key(docs).select(*KEY_COLUMNS, "text")

    def build_clusters() -> DataFrame:
        screened = stage_result(partial(_screen_candidates, texts, width, threshold))
        roots = find_component_roots(
            find_spanning_edges(
                _build_candidate_sets(texts, screened, width), threshold
            )
        )
        return lookup_join(screened, roots, ["node"]).withColumn(
            "root", F.coalesce("root", "node")
        )

    return run_staged_steps(docs.sparkSession, build_clusters)


def _validate_parameters(threshold: float, width: int) -> Fraction:
    """Validate the parameters and return the threshold as a fraction, for exact boundary checks."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _build_candidate_sets(
    texts: DataFrame, screened: DataFrame, width: int
) -> DataFrame:
    candidates = screened.filter("is_hopeful").select("node.*", "size").distinct()
    tokens = batch_column(
        partial(_build_full_shingle_sets, width), "array<long>", text=F.col("text")
    )
    documents = texts.groupBy(*KEY_COLUMNS).agg(F.first("text").alias("text"))
    return stage(
        documents.join(candidates, KEY_COLUMNS).select(
            *KEY_COLUMNS, "size", tokens.alias("tokens")
        )
    )


def _screen_candidates(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Apply a prefix filter and flag the rows that may have a match as `is_hopeful`.

    Each row also gets its shingle set `size` and `node`, the earliest key with the same set.

    Matching sets whose prefixes are each extended by n tokens share n more prefix tokens (Wang, Li
    and Feng, "Can We Beat the Prefix Filtering?", 2012). A set that shares fewer with all other sets
    combined has no match. This prunes most of a corpus before any full set is materialized.
    """
    summary = batch_column(
        partial(_summarize_shingle_sets, width, threshold),
        "size long, digest binary, needed long, prefix array<long>",
        text=F.col("text"),
    )
    summaries = stage(
        texts.select(*KEY_COLUMNS, summary.alias("set")).select(*KEY_COLUMNS, "set.*")
    )
    earliest = F.min_by(
        F.struct(*KEY_COLUMNS, "needed", "prefix"), F.struct(*KEY_COLUMNS)
    ).alias("set")
    distinct_sets = stage(
        summaries.filter("size > 0")
        .groupBy("digest")
        .agg(earliest)
        .select("digest", "set.*")
    )
    prefix_tokens = distinct_sets.select(
        *KEY_COLUMNS, F.explode("prefix").alias("token")
    )
    overlap_counts = (
        filter_repeated_values(prefix_tokens, "token").groupBy(*KEY_COLUMNS).count()
    )
    candidate_flags = distinct_sets.join(overlap_counts, KEY_COLUMNS, "left").select(
        "digest",
        F.struct(*KEY_COLUMNS).alias("node"),
        (F.col("count") >= F.col("needed")).alias("is_hopeful"),
    )
    return lookup_join(
        summaries.select(*KEY_COLUMNS, "size", "digest"), candidate_flags, ["digest"]
    ).select(
        *KEY_COLUMNS,
        "size",
        F.coalesce("node", F.struct(*KEY_COLUMNS)).alias("node"),
        "is_hopeful",
    )


def _summarize_shingle_sets(
    width: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Array]:
    for batch in slice_batches(batches):
        shingle_sets = list(iter_shingle_sets(batch["text"], width))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lengths = max_unmatched + 1 + sizes // _PREFIX_EXTENSION
        yield to_struct_array(
            size=sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
            needed=1 + (sizes - max_unmatched) // _PREFIX_EXTENSION,
            prefix=pa.array(
                [
                    shingles[:length]
                    for shingles, length in zip(shingle_sets, prefix_lengths)
                ]
            ),
        )


def _build_full_shingle_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Array]:
    for batch in slice_batches(batches):
        yield pa.array(iter_shingle_sets(batch["text"], width))
