"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer context (method C, with
exclusion; Moffat, 1990). Counts are not updated during scoring. The predicted language is the one
that encodes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import to_struct_array, run_start_mask, segment_sums
from tallylake.llm.batches import ByteBatch, batch_column, slice_batches
from tallylake.llm.documents import add_document_key, restore_columns
from tallylake.operators.ordered import with_window_columns, row_number
from tallylake.operators.staging import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# A tree has one level per context length. An n-gram packs a context and the next byte into an int.
# Each level stores `counts` for `grams`, and `totals`, `escapes` and `excluded` for `contexts`.
TreeLevel = dict[str, np.ndarray]
ContextTrees = dict[str, list[TreeLevel]]

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_START_PADDING_BYTE = 0xFF
_SLICE_BYTES = 2**21


def train_context_trees(
    labelled_df: DataFrame, order: int = 3, max_grams: int | None = None
) -> ContextTrees:
    """Train a context tree of depth `order` for each `lang`, using all of its texts.

    By default the model stores every n-gram, and it must fit in the memory of a single process. For
    a smaller model, set `max_grams`, which is split evenly across languages: the deepest level then
    keeps only the most frequent n-grams and encodes the others with an escape. Every text still
    contributes to all shorter contexts and to the probability of each retained n-gram. Rows without
    a language or text are ignored; duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    training_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    training_df = training_df.where(F.col("lang").isNotNull())
    num_languages = training_df.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; at most {MAX_LANGUAGES} can be learned"
        )

    ngram_counts = stage(
        training_df.mapInArrow(
            partial(_count_ngrams, order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    highest_order = ngram_counts.withColumns(
        {"length": F.lit(order), "unlisted": F.lit(0)}
    )
    if max_grams is not None and num_languages:
        highest_order = _select_top_ngrams(
            highest_order, max(max_grams // num_languages, 1)
        )
    suffixes = [
        F.col("gram").bitwiseAND(256 ** (length + 1) - 1) for length in range(order)
    ]
    suffix = F.posexplode(F.array(*suffixes).cast("array<long>")).alias(
        "length", "gram"
    )
    lower_orders = (
        ngram_counts.select("lang", "count", suffix)
        .groupBy("lang", "length", "gram")
        .agg(F.sum("count").alias("count"), F.lit(0).alias("unlisted"))
    )
    counts = (
        highest_order.unionByName(lower_orders)
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    return {
        lang: _build_context_tree(ngrams)
        for lang, ngrams in counts.groupby("lang", observed=True)
    }


def identify_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and its code length `bits_per_byte`.

    Each row is scored independently, using only its text. Ties are broken alphabetically by
    language. Null texts and texts without letters are labelled `und` with score 0 and a null code
    length, as are all texts if the model has no languages.
    """
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(trees)
    prediction = batch_column(
        lambda batches: (
            _predict_language_batch(b["text"], broadcast_trees.value)
            for b in slice_batches(batches, _SLICE_BYTES)
        ),
        "lang_pred string, score double, bits_per_byte double",
        text=F.col("text"),
    )
    results = {
        name: F.col("verdict")[name] for name in ("lang_pred", "score", "bits_per_byte")
    }
    return restore_columns(
        add_document_key(docs).withColumn("verdict", prediction), docs, **results
    )


def filter_by_language_confidence(
    docs: DataFrame,
    trees: ContextTrees,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose language is identified with confidence, leaving them unchanged.

    A row is dropped if its text has no letters, or if the best language scores below `min_score` or
    exceeds `max_bits_per_byte`. If the model has no languages, only the letter check applies.
    """
    if not trees:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    keyed_docs = add_document_key(docs).withColumnRenamed("doc", "doc_id")
    return restore_columns(
        identify_language(keyed_docs, trees).where(is_confident), docs
    )


def compute_code_lengths(tree: list[TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded = np.zeros(len(ngrams), np.int64)
    for length, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending], length + 1)
        context_idx, context_found = _lookup_sorted(level["contexts"], suffixes >> 8)
        ngram_idx, ngram_found = _lookup_sorted(level["grams"], suffixes)
        symbol_count = np.where(
            ngram_found, level["counts"][ngram_idx], level["escapes"][context_idx]
        )
        total_count = (
            level["totals"][context_idx] - excluded + level["escapes"][context_idx]
        )
        bits[pending] += np.log2(np.where(context_found, total_count / symbol_count, 1))
        excluded = np.where(context_found, level["excluded"][context_idx], 0)[
            ~ngram_found
        ]
        pending = pending[~ngram_found]
    bits[pending] += np.log2(max(256 - len(tree[0]["grams"]), 1))
    return bits


def _predict_language_batch(column: pa.Array, trees: ContextTrees) -> pa.Array:
    texts = ByteBatch.of(column)
    languages = sorted(trees)
    bits = np.zeros((len(column), max(len(languages), 1)))
    if languages:
        codes, ngrams = pd.factorize(
            _extract_ngrams(texts, len(trees[languages[0]]) - 1), sort=True
        )
        for lang_idx, lang in enumerate(languages):
            bits[:, lang_idx] = segment_sums(
                compute_code_lengths(trees[lang], ngrams).take(codes), texts.bounds
            )
    has_letter = np.asarray(pc.match_substring_regex(column, r"\pL").fill_null(False))
    has_prediction = has_letter & bool(languages)
    min_bits = bits.min(axis=1)
    predicted_idx = np.where(has_prediction, bits.argmin(axis=1), len(languages))
    return to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(predicted_idx),
        score=has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        bits_per_byte=pa.array(
            min_bits / np.maximum(np.diff(texts.bounds), 1), mask=~has_prediction
        ),
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sorted_batches = (batch.sort_by("lang") for batch in batches)
    for batch in slice_batches(sorted_batches, _SLICE_BYTES):
        for lang in batch["lang"].unique():
            texts = ByteBatch.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            ngrams, counts = np.unique(
                _extract_ngrams(texts, order), return_counts=True
            )
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})


def _extract_ngrams(texts: ByteBatch, order: int) -> np.ndarray:
    """Pack each byte and the preceding `order` bytes of the same text into an integer."""
    ngrams = np.zeros((len(texts.data), 8), np.uint8)
    starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    shifted = texts.data
    for lag in range(order + 1):
        ngrams[:, lag] = shifted
        shifted = np.roll(shifted, 1)
        shifted[starts] = _START_PADDING_BYTE
    return ngrams.view("<i8").ravel()


def _select_top_ngrams(ngrams: DataFrame, top_k: int) -> DataFrame:
    """Keep the `top_k` n-grams per language, with each context's pruned weight as `unlisted`."""
    ranked = with_window_columns(
        ngrams, ["lang"], [F.desc("count"), "gram"], rank=row_number()
    )
    is_top_k = F.col("rank") <= top_k
    # A context has at most 256 n-grams. Each pruned one adds its count plus 1 to the escape count.
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    pruned_weight = F.sum(F.when(is_top_k, 0).otherwise(F.col("count") + 1)).over(
        context_window
    )
    return ranked.withColumn("unlisted", pruned_weight).where(is_top_k).drop("rank")


def _build_context_tree(ngram_counts: pd.DataFrame) -> list[TreeLevel]:
    """Build all tree levels for one language, starting from the empty context."""
    tree = []
    for length, level in ngram_counts.sort_values("gram").groupby("length"):
        ngrams, counts, pruned_weights = (
            level[name].to_numpy() for name in ("gram", "count", "unlisted")
        )
        context_bounds = np.append(
            np.flatnonzero(run_start_mask(ngrams >> 8)), len(ngrams)
        )
        # After an escape, bytes observed in this context are excluded from the shorter context.
        excluded_counts = np.zeros_like(counts)
        if tree:
            excluded_counts = tree[-1]["counts"][
                _lookup_sorted(tree[-1]["grams"], _last_bytes(ngrams, length))[0]
            ]
        tree.append(
            {
                "grams": ngrams,
                "counts": counts,
                "contexts": ngrams[context_bounds[:-1]] >> 8,
                "totals": segment_sums(counts, context_bounds),
                "escapes": np.diff(context_bounds)
                + pruned_weights[context_bounds[:-1]],
                "excluded": segment_sums(excluded_counts, context_bounds),
            }
        )
    return tree


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
