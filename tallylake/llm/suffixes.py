"""Deduplicate byte substrings using suffix arrays built by bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
There is no global suffix array: `repeats` partitions suffixes so that those sharing a window-length
prefix are colocated, and each task sorts its own suffixes on that prefix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import run_start_mask
from tallylake.llm.batches import ByteBatch
from tallylake.llm.documents import restore_columns
from tallylake.llm.repeats import RepeatSearchConfig, remove_repeats

_NGRAM_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, skew_threshold: int = 1_000
) -> DataFrame:
    """Remove from `text` every span of `window` bytes that also occurs earlier in the corpus.

    Earlier means in an earlier document or at a lower offset in the same one. Matching uses the
    original input and never crosses document boundaries. Adds `n_bytes`, `n_removed`, the maximal
    `removed` spans as `start` and `length`, and the remaining bytes as `kept_bytes`. `text` matches
    `kept_bytes`, except that partially removed multibyte characters are kept intact.

    All rows are returned. Null text has no bytes and stays null. Null ids sort last, rows with the
    same id and text count as one document, and output columns overwrite input columns of the same
    name. `skew_threshold` only affects how the work is partitioned.
    """
    config = RepeatSearchConfig(
        units=lambda texts: texts,
        matcher=_find_first_in_buckets,
        window=window,
        anchor=min(32, (window + 1) // 2),
        within_documents=True,
        crowd=skew_threshold,
    )
    output_columns = {
        name: F.col(name) for name in ("n_removed", "removed", "kept_bytes")
    }
    return restore_columns(
        remove_repeats(docs, config), docs, n_bytes=F.col("n_units"), **output_columns
    )


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted on `depth` bytes, and each suffix's bucket pointer.

    A pointer is the index at which the suffix's bucket starts in the array. Suffixes of at least
    `depth` bytes share a bucket if and only if their first `depth` bytes are equal.
    """
    sorted_depth = min(_NGRAM_BYTES, depth)
    padded = np.append(data, np.zeros(_NGRAM_BYTES, np.uint8))
    ngrams = np.ndarray(len(data), ">u8", padded, strides=1) >> 8 * (
        _NGRAM_BYTES - sorted_depth
    )
    suffixes = np.argsort(ngrams)
    pointers = np.full(len(data) + depth, -1)
    unresolved = _split_buckets(
        suffixes, pointers, np.arange(len(data)), ngrams[suffixes]
    )
    _refine_buckets(suffixes, pointers, unresolved, sorted_depth, depth)
    return suffixes, pointers[: len(data)]


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    positions: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Refine the buckets at `positions`, sorted on `sorted_depth` bytes, by prefix doubling.

    The pointers updated by each call are the sort keys for the next, doubling the sorted depth.
    The final offset is capped because sorting past `depth` would separate identical windows.
    """
    if sorted_depth == depth or not len(positions):
        return
    offset = min(sorted_depth, depth - sorted_depth)
    members = suffixes[positions]
    keys = pointers[members] * len(pointers) + pointers[members + offset]
    order = np.argsort(keys, kind="stable")
    suffixes[positions] = members[order]
    unresolved = _split_buckets(suffixes, pointers, positions, keys[order])
    _refine_buckets(suffixes, pointers, unresolved, sorted_depth + offset, depth)


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Create a bucket per run of equal keys and return the positions in non-singleton buckets."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    sizes = np.diff(run_starts, append=len(keys))
    pointers[suffixes[positions]] = np.repeat(positions[run_starts], sizes)
    return positions[np.repeat(sizes > 1, sizes)]


def _find_first_in_buckets(
    texts: ByteBatch, starts: np.ndarray, window: int
) -> np.ndarray:
    buckets = sort_suffixes(texts.data, window)[1][starts]
    min_starts = np.full(len(texts.data), len(texts.data))
    np.minimum.at(min_starts, buckets, starts)
    return starts[min_starts[buckets] == starts]
