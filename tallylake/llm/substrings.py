"""Deduplicate passages across documents using bidirectional seed-and-extend matching.

A self-join on all occurrences of an anchor would be quadratic, so each occurrence is extended
against the earliest one only. Occurrences that diverge from it at the same offset with the same
word form a new group, and the process repeats within that group. No matches are missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    ranges_to_mask,
    parent_indices_at,
    rolling_hashes,
    rolling_minima,
    run_start_mask,
)
from tallylake.llm.batches import WordBatch
from tallylake.llm.documents import restore_columns
from tallylake.llm.repeats import RepeatSearchConfig, remove_repeats


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, skew_threshold: int = 1_000
) -> DataFrame:
    """Remove from `text` every span of `window` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and
    passages repeated only within one document are kept. Adds `n_words`, `n_removed`, and the
    maximal `removed` spans as `start` and `length` in words.

    All rows are returned. Null text has no words and stays null. Null ids sort last, rows with the
    same id and text count as one document, and output columns overwrite input columns of the same
    name. `skew_threshold` only affects how the work is partitioned.
    """
    config = RepeatSearchConfig(
        units=WordBatch.of,
        matcher=_seed_and_extend,
        window=window,
        anchor=_anchor_word_count(window),
        within_documents=False,
        crowd=skew_threshold,
    )
    output_columns = {name: F.col(name) for name in ("n_removed", "removed")}
    return restore_columns(
        remove_repeats(docs, config), docs, n_words=F.col("n_units"), **output_columns
    )


def _anchor_word_count(window: int) -> int:
    return max(1, window // 3)


def _seed_and_extend(words: WordBatch, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the start positions of windows that do not duplicate an earlier window.

    A seed is one occurrence of an anchor and covers the windows that start in
    `range_starts:range_ends`. Seeds of identical windows are always in the same group.
    """
    groups, seeds, range_starts, range_ends = _select_seeds(words, starts, window)
    contexts = sliding_window_view(
        np.pad(words.codes, window, constant_values=-1), window
    )
    first_starts, first_ends = [], []
    while len(seeds):
        order = np.lexsort((seeds, groups))
        is_leader = run_start_mask(groups[order])
        leaders = order[is_leader]
        followers = order[~is_leader]
        first_starts.append(range_starts[leaders])
        first_ends.append(range_ends[leaders])
        groups = np.cumsum(is_leader)[~is_leader] - 1
        left, right = _extend_matches(
            contexts, words.bounds, seeds[followers], seeds[leaders][groups]
        )
        seeds = seeds[followers]
        range_starts = range_starts[followers]
        range_ends = range_ends[followers]

        # Windows inside the match are duplicates. The rest cross its left or right boundary.
        match_starts = np.clip(seeds - left, range_starts, range_ends)
        match_ends = np.clip(seeds + right - window + 1, match_starts, range_ends)
        range_starts = np.append(range_starts, match_ends)
        range_ends = np.append(match_starts, range_ends)
        is_unresolved = range_starts < range_ends
        mismatch_offsets = np.append(-left - 1, right)[is_unresolved]
        groups = np.tile(groups, 2)[is_unresolved]
        seeds = np.tile(seeds, 2)[is_unresolved]
        range_starts = range_starts[is_unresolved]
        range_ends = range_ends[is_unresolved]
        subgroups, _ = pd.factorize(groups * 2 * window + mismatch_offsets)
        groups = (
            subgroups * len(words.vocabulary) + words.codes[seeds + mismatch_offsets]
        )
    is_first = ranges_to_mask(
        np.concatenate(first_starts), np.concatenate(first_ends), len(words.codes)
    )
    return np.flatnonzero(is_first)


def _select_seeds(
    words: WordBatch, starts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Select anchors by winnowing and return each one's hash, position and range of windows."""
    anchor_length = _anchor_word_count(window)
    ngram_hashes = rolling_hashes(words.hashes(), anchor_length)
    # Pack the position into the low bits so each window's minimum also gives its location.
    position_bits = len(ngram_hashes).bit_length()
    packed = (ngram_hashes >> position_bits << position_bits) + np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minimizers = rolling_minima(packed, window - anchor_length + 1)[starts].view(
        np.int64
    )
    is_run_start = run_start_mask(minimizers)
    hashes, positions = np.divmod(minimizers[is_run_start], 2**position_bits)
    return (
        hashes,
        positions,
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + 1,
    )


def _extend_matches(
    contexts: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    leader_seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right match lengths for each seed pair, up to one window each way.

    The right match starts at the seed itself. `contexts[i]` holds the words before position `i`.
    Matches are clipped to the boundaries of the leader's document.
    """
    window = contexts.shape[1]
    doc_idx = parent_indices_at(offsets, leader_seeds)
    left_mask = (contexts[seeds] == contexts[leader_seeds])[:, ::-1]
    right_mask = contexts[seeds + window] == contexts[leader_seeds + window]
    left, right = (
        np.logical_and.accumulate(mask, axis=1).sum(axis=1)
        for mask in (left_mask, right_mask)
    )
    return np.minimum(left, leader_seeds - offsets[doc_idx]), np.minimum(
        right, offsets[doc_idx + 1] - leader_seeds
    )
