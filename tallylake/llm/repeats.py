"""Distributed substring deduplication: partition a corpus so equal windows reach the same task.

A window is a fixed number of units (bytes or words). Its anchor is the minimum hash of its n-grams
(winnowing; Schleimer et al., 2003), so equal windows have equal anchors. Consecutive windows
usually share an anchor and are shuffled together as one text segment.

1. Count anchors and discard segments whose anchor occurs once, as they contain no duplicates.
2. Deduplicate segments, keeping the earliest: only it can contain a window's first occurrence.
3. Split hot anchors by re-segmenting with longer n-grams, up to the full window size.
4. Partition segments by anchor and run a matcher to find each window's first occurrence.
5. Mark all other windows in the candidate segments from step 1 as duplicates.

Hashes only route the text. A window is removed only if it exactly matches an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_list_array,
    ranges_to_mask,
    parent_indices_at,
    parent_indices,
    rolling_hashes,
    rolling_minima,
    run_start_mask,
    segment_sums,
    find_true_runs,
)
from tallylake.llm.batches import (
    CACHED_SLICE_BYTES,
    ByteBatch,
    WordBatch,
    batch_column,
    slice_batches,
)
from tallylake.llm.documents import (
    KEY_COLUMNS,
    add_document_key,
    run_staged_steps,
    filter_repeated_values,
)
from tallylake.operators.joins import lookup_join
from tallylake.operators.skew import repartition_by_hash
from tallylake.operators.staging import stage

# Periodic text can keep the same anchor indefinitely, so cap the number of windows per segment.
_MAX_SEGMENT_WINDOWS = 1_024
_RANGE_SCHEMA = "doc long, tag long, start int, length int"
_SEGMENT_SCHEMA = f"{_RANGE_SCHEMA}, anchor long, is_periodic boolean"
_REMOVAL_SCHEMA = (
    "n_units long, n_removed long, removed array<struct<start: long, length: long>>,"
    " kept_bytes binary, text binary"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for duplicate window detection.

    `matcher(units, starts, window)` takes all window start positions, earliest first, and returns
    those of first occurrences. `anchor` is the minimum anchor n-gram size. `crowd` is the skew
    threshold: an anchor with more distinct segments than this is split.
    """

    units: Callable[[ByteBatch], ByteBatch | WordBatch]
    matcher: Callable[[ByteBatch | WordBatch, np.ndarray, int], np.ndarray]
    window: int
    anchor: int
    within_documents: bool
    crowd: int

    def __post_init__(self) -> None:
        if self.window < 2 or not 1 <= self.anchor <= self.window:
            raise ValueError(
                "A window needs at least two units, and room for its anchor"
            )


def remove_repeats(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the rows of `add_document_key(docs)` with duplicate windows removed from `text`.

    Adds `n_units`, `n_removed`, `removed` (maximal spans as `start` and `length` in units) and
    `kept_bytes` (the exact remaining bytes). In `text`, a character is dropped only if all of its
    bytes are removed.
    """
    keyed_docs = add_document_key(docs)
    spans = run_staged_steps(
        docs.sparkSession,
        partial(_find_candidate_spans, keyed_docs.select(*KEY_COLUMNS, "text"), search),
    )
    removal_result = batch_column(
        lambda batches: (
            _remove_batch_repeats(batch, search) for batch in slice_batches(batches)
        ),
        _REMOVAL_SCHEMA,
        text=F.col("text"),
        suspects=F.col("suspects"),
        firsts=F.col("firsts"),
    )
    return (
        keyed_docs.join(spans, KEY_COLUMNS, "left")
        .select(
            "rest",
            F.col("text").isNotNull().alias("has_text"),
            removal_result.alias("cut"),
        )
        .select("rest", "has_text", "cut.*")
        .withColumn("text", F.when(F.col("has_text"), F.col("text").cast("string")))
    )


def _find_candidate_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Find each document's candidate spans (`suspects`) and first-occurrence spans (`firsts`)."""
    segments = stage(
        _split_into_segments(texts.withColumn("start", F.lit(0)), search, search.anchor)
    )
    candidates = stage(
        filter_repeated_values(
            segments, "anchor", weight=F.col("is_periodic").cast("int") + 1
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "length", "anchor")).alias("stretches"))
    )
    segment_texts = stage(
        texts.join(candidates, KEY_COLUMNS)
        .withColumn("text", F.col("text").cast("binary"))
        .select(*KEY_COLUMNS, "text", F.inline(F.sort_array("stretches")))
        .withColumn("text", F.substring("text", F.col("start") + 1, F.col("length")))
    )
    first_occurrences = (
        repartition_by_hash(
            _deduplicate_and_split_hot_anchors(segment_texts, search), "anchor"
        )
        .sortWithinPartitions("anchor", *KEY_COLUMNS, "start")
        .mapInArrow(partial(_find_first_occurrences, search), _RANGE_SCHEMA)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.collect_list(_encode_span(F.col("start"), F.col("length"))).alias(
                "firsts"
            )
        )
    )
    spans = F.transform(
        "stretches", lambda segment: _encode_span(segment["start"], segment["length"])
    )
    return candidates.select(*KEY_COLUMNS, spans.alias("suspects")).join(
        first_occurrences, KEY_COLUMNS, "left"
    )


def _deduplicate_and_split_hot_anchors(
    segments: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Keep the earliest copy of each segment and split hot anchors to limit skew."""
    balanced_dfs = []
    for anchor_size in (search.window - search.window // 6, search.window):
        deduplicated = stage(_deduplicate_segments(segments))
        hot_anchors = stage(
            deduplicated.groupBy("anchor").count().filter(F.col("count") > search.crowd)
        )
        if hot_anchors.isEmpty():
            return reduce(DataFrame.union, balanced_dfs, deduplicated)
        balanced_dfs.append(
            lookup_join(deduplicated, hot_anchors, ["anchor"], "left_anti")
        )
        hot_segments = lookup_join(deduplicated, hot_anchors, ["anchor"], "left_semi")
        segments = _split_into_segments(
            hot_segments, search, anchor_size, with_text=True
        )
    return reduce(DataFrame.union, balanced_dfs, _deduplicate_segments(segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_position = F.min(F.struct(*KEY_COLUMNS, "start")).alias("place")
    return (
        segments.groupBy("anchor", "text")
        .agg(first_position)
        .select("anchor", "text", "place.*")
    )


def _split_into_segments(
    texts: DataFrame,
    search: RepeatSearchConfig,
    anchor_size: int,
    with_text: bool = False,
) -> DataFrame:
    """Split each `text` into segments by anchor. `start` is its byte offset in the document."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, CACHED_SLICE_BYTES):
            content = ByteBatch.of(batch["text"])
            units = search.units(content)
            run_starts, run_stops, anchors, is_periodic = _winnow(
                units, search.window, anchor_size
            )
            starts, ends = units.byte_ranges(run_starts, run_stops + search.window - 1)
            segments = _to_document_ranges(batch, content, starts, ends)
            segments = segments.append_column(
                "anchor", pa.array(anchors.view(np.int64))
            )
            segments = segments.append_column("is_periodic", pa.array(is_periodic))
            if with_text:
                segment_texts = [
                    content.data[start:end].tobytes()
                    for start, end in zip(starts, ends)
                ]
                segments = segments.append_column(
                    "text", pa.array(segment_texts, pa.binary())
                )
            yield segments

    return texts.mapInArrow(
        split_batches, _SEGMENT_SCHEMA + (", text binary" if with_text else "")
    )


def _winnow(
    units: ByteBatch | WordBatch, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each same-anchor run's start, stop, anchor, and whether the anchor recurs in it."""
    ngram_hashes = rolling_hashes(units.hashes(), anchor_size)
    anchors = rolling_minima(ngram_hashes, window_size - anchor_size + 1)
    is_window_start = _window_start_mask(units, window_size)[: len(anchors)]
    is_run_start = run_start_mask(anchors) | run_start_mask(is_window_start)
    recurrences = np.flatnonzero(
        ~is_run_start & (ngram_hashes[window_size - anchor_size :] == anchors)
    )

    offsets = np.append(np.flatnonzero(is_run_start), len(anchors))
    split_points = [
        np.arange(offsets[run], offsets[run + 1], _MAX_SEGMENT_WINDOWS)[1:]
        for run in np.flatnonzero(np.diff(offsets) > _MAX_SEGMENT_WINDOWS)
    ]
    offsets = np.sort(np.concatenate([offsets, *split_points]))
    is_periodic = np.diff(np.searchsorted(recurrences, offsets)) > 0
    runs = np.flatnonzero(is_window_start[offsets[:-1]])
    return offsets[runs], offsets[runs + 1], anchors[offsets[runs]], is_periodic[runs]


def _find_first_occurrences(
    search: RepeatSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(slice_batches(batches, CACHED_SLICE_BYTES)):
        content = ByteBatch.of(batch["text"])
        units = search.units(content)
        window_starts = np.flatnonzero(_window_start_mask(units, search.window))
        is_first = np.zeros(units.bounds[-1], bool)
        is_first[search.matcher(units, window_starts, search.window)] = True
        run_starts, run_stops = find_true_runs(is_first)
        yield _to_document_ranges(
            batch,
            content,
            *units.byte_ranges(run_starts, run_stops + search.window - 1),
        )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if last_group_start := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _remove_batch_repeats(
    batch: pa.RecordBatch, search: RepeatSearchConfig
) -> pa.Array:
    content = ByteBatch.of(batch["text"])
    units = search.units(content)
    is_first = _windows_in_spans_mask(batch["firsts"], content, units, search.window)
    is_repeat = (
        _windows_in_spans_mask(batch["suspects"], content, units, search.window)
        & ~is_first
    )
    if not search.within_documents:
        window_hashes = rolling_hashes(units.hashes(), search.window)
        window_hashes += parent_indices(units.bounds)[: len(window_hashes)].view(
            np.uint64
        )
        repeats = np.flatnonzero(is_repeat)
        is_repeat[repeats] = ~np.isin(
            window_hashes[repeats], window_hashes[np.flatnonzero(is_first)]
        )

    # Merge overlapping or adjacent windows within a document into one run.
    run_starts, run_stops = find_true_runs(is_repeat)
    run_stops = run_stops + search.window - 1
    is_new_run = run_start_mask(parent_indices_at(units.bounds, run_starts))
    is_new_run[1:] |= run_starts[1:] > run_stops[:-1]
    run_starts = run_starts[is_new_run]
    run_stops = run_stops[np.roll(is_new_run, -1)]

    run_offsets = np.searchsorted(run_starts, units.bounds)
    removed = to_struct_array(
        start=run_starts - units.bounds[parent_indices(run_offsets)],
        length=run_stops - run_starts,
    )
    starts, ends = units.byte_ranges(run_starts, run_stops)
    return to_struct_array(
        n_units=np.diff(units.bounds),
        n_removed=segment_sums(run_stops - run_starts, run_offsets),
        removed=to_list_array(removed, run_offsets),
        kept_bytes=_without(content, starts, ends, run_offsets),
        text=_without(
            content, *_align_to_char_boundaries(content, starts, ends), run_offsets
        ),
    )


def _without(
    content: ByteBatch, starts: np.ndarray, ends: np.ndarray, run_offsets: np.ndarray
) -> pa.Array:
    keep_mask = ~ranges_to_mask(starts, ends, len(content.data))
    remaining = ByteBatch(
        content.data[keep_mask],
        content.bounds - lengths_to_offsets(ends - starts)[run_offsets],
    )
    return remaining.to_arrow().cast(pa.binary())


def _align_to_char_boundaries(
    content: ByteBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink byte ranges to UTF-8 character boundaries."""
    is_continuation = np.append(content.data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, np.maximum(starts, ends)


def _window_start_mask(units: ByteBatch | WordBatch, window_size: int) -> np.ndarray:
    starts = units.bounds[:-1]
    return ranges_to_mask(
        starts, np.maximum(starts, units.bounds[1:] - window_size + 1), units.bounds[-1]
    )


def _to_document_ranges(
    batch: pa.RecordBatch, content: ByteBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert batch-relative byte ranges to ranges in their source documents."""
    rows = parent_indices_at(content.bounds, starts)
    offsets = batch["start"].to_numpy()[rows] + starts - content.bounds[rows]
    ranges = {
        "start": offsets.astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(rows) for name in KEY_COLUMNS} | ranges
    )


def _encode_span(start: Column, length: Column) -> Column:
    return F.shiftleft(start.cast("long"), 32) + length


def _windows_in_spans_mask(
    span_lists: pa.Array,
    content: ByteBatch,
    units: ByteBatch | WordBatch,
    window_size: int,
) -> np.ndarray:
    """Mark units that start a window contained in one of their document's `_encode_span` spans."""
    spans, offsets = flatten_list_array(span_lists)
    starts = content.bounds[parent_indices(offsets)] + (spans >> 32)
    unit_starts, unit_stops = units.unit_ranges(starts, starts + (spans & 0xFFFFFFFF))
    return ranges_to_mask(unit_starts, unit_stops - window_size + 1, units.bounds[-1])
