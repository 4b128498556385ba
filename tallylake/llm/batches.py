"""Text processing within Spark tasks: size-bounded Arrow batches with byte and word views."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.arrays import lengths_to_offsets, run_start_mask, mix_hash64

# Intermediate arrays can use up to 100x the memory of the input text.
SLICE_BYTES = 2**19
# Multi-pass steps are faster when their arrays fit in the CPU cache.
CACHED_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class ByteBatch:
    """A batch of texts stored as contiguous UTF-8 bytes, with text offsets in `bounds`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ByteBatch:
        """Create a byte view of an Arrow string or binary array, treating nulls as empty."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower_cased(self) -> ByteBatch:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return ByteBatch(self.data + is_upper.view(np.uint8) * 32, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte."""
        return mix_hash64(np.arange(256, dtype=np.uint64)).take(self.data)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges as is, since they are already in bytes; see `WordBatch.byte_ranges`."""
        return starts, stops

    def unit_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges as is; the inverse of `byte_ranges`."""
        return starts, ends


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split on ASCII whitespace into a flat array of dictionary-encoded words.

    Word `i` is `vocabulary[codes[i]]`, and spans bytes `starts[i]:ends[i]`.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ByteBatch) -> WordBatch:
        """Split texts into words."""
        in_word = (texts.data != ord(" ")) & (texts.data - ord("\t") > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = (
            ByteBatch(texts.data[in_word], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(words.indices.to_numpy(), words.dictionary, starts, ends, bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64).take(
            self.codes
        )

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to byte ranges."""
        return self.starts[starts], self.ends[stops - 1]

    def unit_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte ranges to word ranges; the inverse of `byte_ranges`."""
        return np.searchsorted(self.starts, starts), np.searchsorted(self.starts, ends)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `slice_bytes` of data in `column`. Values are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // slice_bytes)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch[start:stop]


def batch_column(
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Array]],
    return_type: str,
    **inputs: Column,
) -> Column:
    """Build a column by applying `func` as an Arrow UDF to each task's batches of `inputs`."""

    def evaluate(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(map(pa.RecordBatch.from_struct_array, structs))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    udf = F.arrow_udf(evaluate, return_type).asNondeterministic()
    return udf(F.struct(*[value.alias(name) for name, value in inputs.items()]))


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from an absolute path, or relative to `folder` or `$TOKENIZER_DIR`."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
