"""Pack documents into training sequences, ordered along a space-filling curve.

Each document is a binary bag-of-tokens vector. A hash-based random projection reduces it to a few
dimensions, and a Hilbert curve maps those to a locality-preserving sort key. Documents are
concatenated in that order and split at sequence boundaries, so each sequence contains related texts
and no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm.arrays import (
    to_struct_array,
    parent_indices,
    run_start_mask,
    mix_hash64,
    segment_sums,
)
from tallylake.llm.batches import ByteBatch, batch_column, slice_batches
from tallylake.llm.documents import KEY_COLUMNS, add_document_key, restore_doc_id
from tallylake.llm.token_ids import BatchTokenizer
from tallylake.operators.ordered import with_window_columns, running_sum
from tallylake.operators.staging import stage

_DIMENSIONS, _BITS = 6, 10


def pack_documents(
    docs: DataFrame, tokenizer: bytes, separator_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk within a sequence.

    `tokenizer` is the content of a vocabulary file. Each document is encoded as its token ids plus a
    trailing `separator_id`, `doc_tokens` in total. A chunk holds `length` tokens from `start`, stored
    in `ids` as little-endian 32-bit integers, and begins at `offset` in sequence `sequence_id`. Every
    sequence except the last is full, and the result does not depend on partitioning.

    Every row is packed, including duplicates and rows with a null `doc_id`. A null or empty text
    yields only the separator. Ties on `curve_key` are broken by id. Other columns are not read.
    """
    if sequence_length < 1 or separator_id < 0:
        raise ValueError(
            "sequence_length must be positive, and separator_id not negative"
        )
    id_count = (
        max(separator_id, *Tokenizer.from_buffer(tokenizer).get_vocab().values()) + 1
    )
    storage_dtype = np.dtype("<u2" if id_count <= 2**16 else "<u4")
    tokenize = partial(_tokenize, tokenizer, separator_id, id_count, storage_dtype)
    tokens = batch_column(
        tokenize, "ids binary, doc_tokens long, curve_key long", text=F.col("text")
    )
    tokenized = stage(
        add_document_key(docs)
        .select(*KEY_COLUMNS, tokens.alias("tokens"))
        .select(F.monotonically_increasing_id().alias("row"), *KEY_COLUMNS, "tokens.*")
    )

    # Range-sort only keys and lengths. Token ids are shuffled once, in the join to their positions.
    lengths = tokenized.drop("ids")
    end_offsets = with_window_columns(
        lengths, [], ["curve_key", *KEY_COLUMNS, "row"], end=running_sum("doc_tokens")
    )
    doc_start = F.col("end") - F.col("doc_tokens")
    doc_end = F.col("end")
    sequence_ids = F.sequence(
        *[
            F.call_function("div", position, F.lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        ]
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    offset_in_doc = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    chunk_tokens = F.substring(
        "ids",
        offset_in_doc * storage_dtype.itemsize + 1,
        length * storage_dtype.itemsize,
    )
    chunks = (
        tokenized.join(end_offsets.select("row", "end"), "row")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            restore_doc_id(F.col("doc")).alias("doc_id"),
            offset_in_doc.alias("start"),
            length.alias("length"),
            chunk_tokens.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            "curve_key",
        )
    )
    return chunks.mapInArrow(partial(_widen_token_ids, storage_dtype), chunks.schema)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return each sequence's padded `ids`, with its chunks' `doc_ids` and `offsets` for masking."""
    padding = F.lit(pad_id.to_bytes(4, "little") * sequence_length)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        sorted_chunks["ids"], F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return chunks.groupBy("sequence_id").agg(
        F.substring(F.concat(ids, padding), 1, 4 * sequence_length).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates.

    Based on Skilling, "Programming the Hilbert Curve" (2004): undo the rotations and reflections
    from the coarsest level down, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _tokenize(
    tokenizer: bytes,
    separator_id: int,
    id_count: int,
    stored_as: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.Array]:
    encoder = BatchTokenizer(tokenizer)
    uniform_samples = (
        mix_hash64(np.arange(id_count * _DIMENSIONS, dtype=np.uint64)).view(np.int64)
        / 2**63
    )
    projection_matrix = (uniform_samples * np.sqrt(3)).reshape(id_count, _DIMENSIONS)
    for batch in slice_batches(batches, 2**21):
        ids, offsets = encoder.ids(batch["text"])
        ids = np.insert(ids, offsets[1:], separator_id)
        offsets = offsets + np.arange(len(offsets))
        packed = ByteBatch(
            ids.astype(stored_as).view(np.uint8), offsets * stored_as.itemsize
        )
        yield to_struct_array(
            ids=packed.to_arrow().cast(pa.binary()),
            doc_tokens=np.diff(offsets),
            curve_key=hilbert_keys(
                _project_to_grid(ids, offsets, projection_matrix), _BITS
            ),
        )


def _project_to_grid(
    ids: np.ndarray, offsets: np.ndarray, projection_matrix: np.ndarray
) -> np.ndarray:
    """Project each document's token set, as a unit vector, to roughly uniform grid coordinates."""
    doc_token_keys = np.sort(parent_indices(offsets) << 32 | ids)
    doc_token_keys = doc_token_keys[run_start_mask(doc_token_keys)]
    set_offsets = np.searchsorted(doc_token_keys, np.arange(len(offsets)) << 32)
    projected = segment_sums(
        projection_matrix.take(doc_token_keys & 0xFFFFFFFF, axis=0), set_offsets
    )
    # Coordinates are approximately standard normal, and this logistic curve approximates their CDF.
    cdf_values = (
        1 + np.tanh(0.85 * projected / np.sqrt(np.diff(set_offsets))[:, None])
    ) / 2
    return np.minimum(cdf_values * 2**_BITS, 2**_BITS - 1).astype(np.int64)


def _widen_token_ids(
    stored_as: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="ids"):
        stored = ByteBatch.of(batch["ids"])
        ids = stored.data.view(stored_as).astype("<u4")
        widened = ByteBatch(
            ids.view(np.uint8), stored.bounds * (4 // stored_as.itemsize)
        ).to_arrow()
        yield batch.set_column(
            batch.schema.get_field_index("ids"), "ids", widened.cast(pa.binary())
        )
