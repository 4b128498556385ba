"""SentencePiece encoding with seeded BPE dropout, and decoding.

Byte-pair encoding (BPE) keeps a priority queue of candidate merges and applies the best one first.
With dropout (Provilkov et al., "BPE-Dropout", 2020), each dequeued merge may be skipped. Here the
decision is a hash of the seed, document, position and piece, so results are deterministic across
partitionings and task retries, while different seeds produce different segmentations.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices_at,
    mix_hash64,
)
from tallylake.llm.batches import (
    CACHED_SLICE_BYTES,
    ByteBatch,
    batch_column,
    slice_batches,
    read_tokenizer_file,
)

_SPACE_MARK = "▁"
_NO_PIECE, _MERGED_AWAY = -1, -2
# Words up to this length use the vectorized merge; longer words each use a heap.
_SHORT_WORD = 64
_NO_MERGE = 2**30


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and merge table of a SentencePiece model.

    `merged` and `priority` are aligned with `pairs`, plus a trailing sentinel for unknown pairs.
    """

    spellings: pa.Array
    character_ids: dict[int, int]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    priority: np.ndarray

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> PieceModel:
        """Load a BPE model, which must have byte fallback and no pieces that span words."""
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(name, folder)
        )
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(model))
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        if model.unk_id() in byte_ids or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(f"{name} lacks byte pieces, or has pieces that span words")
        piece_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        piece_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        merges = {
            (vocab[piece[:split]] << 32) + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        costs = [-model.get_score(piece_id) for piece_id in merges.values()]
        ranks = np.unique(costs, return_inverse=True)[1]
        return cls(
            spellings=pa.array(
                [piece_bytes.get(piece_id, b"") for piece_id in range(len(model))]
            ),
            character_ids={
                ord(piece): piece_id
                for piece, piece_id in vocab.items()
                if len(piece) == 1
            },
            byte_ids=np.array(byte_ids, np.int32),
            pairs=pd.Index(list(merges)),
            merged=np.array([*merges.values(), _NO_PIECE], np.int32),
            priority=np.append(ranks * _SHORT_WORD, _NO_MERGE).astype(np.int32),
        )


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize the full text into `piece_ids`, skipping each merge with probability `dropout`.

    Text is not normalized, so `decode` restores it exactly. With no dropout the ids match
    SentencePiece, except that a literal U+2581 is encoded as bytes rather than as a space. Null
    text returns null and empty text an empty array. Rows with the same `doc_id` (including null)
    and text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
        encoder = _Encoder(model, dropout)
        for batch in slice_batches(batches, CACHED_SLICE_BYTES):
            yield encoder.encode(batch["text"], batch["key"].to_numpy().view(np.uint64))

    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    text = F.col("text").cast("string")
    return docs.withColumn(
        "piece_ids", batch_column(encode_batches, "array<int>", key=key, text=text)
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `piece_ids` into a `decoded` text column.

    A null array returns null. Control, unknown and null ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    piece_bytes = model.spellings

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield _decode_piece_ids(batch["ids"][start : start + 256], piece_bytes)

    decoded_bytes = batch_column(decode_batches, "binary", ids=F.col("piece_ids"))
    return encoded.withColumn(
        "decoded", F.make_valid_utf8(decoded_bytes.cast("string"))
    )


def is_merge_dropped(
    key: np.ndarray | int,
    offset: np.ndarray | int,
    piece_id: np.ndarray | int,
    dropout: float,
) -> np.ndarray | bool:
    """Return whether document `key` skips the merge into `piece_id` at character `offset`."""
    return mix_hash64(key ^ (offset << 32) ^ piece_id) >> 32 < int(dropout * 2**32)


def _decode_piece_ids(id_lists: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
    parts = piece_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes)))
    ).fill_null(b"")
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(to_list_array(parts, offsets), pa.scalar(b""))
    without_prefix = pc.binary_replace_slice(texts, 0, 1, b"")
    texts = pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)
    return pc.if_else(id_lists.is_valid(), texts, None)


class _Encoder:
    """Batch BPE encoder. For each character, `symbols` holds the id of the piece starting there."""

    def __init__(self, model: PieceModel, dropout: float):
        self.model, self.dropout = model, dropout
        self.character_ids = np.full(sys.maxunicode + 1, _NO_PIECE, np.int32)
        self.character_ids[list(model.character_ids)] = list(
            model.character_ids.values()
        )
        merge_entries = zip(model.priority.tolist(), model.merged.tolist())
        self.merges = dict(zip(model.pairs.tolist(), merge_entries))

    def encode(self, texts: pa.Array, keys: np.ndarray) -> pa.Array:
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        doc_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        )
        symbols = self.character_ids.take(code_points)

        is_space = code_points == ord(" ")
        is_word_start = np.append(symbols == _NO_PIECE, True)
        is_word_start[1:-1] |= is_space[1:] & ~is_space[:-1]
        is_word_start[doc_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        word_spans = np.column_stack([word_offsets[:-1], word_offsets[1:]])
        doc_indices = parent_indices_at(doc_offsets, word_offsets[:-1])
        word_keys = keys[doc_indices]
        doc_starts = doc_offsets[doc_indices]

        is_short = np.diff(word_offsets) <= _SHORT_WORD
        self._merge_side_by_side(
            symbols, word_spans, np.flatnonzero(is_short), word_keys, doc_starts
        )
        for word in np.flatnonzero(~is_short):
            start, stop = word_spans[word]
            key = int(word_keys[word])
            offset = int(start - doc_starts[word])
            symbols[start:stop] = self._merge_with_heap(
                symbols[start:stop].tolist(), key, offset
            )
        return pc.if_else(
            texts.is_valid(), self._as_ids(symbols, code_points, doc_offsets), None
        )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        word_spans: np.ndarray,
        active: np.ndarray,
        keys: np.ndarray,
        doc_starts: np.ndarray,
    ) -> None:
        """Merge in place, processing each `active` word's best candidate per vectorized pass."""
        positions = np.arange(len(symbols))
        pos_in_word = positions - np.repeat(
            word_spans[:, 0], word_spans[:, 1] - word_spans[:, 0]
        )
        prev_pos, next_pos = positions - 1, positions + 1
        priorities = np.full(len(symbols) + 1, _NO_MERGE, np.int32)
        candidates = np.empty(len(symbols), np.int32)

        def update_candidates(left: np.ndarray, right: np.ndarray) -> None:
            pairs = (symbols[left].astype(np.int64) << 32) + symbols[right]
            merge_indices = self.model.pairs.get_indexer(pairs)
            priorities[left] = self.model.priority[merge_indices] + pos_in_word[left]
            candidates[left] = self.model.merged[merge_indices]

        non_initial = np.flatnonzero(pos_in_word)
        update_candidates(non_initial - 1, non_initial)
        while len(active):
            best = np.minimum.reduceat(
                priorities, word_spans.take(active, axis=0).ravel()
            )[::2]
            active = active[best < _NO_MERGE]
            best = best[best < _NO_MERGE]
            left = word_spans[active, 0] + best % _SHORT_WORD
            priorities[left] = _NO_MERGE
            offsets = (left - doc_starts[active]).view(np.uint64)
            piece_ids = candidates[left].astype(np.uint64)
            should_merge = ~is_merge_dropped(
                keys[active], offsets, piece_ids, self.dropout
            )
            left, stops = left[should_merge], word_spans[active[should_merge], 1]

            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                candidates[left],
                _MERGED_AWAY,
                _NO_MERGE,
            )
            next_pos[left] = successors = next_pos[right]
            has_next = successors < stops
            left_with_prev = left[pos_in_word[left] > 0]
            prev_pos[successors[has_next]] = left[has_next]
            update_candidates(left[has_next], successors[has_next])
            update_candidates(prev_pos[left_with_prev], left_with_prev)

    def _merge_with_heap(self, symbols: list[int], key: int, offset: int) -> list[int]:
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                pair = symbols[left], symbols[right]
                if merge := self.merges.get((pair[0] << 32) + pair[1]):
                    heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for left in range(size):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair, piece_id = heapq.heappop(heap)
            is_current = pair == (symbols[left], symbols[right])
            if is_current and not is_merge_dropped(
                key, offset + left, piece_id, self.dropout
            ):
                symbols[left], symbols[right] = piece_id, _MERGED_AWAY
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols

    def _as_ids(
        self, symbols: np.ndarray, code_points: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.Array:
        """Return each document's piece ids, with byte fallback for out-of-vocabulary characters."""
        starts = np.flatnonzero(symbols != _MERGED_AWAY)
        is_unknown = symbols[starts] == _NO_PIECE
        unknown = ByteBatch.of(
            pa.array(map(chr, code_points[starts[is_unknown]].tolist()), pa.string())
        )
        id_counts = np.ones(len(starts), np.int64)
        id_counts[is_unknown] = np.diff(unknown.bounds)
        ids = np.repeat(symbols[starts], id_counts)
        ids[ids == _NO_PIECE] = self.model.byte_ids[unknown.data]
        return to_list_array(
            ids, lengths_to_offsets(id_counts)[np.searchsorted(starts, doc_offsets)]
        )
