"""Encode batches of texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallylake.llm.arrays import flatten_list_array
from tallylake.llm.batches import ByteBatch, WordBatch

_MAX_CACHED_WORDS = 600_000
# Lowercase Latin and Cyrillic letters. Words made of these need no normalization or splitting.
_PLAIN_LETTERS = re.compile("[a-zß-öø-žа-я]+")
# Sample text used to detect case- or whitespace-sensitive tokenizers.
_PROBE_TEXT = "It's a  Probe,\tof CamelCase words;\n\nxqzvkjw déjà vu?! 12.5% ... end. "


class BatchTokenizer:
    """Produces the same ids as the `tokenizers` library, without adding special tokens.

    If the tokenizer is case- and whitespace-insensitive, a word's ids do not depend on its context.
    Each distinct word is then tokenized once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache: dict[str, bytes] = {}
        self._spelling = {}
        if pre_tokenizer := self.tokenizer.pre_tokenizer:
            letters = filter(_PLAIN_LETTERS.match, map(chr, range(ord("я") + 1)))
            self._spelling = {
                ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in letters
            }
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        return self._by_word(texts) if self.goes_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_list = texts.fill_null("").to_pylist()
        encodings = self.tokenizer.encode_batch_fast(
            text_list, add_special_tokens=False
        )
        return flatten_list_array(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        words = WordBatch.of(ByteBatch.of(texts))
        distinct_words = words.vocabulary.view(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._cache.get
        encode_word = self._learn
        packed_ids = pa.array(
            [get_cached(word) or encode_word(word) for word in distinct_words],
            pa.binary(),
        )
        ordered_ids = ByteBatch.of(packed_ids.take(words.codes))
        return ordered_ids.data.view(np.uint32), ordered_ids.bounds[words.bounds] // 4

    def _learn(self, word: str) -> bytes:
        """Encode and cache a new word. As a fast path, plain words go directly to the model."""
        get_cached = self._cache.get
        normalized = word.rstrip(string.punctuation).lower()
        if not _PLAIN_LETTERS.fullmatch(normalized):
            packed_ids = array(
                "I", self.tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif normalized == word:
            pre_tokenized = word if word.isascii() else word.translate(self._spelling)
            packed_ids = array(
                "I", [t.id for t in self.tokenizer.model.tokenize(pre_tokenized)]
            ).tobytes()
        else:
            packed_ids = get_cached(normalized) or self._learn(normalized)
            if punctuation := word[len(normalized) :]:
                packed_ids += get_cached(punctuation) or self._learn(punctuation)
        self._cache[word] = packed_ids
        return packed_ids
