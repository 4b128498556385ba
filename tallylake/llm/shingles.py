"""Convert texts to sets of word shingles, represented as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallylake.llm.arrays import rolling_hashes, run_start_mask, mix_hash64
from tallylake.llm.batches import ByteBatch, WordBatch


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer words produces one shingle. Null texts and texts with no words produce none.
    """
    words = WordBatch.of(ByteBatch.of(texts).lower_cased())
    word_hashes = words.hashes()
    shingle_hashes = mix_hash64(rolling_hashes(word_hashes, width))
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            shingles = shingle_hashes[start : stop - width + 1]
        else:
            shingles = rolling_hashes(word_hashes[start:stop], max(stop - start, 1))
        shingles = np.sort(shingles.view(np.int64))
        yield shingles[run_start_mask(shingles)]
