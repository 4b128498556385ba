"""Integer bitmaps stored as 64-bit words, so one `bit_or` or `bit_count` handles 64 values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the bitmap word that contains an integer."""
    return F.shiftright(as_column(value), 6)


def bit_mask(value: ColumnOrName) -> Column:
    """Return the bit mask for an integer within its bitmap word."""
    offset = F.pmod(as_column(value), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def decode_bitmap_word(word_idx: ColumnOrName, bits: ColumnOrName) -> Column:
    """Decode the set bits of a bitmap word into an array of integers."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)),
        lambda offset: F.bit_get(as_column(bits), offset) == 1,
    )
    return F.transform(offsets, lambda offset: as_column(word_idx) * 64 + offset)
