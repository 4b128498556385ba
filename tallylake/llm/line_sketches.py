"""MinHash sketches of lines over character n-grams (Broder, 1997), and their LSH bands.

A sketch has several parts. A long line is split into thirds, and each band takes one MinHash value
from each third. Edits keep n-grams near their original position, while boilerplate and common words
can occur anywhere, so unrelated lines rarely collide in all three. In a short line, a single edit
could change an entire third. Short lines therefore use four parts, each hashing the whole line
independently, and bands of four MinHash values.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import repartition_by_hash

# The n-gram width starts at two and grows by one above each of these line lengths. Short lines need
# short n-grams to tolerate edits, and long lines need long n-grams to remain distinguishable.
_NGRAM_LENGTH_THRESHOLDS = (9, 27, 81)
_LONG_NGRAM_WIDTH = 2 + len(_NGRAM_LENGTH_THRESHOLDS)

_LONG_PARTS, _SHORT_PARTS, _MINIMA = 3, 4, 48

# Each part's MinHash values are split across this many rows, which evaluate the same expressions
# to keep the query plan small. For long lines, each of these rows uses a different n-gram hash.
_NUM_DRAWS = 4
_MINIMA_PER_DRAW = _MINIMA // _NUM_DRAWS

# Updating a min aggregate costs more than hashing an n-gram, so pre-aggregate several per row.
_NGRAMS_PER_ROW = 8

# The low bits of several MinHash values are packed into fixed-width lanes of one integer.
_LANE_BITS, _LANES = 10, 6
_NUM_FINGERPRINT_COLUMNS = _MINIMA // _LANES

# Bucket key layout, from low to high bits: the band's MinHash values, band index, n-gram width.
_BAND_SHIFT, _WIDTH_SHIFT = 40, 48

# An encoded band (`recipe`) packs its MinHash positions, then the band index as in a bucket key.
_POSITION_BITS = 8

# A fingerprint stores three bits of each MinHash value from three parts. Of these 144 values, about
# 20 match between unrelated lines, and 43 between lines that share 20% of their n-grams.
FINGERPRINT_COLUMNS = [f"outline_{n}" for n in range(_NUM_FINGERPRINT_COLUMNS)]
_OUTLINED, _LEAST_AGREEING = 3 * _MINIMA, 33

# The (part, index) pair of each MinHash value in a band.
_Band = list[tuple[int, int]]


def build_minhash_sketches(lines: DataFrame, similarity: float) -> DataFrame:
    """Build one sketch (`minima`) per `form` and n-gram `width` from `spelling` and `length`."""
    # Also sketch each line at the n-gram widths of longer lines that it could match.
    min_width = _ngram_width(F.col("length"))
    max_width = _ngram_width(F.col("length") / similarity)
    short_widths = F.explode(
        F.sequence(min_width, F.least(max_width, F.lit(_LONG_NGRAM_WIDTH - 1)))
    )
    # Repartition first to avoid shuffling the MinHash values, which are larger than short lines.
    short_lines = repartition_by_hash(
        lines.filter(min_width < _LONG_NGRAM_WIDTH), "form"
    )
    long_lines = repartition_by_hash(
        lines.filter(max_width == _LONG_NGRAM_WIDTH), "form"
    )
    return _build_short_sketches(short_lines.withColumn("width", short_widths)).union(
        _build_long_sketches(long_lines.withColumn("width", max_width))
    )


def iter_band_batches(sketches: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield `form`, `length` and LSH `bucket` rows in batches of about `batch_size` rows.

    A band is never split across batches. Bands are encoded as data rather than expressions, so the
    query plan stays small regardless of how many bands a batch contains.
    """
    is_long = F.col("width") == _LONG_NGRAM_WIDTH
    row_counts = sketches.agg(F.count_if(is_long), F.count_if(~is_long)).first()
    batches, remaining_capacity = [], 0
    for sketch_type, (bands, row_count) in enumerate(
        zip((_build_long_bands(), _build_short_bands()), row_counts)
    ):
        for band_idx, band in enumerate(bands if row_count else []):
            if row_count > remaining_capacity:
                batches.append(([], []))
                remaining_capacity = batch_size
            batches[-1][sketch_type].append(_encode_band(band_idx, band))
            remaining_capacity -= row_count
    for batch in batches:
        long_bands, short_bands = map(_long_array_literal, batch)
        banded = sketches.withColumn(
            "recipe", F.explode(F.when(is_long, long_bands).otherwise(short_bands))
        )
        yield banded.select("form", "length", _band_bucket_key().alias("bucket"))


def bucket_ngram_width() -> Column:
    """Extract the n-gram width from the `bucket` key."""
    return F.shiftright("bucket", _WIDTH_SHIFT).cast("int")


def build_fingerprints(sketches: DataFrame) -> DataFrame:
    """Compress each sketch into `FINGERPRINT_COLUMNS`, keeping `form`, `width` and `length`."""
    fingerprint_exprs = [
        " | ".join(
            f"shiftleft(minima[{part * _NUM_FINGERPRINT_COLUMNS + n}] & {_repeat_across_lanes(0b111)}, {3 * part})"
            for part in range(3)
        )
        for n in range(_NUM_FINGERPRINT_COLUMNS)
    ]
    key_columns = ["form", "width", "length"]
    return sketches.selectExpr(*key_columns, *fingerprint_exprs).toDF(
        *key_columns, *FINGERPRINT_COLUMNS
    )


def fingerprints_match(left_prefix: str, right_prefix: str) -> Column:
    """Check whether two prefixed sets of `FINGERPRINT_COLUMNS` match above chance or are null."""
    xor_exprs = [
        f"({left_prefix}{name} ^ {right_prefix}{name})" for name in FINGERPRINT_COLUMNS
    ]
    mismatch_count = " + ".join(
        f"bit_count(({xor} | shiftright({xor}, 1) | shiftright({xor}, 2)) & {_repeat_across_lanes(0b1001001)})"
        for xor in xor_exprs
    )
    return F.expr(f"coalesce({mismatch_count}, 0) <= {_OUTLINED - _LEAST_AGREEING}")


def _build_long_sketches(lines: DataFrame) -> DataFrame:
    """Sketch long lines, permuting hashes with XOR masks, which are cheaper than multiplication."""
    padding = F.repeat(F.lit(" "), F.col("width"))
    start, stop = [
        F.expr(f"int(bigint(length + width) * (part + {n}) div 3)") for n in (0, 1)
    ]
    # The first and last thirds use n-grams one character longer to reduce chance collisions.
    ngram_width = F.col("width") + (F.col("part") != 1).cast("int")
    segment = F.concat(padding, "spelling", padding).substr(
        start + 1, stop - start + ngram_width - 1
    )
    rehashed = {
        f"hash_{n}": F.expr(f"if(draw = 0, hash_{n}, xxhash64(hash_{n} ^ draw))")
        for n in range(_NGRAMS_PER_ROW)
    }
    rng = random.Random(0)
    masks = _select_permutation_constants(
        [rng.getrandbits(64) - 2**63 for _ in range(_MINIMA)] * _LONG_PARTS
    )
    hashes = _hash_ngrams(lines, _LONG_PARTS, segment, ngram_width).withColumns(
        masks | rehashed
    )
    return _aggregate_minhashes(
        hashes, _LONG_PARTS, lambda n, perm_idx: f"hash_{n} ^ order_{perm_idx}"
    )


def _build_short_sketches(lines: DataFrame) -> DataFrame:
    """Sketch short lines, permuting hashes by multiplication, which works even with few n-grams."""
    padding = F.repeat(F.lit(" "), F.col("width") - 1)
    padded_line = F.concat(padding, "spelling", padding)
    rngs = [random.Random(part) for part in range(_SHORT_PARTS)]
    multipliers = _select_permutation_constants(
        [rng.getrandbits(32) | 1 for rng in rngs for _ in range(_MINIMA)]
    )
    high_bits = {
        f"half_{n}": F.shiftrightunsigned(f"hash_{n}", 33)
        for n in range(_NGRAMS_PER_ROW)
    }
    hashes = _hash_ngrams(lines, _SHORT_PARTS, padded_line, F.col("width"))
    hashes = hashes.withColumns(multipliers | high_bits)
    return _aggregate_minhashes(
        hashes,
        _SHORT_PARTS,
        lambda n, perm_idx: f"half_{n} * order_{perm_idx} & {2**32 - 1}",
    )


def _select_permutation_constants(constants: list[int]) -> dict[str, Column]:
    """Select the constants for a row's `part` and `draw`, given one per MinHash value per part."""
    constants_by_draw = [
        constants[offset + draw : offset + _MINIMA : _NUM_DRAWS]
        for offset in range(0, len(constants), _MINIMA)
        for draw in range(_NUM_DRAWS)
    ]
    # Non-nullable columns avoid a null check at every step of the generated code.
    return {
        f"order_{perm_idx}": F.coalesce(
            _long_array_literal(values)[F.col("part") * _NUM_DRAWS + F.col("draw")],
            F.lit(0),
        )
        for perm_idx, values in enumerate(zip(*constants_by_draw))
    }


def _hash_ngrams(
    lines: DataFrame, num_parts: int, segment: Column, ngram_width: Column
) -> DataFrame:
    """Hash every character n-gram in each part's `segment`, producing several hashes per row."""
    last_start = F.length("units") - 2 * F.col("gram") + 1
    starts = [
        F.least(F.col("start") + 2 * n, last_start) for n in range(_NGRAMS_PER_ROW)
    ]
    ngrams = [F.col("units").substr(start, 2 * F.col("gram")) for start in starts]
    return (
        lines.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1))))
        # Unlike strings, binary values can be sliced at any offset without scanning from the start.
        .withColumns({"gram": ngram_width, "units": F.encode(segment, "UTF-16BE")})
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), last_start, F.lit(2 * _NGRAMS_PER_ROW))),
        )
        .withColumns(
            {f"hash_{n}": F.xxhash64(ngram, "part") for n, ngram in enumerate(ngrams)}
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(_NUM_DRAWS - 1))))
    )


def _aggregate_minhashes(
    hashes: DataFrame, num_parts: int, hash_expr: Callable[[int, int], str]
) -> DataFrame:
    """Aggregate n-gram hashes into bit-packed MinHash sketches.

    `hash_expr(n, perm_idx)` returns SQL for the hash of a row's n-gram `n` under that permutation.
    """

    def build_lane_expr(perm_idx: int) -> str:
        values = ", ".join(hash_expr(n, perm_idx) for n in range(_NGRAMS_PER_ROW))
        return f"shiftleft(min(least({values})) & {2**_LANE_BITS - 1}, {perm_idx % _LANES * _LANE_BITS})"

    packed_columns = [
        F.expr(
            " | ".join(build_lane_expr(n * _LANES + k) for k in range(_LANES))
        ).alias(f"number_{n}")
        for n in range(_MINIMA_PER_DRAW // _LANES)
    ]
    pivot_exprs = ", ".join(
        f"max(if(slot = {slot}, number_{n}, 0))"
        for slot in range(num_parts * _NUM_DRAWS)
        for n in range(len(packed_columns))
    )
    key_columns = ["form", "length", "width"]
    minhashes = F.expr(f"array({pivot_exprs}) AS minima")
    slots = hashes.groupBy(
        *key_columns, F.expr(f"part * {_NUM_DRAWS} + draw AS slot")
    ).agg(*packed_columns)
    return slots.groupBy(*key_columns).agg(minhashes)


def _build_long_bands() -> list[_Band]:
    """Build 96 bands of three values, rotating parts so any two bands share at most one value."""
    return [
        [(part, (idx + rotation * part) % _MINIMA) for part in range(_LONG_PARTS)]
        for idx in range(_MINIMA)
        for rotation in range(2)
    ]


def _build_short_bands() -> list[_Band]:
    """Build 144 bands of four values.

    Each band either spans all parts or is a row or column of a 4x4 grid within one part.
    """
    parts = range(_SHORT_PARTS)
    grid_indices = range(4)
    return [[(part, idx) for part in parts] for idx in range(_MINIMA)] + [
        [
            (part, grid_offset + band_stride * band_idx + value_stride * n)
            for n in grid_indices
        ]
        for part in parts
        for grid_offset in range(0, _MINIMA, 16)
        for band_stride, value_stride in ((4, 1), (1, 4))
        for band_idx in grid_indices
    ]


def _encode_band(band_idx: int, band: _Band) -> int:
    positions = [
        part * _MINIMA + idx % _NUM_DRAWS * _MINIMA_PER_DRAW + idx // _NUM_DRAWS
        for part, idx in band
    ]
    return band_idx << _BAND_SHIFT | sum(
        position << n * _POSITION_BITS for n, position in enumerate(positions)
    )


def _band_bucket_key() -> Column:
    """Compute the LSH bucket key from an encoded band (`recipe`) and a sketch's `minima`."""
    band_bits = f"recipe & {-1 << _BAND_SHIFT}L"
    fields = [f"shiftleft(bigint(width), {_WIDTH_SHIFT})", band_bits]
    for n in range(_SHORT_PARTS):
        position = (
            f"int(shiftright(recipe, {n * _POSITION_BITS}) & {2**_POSITION_BITS - 1})"
        )
        lanes = f"shiftright(minima[{position} div {_LANES}], {position} % {_LANES} * {_LANE_BITS})"
        field = f"shiftleft({lanes} & {2**_LANE_BITS - 1}, {n * _LANE_BITS})"
        fields.append(
            field if n < _LONG_PARTS else f"if(width = {_LONG_NGRAM_WIDTH}, 0, {field})"
        )
    return F.expr(" | ".join(fields))


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def _repeat_across_lanes(bits: int) -> int:
    return sum(bits << lane * _LANE_BITS for lane in range(_LANES))


def _ngram_width(length: Column) -> Column:
    return 2 + sum(
        (length > threshold).cast("int") for threshold in _NGRAM_LENGTH_THRESHOLDS
    )
