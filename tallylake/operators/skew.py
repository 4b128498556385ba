"""Hot key detection and repartitioning to mitigate data skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.operators.staging import is_small
from tallylake.session import get_shuffle_partitions

# Minimum row count for a hot key. Smaller keys are not worth salting.
HOT_KEY_ROWS_SETTING = "spark.tallylake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, grouped by their number of salt buckets (a power of two).

    A non-hot key with a colliding hash is also salted, which is harmless.
    """

    hashes_by_pieces: dict[int, list[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def include(self, key: Sequence[ColumnOrName]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return _hash(key).isin(*chain(*self.hashes_by_pieces.values()))

    def pieces(self, key: Sequence[ColumnOrName]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        bucket_counts = [
            F.when(_hash(key).isin(hashes), n)
            for n, hashes in self.hashes_by_pieces.items()
        ]
        return F.coalesce(*bucket_counts, F.lit(1))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find keys with more rows than the average shuffle partition.

    The number of hot keys cannot exceed the number of partitions. Counts are estimated from a
    sample, which affects only how rows are distributed, never which rows are processed.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    top_counts = (
        df.select(_hash(key).alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= min_rows * fraction)
        .orderBy(F.desc("rows"))
        .take(num_partitions + 1)
    )
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, row_count in top_counts:
        # The first row is the rollup's grand total, which has a null hash.
        skew_ratio = row_count * num_partitions / top_counts[0].rows
        if key_hash is not None and skew_ratio > 1:
            hashes_by_bucket_count[2 ** math.ceil(math.log2(2 * skew_ratio))].append(
                key_hash
            )
    return HotKeys(dict(hashes_by_bucket_count))


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across the cluster before a compute-heavy step on small input.

    Without an explicit partition count, Spark would coalesce the small partitions.
    """
    return df.repartition(get_target_parallelism(df), *columns)


def get_target_parallelism(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the number of cores for small input."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(num_partitions, num_cores) if is_small(df) else num_partitions


def _hash(key: Sequence[ColumnOrName]) -> Column:
    return F.xxhash64(*map(as_column, key))
