"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.operators.skew import repartition_by_hash
from tallylake.operators.staging import stage

# Heavily duplicated rows are split into blocks of this size and sampled in separate tasks.
DUPLICATE_BLOCK_SIZE = 100_000

_ROW_KEY = ["_stratum", "_hash"]


def stratified_sample(
    df: DataFrame,
    stratum: str,
    rows_per_sample: int,
    seed: int,
    copy_block: int = DUPLICATE_BLOCK_SIZE,
) -> DataFrame:
    """Sample `ceil(size / rows_per_sample)` rows from each stratum and add a sampling `weight`.

    Each row gets a sampling key hashed from the seed, its values and its index among duplicates,
    so the result is independent of input order. Keys are assigned to bins, which are taken in
    order until the stratum's sample size is reached. Selection uses only hashes, and full rows are
    shuffled only if they are candidates for the sample.
    """
    null_flags = [F.col(name).isNull() for name in df.columns]
    hashed_df = df.select(
        F.struct(stratum).alias("_stratum"),
        F.xxhash64(F.lit(seed), *df.columns, *null_flags).alias("_hash"),
        F.struct("*").alias("_row"),
    )
    counts_df = stage(hashed_df.groupBy(*_ROW_KEY).agg(F.count("*").alias("_copies")))
    num_rows = counts_df.agg(F.sum("_copies")).first()[0] or 0
    # With about sqrt(n) bins, both a stratum's bin counts and a single bin's rows fit in one task.
    num_bins = F.lit(math.isqrt(num_rows) + 1)
    sampling_key = F.xxhash64("_hash", "_copy")
    binned_df = _explode_duplicates(counts_df, copy_block).withColumns(
        {"_lot": sampling_key, "_bin": F.pmod(sampling_key, num_bins)}
    )

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("_in_bin").over(stratum_window)
    sample_size = F.ceil(stratum_size / rows_per_sample)
    preceding_count = F.sum("_in_bin").over(stratum_window.orderBy("_bin")) - F.col(
        "_in_bin"
    )
    cutoff_bins_df = stage(
        binned_df.groupBy("_stratum", "_bin")
        .agg(F.count("*").alias("_in_bin"))
        .withColumns(
            {
                "_room": sample_size - preceding_count,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_room").between(1, F.col("_in_bin")))
        .select("_stratum", F.col("_bin").alias("_last_bin"), "_room", "weight")
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy("_stratum", "_bin").orderBy("_lot")
    )
    sampled_keys_df = stage(
        lookup_join(binned_df, cutoff_bins_df, ["_stratum"])
        .filter(F.col("_bin") <= F.col("_last_bin"))
        .withColumn("_place", rank_in_bin)
        .filter(
            (F.col("_bin") < F.col("_last_bin")) | (F.col("_place") <= F.col("_room"))
        )
        .select(*_ROW_KEY, "_copy", "weight")
    )

    # The first copy's sampling key can be computed from the row; only later copies need a lookup.
    sampled_duplicates_df = (
        sampled_keys_df.filter("_copy > 1")
        .groupBy("_hash")
        .agg(F.min("_copy").alias("_copy"))
    )
    is_candidate = F.col("_copy").isNotNull() | (
        F.pmod(F.xxhash64("_hash", F.lit(1).cast("bigint")), num_bins)
        <= F.col("_last_bin")
    )
    candidates_df = (
        lookup_join(
            lookup_join(hashed_df, cutoff_bins_df, ["_stratum"]),
            sampled_duplicates_df,
            ["_hash"],
        )
        .filter(is_candidate)
        .groupBy(*_ROW_KEY)
        .agg(F.min("_row").alias("_row"))
    )
    return lookup_join(sampled_keys_df, candidates_df, _ROW_KEY).select(
        "_row.*", "weight"
    )


def _explode_duplicates(counts_df: DataFrame, block_size: int) -> DataFrame:
    """Explode duplicate counts into one row per occurrence, indexed by `_copy`."""
    num_copies = F.col("_copies")
    first_index = F.col("_first")
    single_block_df = counts_df.filter(num_copies <= block_size).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    block_start = F.explode(F.sequence(F.lit(1), num_copies, F.lit(block_size)))
    multi_block_df = counts_df.filter(num_copies > block_size).withColumn(
        "_first", block_start
    )
    copy_indices = F.sequence(
        first_index, F.least(first_index + block_size - 1, num_copies)
    )
    return single_block_df.union(
        repartition_by_hash(multi_block_df, *multi_block_df.columns)
    ).withColumn("_copy", F.explode(copy_indices))
