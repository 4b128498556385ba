"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.columns import as_column
from tallylake.operators.ordered import with_window_columns, forward_fill
from tallylake.operators.skew import find_hot_keys, repartition_by_hash
from tallylake.operators.staging import is_small, stage_unless_small
from tallylake.session import get_shuffle_partitions

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1_000

# The Bloom filter uses one 64-bit word per two keys, capped here so it is safe to broadcast.
_SIEVE_WORDS = 2**20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per join key. Null keys never match.

    For a small lookup table, Spark chooses the join strategy. Otherwise hot keys, including null,
    are salted across several tasks, and their lookup rows are replicated for each salt value.
    `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    lookup_df = stage_unless_small(lookup_df)
    if is_small(lookup_df):
        return df.join(lookup_df, list(on), how)
    # If each lookup partition is small, use a shuffle hash join to avoid sorting all the rows.
    fits_per_partition = is_small(
        lookup_df, parts=get_shuffle_partitions(df.sparkSession)
    )
    strategy = "shuffle_hash" if fits_per_partition else "merge"
    hot_keys = find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup_df.hint(strategy), list(on), how)

    # Hashing the row spreads a key that arrives in a single partition, and the partition ID
    # spreads identical rows. Both are stable across task retries.
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    salt = F.xxhash64(F.spark_partition_id(), *map(as_column, hashable_columns))
    salted_df = df.withColumn("_salt", F.pmod(salt, hot_keys.pieces(on)).cast("int"))
    lookup_key = [F.col(name).try_cast(df.schema[name].dataType) for name in on]
    replicated_df = lookup_df.withColumn(
        "_salt", _explode_range(hot_keys.pieces(lookup_key))
    )
    return salted_df.join(replicated_df.hint(strategy), [*on, "_salt"], how).drop(
        "_salt"
    )


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true wherever `on` occurs in `keys_df`, without shuffling `df`.

    Uses a size-capped Bloom filter, so false positives are possible: rare up to millions of keys,
    and more frequent beyond that. Join the flagged rows to confirm matches. `keys_df` is read
    more than once, so it should be staged.
    """
    num_words = min(keys_df.count() // 2 + 1, _SIEVE_WORDS)
    key_hash = F.xxhash64(F.col(on).try_cast(df.schema[on].dataType))
    word_index = F.pmod(key_hash, F.lit(num_words))
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left")
        .withColumn(
            flag_column, F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
        )
        .drop("_word", "_bits")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join on two DataFrames of distinct rows.

    The cross product for each hot key is split into a grid of tiles that run in separate tasks.
    Both inputs are read twice, so checkpoint them first if they are expensive to compute.
    """
    keys_df = left.select(*on, F.lit(True).alias("_is_left")).unionByName(
        right.select(*on, F.lit(False).alias("_is_left"))
    )
    grid_sizes_df = stage_unless_small(
        keys_df.groupBy(*on)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_rows).alias("_height"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_width"),
        )
        .filter(F.col("_height") * F.col("_width") > 1)
    )
    if grid_sizes_df.isEmpty():
        return left.join(right, list(on))

    tile_counts = {
        "_down": F.coalesce("_height", F.lit(1)),
        "_across": F.coalesce("_width", F.lit(1)),
    }
    tile_key = [*on, *tile_counts]

    def assign_tiles(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        tiled_df = (
            lookup_join(df, grid_sizes_df, on)
            .withColumn(
                hash_axis, F.pmod(F.xxhash64(*df.columns), tile_counts[hash_axis])
            )
            .withColumn(replication_axis, _explode_range(tile_counts[replication_axis]))
        )
        return repartition_by_hash(tiled_df.drop("_height", "_width"), *tile_key)

    left_tiles = assign_tiles(left, "_down", "_across")
    right_tiles = assign_tiles(right, "_across", "_down")
    return left_tiles.join(right_tiles.hint("merge"), tile_key).drop(*tile_counts)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    valid_from: str,
    tie_break: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Events without a matching version are dropped. Both inputs are unioned into one timeline per
    key, so the cost scales with the sum of their row counts rather than the product.
    """
    value_columns = [
        name for name in versions.columns if name not in (key, valid_from, tie_break)
    ]
    changes_df = versions.select(
        key,
        F.col(valid_from).alias(time),
        F.col(tie_break).alias("_tie_break"),
        F.struct(*value_columns).alias("_version"),
    )
    timeline_df = events.unionByName(changes_df, allowMissingColumns=True).filter(
        F.col(key).isNotNull() & F.col(time).isNotNull()
    )
    order_by = [time, F.col("_version").isNull(), "_tie_break"]
    return (
        with_window_columns(
            timeline_df, [key], order_by, _in_force=forward_fill("_version")
        )
        .filter(F.col("_version").isNull() & F.col("_in_force").isNotNull())
        .select(*events.columns, "_in_force.*")
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
