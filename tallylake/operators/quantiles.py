"""Scalable exact quantiles and interquartile range (IQR) outlier fences."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import is_finite
from tallylake.functions.columns import as_column
from tallylake.operators.joins import lookup_join
from tallylake.operators.ordered import with_window_columns, running_sum
from tallylake.operators.rows import drop_missing, project
from tallylake.operators.staging import (
    checkpoint,
    collect_as_literals,
    is_small,
    stage,
    stage_unless_small,
)

QUARTILES = {"q1": 0.25, "q3": 0.75}

# An outlier lies more than this many IQRs below Q1 or above Q3.
FENCE_FACTOR = 3.0
FENCE_DECIMALS = 6

# Histogram bins are about 2% wide, so fewer than 150,000 bins cover all finite doubles.
_BINS_PER_DOUBLING = 32
_EXPONENT_RANGE = 1_100

# A fractional rank is interpolated between its floor and ceiling.
_ROUNDING_FUNCTIONS = (F.floor, F.ceil)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the `occurrences` of each distinct value in a column."""
    return df.groupBy(as_column(column)).agg(F.count("*").alias("occurrences"))


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with a linearly interpolated quantile for each named probability.

    Rows with a missing value or group key are ignored, and `weight` names a frequency column.
    Spark's `percentile` holds all of a group's values in one task's memory, so it is only used for
    small inputs. Larger inputs are pruned with a histogram to avoid a full sort.
    """
    values_df = drop_missing(df, [*group_by, column]).select(
        *group_by,
        as_column(column).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_weight"),
    )
    if not is_small(values_df):
        ranked_df = _get_quantile_candidates(
            values_df, list(probabilities.values()), group_by
        )
        return ranked_df.groupBy(*group_by).agg(
            *[
                _interpolate(probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
    quantiles = F.percentile("_value", list(probabilities.values()), F.col("_weight"))
    return values_df.groupBy(*group_by).agg(
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)]
    )


def with_fences(quartiles_df: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Add `iqr`, `lower_fence` and `upper_fence`, computed from `q1` and `q3`.

    An infinite third quartile gives no usable spread, so both fences become unbounded.
    """
    q1, q3 = F.col("q1"), F.col("q3")

    def build_fence(bound: Column, fallback: float) -> Column:
        return F.when(q3 == math.inf, fallback).otherwise(
            F.round(bound, FENCE_DECIMALS)
        )

    return quartiles_df.withColumns(
        {
            "iqr": q3 - q1,
            "lower_fence": build_fence(q1 - k * (q3 - q1), -math.inf),
            "upper_fence": build_fence(q3 + k * (q3 - q1), math.inf),
        }
    )


def iqr_bounds(
    df: DataFrame, column: str, k: float = FENCE_FACTOR, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a column's exact quartiles, IQR and outlier fences, globally or per group."""
    if group_by or is_small(df):
        return with_fences(exact_quantiles(df, column, QUARTILES, group_by), k)
    # Prices repeat, so pre-aggregating to value counts usually leaves far fewer rows.
    counts_df = stage(value_counts(df, column))
    return with_fences(
        exact_quantiles(counts_df, column, QUARTILES, weight="occurrences"), k
    )


def attach_fences(
    df: DataFrame, bounds_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the global or per-group fences from `iqr_bounds` to every row."""
    fences_df = bounds_df.select(*group_by, "lower_fence", "upper_fence")
    return (
        lookup_join(df, fences_df, group_by)
        if group_by
        else df.withColumns(collect_as_literals(fences_df))
    )


def is_outside_fences(column: str) -> Column:
    """Return whether a value lies strictly outside its row's fences."""
    return ~as_column(column).between(F.col("lower_fence"), F.col("upper_fence"))


def is_outlier(column: str) -> Column:
    """Return whether a value is outside its row's fences or infinite, which is never valid."""
    return is_outside_fences(column) | ~is_finite(column)


def filter_iqr(
    df: DataFrame, column: str, k: float = FENCE_FACTOR, group_by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with a finite value between Q1 - `k` * IQR and Q3 + `k` * IQR, inclusive."""
    if group_by:
        # Per-group fences need several passes over the input, while global fences need only two.
        df = stage_unless_small(df)
    with_fences_df = attach_fences(df, iqr_bounds(df, column, k, group_by), group_by)
    return project(with_fences_df.filter(~is_outlier(column)), df.columns)


def _get_quantile_candidates(
    values_df: DataFrame, probabilities: Sequence[float], group_by: Sequence[str]
) -> DataFrame:
    """Return the distinct values in the histogram bins that contain a target rank.

    Each value covers `_weight` zero-based ranks starting at `_below`, in a group of size `_size`.
    """
    binned_df = values_df.withColumn("_bin", _log_bin(F.col("_value")))
    weight_sum = F.sum("_weight")
    group_window = Window.partitionBy(*group_by)
    target_bins_df = (
        binned_df.groupBy(*group_by, "_bin")
        .agg(weight_sum.alias("_weight"))
        .withColumns(
            {
                "_below": weight_sum.over(group_window.orderBy("_bin"))
                - F.col("_weight"),
                "_size": weight_sum.over(group_window),
            }
        )
        .filter(
            reduce(
                or_,
                [
                    _contains_rank(round_fn(_rank(p)))
                    for p in probabilities
                    for round_fn in _ROUNDING_FUNCTIONS
                ],
            )
        )
        .drop("_weight")
    )
    candidates_df = checkpoint(
        lookup_join(binned_df, target_bins_df, [*group_by, "_bin"], "inner")
        .groupBy(*group_by, "_bin", "_below", "_size", "_value")
        .agg(weight_sum.alias("_weight"))
    )
    ranked_df = with_window_columns(
        candidates_df, [*group_by, "_bin"], ["_value"], _through=running_sum("_weight")
    )
    return ranked_df.withColumn(
        "_below", F.col("_below") + F.col("_through") - F.col("_weight")
    )


def _log_bin(value: Column) -> Column:
    """Return a logarithmic bin index that is monotonically non-decreasing in `value`."""
    exponent = F.least(F.log2(F.abs(value)), F.lit(float(_EXPONENT_RANGE)))
    return F.signum(value).cast("int") * F.floor(
        (exponent + _EXPONENT_RANGE) * _BINS_PER_DOUBLING
    )


def _rank(probability: float) -> Column:
    return (F.col("_size") - 1) * float(probability)


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_weight"))


def _interpolate(probability: float) -> Column:
    rank = _rank(probability)
    low, high = (
        F.max(F.when(_contains_rank(round_fn(rank)), F.col("_value")))
        for round_fn in _ROUNDING_FUNCTIONS
    )
    fraction = F.max(rank - F.floor(rank))
    return F.when(low == high, low).otherwise((1 - fraction) * low + fraction * high)
