"""Window calculations over ordered groups of any size.

A Spark window processes each group in one task. That works for most customers, but not for a hot
key such as the shop counter, or for a global ranking. Large groups are therefore range-partitioned
by sort order. Each range is windowed separately, then adjusted with summaries of the other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.operators.rows import project
from tallylake.operators.skew import find_hot_keys, get_target_parallelism
from tallylake.operators.staging import checkpoint

_RANGE = "_range"
_ROW = "_row_in_range"
_ORIGIN = "_origin"


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation split into steps that can run across range partitions.

    `within` computes the local result over one ordered window. `summary` aggregates a range, given
    that result. `carry` computes the value carried over from other ranges, using a window over the
    group's summaries. `finish` combines the local result with the carried value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowCalculation:
    """Return the cumulative sum up to and including each row. Nulls count as zero."""
    value = or_zero(value)
    return WindowCalculation(
        within=lambda window: F.sum(value).over(_frame_up_to(window, 0)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_frame_up_to(window, -1)),
        finish=lambda local, carried: local + or_zero(carried),
    )


def row_number() -> WindowCalculation:
    """Return the 1-based row number within each group, as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowCalculation:
    """Return the sum over each row's entire group. Nulls count as zero."""
    value = or_zero(value)
    return WindowCalculation(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        finish=lambda local, carried: F.coalesce(carried, local),
    )


def forward_fill(value: ColumnOrName) -> WindowCalculation:
    """Return the last non-null value up to and including each row."""
    return WindowCalculation(
        within=lambda window: F.last(as_column(value), ignorenulls=True).over(
            _frame_up_to(window, 0)
        ),
        summary=lambda local: F.max_by(local, _ROW),
        carry=lambda last_values, window: F.last(last_values, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        finish=F.coalesce,
    )


def lag(value: ColumnOrName) -> WindowCalculation:
    """Return the previous row's value, or null for the first row in a group."""
    return _offset_calculation(value, F.lag, F.max_by)


def lead(value: ColumnOrName) -> WindowCalculation:
    """Return the next row's value, or null for the last row in a group."""
    return _offset_calculation(value, F.lead, F.min_by)


def with_window_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Add one column per calculation, computed per `partition_by` group in `order_by` order.

    If `partition_by` is empty, the whole DataFrame is one group. The order of tied rows is
    nondeterministic. `df` is read more than once, so checkpoint it first if it is expensive.
    """
    if not partition_by:
        return _compute_per_range(df, partition_by, order_by, calculations)
    hot_keys = find_hot_keys(df, partition_by)
    if not hot_keys:
        return _compute_per_group(df, partition_by, order_by, calculations)
    non_skewed_df = _compute_per_group(
        df.filter(~hot_keys.include(partition_by)), partition_by, order_by, calculations
    )
    return non_skewed_df.unionByName(
        _compute_per_range(
            df.filter(hot_keys.include(partition_by)),
            partition_by,
            order_by,
            calculations,
        )
    )


def lag_previous(
    df: DataFrame, column: str, period: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `<column>_prev`, the value from the most recent earlier period that has a row.

    A regular window is enough: with one row per period, the number of periods bounds group size.
    """
    window = Window.partitionBy(*partition_by).orderBy(period)
    return df.withColumn(f"{column}_prev", F.lag(column).over(window))


def _compute_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    calculations: dict[str, WindowCalculation],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {
            name: calc.finish(calc.within(window), F.lit(None))
            for name, calc in calculations.items()
        }
    )


def _compute_per_range(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    calculations: dict[str, WindowCalculation],
) -> DataFrame:
    # The input partition ID is the last sort key, so long runs of identical rows can be split too.
    # They compress so well that Spark would coalesce their ranges without a fixed partition count.
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same ones.
    num_partitions = get_target_parallelism(df)
    local_window = Window.partitionBy(_RANGE, *partition_by).orderBy(*order_by)
    partitioned_df = checkpoint(
        df.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(num_partitions, *partition_by, *order_by, _ORIGIN)
        .drop(_ORIGIN)
        .withColumn(_RANGE, F.spark_partition_id())
        .repartitionById(num_partitions, _RANGE)
        .withColumns(
            {_ROW: F.row_number().over(local_window)}
            | {name: calc.within(local_window) for name, calc in calculations.items()}
        )
    )

    summary_window = Window.partitionBy(*partition_by).orderBy(_RANGE)
    carry_columns = [
        calc.carry(F.col(name), summary_window).alias(name)
        for name, calc in calculations.items()
    ]
    carry_df = (
        partitioned_df.groupBy(_RANGE, *partition_by)
        .agg(
            *[
                calc.summary(F.col(name)).alias(name)
                for name, calc in calculations.items()
            ]
        )
        .select(
            F.struct(_RANGE, *partition_by).alias("_piece"),
            F.struct(*carry_columns).alias("_carried"),
            F.count("*").over(_unbounded_frame(summary_window)).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )

    # Only a range's first and last groups can span ranges, so this broadcasts at most two rows each.
    joined_df = partitioned_df.join(
        F.broadcast(carry_df),
        F.struct(_RANGE, *partition_by) == F.col("_piece"),
        "left",
    )
    result_columns = {
        name: calc.finish(F.col(name), F.col("_carried")[name])
        for name, calc in calculations.items()
    }
    return project(joined_df.withColumns(result_columns), [*df.columns, *calculations])


def _offset_calculation(
    value: ColumnOrName,
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
) -> WindowCalculation:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this range.
    wrapped = F.struct(as_column(value).alias("value"))
    return WindowCalculation(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda _: boundary_fn(wrapped, _ROW),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        finish=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)
