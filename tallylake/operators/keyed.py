"""Deduplication and upserts by key.

Rows are selected with aggregates rather than windows. Partial aggregation reduces each key to one
row per task before the shuffle, so even a key with billions of versions causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.operators.rows import project
from tallylake.schemas import SEQ


def get_tie_break_columns(df: DataFrame) -> list[str]:
    """Return `seq` if present, otherwise all columns, so that ties break deterministically."""
    return [SEQ] if SEQ in df.columns else df.columns


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`. Nulls sort first."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Nulls sort first."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def deduplicate_rows(df: DataFrame, position: str = SEQ) -> DataFrame:
    """Deduplicate on all columns except `position`, keeping the first row. Nulls compare equal."""
    if position not in df.columns:
        return df.distinct()
    value_columns = [as_column(name) for name in df.columns if name != position]
    return project(
        df.groupBy(*value_columns).agg(F.min(position).alias(position)), df.columns
    )


def upsert_by_key(
    target: DataFrame, batch: DataFrame, key: str, version: str | None = None
) -> DataFrame:
    """Upsert `batch` into `target`, which must have unique keys.

    Matched rows take every batch column, including nulls, and keep their target-only columns. No
    rows are deleted. If the batch has several rows for a key, the last to arrive is used. With
    `version`, the row with the highest version is used instead, even if it is the target row.
    """
    precedence = F.struct(
        *map(as_column, [version] if version else get_tie_break_columns(batch))
    )
    old_df = target.select(as_column(key).alias("_key"), F.struct("*").alias("_old"))
    new_df = batch.select(
        as_column(key).alias("_key"),
        F.struct("*").alias("_new"),
        precedence.alias("_precedence"),
    )
    combined_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy("_key")
        .agg(
            F.any_value("_old", True).alias("_old"),
            F.max_by("_new", "_precedence").alias("_new"),
        )
    )
    old_row, new_row = F.col("_old"), F.col("_new")

    use_new_row = new_row.isNotNull()
    if version in target.columns:
        use_new_row &= old_row[version].isNull() | (
            new_row[version] >= old_row[version]
        )

    def merge_column(name: str) -> Column:
        old_value = old_row[name] if name in target.columns else F.lit(None)
        return (
            F.when(use_new_row, new_row[name]).otherwise(old_value)
            if name in batch.columns
            else old_value
        )

    output_columns = dict.fromkeys([*target.columns, *batch.columns])
    return combined_df.select(
        *[merge_column(name).alias(name) for name in output_columns]
    )


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [as_column(name) for name in df.columns if name not in key]
    if not value_columns:
        return df.distinct()
    sort_key = F.struct(
        *[as_column(column).alias(f"_{index}") for index, column in enumerate(order_by)]
    )
    key_columns = [as_column(name) for name in key]
    selected_df = df.groupBy(*key_columns).agg(
        agg_fn(F.struct(*value_columns), sort_key).alias("_row")
    )
    return project(selected_df.select(*key_columns, "_row.*"), df.columns)
