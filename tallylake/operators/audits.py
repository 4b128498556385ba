"""Data quality audits that count rows removed by cleaning and remaining nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.columns import as_column


def row_count_audit(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return one row with `rows_in`, `rows_out` and `rows_removed`, counting all removals."""
    return _with_row_counts(raw_df, clean_df.agg(F.count("*").alias("rows_out")))


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per `column_name`, with its null count in `missing`."""
    return df.agg(_null_counts(df.columns)).select(F.inline("counts"))


def cleaning_audit(
    raw_df: DataFrame, clean_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return row and null counts as one row per column, scanning the cleaned table once."""
    metrics_df = clean_df.agg(F.count("*").alias("rows_out"), _null_counts(columns))
    return (
        _with_row_counts(raw_df, metrics_df)
        .select("*", F.inline("counts"))
        .select("column_name", "rows_in", "rows_out", "rows_removed", "missing")
        .withColumnRenamed("missing", "missing_after")
    )


def _with_row_counts(raw_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    counts_df = metrics_df.select(
        raw_df.agg(F.count("*")).scalar().alias("rows_in"), "*"
    )
    return counts_df.withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


def _null_counts(columns: Sequence[str]) -> Column:
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(as_column(name).isNull()).alias("missing"),
        )
        for name in columns
    ]
    return F.array(*counts).alias("counts")
