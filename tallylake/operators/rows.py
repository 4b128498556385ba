"""Projections and filters that require no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

from tallylake.functions.amounts import nan_to_null
from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.functions.documents import parse_json_fields, quote_numbers
from tallylake.functions.parsing import parse_as_type
from tallylake.functions.text import MISSING_TOKENS, null_if_missing, strip
from tallylake.functions.times import day_literal, truncate_to_day

FLOAT_TYPES = (DoubleType, FloatType)


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select and reorder columns by their exact names."""
    return df.select(*map(as_column, columns))


def map_columns(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...],
    transform_fn: Callable[[str], Column],
) -> DataFrame:
    """Replace every column of the given types with `transform_fn(column_name)`."""
    return df.withColumns(
        {
            field.name: transform_fn(field.name)
            for field in df.schema
            if isinstance(field.dataType, types)
        }
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Apply `withColumns`, evaluating each expression only once per row.

    Predicate pushdown inlines projected expressions into downstream filters, so strings would be
    parsed again for every condition. Wrapping the expressions in a generator blocks the pushdown.
    """
    computed_df = df.withColumns(dict(columns))
    passthrough_columns = [
        as_column(name) for name in computed_df.columns if name not in columns
    ]
    generator = F.inline(F.array(F.struct(*map(as_column, columns))))
    return project(
        computed_df.select(*passthrough_columns, generator), computed_df.columns
    )


def with_json_fields(
    df: DataFrame, json_column: str, types: Mapping[str, str]
) -> DataFrame:
    """Extract JSON fields into typed columns. Missing or unparseable fields become null."""
    fields = parse_json_fields(quote_numbers(json_column, types), types)
    typed_columns = {
        name: parse_as_type(F.col("_fields")[name], type_name)
        for name, type_name in types.items()
    }
    return (
        with_columns_evaluated_once(df, {"_fields": fields})
        .withColumns(typed_columns)
        .drop("_fields")
    )


def null_na_tokens(
    df: DataFrame, tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    return map_columns(df, StringType, lambda name: null_if_missing(name, tokens))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every string column. Whitespace-only values become empty strings, not null."""
    return map_columns(df, StringType, strip)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN.

    Unlike `dropna`, the predicate can be pushed down to a Parquet scan.
    """
    return df.filter(
        reduce(and_, [_is_present(df.schema[name]) for name in columns], F.lit(True))
    )


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all of the given columns (default: every column) are null or NaN."""
    return df.filter(
        reduce(or_, [_is_present(df.schema[name]) for name in columns or df.columns])
    )


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is non-negative, including positive infinity but excluding NaN."""
    return df.filter((as_column(column) >= 0) & ~F.isnan(as_column(column)))


def filter_date_range(
    df: DataFrame,
    column: ColumnOrName,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Keep rows dated between `start` and `end`, inclusive. `None` means unbounded."""
    if start is not None:
        df = df.filter(truncate_to_day(column) >= day_literal(start))
    if end is not None:
        df = df.filter(truncate_to_day(column) <= day_literal(end))
    return df


def filter_in(
    df: DataFrame, column: str, values: Collection[object] | None
) -> DataFrame:
    """Keep rows where `column` is in `values`. If `values` is empty or `None`, keep all rows."""
    return df.filter(as_column(column).isin(*values)) if values else df


def _is_present(field: StructField) -> Column:
    is_floating = isinstance(field.dataType, FLOAT_TYPES)
    return (
        nan_to_null(field.name) if is_floating else as_column(field.name)
    ).isNotNull()
