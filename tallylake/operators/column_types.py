"""Type inference for columns without a declared schema, based on their values or names."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallylake.functions.columns import as_column
from tallylake.functions.parsing import (
    parse_as_type,
    to_id_or_null,
    to_integer_or_null,
    to_number_or_null,
    to_timestamp_or_null,
)
from tallylake.functions.times import to_utc_ntz
from tallylake.schemas import KEY

# Heuristics for detecting key, timestamp and numeric columns, matched against the lowercased
# column name.
KEY_NAME_PATTERN = r"(?s)\Aid_|id(?!.)"
TIMESTAMP_NAME_SUBSTRING = "date"
NUMERIC_COLUMN_NAMES = (
    "montant",
    "amount",
    "revenue",
    "transactions",
    "count",
    "mean",
    "std",
)

# One bit for each type that a field is compatible with, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def inferred_type(field: Column, row_filter: Column | None = None) -> Column:
    """Build an aggregate that infers the narrowest type of a string column. Null means missing.

    Integer columns with nulls and all-null columns are inferred as `double`. Dates stay `string`,
    as does a column with no rows matching `row_filter`.
    """
    bigint, double, boolean = _TYPE_BITS.values()
    type_mask = (
        F.when(field.isNull(), double | boolean)
        .when(to_integer_or_null(field).isNotNull(), bigint | double)
        .when(to_number_or_null(field).isNotNull(), double)
        .when(field.rlike(r"\A(?i:true|false)\z"), boolean)
        .otherwise(0)
    )
    common_mask = F.bit_and(
        type_mask if row_filter is None else F.when(row_filter, type_mask)
    )
    candidates = [
        F.when(common_mask.bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of each column in an all-string DataFrame, scanning every row."""
    cells_df = df.select(F.posexplode(F.array(*map(as_column, df.columns))))
    types_by_index = dict(
        cells_df.groupBy("pos").agg(inferred_type(F.col("col"))).collect()
    )
    return {
        name: types_by_index.get(index, "string")
        for index, name in enumerate(df.columns)
    }


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Unparseable values become null."""
    return df.withColumns(
        {name: parse_as_type(name, type_name) for name, type_name in types.items()}
    )


def coerce_by_name(
    df: DataFrame,
    dates: Collection[str] | None = None,
    numbers: Collection[str] | None = None,
    leave: Collection[str] = (),
) -> DataFrame:
    """Cast `dates` to timestamps and `numbers` to numerics, inferring omitted lists by name.

    The name heuristic has false positives: it casts `updated_by` to a timestamp and loses its
    text. For such tables, pass explicit lists or exclude columns from inference with `leave`.
    Dates become timestamps at midnight.
    """
    candidates = [name for name in df.columns if name not in leave]
    if dates is None:
        dates = [
            name for name in candidates if TIMESTAMP_NAME_SUBSTRING in name.lower()
        ]
    if numbers is None:
        numbers = [name for name in candidates if name.lower() in NUMERIC_COLUMN_NAMES]
    casts = {name: _cast_to_timestamp(df, name) for name in dates}
    for name in numbers:
        if not isinstance(df.schema[name].dataType, NumericType):
            casts[name] = to_number_or_null(name)
    return df.withColumns(casts)


def find_key(columns: Collection[str]) -> str | None:
    """Return the ID-like column name if there is exactly one, otherwise `_id` if present."""
    candidates = [name for name in columns if re.search(KEY_NAME_PATTERN, name.lower())]
    if len(candidates) == 1:
        return candidates[0]
    return KEY if KEY in columns else None


def promote_key(df: DataFrame, key: str | None = None) -> DataFrame:
    """Cast `key`, or the column detected by `find_key`, to an integer and rename it to `_id`."""
    key = key or find_key(df.columns)
    if key is None:
        return df
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    value = as_column(key).cast("bigint") if is_integer else to_id_or_null(key)
    return df.withColumn(key, value).withColumnRenamed(key, KEY)


def _cast_to_timestamp(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(name)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return as_column(name).cast("timestamp_ntz")
    return to_timestamp_or_null(name)
