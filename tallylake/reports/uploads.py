"""Schema drift and column type reports for uploaded files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parsing import (
    to_id_or_null,
    to_number_or_null,
    to_timestamp_or_null,
)
from tallylake.functions.text import null_if_missing, strip
from tallylake.functions.times import iso_timestamp
from tallylake.operators.column_types import (
    KEY_NAME_PATTERN,
    NUMERIC_COLUMN_NAMES,
    TIMESTAMP_NAME_SUBSTRING,
    inferred_type,
)
from tallylake.operators.rows import with_columns_evaluated_once
from tallylake.schemas import FEED_COLUMNS, KEY
from tallylake.sources.uploads import (
    OTHER_FEED,
    infer_feed,
    is_well_formed,
    parse_blocks,
    split_uploads_into_blocks,
    explode_cells,
    parse_upload_headers,
    parse_upload_records,
)


def schema_drift(uploads: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns for each customer or purchase upload."""
    expected_columns = F.coalesce(
        *[
            F.when(F.col("feed") == feed, F.lit(list(names)))
            for feed, names in FEED_COLUMNS.items()
        ]
    )
    header = F.col("header")
    return parse_upload_headers(uploads.filter(infer_feed() != OTHER_FEED)).select(
        "file_id",
        F.col("feed").alias("table_name"),
        F.array_except(expected_columns, header).alias("lacking"),
        F.array_except(header, expected_columns).alias("extra"),
        (
            F.array_intersect(header, expected_columns)
            != F.array_intersect(expected_columns, header)
        ).alias("reordered"),
    )


def inferred_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each upload."""
    value = F.col("value")
    is_counted = F.col("counts")
    return (
        explode_cells(parse_upload_records(uploads))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            inferred_type(value, is_counted).alias("inferred_type"),
            F.count_if(is_counted & value.isNull()).alias("missing_values"),
        )
    )


def cast_by_column_name(uploads: DataFrame) -> DataFrame:
    """Parse upload records and cast their fields using the name-based publishing rules.

    Adds arrays aligned with the header: `roles` (`key`, `time`, `number` or `other`), the published
    `names`, and a `converted` flag per field. `document` holds the typed record as JSON.
    """
    lowercase_names = F.transform("header", lambda name: F.lower(name))
    id_column_count = F.size(
        F.filter(lowercase_names, lambda name: name.rlike(KEY_NAME_PATTERN))
    )
    names = F.zip_with(
        "header", "roles", lambda n, role: F.when(role == "key", KEY).otherwise(n)
    )
    blocks = (
        split_uploads_into_blocks(uploads)
        .withColumn(
            "roles",
            F.transform(
                lowercase_names, lambda name: _infer_column_role(name, id_column_count)
            ),
        )
        .withColumn("names", names)
        .withColumn("members", F.transform("names", _unique_json_key))
    )
    values = F.when(is_well_formed(), F.zip_with("fields", "roles", _cast_by_role))
    return (
        with_columns_evaluated_once(parse_blocks(blocks), {"values": values})
        .withColumns(
            {
                "converted": F.transform("values", lambda value: value.isNotNull()),
                "document": F.to_json(F.map_from_arrays("members", "values")),
            }
        )
        .drop("members", "values")
    )


def typed_upload_documents(typed_df: DataFrame) -> DataFrame:
    """Return the JSON `document` of each well-formed record from `cast_by_column_name`."""
    return typed_df.filter(is_well_formed()).select("file_id", "record_no", "document")


def cast_failure_counts(typed_df: DataFrame) -> DataFrame:
    """Report the role and failed cast count per upload and column from `cast_by_column_name`."""

    def element_for_column(array_name: str) -> Column:
        return F.try_element_at(array_name, "column_no")

    has_value = F.col("value").isNotNull()
    return (
        explode_cells(typed_df)
        .groupBy(
            "file_id",
            "column_no",
            "column_name",
            element_for_column("roles").alias("published_as"),
            element_for_column("names").alias("published_name"),
        )
        .agg(
            F.count_if(has_value).alias("values_present"),
            F.count_if(has_value & ~element_for_column("converted")).alias(
                "values_lost"
            ),
        )
    )


def _infer_column_role(name: Column, id_column_count: Column) -> Column:
    return (
        F.when(
            (name == KEY) | (name.rlike(KEY_NAME_PATTERN) & (id_column_count == 1)),
            "key",
        )
        .when(name.contains(TIMESTAMP_NAME_SUBSTRING), "time")
        .when(name.isin(*NUMERIC_COLUMN_NAMES), "number")
        .otherwise("other")
    )


def _unique_json_key(name: Column, offset: Column) -> Column:
    """Suffix a duplicate name with its column number, since JSON keys must be unique."""
    is_first = F.array_position("names", name) == offset + 1
    return F.when(is_first, name).otherwise(
        F.format_string("%s (column %d)", name, offset + 1)
    )


def _cast_by_role(field: Column, role: Column) -> Column:
    casts_by_role = {
        "key": to_id_or_null(field),
        "time": iso_timestamp(to_timestamp_or_null(field)),
        "number": to_number_or_null(field),
        "other": strip(null_if_missing(field)),
    }
    cases = [
        F.when(role == name, value.cast("variant"))
        for name, value in casts_by_role.items()
    ]
    return F.coalesce(*cases)
