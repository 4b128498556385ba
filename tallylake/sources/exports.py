"""Export data for external tools to a fixed directory that contains only the current files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallylake.sources import files
from tallylake.sources.formats import CSV, FileFormat

# Empty marker file that identifies a directory as an export written by this library.
_MARKER = "_EXPORT"

# Multiline CSV is not splittable: each file is read by a single task regardless of its size.
CSV_FILE_ROWS = 250_000


def write_export(
    df: DataFrame,
    location: str,
    file_format: FileFormat,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Export `df` to the directory `location` and return it read back with the same schema.

    Files are written to a sibling staging directory and moved into place once complete. A previous
    export is moved to `_replaced`, for a retention job to delete. A non-empty directory that is not
    an export is left untouched and raises `FileExistsError`. `max_rows_per_file` optionally limits
    the number of rows in each output file.
    """
    spark = df.sparkSession
    location = files.qualify_path(df.sparkSession, location)
    if files.list_names(spark, location) and not files.exists(
        spark, f"{location}/{_MARKER}"
    ):
        raise FileExistsError(
            f"{location} holds files that are no export of this library"
        )
    parent, _, name = location.rpartition("/")
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    size_options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
    df.write.format(file_format.name).options(
        **file_format.options, **size_options
    ).save(staging_dir)
    files.create_text(spark, f"{staging_dir}/{_MARKER}", "", staging_dir)
    if files.exists(spark, location):
        files.move(spark, location, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
    files.move(spark, staging_dir, location)
    reader = spark.read.format(file_format.name).options(**file_format.options)
    return reader.schema(df.schema).load(location)


def write_csv(df: DataFrame, location: str) -> DataFrame:
    """Export `df` as standard CSV files, each with a header and at most `CSV_FILE_ROWS` rows."""
    return write_export(df, location, CSV, CSV_FILE_ROWS)
