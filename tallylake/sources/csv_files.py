"""Read CSV files with a common schema, using the same parsing rules for any file size."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.columns import deduplicate_column_names
from tallylake.functions.csv_text import split_fields
from tallylake.operators.column_types import cast_columns, infer_types
from tallylake.operators.ordered import with_window_columns, row_number
from tallylake.operators.rows import (
    null_na_tokens,
    project,
    with_columns_evaluated_once,
)
from tallylake.schemas import SEQ
from tallylake.sources.csv_lines import (
    has_unclosed_quote,
    number_lines,
    assemble_records,
)


class CsvRecords(NamedTuple):
    """Accepted and malformed records. In both, `seq` holds `source_file` and `position`."""

    accepted: DataFrame
    malformed: DataFrame


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header, converting NA tokens to null.

    Columns are cast to `schema` if given, otherwise to types inferred from all rows. Raises
    `ValueError` on a malformed record.
    """
    declared_schema = StructType.fromDDL(schema) if schema else StructType()
    accepted, malformed = scan_records(spark, path, declared_schema.names)
    if bad_row := malformed.select(f"{SEQ}.*").first():
        raise ValueError(
            f"Malformed record in {bad_row[0]}, {bad_row[1]} lines below the header"
        )
    string_df = null_na_tokens(accepted.drop(SEQ))
    types = {
        field.name: field.dataType.simpleString() for field in declared_schema
    } or infer_types(string_df)
    return cast_columns(project(string_df, types), types)


def scan_records(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> CsvRecords:
    """Read the CSV files under `path` as string columns. Only empty fields become null.

    A record with an unclosed quote or more fields than the header is malformed, and its raw text is
    kept in `record`. The header must be a single line, and may reorder `columns` or add others.
    Raises `ValueError` if it is missing any of `columns` or differs between files, so that values
    are never assigned to the wrong column.
    """
    lines = number_lines(spark.read.text(path, lineSep="\n", recursiveFileLookup=True))
    header = _read_common_header(lines, path, columns)
    regular, irregular = (
        with_columns_evaluated_once(records, {"fields": split_fields("record")})
        for records in assemble_records(lines, max(len(header), 1))
    )
    is_malformed = (F.size("fields") > len(header)) | has_unclosed_quote(
        F.col("record")
    )
    seq_column = F.struct("source_file", "position").alias(SEQ)
    values = [
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(deduplicate_column_names(header, reserved=[SEQ]))
    ]
    return CsvRecords(
        regular.union(irregular.filter(~is_malformed)).select(*values, seq_column),
        irregular.filter(is_malformed).select("record", seq_column),
    )


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Add `source_file` and `record_no`, the 1-based record number within each file."""
    flattened = records.select("*", f"{SEQ}.*")
    return with_window_columns(
        flattened, ["source_file"], ["position"], record_no=row_number()
    )


def _read_common_header(
    lines: DataFrame, path: str, required_columns: Sequence[str]
) -> list[str]:
    headers = lines.filter(F.col("position") == 0).select("line").distinct()
    common_header = None
    # Equivalent header lines differ only in quoting, and the first mismatch ends the loop.
    for (line,) in headers.toLocalIterator():
        [names] = csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")])
        if common_header not in (None, names) or not set(required_columns) <= set(
            names
        ):
            raise ValueError(
                f"A CSV header in {path} does not conform to the schema: {line}"
            )
        common_header = names
    return common_header or list(required_columns)
