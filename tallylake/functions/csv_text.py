"""Parsing of CSV text stored in a string column.

Double-quoted fields may contain commas, line breaks and quotes escaped by doubling. Backslashes
and quotes in the middle of a field are treated as literal characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column

# Possessive quantifiers give linear-time matching and constant stack depth for any input length.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}[^,\r\n]*+"
RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    text = as_column(text)
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED}[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
