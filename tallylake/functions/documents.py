"""Parsing and serialization of flat JSON documents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "maxStringLen": str(2**31 - 1),
}

_JSON_NUMBER = r"-?(?:(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|Infinity)"

# Randomized so that input documents cannot spoof the sentinel.
_END_SENTINEL = f"end{uuid.uuid4().hex[:16]}"


def to_document(columns: Iterable[ColumnOrName]) -> Column:
    """Serialize columns to a flat JSON object, including null fields."""
    return F.to_json(F.struct(*map(as_column, columns)), {"ignoreNullFields": "false"})


def parse_json_fields(
    text: ColumnOrName, names: Iterable[str], arrays: Iterable[str] = ()
) -> Column:
    """Parse the named JSON fields into a struct of strings.

    Return null unless `text` is exactly one JSON object. Fields listed in `arrays` must be arrays
    and are parsed as arrays of JSON text.
    """
    fields = [f"`{name}`: string" for name in names] + [
        f"`{n}`: array<string>" for n in arrays
    ]
    return _parse_json_strict(
        text,
        f"struct<{', '.join(fields)}, {_END_SENTINEL}: int>",
        f'{{"{_END_SENTINEL}":1}}',
        is_end=lambda value: value[_END_SENTINEL] == 1,
        finish=lambda value: value.dropFields(_END_SENTINEL),
    )


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse `text` into an array of strings, or null unless it is exactly one JSON array."""
    return _parse_json_strict(
        text,
        "array<string>",
        f'["{_END_SENTINEL}"]',
        lambda value: F.get(value, 0) == _END_SENTINEL,
    )


def quote_numbers(text: ColumnOrName, names: Collection[str]) -> Column:
    """Convert numeric values in the named JSON fields to JSON strings.

    Spark parses fractional numbers as doubles even for string fields, which would lose precision
    for an ID such as `9007199254740993.0`. Quoted values are preserved verbatim.
    """
    escaped_names = "|".join("".join(map(_json_char_pattern, name)) for name in names)
    # Use the per-character escape patterns only for keys that contain a backslash.
    key_pattern = "|".join(
        [*map(re.escape, names), rf'(?=[^"\\]*+\\)(?:{escaped_names})']
    )
    return F.regexp_replace(
        as_column(text), rf'("(?:{key_pattern})"\s*+:\s*+)({_JSON_NUMBER})', '$1"$2"'
    )


def _json_char_pattern(character: str) -> str:
    return rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))"


def _parse_json_strict(
    text: ColumnOrName,
    value_type: str,
    sentinel_json: str,
    is_end: Callable[[Column], Column],
    finish: Callable[[Column], Column] = as_column,
) -> Column:
    """Parse exactly one JSON value by wrapping it in an array that ends with `sentinel_json`.

    On its own, `from_json` returns partial results for malformed input and ignores content after
    the first value. The sentinel is the second element only if the input is one complete value.
    """
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_END_SENTINEL}":['),
            as_column(text),
            F.lit(f",{sentinel_json}]}}"),
        ),
        f"{_END_SENTINEL} array<{value_type}>, _corrupt string",
        JSON_OPTIONS,
    )

    def extract_if_valid(wrapper: Column) -> Column:
        first = F.get(wrapper[_END_SENTINEL], 0)
        second = F.get(wrapper[_END_SENTINEL], 1)
        return F.when(wrapper["_corrupt"].isNull() & is_end(second), finish(first))

    # Bind the result to a lambda variable so repeated references do not re-parse the JSON.
    return F.get(F.transform(F.array(parsed), extract_if_valid), 0)
