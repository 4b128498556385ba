"""String parsers for IDs, numbers and timestamps. Invalid input returns null and never raises.

Spark's casts are both too lenient (accepting `12.5d` as a number and `2024` as a timestamp) and too
strict (rejecting `12.0` as an integer), so each parser validates the format first. Leading and
trailing whitespace is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, built_once
from tallylake.functions.text import WHITE_SPACE, strip, to_text
from tallylake.functions.times import to_utc_ntz

_EXPONENT = r"(?:[eE][+-]?\d++)?"
_NUMBER = rf"([+-]?(?:(?:\d++\.?\d*+|\.\d++){_EXPONENT}|(?i:inf(?:inity)?)))"
_DIGITS = r"([+-]?\d++)"
_ZERO = rf"[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}"
_AT_MOST_19_SIGNIFICANT_DIGITS = rf"[+-]?[0.]*+(?:\d\.?){{1,19}}+[0.]*+{_EXPONENT}"
_TIME = r"((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?)"
_DAY_FIRST_TIME = r"(\d\d)/(\d\d)/(\d{4})((?: \d\d:\d\d:\d\d)?)"
_LOCAL_AMOUNT = r"(-?(?:\d++[.,]?\d*+|[.,]\d++))(?: €| EUR)?"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A[{WHITE_SPACE}]*+{pattern}[{WHITE_SPACE}]*+\z"


def _extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if the text does not fully match `pattern`."""
    return F.get(F.regexp_extract_all(text, F.lit(_full_match_pattern(pattern))), 0)


def _match_or_null(text: Column, pattern: str) -> Column:
    """Return the stripped text if it matches `pattern`, otherwise null.

    Most values need no stripping and take a fast path that avoids a copy.
    """
    return F.when(text.rlike(rf"\A{pattern}\z"), text).otherwise(
        _extract_or_null(text, pattern)
    )


@built_once
def to_number_or_null(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent, or infinity. Never returns NaN."""
    return _match_or_null(to_text(text), _NUMBER).try_cast("double")


def to_integer_or_null(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a bigint. Unlike `to_id_or_null`, this rejects `12.0`."""
    return _match_or_null(to_text(text), _DIGITS).try_cast("bigint")


@built_once
def to_id_or_null(text: ColumnOrName) -> Column:
    """Parse a number that is exactly a 64-bit integer, such as `12`, `0012`, `12.0` or `1.2e1`.

    The ID is never converted via a double, where precision loss would make large IDs collide.
    """
    text = to_text(text)
    number_str = F.regexp_extract(text, _full_match_pattern(_NUMBER), 1)
    decimal_value = number_str.try_cast("decimal(38,19)")
    magnitude = F.abs(number_str.try_cast("double"))
    fits_decimal = text.rlike(
        _full_match_pattern(_AT_MOST_19_SIGNIFICANT_DIGITS)
    ) & magnitude.between(1, 1e19)
    return (
        F.when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))
        .when(text.rlike(_full_match_pattern(_ZERO)), 0)
        .when(fits_decimal & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


@built_once
def to_timestamp_or_null(text: ColumnOrName, fmt: str | None = None) -> Column:
    """Parse a `timestamp_ntz` using `fmt`, defaulting to an ISO date with an optional time."""
    if fmt is None:
        return _match_or_null(to_text(text), _TIME).try_cast("timestamp_ntz")
    # Parse at a fixed offset so DST in the session time zone cannot affect the result.
    return to_utc_ntz(
        F.try_to_timestamp(F.concat(strip(text), F.lit(" Z")), F.lit(f"{fmt} X"))
    )


def day_first_timestamp_or_null(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted as `dd/MM/yyyy`, optionally followed by `HH:mm:ss`."""
    text = to_text(text)
    pattern = _full_match_pattern(_DAY_FIRST_TIME)
    return to_timestamp_or_null(
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "$3-$2-$1$4"))
    )


def local_amount_or_null(text: ColumnOrName) -> Column:
    """Parse an amount with a decimal comma or point and an optional ` €` or ` EUR` suffix."""
    return F.translate(
        _extract_or_null(to_text(text), _LOCAL_AMOUNT), ",", "."
    ).try_cast("double")


def parse_as_type(text: ColumnOrName, type_name: str) -> Column:
    """Convert a string to a Spark type, using a type-specific parser when one exists."""
    parsers = {
        "int": to_id_or_null,
        "bigint": to_id_or_null,
        "double": to_number_or_null,
        "date": to_timestamp_or_null,
        "timestamp_ntz": to_timestamp_or_null,
    }
    return parsers.get(type_name, to_text)(text).try_cast(type_name)
