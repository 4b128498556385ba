"""Normalizing and formatting text."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column, built_once

# Unicode white space and the separators U+001C to U+001F, as the inside of a regex class.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The texts that stand for a missing value in a CSV field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Country spellings found in the feeds, and the names that replace them.
COUNTRY_ALIASES = {"Netherland": "Netherlands", "UK": "United Kingdom"}


@built_once
def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing white space of every kind; `trim` only removes blanks."""
    text = as_column(text)
    # Most texts begin and end in visible ASCII, and can skip the regular expression.
    first, last = (
        F.ascii(end).between(0x21, 0x7E) for end in (text, F.substring(text, -1, 1))
    )
    inner = F.regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)
    return F.when(first & last, text).otherwise(inner)


@built_once
def null_if_missing(
    text: ColumnOrName, tokens: Collection[str] = MISSING_TOKENS
) -> Column:
    """Null where the text is exactly one of the tokens."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def to_text(value: ColumnOrName) -> Column:
    """Any value as text. Null stays null."""
    return as_column(value).cast("string")


def normalize_email(email: ColumnOrName) -> Column:
    """Strip and lower-case an address, without validating it."""
    return F.lower(strip(email))


def normalize_country(
    country: ColumnOrName, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Strip a country and replace known aliases. Only whole values match, and case matters."""
    stripped = strip(country)
    if not aliases:
        return stripped
    names = F.create_map(*[F.lit(text) for pair in aliases.items() for text in pair])
    return F.coalesce(F.try_element_at(names, stripped), stripped)


def format_amount(amount: ColumnOrName, suffix: str = "€") -> Column:
    """An amount for display: two decimals and no thousands separator, as in `1234.50€`."""
    amount = as_column(amount).cast("double")
    return F.when(
        amount.isNotNull(), F.concat(F.format_string("%.2f", amount), F.lit(suffix))
    )
