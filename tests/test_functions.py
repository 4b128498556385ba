"""Tests for column functions, using synthetic edge-case strings."""

from __future__ import annotations

import itertools
import json
import math
import sys
from datetime import date, timedelta, timezone

from pyspark.sql import functions as F

from tallylake.functions import amounts, bits, documents, parsing, text, times
from tests import plain
from tests.support import at, collect_rows, table

# This local time falls in a daylight saving gap in the session time zone.
DST_GAP_TIMESTAMP = at("2024-03-10 02:30:00")


def apply(spark, column_fn, values, dtype="string"):
    df = table(spark, f"v {dtype}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn("v")))]


def generate_numeric_strings():
    mantissas = [
        "",
        ".",
        "0",
        "00.00",
        "12",
        "012.",
        "12.50",
        ".5",
        "1.2.3",
        "inf",
        "Infinity",
    ]
    mantissas += [
        "9223372036854775807",
        "9223372036854775808.0",
        "922337203685477580.8",
        "NaN",
    ]
    mantissas += [
        "1." + "0" * 50,
        "1." + "0" * 50 + "1",
        "0" * 50 + "7",
        "1" + "0" * 45,
        "１",
    ]
    suffixes = [
        "",
        "e0",
        "E+1",
        "e-1",
        "e18",
        "e-40",
        "e999999999",
        "e-999999999",
        "e",
        "d",
        "\n",
    ]
    parts = itertools.product(["", "-", " +", "--", "\x01"], mantissas, suffixes)
    return [None, *map("".join, parts)]


def test_strip_matches_python_str_strip(spark):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    non_whitespace = ["\x00", "\x1b", "\x7f", "\u180e", "\u200b", "\ufeff", "😀"]
    inputs = ["", "x"]
    for c in whitespace + non_whitespace:
        inputs += [c, f"{c}a", f"a{c}", f"{c}{c}a{c}\nb{c}"]
    assert apply(spark, text.strip, [*inputs, None]) == [*map(str.strip, inputs), None]


def test_na_tokens_require_exact_match(spark):
    valid = [" NA", "na", "NONE", "0"]
    assert (
        apply(spark, text.null_if_missing, ["", "NA", "#N/A N/A", *valid])
        == [None] * 3 + valid
    )


def test_emails_and_countries_are_normalized(spark):
    emails = apply(spark, text.normalize_email, [" É@Example.TEST\t", None])
    assert emails == ["é@example.test", None]
    countries = apply(
        spark, text.normalize_country, ["UK", "uk", " Netherland ", "UK x", None]
    )
    assert countries == ["United Kingdom", "uk", "Netherlands", "UK x", None]
    assert apply(spark, lambda v: text.normalize_country(v, {}), [" UK"]) == ["UK"]


def test_id_parsing_matches_python_reference(spark):
    inputs = generate_numeric_strings()
    parsed = apply(spark, parsing.to_id_or_null, inputs)
    assert dict(zip(inputs, parsed)) == {
        value: plain.identifier(value) for value in inputs
    }


def test_number_parsing_matches_python_reference(spark):
    inputs = generate_numeric_strings()
    parsed = apply(spark, parsing.to_number_or_null, inputs)
    assert dict(zip(inputs, parsed)) == {value: plain.number(value) for value in inputs}


def test_timestamp_parsing_accepts_only_valid_iso_values(spark):
    dates = ["2024-03-10", "2024-02-29", "2023-02-29", "0001-01-01", "0000-01-01"]
    dates += ["2024-3-10", "2024"]
    suffixes = [
        "",
        " 02:30",
        "T02:30:59",
        " 02:30:00.5",
        " 02:30:00.1234567",
        " 24:00",
        " 23:59:60",
    ]
    suffixes += [" 2:30", " 02", "T02:30Z", " 02:30:00.", "t02:30", "  02:30", "\u2003"]
    inputs = list(map("".join, itertools.product(dates, suffixes)))
    parsed = apply(spark, parsing.to_timestamp_or_null, inputs)
    assert dict(zip(inputs, parsed)) == {value: plain.time(value) for value in inputs}


def test_explicit_timestamp_format_rejects_other_formats(spark):
    inputs = [" 10.03.2024 02:30", "2024-03-10 02:30", "30.02.2024 00:00", None]
    parsed = apply(
        spark, lambda v: parsing.to_timestamp_or_null(v, "dd.MM.yyyy HH:mm"), inputs
    )
    assert parsed == [DST_GAP_TIMESTAMP, None, None, None]


def test_parses_localized_dates_and_amounts(spark):
    dates = [
        "10/03/2024 02:30:00 ",
        "10/03/2024",
        "10/03/2024 02:30",
        "31/04/2024",
        "2024-03-10",
    ]
    parsed = apply(spark, parsing.day_first_timestamp_or_null, dates)
    assert parsed == [DST_GAP_TIMESTAMP, at("2024-03-10"), None, None, None]
    prices = ["12,5", "-12.50 €", "7 EUR", "1.234,5", "12€", "+3,0", ","]
    assert (
        apply(spark, parsing.local_amount_or_null, prices)
        == [12.5, -12.5, 7.0] + [None] * 4
    )


def test_date_parts_use_iso_week_and_calendar_year(spark):
    df = table(spark, "v timestamp_ntz", [(at("2024-12-30 23:59:59"),)])
    parts_df = df.select(
        *times.date_parts("v"), times.iso_year("v"), times.year_month("v")
    )
    assert collect_rows(parts_df) == [(30, 1, 12, 2024, 2025, "2024-12")]


def test_month_start_requires_valid_year_month(spark):
    labels = ["2024-02", "2024-2", "2024-13", "2024-02-01", "2024-02\n", "0000-01"]
    assert apply(spark, times.month_start, labels) == [date(2024, 2, 1)] + [None] * 5


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = [DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP + timedelta(seconds=0.75), None]

    def evaluate(column_fn):
        return apply(spark, column_fn, timestamps, "timestamp_ntz")

    iso_strings = ["2024-03-10T02:30:00", "2024-03-10T02:30:00.750000", None]
    assert evaluate(times.iso_timestamp) == iso_strings
    assert evaluate(times.display_timestamp) == ["2024-03-10 02:30:00"] * 2 + ["N/A"]
    assert evaluate(times.hour_of) == [at("2024-03-10 02:00")] * 2 + [None]
    later = times.time_literal(
        at("2024-03-10 05:30").replace(tzinfo=timezone(timedelta(hours=1)))
    )
    assert evaluate(lambda v: times.seconds_between(later, v)) == [
        -7200.0,
        -7199.25,
        None,
    ]


def test_nan_and_infinity(spark):
    values = [1.5, math.nan, -math.inf, None]
    assert apply(spark, amounts.nan_to_null, values, "double") == [
        1.5,
        None,
        -math.inf,
        None,
    ]
    assert apply(spark, amounts.finite_or_null, values, "double") == [
        1.5,
        None,
        None,
        None,
    ]


def test_growth_rate_is_fractional_and_null_for_zero_or_null_baseline(spark):
    growth = apply(
        spark, lambda v: amounts.growth_rate(F.lit(3.0), v), [2.0, 0.0, None], "double"
    )
    assert growth == [0.5, None, None]


def test_amounts_are_formatted_with_two_decimals(spark):
    formatted = apply(spark, text.format_amount, [1234567.5, -0.126, None], "double")
    assert formatted == ["1234567.50€", "-0.13€", None]
    assert apply(spark, lambda v: text.format_amount(v, ""), [3], "int") == ["3.00"]


def test_to_document_includes_null_fields(spark):
    df = table(spark, "a bigint, `b.c` string", [(1, None)])
    [(document,)] = collect_rows(df.select(documents.to_document(df.columns)))
    assert json.loads(document) == {"a": 1, "b.c": None}


def test_parse_json_fields_requires_well_formed_object(spark):
    inputs = ['{"a": 1.50}', '{"a": 1e400}', "{}"]
    inputs += ['{"a": 1} x', '{"a": 1', '[{"a": 1}]', '{"a": 01}']

    def parse(column):
        return documents.parse_json_fields(documents.quote_numbers(column, "a"), "a")

    assert (
        apply(spark, parse, inputs)
        == [{"a": "1.50"}, {"a": "1e400"}, {"a": None}] + [None] * 4
    )


def test_bitmap_encoding_round_trips_integers(spark):
    values = [0, 63, 64, -1, -64, 2**63 - 1, -(2**63)]
    decoded = apply(
        spark,
        lambda v: bits.decode_bitmap_word(bits.word_index(v), bits.bit_mask(v)),
        values,
        "bigint",
    )
    assert decoded == [[value] for value in values]
