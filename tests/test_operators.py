"""Tests for row filters, deduplication, upserts and name-based type coercion."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tallylake.operators import rows
from tallylake.operators.audits import null_profile, row_count_audit
from tallylake.operators.cleaning import clean_achats, clean_generic, clean_table
from tallylake.operators.column_types import coerce_by_name, find_key, promote_key
from tallylake.operators.keyed import (
    deduplicate_rows,
    first_per_key,
    latest_per_key,
    upsert_by_key,
)
from tallylake.schemas import ACHAT_COLUMNS, CLIENT_COLUMNS
from tests.support import assert_same_rows, at, collect_rows, table


def create_string_df(spark, columns, records):
    return table(spark, ", ".join(f"{name} string" for name in columns), records)


def test_null_and_nan_are_treated_as_missing(spark):
    df = table(
        spark, "a double, b string", [(1.0, None), (math.nan, "x"), (math.nan, None)]
    )
    assert collect_rows(rows.drop_missing(df, ["a"])) == [(1.0, None)]
    assert_same_rows(rows.drop_empty_rows(df), [(1.0, None), (math.nan, "x")])


def test_filter_non_negative_keeps_zero_and_infinity(spark):
    df = table(
        spark, "v double", [(v,) for v in (0.0, -0.01, math.inf, math.nan, None)]
    )
    assert collect_rows(rows.filter_non_negative(df, "v")) == [(0.0,), (math.inf,)]


def test_filter_date_range_includes_full_start_and_end_days(spark):
    inputs = [
        "2024-12-29 23:59:59",
        "2024-12-30 00:00",
        "2024-12-30 23:59:59",
        "2024-12-31",
    ]
    df = table(spark, "t timestamp_ntz", [*[(at(ts),) for ts in inputs], (None,)])
    day = date(2024, 12, 30)
    assert collect_rows(rows.filter_date_range(df, "t", day, day)) == [
        (at(ts),) for ts in inputs[1:3]
    ]
    assert rows.filter_date_range(df, "t").count() == 5


def test_filter_in_with_empty_list_keeps_all_rows(spark):
    df = table(spark, "v string", [("a",), ("b",), (None,)])
    assert rows.filter_in(df, "v", []).count() == 3
    assert collect_rows(rows.filter_in(df, "v", ["a", "A", None])) == [("a",)]


def test_only_string_columns_are_trimmed_or_nulled(spark):
    df = table(spark, "`a.b` string, n int", [(" NA\t", 1), ("NA", 2), (" ", 3)])
    assert collect_rows(rows.trim_strings(df)) == [("NA", 1), ("NA", 2), ("", 3)]
    assert collect_rows(rows.null_na_tokens(df)) == [(" NA\t", 1), (None, 2), (" ", 3)]


def test_first_and_latest_per_key_select_entire_rows(spark):
    versions = [(1, None, "a"), (1, 2, None), (1, 1, "b"), (None, 5, "c")]
    df = table(spark, "k int, at int, v string", versions).repartition(3)
    assert_same_rows(latest_per_key(df, ["k"], ["at"]), [(1, 2, None), (None, 5, "c")])
    assert_same_rows(first_per_key(df, ["k"], ["at"]), [(1, None, "a"), (None, 5, "c")])


def test_deduplicate_rows_keeps_first_occurrence(spark):
    df = table(spark, "seq int, v string", [(3, None), (2, None), (9, "a")])
    assert_same_rows(deduplicate_rows(df), [(2, None), (9, "a")])


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = table(
        spark, "_id int, pays string, note string", [(1, "Fr", "a"), (2, "Es", "b")]
    )
    batch_df = table(spark, "_id int, pays string", [(2, None), (3, "It")])
    expected = [(1, "Fr", "a"), (2, None, "b"), (3, "It", None)]
    assert_same_rows(upsert_by_key(target_df, batch_df, "_id"), expected)


def test_upsert_uses_last_batch_row_per_key(spark):
    target_df = table(spark, "_id int, v string", [(1, "old")])
    batch_df = table(spark, "_id int, v string, seq int", [(1, "last", 2), (1, "z", 1)])
    assert collect_rows(upsert_by_key(target_df, batch_df, "_id")) == [(1, "last", 2)]


def test_versioned_upsert_ignores_older_rows(spark):
    schema = "_id int, v string, version int"
    target_df = table(spark, schema, [(1, "newer", 5), (2, "unversioned", None)])
    batch_df = table(spark, schema, [(1, "older", 4), (2, "first", 1)])
    merged_df = upsert_by_key(target_df, batch_df, "_id", version="version")
    assert_same_rows(merged_df, [(1, "newer", 5), (2, "first", 1)])


@pytest.mark.parametrize(
    ("columns", "key"),
    [
        (["ID_client", "nom"], "ID_client"),
        (["prepaid"], "prepaid"),
        (["id_achat", "id_client"], None),
        (["_id", "id_client"], "_id"),
        (["total_revenue", "id\n"], None),
    ],
)
def test_find_key_returns_unambiguous_id_column(columns, key):
    assert find_key(columns) == key


def test_types_are_inferred_from_column_names_unless_specified(spark):
    df = create_string_df(
        spark, ["paid", "updated_by", "Amount"], [("3.0", "Ana", "1e1")]
    )
    inferred_df = promote_key(coerce_by_name(df))
    assert inferred_df.columns == ["_id", "updated_by", "Amount"]
    assert collect_rows(inferred_df) == [(3, None, 10.0)]
    explicit_df = promote_key(
        coerce_by_name(df, dates=[], numbers=["paid"]), key="Amount"
    )
    assert collect_rows(explicit_df) == [(3.0, "Ana", 10)]


def test_generic_cleaning_and_audit_counts(spark):
    raw_df = create_string_df(
        spark, "ab", [("1", "a"), ("1", "a"), (None, "NA"), ("2", None), ("2", "")]
    )
    cleaned_df = clean_generic(raw_df)
    assert_same_rows(cleaned_df, [("1", "a"), ("2", None)])
    assert collect_rows(row_count_audit(raw_df, cleaned_df)) == [(5, 2, 3)]
    assert collect_rows(null_profile(cleaned_df)) == [("a", 0), ("b", 1)]


def test_clean_table_prefers_client_over_achat_and_keeps_extra_columns(spark):
    raw_df = create_string_df(
        spark, [*CLIENT_COLUMNS, "canal"], [("1", " a ", "B", "", "UK", " web")]
    )
    expected = [(1, "a", "b", None, "United Kingdom", " web")]
    assert collect_rows(clean_table("Achats_CLIENTS.csv", raw_df)) == expected


def test_infinite_quartile_rejects_only_infinite_amounts(spark, at_either_size):
    prices = ["1", "1e300", "inf", "inf"]
    records = [
        (str(n), "1", "2025-01-01", price, "x") for n, price in enumerate(prices)
    ]
    cleaned_df = clean_achats(create_string_df(spark, ACHAT_COLUMNS, records))
    assert_same_rows(cleaned_df.select("montant"), [(1.0,), (1e300,)])
