"""End-to-end tests from CSV to dashboard, using synthetic data and hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake import Lake
from tallylake.operators import star
from tallylake.plans import serving
from tallylake.plans.deliveries import apply_delivery
from tallylake.plans.gold import run_gold
from tallylake.plans.publish import (
    APPEND,
    TableDeclaration,
    import_store,
    publish,
    deduplicate_served_facts,
)
from tallylake.plans.refresh import refresh
from tallylake.reports.dashboard import build_dashboard, stack_panels
from tallylake.reports.responses import parse_envelope
from tallylake.schemas import CLIENT_COLUMNS, GOLD_TABLES, INPUT_SCHEMAS, SERVED_FIELDS
from tallylake.sources.lake import (
    AUDIT,
    BRONZE,
    GOLD,
    SERVING,
    SILVER,
    read_tables,
    write_tables,
)
from tests.support import assert_same_rows, at, collect_rows, table

CLIENTS_CSV = """id_client,nom,email,date_inscription,pays
1, Alice Martin , ALICE@Example.COM ,2023-01-10,France
2,Bob Stone,bob@example.com,2023-05-01,UK
2,Bob Stone,bob@example.com,2022-05-01,Spain
3,Cas de Wit,cas@example.com,not-a-date," Netherland "
3,Cas de Wit,cas@example.com,2023-02-01,Belgium
4,,,2023-03-01,N/A
,No Key,nokey@example.com,2023-04-01,Italy
5,Eli Roy,eli@example.com,2023-06-01,Canada
5.0,Eli Roy,eli@example.com,2023-06-01,uk
"""

ACHATS_CSV = """id_achat,id_client,date_achat,montant,produit
1,1,2024-10-05 09:00:00,0,Mouse
2,1,2024-11-10 10:00:00,10,Mouse
2,1,2024-11-11 10:00:00,20,Mouse
3,2,2024-12-30 08:00:00,30,Phone
4,3,2024-12-30 23:59:59,40,Phone
5,4,2025-02-01 12:00:00,50,Laptop
6,99,2025-02-02 12:00:00,60,
3,2,2025-02-03 12:00:00,10000,Phone
7,1,2025-02-04 12:00:00,-5,Mouse
8,1,2025-02-05 12:00:00,abc,Mouse
9,1,not-a-date,25,Mouse
,1,2025-02-06 12:00:00,25,Mouse
10,,2025-02-07 12:00:00,25,Mouse
"""

WRITTEN = at("2025-03-01 12:00:00")
READ = at("2025-03-01 12:00:01.5")
DAYS = [date(2024, 10, 5), date(2024, 11, 11), date(2024, 12, 30)]
DAYS += [date(2025, 2, 1), date(2025, 2, 2)]

EXPECTED_GOLD = {
    "fact_purchases": [
        (1, 1, at("2024-10-05 09:00"), 0.0, "Mouse", "France", DAYS[0]),
        (2, 1, at("2024-11-11 10:00"), 20.0, "Mouse", "France", DAYS[1]),
        (3, 2, at("2024-12-30 08:00"), 30.0, "Phone", "United Kingdom", DAYS[2]),
        (4, 3, at("2024-12-30 23:59:59"), 40.0, "Phone", "Netherlands", DAYS[2]),
        (5, 4, at("2025-02-01 12:00"), 50.0, "Laptop", None, DAYS[3]),
        (6, 99, at("2025-02-02 12:00"), 60.0, None, None, DAYS[4]),
    ],
    "kpis": [(200, 6, 200 / 6)],
    "dim_date": [
        (day, day.day, week, day.month, day.year)
        for day, week in zip(DAYS, [40, 46, 1, 5, 5])
    ],
    "agg_daily": list(
        zip(DAYS, [1, 1, 2, 1, 1], [0, 20, 70, 50, 60], [0, 20, 35, 50, 60])
    ),
    "agg_monthly": [
        ("2024-10", 0, None, None),
        ("2024-11", 20, 0, None),
        ("2024-12", 70, 20, 2.5),
        ("2025-02", 110, 70, 4 / 7),
    ],
    "revenue_by_country": [
        ("France", 20, 2),
        ("Netherlands", 40, 1),
        ("United Kingdom", 30, 1),
    ],
    "stats_by_product": [
        ("Laptop", 1, 50, 50, 50, None),
        ("Mouse", 2, 20, 10, 10, math.sqrt(200)),
        ("Phone", 2, 70, 35, 35, math.sqrt(50)),
    ],
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("sources")
    (source_dir / "clients.csv").write_text(CLIENTS_CSV)
    (source_dir / "achats.csv").write_text(ACHATS_CSV)
    return str(source_dir)


@pytest.fixture(scope="module")
def shop(spark, sources):
    """Return the baseline lake after one successful refresh."""
    lake = Lake.open(spark)
    refresh(sources, lake, WRITTEN)
    return lake


@pytest.fixture
def unpublished(shop, lake):
    """Return a lake with the baseline gold tables and an empty serving layer."""
    write_tables(read_tables(shop, GOLD), lake, GOLD)
    return lake


def test_silver_keeps_latest_record_per_customer(shop):
    expected = [
        (1, "Alice Martin", "alice@example.com", at("2023-01-10"), "France"),
        (2, "Bob Stone", "bob@example.com", at("2023-05-01"), "United Kingdom"),
        (3, "Cas de Wit", "cas@example.com", None, "Netherlands"),
        (4, None, None, at("2023-03-01"), None),
        (5, "Eli Roy", "eli@example.com", at("2023-06-01"), "uk"),
    ]
    assert_same_rows(shop.read(SILVER, "clients").select(*CLIENT_COLUMNS), expected)
    audit_rows = [
        ("clients", name, 9, 5, 4, int(name != "id_client")) for name in CLIENT_COLUMNS
    ]
    assert_same_rows(shop.read(AUDIT, "clients"), audit_rows)


@pytest.mark.parametrize("name", EXPECTED_GOLD)
def test_gold_table(shop, name):
    assert shop.read(GOLD, name).columns == list(SERVED_FIELDS[name])
    assert_same_rows(shop.read(GOLD, name), EXPECTED_GOLD[name])


def test_partitioning_fact_by_day_preserves_rows(shop, lake):
    run_gold(
        lake,
        shop.read(SILVER, "clients"),
        shop.read(SILVER, "achats"),
        fact_by_day=True,
    )
    fact_df = lake.read(GOLD, "fact_purchases")
    assert_same_rows(fact_df, EXPECTED_GOLD["fact_purchases"])
    assert {file.split("/")[-2] for file in fact_df.inputFiles()} == {
        f"date={day}" for day in DAYS
    }
    publish(lake, ["fact_purchases"], WRITTEN)
    serving_table = lake.table(SERVING, "fact_purchases")
    assert serving_table.partition_columns() == ["date"]
    assert_same_rows(
        serving_table.read(), collect_rows(shop.read(SERVING, "fact_purchases"))
    )


def test_refresh_resumes_after_write_failure(shop, sources, lake, monkeypatch):
    build_fact = star.fact_purchases
    id_check = F.assert_true(F.col("id_achat") < 6).isNull()
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            star, "fact_purchases", lambda *tables: build_fact(*tables).filter(id_check)
        )
        refresh(sources, lake, WRITTEN, "night", APPEND)
    assert not lake.table(GOLD, "fact_purchases").exists()
    committed = list(
        map(lake.table, (BRONZE, SILVER, GOLD), ("achats", "achats", "dim_client"))
    )
    committed_paths = [lake_table.paths() for lake_table in committed]

    for _ in range(2):
        refresh(sources, lake, WRITTEN, "night", APPEND)
    assert [lake_table.paths() for lake_table in committed] == committed_paths
    for name in GOLD_TABLES:
        assert_same_rows(
            lake.read(SERVING, name), collect_rows(shop.read(SERVING, name))
        )


def test_republishing_changes_only_write_timestamp(unpublished):
    tables = ["dim_client", "fact_purchases", "absent"]
    publish(unpublished, tables, WRITTEN)
    expected = [
        ("dim_client", "upsert", 5, 5, 5, READ),
        ("fact_purchases", "replace", 6, 6, 6, READ),
        ("absent", "skipped", 0, 0, 0, None),
    ]
    assert_same_rows(publish(unpublished, tables, READ), expected)


def test_deduplication_removes_duplicates_from_repeated_appends(shop, unpublished):
    for timestamp in (WRITTEN, READ):
        publish(unpublished, now=timestamp, keyless=APPEND)
    assert unpublished.read(SERVING, "fact_purchases").count() == 12
    assert_same_rows(
        stack_panels(build_dashboard(unpublished)),
        collect_rows(stack_panels(build_dashboard(shop))),
    )
    deduped_df = deduplicate_served_facts(unpublished).select(
        "id_achat", "_written_at", "_copies"
    )
    assert_same_rows(deduped_df, [(key, READ, 2) for key in range(1, 7)])
    assert_same_rows(
        stack_panels(build_dashboard(unpublished)),
        collect_rows(stack_panels(build_dashboard(shop))),
    )


def test_endpoints_omit_metadata_columns_and_use_iso_timestamps(spark, shop):
    assert serving.register_endpoints(shop) == list(serving.ENDPOINTS)
    for endpoint, collection in serving.ENDPOINTS.items():
        assert serving.scan_serving(shop, endpoint).columns == list(
            SERVED_FIELDS[collection]
        )
    purchase_df = spark.sql(
        "SELECT date_achat, date FROM fact_purchase WHERE id_achat = 1"
    )
    assert collect_rows(purchase_df) == [("2024-10-05T09:00:00", "2024-10-05T00:00:00")]
    with pytest.raises(ValueError, match="Unknown endpoint"):
        serving.serve_envelope(shop, "fact_purchases")


def test_paginated_envelopes_round_trip(shop):
    envelopes_df = serving.serve_envelope(
        shop, "fact_purchase", READ, envelope_documents=2
    )
    pages = [json.loads(payload) for (payload,) in collect_rows(envelopes_df)]
    assert {(p["page"], p["pages"], p["total"]) for p in pages} == {
        (n, 3, 6) for n in (1, 2, 3)
    }
    decoded_df = parse_envelope(
        envelopes_df, "payload", SERVED_FIELDS["fact_purchases"]
    )
    expected = [
        (*document, READ)
        for document in collect_rows(shop.read(SERVING, "fact_purchases"))
    ]
    assert_same_rows(decoded_df.drop("payload", "element_no"), expected)


def test_export_preserves_unknown_fields_and_is_valid_json(spark, lake):
    # The second document is intentionally truncated.
    raw_docs = [
        '{\n"total_revenue": 1, "canal": "web"}',
        '{"a',
        '{"_id": 5, "canal": [null]}',
    ]
    docs = [(key, "kpis", text, None) for key, text in enumerate(raw_docs)]
    docs.append(
        (9, "fact_purchases", '{"date_achat": "2021-01-02 10:00", "x": "10:00"}', None)
    )
    import_store(
        lake,
        table(
            spark,
            INPUT_SCHEMAS["served_clients"],
            [(7, "a", None, "", READ, "n", WRITTEN)],
        ),
        table(spark, INPUT_SCHEMAS["served_docs"], docs),
        ["kpis", "dim_date", "fact_purchases"],
    )

    def get_response(endpoint):
        [(payload,)] = collect_rows(serving.serve_envelope(lake, endpoint, WRITTEN))
        return json.loads(payload)

    api_time = "2025-03-01T12:00:00"
    page_metadata = {
        "page": 1,
        "pages": 1,
        "latest_written_at": None,
        "api_time": api_time,
    }
    assert get_response("dim_date") == {"data": [], "total": 0, **page_metadata}
    [purchase] = get_response("fact_purchase")["data"]
    assert purchase == {"date_achat": "2021-01-02T10:00:00", "x": "10:00"}
    assert sorted(get_response("kpis")["data"], key=len) == [
        {"canal": [None]},
        {"total_revenue": 1, "canal": "web"},
        dict.fromkeys(SERVED_FIELDS["kpis"]),
    ]
    [client] = get_response("dim_client")["data"]
    assert list(client) == [*SERVED_FIELDS["dim_client"], "note"]
    assert list(client.values()) == [
        7,
        "a",
        None,
        "",
        "2025-03-01T12:00:01.500000",
        "n",
    ]


def test_each_filter_affects_only_its_own_panel(shop):
    panels = build_dashboard(
        shop, DAYS[2], DAYS[3], ["France", "Netherlands"], [], now=READ
    )
    assert_same_rows(panels["kpi"], [(200, 6, 200 / 6, "200.00€", "33.33€", 5)])
    assert collect_rows(panels["daily"]) == [(1, DAYS[2], 70), (2, DAYS[3], 50)]
    assert collect_rows(panels["country"]) == [
        (1, "Netherlands", 40),
        (2, "France", 20),
    ]
    assert collect_rows(panels["product"]) == [
        (1, "Phone", 70),
        (2, "Laptop", 50),
        (3, "Mouse", 20),
    ]
    assert [revenue for *_, revenue in collect_rows(panels["monthly"])] == [
        0,
        20,
        70,
        110,
    ]
    assert (
        collect_rows(panels["recent"].drop("place"))
        == EXPECTED_GOLD["fact_purchases"][::-1]
    )
    assert collect_rows(panels["bounds"]) == [(DAYS[0], DAYS[4])]
    lags = set(collect_rows(panels["freshness"].drop("endpoint")))
    assert lags == {(WRITTEN, 1.5, 1.5, "2025-03-01 12:00:00")}


def test_dashboard_builds_panels_and_options_from_aggregates_only(shop, lake):
    write_tables(
        read_tables(shop, SERVING, ["agg_daily", "stats_by_product"]), lake, SERVING
    )
    panels = build_dashboard(lake)
    baseline_panels = build_dashboard(shop)
    assert set(panels) == {
        "freshness",
        "bounds",
        "daily",
        "monthly",
        "product",
        "product_option",
    }
    for name in set(panels) - {"freshness"}:
        assert_same_rows(panels[name], collect_rows(baseline_panels[name]))


def test_delivery_resumes_after_partial_failure_and_keeps_gold_consistent(
    spark, shop, lake, monkeypatch
):
    run_gold(
        lake,
        shop.read(SILVER, "clients"),
        shop.read(SILVER, "achats"),
        fact_by_day=True,
    )
    unchanged_files = [
        f for f in lake.read(GOLD, "fact_purchases").inputFiles() if "=2024-11" in f
    ]
    clients_df = table(
        spark, INPUT_SCHEMAS["raw_clients"], [(1, "99", *[None] * 3, "Peru", None)]
    )
    updated_purchase = (1, "1", "2", "2025-02-01", "7", "Phone", None)
    achats_df = table(spark, INPUT_SCHEMAS["raw_achats"], [updated_purchase])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star, "day_country_sums", lambda _: 1 / 0)
        apply_delivery(lake, "monday", clients_df, achats_df)
    apply_delivery(lake, "monday", clients_df, achats_df)

    fact_df = lake.read(GOLD, "fact_purchases")
    rebuilt_lake = Lake.open(spark)
    updated_df = fact_df.filter("id_achat IN (1, 6)").select("montant", "pays")
    assert_same_rows(updated_df, [(7, "United Kingdom"), (60, "Peru")])
    assert unchanged_files and set(unchanged_files) < set(fact_df.inputFiles())
    run_gold(rebuilt_lake, lake.read(GOLD, "dim_client"), fact_df.drop("pays"))
    for name in GOLD_TABLES:
        assert_same_rows(
            lake.read(GOLD, name), collect_rows(rebuilt_lake.read(GOLD, name))
        )


def test_table_declaration_overrides_name_based_inference(spark, lake):
    df = table(
        spark, "code string, prepaid string, updated_by string", [("4", "yes", " Ana")]
    )
    write_tables({"payments": df}, lake, GOLD)
    declarations = {"payments": TableDeclaration("code", {"updated_by": "string"})}
    publish(lake, ["payments"], WRITTEN, declarations=declarations)
    assert collect_rows(lake.read(SERVING, "payments")) == [(4, "yes", "Ana", WRITTEN)]


def test_panels_fall_back_to_fact_table_for_missing_or_empty_collections(shop, lake):
    tables = read_tables(shop, SERVING)
    empty_tables = {name: tables[name].limit(0) for name in ("kpis", "agg_daily")}
    write_tables(
        {"fact_purchases": tables["fact_purchases"], **empty_tables}, lake, SERVING
    )
    assert_same_rows(
        stack_panels(build_dashboard(lake)),
        collect_rows(stack_panels(build_dashboard(shop))),
    )
