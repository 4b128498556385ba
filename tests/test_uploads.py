"""Test CSV upload jobs against Python's CSV reader and row-by-row reference implementations."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict

from tallylake.jobs import ingestion, quality, serving, streams
from tallylake.schemas import ACHAT_COLUMNS, CLIENT_COLUMNS, FEED_COLUMNS, INPUT_SCHEMAS
from tallylake.sources.lake import QUARANTINE, SERVING, SILVER
from tallylake.sources.uploads import read_uploads, parse_upload_records
from tests import plain
from tests.support import assert_same_rows, at, collect_rows, table, write_inputs

NOON = at("2025-01-01 12:00")


def test_bronze_preserves_bytes_of_latest_uploads(spark, data_dir):
    expected = [
        (
            u.name,
            u.file_id,
            len(u.text.encode()),
            hashlib.sha256(u.text.encode()).hexdigest(),
        )
        for u in plain.get_latest_uploads(data_dir)
    ]
    assert_same_rows(ingestion.bronze_copy_sources(spark, data_dir), expected)


def test_purchase_columns_are_mapped_by_header_name(spark, data_dir, lake):
    uploads = [u for u in plain.uploads(data_dir) if u.feed == "achats"]
    expected = [
        (u.file_id, record_no, *map(record.get, ACHAT_COLUMNS))
        for u in uploads
        for record_no, record in u.records.items()
    ]
    assert_same_rows(ingestion.bronze_load_achats(spark, data_dir, lake.root), expected)
    quarantined_df = lake.read(QUARANTINE, "achats_uploads").select(
        "file_id", "record_no"
    )
    assert_same_rows(
        quarantined_df, [(u.file_id, n) for u in uploads for n in u.malformed]
    )


def test_customer_load_keeps_extra_columns_and_rejects_files_missing_columns(
    spark, data_dir, lake
):
    uploads = [u for u in plain.uploads(data_dir) if u.feed == "clients"]
    expected = [
        (
            u.file_id,
            record_no,
            *map(record.get, CLIENT_COLUMNS),
            [f"{k}={v}" for k, v in record.items() if v and k not in CLIENT_COLUMNS],
        )
        for u in uploads
        if u.has(CLIENT_COLUMNS)
        for record_no, record in u.records.items()
    ]
    assert_same_rows(
        ingestion.bronze_load_clients(spark, data_dir, lake.root), expected
    )
    rejected_df = lake.read(QUARANTINE, "clients_uploads").filter(
        "reason = 'rejected_file'"
    )
    assert_same_rows(
        rejected_df.select("file_id").distinct(),
        [(u.file_id,) for u in uploads if not u.has(CLIENT_COLUMNS)],
    )


def test_cleaning_other_files_drops_empty_and_duplicate_records(spark, data_dir):
    expected = [
        (u.file_id, record_no, list(fields))
        for u in plain.uploads(data_dir)
        if u.feed == "other"
        for fields, record_no in u.distinct_records().items()
    ]
    assert_same_rows(ingestion.silver_clean_other_files(spark, data_dir), expected)


def test_uploads_are_cleaned_independently(spark, data_dir):
    def build_audit_row(u):
        cleaner, required_columns, clean = {
            "clients": ("clients", CLIENT_COLUMNS, plain.country_by_client),
            "achats": ("achats", ACHAT_COLUMNS[:4], plain.cleaned_purchases),
            "other": ("generic", (), lambda _: u.distinct_records()),
        }[u.feed]
        if not (u.header and u.has(required_columns)):
            return u.file_id, cleaner, "failed", None, None, None, None
        rows_in = len(u.records)
        rows_out = len(clean(u.records.values()))
        return (
            u.file_id,
            cleaner,
            "ok",
            rows_in,
            len(u.malformed),
            rows_out,
            rows_in - rows_out,
        )

    expected = map(build_audit_row, plain.uploads(data_dir))
    assert_same_rows(ingestion.silver_run_files(spark, data_dir), expected)


def test_refresh_from_files_returns_revenue_by_country(spark, data_dir):
    records = defaultdict(list)
    for u in plain.get_latest_uploads(data_dir):
        if u.has(FEED_COLUMNS.get(u.feed, ())):
            records[u.feed] += u.records.values()
    countries = plain.country_by_client(records["clients"])
    amounts = defaultdict(list)
    for _, client_id, _, amount in plain.cleaned_purchases(records["achats"]):
        amounts[countries.get(client_id)].append(amount)
    expected = [
        (country, sum(vals), len(vals)) for country, vals in amounts.items() if country
    ]
    assert_same_rows(ingestion.refresh_from_files(spark, data_dir), expected)


def test_folder_ingestion_reports_status_and_row_counts_per_file(spark, data_dir):
    required = {"clients": CLIENT_COLUMNS, "achats": ACHAT_COLUMNS[:4]}
    manifest, records = [], defaultdict(list)
    for u in plain.get_latest_uploads(data_dir):
        name = (
            u.feed
            if u.feed in required
            else u.name.lower().split("/")[-1].removesuffix(".csv")
        )
        manifest.append((u, name, u.header and u.has(required.get(name, ()))))
        if manifest[-1][2]:
            records[name] += [(u.file_id, record) for record in u.records.values()]
    rows_out = Counter(
        f
        for name, rows in records.items()
        for f in plain.get_retained_record_files(name, rows)
    )
    expected = [
        (
            (
                u.file_id,
                name,
                "ok",
                len(u.records),
                len(u.malformed),
                rows_out[u.file_id],
            )
            if is_accepted
            else (u.file_id, name, "failed", None, None, None)
        )
        for u, name, is_accepted in manifest
    ]
    assert_same_rows(ingestion.ingest_folder_to_silver(spark, data_dir), expected)


def test_declared_tables_apply_last_write_wins_per_field(spark, lake, tmp_path):
    next_day = at("2025-01-02 12:00")
    uploads = [
        (1, "b/Paiements.csv", next_day, "paiement_id,montant\n7,NA\nx,1\n8,1,2\n"),
        (2, "a/paiements.csv", NOON, "paiement_id,montant,updated_by\n7.0,5, Ana \n"),
        (3, "stocks.csv", NOON, "prepaid,releve_le,poids\nyes,2025-01-01 12:00,1e1\n"),
        (4, "stocks.csv", next_day, "poids\nheavy\n"),
    ]
    data_dir = write_inputs(tmp_path, source_files=uploads)
    expected = [
        ("paiements", 7, 1, 1, "montant", None, None, None),
        ("paiements", 7, 2, 1, "updated_by", "Ana", None, None),
        ("stocks", None, 3, 1, "prepaid", "yes", None, None),
        ("stocks", None, 3, 1, "releve_le", None, None, NOON),
        ("stocks", None, 3, 1, "poids", None, 10.0, None),
        ("stocks", None, 4, 1, "poids", None, None, None),
    ]
    assert_same_rows(
        serving.publish_declared_tables(spark, data_dir, lake.root), expected
    )
    quarantined_df = lake.read(QUARANTINE, "paiements_uploads").select(
        "record_no", "reason"
    )
    assert_same_rows(quarantined_df, [(2, "unreadable_key"), (3, "malformed_record")])


def test_types_are_inferred_from_all_records(spark, data_dir):
    def is_integer(text):
        integer_match = text and re.fullmatch(r"[+-]?[0-9]+", text.strip())
        return integer_match and plain.identifier(text) is not None

    def infer_type(values):
        non_empty = [value for value in values if value]
        type_checks = {
            "bigint": all(map(is_integer, values)),
            "double": all(plain.number(value) is not None for value in non_empty),
            "boolean": all(value.lower() in ("true", "false") for value in non_empty),
        }
        return next(
            (dtype for dtype, valid in type_checks.items() if valid and values),
            "string",
        )

    expected = [
        (
            u.file_id,
            position,
            name,
            infer_type(u.column(name)),
            u.column(name).count(None),
        )
        for u in plain.uploads(data_dir)
        for position, name in enumerate(u.header, 1)
    ]
    assert_same_rows(quality.infer_csv_schemas(spark, data_dir), expected)


def test_schema_drift_reports_missing_extra_and_reordered_columns(spark, data_dir):
    def build_drift_row(u):
        declared = FEED_COLUMNS[u.feed]
        matched = [name for name in u.header if name in declared]
        missing = [name for name in declared if name not in matched]
        extra = [name for name in u.header if name not in matched]
        return (
            u.file_id,
            u.feed,
            missing,
            extra,
            matched != sorted(matched, key=declared.index),
        )

    expected = [
        build_drift_row(u) for u in plain.uploads(data_dir) if u.feed != "other"
    ]
    assert_same_rows(quality.audit_schema_drift(spark, data_dir), expected)


def test_name_based_type_inference_reports_cast_failures(spark, data_dir):
    numeric_cols = {
        "montant",
        "amount",
        "revenue",
        "transactions",
        "count",
        "mean",
        "std",
    }

    def profile_column(u, name):
        id_cols = [
            n
            for n in u.header
            if n.lower().endswith("id") or n.lower().startswith("id_")
        ]
        if id_cols == [name] or name.lower() == "_id":
            role, cast = "key", plain.identifier
        elif "date" in name.lower():
            role, cast = "time", plain.time
        else:
            role, cast = (
                ("number", plain.number)
                if name.lower() in numeric_cols
                else ("other", str)
            )
        values = [cast(value) for value in u.column(name) if value]
        return (
            name,
            role,
            "_id" if role == "key" else name,
            len(values),
            values.count(None),
        )

    expected = [
        (u.file_id, position, *profile_column(u, name))
        for u in plain.uploads(data_dir)
        for position, name in enumerate(u.header, 1)
    ]
    assert_same_rows(quality.publish_type_by_name(spark, data_dir), expected)


def test_ingestion_log_reports_record_counts_per_upload(spark, data_dir):
    uploads = plain.uploads(data_dir)
    expected = [(u.file_id, u.feed, len(u.records), len(u.malformed)) for u in uploads]
    assert_same_rows(streams.stream_ingest_uploads(spark, data_dir), expected)


def test_typed_documents_trim_strings_and_use_null_for_failed_casts(
    spark, lake, tmp_path
):
    text = (
        'prepaid,updated,amount,"a ""b"""\n4.0,2025-01-02,1e2," x\ny "\nyes,me,-,NA\n'
    )
    data_dir = write_inputs(tmp_path, source_files=[(1, "stock.csv", NOON, text)])
    quality.publish_type_by_name(spark, data_dir, lake.root)
    documents_df = (
        lake.read(SERVING, "upload_documents").orderBy("record_no").select("document")
    )
    assert [json.loads(document) for (document,) in collect_rows(documents_df)] == [
        {"_id": 4, "updated": "2025-01-02T00:00:00", "amount": 100.0, 'a "b"': "x\ny"},
        {"_id": None, "updated": None, "amount": None, 'a "b"': None},
    ]


def test_cleaned_uploads_preserve_extra_columns(spark, lake, tmp_path):
    text = "canal,id_achat,id_client,date_achat,montant\nweb,1,2,2025-01-01,5\n"
    data_dir = write_inputs(tmp_path, source_files=[(9, "achats.csv", NOON, text)])
    ingestion.silver_run_files(spark, data_dir, lake.root)
    silver_df = lake.read(SILVER, "achats_uploads").select(
        "file_id", "montant", "produit", "extra"
    )
    assert collect_rows(silver_df) == [(9, 5.0, None, ["canal=web"])]


def test_large_upload_has_consecutive_record_numbers_across_blocks(spark, as_if_large):
    text = "n\n" + "\n\n".join(map(str, range(1, 101)))
    uploads_df = table(spark, INPUT_SCHEMAS["source_files"], [(1, "a.csv", NOON, text)])
    df = parse_upload_records(uploads_df, block_records=7)
    assert_same_rows(
        df.select("record_no", "fields"), [(n, [str(n)]) for n in range(1, 101)]
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_large_field_is_parsed_without_truncation(spark):
    field = 'x"\n,' * 300_000
    text = 'a,b\n"' + field.replace('"', '""') + '",1'
    uploads_df = table(spark, INPUT_SCHEMAS["source_files"], [(1, "a.csv", NOON, text)])
    assert collect_rows(parse_upload_records(uploads_df).select("fields")) == [
        ([field, "1"],)
    ]


def test_read_uploads_loads_csv_files_recursively(spark, tmp_path):
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "Achats.CSV").write_bytes("\ufeffa\r\né".encode())
    (tmp_path / "notes.txt").write_text("not CSV")
    uploads_df = read_uploads(spark, str(tmp_path)).drop("uploaded_at")
    assert collect_rows(uploads_df) == [(1, "day 1/Achats.CSV", "\ufeffa\r\né")]
