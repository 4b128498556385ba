"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallylake.jobs import streams
from tallylake.schemas import INPUT_SCHEMAS
from tallylake.session import get_shuffle_partitions
from tallylake.sources import files
from tallylake.sources.inputs import stream_input
from tallylake.sources.lake import BRONZE, GOLD, QUARANTINE
from tallylake.streaming import aggregates, ingest
from tallylake.streaming.runner import create_small_state_session
from tests import plain
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    get_reference_rows,
    write_inputs,
)

NOON = at("2024-01-31 12:00")


class LandingZone:
    """An input directory where one table is written incrementally as Parquet files."""

    def __init__(self, base_dir, table_name, other_tables=None):
        self.data_dir = write_inputs(base_dir, **(other_tables or {}))
        self.name = table_name
        self.folder = base_dir / f"{table_name}.parquet"
        self.folder.unlink()
        self.folder.mkdir()

    def land(self, rows):
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(INPUT_SCHEMAS[self.name], rows), path)


@pytest.fixture
def disturbed(spark, lake, tmp_path, monkeypatch):
    """Return a job runner over three shuffled batches that crashes after each commit of batch 2."""

    def commit_and_crash(*args, commit=files.create_text):
        commit(*args)
        raise ConnectionError("made-up crash")

    def run_with_crashes(job, table_name):
        tables = generate_edge_case_tables()
        rows = random.Random(7).sample(tables[table_name], len(tables[table_name]))
        landing = LandingZone(tmp_path / "data", table_name, tables)
        landing.land(rows[0::3])
        job(spark, landing.data_dir, lake.root)

        landing.land(rows[1::3])
        crash_count = 0
        with monkeypatch.context() as patch:
            patch.setattr(files, "create_text", commit_and_crash)
            while crash_count < 5:
                try:
                    job(spark, landing.data_dir, lake.root)
                    break
                except StreamingQueryException as error:
                    assert "made-up crash" in str(error)
                    crash_count += 1
        assert 0 < crash_count < 5

        landing.land(rows[2::3])
        return landing.data_dir, job(spark, landing.data_dir, lake.root)

    return run_with_crashes


def make_purchase(offset_minutes, amount=1.0, key=1):
    return key, 1, NOON + timedelta(minutes=offset_minutes), amount, "x", NOON


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (streams.stream_upsert_clients, "lake_clients"),
        (streams.stream_daily_revenue, "lake_achats"),
        (streams.stream_corrected_monthly_revenue, "lake_achats"),
        (streams.stream_shopping_sessions, "lake_achats"),
        (streams.stream_freshness_monitor, "api_responses"),
    ],
)
def test_stream_matches_batch_result_after_restarts(disturbed, job, name):
    data_dir, result_df = disturbed(job, name)
    assert_same_rows(result_df, get_reference_rows(data_dir, job.__name__))


def test_uploads_are_ingested_exactly_once(disturbed, lake):
    data_dir, log_df = disturbed(streams.stream_ingest_uploads, "source_files")
    uploads = plain.uploads(data_dir)
    assert_same_rows(
        log_df, [(u.file_id, u.feed, len(u.records), len(u.malformed)) for u in uploads]
    )
    for layer, attr in ((BRONZE, "records"), (QUARANTINE, "malformed")):
        stored_df = lake.read(layer, ingest.UPLOAD_RECORDS).select(
            "file_id", "record_no"
        )
        assert_same_rows(
            stored_df, [(u.file_id, n) for u in uploads for n in getattr(u, attr)]
        )


def test_invalid_purchases_are_quarantined_exactly_once(disturbed, lake):
    data_dir, silver_df = disturbed(streams.stream_clean_achats, "raw_achats")
    assert_same_rows(silver_df, get_reference_rows(data_dir, "stream_clean_achats"))
    valid = {
        row[0]
        for row in get_reference_rows(data_dir, "usable_achats")
        if row[5] != float("inf")
    }
    invalid = [
        (seq,)
        for seq, *_ in get_reference_rows(data_dir, "typed_achats")
        if seq not in valid
    ]
    assert_same_rows(
        lake.read(QUARANTINE, ingest.INVALID_ACHATS).select("seq"), invalid
    )


def test_late_purchases_are_quarantined_exactly_once(disturbed, lake):
    data_dir, hourly_df = disturbed(
        streams.stream_country_hourly_revenue, "lake_achats"
    )
    assert_same_rows(
        hourly_df, get_reference_rows(data_dir, "stream_country_hourly_revenue")
    )
    late_sql = "SELECT DISTINCT * FROM lake_achats WHERE loaded_at > date_achat + INTERVAL 24 HOUR"
    assert_same_rows(
        lake.read(QUARANTINE, aggregates.LATE_ACHATS),
        run_duckdb_query(data_dir, late_sql)[1],
    )


def test_late_purchase_merges_two_sessions(spark, as_if_large, lake, tmp_path):
    landing = LandingZone(tmp_path / "data", "lake_achats")
    landing.land([make_purchase(0), make_purchase(60), make_purchase(90.01)])
    assert (
        streams.stream_shopping_sessions(spark, landing.data_dir, lake.root).count()
        == 3
    )
    landing.land([make_purchase(30)])
    sessions_df = streams.stream_shopping_sessions(spark, landing.data_dir, lake.root)
    assert_same_rows(sessions_df.select("purchases"), [(3,), (1,)])


def test_correction_retracts_large_amount_without_precision_loss(
    spark, as_if_large, lake, tmp_path
):
    landing = LandingZone(tmp_path / "data", "lake_achats")
    for batch in (
        [make_purchase(0, 1e25), make_purchase(0, 0.1, key=2)],
        [make_purchase(24 * 60, 5.0)],
    ):
        landing.land(batch)
        monthly_df = streams.stream_corrected_monthly_revenue(
            spark, landing.data_dir, lake.root
        )
    assert sorted(collect_rows(monthly_df)) == [
        ("2024-01", 1, 0.1),
        ("2024-02", 1, 5.0),
    ]


def test_small_state_session_reduces_shuffle_partitions_without_modifying_parent(spark):
    stream_session = create_small_state_session(spark)
    assert (get_shuffle_partitions(stream_session), get_shuffle_partitions(spark)) == (
        4,
        8,
    )
    assert stream_session.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_running_stream_processes_new_files(spark, lake, tmp_path):
    landing = LandingZone(tmp_path / "data", "lake_achats")
    achats_df = stream_input(spark, landing.data_dir, "lake_achats")
    query = aggregates.daily_revenue(achats_df, lake, every="200 milliseconds")
    try:
        for file_count in (1, 2):
            landing.land([make_purchase(0)])
            query.processAllAvailable()
            daily_df = lake.read(GOLD, aggregates.LIVE_DAILY)
            assert collect_rows(daily_df) == [(NOON.date(), file_count, file_count, 1)]
    finally:
        query.stop()
