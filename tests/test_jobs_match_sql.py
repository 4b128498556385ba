"""Tests that jobs return the same rows as their reference SQL queries."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallylake.jobs import sql, warehouse
from tallylake.jobs.catalog import discover_jobs
from tallylake.schemas import GOLD_TABLES
from tallylake.sources.formats import CSV
from tallylake.sources.lake import EXPORTS, GOLD
from tests.support import assert_same_rows, collect_rows, get_reference_rows


@pytest.fixture(scope="module")
def runs_by_folder():
    return {}


@pytest.fixture
def run(request, spark, data_dir, name, runs_by_folder):
    """Return the job's completed future. A dataset's selected jobs run concurrently for speed."""

    def run_job(job):
        result_df = discover_jobs()[job](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    folder = request.node.callspec.params["data_dir"]
    if folder not in runs_by_folder:
        cases = [
            t.callspec.params
            for t in request.session.items
            if t.function is request.function
        ]
        selected_jobs = [case["name"] for case in cases if case["data_dir"] == folder]
        with ThreadPoolExecutor(6) as pool:
            runs_by_folder[folder] = {
                job: pool.submit(run_job, job) for job in selected_jobs
            }
    return runs_by_folder[folder][name]


def test_star_schema_manifest_matches_control_totals(spark, data_dir):
    manifest = warehouse.gold_build_star_schema(spark, data_dir)
    assert_same_rows(
        manifest.drop("location"), get_reference_rows(data_dir, "gold_control_totals")
    )


def test_gold_csv_exports_match_stored_tables(spark, awkward_dir, lake):
    manifest = warehouse.export_gold_csv(spark, awkward_dir, lake.root)
    assert_same_rows(
        manifest.drop("location"),
        get_reference_rows(awkward_dir, "gold_control_totals"),
    )
    for name in GOLD_TABLES:
        expected = [
            [None if v == "" else v for v in row]
            for row in collect_rows(lake.read(GOLD, name))
        ]
        reader = spark.read.options(**CSV.options).schema(lake.read(GOLD, name).schema)
        assert_same_rows(reader.csv(f"{lake.root}/{EXPORTS}/{name}_csv"), expected)


def test_document_export_overwrites_previous_export(spark, awkward_dir, lake):
    for _ in range(2):
        warehouse.export_fact_documents(spark, awkward_dir, lake.root)
    files = Path(lake.root, EXPORTS, "fact_purchases_documents").rglob("part-*")
    rows = [
        json.loads(line).values()
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert_same_rows(
        list(map(tuple, rows)), get_reference_rows(awkward_dir, "fact_document_fields")
    )


def test_exported_documents_match_fact_rows(spark, data_dir):
    exported_df = warehouse.export_fact_documents(spark, data_dir)
    assert_same_rows(
        exported_df.drop("document"),
        get_reference_rows(data_dir, "fact_document_fields"),
    )
    for *fields, document in collect_rows(exported_df):
        assert json.loads(document) == dict(zip(exported_df.columns, fields))
