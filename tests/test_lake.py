"""Tests for atomic and idempotent writes to lake tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.jobs import warehouse
from tallylake.operators.staging import stage, stage_fixed_point, stage_scope
from tallylake.plans.incremental import (
    backfill_months,
    merge_into,
    merge_purchases,
    initialize_history,
    store_by_month,
    update_daily,
)
from tallylake.plans.maintenance import maintain
from tallylake.schemas import INPUT_SCHEMAS
from tallylake.session import run_in_parallel, get_shared_folder
from tallylake.sources.lake import (
    GOLD,
    SILVER,
    Lake,
    MissingTableError,
    read_tables,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    at,
    read_input_rows,
    query_view,
    collect_rows,
    table,
)


def create_purchases_df(spark, *rows):
    """Create a purchases DataFrame from (purchase time, amount, load time) tuples."""
    records = [
        (1, 1, ts and at(ts), amount, "x", at(loaded_at))
        for ts, amount, loaded_at in rows
    ]
    return table(spark, INPUT_SCHEMAS["lake_achats"], records)


def test_failed_write_leaves_table_unchanged(spark, lake):
    target = lake.table(GOLD, "numbers")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        target.replace(failing_df)
    with pytest.raises(MissingTableError):
        target.read()
    target.replace(spark.range(2))
    with pytest.raises(PySparkException):
        target.append(failing_df)
    assert_same_rows(target.read(), [(0,), (1,)])


def test_self_overwrite_keeps_previous_snapshot_readable(spark, lake):
    target = lake.table(GOLD, "numbers")
    snapshot_df = target.replace(spark.range(3))
    snapshot_paths = target.paths()
    assert collect_rows(target.replace(snapshot_df.filter("id = 2"))) == [(2,)]
    assert snapshot_df.count() == 3
    assert target.unused_paths() == snapshot_paths


def test_append_allows_new_columns_but_rejects_type_changes(spark, lake):
    target = lake.table(GOLD, "mixed")
    target.append(table(spark, "a int", [(1,)]))
    target.append(table(spark, "b string", [("x",)]))
    with pytest.raises(ValueError, match="stored as int"):
        target.append(table(spark, "a string", [("1",)]))
    assert_same_rows(target.compact(), [(1, None), (None, "x")])
    assert len(target.paths()) == 1


def test_writes_are_idempotent_per_job_run(spark, lake):
    for job, run_id in [
        ("load", 1),
        ("load", 1),
        ("other", 1),
        ("load", 1),
        ("load", 2),
    ]:
        lake.once(job, run_id).table(GOLD, "numbers").append(spark.range(1))
    assert lake.read(GOLD, "numbers").count() == 3


def test_missing_tables_are_logged_and_skipped(spark, lake, caplog):
    locations = write_tables(
        {"a": spark.range(1), "b": lambda: spark.range(0)}, lake, GOLD
    )
    assert all(Path(location).is_dir() for location in locations.values())
    assert (
        list(read_tables(lake, GOLD))
        == list(read_tables(lake, GOLD, "abc"))
        == ["a", "b"]
    )
    assert "gold/c" in caplog.text


def test_backfill_rewrites_only_requested_partitions(spark, lake):
    target = lake.table(GOLD, "by_month")
    rows = [(ts, 1.0, "2025-01-01") for ts in ("2024-10-01", "2024-11-01", None)] * 2
    files = store_by_month(target, create_purchases_df(spark, *rows)).inputFiles()
    for _ in range(2):
        result_df = backfill_months(target, ["2024-11", "2024-12"])
        counts_df = result_df.groupBy("year_month").count()
        assert_same_rows(counts_df, [("2024-10", 2), ("2024-11", 1), ("none", 2)])
        assert set(files) & set(result_df.inputFiles()) == {
            f for f in files if "=2024-11" not in f
        }


def test_merge_does_not_rewrite_files_for_older_key_ranges(spark, as_if_large, lake):
    def merge_range(start, end):
        batch_df = spark.range(start, end)
        target = lake.table(GOLD, "numbers")
        return merge_into(
            target, batch_df, ["id"], lambda old, new: old.union(new).distinct()
        )

    merge_range(0, 500)
    files_before = merge_range(400, 800).inputFiles()
    merged_df = merge_range(790, 900)
    assert_same_rows(merged_df, [(key,) for key in range(900)])
    assert (
        len(files_before) > 4
        and len(set(files_before) - set(merged_df.inputFiles())) == 1
    )


def test_incremental_update_skips_already_processed_rows(spark, lake):
    target = lake.table(GOLD, "daily")
    batch_1 = [("2024-01-01", 1.0, "2024-01-02"), ("2024-01-02", 2.0, "2024-01-03")]
    batch_2 = [
        ("2024-01-02", 4.0, "2024-02-01"),
        ("2024-01-31", None, "2024-02-01 00:00:00.5"),
    ]
    df = update_daily(target, create_purchases_df(spark, *batch_1))
    assert_same_rows(
        df.select("change_type", "revenue_before"), [("kept", 1.0), ("kept", 2.0)]
    )
    expected = [
        (at("2024-01-01").date(), 1, 1.0, 1.0, "kept", 1.0),
        (at("2024-01-02").date(), 2, 6.0, 3.0, "revised", 2.0),
        (at("2024-01-31").date(), 1, 0.0, None, "new", None),
    ]
    for source_rows in (batch_2, batch_1 + batch_2, []):
        assert_same_rows(
            update_daily(target, create_purchases_df(spark, *source_rows)), expected
        )


def test_late_row_with_same_load_timestamp_is_counted_once(spark, lake):
    target = lake.table(GOLD, "daily")
    row = ("2024-01-01", 1.0, "2024-01-02")
    for copies in (1, 2, 2, 3):
        daily_df = update_daily(target, create_purchases_df(spark, *[row] * copies))
        assert collect_rows(daily_df.select("transactions", "revenue")) == [
            (copies, copies)
        ]


def test_successive_upserts_persist_and_rewrite_only_affected_files(
    spark, as_if_large, lake
):
    def create_batch(keys, amount):
        records = [(key, 1, None, amount, "x", None) for key in keys]
        return table(spark, INPUT_SCHEMAS["lake_achats"], records)

    history = lake.table(SILVER, "history")
    initialize_history(history, create_batch(range(80), 1.0))
    files = set(history.read().inputFiles())
    merge_purchases(history, create_batch([79, 100], 2.0))
    for _ in range(2):
        merged_df = merge_purchases(history, create_batch([100, 200], 3.0))
        changed_df = merged_df.filter("montant > 1").select(
            "id_achat", "montant", "merge_action"
        )
        assert_same_rows(
            changed_df, [(79, 2, "kept"), (100, 3, "updated"), (200, 3, "inserted")]
        )
    assert merged_df.count() == 82 and len(
        files - set(merged_df.inputFiles())
    ) == 1 < len(files)


def test_commit_log_tolerates_unrelated_and_missing_files(spark, lake):
    target = lake.table(GOLD, "numbers")
    for size in (1, 2):
        target.replace(spark.range(size))
    commits_dir = Path(target.location, "_commits")
    (commits_dir / "00000001.json").unlink()
    for filename in ("notes.txt", "00000009.json.bak"):
        (commits_dir / filename).touch()
    assert target.append(spark.range(1)).count() == 3


def test_compaction_preserves_rows_and_is_idempotent(spark, awkward_dir, lake):
    summary_df = warehouse.compact_lake_table(spark, awkward_dir, lake.root)
    query = """
        SELECT coalesce(year_month, 'none'), count(*), coalesce(sum(montant), 0),
               count(DISTINCT date_trunc('quarter', loaded_at)), 1
        GROUP BY year_month
    """
    assert_same_rows(
        summary_df.drop("files_before"), query_view(awkward_dir, "facts", query)
    )
    assert summary_df.filter("files_before < loads").isEmpty()
    target = lake.table(SILVER, "loaded_purchases")
    assert_same_rows(
        target.read().drop("year_month"), read_input_rows(awkward_dir, "lake_achats")
    )
    table_paths = set(Path(target.location).rglob("*"))
    assert sum(path.suffix == ".parquet" for path in table_paths) == summary_df.count()
    warehouse.compact_lake_table(spark, awkward_dir, lake.root)
    assert set(Path(target.location).rglob("*")) == table_paths


def test_maintenance_deletes_only_unused_files_from_current_run(spark, lake):
    target = lake.table(GOLD, "numbers")
    target.replace(spark.range(3))
    [replaced_dir] = map(Path, target.paths())
    target.replace(spark.range(5))
    prior_run_dir, user_dir = (
        Path(target.location, name) for name in ("write=earlier", "mine")
    )
    for folder in (prior_run_dir, user_dir):
        folder.mkdir()
    assert maintain(lake, ["gold/numbers"]) == [str(prior_run_dir)]
    assert prior_run_dir.exists() and user_dir.exists() and not replaced_dir.exists()
    assert target.read().count() == 5 and len(target.read().inputFiles()) == 1


def test_stage_fixed_point_keeps_only_last_iteration(spark):
    staged_files = []

    def has_converged(df):
        staged_files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df.first().id == 3

    stage_fixed_point(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), has_converged
    )
    assert [file.exists() for file in staged_files] == [False, False, False, True]


def test_default_lake_root_is_under_checkpoint_dir(spark):
    assert Lake.open(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stage_scope_cleans_up_only_its_own_files(spark):
    def create_staged_file():
        return Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_staged_file()
    with stage_scope():
        scoped_files = run_in_parallel(
            spark, dict.fromkeys("ab", create_staged_file)
        ).values()
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            {"bad": lambda: 1 / 0, "good": lambda: finished.append(spark.range(1))},
        )
    assert finished
