"""Test synthetic data generation and the CLI commands for each lake layer."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from tallylake.cli import main
from tallylake.jobs.catalog import discover_jobs
from tallylake.schemas import ACHAT_COLUMNS
from tallylake.sources import synthetic
from tallylake.sources.lake import GOLD, SERVING, SILVER, Lake
from tests.support import (
    assert_same_rows,
    at,
    get_data_dir,
    collect_rows,
    get_reference_rows,
)

AS_OF = at("2025-06-01 08:00")


def test_synthetic_data_is_valid_and_independent_of_partitioning(spark):
    clients_df = synthetic.generate_clients(spark, 300, AS_OF)
    client_ids, names, emails, signup_dates, countries = zip(*collect_rows(clients_df))
    assert client_ids == tuple(range(1, 301)) and set(countries) == set(
        synthetic.COUNTRIES
    )
    assert len(set(names)) > 290 and all(
        email.endswith("@example.com") for email in emails
    )
    assert all(
        0 < (AS_OF.date() - signup_date).days <= 3 * 365 for signup_date in signup_dates
    )

    purchases = collect_rows(synthetic.generate_achats(clients_df, 4, AS_OF))
    purchase_ids, buyer_ids, timestamps, amounts, products = zip(*purchases)
    assert sorted(purchase_ids) == list(range(1, len(purchase_ids) + 1))
    assert set(products) == set(synthetic.PRODUCTS)
    assert set(buyer_ids) == set(client_ids) and set(
        Counter(buyer_ids).values()
    ) == set(range(1, 9))
    assert AS_OF - timedelta(365) <= min(timestamps) <= max(timestamps) <= AS_OF
    assert all(10 <= amount == round(amount, 2) <= 500 for amount in amounts)
    assert_same_rows(
        synthetic.generate_achats(clients_df.repartition(3), 4, AS_OF), purchases
    )
    assert (
        collect_rows(synthetic.generate_achats(clients_df, 4, AS_OF, seed=1))
        != purchases
    )


def test_cli_runs_pipeline_layer_by_layer(spark, lake, tmp_path, capsys):
    source_dir = str(tmp_path / "source")
    main(
        [
            "generate",
            source_dir,
            "--clients",
            "40",
            "--average",
            "3",
            "--as-of",
            str(AS_OF),
        ]
    )
    main(["bronze", source_dir, lake.root])
    for command in ("silver", "gold", "publish"):
        main([command, lake.root])
    generated_df = synthetic.generate_achats(
        synthetic.generate_clients(spark, 40, AS_OF), 3, AS_OF
    )
    serving_df = lake.read(SERVING, "fact_purchases")
    assert_same_rows(serving_df.select(*ACHAT_COLUMNS), collect_rows(generated_df))

    capsys.readouterr()
    main(["export-json", lake.root, "--endpoints", "kpis"])
    main(
        [
            "dashboard",
            lake.root,
            "--countries",
            "United Kingdom",
            "--start",
            "2025-01-01",
        ]
    )
    stdout = capsys.readouterr().out
    assert "api_time" in stdout and "|    1|United Kingdom|" in stdout

    rebuilt_lake = Lake.open(spark)
    main(["rebuild", source_dir, rebuilt_lake.root])
    assert_same_rows(
        rebuilt_lake.read(GOLD, "kpis"), collect_rows(lake.read(GOLD, "kpis"))
    )

    ingested_lake = Lake.open(spark)
    export_dir = str(tmp_path / "exports")
    main(["ingest", source_dir, ingested_lake.root])
    main(["maintain", ingested_lake.root, "silver/achats"])
    assert len(ingested_lake.read(SILVER, "achats").inputFiles()) == 1
    main(["export-silver", ingested_lake.root, export_dir])
    main(["gold", ingested_lake.root, "--from-csv", export_dir])
    assert_same_rows(
        ingested_lake.read(GOLD, "kpis"), collect_rows(lake.read(GOLD, "kpis"))
    )


def test_cli_lists_and_runs_jobs_by_name(spark, lake, tmp_path, capsys):
    main(["jobs"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
    data_dir = get_data_dir("sf0.001")
    output_path = str(tmp_path / "result")
    main(["run", "gold_kpis", data_dir, "--lake", lake.root, "--output", output_path])
    for stored_df in (spark.read.parquet(output_path), lake.read(GOLD, "kpis")):
        assert_same_rows(stored_df, get_reference_rows(data_dir, "gold_kpis"))
    main(
        [
            "run",
            "backfill_fact_months",
            data_dir,
            "--months",
            "2024-03",
            "--output",
            output_path + "2",
        ]
    )
    rebuilt_months_df = (
        spark.read.parquet(output_path + "2").filter("rebuilt").select("year_month")
    )
    assert collect_rows(rebuilt_months_df) == [("2024-03",)]
