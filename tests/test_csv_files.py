"""Tests for CSV reading and writing, using synthetic edge-case strings."""

from __future__ import annotations

import csv
import itertools
from pathlib import Path

import pytest

from tallylake.plans.bronze import run_bronze
from tallylake.plans.silver import run_silver
from tallylake.sources.csv_files import scan_csv, scan_records, with_record_numbers
from tallylake.sources.exports import write_csv
from tallylake.sources.lake import BRONZE, QUARANTINE, SILVER
from tests.support import assert_same_rows, at, collect_rows, settings, table

TEXTS = [None, " x ", "NA", "a,b", '"', '""', "\\", 'a\\"b', "\n", "a\n\nb", "a\r\nb"]
TEXTS += ["#", "é😀", '\x00"', "x\r", "a\nlooks,whole\nb", "\N{BYTE ORDER MARK}"]
RECORDS = list(itertools.product(TEXTS, repeat=2))


def write_csv_file(path, records, line_terminator="\n", encoding="utf-8", header="ab"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows(
            [header, [], *records]
        )


def override_split_size(spark, split_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


@pytest.mark.parametrize("split_bytes", [2**30, 400], ids=["whole", "split"])
def test_scan_preserves_values_and_record_numbers(
    spark, at_either_size, tmp_path, split_bytes
):
    files = {
        "unix.csv": RECORDS,
        "windows.csv": RECORDS[::-1],
        "small.csv": RECORDS[:2],
    }
    write_csv_file(tmp_path / "unix.csv", files["unix.csv"])
    write_csv_file(tmp_path / "windows.csv", files["windows.csv"], "\r\n", "utf-8-sig")
    write_csv_file(tmp_path / "small.csv", files["small.csv"])
    with override_split_size(spark, split_bytes):
        accepted_df, malformed_df = scan_records(spark, str(tmp_path), "ab")
    numbered_df = with_record_numbers(accepted_df).select(
        "source_file", "record_no", "a", "b"
    )
    assert_same_rows(
        [(Path(file).name, *rest) for file, *rest in collect_rows(numbered_df)],
        [
            (name, n, *record)
            for name, rows in files.items()
            for n, record in enumerate(rows, 1)
        ],
    )
    assert malformed_df.isEmpty()


@pytest.mark.parametrize("split_bytes", [2**30, 16], ids=["whole", "split"])
def test_generic_csv_loads_to_silver_and_quarantines_bad_rows(
    spark, lake, tmp_path, split_bytes
):
    lines = [
        '1,"x\r\ny"',
        '2,27" screen',
        "3,12,50",
        '4,"a\nb",c',
        "5",
        "5",
        '6,"open',
        "7,z",
    ]
    (tmp_path / "returns.csv").write_bytes("\r\n".join(["", "n,seq", *lines]).encode())
    (tmp_path / "notes.txt").write_text("no table")
    with override_split_size(spark, split_bytes):
        assert run_bronze(str(tmp_path), lake) == ["returns"]
    expected = [("1", "x\r\ny"), ("2", '27" screen'), ("7", "z"), ("5", None)]
    assert_same_rows(
        lake.read(BRONZE, "returns").select("n", "seq_"), [*expected, expected[-1]]
    )
    quarantined_df = lake.read(QUARANTINE, "returns").select("seq.position", "record")
    assert_same_rows(quarantined_df, [(4, lines[2]), (5, lines[3]), (9, lines[6])])
    run_silver(lake, ["returns"])
    assert_same_rows(lake.read(SILVER, "returns").drop("seq"), expected)


def test_all_files_must_share_a_header_with_the_declared_columns(spark, tmp_path):
    def read_rows(columns):
        return collect_rows(
            scan_records(spark, str(tmp_path), columns).accepted.select(*"ab")
        )

    write_csv_file(
        tmp_path / "first file.csv", ["123"], encoding="utf-8-sig", header="bxa"
    )
    assert read_rows("ab") == [("3", "1")]
    with pytest.raises(ValueError, match="does not conform"):
        read_rows("abc")
    write_csv_file(tmp_path / "second.csv", ["123"], header="abx")
    with pytest.raises(ValueError, match="does not conform"):
        read_rows("ab")


def test_scan_csv_infers_or_applies_schema_and_rejects_extra_fields(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("i,gap,flag,day\n1,NA,true,2025-01-02\n2,3,FALSE,never\n")
    inferred_df = scan_csv(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert collect_rows(inferred_df) == [
        (1, None, True, "2025-01-02"),
        (2, 3.0, False, "never"),
    ]
    declared_df = scan_csv(spark, str(path), "day timestamp_ntz, gap bigint")
    assert collect_rows(declared_df) == [(at("2025-01-02"), None), (None, 3)]
    path.write_text("amount\n12,50\n")
    with pytest.raises(
        ValueError, match="Malformed record in .*table.csv, 1 lines below"
    ):
        scan_csv(spark, str(path))


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    timestamp = at("0001-03-10 02:30:00.000001")
    export_dir = tmp_path / "the export"
    write_csv(spark.range(5), str(export_dir))
    df = table(
        spark, "v string, t timestamp_ntz", [(text, timestamp) for text in TEXTS]
    )
    assert_same_rows(write_csv(df, str(export_dir)), collect_rows(df))
    exported_rows = []
    for path in export_dir.rglob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            exported_rows += [
                (row["v"] or None, at(row["t"])) for row in csv.DictReader(file)
            ]
    assert_same_rows(exported_rows, collect_rows(df))


def test_export_splits_large_partition_at_record_boundaries(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "'a\\nb' AS text")
    exported_df = write_csv(df, str(tmp_path / "export"))
    row_counts = collect_rows(
        exported_df.groupBy("_metadata.file_path").count().select("count")
    )
    assert sorted(row_counts) == [(100_000,), (250_000,), (250_000,)]
    checksum = "bit_xor(xxhash64(id, text))"
    assert collect_rows(exported_df.selectExpr(checksum)) == collect_rows(
        df.selectExpr(checksum)
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.csv").write_text("a\n")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["mine.csv"]
