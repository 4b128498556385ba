"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
import threading
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.jobs import sql
from tallylake.operators.skew import HOT_KEY_ROWS_SETTING
from tallylake.schemas import INPUT_SCHEMAS

DATA_KINDS = ["typical", "awkward", "awkward as if large", "empty"]

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "2",
}

at = datetime.fromisoformat


def get_data_dir(scale_factor):
    """Return the input data directory for a scale factor, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffle_sizes(spark):
    """Measure the on-disk size of each shuffle written inside the `with` block.

    Yields a Counter of bytes per shuffle ID, populated only after the block exits.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())
    stop_event = threading.Event()
    file_sizes = {}
    bytes_by_shuffle = Counter()

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def record_file_sizes():
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def poll_file_sizes():
        while not stop_event.wait(0.1):
            record_file_sizes()

    existing_files = list_shuffle_files()
    poll_thread = threading.Thread(target=poll_file_sizes)
    poll_thread.start()
    try:
        yield bytes_by_shuffle
    finally:
        stop_event.set()
        poll_thread.join()
    record_file_sizes()
    for file, size in file_sizes.items():
        bytes_by_shuffle[file.name.split("_")[1]] += size


def create_arrow_table(schema, rows):
    """Create an Arrow table from a Spark DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_inputs(data_dir, **rows_by_table):
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir, table_name):
    """Read the rows of an input table as tuples."""
    return arrow_to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def arrow_to_tuples(arrow_table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_rows(df):
    """Collect the rows of a DataFrame as tuples."""
    return arrow_to_tuples(df.toArrow())


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def get_reference_rows(data_dir, name):
    """Return the rows produced by the reference SQL of a job or view."""
    return run_duckdb_query(data_dir, sql.build_statement(name))[1]


def query_view(data_dir, name, select_sql):
    """Run `select_sql`, which must omit FROM, over a job's or view's SQL and return the rows."""
    return run_duckdb_query(
        data_dir, f"FROM ({sql.build_statement(name)}) {select_sql}"
    )[1]


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(one, other):
    if not (isinstance(one, float) and isinstance(other, (int, float))):
        return one == other
    both_nan = math.isnan(one) and math.isnan(other)
    return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-8)


def _sort_key(row):
    def is_number(value):
        return isinstance(value, (int, float)) and not math.isnan(value)

    return [(0, round(v, 4), "") if is_number(v) else (1, 0, repr(v)) for v in row]
