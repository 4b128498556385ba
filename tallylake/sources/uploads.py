"""Read and parse uploaded CSV objects, stored as one row per file, each with its own header.

Spark's CSV reader applies one schema to all files. Uploads have different schemas, so they are
split into records and fields with regular expressions, and columns are resolved by name per file.
Arrays are exploded with the outer variants: for a plain explode, Spark infers a filter on the
array size and would parse each string a second time to evaluate it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.csv_text import RECORD, split_fields, strip_byte_order_mark
from tallylake.functions.text import null_if_missing
from tallylake.functions.times import to_utc_ntz
from tallylake.operators.joins import lookup_join
from tallylake.operators.keyed import latest_per_key
from tallylake.operators.ordered import with_window_columns, row_number
from tallylake.operators.rows import drop_missing, with_columns_evaluated_once
from tallylake.operators.skew import repartition_by_hash
from tallylake.schemas import ACHATS, CLIENTS
from tallylake.sources.files import qualify_path

OTHER_FEED = "other"

# Large uploads are distributed across tasks in blocks of this many records.
RECORDS_PER_BLOCK = 10_000

# Maximum total number of columns across all tables in one directory.
MAX_COLUMNS = 100_000


def read_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recursively read CSV files as uploads, assigning `file_id` in modification time order.

    Each file is loaded as a single value, so this suits many files of moderate size. For feeds with
    a fixed schema and files of any size, use `tallylake.sources.csv_files.scan_records`.
    """
    files = spark.read.load(
        source_dir,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]",
    )
    metadata = files.select("path", to_utc_ntz("modificationTime").alias("uploaded_at"))
    metadata_with_ids = with_window_columns(
        metadata, [], ["uploaded_at", "path"], file_id=row_number()
    )
    return lookup_join(files, metadata_with_ids, ["path"]).select(
        "file_id",
        F.substr("path", F.lit(len(qualify_path(spark, source_dir)) + 2)).alias(
            "object_name"
        ),
        "uploaded_at",
        F.col("content").cast("string").alias("csv_text"),
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per object, ranking on metadata to avoid shuffling file content."""
    metadata = uploads.select("object_name", "uploaded_at", "file_id")
    latest = latest_per_key(metadata, ["object_name"], ["uploaded_at", "file_id"])
    return lookup_join(uploads, latest.select("file_id"), ["file_id"], "left_semi")


def infer_feed() -> Column:
    """Infer the feed from the object name, trying `clients`, then `achats`, else `other`."""
    object_name = F.col("object_name")
    return (
        F.when(object_name.rlike("(?i)client"), CLIENTS)
        .when(object_name.rlike("(?i)achat"), ACHATS)
        .otherwise(OTHER_FEED)
    )


def parse_upload_headers(uploads: DataFrame) -> DataFrame:
    """Return `file_id`, `feed` and `header` for each upload. An empty file has an empty header."""
    first_record = F.regexp_extract(strip_byte_order_mark("csv_text"), RECORD, 0)
    raw_headers = uploads.select(
        "file_id", infer_feed().alias("feed"), first_record.alias("header")
    )
    return with_columns_evaluated_once(
        raw_headers, {"header": _parse_header(F.col("header"))}
    )


def parse_upload_records(
    uploads: DataFrame,
    block_records: int = RECORDS_PER_BLOCK,
    feed: Column | None = None,
) -> DataFrame:
    """Parse uploads into one row per CSV record.

    The output columns are `file_id`, `feed`, `header`, `record_no`, `fields` and `malformed`.
    Empty fields are null, and short records are null-padded to the header length. A record with
    more fields than the header is malformed. A file without records is retained as one row whose
    last three columns are null. Pass `feed` to override `infer_feed`.
    """
    return parse_blocks(split_uploads_into_blocks(uploads, block_records, feed))


def split_uploads_into_blocks(
    uploads: DataFrame,
    block_records: int = RECORDS_PER_BLOCK,
    feed: Column | None = None,
) -> DataFrame:
    """Split uploads into blocks of raw records and repartition to avoid skew from large files."""
    records = F.regexp_extract_all(strip_byte_order_mark("csv_text"), F.lit(RECORD), 0)
    feed = infer_feed() if feed is None else feed
    files = uploads.select("file_id", feed.alias("feed"), records.alias("records"))
    last_record_no = F.greatest(F.size("records") - 1, F.lit(1))

    def build_block(first_record_no: Column) -> Column:
        raw_records = F.slice("records", first_record_no + 1, block_records)
        return F.struct(first_record_no.alias("first_no"), raw_records.alias("block"))

    blocks = F.transform(
        F.sequence(F.lit(1), last_record_no, F.lit(block_records)), build_block
    )
    header = _parse_header(F.get("records", 0))
    file_blocks = files.select(
        "file_id", "feed", header.alias("header"), blocks.alias("blocks")
    )
    return repartition_by_hash(
        file_blocks.select("*", F.inline_outer("blocks")).drop("blocks"),
        "file_id",
        "first_no",
    )


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse blocks into rows as described in `parse_upload_records`, preserving extra columns."""
    file_columns = blocks.drop("first_no", "block").columns
    raw_records = blocks.select(
        "*", F.posexplode_outer("block").alias("offset", "record")
    ).drop("block")
    padded_fields = F.zip_with(
        split_fields("record"), "header", lambda value, _: F.when(value != "", value)
    )
    return with_columns_evaluated_once(raw_records, {"fields": padded_fields}).select(
        *file_columns,
        (F.col("first_no") + F.col("offset")).cast("bigint").alias("record_no"),
        "fields",
        (F.array_size("fields") > F.array_size("header")).alias("malformed"),
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode each record into one row per header column.

    Adds `column_no`, `column_name`, `value` and `counts`. Missing values are null. `counts` is true
    only for cells of well-formed records; the other rows are kept to preserve the file's columns.
    """
    cells = records.select(
        "*", F.posexplode_outer("header").alias("offset", "column_name")
    )
    value = null_if_missing(F.get("fields", F.col("offset")))
    return drop_missing(cells, ["offset"]).withColumns(
        {
            "column_no": F.col("offset") + 1,
            "value": F.when(is_well_formed(), value),
            "counts": is_well_formed(),
        }
    )


def get_columns_by_feed(records: DataFrame) -> dict[str, list[str]]:
    """Return each feed's distinct column names, ordered by their earliest header position."""
    column_positions = (
        records.select("feed", "header")
        .distinct()
        .select("feed", F.posexplode("header").alias("place", "name"))
        .groupBy("feed", "name")
        .agg(F.min("place").alias("place"))
        .select("feed", "place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_positions) > MAX_COLUMNS:
        raise ValueError(f"The uploads have more than {MAX_COLUMNS} different columns")
    columns = defaultdict(list)
    for feed, _, name in sorted(column_positions):
        columns[feed].append(name)
    return dict(columns)


def is_well_formed() -> Column:
    """Return whether a `parse_upload_records` row contains a record that is not malformed."""
    return F.col("malformed").eqNullSafe(False)


def has_columns(expected_columns: Sequence[str]) -> Column:
    """Return whether the header contains all expected columns."""
    return _count_in_header(expected_columns) == len(expected_columns)


def field_named(name: str) -> Column:
    """Return the record's value for column `name`, or null if it is not in the header."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias(
        name
    )


def extract_extra_fields(expected_columns: Sequence[str]) -> Column:
    """Return `name=value` for each non-null field outside `expected_columns`, in header order."""
    entries = F.zip_with(
        "header",
        "fields",
        lambda name, value: F.when(
            ~name.isin(*expected_columns), F.concat(name, F.lit("="), value)
        ),
    )
    has_extra_columns = F.size("header") > _count_in_header(expected_columns)
    return F.when(has_extra_columns, F.array_compact(entries)).otherwise(F.array())


def _count_in_header(names: Sequence[str]) -> Column:
    return sum(F.array_contains("header", name).cast("int") for name in names)


def _parse_header(record: Column) -> Column:
    return F.when(record != "", split_fields(record)).otherwise(
        F.array().cast("array<string>")
    )
