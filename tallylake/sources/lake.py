"""Lake tables at `<root>/<layer>/<name>`, with atomic commits and idempotent retries.

Spark's overwrite mode deletes a table before rewriting it. Here each write goes to a new
`write=<id>` directory instead, and becomes visible only once a small commit file references it:

    gold/agg_daily/write=5f0c.../part-00000.parquet
    gold/agg_daily/_commits/00000001.json

Readers use the latest commit, so they never see a partial write. Writes never delete data; see
`Table.free_replaced` and `Table.unused_paths`. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.joins import lookup_join
from tallylake.operators.rows import project
from tallylake.operators.staging import stage, stage_scope
from tallylake.session import run_in_parallel, new_scratch_folder
from tallylake.sources import files
from tallylake.sources.literal import create_literal_df

log = logging.getLogger(__name__)

SOURCES = "sources"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
SERVING = "serving"
QUARANTINE = "quarantine"
AUDIT = "audit"
EXPORTS = "exports"
MODELS = "models"
WORK = "work"

# Target file size for compaction. Only files smaller than half this size are merged.
TARGET_FILE_BYTES = 128 * 2**20

Transform = Callable[[DataFrame], DataFrame]

_WRITE_PREFIX = "write="
_COMPACTED_PREFIX = f"{_WRITE_PREFIX}compacted-"
_WRITERS_PER_PARTITION = 16

# Names of the write directories created by this process. Cleanup deletes only from these.
_own_writes: set[str] = set()


class MissingTableError(LookupError):
    """Raised when a table has no committed write."""


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict
    partition_by: list[str]
    paths: list[str]
    marks: dict[str, str]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Every write method returns the resulting table snapshot.

    `marks` are idempotency keys, committed together with the data. A write is skipped if the table
    already has them, which makes retries safe.
    """

    spark: SparkSession
    location: str
    marks: Mapping[str, str] = field(default_factory=dict)

    def once(self, job: str, run_id: object) -> Table:
        """Return a handle that writes this table at most once for the given job run."""
        return Table(self.spark, self.location, {**self.marks, job: str(run_id)})

    def exists(self) -> bool:
        """Check whether the table has at least one commit."""
        return self._latest_number() > 0

    def is_done(self) -> bool:
        """Check whether a write with these idempotency keys has already been committed."""
        return bool(self.marks) and self.marks.items() <= self.stored_marks().items()

    def stored_marks(self) -> dict[str, str]:
        """Return the latest committed idempotency key for each job."""
        commit = self._latest()
        return commit.marks if commit else {}

    def partition_columns(self) -> list[str]:
        """Return the table's partition columns."""
        return self._required().partition_by

    def paths(self) -> list[str]:
        """Return the directories and files of the current snapshot, for external readers."""
        return [f"{self.location}/{path}" for path in self._required().paths]

    def unused_paths(self) -> list[str]:
        """Return paths orphaned by replaced or failed writes, safe to delete while no job runs."""
        return [f"{self.location}/{path}" for path in self._unused()]

    def free_replaced(self) -> None:
        """Delete unused paths written by this process, invalidating DataFrames that read them."""
        for path in self._unused():
            if _get_write_dir(path) in _own_writes:
                file_system, hadoop_path = files.resolve_hadoop_path(
                    self.spark, f"{self.location}/{path}"
                )
                file_system.delete(hadoop_path, True)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        commit = self._required()
        return self._scan(commit, commit.paths)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df`, partitioned by `partition_by`."""
        if self.is_done():
            return self.read()
        return self._write(df, self._latest(), [], partition_by)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows without rewriting files. Columns missing from either schema read as null.

        `partition_by` applies only to a new table; an existing table keeps its partitioning.
        """
        commit = self._latest()
        if commit is None or self.is_done():
            return self.replace(df, partition_by)
        return self._write(df, commit, commit.paths, commit.partition_by)

    def adopt(self, source_dir: str, schema: StructType) -> DataFrame:
        """Replace the table by moving in a Parquet directory. A missing one empties the table."""
        paths = (
            [f"{_WRITE_PREFIX}{uuid.uuid4()}"]
            if files.exists(self.spark, source_dir)
            else []
        )
        for path in paths:
            files.move(self.spark, source_dir, f"{self.location}/{path}")
        return self._commit(self._latest(), schema, paths)

    def rewrite(self, affected: Transform, change: Transform) -> DataFrame:
        """Rewrite only the files containing rows selected by `affected` (copy-on-write).

        `change` receives all rows of those files, possibly none, and returns the replacement rows.
        """
        if self.is_done():
            return self.read()
        commit = self._required()
        affected_files = _collect_file_paths(
            affected(self._scan(commit, commit.paths, with_file=True))
        )
        updated_df = change(self._scan(commit, affected_files))
        return self._write(
            updated_df,
            commit,
            self._without(commit.paths, affected_files),
            commit.partition_by,
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the small files in each partition, leaving other files untouched. Idempotent."""
        commit = self._required()
        listing = self.spark.read.load(
            self.paths(), "binaryFile", recursiveFileLookup=True
        )
        with stage_scope():
            bins = stage(_plan_compaction_bins(listing, target_file_bytes))
            if not (small_files := _collect_file_paths(bins)):
                return self.read()
            binned_df = lookup_join(
                self._scan(commit, small_files, with_file=True), bins, ["_file"]
            )
            num_bins = bins.agg(F.max("_bin")).first()[0] + 1
            compacted_df = binned_df.repartitionById(num_bins, "_bin").drop(
                "_file", "_bin"
            )
            retained_paths = self._without(commit.paths, small_files)
            return self._write(
                compacted_df,
                commit,
                retained_paths,
                commit.partition_by,
                compacted=True,
            )

    @property
    def _commits(self) -> str:
        return f"{self.location}/_commits"

    def _commit_file(self, version: int) -> str:
        return f"{self._commits}/{version:08d}.json"

    def _latest_number(self) -> int:
        names = files.list_names(self.spark, self._commits)
        return max(
            (int(n[:8]) for n in names if re.fullmatch(r"[0-9]{8}\.json", n)), default=0
        )

    def _latest(self) -> _Commit | None:
        version = self._latest_number()
        if not version:
            return None
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_file(version)))
        )

    def _required(self) -> _Commit:
        commit = self._latest()
        if commit is None:
            raise MissingTableError(f"No table has been written at {self.location}")
        return commit

    def _unused(self) -> list[str]:
        commit = self._latest()
        write_dirs = [
            n
            for n in files.list_names(self.spark, self.location)
            if n.startswith(_WRITE_PREFIX)
        ]
        return self._without(write_dirs, commit.paths if commit else [])

    def _without(self, paths: Iterable[str], excluded: Collection[str]) -> list[str]:
        """Return the minimal list of paths covering `paths` minus `excluded`.

        Only directories that contain an excluded path are listed.
        """
        excluded = set(excluded)
        ancestor_dirs = {
            path[: sep.start()] for path in excluded for sep in re.finditer("/", path)
        }
        pending, retained_paths = list(paths), []
        while pending:
            path = pending.pop()
            if path in ancestor_dirs:
                names = files.list_names(self.spark, f"{self.location}/{path}")
                pending += [f"{path}/{name}" for name in names if name[0] not in "._"]
            elif path not in excluded:
                retained_paths.append(path)
        return sorted(retained_paths)

    def _scan(
        self, commit: _Commit, paths: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not paths:
            df = create_literal_df(self.spark, [], schema)
            file_path = F.lit("")
        else:
            options = {"basePath": self.location} if commit.partition_by else {}
            reader = self.spark.read.options(**options).schema(schema)
            df = reader.parquet(*[f"{self.location}/{path}" for path in paths])
            file_path = F.col("_metadata.file_path")
        if with_file:
            return project(df.withColumn("_file", file_path), [*schema.names, "_file"])
        return project(df, schema.names) if commit.partition_by else df

    def _write(
        self,
        df: DataFrame,
        last_commit: _Commit | None,
        retained_paths: list[str],
        partition_by: Sequence[str],
        compacted: bool = False,
    ) -> DataFrame:
        schema = (
            _merge_schemas(StructType.fromJson(last_commit.schema), df.schema)
            if retained_paths
            else df.schema
        )
        write_dir = f"{_COMPACTED_PREFIX if compacted else _WRITE_PREFIX}{uuid.uuid4()}"
        if partition_by and not compacted:
            df = _repartition_for_write(df, partition_by)
        _own_writes.add(write_dir)
        df.write.partitionBy(*partition_by).parquet(f"{self.location}/{write_dir}")
        return self._commit(
            last_commit, schema, [*retained_paths, write_dir], partition_by
        )

    def _commit(
        self,
        last_commit: _Commit | None,
        schema: StructType,
        paths: list[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        commit = _Commit(
            number=last_commit.number + 1 if last_commit else 1,
            schema=schema.jsonValue(),
            partition_by=list(partition_by),
            paths=paths,
            marks={**(last_commit.marks if last_commit else {}), **self.marks},
        )
        commit_json = json.dumps(asdict(commit))
        files.create_text(
            self.spark, self._commit_file(commit.number), commit_json, self.location
        )
        return self._scan(commit, commit.paths)


@dataclass(frozen=True)
class Lake:
    """A data lake organized into layers. Layers and tables are created on first write."""

    spark: SparkSession
    root: str
    marks: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Open the lake at `root`, or a new one in the cluster's shared directory."""
        return cls(spark, str(root).rstrip("/") if root else new_scratch_folder(spark))

    def once(self, job: str, run_id: object) -> Lake:
        """Return a handle that writes each table at most once for the given job run."""
        return Lake(self.spark, self.root, {**self.marks, job: str(run_id)})

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", self.marks)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(layer, name).read()


def write_tables(
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    lake: Lake,
    layer: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, str]:
    """Overwrite several tables of a layer in parallel and return their locations.

    A table may be given as a callable, which is skipped if this run has already written the table.
    """

    def write_table(name: str) -> str:
        table = lake.table(layer, name)
        source = tables[name]
        if not table.is_done():
            df = source if isinstance(source, DataFrame) else source()
            table.replace(df, (partition_by or {}).get(name, ()))
        return table.location

    return run_in_parallel(
        lake.spark, {name: partial(write_table, name) for name in tables}
    )


def write_routed_tables(
    df: DataFrame, routes: Sequence[tuple[Table, Column, Sequence[Column]]]
) -> None:
    """Overwrite several tables in a single pass. Each route is `(table, condition, columns)`.

    Each row goes to the first matching route. Columns with the same name must have the same type.
    """
    if all(table.is_done() for table, _, _ in routes):
        return
    schemas = [df.select(*columns).schema for _, _, columns in routes]
    route_cases, column_cases = [], defaultdict(list)
    for route_id, (_, condition, columns) in enumerate(routes):
        route_cases.append(F.when(condition, route_id))
        for name, column in zip(schemas[route_id].names, columns):
            column_cases[name].append(F.when(F.col("route") == route_id, column))
    # Use a generator so the optimizer does not push the routing expression into upstream operators.
    routed_df = df.withColumn("route", F.explode(F.array(F.coalesce(*route_cases))))
    merged_columns = [
        F.coalesce(*cases).alias(name) for name, cases in column_cases.items()
    ]
    staging_dir = f"{routes[0][0].location}/_draft-{uuid.uuid4().hex}"
    routed_df.dropna(subset="route").select("route", *merged_columns).write.partitionBy(
        "route"
    ).parquet(staging_dir)
    for route_id, (table, _, _) in enumerate(routes):
        table.adopt(f"{staging_dir}/route={route_id}", schemas[route_id])


def read_tables(
    lake: Lake, layer: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named tables of a layer (all by default). Missing tables are logged and skipped."""
    if names is None:
        names = files.list_names(lake.spark, f"{lake.root}/{layer}")
    tables = {}
    for name in names:
        try:
            tables[name] = lake.read(layer, name)
        except MissingTableError:
            log.warning("Skipping %s/%s, which has not been written", layer, name)
    return tables


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance each table partition across a few tasks to produce a few large files.

    The key is salted because Spark splits skewed partitions based on compressed size, which
    underestimates partitions with many repeated rows.
    """
    salted_df = df.withColumn(
        "_writer", F.spark_partition_id() % _WRITERS_PER_PARTITION
    )
    return salted_df.hint("rebalance", *partition_by, "_writer").drop("_writer")


def _plan_compaction_bins(listing: DataFrame, target_file_bytes: int) -> DataFrame:
    """Assign each `_file` eligible for compaction to a `_bin`, the index of its output file."""
    partition_window = Window.partitionBy("partition")
    bin_window = Window.partitionBy("partition", "_bin")
    global_window = Window.orderBy("partition", "_bin")
    preceding_bytes = F.sum("length").over(partition_window.orderBy("_file")) - F.col(
        "length"
    )
    # Treat the output of one compaction as a single source, so it is not recompacted on its own.
    source = F.regexp_replace("_file", f"(/{_COMPACTED_PREFIX}[^/]+)/.*", "$1")
    return (
        listing.select(F.col("_metadata.file_path").alias("_file"), "length")
        .filter(2 * F.col("length") < target_file_bytes)
        .withColumn(
            "partition", F.regexp_extract("_file", f".*/{_WRITE_PREFIX}[^/]+(.*)/", 1)
        )
        .withColumn("_bin", F.floor(preceding_bytes / target_file_bytes))
        .withColumn(
            "_is_mixed",
            F.min(source).over(bin_window) != F.max(source).over(bin_window),
        )
        .filter("_is_mixed")
        .select("_file", (F.dense_rank().over(global_window) - 1).alias("_bin"))
    )


def _collect_file_paths(df: DataFrame) -> list[str]:
    return sorted(
        _to_relative_path(file) for (file,) in df.select("_file").distinct().collect()
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for column in incoming:
        if column.name in existing.names:
            old_type = existing[column.name].dataType.simpleString()
            new_type = column.dataType.simpleString()
            if old_type != new_type:
                raise ValueError(
                    f"Column {column.name} is stored as {old_type}, not as {new_type}"
                )
    return StructType(
        [*existing, *[c for c in incoming if c.name not in existing.names]]
    )


def _to_relative_path(file_url: str) -> str:
    return _WRITE_PREFIX + unquote(file_url).rpartition(f"/{_WRITE_PREFIX}")[2]


def _get_write_dir(path: str) -> str:
    return path.partition("/")[0]
