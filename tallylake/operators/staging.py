"""Staging of intermediate results in the shared folder, and input size estimation.

Nothing is cached on executors, so losing an executor only affects its running tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.session import new_scratch_folder, get_shared_folder
from tallylake.sources.files import resolve_hadoop_path

_stage_scope: ContextVar[ExitStack | None] = ContextVar("stage_scope", default=None)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint `df` as Parquet, giving later steps column pruning and accurate size statistics.

    Each call writes to a new folder, deleted when the application or the `stage_scope` exits.
    """
    return _stage_in_scope(_stage_scope.get(), df, compression)


def stage_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df` and delete any intermediate results it staged."""
    outer_scope = _stage_scope.get()
    with stage_scope():
        return _stage_in_scope(outer_scope, build_df())


def stage_fixed_point(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until convergence, deleting each iteration's output once the next is staged."""
    iteration_scope = ExitStack()
    current_df = _stage_in_scope(iteration_scope, initial_df)
    while not has_converged(current_df):
        with iteration_scope.pop_all(), stage_scope():
            current_df = _stage_in_scope(iteration_scope, step(current_df))
    if outer_scope := _stage_scope.get():
        outer_scope.push(iteration_scope)
    return current_df


@contextmanager
def stage_scope() -> Iterator[None]:
    """Open a scope whose staged data is deleted on exit."""
    with ExitStack() as scope:
        scope.callback(_stage_scope.reset, _stage_scope.set(scope))
        yield


def collect_as_literals(df: DataFrame) -> dict[str, Column]:
    """Collect a single-row aggregate as literal columns for use in other plans without a join.

    Values are collected as strings to preserve numeric precision and avoid converting timestamps
    to the local time zone.
    """
    [row] = df.select(*[F.col(name).cast("string") for name in df.columns]).collect()
    return {
        field.name: F.lit(row[field.name]).cast(field.dataType) for field in df.schema
    }


def is_small(df: DataFrame, parts: int = 1) -> bool:
    """Check whether the input size of `df`, divided by `parts`, is within the broadcast threshold.

    This uses only file sizes and triggers no Spark job. The input size bounds `df` itself as long
    as no transformation multiplies rows. A source of unknown size is treated as large.
    """
    return (
        source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold() * parts
    )


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the files `df` reads, or a very large value if a size is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)


def stage_unless_small(df: DataFrame) -> DataFrame:
    """Stage `df` if its input is large, since the result may be small; otherwise leave it lazy."""
    return df if is_small(df) else stage(df)


def _stage_in_scope(
    scope: ExitStack | None, df: DataFrame, compression: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    staging_dir = new_scratch_folder(spark)
    df.write.parquet(staging_dir, mode="errorifexists", compression=compression)
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(staging_path)
    if scope is not None:
        scope.callback(file_system.cancelDeleteOnExit, staging_path)
        scope.callback(file_system.delete, staging_path, True)
    return spark.read.schema(df.schema).parquet(staging_dir)
