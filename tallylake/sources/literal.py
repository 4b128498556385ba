"""Build small DataFrames from literal values, such as model coefficients."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows of numbers, strings or lists of them.

    Unlike `createDataFrame`, this starts no Python worker and gives the optimizer a known size.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    struct_array = F.array(*structs).cast(ArrayType(schema))
    df = spark.range(1, numPartitions=1).select(F.inline(struct_array))
    return df if structs else df.limit(0)
