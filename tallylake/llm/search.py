"""Exact top-k search by inner product, with block-at-a-time pruning.

The index follows Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max
Pruning" (2024). Vectors are sorted by id and split into blocks. Each block stores per-term minima
and maxima, which bound its scores, and a forward index of the weights. A query scans a shard's
blocks in descending order of upper bound and stops once a bound falls below its k-th best score.
Pruning is most effective when weights are sparse and vectors with nearby ids are similar.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.llm.arrays import flatten_list_array
from tallylake.operators.ordered import with_window_columns, row_number
from tallylake.operators.skew import repartition_by_hash
from tallylake.operators.staging import stage

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_QUERIES_PER_TASK, _QUERIES_AT_ONCE = 4_096, 256
# The inner product of two vectors within this squared norm fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if it is not finite."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def build_block_index(
    vectors: DataFrame, block_rows: int = 64, shard_rows: int = 16_384
) -> DataFrame:
    """Index the integer `weights` arrays by `vec_id`, returning one row per block.

    Rows with a null id, array or weight are dropped, as are vectors with an L2 norm above 2^31,
    whose scores could overflow. Duplicate rows are removed and short arrays are treated as
    zero-padded. Other columns are ignored.
    """

    def reduce_elementwise(reducer: Callable[..., Column]) -> Column:
        def merge(acc: Column, row: Column) -> Column:
            return F.zip_with(acc, row, lambda a, b: reducer(or_zero(a), or_zero(b)))

        return F.aggregate("forward", F.get("forward", 0), merge)

    valid_vectors = _filter_valid_vectors(vectors)
    block_vectors = F.sort_array(F.collect_list(F.struct("vec_id", "weights")))
    # Assign blocks round-robin so each shard spans the id range and finds a high k-th score early.
    shard = (F.col("block") % _compute_partition_count(valid_vectors, shard_rows)).cast(
        "int"
    )
    return stage(
        with_window_columns(
            valid_vectors, [], ["vec_id", "weights"], place=row_number()
        )
        .groupBy(F.floor((F.col("place") - 1) / block_rows).alias("block"))
        .agg(
            block_vectors["vec_id"].alias("ids"),
            block_vectors["weights"].alias("forward"),
        )
        .withColumns(
            {
                "maxima": reduce_elementwise(F.greatest),
                "minima": reduce_elementwise(F.least),
                "shard": shard,
            }
        )
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` indexed vectors.

    Queries use the same schema and filtering as the input to `build_block_index`. Queries with the
    same id share one result list, and ties go to the smaller `vec_id`. An empty index or query
    table returns no rows. Each task searches one shard for one query group and emits up to `k`
    rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = _filter_valid_vectors(queries)
    n_groups = F.lit(_compute_partition_count(query_df, _QUERIES_PER_TASK))
    query_df = query_df.withColumn(
        "group", F.pmod(F.xxhash64("vec_id", "weights"), n_groups).cast("int")
    )
    group_keys = ["shard", "group"]
    block_df = repartition_by_hash(
        index.withColumn("group", _explode_partition_ids(query_df, "group")),
        *group_keys,
    )
    query_df = repartition_by_hash(
        query_df.withColumn("shard", _explode_partition_ids(index, "shard")),
        *group_keys,
    )
    hits = (
        block_df.groupBy(*group_keys)
        .cogroup(query_df.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, query_group: _search_shard(
                shard, query_group, k, skip_own_id
            ),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search_blocks(
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    forward: np.ndarray,
    ids: np.ndarray,
    term_bounds: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, int]:
    """Return the top `k` sort keys per query and the total number of query-block pairs scored.

    `forward` has shape (blocks, rows, terms), and `ids` has one entry per non-padding row. A sort
    key is `score * slots.size - slot`, which ranks by score and then by id; `-inf` means no result.
    """
    n_blocks, block_rows, _ = forward.shape
    slots = np.arange(n_blocks * block_rows).reshape(n_blocks, block_rows)
    maxima, minima = term_bounds
    upper_bounds = np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    upper_bounds = upper_bounds * slots.size - slots[:, 0]
    scan_order = np.argsort(-upper_bounds, axis=1)
    top_k = np.full((len(queries), k), -np.inf, queries.dtype)
    active = np.arange(len(queries))
    n_visited = 0
    n_scored = 0

    # Double the block batch size each round so queries that need the same block score it together.
    while n_visited < n_blocks:
        batch = scan_order[active, n_visited : 2 * n_visited + 1]
        is_candidate = upper_bounds[active[:, None], batch] > top_k[active].min(
            axis=1, keepdims=True
        )
        sort_keys = np.full((*batch.shape, block_rows), -np.inf, queries.dtype)
        for block in np.unique(batch[is_candidate]):
            rows, cols = np.nonzero(is_candidate & (batch == block))
            block_ids = ids[block * block_rows :][:block_rows]
            scores = queries[active[rows]] @ forward[block, : len(block_ids)].T
            scores = scores * slots.size - slots[block, : len(block_ids)]
            if query_ids is not None:
                scores[query_ids[active[rows], None] == block_ids] = -np.inf
            sort_keys[rows, cols, : len(block_ids)] = scores
        candidates = np.hstack(
            [top_k[active], sort_keys.reshape(len(active), batch.shape[1] * block_rows)]
        )
        top_k[active] = np.partition(candidates, -k, axis=1)[:, -k:]
        active = active[is_candidate[:, -1]]
        n_visited = 2 * n_visited + 1
        n_scored += int(is_candidate.sum())
    return top_k, n_scored


def _search_shard(
    shard: pa.Table, query_group: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(shard) or not len(query_group):
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("block")
    ids, id_offsets = flatten_list_array(shard["ids"].combine_chunks())
    maxima, minima = (
        _to_matrix(shard[name].combine_chunks()) for name in ("maxima", "minima")
    )
    forward = _to_matrix(shard["forward"].combine_chunks().flatten())
    queries = _to_matrix(query_group["weights"].combine_chunks(), forward.shape[1])
    n_slots = len(shard) * int(id_offsets[1])
    forward = np.pad(forward, ((0, n_slots - len(forward)), (0, 0)))

    # float64 represents integers exactly up to 2^53. Fall back to Python integers beyond that.
    score_bound = int(np.abs(forward).max()) * int(np.abs(queries).sum(axis=1).max())
    dtype = np.float64 if (score_bound + 1) * n_slots < 2**53 else object
    forward = forward.reshape(len(shard), id_offsets[1], -1).astype(dtype)
    term_bounds = maxima.astype(dtype), minima.astype(dtype)

    hits = []
    for start in range(0, len(query_group), _QUERIES_AT_ONCE):
        query_slice = slice(start, start + _QUERIES_AT_ONCE)
        query_ids = query_group["vec_id"][query_slice].to_numpy()
        excluded_ids = query_ids if skip_own_id else None
        top_k, _ = search_blocks(
            queries[query_slice].astype(dtype),
            excluded_ids,
            forward,
            ids,
            term_bounds,
            k,
        )
        rows, cols = np.nonzero(top_k > -np.inf)
        slot = -top_k[rows, cols] % n_slots
        scores = (top_k[rows, cols] + slot) // n_slots
        columns = [query_ids[rows], ids[slot.astype(np.int64)], scores.astype(np.int64)]
        hits.append(pa.table(columns, schema=_HITS_SCHEMA))
    return pa.concat_tables(hits)


def _to_matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to `width` (default: longest list)."""
    values, offsets = flatten_list_array(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return stage(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")
        )
        .filter(F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))
        .distinct()
    )


def _compute_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def _explode_partition_ids(df: DataFrame, partition_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.lit(df.agg(F.max(partition_col)).first()[0] or 0))
    )
