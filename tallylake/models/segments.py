"""Segment customers using k-means on log-transformed recency, frequency and spend (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.operators.staging import checkpoint
from tallylake.session import run_in_parallel
from tallylake.sources.literal import create_literal_df

FEATURE_COLUMNS = ("recency_days", "purchases", "revenue")
NUM_SEGMENTS = 5

# Number of k-means initializations. The run with the lowest training cost is kept.
_NUM_INITS = 4

# Customers are pre-aggregated on a grid with this many cells per standard deviation.
_CELLS_PER_STDDEV = 20

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def fit_segments(
    customers: DataFrame, k: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return one row per segment with its `centre` and the `means` and `deviations` for scaling.

    k-means runs on the weighted centroids of a fine grid. The cell count grows slowly with the
    customer count, and customers are scanned twice regardless of the number of iterations.
    """
    log_features = [_log_transform(column) for column in FEATURE_COLUMNS]
    scaling_stats = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    )
    means, stddevs = scaling_stats.first()
    if None in means:
        return create_literal_df(customers.sparkSession, [], _MODEL_SCHEMA)

    features = _standardize_features(means, stddevs)
    cells = checkpoint(
        customers.groupBy(
            *[F.floor(feature * _CELLS_PER_STDDEV) for feature in features]
        )
        .agg(
            F.array(*map(F.avg, features)).alias("centroid"),
            F.count("*").alias("buyers"),
        )
        .select(array_to_vector(F.col("centroid")).alias("features"), "buyers")
    )
    centres = sorted(
        _fit_cluster_centres(cells, k, seed), key=lambda centre: centre[::-1]
    )
    rows = [(segment, centre, means, stddevs) for segment, centre in enumerate(centres)]
    return create_literal_df(customers.sparkSession, rows, _MODEL_SCHEMA)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centre. Segments are numbered by ascending spend."""
    segments = sorted(model.collect())
    if not segments:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    features = _standardize_features(segments[0].means, segments[0].deviations)
    distances = F.array(
        *[
            sum((feature - coord) ** 2 for feature, coord in zip(features, row.centre))
            for row in segments
        ]
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest.cast("int"))


def _fit_cluster_centres(cells: DataFrame, k: int, seed: int) -> list[list[float]]:
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k:
        return [cell.features.toArray().tolist() for cell in first_cells]
    k_means = KMeans(k=k, weightCol="buyers", maxIter=100, tol=5e-3)
    fit_tasks = {
        n: partial(k_means.fit, cells, {k_means.seed: seed + n})
        for n in range(_NUM_INITS)
    }
    models = run_in_parallel(cells.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _log_transform(column: str) -> Column:
    return F.log1p(F.greatest(F.col(column), F.lit(0)))


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        or_zero(F.try_divide(_log_transform(column) - mean, F.lit(stddev)))
        for column, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]
