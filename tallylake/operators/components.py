"""Connected components of a graph with nodes of any orderable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.operators.staging import (
    source_bytes,
    stage_fixed_point,
    stage_unless_small,
)
from tallylake.session import get_shuffle_partitions

_TARGET_FILE_BYTES = 4 * 2**20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns, one per endpoint. Large-star and small-star steps alternate until
    every component is a star around its smallest node, following Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Each iteration halves a chain's length, the edge
    count never grows, and no node's adjacency list is ever collected in one place.
    """
    src, dst = edges.columns
    links = stage_fixed_point(
        _orient_edges(edges, src, dst).distinct(), _run_star_iteration, _has_converged
    )
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _run_star_iteration(links: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration.

    The edge count never grows, so a small graph can be repartitioned into fewer output files.
    """
    updated_links = _small_star(_large_star(links))
    num_files = source_bytes(links) // _TARGET_FILE_BYTES + 1
    return (
        updated_links.repartition(num_files)
        if num_files < get_shuffle_partitions(links.sparkSession)
        else updated_links
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        links, _smallest_neighbours(links).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    links = stage_unless_small(links)
    joined_df = lookup_join(links, _smallest_neighbours(links), ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
