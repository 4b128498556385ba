"""Exact Jaccard similarity self-join that exploits relations between sets.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

- Index-level skipping. Each token's posting list is split into blocks by set size and sorted by
  position. If a block's first entry fails the position filter, the probe skips the whole block.
- Answer-level skipping. A set that is highly similar to another, its leader, is stored as a delta
  against it. Its overlaps are derived from the leader's instead of being recomputed.

A leader and its followers form a cluster (the `family` column). Its members are already connected,
so when only connected components are needed, the cost of a large group of near-duplicates is
roughly linear instead of quadratic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import flatten_list_array, parent_indices
from tallylake.llm.documents import KEY_COLUMNS, filter_repeated_values
from tallylake.operators.joins import lookup_join
from tallylake.operators.skew import repartition_by_hash
from tallylake.operators.staging import stage, stage_result

_BLOCK_ENTRIES = 64
# Members are compared in tiles of about this many tokens, counting a fixed overhead per member.
_TILE_TOKENS, _MEMBER_TOKENS = 8_192, 16


def find_spanning_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return key pairs with the same connected components as the Jaccard graph at `threshold`.

    `sets` must be staged and contain each set's unique `KEY_COLUMNS` and distinct `tokens`.
    """
    members, clusters, pairs = _build_candidate_clusters(sets, threshold)
    edges = members.select("id", "family").union(
        pairs.filter(F.col("of_leaders") >= 0).select("family", "other")
    )
    unresolved_pairs = pairs.filter(F.col("of_leaders") < 0)
    if unresolved_pairs.isEmpty():
        return edges
    member_edges = _derive_member_edges(
        unresolved_pairs, clusters, members, threshold, one_is_enough=True
    )
    return edges.union(member_edges.select("id", "other_id"))


def find_all_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each pair meeting `threshold` once, as `id` < `other_id` with their `jaccard`."""
    members, clusters, pairs = _build_candidate_clusters(sets, threshold)
    self_pairs = clusters.select("family", "family", F.size("tokens"))
    pairs = pairs.select("family", "other", "overlap").union(self_pairs)
    return _derive_member_edges(
        pairs, clusters, members, threshold, one_is_enough=False
    )


def _build_candidate_clusters(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members, their clusters, and the cluster pairs that may share an edge."""
    sorted_sets = stage_result(lambda: _sort_tokens_by_frequency(sets, threshold))
    members = stage_result(lambda: _assign_leader_clusters(sorted_sets, threshold))
    clusters = stage(_summarize_clusters(sorted_sets, members, threshold))
    overlap = F.col("overlap")
    gains = F.col("one.gain") + F.col("two.gain")
    leader_margin = _jaccard_margin(
        overlap, F.col("one.size") + F.col("two.size"), threshold
    )
    pairs = stage(
        _find_candidate_pairs(members, threshold)
        .join(clusters.select("family", F.struct("*").alias("one")), "family")
        .join(
            clusters.select(F.col("family").alias("other"), F.struct("*").alias("two")),
            "other",
        )
        .withColumn("overlap", F.size(F.array_intersect("one.tokens", "two.tokens")))
        .filter(_jaccard_margin(overlap, 0, threshold) + gains >= 0)
        .select("family", "other", "overlap", leader_margin.alias("of_leaders"))
    )
    return members, clusters, pairs


def _jaccard_margin(
    overlap: Column | np.ndarray,
    size_sum: Column | np.ndarray | int,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Return a margin that is non-negative if and only if Jaccard similarity meets `threshold`."""
    overlap = overlap.cast("long") if isinstance(overlap, Column) else overlap
    return (
        overlap * (threshold.denominator + threshold.numerator)
        - size_sum * threshold.numerator
    )


def _sort_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's `size` and the `tokens` it shares with others, sorted by corpus frequency.

    Sets with too few shared tokens to meet the threshold are dropped.
    """
    tokens = sets.select(*KEY_COLUMNS, "size", F.explode("tokens").alias("token"))
    return (
        filter_repeated_values(tokens, "token")
        .groupBy(*KEY_COLUMNS, "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token")))["token"].alias(
                "tokens"
            ),
            (F.sum(F.log("frequency")) / F.col("size")).alias("centrality"),
        )
        .filter(F.size("tokens") / F.col("size") >= float(threshold))
        .select(F.struct(*KEY_COLUMNS).alias("id"), "size", "tokens", "centrality")
    )


def _assign_leader_clusters(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's leader id (`family`) and the tokens `added` and `removed` relative to it.

    Sets are bucketed by min-hash, and the most central set in each bucket is a candidate leader.
    Each set is assigned to its most central candidate that meets the threshold, or to itself if
    there is none. The assignment affects only the cost of the join.
    """
    # Take minima over the rarer tokens so boilerplate shared by unrelated sets cannot dominate.
    min_hashes = [
        F.array_min(F.slice("tokens", 1, F.ceil(F.size("tokens") / divisor)))
        for divisor in (2, 5)
    ]
    buckets = sets.select(
        "id",
        "centrality",
        F.explode(F.array(*min_hashes, F.array_max("tokens"))).alias("ballot"),
    )
    candidates = buckets.groupBy("ballot").agg(
        F.max(F.struct("centrality", "id")).alias("nominee")
    )
    leaders = sets.select(F.col("id").alias("family"), F.struct("*").alias("leader"))
    delta = F.struct(
        "family",
        F.array_except("tokens", "leader.tokens").alias("added"),
        F.array_except("leader.tokens", "tokens").alias("removed"),
    )
    overlap = F.size(F.array_intersect("tokens", "leader.tokens"))
    followers = (
        lookup_join(buckets, candidates, ["ballot"])
        .select("id", F.col("nominee.id").alias("family"))
        .filter(F.col("id") != F.col("family"))
        .distinct()
        .join(sets, "id")
        .join(leaders, "family")
        .filter(
            _jaccard_margin(overlap, F.col("size") + F.col("leader.size"), threshold)
            >= 0
        )
        .groupBy("id")
        .agg(
            F.max_by(delta, F.struct("leader.centrality", "family")).alias("difference")
        )
    )
    return sets.join(followers, "id", "left").select(
        "id",
        "size",
        "tokens",
        F.coalesce("difference.family", "id").alias("family"),
        *[
            F.coalesce(f"difference.{field}", F.array()).alias(field)
            for field in ("added", "removed")
        ],
    )


def _summarize_clusters(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each cluster's leader set, maximum member margin `gain`, and number of `tiles`."""
    weight = F.size("added") + F.size("removed") + _MEMBER_TOKENS
    summaries = members.groupBy("family").agg(
        F.max(_jaccard_margin(F.size("added"), F.col("size"), threshold)).alias("gain"),
        F.ceil(F.sum(weight) / _TILE_TOKENS).alias("tiles"),
    )
    return sets.select(F.col("id").alias("family"), "size", "tokens").join(
        summaries, "family"
    )


def _find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cluster pairs with members that pass the prefix, length and position filters.

    A token's position is stored as `rest`, the length of the suffix that starts at it. The larger
    set of each pair probes the inverted index for the smaller one.
    """
    prefix_length = F.size("tokens") - F.floor(F.col("size") * float(threshold)) + 1
    probes = stage(
        members.select(
            "*", F.posexplode(F.slice("tokens", 1, prefix_length)).alias("at", "token")
        )
        .groupBy("token", "size", "family")
        .agg(F.max(F.size("tokens") - F.col("at")).alias("rest"))
    )
    position_window = Window.partitionBy("token", "size").orderBy(
        F.desc("rest"), "family"
    )
    entry = F.struct(F.col("rest").alias("other_rest"), F.col("family").alias("other"))
    blocks = stage(
        probes.filter(_jaccard_margin(F.col("rest"), 2 * F.col("size"), threshold) >= 0)
        .withColumn(
            "block", F.ceil(F.row_number().over(position_window) / _BLOCK_ENTRIES)
        )
        .groupBy("token", F.col("size").alias("other_size"), "block")
        .agg(
            F.max("rest").alias("head_rest"),
            F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
        )
    )

    def passes_position_filter(suffix_col: str) -> Column:
        return (
            _jaccard_margin(
                F.col(suffix_col), F.col("size") + F.col("other_size"), threshold
            )
            >= 0
        )

    return (
        probes.join(blocks, "token")
        .filter(F.col("other_size") <= F.col("size"))
        .filter(passes_position_filter("rest") & passes_position_filter("head_rest"))
        .select("family", "size", "other_size", F.inline("entries"))
        .filter(
            passes_position_filter("other_rest") & (F.col("family") != F.col("other"))
        )
        .select(F.least("family", "other"), F.greatest("family", "other"))
        .toDF("family", "other")
        .distinct()
    )


def _derive_member_edges(
    pairs: DataFrame,
    clusters: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    one_is_enough: bool,
) -> DataFrame:
    """Return member edges for each cluster pair, at most one per tile pair if `one_is_enough`."""
    cluster_ids = pairs.select(
        F.explode(F.array("family", "other")).alias("family")
    ).distinct()
    clusters = stage(clusters.join(cluster_ids, "family"))
    tiles = stage(
        members.join(clusters.select("family", "tiles"), "family")
        .groupBy("family", F.pmod(F.xxhash64("id"), "tiles").alias("number"))
        .agg(
            F.collect_list(F.struct("id", "size", "added", "removed")).alias("members")
        )
        .join(clusters, "family")
        .select("family", F.struct("number", "tokens", "members").alias("one"))
    )
    tile_pairs = pairs.join(tiles, "family").join(tiles.toDF("other", "two"), "other")
    key_type = members.schema["id"].dataType.simpleString()
    edges = repartition_by_hash(
        tile_pairs, "family", "other", "one.number", "two.number"
    ).mapInArrow(
        partial(_find_tile_edges, threshold, one_is_enough),
        f"one {key_type}, two {key_type}, jaccard double, is_within boolean",
    )
    return edges.filter(~F.col("is_within") | (F.col("one") < F.col("two"))).select(
        F.least("one", "two").alias("id"),
        F.greatest("one", "two").alias("other_id"),
        "jaccard",
    )


def _find_tile_edges(
    threshold: Fraction, one_is_enough: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_pair in (
        tile_pair for batch in batches for tile_pair in batch.to_struct_array()
    ):
        left = _Tile(tile_pair["one"])
        right = _Tile(tile_pair["two"])
        overlaps = _compute_member_overlaps(tile_pair["overlap"].as_py(), left, right)
        size_sums = np.add.outer(left.sizes, right.sizes)
        matches = np.argwhere(_jaccard_margin(overlaps, size_sums, threshold) >= 0)
        rows, columns = (matches[:1] if one_is_enough else matches).T
        if len(rows):
            yield pa.record_batch(
                {
                    "one": left.ids.take(rows),
                    "two": right.ids.take(columns),
                    "jaccard": overlaps[rows, columns]
                    / (size_sums - overlaps)[rows, columns],
                    "is_within": np.full(
                        len(rows), tile_pair["family"] == tile_pair["other"]
                    ),
                }
            )


class _Tile:
    """Sparse deltas from a leader: member `rows[i]` adds or removes `tokens[i]` per `signs[i]`."""

    def __init__(self, tile: pa.StructScalar):
        self.ids, sizes, added, removed = tile["members"].values.flatten()
        (added, added_offsets), (removed, removed_offsets) = flatten_list_array(
            added
        ), flatten_list_array(removed)
        self.leader = tile["tokens"].values.to_numpy()
        self.sizes = sizes.to_numpy()
        self.tokens = np.append(added, removed)
        self.rows = np.append(
            parent_indices(added_offsets), parent_indices(removed_offsets)
        )
        self.signs = np.repeat([1.0, -1.0], [len(added), len(removed)])

    def changes_within(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.signs * np.isin(self.tokens, tokens), len(self.sizes)
        )

    def changes_at(self, tokens: np.ndarray) -> np.ndarray:
        mask = np.isin(self.tokens, tokens)
        matrix = np.zeros((len(self.sizes), len(tokens)))
        matrix[self.rows[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return matrix


def _compute_member_overlaps(leader_overlap: int, one: _Tile, two: _Tile) -> np.ndarray:
    """Compute member overlaps as dot(leader + delta, leader + delta), reusing `leader_overlap`."""
    member_leader_overlaps = leader_overlap + one.changes_within(two.leader)
    overlaps = np.add.outer(member_leader_overlaps, two.changes_within(one.leader))
    shared_delta_tokens = np.intersect1d(one.tokens, two.tokens)
    for start in range(0, len(shared_delta_tokens), _TILE_TOKENS):
        tokens = shared_delta_tokens[start : start + _TILE_TOKENS]
        overlaps = overlaps + one.changes_at(tokens) @ two.changes_at(tokens).T
    return overlaps
