"""Identity resolution for customer ids that likely belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import normalize_email, strip
from tallylake.operators.components import find_component_roots
from tallylake.operators.joins import lookup_join, tiled_join
from tallylake.operators.rows import drop_missing
from tallylake.operators.skew import repartition_by_hash
from tallylake.operators.staging import stage, stage_unless_small

# Longer names are hashed in segments to avoid a cost that is quadratic in the name length.
_SEGMENT_LENGTH = 64


def identity_clusters(clients: DataFrame) -> DataFrame:
    """Return the cluster id and cluster size for each customer id.

    Clusters are the connected components of ids linked by shared email addresses. Each id is linked
    only to the smallest id with the same address, so the edge count is linear, not quadratic.
    """
    clients_with_id = drop_missing(clients, ["id_client"])
    emails = clients_with_id.filter(F.col("email").contains("@")).select(
        "id_client", normalize_email("email").alias("email")
    )
    shared_emails = (
        emails.groupBy("email")
        .agg(F.min("id_client").alias("first_id"), F.max("id_client").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    edges = lookup_join(emails, shared_emails, ["email"], "inner").select(
        "id_client", "first_id"
    )
    non_root_members = find_component_roots(edges).toDF("id_client", "cluster_id")
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )

    assignments = lookup_join(
        clients_with_id.select("id_client").distinct(), non_root_members, ["id_client"]
    )
    assignments = assignments.withColumn(
        "cluster_id", F.coalesce("cluster_id", "id_client")
    )
    return lookup_join(assignments, cluster_sizes, ["cluster_id"]).select(
        "id_client",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def similar_names(customers: DataFrame) -> DataFrame:
    """Find pairs of customers in the same country whose names are within Levenshtein distance 1.

    Blocking avoids an all-pairs comparison. Each distinct name is processed once and compared only
    with names that differ in at most one position, so the cost scales with the output size.
    """
    normalized_df = drop_missing(customers, ["pays"]).select(
        "id_client", "pays", F.lower(strip("nom")).alias("name")
    )
    name_id = F.xxhash64("pays", "name")
    customer_names = stage(
        normalized_df.filter(F.col("name") != "").withColumn("name_id", name_id)
    )
    left_df, right_df = (
        customer_names.toDF(*[f"{column}_{side}" for column in customer_names.columns])
        for side in ("one", "other")
    )
    left_candidates = stage_unless_small(
        tiled_join(
            left_df, stage(_find_candidate_name_pairs(customer_names)), ["name_id_one"]
        )
    )
    edit_distance = F.levenshtein("name_one", "name_other", 1)
    is_canonical_pair = (F.col("name_id_one") < F.col("name_id_other")) | (
        F.col("id_client_one") < F.col("id_client_other")
    )
    return (
        tiled_join(left_candidates, right_df, ["name_id_other"])
        .filter(
            is_canonical_pair
            & (F.col("pays_one") == F.col("pays_other"))
            & (edit_distance >= 0)
        )
        .select(
            F.least("id_client_one", "id_client_other").alias("id_client_a"),
            F.greatest("id_client_one", "id_client_other").alias("id_client_b"),
            F.col("pays_one").alias("pays"),
            edit_distance.alias("edits"),
        )
    )


def _find_candidate_name_pairs(customer_names: DataFrame) -> DataFrame:
    """Return ordered pairs of name ids that may be one edit apart.

    A name shared by several customers is also paired with itself.
    """
    names = customer_names.groupBy("name_id", "pays", "name").agg(
        F.count("*").alias("bearers")
    )
    blocking_keys = _build_blocking_keys(repartition_by_hash(names, "name_id"))
    shared_keys = stage(
        blocking_keys.groupBy("pattern")
        .count()
        .filter(F.col("count") > 1)
        .select("pattern")
    )
    blocking_keys = stage(
        lookup_join(blocking_keys, shared_keys, ["pattern"], "left_semi")
    )
    substitution_keys = blocking_keys.filter(F.col("inserted") == 0).select(
        "pattern", F.col("name_id").alias("owner")
    )
    candidate_pairs = tiled_join(substitution_keys, blocking_keys, ["pattern"]).filter(
        F.col("owner") != F.col("name_id")
    )
    return (
        candidate_pairs.select(
            F.least("owner", "name_id"), F.greatest("owner", "name_id")
        )
        .union(names.filter(F.col("bearers") > 1).select("name_id", "name_id"))
        .toDF("name_id_one", "name_id_other")
        .distinct()
    )


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Hash each name with a single wildcard substituted or inserted at each position.

    Two names share a pattern if and only if they are one edit apart. The text outside a segment is
    hashed once and reused for every position in that segment.
    """
    length = F.col("own_length") + F.col("inserted")
    segment_length = F.greatest(F.sqrt(length).cast("int"), F.lit(_SEGMENT_LENGTH))
    start = F.col("start")
    width = F.col("width")
    wildcard_pos = F.col("blank")
    prefix = F.left("name", start)
    suffix = F.right("name", length - start - width)
    segment_parts = F.left("text", wildcard_pos), F.right(
        "text", width - wildcard_pos - 1
    )
    return (
        names.withColumn("own_length", F.length("name"))
        .withColumn("inserted", F.explode(F.lit([0, 1])))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), length - 1, segment_length))
        )
        .withColumn("width", F.least(segment_length, length - start))
        .select(
            "name_id",
            "inserted",
            "width",
            F.xxhash64("pays", length, start, prefix, suffix).alias("outside"),
            F.substr("name", start + 1, width - F.col("inserted")).alias("text"),
        )
        .withColumn("blank", F.explode(F.sequence(F.lit(0), width - 1)))
        .select(
            "name_id",
            "inserted",
            F.xxhash64("outside", wildcard_pos, *segment_parts).alias("pattern"),
        )
    )
