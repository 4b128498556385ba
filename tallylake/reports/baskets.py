"""Market basket analysis of same-day purchases.

A basket is the set of products one customer bought on one day; pairs are formed within a basket.
To handle skew, large baskets are distributed across the cluster with a tiled self-join, restricted
to products that appear in more than one large basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.operators.joins import TILE_ROWS, lookup_join, tiled_join
from tallylake.operators.rows import drop_missing
from tallylake.operators.staging import stage, stage_unless_small

_BASKET_KEY = ["id_client", "date"]
_ITEM_KEY = [*_BASKET_KEY, "produit"]


def product_affinities(facts: DataFrame, skew_threshold: int = TILE_ROWS) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    items = stage(drop_missing(facts, _ITEM_KEY).select(*_ITEM_KEY).distinct())
    baskets = items.groupBy(*_BASKET_KEY).agg(
        (F.count("*") > skew_threshold).alias("crowded")
    )
    total_baskets, has_skew = baskets.agg(_basket_count(), F.bool_or("crowded")).first()
    frequent_products = stage(
        items.groupBy("produit").agg(_basket_count()).filter(F.col("baskets") > 1)
    )
    candidates = lookup_join(items, frequent_products, ["produit"], "left_semi")
    if has_skew:
        pairs = _count_pairs_with_skew(
            candidates, baskets.filter("crowded"), skew_threshold
        )
    else:
        pairs = _count_pairs(
            _alias_product(candidates, "a").join(
                _alias_product(candidates, "b"), _BASKET_KEY
            )
        )

    pairs = pairs.filter(F.col("baskets") > 1)
    for side in "ab":
        join_key = f"produit_{side}"
        pairs = lookup_join(
            pairs, frequent_products.toDF(join_key, f"baskets_{side}"), [join_key]
        )
    lift = F.col("baskets") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    return pairs.select(
        "produit_a",
        "produit_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _count_pairs_with_skew(
    items: DataFrame, large_baskets: DataFrame, tile_rows: int
) -> DataFrame:
    """Count product pairs without generating every pair in an isolated large basket.

    Counts are exact for all pairs that can co-occur in two baskets. If a product appears in only
    one large basket, its pairs must also occur in a regular basket to qualify. That item is
    excluded from the self-join and added back through a lookup for the pairs found elsewhere.
    """
    large_basket_items = stage(
        lookup_join(items, large_baskets, _BASKET_KEY, "left_semi")
    )
    singleton_items = stage(
        large_basket_items.groupBy("produit")
        .agg(_basket_count(), *[F.min(name).alias(name) for name in _BASKET_KEY])
        .filter(F.col("baskets") == 1)
    )
    candidates = lookup_join(items, singleton_items, _ITEM_KEY, "left_anti")
    pairs = _count_pairs(
        tiled_join(
            _alias_product(candidates, "a"),
            _alias_product(candidates, "b"),
            _BASKET_KEY,
            tile_rows,
        )
    )

    pairs = stage_unless_small(pairs)
    for side in "ab":
        basket_lookup = singleton_items.select("produit", F.struct(*_BASKET_KEY)).toDF(
            f"produit_{side}", f"lone_{side}"
        )
        pairs = lookup_join(pairs, basket_lookup, [f"produit_{side}"])
    other_product = F.when(F.col("lone_a").isNull(), F.col("produit_a")).otherwise(
        F.col("produit_b")
    )
    probe_df = pairs.withColumns(
        {"produit": other_product, "lone": F.coalesce("lone_a", "lone_b")}
    )
    item_lookup = large_basket_items.withColumn("met", F.lit(1))
    return lookup_join(probe_df.select("*", "lone.*"), item_lookup, _ITEM_KEY).select(
        "produit_a", "produit_b", (F.col("baskets") + or_zero("met")).alias("baskets")
    )


def _count_pairs(joined_df: DataFrame) -> DataFrame:
    canonical_pairs = joined_df.filter(F.col("produit_a") < F.col("produit_b"))
    return canonical_pairs.groupBy("produit_a", "produit_b").agg(_basket_count())


def _alias_product(items: DataFrame, side: str) -> DataFrame:
    return items.withColumnRenamed("produit", f"produit_{side}")


def _basket_count() -> Column:
    return F.count("*").alias("baskets")
