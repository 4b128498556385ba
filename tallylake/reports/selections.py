"""Batch computation of dashboard panels for saved filter selections.

A selection has `filter_id`, `start_date`, `end_date`, `countries` and `products`. A null date bound
is open-ended, and a null or empty list disables that filter. Selections are applied through
equi-joins on dates and names, which avoids a cross join with the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero, sum_revenue, sum_or_zero
from tallylake.functions.bits import bit_mask, decode_bitmap_word, word_index
from tallylake.operators.joins import lookup_join
from tallylake.operators.ordered import with_window_columns, row_number
from tallylake.operators.staging import checkpoint, collect_as_literals, stage
from tallylake.operators.star import with_country
from tallylake.reports.dashboard import TOP_PRODUCTS, revenue_desc_order

# Join key for facts with a null date, since null keys never match. Outside the range of real dates.
_NULL_DAY_SENTINEL = -(2**31)


def trend_per_selection(daily: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's revenue per day with sales, numbered in date order."""
    position = F.row_number().over(Window.partitionBy("filter_id").orderBy("date"))
    return _days_in_range(checkpoint(daily), selections).select(
        "filter_id", "date", position.alias("place"), "revenue"
    )


def countries_per_selection(by_country: DataFrame, selections: DataFrame) -> DataFrame:
    """Rank all countries matching each selection by revenue."""
    by_country = checkpoint(by_country.select("pays", "revenue"))
    selected_df = _selected_values(
        by_country, by_country, "pays", selections, "countries"
    )
    ranked_df = with_window_columns(
        selected_df, ["filter_id"], revenue_desc_order("pays"), place=row_number()
    )
    return ranked_df.select("filter_id", "pays", F.col("place").cast("int"), "revenue")


def products_per_selection(
    by_product: DataFrame, selections: DataFrame, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `n` products matching each selection, ranked by revenue."""
    by_product = checkpoint(by_product.select("produit", "revenue"))
    global_top_products = by_product.orderBy(*revenue_desc_order("produit")).limit(n)
    selected_df = _selected_values(
        by_product, global_top_products, "produit", selections, "products"
    )
    rank_window = Window.partitionBy("filter_id").orderBy(
        *revenue_desc_order("produit")
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked_df = selected_df.select("filter_id", "produit", rank, "revenue")
    return ranked_df.filter(F.col("place") <= n)


def kpis_per_selection(
    facts: DataFrame, customers: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute each selection's KPI tiles with its date, country and product filters combined.

    Selections are packed into 64-bit words, one bit each. Every day, country and product gets a
    bitmask of the selections it matches, and a fact's bitmask is the bitwise AND of the three. A
    single pass over the facts then covers all 64 selections, including exact distinct customers.
    """
    selections = selections.withColumns(
        {"word": word_index("filter_id"), "bit": bit_mask("filter_id")}
    )
    days = checkpoint(facts.select("date").distinct())
    facts_with_country = with_country(
        facts.select("id_client", "date", "produit", "montant"), customers
    )
    matched_facts = _with_selection_bitmask(
        facts_with_country, days, selections
    ).filter(F.col("bits") != 0)

    # Two grouping sets: totals per bitmask, and a combined bitmask per customer for distinct counts.
    is_customer_group = F.grouping("id_client") == 0
    subtotals = (
        matched_facts.withColumn("reached", F.col("bits"))
        .groupingSets(
            [["word", "bits"], ["word", "id_client"]], "word", "bits", "id_client"
        )
        .agg(
            F.bit_or("reached").alias("reached"),
            F.when(~is_customer_group, F.sum("montant")).alias("revenue"),
            F.when(~is_customer_group, F.count("*")).alias("rows"),
        )
    )
    per_bitmask = subtotals.groupBy("word", "reached").agg(
        sum_revenue("revenue"),
        sum_or_zero("rows").alias("rows"),
        F.count("id_client").alias("customers"),
    )
    selection_subtotals = per_bitmask.withColumn(
        "filter_id", F.explode(decode_bitmap_word("word", "reached"))
    )
    return (
        selection_subtotals.unionByName(
            selections.select("filter_id"), allowMissingColumns=True
        )
        .groupBy("filter_id")
        .agg(
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero("rows").alias("total_transactions"),
            or_zero(F.try_divide(F.sum("revenue"), F.sum("rows"))).alias(
                "avg_order_value"
            ),
            sum_or_zero("customers").alias("unique_customers"),
        )
    )


def _with_selection_bitmask(
    facts: DataFrame, days: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return one row per fact and `word`, with the bitmask of matching selections in `bits`."""
    day_key = F.coalesce(F.unix_date("date"), F.lit(_NULL_DAY_SENTINEL)).alias("day_no")
    unbounded_selections = selections.filter(
        F.col("start_date").isNull() & F.col("end_date").isNull()
    )
    day_bitmasks = (
        _days_in_range(days, selections)
        .unionByName(unbounded_selections, allowMissingColumns=True)
        .groupBy(day_key, "word")
        .agg(
            F.bit_or("bit").alias("bits"),
            *[
                or_zero(
                    F.bit_or(F.when(_is_unfiltered(filter_column), F.col("bit")))
                ).alias(filter_column)
                for filter_column in ("countries", "products")
            ],
        )
    )
    words = F.collect_list(F.struct("word", "bits", "countries", "products"))
    words_by_day = stage(day_bitmasks.groupBy("day_no").agg(words.alias("words")))
    flagged_df = lookup_join(
        facts.select("*", day_key), words_by_day, ["day_no"], "inner"
    ).select(*facts.columns, F.inline("words"))
    for column, filter_column in (("pays", "countries"), ("produit", "products")):
        value_bitmasks = stage(
            selections.select("word", "bit", F.explode(filter_column).alias(column))
            .groupBy("word", column)
            .agg(F.bit_or("bit").alias("listed"))
        )
        match_bitmask = F.col(filter_column).bitwiseOR(or_zero("listed"))
        flagged_df = lookup_join(flagged_df, value_bitmasks, ["word", column])
        flagged_df = flagged_df.withColumn(
            "bits", F.col("bits").bitwiseAND(match_bitmask)
        ).drop("listed")
    return flagged_df


def _days_in_range(days: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each selection to the days in its date range, using the year as the equi-join key."""
    start = F.col("start_date")
    end = F.col("end_date")
    day = F.col("date")
    days = days.withColumn("year", F.year(day))
    year_bounds = collect_as_literals(
        days.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    )
    first_year = F.greatest(F.year(start), year_bounds["first"])
    last_year = F.least(F.year(end), year_bounds["last"])
    year = F.explode(F.when(first_year <= last_year, F.sequence(first_year, last_year)))
    in_range = day.between(F.coalesce(start, day), F.coalesce(end, day))
    return days.join(selections.withColumn("year", year), "year").filter(in_range)


def _selected_values(
    values_df: DataFrame,
    default_df: DataFrame,
    column: str,
    selections: DataFrame,
    filter_column: str,
) -> DataFrame:
    """Join each selection to the `values_df` rows it lists, or to `default_df` if it lists none."""
    selects_all = _is_unfiltered(filter_column)
    join_key = F.explode(
        F.when(selects_all, F.lit([""])).otherwise(F.array_distinct(filter_column))
    )
    selection_keys = selections.select(
        "filter_id", selects_all.alias("for_all"), join_key.alias("entry")
    )
    lookup_df = values_df.withColumns(
        {"for_all": F.lit(False), "entry": F.col(column)}
    ).union(default_df.withColumns({"for_all": F.lit(True), "entry": F.lit("")}))
    return selection_keys.join(lookup_df, ["for_all", "entry"]).select(
        "filter_id", column, "revenue"
    )


def _is_unfiltered(filter_column: str) -> Column:
    return or_zero(F.array_size(filter_column)) == 0
