"""Forecast daily revenue by country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero, sum_revenue, sum_or_zero
from tallylake.functions.times import day_literal
from tallylake.operators.rows import drop_missing, filter_date_range
from tallylake.operators.staging import checkpoint, collect_as_literals
from tallylake.reports.revenue import DAYS_TO_YEAR_AGO

FORECAST_DAYS = 28

# Lookback windows for the overall revenue level and each country's share of it.
_LEVEL_DAYS = 28
_SHARE_DAYS = 91

# The seasonal factor, estimated from the same period last year, is clamped to these bounds.
_SEASONAL_FACTOR_BOUNDS = (0.5, 2.0)


def forecast_country_revenue(
    facts: DataFrame, cut_off: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual revenue per country for `horizon_days` starting at the cut-off.

    The forecast is the product of the recent overall level, last year's seasonal factor, a weekday
    factor and the country's share. Only the share is estimated per country, as most have too few
    sales to estimate yearly or weekly seasonality. Levels use medians and shares weight all days
    equally, which limits the influence of outlier days without excluding them.
    """
    age, revenue = F.col("age"), F.col("revenue")
    country_facts = filter_date_range(
        drop_missing(facts, ["pays"]),
        "date_achat",
        end=cut_off + timedelta(horizon_days - 1),
    )
    daily = checkpoint(country_facts.groupBy("pays", "date").agg(sum_revenue()))
    daily = daily.withColumn("age", F.datediff(day_literal(cut_off), "date"))
    history = daily.filter(age > 0)
    overall = collect_as_literals(_overall_weekday_pattern(history, horizon_days))

    daily_share = F.try_divide(
        F.abs(revenue), F.sum(F.abs(revenue)).over(Window.partitionBy("age"))
    )
    recent_share_sum = sum_or_zero(F.when(age <= _SHARE_DAYS, F.col("share_of_day")))
    country_shares = (
        history.withColumn("share_of_day", daily_share)
        .groupBy("pays")
        .agg(
            or_zero(F.try_divide(recent_share_sum, overall["recent_days"])).alias(
                "share"
            )
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(1 - horizon_days))))
    )
    weekday_factor = F.get(
        F.array(*[overall[f"weekday_{n}"] for n in range(7)]), F.pmod(age, F.lit(7))
    )
    forecast = F.col("share") * overall["level"] * weekday_factor
    return country_shares.join(daily, ["pays", "age"], "left").select(
        "pays",
        F.date_sub(day_literal(cut_off), age).alias("date"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
        or_zero(revenue).alias("actual_revenue"),
    )


def _overall_weekday_pattern(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return one row with the revenue level and weekday factors across all countries.

    Days with no sales are treated as closures and excluded instead of counting as zero.
    """
    age, revenue = F.col("age"), F.col("revenue")

    def weekday_medians(min_age: int, max_age: int) -> list[Column]:
        in_range = age.between(min_age, max_age)
        return [F.median(F.when(in_range & (age % 7 == n), revenue)) for n in range(7)]

    def estimate_level(min_age: int, max_age: int) -> Column:
        medians = weekday_medians(min_age, max_age)
        return F.try_divide(
            sum(map(or_zero, medians)), F.size(F.array_compact(F.array(*medians)))
        )

    year = DAYS_TO_YEAR_AGO
    seasonal_factor = F.try_divide(
        estimate_level(year - horizon_days + 1, year),
        estimate_level(year + 1, year + _LEVEL_DAYS),
    )
    low, high = map(F.lit, _SEASONAL_FACTOR_BOUNDS)
    seasonal_factor = F.least(
        F.greatest(F.coalesce(seasonal_factor, F.lit(1.0)), low), high
    )
    level = F.coalesce(estimate_level(1, _LEVEL_DAYS), estimate_level(1, _SHARE_DAYS))
    factors = [
        F.try_divide(median, estimate_level(1, year))
        for median in weekday_medians(1, year)
    ]
    weekday_columns = [factor.alias(f"weekday_{n}") for n, factor in enumerate(factors)]
    return (
        history.groupBy("age")
        .agg(sum_revenue("revenue"))
        .agg(
            (level * seasonal_factor).alias("level"),
            F.count_if(age <= _SHARE_DAYS).alias("recent_days"),
            *weekday_columns,
        )
    )
