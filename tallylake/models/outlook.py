"""Predict each customer's repurchase probability and spend over the next 90 days.

Both models train on a snapshot taken one horizon before the cut-off, where the labels are already
known. This prevents leakage from data on or after the actual cut-off.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import sum_revenue, round_to_cents, sum_or_zero
from tallylake.functions.times import day_literal
from tallylake.operators.staging import checkpoint
from tallylake.reports.customers import dated_purchases
from tallylake.sources.literal import create_literal_df

HORIZON_DAYS = 90

# Number of lookback periods used for features, each as long as the horizon.
_NUM_PERIODS = 4

# The models cap daily spend at this multiple of the customer's median, so an outlier such as a
# duplicate load cannot dominate a fit or a forecast.
MAX_DAY_WEIGHT = 30.0

_INTERCEPT = "intercept"


def build_customer_histories(
    facts: DataFrame, cut_off: date, max_day_weight: float = MAX_DAY_WEIGHT
) -> DataFrame:
    """Build customer snapshots at the cut-off and, for training, one horizon earlier (`rehearsal`).

    `visits_<n>` and the capped `spend_<n>` cover the n-th lookback period, with 0 as the prediction
    period. `bought` and the two revenue columns are unadjusted. Outlier days are never excluded.
    """
    day = F.col("date")
    age = F.col("age")
    period = F.col("period")
    training_cut_off = day_literal(cut_off - timedelta(HORIZON_DAYS))
    as_of_date = F.when(F.col("rehearsal"), training_cut_off).otherwise(
        day_literal(cut_off)
    )
    # There is one row per customer per day, so the date range bounds the window partition size.
    abs_revenue = F.nullif(F.abs(round_to_cents("revenue")), F.lit(0))
    median_revenue = F.percentile(F.when(day < day_literal(cut_off), abs_revenue), 0.5)
    revenue_cap = max_day_weight * median_revenue.over(Window.partitionBy("id_client"))
    weight = F.least(F.lit(1), revenue_cap / abs_revenue)

    def sum_period(n: int, amount_col: str) -> Column:
        return round_to_cents(sum_or_zero(F.when(period == n, F.col(amount_col))))

    return checkpoint(
        dated_purchases(facts)
        .groupBy("id_client", "date")
        .agg(sum_revenue())
        .withColumn("weighted", F.col("revenue") * weight)
        .withColumn("rehearsal", F.explode(F.lit([True, False])))
        .withColumn("age", F.datediff(as_of_date, day))
        .withColumn("period", F.ceil(age / HORIZON_DAYS))
        .groupBy("id_client", "rehearsal")
        .agg(
            F.min(F.when(age > 0, age)).alias("recency"),
            F.max(age).alias("tenure"),
            F.count_if(age > 0).alias("visits"),
            *[
                F.count_if(period == n).alias(f"visits_{n}")
                for n in range(_NUM_PERIODS + 1)
            ],
            *[
                sum_period(n, "weighted").alias(f"spend_{n}")
                for n in range(_NUM_PERIODS + 1)
            ],
            F.bool_or(period == 0).alias("bought"),
            sum_period(1, "revenue").alias("previous_revenue"),
            sum_period(0, "revenue").alias("actual_revenue"),
        )
        .filter(F.col("tenure") > 0)
    )


def fit_repurchase(histories: DataFrame) -> DataFrame:
    """Fit a logistic regression for repurchase and return rows of `feature`, `weight` and `method`.

    Falls back to the base rate unless both classes are present, and records this in `method`.
    """
    examples = histories.filter("rehearsal")
    num_examples, num_buyers = examples.agg(F.count("*"), F.count_if("bought")).first()
    if num_buyers in (0, num_examples):
        odds = (num_buyers + 1) / (num_examples - num_buyers + 1)
        return _coefficients_to_df(histories, {_INTERCEPT: math.log(odds)}, "base rate")
    return _fit_regression(
        examples, _repurchase_features(), F.col("bought"), F.lit(1.0), "binomial"
    )


def predict_repurchase(histories: DataFrame, model: DataFrame) -> DataFrame:
    """Return each customer's repurchase `probability` and the actual outcome, `bought`."""
    return histories.filter(~F.col("rehearsal")).select(
        "id_client", _repurchase_probability(model), "bought"
    )


def fit_spend(histories: DataFrame) -> DataFrame:
    """Fit a linear regression for future spend and return rows of `feature`, `weight` and `method`.

    Variance grows with spend, so examples are weighted by inverse past spend to stop a few large
    accounts from dominating the fit. Falls back to the last period's spend if the label has no
    variance, and records this in `method`.
    """
    examples = histories.filter("rehearsal")
    past_spend = sum(_past_spend_features().values())
    mean_past_spend, label_stddev = examples.agg(
        F.avg(past_spend), F.stddev("spend_0")
    ).first()
    if not label_stddev:
        return _coefficients_to_df(histories, {"spend_1": 1.0}, "last period")
    weight = 1 / (0.1 + past_spend / (mean_past_spend or 1))
    return _fit_regression(
        examples, _spend_features(), F.col("spend_0"), weight, "gaussian"
    )


def predict_spend(histories: DataFrame, model: DataFrame) -> DataFrame:
    """Return each customer's previous-period, predicted and actual revenue."""
    return histories.filter(~F.col("rehearsal")).select(
        "id_client", "previous_revenue", _predicted_revenue(model), "actual_revenue"
    )


def score_customers(
    facts: DataFrame, cut_off: date, repurchase_model: DataFrame, spend_model: DataFrame
) -> DataFrame:
    """Score customers at a new cut-off using stored models that include their training `cut_off`.

    The models are not refitted. `is_new` flags customers with no purchases at training time.
    """
    days_since_fit = (cut_off - repurchase_model.first().cut_off).days
    return (
        build_customer_histories(facts, cut_off)
        .filter(~F.col("rehearsal"))
        .select(
            "id_client",
            (F.col("tenure") <= days_since_fit).alias("is_new"),
            _repurchase_probability(repurchase_model),
            "bought",
            "previous_revenue",
            _predicted_revenue(spend_model),
            "actual_revenue",
        )
    )


def _repurchase_probability(model: DataFrame) -> Column:
    return (1 / (1 + F.exp(-_linear_predictor(_repurchase_features(), model)))).alias(
        "probability"
    )


def _predicted_revenue(model: DataFrame) -> Column:
    predicted = F.greatest(_linear_predictor(_spend_features(), model), F.lit(0.0))
    return predicted.alias("predicted_revenue")


def _repurchase_features() -> dict[str, Column]:
    count_columns = [
        "recency",
        "tenure",
        "visits",
        *[f"visits_{n + 1}" for n in range(_NUM_PERIODS)],
    ]
    return {name: F.log1p(name) for name in count_columns} | {
        "missed_visits": F.log1p(_missed_visits())
    }


def _spend_features() -> dict[str, Column]:
    observed_periods = F.least(
        F.greatest(F.col("tenure") / HORIZON_DAYS, F.lit(1)), F.lit(_NUM_PERIODS)
    )
    mean_spend = sum(_past_spend_features().values()) / observed_periods
    activity_score = 1 / (1 + (_missed_visits() / 3) ** 2)
    return _past_spend_features() | {
        "still_active": activity_score,
        "usual_spend": mean_spend * activity_score,
    }


def _past_spend_features() -> dict[str, Column]:
    names = [f"spend_{n + 1}" for n in range(_NUM_PERIODS)]
    return {name: F.greatest(F.col(name), F.lit(0.0)) for name in names}


def _missed_visits() -> Column:
    """Return the expected number of visits since the last one, at the customer's past frequency."""
    active_days = F.col("tenure") - F.col("recency") + HORIZON_DAYS
    return F.col("recency") * F.col("visits") / active_days


def _fit_regression(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column,
    family: str,
) -> DataFrame:
    training_df = examples.select(
        array_to_vector(F.array(*features.values())).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3
    )
    model = regression.fit(training_df)
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return _coefficients_to_df(
        examples, {_INTERCEPT: model.intercept, **coefficients}, f"{family} regression"
    )


def _coefficients_to_df(
    df: DataFrame, coefficients: Mapping[str, float], method: str
) -> DataFrame:
    model_df = create_literal_df(
        df.sparkSession, coefficients.items(), "feature string, weight double"
    )
    return model_df.withColumn("method", F.lit(method))


def _linear_predictor(features: Mapping[str, Column], model: DataFrame) -> Column:
    terms = {_INTERCEPT: F.lit(1.0), **features}
    return sum(terms[row.feature] * row.weight for row in sorted(model.collect()))
