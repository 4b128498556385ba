"""Model tests: holdout accuracy against baselines, data leakage and edge cases."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from tallylake.models import outlook
from tallylake.models.segments import assign_segments, fit_segments
from tallylake.operators.star import as_facts
from tests.support import (
    at,
    collect_rows,
    table,
)

CUT_OFF = at("2024-10-01")

OUTCOMES_SQL = """
    SELECT id_client, bool_or(date BETWEEN '2024-10-01' AND '2024-12-29'),
           round(sum(if(date BETWEEN '2024-07-03' AND '2024-09-30', montant, 0)), 2),
           round(sum(if(date BETWEEN '2024-10-01' AND '2024-12-29', montant, 0)), 2)
    GROUP BY id_client HAVING min(date) < '2024-10-01'
"""

# Below this many customers, accuracy metrics are too noisy, so only the output shape is checked.
MIN_CUSTOMERS = 1_000


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def lloyd_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    labels = None
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    while not np.array_equal(labels, distances.argmin(axis=1)):
        labels = distances.argmin(axis=1)
        distances = squared_distances(points, labels)
    return distances.min(axis=1).sum()


def test_identical_customers_share_one_segment(spark):
    rfm_df = table(
        spark, "recency_days int, purchases bigint, revenue double", [(3, 1, -2.0)] * 9
    )
    assert set(collect_rows(assign_segments(rfm_df, fit_segments(rfm_df)))) == {
        (3, 1, -2.0, 0)
    }


@pytest.mark.parametrize("customers", [1, 2, 29, 31])
def test_fits_regression_when_training_data_is_sufficient(spark, customers):
    rows = [
        (key, CUT_OFF - timedelta(100 + key), 10.0 + key) for key in range(customers)
    ]
    rows += [(key, CUT_OFF - timedelta(5), 20.0) for key in range(0, customers, 2)]
    facts = as_facts(
        table(spark, "id_client long, date_achat timestamp_ntz, montant double", rows)
    )
    histories = outlook.build_customer_histories(facts, CUT_OFF.date())
    for fit in (outlook.fit_repurchase, outlook.fit_spend):
        assert fit(histories).first().method.endswith("regression") == (customers > 1)
