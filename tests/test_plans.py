"""Tests that physical plans prune scans, aggregate before shuffling and avoid Python UDFs."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallylake.jobs import analytics, common, dashboards
from tallylake.operators import star
from tallylake.operators.cleaning import usable_achats
from tallylake.operators.rows import filter_date_range
from tallylake.sources.inputs import read_input
from tests.support import get_data_dir


@pytest.fixture
def plan(spark, capsys):
    """Return a helper that captures the physical plan of `build_df(spark, data_dir)` as text."""

    def explain(build_df):
        df = build_df(spark, get_data_dir("sf0.001"))
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_kpis_scan_only_amount_column(plan):
    assert "ReadSchema: struct<montant:double>" in plan(
        lambda *args: star.kpis(common.read_facts(*args))
    )


def test_date_range_filter_is_pushed_down(plan):
    plan_text = plan(
        lambda *args: filter_date_range(
            common.read_facts(*args), "date", date(2024, 1, 1)
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_achat,2024-01-01", plan_text
    )


def test_country_join_prunes_columns_and_aggregates_before_shuffle(plan):
    plan_text = plan(common.facts_with_country)
    assert "ReadSchema: struct<seq:bigint,id_client:bigint,pays:string>" in plan_text
    assert "partial_min_by" in plan_text and "BroadcastHashJoin" in plan_text


def test_large_dimension_is_salted_instead_of_broadcast(plan, as_if_large, awkward_dir):
    plan_text = plan(lambda spark, _: common.facts_with_country(spark, awkward_dir))
    assert "_salt" in plan_text and "Broadcast" not in plan_text


def test_filters_do_not_reparse_fields(plan):
    plan_text = plan(lambda *args: usable_achats(read_input(*args, "raw_achats")))
    assert not re.search(r"Condition : .*RLIKE", plan_text)


def test_recent_purchases_avoid_global_sort(plan):
    assert "TakeOrderedAndProject" in plan(dashboards.dashboard_default_view)


def test_default_view_plan_scans_purchases_at_most_twice(plan):
    assert (
        len(
            re.findall(
                r"Location: .*lake_achats", plan(dashboards.dashboard_default_view)
            )
        )
        <= 2
    )


def test_revenue_cube_aggregates_before_explode(plan):
    nodes = re.findall(
        r"\(\d+\) (HashAggregate|Generate)", plan(analytics.revenue_cube)
    )
    assert nodes[0] == "HashAggregate"


def test_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 3, Partial", plan(analytics.top_products_per_country_month)
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboards.dashboard_revenue_trend,
        dashboards.dashboard_top_countries,
        dashboards.dashboard_top_products,
        dashboards.dashboard_cross_filtered_kpis,
        analytics.revenue_by_country_at_purchase,
        analytics.products_bought_together,
        analytics.similar_client_names,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan(job)
    )
