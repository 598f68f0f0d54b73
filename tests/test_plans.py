"""Shape of the physical plans: no Python in the hot path, no all-rows window task."""

from __future__ import annotations

import pytest

from ledgerlens.plans import customers, exploration, products, quality, trends
from ledgerlens.sources import read_star

REPORTS = {**exploration.REPORTS, **trends.REPORTS, **customers.REPORTS, **products.REPORTS}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, data_root):
    return read_star(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("name", list(REPORTS))
def test_no_python_evaluation(star, name):
    report, tables = REPORTS[name]
    plan = plan_of(report(*(star if t == "star" else getattr(star, t) for t in tables)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_ranking_takes_top_rows_before_ranking(star):
    plan = plan_of(customers.customer_ranking(star.sales, star.customers))
    assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan


def test_filters_reach_the_scan(star):
    plan = trends.monthly_trend(star.sales)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


def test_scan_reads_only_needed_columns(star):
    plan = plan_of(exploration.revenue_by_year(star.sales))
    assert "ReadSchema: struct<order_number:string,order_date:date,sales_amount:bigint>" in plan


def test_sketch_kpis_use_no_exact_distinct(star):
    plan = quality.overall_kpis_approx(star.sales)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_headline_distinct_counts_do_not_copy_lines(star):
    plan = exploration.overall_kpis(star.sales)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
    assert plan.count("scalar-subquery") == 3


@pytest.mark.parametrize("report", [trends.monthly_trend, trends.yearly_trend])
def test_period_distinct_counts_do_not_copy_lines(star, report):
    plan = report(star.sales)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
