"""Totals that must agree across reports, and results that must not depend on layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import customers, exploration, products, quality, trends
from ledgerlens.sources import read_star, star_from_frames
from tests.conftest import normalise


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_star(spark, f"{data_root}/odd")


def test_revenue_reconciles(spark, odd):
    rows = {r.report_name: r for r in quality.kpi_reconciliation(odd.sales, odd.customers, odd.products).collect()}
    undated = odd.sales.where(F.col("order_date").isNull()).agg(F.sum("sales_amount")).first()[0] or 0
    for name, row in rows.items():
        expected = undated if name in ("monthly_trend", "category_monthly_trend") else 0
        assert row.difference == expected, name


def test_running_total_ends_at_monthly_total(odd):
    last = trends.running_revenue(odd.sales).collect()[-1].running_total_revenue
    monthly = trends.monthly_trend(odd.sales).agg(F.sum("total_revenue")).first()[0]
    assert last == monthly


@pytest.mark.parametrize(
    "report,column",
    [
        (customers.country_share, "revenue_share_pct"),
        (customers.gender_share, "revenue_share_pct"),
        (customers.segment_summary, "revenue_share_pct"),
    ],
)
def test_shares_sum_to_hundred(odd, report, column):
    total = report(odd.sales, odd.customers).agg(F.sum(column)).first()[0]
    assert abs(total - 100) < 0.05


def test_product_shares_sum_to_hundred(odd):
    for df in (products.category_share(odd.sales, odd.products),
               products.product_line_performance(odd.sales, odd.products)):
        assert abs(df.agg(F.sum("revenue_share_pct")).first()[0] - 100) < 0.05
    within = products.subcategory_share(odd.sales, odd.products).groupBy("category").agg(
        F.sum("revenue_share_within_category_pct").alias("s")).collect()
    assert all(abs(r.s - 100) < 0.05 for r in within)


def test_results_do_not_depend_on_partitioning(spark, odd):
    shuffled = star_from_frames(
        odd.sales.repartition(13), odd.customers.repartition(3), odd.products.repartition(2)
    )
    for report, tables in [
        (customers.customer_overview, ("sales", "customers")),
        (products.product_overview, ("sales", "products")),
        (exploration.overall_kpis, ("sales",)),
    ]:
        a = report(*(getattr(odd, t) for t in tables)).collect()
        b = report(*(getattr(shuffled, t) for t in tables)).collect()
        assert normalise(a) == normalise(b)


def test_sketched_counts_are_close(odd):
    exact = exploration.overall_kpis(odd.sales).first()
    approx = quality.overall_kpis_approx(odd.sales).first()
    for e, a in [(exact.total_orders, approx.approx_orders),
                 (exact.total_customers, approx.approx_customers),
                 (exact.total_products, approx.approx_products)]:
        assert (a == e) if e < 100 else abs(a - e) <= 0.05 * e
    assert (exact.total_revenue, exact.avg_unit_price) == (approx.total_revenue, approx.avg_unit_price)
    monthly = trends.monthly_trend(odd.sales).collect()
    sketched = quality.monthly_trend_approx(odd.sales).collect()
    assert len(monthly) == len(sketched)
    for m, s in zip(monthly, sketched):
        assert (m.order_year, m.order_month, m.total_revenue) == (s.order_year, s.order_month, s.total_revenue)
        assert abs(s.approx_orders - m.total_orders) <= 0.05 * m.total_orders
        assert abs(s.approx_customers - m.total_customers) <= 0.05 * m.total_customers
