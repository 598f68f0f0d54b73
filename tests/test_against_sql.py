"""Every report with a SQL statement gives the same rows as DuckDB over the same files."""

from __future__ import annotations

import pytest

from ledgerlens.plans import (
    assortment,
    baskets,
    cleaning,
    cube,
    customers,
    exploration,
    operations,
    products,
    quality,
    trends,
)
from tests.conftest import duck_connection, normalise

MODULES = (exploration, trends, customers, products, quality, operations, cube, baskets, cleaning, assortment)
CASES = [(m, name) for m in MODULES for name in m.SQL]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_sql(spark, data_root, folder, module, name):
    path = f"{data_root}/{folder}"
    got = getattr(module, f"{name}_job")(spark, path)
    want = duck_connection(path).execute(module.SQL[name]).fetchall()
    assert normalise(got.collect()) == normalise(want)


ORDERED = {
    "distinct_countries", "customer_age_range", "revenue_by_year", "top_products",
    "bottom_products", "top_customers", "monthly_trend", "mom_growth", "yoy_growth",
    "running_revenue", "seasonality", "weekday_revenue", "customer_ranking",
    "top_products_labelled", "bottom_products_labelled", "subcategory_share",
    "category_monthly_trend", "column_inventory", "table_inventory",
    "customer_cohort_retention", "customer_recency_frequency", "shipping_delay_profile", "late_line_report",
    "return_rate_by_product", "return_rate_by_category", "price_consistency_audit",
    "basket_size_profile", "segment_migration", "product_abc_classes",
}


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] in ORDERED],
                         ids=[n for _, n in CASES if n in ORDERED])
def test_documented_order(spark, data_root, module, name):
    path = f"{data_root}/odd"
    got = [tuple(r) for r in getattr(module, f"{name}_job")(spark, path).collect()]
    want = duck_connection(path).execute(module.SQL[name]).fetchall()
    assert normalise([got[0]]) == normalise([want[0]]) and len(got) == len(want)
    assert normalise(got) == normalise(want)
    assert [normalise([r]) for r in got] == [normalise([r]) for r in want]
