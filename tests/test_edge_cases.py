"""Reports over a small hand-made star, against answers worked out by hand.

The star (see ``conftest``) has a NULL order number, NULL and unknown keys, two
same-name products, namesake customers, a NULL quantity, a zero amount, a missing
birthdate and gaps between months, so each expected value below pins one rule.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens.plans import customers as C
from ledgerlens.plans import exploration as E
from ledgerlens.plans import products as P
from ledgerlens.plans import trends as T

D = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_age_range_truncates_the_mean(edge):
    assert rows(E.customer_age_range(edge.customers)) == [(24, 67, 38)]


def test_order_date_range_counts_month_boundaries(edge):
    assert rows(E.order_date_range(edge.sales)) == [(D(2023, 1, 31), D(2024, 1, 1), 12)]


def test_null_audit(edge):
    assert rows(E.null_audit(edge.sales)) == [(1, 0, 1, 1, 1, 1)]


def test_null_audit_of_empty_table_is_null(spark, edge):
    assert rows(E.null_audit(edge.sales.limit(0))) == [(None,) * 6]


def test_overall_kpis_use_fact_keys(edge):
    assert rows(E.overall_kpis(edge.sales)) == [(8, 5, 6, 7102, 11, 761)]


def test_revenue_by_year_keeps_undated_lines_first(edge):
    assert rows(E.revenue_by_year(edge.sales)) == [(None, 70, 1), (2023, 4502, 5), (2024, 2530, 2)]


def test_bottom_products_put_null_revenue_lowest(edge):
    assert rows(E.bottom_products(edge.sales, edge.products)) == [
        ("Bell", None), ("Hook", 0), (None, 70), ("Lamp", 1032), ("Desk", 6000)
    ]


def test_top_customers_merge_namesakes(edge):
    assert rows(E.top_customers(edge.sales, edge.customers)) == [
        ("Ada Stone", "DE", 6002), ("Ben ", "US", 1000), (" ", None, 100)
    ]


def test_mom_growth_counts_rows_and_guards_zero(edge):
    got = [r.mom_growth_pct for r in T.mom_growth(edge.sales).collect()]
    assert got == [None, -100.0, None, 100.2, -50.05, 406.0]


def test_yoy_growth_needs_twelve_rows(edge):
    assert all(r.same_month_last_year is None for r in T.yoy_growth(edge.sales).collect())


def test_running_revenue(edge):
    got = T.running_revenue(edge.sales).collect()
    assert [r.running_total_revenue for r in got] == [2501, 2501, 3001, 4002, 4502, 7032]
    assert [r.moving_avg_7day for r in got] == [2501, 1250, 1000, 1000, 900, 1172]


def test_customer_segments(edge):
    got = {r.customer_key: (r.lifespan_months, r.total_revenue, r.customer_segment)
           for r in C.customer_segments(edge.sales, edge.customers).collect()}
    assert got == {
        1: (12, 5001, "VIP"),
        3: (6, 1001, "Regular"),
        2: (6, 1000, "New"),
        None: (0, 100, "New"),
    }


def test_segment_summary(edge):
    assert rows(C.segment_summary(edge.sales, edge.customers)) == [
        ("VIP", 1, 5001, 70.42), ("New", 1, 1100, 15.49), ("Regular", 1, 1001, 14.09)
    ]


def test_segment_thresholds_are_parameters(edge):
    got = rows(C.segment_summary(edge.sales, edge.customers, vip=(0, 0), regular=(0, 0)))
    assert [r[0] for r in got] == ["VIP"]


def test_age_groups(edge):
    assert rows(C.age_group_revenue(edge.sales, edge.customers)) == [
        ("25 - 34", 1, 5001, 1667.0), ("65+", 1, 1000, 500.0)
    ]


def test_buyer_retention(edge):
    assert rows(C.buyer_retention(edge.sales)) == [
        ("Repeat Buyer", 3, 60.0), ("One-time Buyer", 2, 40.0), ("Loyal Buyer", 0, 0.0)
    ]


def test_customer_overview_unmatched_row(edge):
    got = {r.customer_key: r for r in C.customer_overview(edge.sales, edge.customers).collect()}
    assert set(got) == {1, 2, 3, None}
    null_row = got[None]
    assert null_row.customer_name == " " and null_row.total_orders == 2
    assert null_row.total_revenue == 100 and null_row.customer_lifespan_months == 0
    assert got[1].age == 25 and got[1].total_orders == 2 and got[1].avg_order_value == 1667.0


def test_customer_ranking_ranks_null_key_group(edge):
    got = rows(C.customer_ranking(edge.sales, edge.customers, n=3))
    assert [(r[0], r[3], r[5]) for r in got] == [(1, 5001, 1), (3, 1001, 2), (2, 1000, 3)]


def test_top_bottom_products_keep_each_pair_once(edge):
    got = rows(P.top_bottom_products(edge.sales, edge.products))
    assert len(got) == 5 and {r[3] for r in got} == {"Top 5"}
    assert [r[2] for r in got] == [6000, 1032, 70, 0, None]


def test_product_vs_average(edge):
    got = {r.product_key: r for r in P.product_vs_average(edge.sales, edge.products).collect()}
    assert {r.overall_avg_revenue for r in got.values()} == {1420}
    assert [k for k, r in got.items() if r.performance_vs_avg == "Above Average"] == [10]
    assert got[14].total_revenue is None and got[14].performance_vs_avg == "Below Average"


def test_product_margin_bands(edge):
    got = {r.product_key: (r.profit_margin_pct, r.margin_category)
           for r in P.product_margin(edge.sales, edge.products).collect()}
    assert got[10] == (50.0, "High Margin")
    assert got[11] == (20.0, "Medium Margin")
    for key in (12, 13, 14, None):
        assert got[key] == (None, "Low Margin")


def test_margin_band_uses_unrounded_ratio(spark):
    from tests.conftest import make_star

    # Revenue 25,000 and profit 12,499: 49.996 % shows as 50.00 but is Medium.
    star = make_star(
        spark,
        sales=[("1", 1, 1, D(2024, 1, 1), 25000, 1, 25000)],
        products=[(1, "Item", "Cat", "Sub", "A", 12501)],
    )
    (row,) = P.product_margin(star.sales, star.products).collect()
    assert (row.profit_margin_pct, row.margin_category) == (50.0, "Medium Margin")


def test_zero_total_gives_null_share(spark):
    from tests.conftest import make_star

    star = make_star(
        spark,
        sales=[("1", 10, 1, D(2024, 1, 1), 5, 1, 5), ("2", 10, 2, D(2024, 1, 2), -5, -1, 5)],
    )
    got = rows(C.country_share(star.sales, star.customers))
    assert sorted(got, key=repr) == sorted([("DE", 1, 5, None), ("US", 1, -5, None)], key=repr)


def test_top_list_breaks_ties_by_name(spark):
    from tests.conftest import make_star

    star = make_star(
        spark,
        sales=[(str(i), k, 1, D(2024, 1, 1), 100, 1, 100) for i, k in enumerate([13, 14, 15, 10, 11, 12])],
    )
    got = rows(E.top_products(star.sales, star.products, n=3))
    assert got == [("Desk", 200), ("Bell", 100), ("Hook", 100)]


def test_fourteen_months_with_a_gap(spark):
    from tests.conftest import make_star

    months = [(2023, m) for m in range(1, 13)] + [(2024, 1), (2024, 3)]
    sales = [(str(i), 10, 1, D(y, m, 15), 100 + i, 1, 100) for i, (y, m) in enumerate(months)]
    star = make_star(spark, sales=sales)
    got = T.yoy_growth(star.sales).collect()
    assert len(got) == 14
    # The 13th row (Jan 2024) compares with Jan 2023, the 14th (Mar 2024) with Feb 2023.
    assert (got[12].same_month_last_year, got[13].same_month_last_year) == (100, 101)


def test_repeated_dimension_key_multiplies_revenue(spark):
    from tests.conftest import EDGE_CUSTOMERS, make_star

    star = make_star(spark, customers=EDGE_CUSTOMERS + [EDGE_CUSTOMERS[1]])
    got = dict(rows(C.revenue_by_marital_status(star.sales, star.customers).select(
        "marital_status", "total_revenue")))
    assert got["Single"] == 2 * 1000 + 1001


def test_empty_inputs(spark):
    from tests.conftest import make_star

    star = make_star(spark, sales=[])
    assert rows(E.overall_kpis(star.sales)) == [(0, 0, 0, None, None, None)]
    assert rows(C.segment_summary(star.sales, star.customers)) == []
    assert rows(P.product_margin(star.sales, star.products)) == []
    assert rows(T.running_revenue(star.sales)) == []
