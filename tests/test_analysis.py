"""Subtotals, product pairs, segment moves and forecasts on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import baskets, cube, customers, exploration, forecasts
from tests.conftest import SALES_SCHEMA, make_star, normalise

D = dt.date


def test_cube_totals_by_hand(edge):
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in cube.sales_cube(edge.sales, edge.customers, edge.products).collect()}
    assert rows[None, None, None, True, True, True] == (7102, 11, 8, 5)
    # Two lines of order 1 are in two categories, but it is one order of 2023.
    assert rows[2023, None, None, False, True, True] == (4502, 7, 5, 3)
    assert rows[2023, "DE", "Home", False, False, False] == (1002, 4, 3, 2)
    # Undated lines are a real NULL year, and unknown customers a real NULL country.
    assert rows[None, None, None, False, True, True] == (70, 1, 1, 1)
    assert rows[None, None, None, True, False, True] == (100, 3, 2, 2)
    assert (2024, "US", None, False, False, True) not in rows


def test_cube_margins_equal_the_single_reports(spark, data_root):
    from ledgerlens.sources import read_star

    star = read_star(spark, f"{data_root}/odd")
    totals = cube.sales_cube(star.sales, star.customers, star.products).cache()

    def margin(column, *flags):
        kept = {"all_years", "all_countries", "all_categories"} - set(flags)
        condition = " and ".join([*kept, *(f"not {f}" for f in flags)])
        return normalise(totals.where(condition).select(*column).collect())

    country = exploration.revenue_by_country(star.sales, star.customers)
    assert margin(["country", "total_revenue", "total_customers"], "all_countries") == normalise(country.collect())
    category = exploration.revenue_by_category(star.sales, star.products)
    assert margin(["category", "total_revenue", "total_orders"], "all_categories") == normalise(category.collect())
    assert margin(["order_year", "total_revenue", "total_orders"], "all_years") == normalise(
        exploration.revenue_by_year(star.sales).collect()
    )
    kpis = ["total_orders", "total_customers", "total_revenue", "total_quantity"]
    assert margin(kpis) == normalise(exploration.overall_kpis(star.sales).select(*kpis).collect())


@pytest.mark.parametrize("chunk", [2, 3, 256])
def test_pairs_of_large_orders(spark, chunk):
    rng = random.Random(chunk)
    orders = {f"o{i}": rng.sample(range(40), n) for i, n in enumerate([1, 2, 3, 5, 17, 40])}
    rows = [(o, p) for o, keys in orders.items() for p in keys]
    bought = spark.createDataFrame(rows, "order_number string, product_key bigint")
    want = Counter(pair for keys in orders.values() for pair in combinations(sorted(keys), 2))
    assert Counter(tuple(r) for r in baskets.product_pairs(bought, chunk).collect()) == want


def test_more_lines_are_dealt_into_more_parts(edge, monkeypatch):
    want = normalise(baskets.products_bought_together(edge.sales, edge.products).collect())
    dealt, pairs = [], baskets.product_pairs

    def counted(bought, **options):
        dealt.append(bought.rdd.getNumPartitions())
        return pairs(bought, **options)

    monkeypatch.setattr(baskets, "product_pairs", counted)
    monkeypatch.setattr(baskets, "LINES_IN_PART", 3)
    assert normalise(baskets.products_bought_together(edge.sales, edge.products).collect()) == want
    assert dealt == [edge.sales.count() // 3 + 1]


def test_products_bought_together_by_hand(spark):
    day = D(2023, 1, 1)
    line = lambda order, product, quantity=1: (order, product, 1, day, 5, quantity, 5)
    sales = [
        line("a", 10), line("a", 10), line("a", 11), line("b", 10), line("b", 11, None), line("c", 12),
        line("c", 99), line("d", 12), line("d", 10, -1), line("A", 12), line(None, 10), line(None, 11), line("e", None),
    ]
    star = make_star(spark, sales=sales)
    got = [tuple(r) for r in baskets.products_bought_together(star.sales, star.products).collect()]
    # Orders a, b, c, d and A count; 12 and 99 share one of them.
    assert sorted(got) == [(10, 11, "Desk", "Desk", 2, 2, 2, 2.5), (12, 99, "Lamp", None, 3, 1, 1, 5 / 3)]


def test_segment_moves_by_hand(spark):
    sales = [
        ("1", 10, 1, D(2018, 12, 1), 900, 1, 900), ("2", 10, 1, D(2019, 6, 1), 200, 1, 200),
        ("3", 10, 1, D(2021, 1, 1), 5000, 1, 5000), ("4", 10, 2, D(2020, 5, 1), 9999, 1, 9999),
        ("5", 10, 77, D(2020, 5, 1), 9999, 1, 9999), ("6", 10, 2, None, 1, 1, 1), ("7", 10, 3, D(2025, 1, 1), 1, 1, 1),
    ]
    star = make_star(spark, sales=sales)
    got = [tuple(r) for r in customers.segment_migration(star.sales, star.customers).collect()]
    assert got == [
        (2019, None, "Regular", 1),
        (2020, None, "New", 1),
        (2020, "Regular", "Regular", 1),
        (2021, "New", "New", 1),
        (2021, "Regular", "VIP", 1),
        *[(y, s, s, 1) for y in (2022, 2023, 2024) for s in ("New", "VIP")],
    ]


def test_every_customer_moves_on(spark, data_root):
    rows = customers.segment_migration_job(spark, f"{data_root}/sf0.01").collect()
    now, before = Counter(), Counter()
    for r in rows:
        now[r.order_year, r.customer_segment] += r.total_customers
        before[r.order_year - 1, r.previous_segment] += r.total_customers
    assert all(before[y, s] == n for (y, s), n in now.items() if y < 2024)


FORECAST_SCHEMA = SALES_SCHEMA + ", loaded_at timestamp"


def sales_history(spark, years):
    """Lines of 100 a month in the first year, 50 more each year, and twice as much in December."""
    rows = []
    for i, year in enumerate(years):
        for month in range(1, 13):
            amount = (100 + 50 * i) * (1 + (month == 12))
            rows.append((f"{year}-{month}", 1, 1, D(year, month, 3), amount, 1, amount, dt.datetime(year, month, 4)))
    return spark.createDataFrame(rows, FORECAST_SCHEMA)


def test_forecast_follows_trend_and_season(spark):
    sales = sales_history(spark, range(2021, 2025))
    rows = forecasts.revenue_forecast(sales).collect()
    assert [(r.order_year, r.order_month) for r in rows] == [(y, m) for y in (2024, 2025) for m in range(1, 13)]
    assert {r.forecast_from for r in rows[:12]} == {D(2024, 1, 1)}
    assert [r.forecast_revenue for r in rows[:12]] == pytest.approx([250.0] * 11 + [500.0], abs=0.02)
    assert rows[11].actual_revenue == 500 and rows[12].actual_revenue is None


def test_forecast_learns_only_from_what_was_known(spark):
    sales = sales_history(spark, range(2021, 2024))
    later = spark.createDataFrame(
        [
            ("late", 1, 1, D(2023, 12, 1), 10**6, 1, 1, dt.datetime(2024, 1, 1)),
            ("new", 1, 1, D(2024, 2, 1), 10**6, 1, 1, dt.datetime(2023, 2, 1)),
            ("wrong", 1, 1, D(1900, 1, 1), 10**6, 1, 1, dt.datetime(2023, 2, 1)),
            ("undated", 1, 1, None, 10**6, 1, 1, dt.datetime(2023, 2, 1)),
        ],
        FORECAST_SCHEMA,
    )
    known = lambda lines: [r.forecast_revenue for r in forecasts.revenue_forecast(lines, years=[2024]).collect()]
    assert known(sales.union(later)) == known(sales)
    assert known(sales.where(F.col("order_date") < F.lit(D(2019, 1, 1)))) == [0.0] * 12
    # One month alone says nothing about growth or season.
    assert known(sales.where(F.col("order_number") == "2022-5")) == [150.0] * 12


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_year_before(spark, data_root, size):
    from ledgerlens.sources import read_star

    sales = read_star(spark, f"{data_root}/{size}").sales
    rows = forecasts.revenue_forecast(sales, years=[2023, 2024]).collect()
    before, now = rows[:12], rows[12:]
    error = sum(abs(r.forecast_revenue - (r.actual_revenue or 0)) for r in now)
    assert error < 0.8 * sum(abs((b.actual_revenue or 0) - (r.actual_revenue or 0)) for b, r in zip(before, now, strict=True))
