"""Fulfilment, load latency, returns, pricing and cohorts on a small hand-made star."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import customers, operations
from ledgerlens.sources import SchemaError, star_from_frames
from tests.conftest import CUSTOMERS_SCHEMA, EDGE_CUSTOMERS, EDGE_PRODUCTS, PRODUCTS_SCHEMA

D = dt.date
T = dt.datetime

FULL_SCHEMA = (
    "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales_amount bigint, quantity bigint, price bigint, "
    "loaded_at timestamp"
)

#: Made-up lines: a return, an amount off price times quantity, a line shipped before
#: it was ordered, one shipped after its due date, one loaded late, NULL dates, NULL
#: keys, an unknown product and a buyer who comes back two months later.
LINES = [
    ("1", 10, 1, D(2023, 1, 10), D(2023, 1, 14), D(2023, 1, 22), 2500, 1, 2500, T(2023, 1, 11, 8)),
    ("1", 12, 1, D(2023, 1, 10), D(2023, 1, 12), D(2023, 1, 22), 30, 3, 10, T(2023, 1, 11, 8)),
    ("2", 10, 1, D(2023, 3, 2), D(2023, 3, 1), D(2023, 3, 14), -2500, -1, 2500, T(2023, 3, 3, 0)),
    ("3", 11, 2, D(2023, 1, 20), D(2023, 2, 5), D(2023, 2, 1), 820, 2, 400, T(2023, 3, 1, 23)),
    ("4", 11, 2, D(2023, 1, 25), None, D(2023, 2, 6), 400, 1, 400, T(2023, 1, 26, 1)),
    ("5", 99, 3, None, D(2023, 5, 1), D(2023, 5, 1), 70, 1, 70, T(2023, 5, 2, 0)),
    ("6", None, None, D(2023, 3, 9), D(2023, 3, 12), D(2023, 3, 21), None, None, 5, T(2023, 3, 10, 0)),
    ("7", 12, 3, D(2024, 2, 1), D(2024, 2, 3), D(2024, 2, 13), -20, -2, 10, T(2024, 2, 2, 0)),
]


@pytest.fixture(scope="module")
def star(spark):
    return star_from_frames(
        spark.createDataFrame(LINES, FULL_SCHEMA),
        spark.createDataFrame(EDGE_CUSTOMERS, CUSTOMERS_SCHEMA),
        spark.createDataFrame(EDGE_PRODUCTS, PRODUCTS_SCHEMA),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shipping_delay_profile(star):
    got = rows(operations.shipping_delay_profile(star.sales))
    assert got == [
        # Jan 2023: 4 and 2 days, 16 days (after due), one unshipped line.
        (2023, 1, "January", 4, 3, 2, 7.33, 16, 0, 1),
        # Mar 2023: shipped a day before the order, and 3 days.
        (2023, 3, "March", 2, 2, -1, 1.0, 3, 1, 0),
        (2024, 2, "February", 1, 1, 2, 2.0, 2, 0, 0),
    ]


def test_late_line_report(star):
    got = rows(operations.late_line_report(star.sales))
    assert got == [
        (None, None, 2023, 5, 1, 0, 0.0, 0, None),
        (2023, 1, 2023, 1, 3, 0, 0.0, 0, 1),
        # Ordered 20 Jan, loaded 1 Mar: 40 days, late.
        (2023, 1, 2023, 3, 1, 1, 100.0, 820, 40),
        (2023, 3, 2023, 3, 2, 0, 0.0, 0, 1),
        (2024, 2, 2024, 2, 1, 0, 0.0, 0, 1),
    ]
    shorter = rows(operations.late_line_report(star.sales, late_after_days=0))
    assert sum(r[5] for r in shorter) == 7


def test_return_rate_by_product(star):
    got = rows(operations.return_rate_by_product(star.sales, star.products))
    assert got == [
        (10, "Desk", "Office", 2, 1, 1, 1, 100.0, 2500, 2500, 100.0),
        (12, "Lamp", "Home", 2, 1, 3, 2, 66.67, 30, 20, 66.67),
        # Unknown key 99 and the NULL key: one line sold, one without quantity.  Ties
        # on the rate go by product key, NULL first.
        (None, None, None, 2, 0, 1, 0, 0.0, 70, 0, 0.0),
        (11, "Desk", "Office", 2, 0, 3, 0, 0.0, 1220, 0, 0.0),
    ]


def test_return_rate_by_category(star):
    got = rows(operations.return_rate_by_category(star.sales, star.products))
    assert got == [
        (None, 2, 0, 1, 0, 0.0, 70, 0, 0.0),
        ("Home", 2, 1, 3, 2, 66.67, 30, 20, 66.67),
        ("Office", 4, 1, 4, 1, 25.0, 3720, 2500, 67.2),
    ]


def test_price_consistency_audit(star):
    got = rows(operations.price_consistency_audit(star.sales))
    assert got == [
        (None, 1, 1, 0, 0.0, 0, 0),
        # 820 against 2 x 400; the return and the NULL amount line are consistent or unchecked.
        (2023, 6, 5, 1, 20.0, 20, 20),
        (2024, 1, 1, 0, 0.0, 0, 0),
    ]


def test_customer_cohort_retention(star):
    got = rows(customers.customer_cohort_retention(star.sales))
    assert got == [
        # Customers 1 and 2 start in Jan 2023; customer 1 is back in March.
        (2023, 1, 0, 2, 2, 100.0),
        (2023, 1, 2, 1, 2, 50.0),
        # Customer 3's undated line does not count: first order Feb 2024.
        (2024, 2, 0, 1, 1, 100.0),
    ]


def test_fulfilment_reports_need_their_columns(spark, edge):
    with pytest.raises(SchemaError, match="shipping_date"):
        operations.shipping_delay_profile(edge.sales)
    with pytest.raises(SchemaError, match="loaded_at"):
        operations.late_line_report(edge.sales)


def test_customer_recency_frequency(star):
    got = rows(customers.customer_recency_frequency(star.sales))
    assert got == [
        # The latest dated line is 2024-02-01.  Customer 3's only dated order is that
        # day (the undated one does not count); customer 1 last ordered 336 days
        # earlier, customer 2 372 days earlier; the NULL-key line counts no buyer.
        ("Active", "One-time", 1, -20, 33.33, -1.63),
        ("Lapsing", "Repeat", 1, 30, 33.33, 2.44),
        ("Lost", "Repeat", 1, 1220, 33.33, 99.19),
    ]
    wider = rows(customers.customer_recency_frequency(star.sales, recent_days=400, repeat_min=3))
    assert wider == [("Active", "One-time", 3, 1230, 100.0, 100.0)]


def test_recency_ignores_dates_ordered_after_loading(spark):
    # Made-up line: an order date keyed 18 years ahead, loaded in 2023.
    future = ("8", 10, 2, D(2041, 3, 9), None, None, 100, 1, 100, T(2023, 2, 1, 0))
    star = star_from_frames(
        spark.createDataFrame([*LINES, future], FULL_SCHEMA),
        spark.createDataFrame(EDGE_CUSTOMERS, CUSTOMERS_SCHEMA),
        spark.createDataFrame(EDGE_PRODUCTS, PRODUCTS_SCHEMA),
    )
    got = rows(customers.customer_recency_frequency(star.sales))
    # The reference stays 2024-02-01; customer 2's last order now lies after it.
    assert [r[:3] for r in got] == [
        ("Active", "Repeat", 1), ("Active", "One-time", 1), ("Lapsing", "Repeat", 1)
    ]
    fixed = rows(customers.customer_recency_frequency(star.sales, as_of=D(2023, 4, 1)))
    # Against 2023-04-01 every buyer is recent: customer 1 by 30 days, customers 2 and
    # 3 with last orders after that day.
    assert [r[:3] for r in fixed] == [("Active", "Repeat", 2), ("Active", "One-time", 1)]


def test_basket_size_profile(spark, star):
    got = rows(operations.basket_size_profile(star.sales))
    assert got == [
        # Orders 2 to 7 have one line each (one of them with NULL amounts); order 1 two.
        (1, 6, 6, 1, -1230, -205.0, 85.71),
        (2, 1, 2, 4, 2530, 2530.0, 14.29),
    ]
    # Made-up line without an order number; baskets of two or more lines merge.
    unnumbered = (None, 10, 1, D(2023, 1, 10), None, None, 50, 1, 50, T(2023, 1, 11, 8))
    lines = spark.createDataFrame([*LINES, unnumbered], FULL_SCHEMA)
    got = rows(operations.basket_size_profile(lines, max_lines=2))
    assert got == [
        (None, 0, 1, 1, 50, None, 0.0),
        (1, 6, 6, 1, -1230, -205.0, 85.71),
        (2, 1, 2, 4, 2530, 2530.0, 14.29),
    ]
