"""Classes of products on small made-up catalogues."""

from __future__ import annotations

import random
from decimal import Decimal

from ledgerlens.plans.assortment import product_abc_classes


def _classes(spark, amounts, unsold=(), money="bigint"):
    sales = spark.createDataFrame(list(amounts), f"product_key bigint, sales_amount {money}")
    keys = sorted({k for k, _ in amounts if k is not None and k < 900} | set(unsold))
    products = spark.createDataFrame([(k, f"p{k}", None) for k in keys], "product_key bigint, product_name string, category string")
    return [(r[0], r[3], r[4], r[5]) for r in product_abc_classes(sales, products).collect()]


def test_the_product_that_crosses_a_limit_stays_in_the_better_class(spark):
    amounts = [(1, 50), (1, 20), (2, 10), (3, 15), (4, 5), (5, None), (6, 0), (999, 1000), (None, 1000)]
    assert _classes(spark, amounts, unsold=[7]) == [
        (1, 70, 70.0, "A"),
        (3, 15, 85.0, "A"),
        (2, 10, 95.0, "B"),
        (4, 5, 100.0, "C"),
        (5, 0, 100.0, "C"),
        (6, 0, 100.0, "C"),
        (7, 0, 100.0, "C"),
    ]


def test_returns_and_no_revenue_overall(spark):
    assert _classes(spark, [(1, 100), (2, -20), (3, -1)], unsold=[4]) == [
        (1, 100, 126.58, "A"), (4, 0, 126.58, "C"), (3, -1, 125.32, "C"), (2, -20, 100.0, "C"),
    ]
    assert _classes(spark, [(1, 10), (2, -10)]) == [(1, 10, None, "C"), (2, -10, None, "C")]
    assert _classes(spark, []) == []


def test_bands_give_the_same_running_totals_as_one_ranking(spark):
    rng = random.Random(3)
    amounts = [(k, Decimal(rng.choice([rng.randrange(-300, 90000), 500, 1, 7])) / 100) for k in range(1, 700)]
    ranked = sorted(amounts, key=lambda x: (-x[1], x[0]))
    overall, better, want = sum(a for _, a in amounts), Decimal(0), []
    for key, amount in ranked:
        share = 100 * better / overall
        want.append((key, amount, "A" if share < 80 else "B" if share < 95 else "C"))
        better += amount
    assert [(k, r, c) for k, r, _, c in _classes(spark, amounts, money="decimal(12,2)")] == want
