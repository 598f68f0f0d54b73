"""Exact integer, rounding, date and name semantics of the shared expressions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import (
    full_name,
    month_name,
    month_span,
    percent,
    ratio_at_least,
    rounded_ratio,
    truncated_quotient,
    weekday_name,
    weekday_number,
    years_between,
)


def _half_away(n: int, d: int, m: int) -> float | None:
    if d == 0:
        return None
    exact = Decimal(m * n) / Decimal(d)
    q = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q if exact >= 0 else -q)


def test_rounded_ratio_known_cases(spark):
    rows = [(201, 200), (1, 3), (-1, 3), (2, 3), (-2005, 1000), (0, 5), (5, 0), (None, 2), (7, None)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [1.01, 0.33, -0.33, 0.67, -2.01, 0.0, None, None, None]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**12), 10**12)),
        min_size=1,
        max_size=30,
    )
)
def test_percent_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [_half_away(n, d, 100) for n, d in pairs]


def test_truncated_quotient_rounds_toward_zero(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (7, 0), (None, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(truncated_quotient("a", "b")).collect()] == [-3, 3, None, None]


def test_ratio_at_least_uses_exact_ratio(spark):
    # 100 * 49996 / 100000 = 49.996, which rounds to 50.00 but is below 50.
    df = spark.createDataFrame([(49996, 100000), (12500, 25000), (-10, -20), (1, 0)], "p bigint, r bigint")
    got = df.select(ratio_at_least("p", "r", 50), percent("p", "r")).collect()
    assert [tuple(r) for r in got] == [(False, 50.0), (True, 50.0), (True, 50.0), (None, None)]


def test_calendar_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 31), dt.date(2023, 2, 1)), (dt.date(2023, 12, 31), dt.date(2024, 1, 1))],
        "a date, b date",
    )
    assert [r[0] for r in df.select(month_span("a", "b")).collect()] == [1, 1]
    got = df.select(years_between("a", dt.date(2026, 1, 1))).collect()
    assert [r[0] for r in got] == [3, 3]


def test_names(spark):
    df = spark.createDataFrame([("Ada", "Stone"), ("Ben", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ada Stone", "Ben ", " "]
    months = spark.range(1, 13).select(month_name(F.col("id")).alias("m")).collect()
    assert months[0].m == "January" and months[11].m == "December"
    days = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 13),)], "d date")
    got = days.select(weekday_number("d").alias("n")).select("n", weekday_name("n")).collect()
    assert [tuple(r) for r in got] == [(1, "Sunday"), (7, "Saturday")]
