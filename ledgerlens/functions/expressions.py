"""Column expressions with the exact semantics the reports promise.

Every function here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.  The rules they encode:

- averages of integers truncate toward zero (``7 / 2`` is 3, ``-7 / 2`` is -3), while those of
  decimals keep their fraction;
- month and year differences count calendar boundaries crossed (31 Jan to 1 Feb is
  one month, and an age ignores the birthday);
- a full name treats a missing part as empty, so two missing parts give ``' '``;
- month and weekday names are the full English names, with Sunday as day 1;
- ratios are rounded half away from zero from the exact quotient, never from a
  binary float, and a zero or missing denominator gives NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Holds 64-bit totals and money with up to six decimal places exactly.
_EXACT = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal (or a date column passed through)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def truncated_quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` truncated toward zero; NULL on a zero or NULL denominator."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, F.call_function("div", n, d))


def truncated_mean(values: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, truncated toward zero (integer result)."""
    v = _col(values)
    return truncated_quotient(F.sum(v), F.count(v))


def is_decimal(df: DataFrame, column: str) -> bool:
    """Whether ``column`` holds decimals, such as money with cents, rather than whole numbers."""
    return isinstance(df.schema[column].dataType, T.DecimalType)


def mean_value(df: DataFrame, column: str) -> Column:
    """Aggregate: mean of the non-NULL values of ``column``.

    The mean of whole numbers is truncated toward zero and whole as well; that of decimals keeps its
    fraction.
    """
    return F.avg(column) if is_decimal(df, column) else truncated_mean(column).cast("bigint")


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    multiplier: int = 1,
    places: int = 2,
) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero, as a double.

    The rounding is done on the exact rational value: with ``s = 10**places`` the
    result is ``sign * floor((2*m*s*|n| + |d|) / (2*|d|)) / s``.  The arithmetic runs
    in decimals, so 64-bit totals of any size and cents are safe, and the result is
    converted to the double nearest the rounded decimal.
    NULL when the denominator is 0 or NULL, or the numerator is NULL.
    """
    n, d = _col(numerator), _col(denominator)
    scale = 10**places
    abs_n = F.abs(n).cast(_EXACT)
    abs_d = F.abs(d).cast(_EXACT)
    top = abs_n * F.lit(2 * multiplier * scale).cast(_EXACT) + abs_d
    bottom = abs_d * F.lit(2).cast(_EXACT)
    floor_q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    # Divide in decimal, then convert once: the double is the nearest to the exact value.
    rounded = (floor_q * sign) / F.lit(scale).cast("decimal(38,0)")
    return F.when(d != 0, rounded.cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` to two places (see :func:`rounded_ratio`)."""
    return rounded_ratio(numerator, denominator, multiplier=100)


def line_average(values: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values to two places, rounded half away from zero."""
    v = _col(values)
    return rounded_ratio(F.sum(v), F.count(v))


def ratio_at_least(
    numerator: Column | str,
    denominator: Column | str,
    threshold: float | int | Decimal,
    multiplier: int = 100,
) -> Column:
    """Exact test ``multiplier * numerator / denominator >= threshold``.

    Compares by cross-multiplying in decimals, so a ratio of 49.996 is below 50 even
    though it rounds to 50.00.  NULL (not true) when the ratio is undefined.
    """
    n, d = _col(numerator), _col(denominator)
    t = F.lit(Decimal(str(threshold)))
    lhs = n.cast(_EXACT) * F.lit(multiplier).cast(_EXACT)
    rhs = d.cast(_EXACT) * t
    return F.when(d > 0, lhs >= rhs).when(d < 0, lhs <= rhs)


def month_span(first: Column | str, last: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``first`` to ``last`` (bigint)."""
    a, b = _col(first), _col(last)
    return (
        (F.year(b) - F.year(a)) * F.lit(12) + (F.month(b) - F.month(a))
    ).cast("bigint")


def years_between(birthdate: Column | str, as_of: dt.date | str | Column) -> Column:
    """Calendar-year boundaries crossed: ``year(as_of) - year(birthdate)`` (bigint)."""
    return (F.year(as_of_date(as_of)) - F.year(_col(birthdate))).cast("bigint")


def as_of_date(as_of: dt.date | str | Column | None) -> Column:
    """The reference date of age calculations; today when ``None``."""
    return F.current_date() if as_of is None else as_date(as_of)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with a NULL part taken as the empty string."""
    return F.concat(
        F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))
    )


def order_year(d: Column | str) -> Column:
    return F.year(_col(d)).cast("bigint")


def order_month(d: Column | str) -> Column:
    return F.month(_col(d)).cast("bigint")


def month_name(month_number: Column | str) -> Column:
    """Full English month name of a month number 1-12 ('January')."""
    return F.date_format(F.make_date(F.lit(2000), _col(month_number), F.lit(1)), "MMMM")


def weekday_number(d: Column | str) -> Column:
    """Day of the week with Sunday = 1 through Saturday = 7 (bigint)."""
    return F.dayofweek(_col(d)).cast("bigint")


def weekday_name(number: Column | str) -> Column:
    """Full English day name of a weekday number (Sunday = 1)."""
    # 2000-01-02 was a Sunday.
    return F.date_format(
        F.date_add(F.lit(dt.date(2000, 1, 2)), (_col(number) - 1).cast("int")), "EEEE"
    )


def null_count(c: Column | str) -> Column:
    """Aggregate: rows whose value is NULL; NULL on an empty input."""
    return F.sum(F.when(_col(c).isNull(), 1).otherwise(0)).cast("bigint")


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum that skips NULLs and is NULL without a value.

    Whole numbers have a 64-bit sum, and decimals a decimal one with the same places.
    """
    return F.sum(_col(c))
