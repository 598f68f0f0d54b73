"""Column expressions shared by all reports."""

from ledgerlens.functions.expressions import (
    as_date,
    as_of_date,
    exact_sum,
    full_name,
    is_decimal,
    line_average,
    mean_value,
    month_name,
    month_span,
    null_count,
    order_month,
    order_year,
    percent,
    ratio_at_least,
    rounded_ratio,
    truncated_mean,
    truncated_quotient,
    weekday_name,
    weekday_number,
    years_between,
)

__all__ = [
    "as_date",
    "as_of_date",
    "exact_sum",
    "full_name",
    "is_decimal",
    "line_average",
    "mean_value",
    "month_name",
    "month_span",
    "null_count",
    "order_month",
    "order_year",
    "percent",
    "ratio_at_least",
    "rounded_ratio",
    "truncated_mean",
    "truncated_quotient",
    "weekday_name",
    "weekday_number",
    "years_between",
]
