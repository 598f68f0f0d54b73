"""Sales-trend reports: calendar KPIs, growth, running totals and seasonal profiles.

All of them drop lines without an order date and keep wrongly keyed dates (such as
1900 or 2041) as ordinary periods.  Periods without lines have no row, and the growth
and moving-average windows count rows, not calendar periods: after an empty month the
"previous month" is an older one, and a "7-day" average covers the last seven dates
that have sales.

The period-level windows have no partition key.  That is deliberate and cheap: the
aggregation runs distributed and the window only sees one row per month or day, a
number the calendar bounds (about 2,500 days for seven years) whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    exact_sum,
    line_average,
    mean_value,
    month_name,
    order_month,
    order_year,
    weekday_name,
    weekday_number,
)
from ledgerlens.operators import (
    with_distinct_counts,
    with_lag_change,
    with_moving_mean,
    with_running_total,
)
from ledgerlens.plans._common import sql_line_avg, sql_pct, sql_trunc_mean, star_job


def dated_lines(sales: DataFrame) -> DataFrame:
    """Lines that have an order date (the filter reaches the Parquet scan)."""
    return sales.where(F.col("order_date").isNotNull())


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Revenue and quantity per calendar month, which all monthly reports start from."""
    return dated_lines(sales).groupBy(
        order_year("order_date").alias("order_year"),
        order_month("order_date").alias("order_month"),
    ).agg(
        exact_sum("sales_amount").alias("total_revenue"),
        exact_sum("quantity").alias("total_quantity"),
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders, distinct buyers and quantity per calendar month.

    The sums are one aggregation; orders and buyers are each counted from their own
    distinct ``(month, key)`` pairs and joined back by month.
    """
    lines = dated_lines(sales).select(
        order_year("order_date").alias("order_year"),
        order_month("order_date").alias("order_month"),
        "order_number",
        "customer_key",
    )
    monthly = with_distinct_counts(
        monthly_totals(sales),
        lines,
        ["order_year", "order_month"],
        {"total_orders": "order_number", "total_customers": "customer_key"},
    )
    return monthly.select(
        "order_year",
        "order_month",
        month_name("order_month").alias("month_name"),
        "total_revenue",
        "total_orders",
        "total_customers",
        "total_quantity",
    ).orderBy("order_year", "order_month")


MONTHLY_TREND_SQL = """
SELECT year(order_date)::BIGINT AS order_year, month(order_date)::BIGINT AS order_month,
       monthname(make_date(2000, month(order_date)::INT, 1)) AS month_name,
       sum(sales_amount)::BIGINT AS total_revenue,
       count(DISTINCT order_number)::BIGINT AS total_orders,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def yearly_trend(sales: DataFrame) -> DataFrame:
    """Revenue, orders, buyers and truncated mean line amount per calendar year.

    ``avg_order_value`` is, despite its name, a mean per order line, truncated toward
    zero.
    """
    lines = dated_lines(sales).select(
        order_year("order_date").alias("order_year"), "order_number", "customer_key",
        "sales_amount",
    )
    sums = lines.groupBy("order_year").agg(
        exact_sum("sales_amount").alias("total_revenue"),
        mean_value(lines, "sales_amount").alias("avg_order_value"),
    )
    yearly = with_distinct_counts(
        sums, lines, ["order_year"],
        {"total_orders": "order_number", "total_customers": "customer_key"},
    )
    return yearly.select(
        "order_year", "total_revenue", "total_orders", "total_customers", "avg_order_value"
    ).orderBy("order_year")


YEARLY_TREND_SQL = f"""
SELECT year(order_date)::BIGINT AS order_year, sum(sales_amount)::BIGINT AS total_revenue,
       count(DISTINCT order_number)::BIGINT AS total_orders,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       {sql_trunc_mean('sales_amount')} AS avg_order_value
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def _growth(sales: DataFrame, offset: int, previous: str, change: str, pct: str) -> DataFrame:
    grown = with_lag_change(
        monthly_totals(sales).drop("total_quantity"), "total_revenue", ["order_year", "order_month"],
        offset, previous, change, pct,
    )
    return grown.select(
        "order_year",
        "order_month",
        month_name("order_month").alias("month_name"),
        "total_revenue",
        previous,
        change,
        pct,
    ).orderBy("order_year", "order_month")


def mom_growth(sales: DataFrame) -> DataFrame:
    """Month revenue against the previous month that has lines, with growth in percent."""
    return _growth(sales, 1, "prev_month_revenue", "mom_change", "mom_growth_pct")


def _growth_sql(offset: int, previous: str, change: str, pct: str) -> str:
    return f"""
WITH m AS (
  SELECT year(order_date)::BIGINT AS order_year, month(order_date)::BIGINT AS order_month,
         sum(sales_amount)::BIGINT AS total_revenue
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT *, lag(total_revenue, {offset}) OVER (ORDER BY order_year, order_month) AS {previous} FROM m
)
SELECT order_year, order_month, monthname(make_date(2000, order_month::INT, 1)) AS month_name,
       total_revenue, {previous}, (total_revenue - {previous})::BIGINT AS {change},
       {sql_pct(f'total_revenue - {previous}', previous)} AS {pct}
FROM l ORDER BY order_year, order_month
"""


MOM_GROWTH_SQL = _growth_sql(1, "prev_month_revenue", "mom_change", "mom_growth_pct")


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Month revenue against the month row twelve rows earlier, with growth in percent.

    Only months with lines count as rows, so after a missing month the comparison is
    with a different calendar month.
    """
    return _growth(sales, 12, "same_month_last_year", "yoy_change", "yoy_growth_pct")


YOY_GROWTH_SQL = _growth_sql(12, "same_month_last_year", "yoy_change", "yoy_growth_pct")


def running_revenue(sales: DataFrame, window: int = 7) -> DataFrame:
    """Daily revenue, its never-reset running total and a ``window``-row moving mean.

    The moving mean is truncated toward zero and covers this date and up to
    ``window - 1`` earlier dates that have lines.
    """
    daily = (
        dated_lines(sales)
        .groupBy("order_date")
        .agg(exact_sum("sales_amount").alias("daily_revenue"))
    )
    daily = with_running_total(daily, "daily_revenue", ["order_date"], "running_total_revenue")
    daily = with_moving_mean(daily, "daily_revenue", ["order_date"], window, "moving_avg_7day")
    return daily.select(
        "order_date", "daily_revenue", "running_total_revenue", "moving_avg_7day"
    ).orderBy("order_date")


RUNNING_REVENUE_SQL = """
WITH d AS (
  SELECT order_date, sum(sales_amount)::BIGINT AS daily_revenue
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, daily_revenue,
       sum(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running_total_revenue,
       (sum(daily_revenue) OVER w // nullif(count(daily_revenue) OVER w, 0))::BIGINT AS moving_avg_7day
FROM d
WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY order_date
"""


def seasonality(sales: DataFrame) -> DataFrame:
    """Month-of-year profile pooled over all years.

    ``avg_revenue_per_year`` is, despite its name, the mean line amount to two places.
    """
    return (
        dated_lines(sales)
        .groupBy(order_month("order_date").alias("order_month"))
        .agg(
            exact_sum("sales_amount").alias("total_revenue"),
            line_average("sales_amount").alias("avg_revenue_per_year"),
            F.countDistinct(F.year("order_date")).alias("years_present"),
        )
        .select(
            "order_month",
            month_name("order_month").alias("month_name"),
            "total_revenue",
            "avg_revenue_per_year",
            "years_present",
        )
        .orderBy("order_month")
    )


SEASONALITY_SQL = f"""
SELECT month(order_date)::BIGINT AS order_month,
       monthname(make_date(2000, month(order_date)::INT, 1)) AS month_name,
       sum(sales_amount)::BIGINT AS total_revenue,
       {sql_line_avg('sales_amount')} AS avg_revenue_per_year,
       count(DISTINCT year(order_date))::BIGINT AS years_present
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Day-of-week profile (Sunday = 1): orders, revenue and mean line amount."""
    return (
        dated_lines(sales)
        .groupBy(weekday_number("order_date").alias("weekday_number"))
        .agg(
            F.countDistinct("order_number").alias("total_orders"),
            exact_sum("sales_amount").alias("total_revenue"),
            line_average("sales_amount").alias("avg_revenue_per_day"),
        )
        .select(
            "weekday_number",
            weekday_name("weekday_number").alias("weekday_name"),
            "total_orders",
            "total_revenue",
            "avg_revenue_per_day",
        )
        .orderBy("weekday_number")
    )


WEEKDAY_REVENUE_SQL = f"""
SELECT (dayofweek(order_date) + 1)::BIGINT AS weekday_number, dayname(order_date) AS weekday_name,
       count(DISTINCT order_number)::BIGINT AS total_orders,
       sum(sales_amount)::BIGINT AS total_revenue,
       {sql_line_avg('sales_amount')} AS avg_revenue_per_day
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

monthly_trend_job = star_job(monthly_trend, "sales")
yearly_trend_job = star_job(yearly_trend, "sales")
mom_growth_job = star_job(mom_growth, "sales")
yoy_growth_job = star_job(yoy_growth, "sales")
running_revenue_job = star_job(running_revenue, "sales")
seasonality_job = star_job(seasonality, "sales")
weekday_revenue_job = star_job(weekday_revenue, "sales")

#: The sales-trend report, in presentation order: name -> (report, star attributes).
REPORTS = {
    "monthly_trend": (monthly_trend, ("sales",)),
    "yearly_trend": (yearly_trend, ("sales",)),
    "mom_growth": (mom_growth, ("sales",)),
    "yoy_growth": (yoy_growth, ("sales",)),
    "running_revenue": (running_revenue, ("sales",)),
    "seasonality": (seasonality, ("sales",)),
    "weekday_revenue": (weekday_revenue, ("sales",)),
}

#: Cross-check statements of the sales-trend reports.
SQL = {
    "monthly_trend": MONTHLY_TREND_SQL,
    "yearly_trend": YEARLY_TREND_SQL,
    "mom_growth": MOM_GROWTH_SQL,
    "yoy_growth": YOY_GROWTH_SQL,
    "running_revenue": RUNNING_REVENUE_SQL,
    "seasonality": SEASONALITY_SQL,
    "weekday_revenue": WEEKDAY_REVENUE_SQL,
}
