"""Operational reports: fulfilment, load latency, returns and price consistency.

The sales reports take the lines as they are.  These reports look at how the lines
got there and what they say about the business around the sale:

- ``shipping_delay_profile``: days from order to shipment per order month, with the
  lines shipped before they were ordered or after their due date;
- ``late_line_report``: lines that reached the warehouse long after their order date,
  by month of order and month of arrival.  A late line changes the figures of a
  month that was already reported, so this is the list of months to refresh;
- ``return_rate_by_product`` and ``return_rate_by_category``: quantity and revenue
  booked back as negative lines, against what was sold;
- ``price_consistency_audit``: lines whose amount is not price times quantity;
- ``basket_size_profile``: orders by how many lines they have, with revenue per order.

All of them are single aggregations of the fact (map-side combined) over a grain
that the calendar or the dimension bounds; the product reports aggregate by the
fact's product key before joining the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    exact_sum,
    line_average,
    month_name,
    order_month,
    order_year,
    percent,
    rounded_ratio,
)
from ledgerlens.operators import by_attributes, by_dimension_key, rollup_by_key, with_share
from ledgerlens.plans._common import sql_line_avg, sql_pct, sql_ratio, star_job
from ledgerlens.plans.trends import dated_lines
from ledgerlens.sources import validate_table

#: A line is late when it was loaded more than this many days after its order date.
LATE_AFTER_DAYS = 30


def _days(start: str | F.Column, end: str | F.Column) -> F.Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start).cast("bigint")


def shipping_delay_profile(sales: DataFrame) -> DataFrame:
    """Days from order to shipment per order month.

    ``lines`` counts the dated lines, ``shipped_lines`` those with a shipping date.
    ``avg_days_to_ship`` is the mean over shipped lines to two places.
    ``shipped_before_order`` counts lines whose shipping date precedes the order date,
    ``shipped_after_due`` lines shipped after their due date.  Ordered by month.
    """
    validate_table(sales, "fact_sales", ("shipping_date", "due_date"))
    days = _days("order_date", "shipping_date")
    monthly = dated_lines(sales).groupBy(
        order_year("order_date").alias("order_year"),
        order_month("order_date").alias("order_month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("shipping_date").alias("shipped_lines"),
        F.min(days).alias("min_days_to_ship"),
        line_average(days).alias("avg_days_to_ship"),
        F.max(days).alias("max_days_to_ship"),
        F.count(F.when(days < 0, 1)).alias("shipped_before_order"),
        F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1)).alias("shipped_after_due"),
    )
    return monthly.select(
        "order_year",
        "order_month",
        month_name("order_month").alias("month_name"),
        "lines",
        "shipped_lines",
        "min_days_to_ship",
        "avg_days_to_ship",
        "max_days_to_ship",
        "shipped_before_order",
        "shipped_after_due",
    ).orderBy("order_year", "order_month")


SHIPPING_DELAY_PROFILE_SQL = f"""
WITH l AS (
  SELECT *, (shipping_date - order_date)::BIGINT AS d FROM fact_sales WHERE order_date IS NOT NULL
)
SELECT year(order_date)::BIGINT AS order_year, month(order_date)::BIGINT AS order_month,
       monthname(make_date(2000, month(order_date)::INT, 1)) AS month_name,
       count(*)::BIGINT AS lines, count(shipping_date)::BIGINT AS shipped_lines,
       min(d) AS min_days_to_ship, {sql_line_avg('d')} AS avg_days_to_ship, max(d) AS max_days_to_ship,
       count(*) FILTER (WHERE d < 0)::BIGINT AS shipped_before_order,
       count(*) FILTER (WHERE shipping_date > due_date)::BIGINT AS shipped_after_due
FROM l GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def late_line_report(sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines per month of order and month of arrival, with the late ones among them.

    The arrival date is the date of ``loaded_at``.  A line is late when it arrived more
    than ``late_after_days`` days after its order date; a line without an order date
    is never late and sits in the NULL order month.  ``late_revenue`` sums the late
    lines' amounts (0 when there are none) and ``late_share_pct`` is their share of
    the cell's lines.  Ordered by order month, then arrival month, NULL first.
    """
    validate_table(sales, "fact_sales", ("loaded_at",))
    arrival = F.to_date("loaded_at")
    delay = _days("order_date", arrival)
    late = delay > late_after_days
    grid = sales.groupBy(
        order_year("order_date").alias("order_year"),
        order_month("order_date").alias("order_month"),
        order_year(arrival).alias("arrival_year"),
        order_month(arrival).alias("arrival_month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(exact_sum(F.when(late, F.col("sales_amount"))), F.lit(0)).alias("late_revenue"),
        F.max(delay).alias("max_delay_days"),
    )
    keys = ["order_year", "order_month", "arrival_year", "arrival_month"]
    return grid.select(
        *keys,
        "lines",
        "late_lines",
        percent("late_lines", "lines").alias("late_share_pct"),
        "late_revenue",
        "max_delay_days",
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


LATE_LINE_REPORT_SQL = f"""
WITH l AS (
  SELECT *, CAST(loaded_at AS DATE) AS a, (CAST(loaded_at AS DATE) - order_date)::BIGINT AS d
  FROM fact_sales
)
SELECT year(order_date)::BIGINT AS order_year, month(order_date)::BIGINT AS order_month,
       year(a)::BIGINT AS arrival_year, month(a)::BIGINT AS arrival_month,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE d > {LATE_AFTER_DAYS})::BIGINT AS late_lines,
       {sql_pct(f"count(*) FILTER (WHERE d > {LATE_AFTER_DAYS})", "count(*)")} AS late_share_pct,
       coalesce(sum(sales_amount) FILTER (WHERE d > {LATE_AFTER_DAYS}), 0)::BIGINT AS late_revenue,
       max(d) AS max_delay_days
FROM l GROUP BY 1, 2, 3, 4 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""

_RETURN_MEASURES = [
    "line_count",
    "sold_quantity",
    "returned_quantity",
    "return_lines",
    "gross_revenue",
    "returned_revenue",
]


def _return_columns() -> list[F.Column]:
    return [
        F.col("line_count").alias("lines"),
        "return_lines",
        "sold_quantity",
        "returned_quantity",
        percent("returned_quantity", "sold_quantity").alias("return_rate_pct"),
        "gross_revenue",
        "returned_revenue",
        percent("returned_revenue", "gross_revenue").alias("revenue_return_pct"),
    ]


def return_rate_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity and revenue booked back per product, against what was sold.

    ``sold_quantity`` and ``gross_revenue`` sum the positive quantities and amounts,
    ``returned_quantity`` and ``returned_revenue`` the negated negative ones, so a
    return line counts once on the return side.  The rates are returned over sold,
    in percent to two places, NULL when nothing was sold.  One row per sold product
    plus one NULL-key row for lines with a NULL or unknown product key, ordered by
    return rate, highest first, then product key.
    """
    rows = by_dimension_key(
        rollup_by_key(sales, products, "product_key", ["product_name", "category"], _RETURN_MEASURES)
    )
    return rows.select("product_key", "product_name", "category", *_return_columns()).orderBy(
        F.col("return_rate_pct").desc_nulls_last(), F.col("product_key").asc_nulls_first()
    )


def _returns_sql(keys: str) -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE f.quantity < 0)::BIGINT AS return_lines,
       coalesce(sum(f.quantity) FILTER (WHERE f.quantity > 0), 0)::BIGINT AS sold_quantity,
       coalesce(-sum(f.quantity) FILTER (WHERE f.quantity < 0), 0)::BIGINT AS returned_quantity,
       {sql_pct("coalesce(-sum(f.quantity) FILTER (WHERE f.quantity < 0), 0)",
                "coalesce(sum(f.quantity) FILTER (WHERE f.quantity > 0), 0)")} AS return_rate_pct,
       coalesce(sum(f.sales_amount) FILTER (WHERE f.sales_amount > 0), 0)::BIGINT AS gross_revenue,
       coalesce(-sum(f.sales_amount) FILTER (WHERE f.sales_amount < 0), 0)::BIGINT AS returned_revenue,
       {sql_pct("coalesce(-sum(f.sales_amount) FILTER (WHERE f.sales_amount < 0), 0)",
                "coalesce(sum(f.sales_amount) FILTER (WHERE f.sales_amount > 0), 0)")} AS revenue_return_pct
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY {keys}
"""


RETURN_RATE_BY_PRODUCT_SQL = (
    _returns_sql("p.product_key, p.product_name, p.category")
    + "ORDER BY return_rate_pct DESC NULLS LAST, product_key NULLS FIRST\n"
)


def return_rate_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The return figures of :func:`return_rate_by_product` per product category.

    Lines of unknown products join the NULL category.  Ordered by category, NULL first.
    """
    rollup = rollup_by_key(sales, products, "product_key", ["category"], _RETURN_MEASURES)
    rows = by_attributes(rollup, ["category"])
    return rows.select("category", *_return_columns()).orderBy(F.col("category").asc_nulls_first())


RETURN_RATE_BY_CATEGORY_SQL = _returns_sql("p.category") + "ORDER BY category NULLS FIRST\n"


def price_consistency_audit(sales: DataFrame) -> DataFrame:
    """Lines whose amount differs from price times quantity, per order year.

    ``checked_lines`` have an amount, a price and a quantity; ``mismatched_lines`` are
    those among them whose difference ``sales_amount - price * quantity`` is not 0.
    ``net_difference`` sums the differences (0 when there are none) and
    ``max_abs_difference`` is the largest absolute one (NULL without checked lines).
    Lines without an order date form the NULL year, listed first.
    """
    diff = F.col("sales_amount") - F.col("price") * F.col("quantity")
    yearly = sales.groupBy(order_year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(diff).alias("checked_lines"),
        F.count(F.when(diff != 0, 1)).alias("mismatched_lines"),
        F.coalesce(exact_sum(F.when(diff != 0, diff)), F.lit(0)).alias("net_difference"),
        F.max(F.abs(diff)).alias("max_abs_difference"),
    )
    return yearly.select(
        "order_year",
        "lines",
        "checked_lines",
        "mismatched_lines",
        percent("mismatched_lines", "checked_lines").alias("mismatch_share_pct"),
        "net_difference",
        "max_abs_difference",
    ).orderBy(F.col("order_year").asc_nulls_first())


PRICE_CONSISTENCY_AUDIT_SQL = f"""
WITH l AS (SELECT *, (sales_amount - price * quantity)::BIGINT AS d FROM fact_sales)
SELECT year(order_date)::BIGINT AS order_year, count(*)::BIGINT AS lines,
       count(d)::BIGINT AS checked_lines,
       count(*) FILTER (WHERE d <> 0)::BIGINT AS mismatched_lines,
       {sql_pct("count(*) FILTER (WHERE d <> 0)", "count(d)")} AS mismatch_share_pct,
       coalesce(sum(d) FILTER (WHERE d <> 0), 0)::BIGINT AS net_difference,
       max(abs(d))::BIGINT AS max_abs_difference
FROM l GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

#: Orders with at least this many lines share the last basket size.
BASKET_MAX_LINES = 5


def basket_size_profile(sales: DataFrame, max_lines: int = BASKET_MAX_LINES) -> DataFrame:
    """Orders by number of lines, with their quantity, revenue and revenue per order.

    An order is a non-NULL order number; every line of it counts, repeated lines and
    returns included.  ``basket_lines`` is its line count, with ``max_lines`` standing
    for that many or more.  Lines without an order number belong to no order: they
    form one row with a NULL ``basket_lines`` and no orders, listed first, so the
    lines and revenue of all rows add up to the fact's.  ``avg_order_revenue`` is
    revenue per order (not per line) to two places, and ``order_share_pct`` the share
    of all orders.

    Lines are summed per order first (one shuffle of per-order partial sums, a NULL
    order number combined map-side like any hot key); the second aggregation has at
    most ``max_lines + 1`` groups.
    """
    orders = sales.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity").alias("quantity"),
        exact_sum("sales_amount").alias("revenue"),
    )
    size = F.when(F.col("order_number").isNotNull(), F.least(F.col("lines"), F.lit(max_lines)))
    profile = orders.groupBy(size.cast("bigint").alias("basket_lines")).agg(
        F.count("order_number").alias("total_orders"),
        exact_sum("lines").alias("total_lines"),
        exact_sum("quantity").alias("total_quantity"),
        exact_sum("revenue").alias("total_revenue"),
    )
    averaged = profile.withColumn(
        "avg_order_revenue", rounded_ratio("total_revenue", "total_orders")
    )
    return with_share(averaged, "total_orders", "order_share_pct").orderBy(
        F.col("basket_lines").asc_nulls_first()
    )


BASKET_SIZE_PROFILE_SQL = f"""
WITH o AS (
  SELECT order_number, count(*) AS lines, sum(quantity) AS quantity, sum(sales_amount) AS revenue
  FROM fact_sales GROUP BY order_number
), g AS (
  SELECT CASE WHEN order_number IS NOT NULL THEN least(lines, 5) END AS basket_lines,
         count(order_number)::BIGINT AS total_orders, sum(lines)::BIGINT AS total_lines,
         sum(quantity)::BIGINT AS total_quantity, sum(revenue)::BIGINT AS total_revenue
  FROM o GROUP BY 1
)
SELECT basket_lines::BIGINT AS basket_lines, total_orders, total_lines, total_quantity,
       total_revenue, {sql_ratio('total_revenue', 'total_orders')} AS avg_order_revenue,
       {sql_pct('total_orders', '(SELECT count(DISTINCT order_number) FROM fact_sales)')}
         AS order_share_pct
FROM g ORDER BY basket_lines NULLS FIRST
"""

shipping_delay_profile_job = star_job(shipping_delay_profile, "sales")
late_line_report_job = star_job(late_line_report, "sales")
return_rate_by_product_job = star_job(return_rate_by_product, "sales", "products")
return_rate_by_category_job = star_job(return_rate_by_category, "sales", "products")
price_consistency_audit_job = star_job(price_consistency_audit, "sales")
basket_size_profile_job = star_job(basket_size_profile, "sales")

#: Cross-check statements of the operational reports.
SQL = {
    "shipping_delay_profile": SHIPPING_DELAY_PROFILE_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "price_consistency_audit": PRICE_CONSISTENCY_AUDIT_SQL,
    "basket_size_profile": BASKET_SIZE_PROFILE_SQL,
}
