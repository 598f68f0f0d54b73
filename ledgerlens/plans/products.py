"""Product performance reports: scorecards, extremes, shares, trend and margins.

Lines are aggregated by the fact's product key before they meet the product
dimension wherever the measures allow it (sums, counts, extremes), so popular
products are combined map-side and the join carries one row per product.  Only the
reports that count distinct orders per category join at line grain; the product
dimension is then broadcast when its measured size allows.

Reports at product grain have one row per dimension key among matched lines plus one
NULL-key row for every line whose key is NULL or unknown.  Products without sales
never appear.  Unless stated otherwise rows are ordered by revenue, highest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    exact_sum,
    month_name,
    order_month,
    order_year,
    percent,
    ratio_at_least,
    rounded_ratio,
)
from ledgerlens.operators import (
    by_attributes,
    by_dimension_key,
    classify,
    compare_to_mean,
    enrich,
    extremes,
    rollup_by_key,
    top_rows,
    with_share,
)
from ledgerlens.plans._common import sql_line_avg, sql_pct, sql_ratio, sql_trunc_mean, star_job


def _by_revenue() -> F.Column:
    return F.col("total_revenue").desc_nulls_last()


_JOIN = "FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key"


def _profit() -> F.Column:
    """Revenue less cost times quantity at the product's one cost; NULL if any term is."""
    return F.col("total_revenue") - F.col("cost") * F.col("total_quantity")


OVERVIEW_ATTRIBUTES = ["product_name", "category", "subcategory", "product_line", "cost"]
OVERVIEW_MEASURES = ["total_quantity", "total_revenue", "amount_count"]


def overview_columns() -> list[F.Column]:
    """Columns of :func:`product_overview`, from a product's attributes and totals."""
    return [
        F.col("product_key"),
        *map(F.col, OVERVIEW_ATTRIBUTES),
        F.col("total_orders"),
        F.col("total_quantity"),
        F.col("total_revenue"),
        rounded_ratio("total_revenue", "amount_count").alias("avg_order_value"),
        _profit().alias("total_profit"),
    ]


def product_overview(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Scorecard per sold product: attributes, orders, quantity, revenue, mean line, profit.

    ``avg_order_value`` is the mean line amount to two places.  ``total_profit`` is
    ``total_revenue - cost * total_quantity``, not a sum of line profits, so a line
    with a NULL amount or quantity does not drop out of one term only.
    """
    rows = by_dimension_key(
        rollup_by_key(sales, products, "product_key", OVERVIEW_ATTRIBUTES, OVERVIEW_MEASURES, orders=True)
    )
    return rows.select(*overview_columns()).orderBy(_by_revenue(), F.col("product_key").asc_nulls_first())


PRODUCT_OVERVIEW_SQL = f"""
SELECT p.product_key, p.product_name, p.category, p.subcategory, p.product_line, p.cost,
       count(DISTINCT f.order_number)::BIGINT AS total_orders,
       sum(f.quantity)::BIGINT AS total_quantity, sum(f.sales_amount)::BIGINT AS total_revenue,
       {sql_line_avg('f.sales_amount')} AS avg_order_value,
       (sum(f.sales_amount) - p.cost * sum(f.quantity))::BIGINT AS total_profit
{_JOIN}
GROUP BY p.product_key, p.product_name, p.category, p.subcategory, p.product_line, p.cost
ORDER BY total_revenue DESC NULLS LAST
"""


def _name_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    rollup = rollup_by_key(
        sales, products, "product_key", ["product_name", "category"], ["total_revenue"]
    )
    return by_attributes(rollup, ["product_name", "category"]).select(
        "product_name", "category", "total_revenue"
    )


def _name_order() -> list[F.Column]:
    return [F.col("product_name").asc_nulls_first(), F.col("category").asc_nulls_first()]


def top_products_labelled(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best (product name, category) pairs by revenue, labelled ``Top n``."""
    best = top_rows(_name_category_revenue(sales, products), [_by_revenue(), *_name_order()], n)
    return best.withColumn("performance_label", F.lit(f"Top {n}"))


def bottom_products_labelled(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` worst sold pairs by revenue (NULL lowest), labelled ``Bottom n``."""
    worst = top_rows(
        _name_category_revenue(sales, products),
        [F.col("total_revenue").asc_nulls_first(), *_name_order()],
        n,
    )
    return worst.withColumn("performance_label", F.lit(f"Bottom {n}"))


def _labelled_sql(direction: str, label: str) -> str:
    return f"""
SELECT product_name, category, total_revenue, '{label}' AS performance_label FROM (
  SELECT p.product_name, p.category, sum(f.sales_amount)::BIGINT AS total_revenue
  {_JOIN}
  GROUP BY p.product_name, p.category
  ORDER BY total_revenue {direction}, p.product_name ASC NULLS FIRST, p.category ASC NULLS FIRST
  LIMIT 5
) ORDER BY total_revenue {direction}, product_name ASC NULLS FIRST, category ASC NULLS FIRST
"""


TOP_PRODUCTS_LABELLED_SQL = _labelled_sql("DESC NULLS LAST", "Top 5")
BOTTOM_PRODUCTS_LABELLED_SQL = _labelled_sql("ASC NULLS FIRST", "Bottom 5")


def top_bottom_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Both revenue extremes of (name, category) pairs in one result, ties kept.

    A pair is kept when it ranks within ``n`` from the top (NULL last) or from the
    bottom (NULL first); a pair in both ends appears once, as ``Top n``.
    """
    ends = extremes(
        _name_category_revenue(sales, products), "total_revenue", n, f"Top {n}", f"Bottom {n}"
    )
    return ends.orderBy(_by_revenue(), *_name_order())


TOP_BOTTOM_PRODUCTS_SQL = f"""
WITH g AS (
  SELECT p.product_name, p.category, sum(f.sales_amount)::BIGINT AS total_revenue
  {_JOIN} GROUP BY p.product_name, p.category
), r AS (
  SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank_top,
            rank() OVER (ORDER BY total_revenue ASC NULLS FIRST) AS rank_bottom
  FROM g
)
SELECT product_name, category, total_revenue,
       CASE WHEN rank_top <= 5 THEN 'Top 5' ELSE 'Bottom 5' END AS performance_label
FROM r WHERE rank_top <= 5 OR rank_bottom <= 5
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
"""


def category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products, orders, quantity and revenue per category.

    ``total_products`` counts matched dimension keys, so unmatched lines add none;
    an order counts in every category it touches.
    """
    lines = enrich(
        sales.select("product_key", "order_number", "quantity", "sales_amount"),
        products,
        "product_key",
        ["category"],
    )
    return lines.groupBy("category").agg(
        F.countDistinct("dim_key").alias("total_products"),
        F.countDistinct("order_number").alias("total_orders"),
        exact_sum("quantity").alias("total_quantity"),
        exact_sum("sales_amount").alias("total_revenue"),
    )


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`category_totals` and each category's revenue share."""
    totals = category_totals(sales, products)
    return with_share(totals, "total_revenue", "revenue_share_pct").orderBy(_by_revenue())


CATEGORY_SHARE_SQL = f"""
WITH g AS (
  SELECT p.category, count(DISTINCT p.product_key)::BIGINT AS total_products,
         count(DISTINCT f.order_number)::BIGINT AS total_orders,
         sum(f.quantity)::BIGINT AS total_quantity, sum(f.sales_amount)::BIGINT AS total_revenue
  {_JOIN} GROUP BY p.category
)
SELECT *, {sql_pct('total_revenue', '(SELECT sum(total_revenue) FROM g)')} AS revenue_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST
"""


def subcategory_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Subcategory quantity and revenue, and revenue share within the parent category.

    Sorted by category (NULL first), then revenue descending.
    """
    rollup = rollup_by_key(
        sales, products, "product_key", ["category", "subcategory"],
        ["total_quantity", "total_revenue"],
    )
    rows = by_attributes(rollup, ["category", "subcategory"]).select(
        "category", "subcategory", "total_quantity", "total_revenue"
    )
    return with_share(
        rows, "total_revenue", "revenue_share_within_category_pct", within=["category"]
    ).orderBy(F.col("category").asc_nulls_first(), _by_revenue(), F.col("subcategory").asc_nulls_first())


SUBCATEGORY_SHARE_SQL = f"""
WITH g AS (
  SELECT p.category, p.subcategory, sum(f.quantity)::BIGINT AS total_quantity,
         sum(f.sales_amount)::BIGINT AS total_revenue
  {_JOIN} GROUP BY p.category, p.subcategory
)
SELECT category, subcategory, total_quantity, total_revenue,
       {sql_pct('total_revenue', 'sum(total_revenue) OVER (PARTITION BY category)')}
         AS revenue_share_within_category_pct
FROM g ORDER BY category ASC NULLS FIRST, total_revenue DESC NULLS LAST, subcategory ASC NULLS FIRST
"""


def product_vs_average(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold product's revenue against the truncated mean of all product revenues.

    The mean includes the NULL-key row; a revenue equal to the mean is
    ``Above Average`` and a NULL revenue ``Below Average``.
    """
    rows = by_dimension_key(
        rollup_by_key(
            sales, products, "product_key", ["product_name", "category", "subcategory"],
            ["total_revenue"],
        )
    )
    return compare_to_mean(
        rows, "total_revenue", "overall_avg_revenue", "diff_from_avg", "performance_vs_avg"
    ).orderBy(_by_revenue(), F.col("product_key").asc_nulls_first())


PRODUCT_VS_AVERAGE_SQL = f"""
WITH g AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory,
         sum(f.sales_amount)::BIGINT AS total_revenue
  {_JOIN} GROUP BY p.product_key, p.product_name, p.category, p.subcategory
)
SELECT product_key, product_name, category, subcategory, total_revenue,
       (SELECT {sql_trunc_mean('total_revenue')} FROM g) AS overall_avg_revenue,
       (total_revenue - (SELECT {sql_trunc_mean('total_revenue')} FROM g))::BIGINT AS diff_from_avg,
       CASE WHEN total_revenue >= (SELECT {sql_trunc_mean('total_revenue')} FROM g)
            THEN 'Above Average' ELSE 'Below Average' END AS performance_vs_avg
FROM g ORDER BY total_revenue DESC NULLS LAST
"""


def product_line_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products, quantity, revenue, mean line amount and revenue share per product line.

    ``avg_revenue_per_order`` is, despite its name, the mean line amount to two places.
    """
    rollup = rollup_by_key(
        sales, products, "product_key", ["product_line"],
        ["total_quantity", "total_revenue", "amount_count"],
    )
    rows = by_attributes(rollup, ["product_line"]).select(
        "product_line",
        F.col("dim_keys").alias("total_products"),
        "total_quantity",
        "total_revenue",
        rounded_ratio("total_revenue", "amount_count").alias("avg_revenue_per_order"),
    )
    return with_share(rows, "total_revenue", "revenue_share_pct").orderBy(_by_revenue())


PRODUCT_LINE_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT p.product_line, count(DISTINCT p.product_key)::BIGINT AS total_products,
         sum(f.quantity)::BIGINT AS total_quantity, sum(f.sales_amount)::BIGINT AS total_revenue,
         {sql_line_avg('f.sales_amount')} AS avg_revenue_per_order
  {_JOIN} GROUP BY p.product_line
)
SELECT *, {sql_pct('total_revenue', '(SELECT sum(total_revenue) FROM g)')} AS revenue_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST
"""


def category_monthly_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per product category, undated lines dropped.

    Lines are first summed per product and month, so the join sees one row per
    product and month instead of one per line.  Sorted by year, month, then revenue
    descending.
    """
    monthly = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(
            "product_key",
            order_year("order_date").alias("order_year"),
            order_month("order_date").alias("order_month"),
        )
        .agg(exact_sum("sales_amount").alias("total_revenue"))
    )
    rows = enrich(monthly, products, "product_key", ["category"]).groupBy(
        "order_year", "order_month", "category"
    ).agg(exact_sum("total_revenue").alias("total_revenue"))
    return rows.select(
        "order_year",
        "order_month",
        month_name("order_month").alias("month_name"),
        "category",
        "total_revenue",
    ).orderBy("order_year", "order_month", _by_revenue(), F.col("category").asc_nulls_first())


CATEGORY_MONTHLY_TREND_SQL = f"""
SELECT year(f.order_date)::BIGINT AS order_year, month(f.order_date)::BIGINT AS order_month,
       monthname(make_date(2000, month(f.order_date)::INT, 1)) AS month_name, p.category,
       sum(f.sales_amount)::BIGINT AS total_revenue
{_JOIN} WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY order_year, order_month, total_revenue DESC NULLS LAST, category ASC NULLS FIRST
"""

#: Default margin bands in percent: at least ``HIGH`` is high, at least ``MEDIUM`` medium.
HIGH = 50
MEDIUM = 20


def product_margin(
    sales: DataFrame, products: DataFrame, high: float = HIGH, medium: float = MEDIUM
) -> DataFrame:
    """Profit, margin and margin band of every sold product.

    ``profit_margin_pct`` is ``100 * total_profit / total_revenue`` rounded to two
    places; the band is decided on the exact ratio, so 49.996 is ``Medium Margin``
    even though it shows as 50.00.  An undefined margin is ``Low Margin``.
    """
    rows = by_dimension_key(
        rollup_by_key(
            sales, products, "product_key", ["product_name", "category", "subcategory", "cost"],
            ["total_revenue", "total_quantity"],
        )
    ).withColumn("total_profit", _profit())
    band = classify(
        [
            (ratio_at_least("total_profit", "total_revenue", high), "High Margin"),
            (ratio_at_least("total_profit", "total_revenue", medium), "Medium Margin"),
        ],
        "Low Margin",
    )
    return rows.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "total_revenue",
        "total_profit",
        percent("total_profit", "total_revenue").alias("profit_margin_pct"),
        band.alias("margin_category"),
    ).orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("product_key").asc_nulls_first())


def _band_sql(threshold: float) -> str:
    p, r = "CAST(total_profit AS HUGEINT)", "CAST(total_revenue AS HUGEINT)"
    t = f"CAST({threshold} AS DECIMAL(38, 6))"
    return f"(({r} > 0 AND 100 * {p} >= {t} * {r}) OR ({r} < 0 AND 100 * {p} <= {t} * {r}))"


PRODUCT_MARGIN_SQL = f"""
WITH g AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         sum(f.sales_amount)::BIGINT AS total_revenue,
         (sum(f.sales_amount) - p.cost * sum(f.quantity))::BIGINT AS total_profit
  {_JOIN} GROUP BY p.product_key, p.product_name, p.category, p.subcategory, p.cost
)
SELECT product_key, product_name, category, subcategory, cost, total_revenue, total_profit,
       {sql_ratio('total_profit', 'total_revenue', 100)} AS profit_margin_pct,
       CASE WHEN {_band_sql(HIGH)} THEN 'High Margin' WHEN {_band_sql(MEDIUM)} THEN 'Medium Margin'
            ELSE 'Low Margin' END AS margin_category
FROM g ORDER BY profit_margin_pct DESC NULLS LAST, product_key ASC NULLS FIRST
"""

product_overview_job = star_job(product_overview, "sales", "products")
top_products_labelled_job = star_job(top_products_labelled, "sales", "products")
bottom_products_labelled_job = star_job(bottom_products_labelled, "sales", "products")
top_bottom_products_job = star_job(top_bottom_products, "sales", "products")
category_share_job = star_job(category_share, "sales", "products")
subcategory_share_job = star_job(subcategory_share, "sales", "products")
product_vs_average_job = star_job(product_vs_average, "sales", "products")
product_line_performance_job = star_job(product_line_performance, "sales", "products")
category_monthly_trend_job = star_job(category_monthly_trend, "sales", "products")
product_margin_job = star_job(product_margin, "sales", "products")

#: The product report, in presentation order: name -> (report, star attributes).
REPORTS = {
    "product_overview": (product_overview, ("sales", "products")),
    "top_products_labelled": (top_products_labelled, ("sales", "products")),
    "bottom_products_labelled": (bottom_products_labelled, ("sales", "products")),
    "top_bottom_products": (top_bottom_products, ("sales", "products")),
    "category_share": (category_share, ("sales", "products")),
    "subcategory_share": (subcategory_share, ("sales", "products")),
    "product_vs_average": (product_vs_average, ("sales", "products")),
    "product_line_performance": (product_line_performance, ("sales", "products")),
    "category_monthly_trend": (category_monthly_trend, ("sales", "products")),
    "product_margin": (product_margin, ("sales", "products")),
}

#: Cross-check statements of the product reports.
SQL = {
    "product_overview": PRODUCT_OVERVIEW_SQL,
    "top_products_labelled": TOP_PRODUCTS_LABELLED_SQL,
    "bottom_products_labelled": BOTTOM_PRODUCTS_LABELLED_SQL,
    "top_bottom_products": TOP_BOTTOM_PRODUCTS_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "subcategory_share": SUBCATEGORY_SHARE_SQL,
    "product_vs_average": PRODUCT_VS_AVERAGE_SQL,
    "product_line_performance": PRODUCT_LINE_PERFORMANCE_SQL,
    "category_monthly_trend": CATEGORY_MONTHLY_TREND_SQL,
    "product_margin": PRODUCT_MARGIN_SQL,
}
