"""Data-quality audits, approximate KPIs and revenue reconciliation.

- The audits measure what the reports deliberately do not repair: lines with NULL
  or unknown keys, exact re-deliveries of lines, and dimension keys that are missing
  or repeated (a repeated key would multiply revenue in every joined report).
- The approximate KPIs replace exact distinct counts by mergeable HyperLogLog
  sketches.  A sketch is a few kilobytes whatever the volume, so the aggregation
  needs no shuffle of distinct values; at small counts the sketch is exact.
- The reconciliation checks that the revenue of the breakdown reports adds up to the
  headline revenue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum, mean_value, month_name, order_month, order_year
from ledgerlens.operators import duplicate_audit, key_audit, orphan_audit
from ledgerlens.plans import customers as customer_reports
from ledgerlens.plans import exploration, products as product_reports, trends
from ledgerlens.plans._common import star_job

#: log2 of the number of sketch buckets: relative standard error about 0.8 %.
SKETCH_LG_K = 14


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Aggregate: estimated number of distinct non-NULL values (bigint)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def referential_integrity_audit(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Lines whose customer or product key is NULL or missing from its dimension."""
    rows = [
        orphan_audit(sales, customers, "customer_key").select(
            F.lit("customer_key").alias("key_column"), "*"
        ),
        orphan_audit(sales, products, "product_key").select(
            F.lit("product_key").alias("key_column"), "*"
        ),
    ]
    return reduce(DataFrame.unionByName, rows)


def _orphan_sql(key: str, dim: str) -> str:
    return f"""
SELECT '{key}' AS key_column,
       count(*) FILTER (WHERE f.{key} IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND d.{key} IS NULL)::BIGINT AS orphan_lines,
       count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND d.{key} IS NULL)::BIGINT AS orphan_keys,
       sum(f.sales_amount) FILTER (WHERE f.{key} IS NOT NULL AND d.{key} IS NULL)::BIGINT AS orphan_revenue
FROM fact_sales f LEFT JOIN (SELECT DISTINCT {key} FROM {dim}) d ON f.{key} = d.{key}
"""


REFERENTIAL_INTEGRITY_AUDIT_SQL = (
    _orphan_sql("customer_key", "dim_customers")
    + "UNION ALL"
    + _orphan_sql("product_key", "dim_products")
)


def duplicate_line_audit(sales: DataFrame) -> DataFrame:
    """Exact re-deliveries of whole order lines; nothing is removed."""
    return duplicate_audit(sales)


DUPLICATE_LINE_AUDIT_SQL = """
WITH g AS (
  SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
         sales_amount, quantity, price, loaded_at, count(*) AS copies
  FROM fact_sales
  GROUP BY order_number, product_key, customer_key, order_date, shipping_date, due_date,
           sales_amount, quantity, price, loaded_at
)
SELECT coalesce(sum(copies), 0)::BIGINT AS total_lines, count(*)::BIGINT AS distinct_lines,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_lines,
       coalesce(sum((copies - 1) * sales_amount), 0)::BIGINT AS repeated_revenue
FROM g
"""


def dimension_key_audit(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Whether each dimension key is present and unique."""
    return key_audit(customers, "customer_key", "dim_customers").unionByName(
        key_audit(products, "product_key", "dim_products")
    )


def _key_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE {key} IS NULL)::BIGINT AS null_keys,
       count(DISTINCT {key})::BIGINT AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1))::BIGINT AS repeated_keys,
       (count(*) FILTER (WHERE {key} IS NULL) = 0 AND
        (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                               GROUP BY {key} HAVING count(*) > 1)) = 0) AS key_ok
FROM {table}
"""


DIMENSION_KEY_AUDIT_SQL = (
    _key_sql("dim_customers", "customer_key") + "UNION ALL" + _key_sql("dim_products", "product_key")
)


def overall_kpis_approx(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Headline KPIs with sketched distinct counts; revenue, quantity and price exact."""
    return sales.agg(
        approx_distinct("order_number", lg_k).alias("approx_orders"),
        approx_distinct("customer_key", lg_k).alias("approx_customers"),
        approx_distinct("product_key", lg_k).alias("approx_products"),
        exact_sum("sales_amount").alias("total_revenue"),
        exact_sum("quantity").alias("total_quantity"),
        mean_value(sales, "price").alias("avg_unit_price"),
    )


def monthly_trend_approx(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Monthly trend with sketched distinct orders and buyers; sums exact."""
    monthly = trends.dated_lines(sales).groupBy(
        order_year("order_date").alias("order_year"),
        order_month("order_date").alias("order_month"),
    ).agg(
        exact_sum("sales_amount").alias("total_revenue"),
        approx_distinct("order_number", lg_k).alias("approx_orders"),
        approx_distinct("customer_key", lg_k).alias("approx_customers"),
        exact_sum("quantity").alias("total_quantity"),
    )
    return monthly.select(
        "order_year",
        "order_month",
        month_name("order_month").alias("month_name"),
        "total_revenue",
        "approx_orders",
        "approx_customers",
        "total_quantity",
    ).orderBy("order_year", "order_month")


#: Reports whose revenue must reconcile with the headline revenue.
RECONCILED = {
    "revenue_by_country": (exploration.revenue_by_country, ("sales", "customers")),
    "revenue_by_category": (exploration.revenue_by_category, ("sales", "products")),
    "revenue_by_year": (exploration.revenue_by_year, ("sales",)),
    "customer_overview": (customer_reports.customer_overview, ("sales", "customers")),
    "segment_summary": (customer_reports.segment_summary, ("sales", "customers")),
    "product_overview": (product_reports.product_overview, ("sales", "products")),
    "monthly_trend": (trends.monthly_trend, ("sales",)),
    "category_monthly_trend": (product_reports.category_monthly_trend, ("sales", "products")),
}


def kpi_reconciliation(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each breakdown report against the headline revenue.

    The difference is 0 except for the monthly reports, which leave out lines
    without an order date.
    """
    frames = {"sales": sales, "customers": customers, "products": products}
    rows = [
        report(*(frames[t] for t in tables)).agg(
            exact_sum("total_revenue").alias("report_revenue")
        ).select(F.lit(name).alias("report_name"), "report_revenue")
        for name, (report, tables) in RECONCILED.items()
    ]
    overall = sales.select(exact_sum("sales_amount")).scalar()
    return (
        reduce(DataFrame.unionByName, rows)
        .withColumn("overall_revenue", overall)
        .withColumn("difference", F.col("overall_revenue") - F.col("report_revenue"))
    )


def _reconciliation_sql() -> str:
    statements = {
        **exploration.SQL,
        **customer_reports.SQL,
        **product_reports.SQL,
        **trends.SQL,
    }
    parts = [
        f"SELECT '{name}' AS report_name, "
        f"(SELECT sum(total_revenue) FROM ({statements[name]}))::BIGINT AS report_revenue"
        for name in RECONCILED
    ]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({union}), o AS (SELECT sum(sales_amount)::BIGINT AS overall_revenue FROM fact_sales)
SELECT report_name, report_revenue, (SELECT overall_revenue FROM o) AS overall_revenue,
       ((SELECT overall_revenue FROM o) - report_revenue)::BIGINT AS difference
FROM r
"""


KPI_RECONCILIATION_SQL = _reconciliation_sql()

referential_integrity_audit_job = star_job(
    referential_integrity_audit, "sales", "customers", "products"
)
duplicate_line_audit_job = star_job(duplicate_line_audit, "sales")
dimension_key_audit_job = star_job(dimension_key_audit, "customers", "products")
overall_kpis_approx_job = star_job(overall_kpis_approx, "sales")
monthly_trend_approx_job = star_job(monthly_trend_approx, "sales")
kpi_reconciliation_job = star_job(kpi_reconciliation, "sales", "customers", "products")

#: Cross-check statements.  The approximate reports have none: their figures are
#: estimates, checked against the exact reports within a tolerance instead.
SQL = {
    "referential_integrity_audit": REFERENTIAL_INTEGRITY_AUDIT_SQL,
    "duplicate_line_audit": DUPLICATE_LINE_AUDIT_SQL,
    "dimension_key_audit": DIMENSION_KEY_AUDIT_SQL,
    "kpi_reconciliation": KPI_RECONCILIATION_SQL,
}
