"""Exploration, data-quality and headline-KPI reports.

Profiles of the three tables and their columns, the domains of the categorical
dimension columns, age, cost and date ranges, the NULL audit of the fact, headline
KPIs, revenue breakdowns by country, category and year, and the top and bottom
product and customer lists.

Every fact row is an order line; repeated rows count each time.  Joins keep every
line, and lines with a NULL or unknown key fall into one NULL group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    as_of_date,
    exact_sum,
    full_name,
    mean_value,
    month_span,
    null_count,
    order_year,
    truncated_mean,
    years_between,
)
from ledgerlens.operators import (
    by_attributes,
    distinct_total,
    profile_columns,
    profile_tables,
    rollup_by_key,
    top_rows,
    totals_by_key,
)
from ledgerlens.plans._common import (
    DEFAULT_AS_OF,
    sql_age,
    sql_name,
    sql_span,
    sql_trunc_mean,
    star_job,
)
from ledgerlens.plans.products import category_totals
from ledgerlens.sources import DEFAULT_NAMESPACE, SCHEMAS, Star

# -- profiles ----------------------------------------------------------------------


def table_inventory(star: Star) -> DataFrame:
    """One row per star table with its namespace, type and row count, by name."""
    return profile_tables(star.tables(), star.namespace, star.table_type)


TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{DEFAULT_NAMESPACE}' AS table_schema, '{name}' AS table_name, "
    f"'BASE TABLE' AS table_type, (SELECT count(*) FROM {name})::BIGINT AS row_count"
    for name in sorted(SCHEMAS)
) + "\nORDER BY table_name"


def column_inventory(star: Star) -> DataFrame:
    """Every column of the three tables: type, nullability and NULL count."""
    return profile_columns(star.tables())


COLUMN_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, 'YES' AS is_nullable, "
    f"(SELECT count(*) - count({f.name}) FROM {table})::BIGINT AS null_count"
    for table in sorted(SCHEMAS)
    for f in SCHEMAS[table].fields
)

# -- customer dimension -------------------------------------------------------------


def customer_count(customers: DataFrame) -> DataFrame:
    """All customers of the dimension, buyers or not."""
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


CUSTOMER_COUNT_SQL = "SELECT count(*)::BIGINT AS total_customers FROM dim_customers"


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Distinct country values as stored, NULL first, ascending."""
    return customers.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


DISTINCT_COUNTRIES_SQL = (
    "SELECT DISTINCT country FROM dim_customers ORDER BY country ASC NULLS FIRST"
)


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Customers per gender value, NULL as one group."""
    return customers.groupBy("gender").agg(F.count(F.lit(1)).alias("total"))


GENDER_DISTRIBUTION_SQL = (
    "SELECT gender, count(*)::BIGINT AS total FROM dim_customers GROUP BY gender"
)


def marital_status_distribution(customers: DataFrame) -> DataFrame:
    """Customers per marital status value, NULL as one group."""
    return customers.groupBy("marital_status").agg(F.count(F.lit(1)).alias("total"))


MARITAL_STATUS_DISTRIBUTION_SQL = (
    "SELECT marital_status, count(*)::BIGINT AS total FROM dim_customers GROUP BY marital_status"
)


def customer_age_range(
    customers: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Youngest, oldest and truncated average age over known birthdates.

    Age counts calendar years (``year(as_of) - year(birthdate)``), so it ignores the
    birthday and may be negative for a birthdate after ``as_of``.
    """
    aged = customers.where(F.col("birthdate").isNotNull()).select(
        years_between("birthdate", as_of_date(as_of)).alias("age")
    )
    return aged.agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        truncated_mean("age").cast("bigint").alias("avg_age"),
    )


CUSTOMER_AGE_RANGE_SQL = f"""
SELECT min(age)::BIGINT AS min_age, max(age)::BIGINT AS max_age, {sql_trunc_mean('age')} AS avg_age
FROM (SELECT {sql_age('birthdate')} AS age FROM dim_customers WHERE birthdate IS NOT NULL)
"""

# -- product dimension --------------------------------------------------------------


def product_count(products: DataFrame) -> DataFrame:
    """All products of the dimension, sold or not."""
    return products.agg(F.count(F.lit(1)).alias("total_products"))


PRODUCT_COUNT_SQL = "SELECT count(*)::BIGINT AS total_products FROM dim_products"


def category_assortment(products: DataFrame) -> DataFrame:
    """Distinct subcategories and products per category, most products first."""
    return (
        products.groupBy("category")
        .agg(
            F.countDistinct("subcategory").alias("total_subcategories"),
            F.count(F.lit(1)).alias("total_products"),
        )
        .orderBy(F.col("total_products").desc())
    )


CATEGORY_ASSORTMENT_SQL = """
SELECT category, count(DISTINCT subcategory)::BIGINT AS total_subcategories,
       count(*)::BIGINT AS total_products
FROM dim_products GROUP BY category ORDER BY total_products DESC
"""


def product_line_distribution(products: DataFrame) -> DataFrame:
    """Products per product line, largest first."""
    return (
        products.groupBy("product_line")
        .agg(F.count(F.lit(1)).alias("total_products"))
        .orderBy(F.col("total_products").desc())
    )


PRODUCT_LINE_DISTRIBUTION_SQL = """
SELECT product_line, count(*)::BIGINT AS total_products
FROM dim_products GROUP BY product_line ORDER BY total_products DESC
"""


def cost_range_by_category(products: DataFrame) -> DataFrame:
    """Minimum, maximum and truncated average unit cost per category."""
    return (
        products.groupBy("category")
        .agg(
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
            mean_value(products, "cost").alias("avg_cost"),
        )
        .orderBy(F.col("avg_cost").desc_nulls_last())
    )


COST_RANGE_BY_CATEGORY_SQL = f"""
SELECT category, min(cost)::BIGINT AS min_cost, max(cost)::BIGINT AS max_cost,
       {sql_trunc_mean('cost')} AS avg_cost
FROM dim_products GROUP BY category ORDER BY avg_cost DESC NULLS LAST
"""

# -- fact table ---------------------------------------------------------------------


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    bounds = sales.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return bounds.withColumn(
        "months_of_data", month_span("first_order_date", "last_order_date")
    )


ORDER_DATE_RANGE_SQL = f"""
SELECT first_order_date, last_order_date, {sql_span('first_order_date', 'last_order_date')} AS months_of_data
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales)
"""


def order_line_count(sales: DataFrame) -> DataFrame:
    """Order lines in the fact, repeats and NULL-laden rows included."""
    return sales.agg(F.count(F.lit(1)).alias("total_order_lines"))


ORDER_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS total_order_lines FROM fact_sales"


def order_count(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL order numbers."""
    return sales.agg(F.countDistinct("order_number").alias("total_orders"))


ORDER_COUNT_SQL = "SELECT count(DISTINCT order_number)::BIGINT AS total_orders FROM fact_sales"

#: Fact columns whose NULLs the audit counts (``price`` is not audited).
AUDITED_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "sales_amount",
    "quantity",
)


def null_audit(sales: DataFrame) -> DataFrame:
    """One row of NULL counts; every count is NULL on an empty table."""
    return sales.agg(*[null_count(c).alias(f"null_{c}") for c in AUDITED_COLUMNS])


NULL_AUDIT_SQL = "SELECT " + ", ".join(
    f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_{c}" for c in AUDITED_COLUMNS
) + " FROM fact_sales"


def overall_kpis(sales: DataFrame) -> DataFrame:
    """Orders, buyers, products, revenue, quantity and truncated mean unit price.

    Counts use the fact's own keys, so keys unknown to a dimension are included.
    The price average is over lines, not weighted by quantity.  Each distinct count
    is its own single-column scalar subquery rather than one of three distinct
    aggregates in a single pass, which Spark would run by copying every line three
    more times.
    """
    sums = sales.agg(
        exact_sum("sales_amount").alias("total_revenue"),
        exact_sum("quantity").alias("total_quantity"),
        mean_value(sales, "price").alias("avg_unit_price"),
    )
    return sums.select(
        distinct_total(sales, "order_number").alias("total_orders"),
        distinct_total(totals_by_key(sales, "customer_key"), "customer_key").alias("total_customers"),
        distinct_total(totals_by_key(sales, "product_key"), "product_key").alias("total_products"),
        "total_revenue",
        "total_quantity",
        "avg_unit_price",
    )


OVERALL_KPIS_SQL = f"""
SELECT count(DISTINCT order_number)::BIGINT AS total_orders,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       count(DISTINCT product_key)::BIGINT AS total_products,
       sum(sales_amount)::BIGINT AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity,
       {sql_trunc_mean('price')} AS avg_unit_price
FROM fact_sales
"""

# -- breakdowns ---------------------------------------------------------------------


def revenue_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct buyers per customer country, revenue descending.

    Unmatched lines share the NULL country with customers whose country is NULL;
    buyers are counted by the fact's key, so unknown keys count under NULL.
    """
    rollup = rollup_by_key(sales, customers, "customer_key", ["country"], ["total_revenue"])
    return (
        by_attributes(rollup, ["country"])
        .select("country", "total_revenue", F.col("fact_keys").alias("total_customers"))
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


REVENUE_BY_COUNTRY_SQL = """
SELECT c.country, sum(f.sales_amount)::BIGINT AS total_revenue,
       count(DISTINCT f.customer_key)::BIGINT AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_revenue DESC NULLS LAST
"""


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and distinct orders per product category; an order counts in each category it touches."""
    return (
        category_totals(sales, products)
        .select("category", "total_revenue", "total_orders")
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, sum(f.sales_amount)::BIGINT AS total_revenue,
       count(DISTINCT f.order_number)::BIGINT AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST
"""


def revenue_by_year(sales: DataFrame) -> DataFrame:
    """Revenue and orders per calendar year; undated lines form the NULL year, first."""
    return (
        sales.groupBy(order_year("order_date").alias("order_year"))
        .agg(
            exact_sum("sales_amount").alias("total_revenue"),
            F.countDistinct("order_number").alias("total_orders"),
        )
        .orderBy(F.col("order_year").asc_nulls_first())
    )


REVENUE_BY_YEAR_SQL = """
SELECT year(order_date)::BIGINT AS order_year, sum(sales_amount)::BIGINT AS total_revenue,
       count(DISTINCT order_number)::BIGINT AS total_orders
FROM fact_sales GROUP BY order_year ORDER BY order_year ASC NULLS FIRST
"""

# -- top and bottom lists -----------------------------------------------------------


def _revenue_by_product_name(sales: DataFrame, products: DataFrame) -> DataFrame:
    rollup = rollup_by_key(sales, products, "product_key", ["product_name"], ["total_revenue"])
    return by_attributes(rollup, ["product_name"]).select("product_name", "total_revenue")


def top_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue; same-name products merge.

    Ties are broken by name ascending (NULL first), so the cut is deterministic.
    """
    return top_rows(
        _revenue_by_product_name(sales, products),
        [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
        n,
    )


TOP_PRODUCTS_SQL = """
SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY total_revenue DESC NULLS LAST, p.product_name ASC NULLS FIRST LIMIT 5
"""


def bottom_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue; NULL revenue is lowest."""
    return top_rows(
        _revenue_by_product_name(sales, products),
        [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        n,
    )


BOTTOM_PRODUCTS_SQL = """
SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY total_revenue ASC NULLS FIRST, p.product_name ASC NULLS FIRST LIMIT 5
"""


def top_customers(sales: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (first name, last name, country) groups with the highest revenue.

    Namesakes in one country merge; unmatched lines form one group named ``' '``.
    """
    names = ["first_name", "last_name", "country"]
    rollup = rollup_by_key(sales, customers, "customer_key", names, ["total_revenue"])
    ranked = top_rows(
        by_attributes(rollup, names),
        [F.col("total_revenue").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in names],
        n,
    )
    return ranked.select(
        full_name("first_name", "last_name").alias("customer_name"), "country", "total_revenue"
    )


TOP_CUSTOMERS_SQL = f"""
SELECT {sql_name('first_name', 'last_name')} AS customer_name, country, total_revenue
FROM (
  SELECT c.first_name, c.last_name, c.country, sum(f.sales_amount)::BIGINT AS total_revenue
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.first_name, c.last_name, c.country
  ORDER BY total_revenue DESC NULLS LAST, c.first_name ASC NULLS FIRST,
           c.last_name ASC NULLS FIRST, c.country ASC NULLS FIRST
  LIMIT 5
)
ORDER BY total_revenue DESC NULLS LAST, first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST, country ASC NULLS FIRST
"""

# -- jobs over stored tables --------------------------------------------------------

table_inventory_job = star_job(table_inventory, "star")
column_inventory_job = star_job(column_inventory, "star")
customer_count_job = star_job(customer_count, "customers")
distinct_countries_job = star_job(distinct_countries, "customers")
gender_distribution_job = star_job(gender_distribution, "customers")
marital_status_distribution_job = star_job(marital_status_distribution, "customers")
customer_age_range_job = star_job(customer_age_range, "customers")
product_count_job = star_job(product_count, "products")
category_assortment_job = star_job(category_assortment, "products")
product_line_distribution_job = star_job(product_line_distribution, "products")
cost_range_by_category_job = star_job(cost_range_by_category, "products")
order_date_range_job = star_job(order_date_range, "sales")
order_line_count_job = star_job(order_line_count, "sales")
order_count_job = star_job(order_count, "sales")
null_audit_job = star_job(null_audit, "sales")
overall_kpis_job = star_job(overall_kpis, "sales")
revenue_by_country_job = star_job(revenue_by_country, "sales", "customers")
revenue_by_category_job = star_job(revenue_by_category, "sales", "products")
revenue_by_year_job = star_job(revenue_by_year, "sales")
top_products_job = star_job(top_products, "sales", "products")
bottom_products_job = star_job(bottom_products, "sales", "products")
top_customers_job = star_job(top_customers, "sales", "customers")

#: The exploration report, in presentation order: name -> (report, star attributes).
REPORTS = {
    "table_inventory": (table_inventory, ("star",)),
    "column_inventory": (column_inventory, ("star",)),
    "customer_count": (customer_count, ("customers",)),
    "distinct_countries": (distinct_countries, ("customers",)),
    "gender_distribution": (gender_distribution, ("customers",)),
    "marital_status_distribution": (marital_status_distribution, ("customers",)),
    "customer_age_range": (customer_age_range, ("customers",)),
    "product_count": (product_count, ("products",)),
    "category_assortment": (category_assortment, ("products",)),
    "product_line_distribution": (product_line_distribution, ("products",)),
    "cost_range_by_category": (cost_range_by_category, ("products",)),
    "order_date_range": (order_date_range, ("sales",)),
    "order_line_count": (order_line_count, ("sales",)),
    "order_count": (order_count, ("sales",)),
    "null_audit": (null_audit, ("sales",)),
    "overall_kpis": (overall_kpis, ("sales",)),
    "revenue_by_country": (revenue_by_country, ("sales", "customers")),
    "revenue_by_category": (revenue_by_category, ("sales", "products")),
    "revenue_by_year": (revenue_by_year, ("sales",)),
    "top_products": (top_products, ("sales", "products")),
    "bottom_products": (bottom_products, ("sales", "products")),
    "top_customers": (top_customers, ("sales", "customers")),
}

#: Cross-check statements of the exploration reports.
SQL = {
    "table_inventory": TABLE_INVENTORY_SQL,
    "column_inventory": COLUMN_INVENTORY_SQL,
    "customer_count": CUSTOMER_COUNT_SQL,
    "distinct_countries": DISTINCT_COUNTRIES_SQL,
    "gender_distribution": GENDER_DISTRIBUTION_SQL,
    "marital_status_distribution": MARITAL_STATUS_DISTRIBUTION_SQL,
    "customer_age_range": CUSTOMER_AGE_RANGE_SQL,
    "product_count": PRODUCT_COUNT_SQL,
    "category_assortment": CATEGORY_ASSORTMENT_SQL,
    "product_line_distribution": PRODUCT_LINE_DISTRIBUTION_SQL,
    "cost_range_by_category": COST_RANGE_BY_CATEGORY_SQL,
    "order_date_range": ORDER_DATE_RANGE_SQL,
    "order_line_count": ORDER_LINE_COUNT_SQL,
    "order_count": ORDER_COUNT_SQL,
    "null_audit": NULL_AUDIT_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_year": REVENUE_BY_YEAR_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "bottom_products": BOTTOM_PRODUCTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
}
