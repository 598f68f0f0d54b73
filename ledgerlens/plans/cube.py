"""Subtotals of sales by every combination of year, country and category.

A dashboard that lets its users filter by any of these needs exact distinct counts for each
combination, and distinct counts don't add up.  Spark's own ``cube`` copies every line for each subtotal
and each counted column.  Here the lines are read once for the sums and once for each count:

- sums are taken by finest cell first, and only those few cells are copied;
- for a distinct count, each order (or buyer) is reduced to the set of its cells.  Each subtotal
  then gets one from every order that has a cell in it, which needs no further shuffle of orders.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum, order_year
from ledgerlens.operators import enrich
from ledgerlens.plans._common import star_job

#: The columns of a cell, and the flags that say that a subtotal is over all their values.
CELL = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}


def _subtotals(cell: Column, columns: dict[str, str]) -> Column:
    """The subtotals that ``cell`` is part of, itself included, as an array of structs."""
    return F.array(
        *(
            F.struct(
                *(F.when(~F.lit(every), cell[c]).alias(c) for c, every in zip(columns, over, strict=True)),
                *(F.lit(every).alias(flag) for flag, every in zip(columns.values(), over, strict=True)),
            )
            for over in product([False, True], repeat=len(columns))
        )
    )


def cube_totals(
    lines: DataFrame, columns: dict[str, str], sums: dict[str, str], distinct: dict[str, str]
) -> DataFrame:
    """Totals of ``lines`` for each combination of ``columns`` and for all subtotals.

    ``columns`` maps each column to the name of its flag, which is true where the row is over all of its
    values.  ``sums`` and ``distinct`` map new columns to the ones that are summed, or whose different
    non-NULL values are counted.  NULL is a value like any other in ``columns``.
    """
    measures = [*sums, *distinct]
    empty = {m: F.lit(None).cast("bigint") for m in measures}
    own = lambda made: [(F.col(m) if m in made else empty[m]).alias(m) for m in measures]
    cell = F.struct(*columns)
    cells = lines.groupBy(*columns).agg(*(exact_sum(c).alias(name) for name, c in sums.items()))
    parts = cells.select(F.explode(_subtotals(cell, columns)).alias("cell"), *own(sums))
    for name, column in distinct.items():
        # Partial sets are merged before the shuffle, and a set holds no more than all cells.
        found = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set(cell).alias("cells"))
        every = F.array_distinct(F.flatten(F.transform("cells", lambda c: _subtotals(c, columns))))
        counted = found.select(F.explode(every).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(name))
        parts = parts.union(counted.select("cell", *own([name])))
    totals = parts.groupBy("cell").agg(
        *(exact_sum(m).alias(m) for m in sums),
        *(F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in distinct),
    )
    return totals.select("cell.*", *measures)


def sales_cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and buyers by year, country and category, with all subtotals.

    A column that a row is over all values of is NULL and its flag (``all_years``,
    ``all_countries``, ``all_categories``) true.  Real NULLs, of undated lines and of unknown
    customers or products, form groups of their own with the flag false.  A buyer is a non-NULL
    customer key of the fact.
    """
    keys = ["order_number", "customer_key", "product_key", "sales_amount", "quantity"]
    lines = sales.select(order_year("order_date").alias("order_year"), *keys)
    lines = enrich(lines, products, "product_key", ["category"]).drop("dim_key")
    lines = enrich(lines, customers, "customer_key", ["country"])
    return cube_totals(
        lines,
        CELL,
        sums={"total_revenue": "sales_amount", "total_quantity": "quantity"},
        distinct={"total_orders": "order_number", "total_customers": "customer_key"},
    )


SALES_CUBE_SQL = """
WITH l AS (
  SELECT year(f.order_date)::BIGINT AS order_year, c.country, p.category,
         f.order_number, f.customer_key, f.sales_amount, f.quantity
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
                    LEFT JOIN dim_products p ON f.product_key = p.product_key
)
SELECT order_year, country, category, grouping(order_year) = 1 AS all_years,
       grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       sum(sales_amount)::BIGINT AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number)::BIGINT AS total_orders,
       count(DISTINCT customer_key)::BIGINT AS total_customers
FROM l GROUP BY CUBE (order_year, country, category)
"""

sales_cube_job = star_job(sales_cube, "sales", "customers", "products")

#: Cross-check statements.
SQL: dict[str, str] = {"sales_cube": SALES_CUBE_SQL}
