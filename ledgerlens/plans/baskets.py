"""Products that customers buy together, for cross-selling.

Orders are reduced to their different products, and each order then yields its pairs of products.
An order with very many products would yield all its pairs in one task.  Its products are therefore
dealt into chunks, and each two chunks meet in a row of their own, which Spark spreads over
tasks.  Every pair still occurs exactly once.

The lines are dealt into parts by their number, so a task needs the same memory however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans._common import star_job

#: Products of an order whose pairs are made in one row; orders with more are dealt into chunks.
CHUNK = 256
#: Order lines for each part that one task works on.
LINES_IN_PART = 250_000


def _dealt(rows: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``rows`` in ``parts`` partitions by ``keys``; without a number Spark chooses when it groups them."""
    return rows.repartition(parts, *keys) if parts else rows


def baskets(sales: DataFrame, parts: int | None = None) -> DataFrame:
    """Different products of each order, as ``(order_number, product_key)``.

    Lines without an order number or product, and returns, are left out; a line whose quantity
    isn't known counts.
    """
    bought = F.col("quantity").isNull() | (F.col("quantity") >= 0)
    known = F.col("order_number").isNotNull() & F.col("product_key").isNotNull()
    lines = sales.where(known & bought).select("order_number", "product_key")
    return _dealt(lines, parts, "order_number", "product_key").distinct()


def product_pairs(bought: DataFrame, chunk: int = CHUNK, parts: int | None = None) -> DataFrame:
    """``(product_key_a, product_key_b)``, a below b, once for each order that has both."""
    bought = _dealt(bought, parts, "order_number")
    sizes = bought.groupBy("order_number").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = bought.join(sizes, "order_number").withColumn("chunks", F.expr(f"(n - 1) div {chunk} + 1"))
    own = F.pmod(F.xxhash64("product_key"), F.col("chunks")).alias("own")
    # A product goes to the row of its chunk and each other one.
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("other")
    dealt = several.select("order_number", "product_key", own, "chunks").select("*", other)
    meeting = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    dealt = dealt.select("order_number", "product_key", "own", *meeting)
    rows = _dealt(dealt, parts, "order_number", "low", "high").groupBy("order_number", "low", "high").agg(F.collect_list(F.struct("product_key", "own")).alias("items"))
    firsts = rows.select("low", "high", "items", F.explode("items").alias("a"))
    # Two products of one chunk share several rows; only that of their chunk alone counts.
    paired = """filter(items, b -> b.product_key > a.product_key
                and least(a.own, b.own) = low and greatest(a.own, b.own) = high)"""
    return firsts.select(
        F.col("a.product_key").alias("product_key_a"), F.explode(F.expr(paired)).alias("b")
    ).select("product_key_a", F.col("b.product_key").alias("product_key_b"))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than chance they do.

    ``orders_a`` and ``orders_b`` are the orders with each product, alone or not, and ``orders_together``
    those with both.  ``lift`` is ``orders_together`` divided by what it would be if products were
    bought independently.  Names are NULL for unknown products.  No pair is dropped for being rare.
    """
    parts = sales.count() // LINES_IN_PART + 1
    bought = baskets(sales, parts)
    orders = _dealt(bought.select("order_number"), parts, "order_number").distinct().agg(F.count(F.lit(1))).scalar()
    counts = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    names = products.select(F.col("product_key").alias("named_key"), "product_name")
    counts = counts.join(names, F.col("product_key") == F.col("named_key"), "left")
    side = lambda s: counts.select(
        F.col("product_key").alias(f"product_key_{s}"),
        F.col("product_name").alias(f"product_name_{s}"),
        F.col("orders").alias(f"orders_{s}"),
    )
    pairs = product_pairs(bought, parts=parts).groupBy("product_key_a", "product_key_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(side("a"), "product_key_a")
        .join(side("b"), "product_key_b")
        .select(
            "product_key_a",
            "product_key_b",
            "product_name_a",
            "product_name_b",
            "orders_a",
            "orders_b",
            "orders_together",
            (F.col("orders_together").cast("double") * orders / chance).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT order_number, product_key FROM fact_sales
  WHERE order_number IS NOT NULL AND product_key IS NOT NULL AND (quantity IS NULL OR quantity >= 0)
), n AS (
  SELECT b.product_key, any_value(p.product_name) AS product_name, count(*) AS orders
  FROM b LEFT JOIN dim_products p ON b.product_key = p.product_key GROUP BY b.product_key
), t AS (
  SELECT x.product_key AS a, y.product_key AS b, count(*) AS together
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2
)
SELECT t.a AS product_key_a, t.b AS product_key_b, na.product_name AS product_name_a,
       nb.product_name AS product_name_b, na.orders AS orders_a, nb.orders AS orders_b,
       together AS orders_together,
       together::DOUBLE * (SELECT count(DISTINCT order_number) FROM b) / (na.orders::DOUBLE * nb.orders) AS lift
FROM t JOIN n na ON na.product_key = t.a JOIN n nb ON nb.product_key = t.b
"""

products_bought_together_job = star_job(products_bought_together, "sales", "products")

#: Cross-check statements.
SQL = {"products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL}
