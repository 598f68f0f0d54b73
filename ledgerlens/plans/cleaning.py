"""Splitting the order lines into a clean fact table and a quarantine.

Each line gets exactly one outcome, the first that applies: it is a surplus copy of an equal line, lacks
a value that reports need, refers to an unknown product or customer, or is accepted.  Both tables
are written by one pass and published together, so readers never see one without the other::

    <root>/runs/<n>/part=clean/outcome=accepted/    the accepted lines, with their own columns
    <root>/runs/<n>/part=quarantine/                all other lines, with their outcome
    <root>/CURRENT                                  number of the last complete run
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import classify
from ledgerlens.plans._storage import Storage, report_root
from ledgerlens.sources import read_star, table_path, validate_table

ACCEPTED, REPEATED = "accepted", "repeated"
#: Columns that a line must have, in the order in which they are looked at.
NEEDED = ("order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity")
#: Surplus copies of one line that are written by one task.
COPIES = 100_000


def _surplus_copies(counted: DataFrame, columns: list[str]) -> DataFrame:
    """All copies but the first of each line that occurs ``_copies`` times.

    A line with very many copies is dealt into parts, so that no task writes all of them.
    """
    several = counted.where("_copies > 1")
    parts = F.explode(F.expr(f"sequence(0, (_copies - 2) div {COPIES})")).alias("_part")
    dealt = several.select(*columns, "_copies", parts).repartition("_part", *columns)
    each = F.expr(f"sequence(1, least({COPIES}, _copies - 1 - _part * {COPIES}))")
    return dealt.select(*columns, F.explode(each).alias("_copy")).select(*columns)


def sort_out(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of ``sales`` with its ``outcome``.

    Copies are equal in all columns, NULLs included; one of them goes on to the other checks.  Returns,
    odd dates, a missing price and late arrival are no reasons to reject a line.
    """
    columns = sales.columns
    counted = sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = counted.select(*columns)
    reasons = [(F.col(c).isNull(), f"null_{c}") for c in NEEDED]
    for key, dimension in (("product_key", products), ("customer_key", customers)):
        # Few keys are unknown, so lines meet those and not the whole dimension.
        unknown = sales.select(key).distinct().join(dimension.select(key), key, "left_anti")
        unknown = unknown.select(F.col(key).alias(f"_unknown_{key}"))
        firsts = firsts.join(unknown, F.col(key) == F.col(f"_unknown_{key}"), "left")
        reasons.append((F.col(f"_unknown_{key}").isNotNull(), f"unknown_{key}"))
    firsts = firsts.select(*columns, classify(reasons, ACCEPTED).alias("outcome"))
    return firsts.union(_surplus_copies(counted, columns).withColumn("outcome", F.lit(REPEATED)))


def publish_clean_sales(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, root: str
) -> DataFrame:
    """Write the clean lines and the quarantine under ``root``; return lines and revenue by outcome.

    The new tables replace those of an earlier run when both are complete.
    """
    storage, number = Storage(spark, root), 0
    while storage.exists(f"{root}/runs/{number}/_SUCCESS"):
        number += 1
    run = f"{root}/runs/{number}"
    part = F.when(F.col("outcome") == ACCEPTED, "clean").otherwise("quarantine")
    lines = sort_out(sales, customers, products).withColumn("part", part)
    # A static overwrite clears what a stopped run left, and marks the folder when it is complete.
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("part", "outcome").parquet(run)
    # Without a line, a table has no folder yet.
    for folder, empty in (
        (f"{run}/part=clean/outcome={ACCEPTED}", sales.limit(0)),
        (f"{run}/part=quarantine", sales.limit(0).withColumn("outcome", F.lit(""))),
    ):
        if not storage.exists(folder):
            empty.write.parquet(folder)
    storage.write_atomically(f"{root}/CURRENT", str(number))
    rejected = read_quarantine(spark, root).select("outcome", "sales_amount")
    accepted = read_clean_sales(spark, root).select(F.lit(ACCEPTED).alias("outcome"), "sales_amount")
    return accepted.union(rejected).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").alias("total_revenue")
    )


def _current(spark: SparkSession, root: str) -> str:
    number = Storage(spark, root).read_text(spark, f"{root}/CURRENT")
    if number is None:
        raise FileNotFoundError(f"no complete run under {root}")
    return f"{root}/runs/{number}"


def read_clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """The accepted lines of the last complete run, as the reports take them."""
    return spark.read.parquet(f"{_current(spark, root)}/part=clean/outcome={ACCEPTED}")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The other lines of the last complete run, with their ``outcome``."""
    return spark.read.parquet(f"{_current(spark, root)}/part=quarantine")


CLEAN_SALES_PUBLISH_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_number, product_key, customer_key, order_date, shipping_date, due_date,
                 sales_amount, quantity, price, loaded_at) AS copy
  FROM fact_sales
), o AS (
  SELECT sales_amount, CASE WHEN copy > 1 THEN 'repeated'
         WHEN order_number IS NULL THEN 'null_order_number' WHEN product_key IS NULL THEN 'null_product_key'
         WHEN customer_key IS NULL THEN 'null_customer_key' WHEN order_date IS NULL THEN 'null_order_date'
         WHEN sales_amount IS NULL THEN 'null_sales_amount' WHEN quantity IS NULL THEN 'null_quantity'
         WHEN product_key NOT IN (SELECT product_key FROM dim_products) THEN 'unknown_product_key'
         WHEN customer_key NOT IN (SELECT customer_key FROM dim_customers) THEN 'unknown_customer_key'
         ELSE 'accepted' END AS outcome
  FROM n
)
SELECT outcome, count(*)::BIGINT AS line_count, sum(sales_amount)::BIGINT AS total_revenue FROM o GROUP BY outcome
"""


def clean_sales_publish_job(spark: SparkSession, path: str) -> DataFrame:
    """Sort out the order lines stored under ``path`` and publish both tables."""
    star = read_star(spark, path)
    sales = spark.read.parquet(table_path(path, "fact_sales"))
    validate_table(sales, "fact_sales")
    return publish_clean_sales(spark, sales, star.customers, star.products, f"{report_root(spark)}/clean_sales")


#: Cross-check statements.
SQL = {"clean_sales_publish": CLEAN_SALES_PUBLISH_SQL}
