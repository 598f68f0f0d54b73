"""The whole catalogue in A, B and C products, by their part in revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import percent
from ledgerlens.operators import classify
from ledgerlens.plans._common import sql_pct, star_job

#: Percent of revenue that better products must stay below for a product to be in class A or B.
A_LIMIT, B_LIMIT = 80, 95
#: Products without revenue are most of some catalogues; so many tasks share them.
_UNSOLD_BANDS = 64


def _with_better_revenue(products: DataFrame) -> DataFrame:
    """Add ``better``, the revenue of all products ranked above, and that of all, ``overall``.

    Products are put in bands of similar revenue, about nine percent wide.  Running totals are taken
    over the few bands and inside each band, so the catalogue is never ranked in one task.
    Products without revenue add nothing, so their order does not matter and they are spread.
    """
    revenue = F.col("total_revenue")
    size = F.floor(8 * F.log2(F.abs(revenue).cast("double")))
    banded = products.withColumns({
        "side": F.signum(revenue.cast("double")).cast("int"),
        "band": F.when(revenue > 0, size).when(revenue < 0, -size).otherwise(
            F.pmod(F.xxhash64("product_key"), F.lit(_UNSOLD_BANDS))
        ),
    })
    above = Window.orderBy(F.col("side").desc(), F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("side", "band").agg(F.sum("total_revenue").alias("in_band")).select(
        "side", "band",
        F.coalesce(F.sum("in_band").over(above), F.lit(0)).alias("in_better_bands"),
        F.sum("in_band").over(Window.partitionBy()).alias("overall"),
    )
    inside = (
        Window.partitionBy("side", "band")
        .orderBy(revenue.desc(), "product_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = banded.withColumn("better_in_band", F.coalesce(F.sum("total_revenue").over(inside), F.lit(0)))
    better = F.col("in_better_bands") + F.col("better_in_band")
    return ranked.join(bands, ["side", "band"]).withColumn("better", better)


def product_abc_classes(
    sales: DataFrame, products: DataFrame, a_limit: int = A_LIMIT, b_limit: int = B_LIMIT
) -> DataFrame:
    """Every product with its revenue, the cumulative share of revenue down to it, and its class.

    Products rank by revenue, equal ones by key.  A product is in class ``A`` if those above it bring
    less than ``a_limit`` percent of all revenue, in ``B`` if less than ``b_limit``, else in ``C``; so the
    one that crosses a limit stays in the better class.  Unsold products have revenue 0.
    Lines with a missing or unknown product play no part.  If there is no positive revenue overall,
    shares are NULL and all products are in ``C``.
    """
    sold = sales.groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))
    catalogue = products.select("product_key", "product_name", "category").join(sold, "product_key", "left")
    revenue = F.coalesce("revenue", F.lit(0)).alias("total_revenue")
    ranked = _with_better_revenue(catalogue.select("product_key", "product_name", "category", revenue))
    overall, better = F.col("overall"), F.col("better")
    return ranked.select(
        "product_key",
        "product_name",
        "category",
        "total_revenue",
        F.when(overall > 0, percent(better + F.col("total_revenue"), overall)).alias("cumulative_share_pct"),
        classify(
            [
                ((overall > 0) & (100 * better < a_limit * overall), "A"),
                ((overall > 0) & (100 * better < b_limit * overall), "B"),
            ],
            "C",
        ).alias("abc_class"),
    ).orderBy(F.col("total_revenue").desc(), "product_key")


PRODUCT_ABC_CLASSES_SQL = f"""
WITH r AS (
  SELECT p.product_key, p.product_name, p.category, coalesce(s.revenue, 0)::BIGINT AS total_revenue
  FROM dim_products p LEFT JOIN (
    SELECT product_key, sum(sales_amount) AS revenue FROM fact_sales GROUP BY product_key
  ) s ON p.product_key = s.product_key
), c AS (
  SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_key) AS so_far,
         sum(total_revenue) OVER () AS overall
  FROM r
)
SELECT product_key, product_name, category, total_revenue,
       CASE WHEN overall > 0 THEN {sql_pct('so_far', 'overall')} END AS cumulative_share_pct,
       CASE WHEN overall > 0 AND 100 * (so_far - total_revenue) < {A_LIMIT} * overall THEN 'A'
            WHEN overall > 0 AND 100 * (so_far - total_revenue) < {B_LIMIT} * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM c ORDER BY total_revenue DESC, product_key
"""

product_abc_classes_job = star_job(product_abc_classes, "sales", "products")

SQL = {"product_abc_classes": PRODUCT_ABC_CLASSES_SQL}
