"""Customer segmentation reports: profiles, segments, rankings, shares and retention.

Lines are aggregated by the fact's customer key before they meet the customer
dimension (see :mod:`ledgerlens.operators.rollups`), so the join carries one row per
customer rather than one per line, and the guest-checkout account -- which can hold
a large share of all lines -- is combined map-side instead of landing in one task.

Reports at customer grain have one row per dimension key among matched lines plus
one NULL-key row that gathers every line whose key is NULL or unknown.  Customers
without lines never appear.  Unless stated otherwise rows are ordered by revenue,
highest first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    as_of_date,
    exact_sum,
    full_name,
    month_span,
    percent,
    rounded_ratio,
    years_between,
)
from ledgerlens.operators import (
    by_attributes,
    by_dimension_key,
    classify,
    rank_leaders,
    rollup_by_key,
    totals_with_orders,
    with_share,
)
from ledgerlens.plans._common import (
    DEFAULT_AS_OF,
    sql_age,
    sql_line_avg,
    sql_name,
    sql_pct,
    sql_span,
    star_job,
)

#: Default segment thresholds: (minimum lifespan in months, revenue to exceed).
VIP = (12, 5000)
REGULAR = (6, 1000)


def _by_revenue() -> F.Column:
    return F.col("total_revenue").desc_nulls_last()


OVERVIEW_ATTRIBUTES = ["first_name", "last_name", "country", "gender", "marital_status", "birthdate"]
OVERVIEW_MEASURES = ["first_order_date", "last_order_date", "total_revenue", "total_quantity", "amount_count"]


def overview_columns(as_of: dt.date | str | None = DEFAULT_AS_OF) -> list[F.Column]:
    """Columns of :func:`customer_overview`, from a customer's attributes and totals."""
    return [
        F.col("customer_key"),
        full_name("first_name", "last_name").alias("customer_name"),
        F.col("country"),
        F.col("gender"),
        F.col("marital_status"),
        years_between("birthdate", as_of_date(as_of)).alias("age"),
        F.col("first_order_date"),
        F.col("last_order_date"),
        month_span("first_order_date", "last_order_date").alias("customer_lifespan_months"),
        F.col("total_orders"),
        F.col("total_revenue"),
        F.col("total_quantity"),
        rounded_ratio("total_revenue", "amount_count").alias("avg_order_value"),
    ]


def customer_overview(
    sales: DataFrame, customers: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Lifetime profile of every buying customer.

    Attributes and calendar-year age, first and last order date, lifespan in month
    boundaries, distinct orders, revenue, quantity and ``avg_order_value``, which is
    the mean line amount to two places (a mean per line, not per order).
    """
    rows = by_dimension_key(
        rollup_by_key(sales, customers, "customer_key", OVERVIEW_ATTRIBUTES, OVERVIEW_MEASURES, orders=True)
    )
    return rows.select(*overview_columns(as_of)).orderBy(
        _by_revenue(), F.col("customer_key").asc_nulls_first()
    )


CUSTOMER_OVERVIEW_SQL = f"""
SELECT c.customer_key, {sql_name('c.first_name', 'c.last_name')} AS customer_name,
       c.country, c.gender, c.marital_status, {sql_age('c.birthdate')} AS age,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       {sql_span('min(f.order_date)', 'max(f.order_date)')} AS customer_lifespan_months,
       count(DISTINCT f.order_number)::BIGINT AS total_orders,
       sum(f.sales_amount)::BIGINT AS total_revenue, sum(f.quantity)::BIGINT AS total_quantity,
       {sql_line_avg('f.sales_amount')} AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name, c.country, c.gender, c.marital_status, c.birthdate
ORDER BY total_revenue DESC NULLS LAST
"""


def segment_of(
    lifespan: F.Column, revenue: F.Column, vip: tuple[int, int] = VIP, regular: tuple[int, int] = REGULAR
) -> F.Column:
    """The segment of a customer with this lifespan in months and revenue."""
    return classify(
        [
            ((lifespan >= vip[0]) & (revenue > vip[1]), "VIP"),
            ((lifespan >= regular[0]) & (revenue > regular[1]), "Regular"),
        ],
        "New",
    )


def customer_segments(
    sales: DataFrame,
    customers: DataFrame,
    vip: tuple[int, int] = VIP,
    regular: tuple[int, int] = REGULAR,
) -> DataFrame:
    """``VIP``, ``Regular`` or ``New`` for each buying customer, by lifespan and revenue.

    First match wins: ``VIP`` needs a lifespan of at least ``vip[0]`` months and
    revenue above ``vip[1]``; ``Regular`` the same with ``regular``; anything else,
    unknown values included, is ``New``.  Recency plays no part.
    """
    attrs = ["first_name", "last_name", "country", "gender"]
    measures = ["first_order_date", "last_order_date", "total_revenue"]
    rows = by_dimension_key(rollup_by_key(sales, customers, "customer_key", attrs, measures))
    rows = rows.select(
        "customer_key",
        full_name("first_name", "last_name").alias("customer_name"),
        "country",
        "gender",
        month_span("first_order_date", "last_order_date").alias("lifespan_months"),
        "total_revenue",
    )
    segment = segment_of(F.col("lifespan_months"), F.col("total_revenue"), vip, regular)
    return rows.withColumn("customer_segment", segment).orderBy(
        _by_revenue(), F.col("customer_key").asc_nulls_first()
    )


def _segments_sql(vip: tuple[int, int] = VIP, regular: tuple[int, int] = REGULAR) -> str:
    return f"""
SELECT customer_key, customer_name, country, gender, lifespan_months, total_revenue,
       CASE WHEN lifespan_months >= {vip[0]} AND total_revenue > {vip[1]} THEN 'VIP'
            WHEN lifespan_months >= {regular[0]} AND total_revenue > {regular[1]} THEN 'Regular'
            ELSE 'New' END AS customer_segment
FROM (
  SELECT c.customer_key, {sql_name('c.first_name', 'c.last_name')} AS customer_name, c.country, c.gender,
         {sql_span('min(f.order_date)', 'max(f.order_date)')} AS lifespan_months,
         sum(f.sales_amount)::BIGINT AS total_revenue
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.customer_key, c.first_name, c.last_name, c.country, c.gender
)
"""


CUSTOMER_SEGMENTS_SQL = _segments_sql() + "ORDER BY total_revenue DESC NULLS LAST\n"


def segment_summary(
    sales: DataFrame,
    customers: DataFrame,
    vip: tuple[int, int] = VIP,
    regular: tuple[int, int] = REGULAR,
) -> DataFrame:
    """Customers, revenue and revenue share of each segment of :func:`customer_segments`.

    The NULL-key row adds revenue but no customer.
    """
    segments = customer_segments(sales, customers, vip, regular)
    summary = segments.groupBy("customer_segment").agg(
        F.count("customer_key").alias("total_customers"),
        exact_sum("total_revenue").alias("total_revenue"),
    )
    return with_share(summary, "total_revenue", "revenue_share_pct").orderBy(_by_revenue())


def _segment_summary_sql(vip: tuple[int, int] = VIP, regular: tuple[int, int] = REGULAR) -> str:
    return f"""
WITH s AS ({_segments_sql(vip, regular)}),
g AS (
  SELECT customer_segment, count(customer_key)::BIGINT AS total_customers,
         sum(total_revenue)::BIGINT AS total_revenue
  FROM s GROUP BY customer_segment
)
SELECT customer_segment, total_customers, total_revenue,
       {sql_pct('total_revenue', '(SELECT sum(total_revenue) FROM g)')} AS revenue_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST
"""


SEGMENT_SUMMARY_SQL = _segment_summary_sql()


def customer_ranking(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue customers with their rank among all customers.

    Ties share a rank and leave a gap; at most ``n`` rows even when tied, the cut
    taking lower customer keys first (the NULL key before all).
    """
    rows = by_dimension_key(
        rollup_by_key(
            sales, customers, "customer_key", ["first_name", "last_name", "country"],
            ["total_revenue"], orders=True,
        )
    ).select(
        "customer_key",
        full_name("first_name", "last_name").alias("customer_name"),
        "country",
        "total_revenue",
        "total_orders",
    )
    ranked = rank_leaders(
        rows, "total_revenue", [F.col("customer_key").asc_nulls_first()], n, "revenue_rank"
    )
    return ranked.orderBy("revenue_rank", F.col("customer_key").asc_nulls_first())


CUSTOMER_RANKING_SQL = f"""
WITH g AS (
  SELECT c.customer_key, {sql_name('c.first_name', 'c.last_name')} AS customer_name, c.country,
         sum(f.sales_amount)::BIGINT AS total_revenue,
         count(DISTINCT f.order_number)::BIGINT AS total_orders
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.customer_key, c.first_name, c.last_name, c.country
), r AS (
  SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::BIGINT AS revenue_rank FROM g
)
SELECT customer_key, customer_name, country, total_revenue, total_orders, revenue_rank
FROM r ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS FIRST LIMIT 10
"""


def _attribute_share(sales: DataFrame, customers: DataFrame, attribute: str, share: bool) -> DataFrame:
    rollup = rollup_by_key(sales, customers, "customer_key", [attribute], ["total_revenue"])
    rows = by_attributes(rollup, [attribute]).select(
        attribute, F.col("fact_keys").alias("total_customers"), "total_revenue"
    )
    if share:
        rows = with_share(rows, "total_revenue", "revenue_share_pct")
    return rows.orderBy(_by_revenue())


def _attribute_share_sql(attribute: str, share: bool) -> str:
    pct = (
        f", {sql_pct('total_revenue', '(SELECT sum(total_revenue) FROM g)')} AS revenue_share_pct"
        if share
        else ""
    )
    return f"""
WITH g AS (
  SELECT c.{attribute}, count(DISTINCT f.customer_key)::BIGINT AS total_customers,
         sum(f.sales_amount)::BIGINT AS total_revenue
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.{attribute}
)
SELECT {attribute}, total_customers, total_revenue{pct}
FROM g ORDER BY total_revenue DESC NULLS LAST
"""


def country_share(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, revenue and revenue share per customer country (unmatched lines under NULL)."""
    return _attribute_share(sales, customers, "country", share=True)


COUNTRY_SHARE_SQL = _attribute_share_sql("country", True)


def gender_share(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, revenue and revenue share per gender value (unmatched lines under NULL)."""
    return _attribute_share(sales, customers, "gender", share=True)


GENDER_SHARE_SQL = _attribute_share_sql("gender", True)


def revenue_by_marital_status(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers and revenue per marital status (unmatched lines under NULL)."""
    return _attribute_share(sales, customers, "marital_status", share=False)


REVENUE_BY_MARITAL_STATUS_SQL = _attribute_share_sql("marital_status", False)

#: Age bands: (label, lowest age, highest age), checked in order; older is ``65+``.
AGE_BANDS = (
    ("25 - 34", 25, 34),
    ("35 - 44", 35, 44),
    ("45 - 54", 45, 54),
    ("55 - 64", 55, 64),
)


def age_group_revenue(
    sales: DataFrame, customers: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Buyers, revenue and mean line amount per band of calendar-year age.

    Only lines of matched customers with a known birthdate count.  Ages below 25,
    negative ones included, are ``Under 25``.
    """
    rollup = rollup_by_key(
        sales, customers, "customer_key", ["birthdate"], ["total_revenue", "amount_count"]
    )
    aged = rollup.enriched.where(
        F.col("dim_key").isNotNull() & F.col("birthdate").isNotNull()
    ).withColumn("age", years_between("birthdate", as_of_date(as_of)))
    age = F.col("age")
    band = classify(
        [(age < 25, "Under 25")] + [(age.between(lo, hi), label) for label, lo, hi in AGE_BANDS],
        "65+",
    )
    return (
        aged.groupBy(band.alias("age_group"))
        .agg(
            F.count("dim_key").alias("total_customers"),
            exact_sum("total_revenue").alias("total_revenue"),
            exact_sum("amount_count").alias("amount_count"),
        )
        .select(
            "age_group",
            "total_customers",
            "total_revenue",
            rounded_ratio("total_revenue", "amount_count").alias("avg_order_value"),
        )
        .orderBy(_by_revenue())
    )


AGE_GROUP_REVENUE_SQL = f"""
WITH a AS (
  SELECT c.customer_key, {sql_age('c.birthdate')} AS age, f.sales_amount
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE c.birthdate IS NOT NULL
)
SELECT CASE WHEN age < 25 THEN 'Under 25' WHEN age BETWEEN 25 AND 34 THEN '25 - 34'
            WHEN age BETWEEN 35 AND 44 THEN '35 - 44' WHEN age BETWEEN 45 AND 54 THEN '45 - 54'
            WHEN age BETWEEN 55 AND 64 THEN '55 - 64' ELSE '65+' END AS age_group,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(sales_amount)::BIGINT AS total_revenue,
       {sql_line_avg('sales_amount')} AS avg_order_value
FROM a GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST
"""


def buyer_retention(sales: DataFrame, repeat_max: int = 5) -> DataFrame:
    """Share of buyers with one order, two to ``repeat_max`` orders, or more.

    Orders are distinct non-NULL order numbers per fact customer key.  A key with no
    countable order is a ``Loyal Buyer``; the NULL-key group counts no customer.
    """
    orders = totals_with_orders(sales, "customer_key").select("customer_key", "total_orders")
    n = F.col("total_orders")
    buyer_type = classify(
        [(n == 1, "One-time Buyer"), (n.between(2, repeat_max), "Repeat Buyer")], "Loyal Buyer"
    )
    counted = orders.groupBy(buyer_type.alias("buyer_type")).agg(
        F.count("customer_key").alias("total_customers")
    )
    return with_share(counted, "total_customers", "customer_share_pct").orderBy(
        F.col("total_customers").desc()
    )


BUYER_RETENTION_SQL = f"""
WITH o AS (
  SELECT customer_key, count(DISTINCT order_number) AS orders FROM fact_sales GROUP BY customer_key
), g AS (
  SELECT CASE WHEN orders = 1 THEN 'One-time Buyer' WHEN orders BETWEEN 2 AND 5 THEN 'Repeat Buyer'
              ELSE 'Loyal Buyer' END AS buyer_type,
         count(customer_key)::BIGINT AS total_customers
  FROM o GROUP BY 1
)
SELECT buyer_type, total_customers,
       {sql_pct('total_customers', '(SELECT sum(total_customers) FROM g)')} AS customer_share_pct
FROM g ORDER BY total_customers DESC
"""

def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers per month of first order, and how many of them buy again later.

    A buyer is a non-NULL fact customer key (unknown keys included); only dated lines
    count.  A buyer's cohort is the calendar month of their first order.  For each
    cohort and each ``months_since_first`` (calendar months after the cohort month,
    0 for the cohort month itself) ``active_customers`` counts the cohort's buyers with
    a line in that month, ``cohort_customers`` the cohort's size and ``retention_pct``
    the share of the cohort still active.  Months without an active buyer have no row.
    Ordered by cohort, then months since first.

    The lines are first reduced to distinct ``(customer, month)`` pairs (combined
    map-side, so the guest account becomes one row per month and task); each buyer's
    first month is then a window over at most one row per calendar month.
    """
    month_index = (F.year("order_date") * 12 + F.month("order_date") - 1).cast("bigint")
    active = (
        sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .select("customer_key", month_index.alias("month_index"))
        .distinct()
    )
    first = F.min("month_index").over(Window.partitionBy("customer_key"))
    grid = (
        active.withColumn("cohort_index", first)
        .groupBy("cohort_index", (F.col("month_index") - F.col("cohort_index")).alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every buyer is active in the cohort month, so that cell is the cohort's size.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_index")
    )
    return (
        grid.withColumn("cohort_customers", size)
        .select(
            F.floor(F.col("cohort_index") / 12).cast("bigint").alias("cohort_year"),
            (F.col("cohort_index") % 12 + 1).cast("bigint").alias("cohort_month"),
            "months_since_first",
            "active_customers",
            "cohort_customers",
            percent("active_customers", "cohort_customers").alias("retention_pct"),
        )
        .orderBy("cohort_year", "cohort_month", "months_since_first")
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_key, year(order_date) * 12 + month(order_date) - 1 AS m
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), f AS (SELECT customer_key, min(m) AS c FROM a GROUP BY customer_key),
g AS (SELECT f.c, a.m - f.c AS k, count(*) AS n FROM a JOIN f USING (customer_key) GROUP BY 1, 2),
s AS (SELECT c, n AS n0 FROM g WHERE k = 0)
SELECT (g.c // 12)::BIGINT AS cohort_year, (g.c % 12 + 1)::BIGINT AS cohort_month,
       g.k::BIGINT AS months_since_first, g.n::BIGINT AS active_customers,
       s.n0::BIGINT AS cohort_customers, {sql_pct('g.n', 's.n0')} AS retention_pct
FROM g JOIN s USING (c) ORDER BY 1, 2, 3
"""

def customer_recency_frequency(
    sales: DataFrame,
    recent_days: int = 90,
    lapsing_days: int = 365,
    repeat_min: int = 2,
    frequent_min: int = 5,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Buyers and revenue by how recently and how often they ordered.

    A buyer is a non-NULL fact customer key (unknown keys included); only dated lines
    count.  Recency is measured in days from a buyer's last order date to ``as_of``.
    Without ``as_of`` it is the latest order date that is not after its own line's
    load time, so the report describes the data's own end rather than the day it
    runs, and a mis-keyed future date (which cannot have been ordered before it was
    loaded) does not move it; tables without ``loaded_at`` use the latest order date.
    A buyer whose last order date lies after it has negative days and is ``Active``.
    Up to ``recent_days`` is ``Active``, up to ``lapsing_days`` ``Lapsing``, older
    ``Lost``.  Frequency counts distinct non-NULL order numbers:
    ``frequent_min`` or more is ``Frequent``, ``repeat_min`` or more ``Repeat``, fewer
    ``One-time``.  Per pair of bands: buyers, their revenue, and both as shares of
    all buyers.  Ordered from the most recent and most frequent band.

    Lines are first reduced to ``(customer, order)`` pairs, which spreads the guest
    account over its many orders; the latest date is a one-row scalar subquery.
    """
    lines = sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    if as_of is not None:
        latest = F.lit(as_of)
    else:
        known = F.col("order_date").isNotNull()
        if "loaded_at" in sales.columns:
            known = known & (F.col("order_date") <= F.to_date("loaded_at"))
        latest = sales.where(known).select(F.max("order_date")).scalar()
    pairs = lines.groupBy("customer_key", "order_number").agg(
        F.max("order_date").alias("last_order_date"),
        exact_sum("sales_amount").alias("revenue"),
    )
    buyers = pairs.groupBy("customer_key").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.count("order_number").alias("orders"),
        exact_sum("revenue").alias("revenue"),
    )
    days = F.datediff(latest, F.col("last_order_date"))
    n = F.col("orders")
    recency = classify([(days <= recent_days, "Active"), (days <= lapsing_days, "Lapsing")], "Lost")
    frequency = classify([(n >= frequent_min, "Frequent"), (n >= repeat_min, "Repeat")], "One-time")
    grouped = buyers.groupBy(
        recency.alias("recency_band"), frequency.alias("frequency_band")
    ).agg(
        F.count(F.lit(1)).alias("total_customers"),
        exact_sum("revenue").alias("total_revenue"),
    )
    shared = with_share(
        with_share(grouped, "total_customers", "customer_share_pct"),
        "total_revenue",
        "revenue_share_pct",
    )
    rank = {"Active": 0, "Lapsing": 1, "Lost": 2, "Frequent": 0, "Repeat": 1, "One-time": 2}
    order = F.create_map(*[F.lit(x) for kv in rank.items() for x in kv])
    return shared.orderBy(order[F.col("recency_band")], order[F.col("frequency_band")])


CUSTOMER_RECENCY_FREQUENCY_SQL = f"""
WITH d AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
r AS (SELECT max(order_date) AS latest FROM d WHERE order_date <= CAST(loaded_at AS DATE)),
c AS (
  SELECT customer_key, max(order_date) AS last_date,
         count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue
  FROM d WHERE customer_key IS NOT NULL GROUP BY customer_key
), b AS (
  SELECT CASE WHEN date_diff('day', last_date, (SELECT latest FROM r)) <= 90 THEN 'Active'
              WHEN date_diff('day', last_date, (SELECT latest FROM r)) <= 365 THEN 'Lapsing'
              ELSE 'Lost' END AS recency_band,
         CASE WHEN orders >= 5 THEN 'Frequent' WHEN orders >= 2 THEN 'Repeat'
              ELSE 'One-time' END AS frequency_band,
         revenue
  FROM c
), g AS (
  SELECT recency_band, frequency_band, count(*)::BIGINT AS total_customers,
         sum(revenue)::BIGINT AS total_revenue
  FROM b GROUP BY 1, 2
)
SELECT recency_band, frequency_band, total_customers, total_revenue,
       {sql_pct('total_customers', '(SELECT sum(total_customers) FROM g)')} AS customer_share_pct,
       {sql_pct('total_revenue', '(SELECT sum(total_revenue) FROM g)')} AS revenue_share_pct
FROM g
ORDER BY CASE recency_band WHEN 'Active' THEN 0 WHEN 'Lapsing' THEN 1 ELSE 2 END,
         CASE frequency_band WHEN 'Frequent' THEN 0 WHEN 'Repeat' THEN 1 ELSE 2 END
"""

#: Years at whose ends customers are classified.
MIGRATION_YEARS = tuple(range(2019, 2025))


def segment_migration(
    sales: DataFrame,
    customers: DataFrame,
    years: Sequence[int] = MIGRATION_YEARS,
    vip: tuple[int, int] = VIP,
    regular: tuple[int, int] = REGULAR,
) -> DataFrame:
    """Customers by their segments at the end of one year and of the next.

    A customer's segment at a year's end follows the rules of :func:`customer_segments` over all of their
    lines ordered until then.  Who has no line yet has no segment: ``previous_segment`` is NULL in
    the year of the first order, and always in the first of ``years``.  Customers who stop buying keep being counted.
    Lines without a date, or whose customer the dimension doesn't have, play no part.

    One aggregation reduces the lines to a row for each customer with its state at every year's end.
    """
    until = {year: F.col("order_date") < F.lit(dt.date(year + 1, 1, 1)) for year in years}
    states = sales.where(F.col("order_date").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first"),
        *(F.max(F.when(seen, F.col("order_date"))).alias(f"last_{y}") for y, seen in until.items()),
        *(exact_sum(F.when(seen, F.col("sales_amount"))).alias(f"revenue_{y}") for y, seen in until.items()),
    )
    known = states.join(customers.select("customer_key").distinct(), "customer_key", "left_semi")
    segments = [
        F.when(
            F.col(f"last_{y}").isNotNull(),
            segment_of(month_span("first", f"last_{y}"), F.col(f"revenue_{y}"), vip, regular),
        )
        for y in years
    ]
    moves = F.array(
        *(
            F.struct(F.lit(y).cast("bigint"), before, now)
            for y, before, now in zip(years, [F.lit(None).cast("string"), *segments], segments, strict=False)
        )
    )
    return (
        known.select(F.inline(moves).alias("order_year", "previous_segment", "customer_segment"))
        .where(F.col("customer_segment").isNotNull())
        .groupBy("order_year", "previous_segment", "customer_segment")
        .agg(F.count(F.lit(1)).alias("total_customers"))
        .orderBy("order_year", F.col("previous_segment").asc_nulls_first(), "customer_segment")
    )


SEGMENT_MIGRATION_SQL = f"""
WITH y AS (SELECT unnest(range({MIGRATION_YEARS[0]}, {MIGRATION_YEARS[-1] + 1})) AS y),
s AS (
  SELECT y, f.customer_key, {sql_span('min(f.order_date)', 'max(f.order_date)')} AS lifespan,
         sum(f.sales_amount) AS revenue
  FROM y JOIN fact_sales f ON year(f.order_date) <= y
  WHERE f.customer_key IN (SELECT customer_key FROM dim_customers) GROUP BY y, f.customer_key
), g AS (
  SELECT y, customer_key, CASE WHEN lifespan >= {VIP[0]} AND revenue > {VIP[1]} THEN 'VIP'
         WHEN lifespan >= {REGULAR[0]} AND revenue > {REGULAR[1]} THEN 'Regular' ELSE 'New' END AS segment
  FROM s
)
SELECT g.y::BIGINT AS order_year, b.segment AS previous_segment, g.segment AS customer_segment,
       count(*)::BIGINT AS total_customers
FROM g LEFT JOIN g b ON b.y = g.y - 1 AND b.customer_key = g.customer_key
GROUP BY ALL ORDER BY order_year, previous_segment NULLS FIRST, customer_segment
"""

customer_overview_job = star_job(customer_overview, "sales", "customers")
customer_segments_job = star_job(customer_segments, "sales", "customers")
segment_summary_job = star_job(segment_summary, "sales", "customers")
customer_ranking_job = star_job(customer_ranking, "sales", "customers")
country_share_job = star_job(country_share, "sales", "customers")
gender_share_job = star_job(gender_share, "sales", "customers")
revenue_by_marital_status_job = star_job(revenue_by_marital_status, "sales", "customers")
age_group_revenue_job = star_job(age_group_revenue, "sales", "customers")
buyer_retention_job = star_job(buyer_retention, "sales")
customer_recency_frequency_job = star_job(customer_recency_frequency, "sales")
segment_migration_job = star_job(segment_migration, "sales", "customers")
customer_cohort_retention_job = star_job(customer_cohort_retention, "sales")

#: The customer report, in presentation order: name -> (report, star attributes).
REPORTS = {
    "customer_overview": (customer_overview, ("sales", "customers")),
    "customer_segments": (customer_segments, ("sales", "customers")),
    "segment_summary": (segment_summary, ("sales", "customers")),
    "customer_ranking": (customer_ranking, ("sales", "customers")),
    "country_share": (country_share, ("sales", "customers")),
    "gender_share": (gender_share, ("sales", "customers")),
    "revenue_by_marital_status": (revenue_by_marital_status, ("sales", "customers")),
    "age_group_revenue": (age_group_revenue, ("sales", "customers")),
    "buyer_retention": (buyer_retention, ("sales",)),
}

#: Cross-check statements of the customer reports.
SQL = {
    "customer_overview": CUSTOMER_OVERVIEW_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "customer_ranking": CUSTOMER_RANKING_SQL,
    "country_share": COUNTRY_SHARE_SQL,
    "gender_share": GENDER_SHARE_SQL,
    "revenue_by_marital_status": REVENUE_BY_MARITAL_STATUS_SQL,
    "age_group_revenue": AGE_GROUP_REVENUE_SQL,
    "buyer_retention": BUYER_RETENTION_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "customer_recency_frequency": CUSTOMER_RECENCY_FREQUENCY_SQL,
}
