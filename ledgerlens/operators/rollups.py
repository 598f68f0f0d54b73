"""Aggregate-then-join rollups of the fact table by a dimension key.

Most reports group order lines by something a dimension says about them (a
customer's country, a product's category) or by the dimension row itself.  Joining
every line to the dimension first and grouping afterwards shuffles the whole fact
table through the join, and a hot key (the guest-checkout customer, a best-selling
product) lands in one join task.  These helpers reverse the order:

1. aggregate the lines by the fact's own key -- partial aggregation combines a hot
   key on the map side, so the shuffle carries one row per key and task;
2. join those per-key rows to the dimension -- one row per key on each side, so the
   join has no skew and is orders of magnitude smaller than the fact;
3. roll the per-key rows up to the report's grain.

That is exact for sums, counts, minima and maxima.  Distinct order counts do not add
up across merged keys, so when a report needs them the first step groups by
``(key, order_number)`` instead: that shuffle spreads a hot key over its many orders.

The first step has one plan for each key, whatever a report needs of it: it works out all of
:data:`TOTALS`, and Spark leaves out those that nothing reads.  So a run over many reports
can persist these totals, and Spark reads the lines once for all of them.

Grouping semantics follow the reports: unmatched lines -- a NULL key or a key that no
dimension row has -- all fall into one group whose dimension key is NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Measure:
    """An additive measure: how to aggregate lines, and how to merge partial rows."""

    name: str
    over_lines: Callable[[], Column]
    merge: Callable[[str], Column]


def _sum(name: str) -> Column:
    return F.sum(name)


def _sum_where(condition: Column, name: str, sign: int = 1) -> Column:
    """Sum of ``sign * name`` over the lines meeting ``condition``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(name) * sign)), F.lit(0))


#: Measures over order lines that survive a two-step aggregation exactly.
MEASURES: dict[str, Measure] = {
    m.name: m
    for m in (
        Measure("total_revenue", lambda: F.sum("sales_amount"), _sum),
        Measure("total_quantity", lambda: F.sum("quantity"), _sum),
        Measure("amount_count", lambda: F.count("sales_amount"), _sum),
        Measure("line_count", lambda: F.count(F.lit(1)), _sum),
        Measure("first_order_date", lambda: F.min("order_date"), F.min),
        Measure("last_order_date", lambda: F.max("order_date"), F.max),
        # Sales and returns apart: returns are booked as negative lines.
        Measure("sold_quantity", lambda: _sum_where(F.col("quantity") > 0, "quantity"), _sum),
        Measure(
            "returned_quantity", lambda: _sum_where(F.col("quantity") < 0, "quantity", -1), _sum
        ),
        Measure("return_lines", lambda: F.count(F.when(F.col("quantity") < 0, 1)), _sum),
        Measure(
            "gross_revenue", lambda: _sum_where(F.col("sales_amount") > 0, "sales_amount"), _sum
        ),
        Measure(
            "returned_revenue",
            lambda: _sum_where(F.col("sales_amount") < 0, "sales_amount", -1),
            _sum,
        ),
    )
}

#: Measures that the totals of every rollup have.
TOTALS = ("total_revenue", "total_quantity", "amount_count", "first_order_date", "last_order_date")


def _over_lines(names: Sequence[str]) -> list[Column]:
    return [MEASURES[n].over_lines().alias(n) for n in names]


def _merged(names: Sequence[str]) -> list[Column]:
    return [MEASURES[n].merge(n).alias(n) for n in names]


def _with_totals(measures: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*TOTALS, *measures]))


def totals_by_key(sales: DataFrame, key: str, measures: Sequence[str] = ()) -> DataFrame:
    """:data:`TOTALS` and ``measures`` of the lines of each ``key``, NULL included."""
    return sales.groupBy(key).agg(*_over_lines(_with_totals(measures)))


def totals_by_order(sales: DataFrame, key: str, measures: Sequence[str] = ()) -> DataFrame:
    """As :func:`totals_by_key`, for each ``key`` and order number."""
    return sales.groupBy(key, "order_number").agg(*_over_lines(_with_totals(measures)))


def totals_with_orders(sales: DataFrame, key: str, measures: Sequence[str] = ()) -> DataFrame:
    """As :func:`totals_by_key`, with ``total_orders``: distinct non-NULL order numbers.

    Lines are first combined by key and order, which spreads a hot key over its many orders.
    """
    return totals_by_order(sales, key, measures).groupBy(key).agg(
        *_merged(_with_totals(measures)), F.count("order_number").alias("total_orders")
    )


def unmatched_orders(pairs: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """One row: distinct orders among ``pairs`` whose ``key`` is NULL or not in ``dimension``."""
    known = dimension.select(F.col(key).alias("known_key"))
    unmatched = pairs.join(known, F.col(key) == F.col("known_key"), "left_anti")
    return unmatched.agg(F.countDistinct("order_number").alias("unmatched_orders"))


@dataclass(frozen=True)
class KeyRollup:
    """Per-key aggregates of the fact, before and after attaching the dimension.

    ``per_key`` has one row per distinct fact key (NULL included) with the measures,
    plus ``total_orders`` when orders were requested.  ``enriched`` adds ``dim_key``
    (NULL when the key has no dimension row) and the requested attributes.  ``pairs``
    is the ``(key, order_number)`` grain when orders were requested.
    """

    key: str
    measures: tuple[str, ...]
    attributes: tuple[str, ...]
    per_key: DataFrame
    enriched: DataFrame
    pairs: DataFrame | None
    dimension: DataFrame


def rollup_by_key(
    sales: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    measures: Sequence[str],
    orders: bool = False,
) -> KeyRollup:
    """Aggregate ``sales`` by its ``key`` column and attach ``attributes`` of ``dimension``.

    With ``orders`` the per-key rows also carry ``total_orders``, the number of
    distinct non-NULL order numbers of that key.
    """
    measures = tuple(measures)
    if orders:
        pairs = totals_by_order(sales, key, measures)
        per_key = totals_with_orders(sales, key, measures).select(key, *measures, "total_orders")
    else:
        pairs = None
        per_key = totals_by_key(sales, key, measures).select(key, *measures)
    dim = dimension.select(F.col(key).alias("dim_key"), *attributes)
    enriched = per_key.join(dim, F.col(key) == F.col("dim_key"), "left")
    return KeyRollup(key, measures, tuple(attributes), per_key, enriched, pairs, dimension)


def by_dimension_key(rollup: KeyRollup) -> DataFrame:
    """One row per dimension key among matched lines, plus one NULL-key row.

    The NULL-key row gathers every line whose key is NULL or unknown to the dimension
    and appears only if such lines exist.  Its ``total_orders`` counts distinct orders
    across all those lines, so an order spread over two unknown keys counts once.
    Output columns: the key (named as in the fact), the attributes, the measures and
    ``total_orders`` when requested.
    """
    key, attrs, measures = rollup.key, rollup.attributes, rollup.measures
    # Keys without a dimension row have NULL in all columns of the dimension, so grouping by
    # these folds them into one row without reading the fact again.
    orders = [F.sum("total_orders").alias("total_orders")] if rollup.pairs is not None else []
    rows = rollup.enriched.groupBy("dim_key", *attrs).agg(*_merged(measures), *orders)
    if rollup.pairs is None:
        return rows.select(F.col("dim_key").alias(key), *attrs, *measures)
    # An order can have several unknown keys, so theirs are counted from the lines.
    counted = unmatched_orders(rollup.pairs, rollup.dimension, key)
    total = F.when(F.col("dim_key").isNull(), F.col("unmatched_orders")).otherwise(F.col("total_orders"))
    return rows.crossJoin(F.broadcast(counted)).select(
        F.col("dim_key").alias(key), *attrs, *measures, total.alias("total_orders")
    )


def by_attributes(rollup: KeyRollup, by: Sequence[str | Column]) -> DataFrame:
    """Roll the per-fact-key rows up to groups of dimension attributes.

    Adds ``total_customers``-style key counts as ``fact_keys`` (distinct non-NULL fact
    keys, unknown keys included) and ``dim_keys`` (distinct matched dimension keys),
    exact because every fact key is one row here.
    """
    return rollup.enriched.groupBy(*by).agg(
        *_merged(rollup.measures),
        F.count(rollup.key).alias("fact_keys"),
        F.count("dim_key").alias("dim_keys"),
    )


def enrich(fact: DataFrame, dimension: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Left-join dimension attributes onto every fact row, keeping both keys.

    The dimension key arrives as ``dim_key`` and is NULL on unmatched lines, while
    the fact's own key stays as it was.  Spark broadcasts the dimension when its
    measured size is below the broadcast threshold and otherwise shuffles both sides
    (splitting skewed partitions under adaptive execution).
    """
    dim = dimension.select(F.col(key).alias("dim_key"), *attributes)
    return fact.join(dim, F.col(key) == F.col("dim_key"), "left")
