"""Shares, classification, rankings and comparisons over aggregated rows.

These operators run after a report's aggregation, on rows whose count is bounded by
the report's grain (segments, countries, months, products).  Where an operator needs
a value over *all* rows -- a grand total, an overall mean, a rank -- it is written so
that no single task receives more than a bounded number of rows:

- an overall mean over products comes from a one-row scalar subquery, which Spark
  evaluates once and inlines, instead of a window with no partition key (shares are
  taken of small grouped results, where a window over those few rows is cheaper);
- rankings first take the top ``n`` rows with a distributed top-k (each partition
  keeps its own ``n`` best), then rank only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_decimal, mean_value, percent, truncated_quotient


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_share(
    df: DataFrame,
    value: str,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = ``100 * value / total`` to two places, NULL on a zero total.

    The total is the sum over all rows, or with ``within`` over the rows sharing those
    columns (NULL is its own group).  Shares are taken of grouped results -- segments,
    countries, categories, product lines -- whose row count the grouping column's
    domain bounds, so the total is a window over those few rows: one small exchange,
    and the aggregation below it runs once.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return (
        df.withColumn("_share_total", total)
        .withColumn(name, percent(F.col(value), F.col("_share_total")))
        .drop("_share_total")
    )


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First rule whose condition is true gives the label; anything else ``default``.

    A condition that is NULL is not true, so unknown inputs fall to ``default``.
    """
    if not rules:
        return F.lit(default)
    cond, label = rules[0]
    expr = F.when(cond, F.lit(label))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k, no global sort)."""
    return df.orderBy(*order).limit(n)


def rank_leaders(
    df: DataFrame,
    value: str,
    tie_break: Sequence[Column],
    n: int,
    rank_name: str,
) -> DataFrame:
    """The ``n`` rows with the highest ``value`` and their rank over *all* rows.

    Rank is 1 + the number of rows with a strictly higher value, ties share a rank and
    NULL ranks last.  Every row with a higher value precedes a row in the top-``n``
    order, so ranking within those ``n`` rows gives the same ranks as ranking all of
    them, without sending every row to one task.
    """
    order = [F.col(value).desc_nulls_last(), *tie_break]
    leaders = top_rows(df, order, n)
    return leaders.withColumn(
        rank_name, F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())).cast("bigint")
    )


def extremes(
    df: DataFrame,
    value: str,
    n: int,
    top_label: str,
    bottom_label: str,
    label_name: str = "performance_label",
) -> DataFrame:
    """Rows ranked within ``n`` from the top or from the bottom of ``value``, ties kept.

    ``rank_top`` counts rows with a strictly higher value (NULL last) and
    ``rank_bottom`` rows with a strictly lower one (NULL first).  Each direction is
    filtered on its own rank, which lets Spark keep only the best ``n`` ranks per
    partition before the ranking exchange.  A row in both ends appears once, with
    ``top_label``.
    """
    top = df.withColumn(
        "_rank", F.rank().over(Window.orderBy(F.col(value).desc_nulls_last()))
    ).where(F.col("_rank") <= n)
    bottom = df.withColumn(
        "_rank", F.rank().over(Window.orderBy(F.col(value).asc_nulls_first()))
    ).where(F.col("_rank") <= n)
    tagged = top.withColumn("_end", F.lit(0)).unionByName(bottom.withColumn("_end", F.lit(1)))
    keys = [c for c in df.columns]
    merged = tagged.groupBy(*keys).agg(F.min("_end").alias("_end"))
    return merged.select(
        *keys,
        F.when(F.col("_end") == 0, F.lit(top_label)).otherwise(F.lit(bottom_label)).alias(label_name),
    )


def distinct_total(df: DataFrame, column: str) -> Column:
    """Number of distinct non-NULL values of ``column`` in ``df``, as a scalar subquery.

    Several exact distinct counts in one aggregation make Spark copy every input row
    once per counted column (an ``Expand``) before the first aggregation.  As separate
    scalar subqueries each count reads only its own column, deduplicates it through
    its own shuffle and runs concurrently with the others, so the rows are never
    multiplied.
    """
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .agg(F.count(F.lit(1)))
        .scalar()
    )


def with_distinct_counts(
    base: DataFrame, lines: DataFrame, by: Sequence[str], counts: dict[str, str]
) -> DataFrame:
    """Add to ``base`` the number of distinct non-NULL values of columns of ``lines``.

    ``base`` has one row per group of ``lines`` by the ``by`` columns; for each
    ``name: column`` of ``counts`` it gains ``name``, the distinct non-NULL ``column``
    values of that group (0 when there are none).  Each count deduplicates
    ``(group, value)`` pairs through its own shuffle and joins back at group grain
    (NULL groups match NULL groups), so the lines are never copied once per counted
    column as in a single aggregation with several distinct aggregates.
    """
    out = base
    for name, column in counts.items():
        renamed = [F.col(k).alias(f"_group_{i}") for i, k in enumerate(by)]
        per_group = (
            lines.where(F.col(column).isNotNull())
            .select(*by, column)
            .distinct()
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias(name))
            .select(*renamed, name)
        )
        condition = [F.col(k).eqNullSafe(F.col(f"_group_{i}")) for i, k in enumerate(by)]
        out = (
            out.join(per_group, condition, "left")
            .drop(*[f"_group_{i}" for i in range(len(by))])
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)))
        )
    return out


def compare_to_mean(
    df: DataFrame,
    value: str,
    mean_name: str,
    diff_name: str,
    label_name: str,
    above: str = "Above Average",
    below: str = "Below Average",
) -> DataFrame:
    """Compare each row's ``value`` with the mean of all non-NULL values.

    The mean is truncated if the values are whole numbers.  It is a one-row scalar subquery over the same rows.  A value equal to the
    mean is ``above``; a NULL value is ``below``.
    """
    mean = df.select(mean_value(df, value)).scalar()
    return (
        df.withColumn(mean_name, mean)
        .withColumn(diff_name, F.col(value) - F.col(mean_name))
        .withColumn(
            label_name,
            F.when(F.col(value) >= F.col(mean_name), F.lit(above)).otherwise(F.lit(below)),
        )
    )


def with_lag_change(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    offset: int,
    previous_name: str,
    change_name: str,
    pct_name: str,
) -> DataFrame:
    """Compare ``value`` with the value ``offset`` rows earlier in ``order``.

    Rows, not calendar periods, are counted: after a period with no row, the previous
    row is an older period.  The change is divided by the signed base; the percentage
    is NULL on a zero or missing base.  The window has no partition key, so it is
    meant for period-level rows (months, days), whose count the calendar bounds.
    """
    w = Window.orderBy(*order)
    return (
        df.withColumn(previous_name, F.lag(value, offset).over(w))
        .withColumn(change_name, F.col(value) - F.col(previous_name))
        .withColumn(pct_name, percent(F.col(change_name), F.col(previous_name)))
    )


def with_running_total(df: DataFrame, value: str, order: Sequence[str], name: str) -> DataFrame:
    """Cumulative sum of ``value`` over this and all earlier rows, never reset."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def with_moving_mean(
    df: DataFrame, value: str, order: Sequence[str], rows: int, name: str
) -> DataFrame:
    """Mean of the non-NULL ``value`` over this row and ``rows - 1`` before it.

    Early rows use the shorter frame they have.  The mean is truncated if the values are whole numbers.
    """
    w = Window.orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    if is_decimal(df, value):
        return df.withColumn(name, F.avg(value).over(w))
    mean = truncated_quotient(F.sum(value).over(w), F.count(value).over(w))
    return df.withColumn(name, mean.cast("bigint"))
