"""Forecasts that learn only from what was known at a cutoff.

A line is known at a cutoff if it was ordered and loaded before it.  Lines that arrive late are
therefore missing from the last months, as they are when a real forecast is made, and a backtest is
as hard as the real thing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum, order_month, order_year
from ledgerlens.plans._common import star_job
from ledgerlens.plans.trends import dated_lines

#: Years that are forecast, each from its first day.
FORECAST_YEARS = (2024, 2025)
#: Orders dated earlier are keyed in wrongly.
FIRST_DAY = dt.date(2019, 1, 1)


def known_at(cutoff: dt.date, first_day: dt.date = FIRST_DAY) -> Column:
    """Whether a line was ordered, on ``first_day`` or later, and loaded before ``cutoff``."""
    ordered = (F.col("order_date") >= F.lit(first_day)) & (F.col("order_date") < F.lit(cutoff))
    return ordered & (F.to_date("loaded_at") < F.lit(cutoff))


def revenue_forecast(
    sales: DataFrame, years: Sequence[int] = FORECAST_YEARS, first_day: dt.date = FIRST_DAY
) -> DataFrame:
    """Expected revenue of each month of ``years``, beside the actual one where there is any.

    The forecast is the product of a level and a season.  The level of a year is its mean monthly revenue,
    carried on along a straight line through the years before the cutoff.  A month's season is its mean
    share of that level.  A month that was never seen has the level itself, and without any known
    line the forecast is 0.  Forecasts are rounded to two places and never negative.

    The lines are reduced to one row for each calendar month in one pass; all else works on those.
    """
    cutoffs = {year: dt.date(year, 1, 1) for year in years}
    monthly = dated_lines(sales).groupBy(
        order_year("order_date").alias("order_year"), order_month("order_date").alias("order_month")
    ).agg(
        exact_sum("sales_amount").alias("actual_revenue"),
        *(exact_sum(F.when(known_at(day, first_day), F.col("sales_amount"))).alias(f"known_{y}") for y, day in cutoffs.items()),
    )
    known = F.array(*(F.struct(F.lit(y).alias("target"), F.col(f"known_{y}").cast("double").alias("revenue")) for y in years))
    history = monthly.select("order_year", "order_month", F.inline(known)).where("revenue is not null")
    by_target = Window.partitionBy("target")
    level = F.avg("revenue").over(Window.partitionBy("target", "order_year"))
    slope, start = (f("level", "order_year").over(by_target) for f in (F.regr_slope, F.regr_intercept))
    # One year alone has no slope.
    expected = F.coalesce(start + slope * F.col("target"), F.avg("level").over(by_target))
    model = (
        history.withColumn("level", level)
        .withColumn("expected", expected)
        .groupBy("target", "order_month")
        .agg(
            F.avg(F.expr("revenue / nullif(level, 0)")).alias("season"),
            F.first("expected").alias("expected"),
        )
    )
    # The level is the same for all months of a year, those without history included.
    levels = model.groupBy("target").agg(F.max("expected").alias("level"))
    months = sales.sparkSession.range(12 * len(years)).select(
        F.element_at(F.array(*map(F.lit, years)), F.expr("int(id div 12 + 1)")).alias("target"),
        (F.col("id") % 12 + 1).alias("order_month"),
    )
    actual = monthly.select(F.col("order_year").alias("target"), "order_month", "actual_revenue")
    forecast = F.coalesce(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    return (
        months.join(levels, "target", "left")
        .join(model.drop("expected"), ["target", "order_month"], "left")
        .join(actual, ["target", "order_month"], "left")
        .select(
            F.col("target").cast("bigint").alias("order_year"),
            "order_month",
            F.make_date("target", F.lit(1), F.lit(1)).alias("forecast_from"),
            "actual_revenue",
            F.greatest(F.round(forecast, 2), F.lit(0.0)).alias("forecast_revenue"),
        )
        .orderBy("order_year", "order_month")
    )


revenue_forecast_job = star_job(revenue_forecast, "sales")
