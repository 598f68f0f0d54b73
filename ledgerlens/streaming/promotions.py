"""Customers recorded when they first become Regular or VIP, while order lines still arrive.

A customer's segment follows from the lifespan and revenue of all lines so far (see
:func:`ledgerlens.plans.customers.customer_segments`), so it can change with every arrival.  Lines
with the same ``loaded_at`` arrive together.  Later lines, such as returns, never take back a
promotion that has been recorded.

Each micro-batch is merged in ``foreachBatch``:

1. its lines are added up by customer and ``loaded_at``, and the customers' totals are written
   to the state table under ``batch=<id>``;
2. totals from earlier batches go before them, and running totals give the segment after
   every arrival;
3. the first arrival in each segment goes to the output, unless an earlier batch wrote one.

A guest account can hold a large share of all lines.  So running totals are taken in two steps, over
days and then over the arrivals of each day, and no task gets all arrivals of a customer.

Writing a batch again replaces exactly what it wrote before, so a stopped job can go on without
losing lines or counting them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import exact_sum, month_span
from ledgerlens.plans.customers import REGULAR, VIP, segment_of
from ledgerlens.streaming.incremental import start_stream

_TOTALS = "customer_key bigint, revenue bigint, first_date date, last_date date"
_PROMOTIONS = "customer_key bigint, customer_segment string, reached_at timestamp_ntz, total_revenue bigint"


def _merged() -> list[Column]:
    return [
        exact_sum("revenue").alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _running(rows: DataFrame, keys: list[str], order: str, last: int) -> DataFrame:
    """Totals of all rows in ``order``, NULL first, up to the one ``last`` rows from each."""
    window = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    window = window.rowsBetween(Window.unboundedPreceding, last)
    return rows.select(
        *keys,
        *([order] if order not in keys else []),
        F.sum("revenue").over(window).alias("revenue"),
        F.min("first_date").over(window).alias("first_date"),
        F.max("last_date").over(window).alias("last_date"),
    )


def first_promotions(
    arrivals: DataFrame,
    before: DataFrame,
    vip: tuple[int, int] = VIP,
    regular: tuple[int, int] = REGULAR,
) -> DataFrame:
    """The first arrival after which each customer was ``Regular`` or ``VIP``.

    ``arrivals`` has one row per customer and ``loaded_at`` with ``revenue``, ``first_date`` and
    ``last_date``; ``before`` has the same totals of earlier lines by customer.  Lines without ``loaded_at``
    count from the customer's next arrival on.
    """
    arrivals = arrivals.withColumn("day", F.to_date("loaded_at"))
    days = arrivals.groupBy("customer_key", "day").agg(*_merged())
    days = days.unionByName(before.withColumn("day", F.lit(None).cast("date")))
    opening = _running(days, ["customer_key"], "day", -1).where("day IS NOT NULL")
    steps = arrivals.where("day IS NOT NULL").unionByName(opening, allowMissingColumns=True)
    after = _running(steps, ["customer_key", "day"], "loaded_at", 0).where("loaded_at IS NOT NULL")
    lifespan = month_span("first_date", "last_date")
    return (
        after.withColumn("customer_segment", segment_of(lifespan, F.col("revenue"), vip, regular))
        .where("customer_segment <> 'New'")
        .groupBy("customer_key", "customer_segment")
        .agg(F.min(F.struct("loaded_at", "revenue")).alias("first"))
        .select(
            "customer_key",
            "customer_segment",
            F.col("first.loaded_at").alias("reached_at"),
            F.col("first.revenue").alias("total_revenue"),
        )
    )


def merge_promotion_batch(
    batch: DataFrame,
    batch_id: int,
    customers: DataFrame,
    state: str,
    output: str,
    vip: tuple[int, int] = VIP,
    regular: tuple[int, int] = REGULAR,
) -> None:
    """Add the promotions that one micro-batch of lines brings to ``output``."""
    spark = batch.sparkSession
    arrivals = (
        batch.groupBy("customer_key", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
        .agg(
            exact_sum("sales_amount").alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .join(customers.select("customer_key"), "customer_key", "left_semi")
        .persist()
    )
    try:
        totals = arrivals.groupBy("customer_key").agg(*_merged())
        totals.write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        earlier = F.col("batch") < batch_id
        before = (
            spark.read.schema(f"{_TOTALS}, batch bigint").parquet(state).where(earlier)
            .join(arrivals.select("customer_key"), "customer_key", "left_semi")
            .groupBy("customer_key").agg(*_merged())
        )
        promotions = first_promotions(arrivals, before, vip, regular)
        if batch_id:
            recorded = spark.read.schema(f"{_PROMOTIONS}, batch bigint").parquet(output).where(earlier)
            promotions = promotions.join(recorded, ["customer_key", "customer_segment"], "left_anti")
        promotions.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    finally:
        arrivals.unpersist()


def start_segment_promotions(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    output: str,
    state: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    file_names: str | None = None,
) -> StreamingQuery:
    """Start the stream that records promotions of ``customers`` at ``output``.

    Files can hold their lines in any order, but those of a later batch must not be older.  By
    default all files that have landed form one batch.  ``output``, ``state`` and ``checkpoint`` belong
    together: a new stream needs new ones.  Lines of customers who are not in ``customers`` are left out.
    """
    return start_stream(
        spark,
        source,
        "segment_promotion_stream",
        lambda df, batch_id: merge_promotion_batch(df, batch_id, customers, state, output),
        checkpoint,
        max_files_per_trigger,
        available_now,
        file_names,
    )


def read_segment_promotions(spark: SparkSession, output: str) -> DataFrame:
    """One row per customer and segment that they were ever in, other than ``New``."""
    rows = spark.read.schema(_PROMOTIONS).parquet(output).drop("batch")
    return rows.orderBy("reached_at", "customer_key", "customer_segment")
