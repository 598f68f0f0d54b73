"""Incremental monthly and daily revenue tables over order lines arriving as a stream.

Order lines land as Parquet files in arrival order.  Two Structured Streaming jobs
keep report tables current:

- :func:`start_monthly_trend` maintains the monthly trend (revenue, distinct orders,
  distinct buyers, quantity per calendar month);
- :func:`start_daily_revenue` maintains daily revenue and line counts.

Late lines -- even a year late -- update the period of their order date; nothing is
dropped, so there is no watermark.  Distinct counts must be exact across batches,
which Spark's streaming aggregation cannot do, so each micro-batch is merged into
state tables in ``foreachBatch``:

1. the batch's partial sums per period, and its distinct ``(month, order_number)``
   and ``(month, customer_key)`` pairs, are written under ``<state>/…/batch=<id>``,
   partitioned by month;
2. for the months the batch touched, the totals are recomputed from all batches so
   far (partition pruning reads only those months), and
3. those month partitions of the output table are replaced (dynamic partition
   overwrite).  Untouched months are not rewritten.

Every write of batch ``id`` overwrites exactly what a retry of batch ``id`` would
write, and the stream's checkpoint records which batches committed, so a job stopped
at any point and started again neither loses nor double-counts a line.  The output
tables are plain partitioned Parquet that any reader can query at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import exact_sum, month_name, order_month, order_year
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import FACT_SALES, validate_table

_PERIOD = ["order_year", "order_month"]


def _with_period(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull()).withColumn(
        "order_year", order_year("order_date")
    ).withColumn("order_month", order_month("order_date"))


def _months_filter(months: list[tuple[int, int]]) -> Column:
    """Predicate on the partition columns selecting ``months`` (prunes partitions)."""
    return reduce(
        lambda a, b: a | b,
        [(F.col("order_year") == y) & (F.col("order_month") == m) for y, m in months],
    )


#: Columns of the state tables, so that a table without any row yet can be read.
_STATE = {
    "sums": "total_revenue bigint, total_quantity bigint",
    "orders": "order_number string",
    "customers": "customer_key bigint",
    "daily": "order_date date, daily_revenue bigint, line_count bigint",
}
#: Tasks that write the pairs of one month; most lines of a batch are of the latest month.
_WRITERS = 16


def _write_state(df: DataFrame, path: str, spread_by: str | None = None) -> None:
    # A few files per month partition of the batch, instead of one per task and month.
    spread = [F.pmod(F.xxhash64(spread_by), F.lit(_WRITERS))] if spread_by else []
    (
        df.repartition(*_PERIOD, *spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_year", "order_month", "batch")
        .parquet(path)
    )


def _write_output(df: DataFrame, path: str) -> None:
    (
        df.repartition(*_PERIOD)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_year", "order_month")
        .parquet(path)
    )


def _state(
    spark: SparkSession, root: str, table: str, months: list[tuple[int, int]], batch_id: int
) -> DataFrame:
    schema = f"{_STATE[table]}, order_year int, order_month int, batch bigint"
    return spark.read.schema(schema).parquet(f"{root}/{table}").where(_months_filter(months) & (F.col("batch") <= batch_id))


def _touched_months(lines: DataFrame) -> list[tuple[int, int]]:
    # One row per calendar month present in the micro-batch: bounded by the calendar.
    return [(r.order_year, r.order_month) for r in lines.select(*_PERIOD).distinct().collect()]


def fact_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_names: str | None = None,
) -> DataFrame:
    """Order lines read as a stream of Parquet files, with the declared fact schema.

    ``file_names`` is a pattern for the names of the files in ``source`` that hold lines.

    Files already in ``source`` are checked against the declared schema first, so a
    mistyped column fails before the stream starts.
    """
    only = {"pathGlobFilter": file_names} if file_names else {}
    try:
        existing = spark.read.options(**only).parquet(source)
    except AnalysisException:
        existing = None  # nothing has landed yet, so there is nothing to check
    if existing is not None:
        validate_table(existing, "fact_sales", extra_required=("loaded_at",))
    schema = FACT_SALES
    if existing is not None and isinstance(existing.schema["loaded_at"].dataType, T.TimestampNTZType):
        # Times without a zone must not shift with that of the session.
        schema = T.StructType([
            T.StructField(f.name, T.TimestampNTZType()) if f.name == "loaded_at" else f for f in FACT_SALES.fields
        ])
    reader = spark.readStream.schema(schema).options(**only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_stream(
    spark: SparkSession,
    source: str,
    name: str,
    merge,
    checkpoint: str | None,
    max_files_per_trigger: int | None,
    available_now: bool,
    file_names: str | None,
) -> StreamingQuery:
    """Start a stream of the order lines in ``source`` that hands each batch to ``merge``."""
    checkpoint = checkpoint or f"{checkpoint_root(spark)}/ledgerlens/streams/{name}"
    writer = (
        fact_stream(spark, source, max_files_per_trigger, file_names)
        .writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_monthly_batch(batch: DataFrame, batch_id: int, state: str, output: str) -> None:
    """Merge one micro-batch of lines into the monthly state and output tables."""
    spark = batch.sparkSession
    lines = _with_period(batch).select(
        *_PERIOD, "order_number", "customer_key", "sales_amount", "quantity"
    ).persist()
    try:
        months = _touched_months(lines)
        if not months:
            return
        tag = F.lit(batch_id).alias("batch")
        _write_state(
            lines.groupBy(*_PERIOD).agg(
                exact_sum("sales_amount").alias("total_revenue"),
                exact_sum("quantity").alias("total_quantity"),
            ).select("*", tag),
            f"{state}/sums",
        )
        _write_state(
            lines.where(F.col("order_number").isNotNull())
            .select(*_PERIOD, "order_number").distinct().select("*", tag),
            f"{state}/orders",
            "order_number",
        )
        _write_state(
            lines.where(F.col("customer_key").isNotNull())
            .select(*_PERIOD, "customer_key").distinct().select("*", tag),
            f"{state}/customers",
            "customer_key",
        )
    finally:
        lines.unpersist()
    sums = _state(spark, state, "sums", months, batch_id).groupBy(*_PERIOD).agg(
        exact_sum("total_revenue").alias("total_revenue"),
        exact_sum("total_quantity").alias("total_quantity"),
    )
    orders = _state(spark, state, "orders", months, batch_id).groupBy(*_PERIOD).agg(
        F.countDistinct("order_number").alias("total_orders")
    )
    buyers = _state(spark, state, "customers", months, batch_id).groupBy(*_PERIOD).agg(
        F.countDistinct("customer_key").alias("total_customers")
    )
    merged = sums.join(orders, _PERIOD, "left").join(buyers, _PERIOD, "left")
    _write_output(
        merged.select(
            *_PERIOD,
            month_name("order_month").alias("month_name"),
            "total_revenue",
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
            "total_quantity",
        ),
        output,
    )


def start_monthly_trend(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    file_names: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the monthly trend table at ``output`` current.

    ``state`` holds the per-batch partial results; ``checkpoint`` (by default under
    ``spark.checkpoint.dir``) the stream's progress.  With ``available_now`` the job
    processes what has landed and stops.
    """
    return start_stream(
        spark,
        source,
        "monthly_trend_stream",
        lambda df, batch_id: merge_monthly_batch(df, batch_id, state, output),
        checkpoint,
        max_files_per_trigger,
        available_now,
        file_names,
    )


def read_monthly_trend(spark: SparkSession, output: str) -> DataFrame:
    """The monthly trend table as maintained by :func:`start_monthly_trend`."""
    return spark.read.parquet(output).select(
        F.col("order_year").cast("bigint").alias("order_year"),
        F.col("order_month").cast("bigint").alias("order_month"),
        "month_name",
        "total_revenue",
        "total_orders",
        "total_customers",
        "total_quantity",
    ).orderBy(*_PERIOD)


def merge_daily_batch(batch: DataFrame, batch_id: int, state: str, output: str) -> None:
    """Merge one micro-batch of lines into the daily state and output tables."""
    spark = batch.sparkSession
    daily = (
        _with_period(batch)
        .groupBy(*_PERIOD, "order_date")
        .agg(
            exact_sum("sales_amount").alias("daily_revenue"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .persist()
    )
    try:
        months = _touched_months(daily)
        if not months:
            return
        _write_state(daily.select("*", F.lit(batch_id).alias("batch")), f"{state}/daily")
    finally:
        daily.unpersist()
    totals = _state(spark, state, "daily", months, batch_id).groupBy(*_PERIOD, "order_date").agg(
        exact_sum("daily_revenue").alias("daily_revenue"),
        exact_sum("line_count").alias("line_count"),
    )
    _write_output(totals, output)


def start_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    file_names: str | None = None,
) -> StreamingQuery:
    """Start the stream that upserts changed days into the daily revenue table."""
    return start_stream(
        spark,
        source,
        "daily_revenue_stream",
        lambda df, batch_id: merge_daily_batch(df, batch_id, state, output),
        checkpoint,
        max_files_per_trigger,
        available_now,
        file_names,
    )


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The daily revenue table as maintained by :func:`start_daily_revenue`."""
    return spark.read.parquet(output).select(
        "order_date", "daily_revenue", F.col("line_count").cast("bigint").alias("line_count")
    ).orderBy("order_date")
