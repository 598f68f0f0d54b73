"""Incremental tables: equal to the batch reports, with late lines and restarts."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.plans import trends
from ledgerlens.sources import FACT_SALES
from ledgerlens.streaming import (
    read_daily_revenue,
    read_monthly_trend,
    start_daily_revenue,
    start_monthly_trend,
)

D, TS = dt.date, dt.datetime


def _line(order, customer, day, amount, qty, loaded):
    return (order, 10, customer, day, day, day, amount, qty, amount, loaded)


# Made-up arrivals: the second file carries a line for January that arrives in March,
# a repeated line, NULL amounts and a line without an order date.
ARRIVALS = [
    [
        _line("A1", 1, D(2024, 1, 5), 100, 1, TS(2024, 1, 5, 9)),
        _line("A1", 1, D(2024, 1, 5), 100, 1, TS(2024, 1, 5, 9)),
        _line("A2", 2, D(2024, 1, 20), None, 2, TS(2024, 1, 20, 9)),
    ],
    [
        _line("B1", 1, D(2024, 2, 2), 50, 1, TS(2024, 2, 2, 9)),
        _line("A9", 3, D(2024, 1, 30), 70, 1, TS(2024, 3, 1, 9)),
        _line("B2", None, None, 5, 1, TS(2024, 3, 1, 10)),
    ],
    [
        _line("C1", 2, D(2024, 3, 3), 20, 3, TS(2024, 3, 3, 9)),
        _line("A1", 1, D(2024, 1, 5), 30, 1, TS(2024, 3, 4, 9)),
    ],
]


def _land(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, FACT_SALES).coalesce(1).write.mode("append").parquet(folder)


def _batch_truth(spark):
    rows = [r for batch in ARRIVALS for r in batch]
    return spark.createDataFrame(rows, FACT_SALES)


def test_monthly_stream_equals_batch_report_across_restart(spark, scratch_dir):
    run = f"{scratch_dir}/monthly-stream"
    _land(spark, f"{run}/landing", ARRIVALS[:2])
    args = (spark, f"{run}/landing", f"{run}/out", f"{run}/state")
    start_monthly_trend(*args, checkpoint=f"{run}/ckpt", max_files_per_trigger=1,
                        available_now=True).awaitTermination()
    # The stream stops; more lines land; the same job starts again from its checkpoint.
    _land(spark, f"{run}/landing", ARRIVALS[2:])
    start_monthly_trend(*args, checkpoint=f"{run}/ckpt", max_files_per_trigger=1,
                        available_now=True).awaitTermination()
    got = [tuple(r) for r in read_monthly_trend(spark, f"{run}/out").collect()]
    want = [tuple(r) for r in trends.monthly_trend(_batch_truth(spark)).collect()]
    assert got == want
    january = got[0]
    assert january[:2] == (2024, 1) and january[3] == 300 and january[4] == 3 and january[5] == 3


def test_rerunning_a_batch_does_not_double_count(spark, scratch_dir):
    from ledgerlens.streaming import merge_daily_batch

    run = f"{scratch_dir}/daily-retry"
    batch = spark.createDataFrame(ARRIVALS[0], FACT_SALES)
    merge_daily_batch(batch, 0, f"{run}/state", f"{run}/out")
    merge_daily_batch(batch, 0, f"{run}/state", f"{run}/out")  # retried after a failure
    got = [tuple(r) for r in read_daily_revenue(spark, f"{run}/out").collect()]
    assert got == [(D(2024, 1, 5), 200, 2), (D(2024, 1, 20), None, 1)]


def test_daily_stream_upserts_changed_days(spark, scratch_dir):
    run = f"{scratch_dir}/daily-stream"
    _land(spark, f"{run}/landing", ARRIVALS)
    start_daily_revenue(spark, f"{run}/landing", f"{run}/out", f"{run}/state",
                        checkpoint=f"{run}/ckpt", max_files_per_trigger=1,
                        available_now=True).awaitTermination()
    got = [tuple(r) for r in read_daily_revenue(spark, f"{run}/out").collect()]
    assert got == [
        (D(2024, 1, 5), 230, 3),
        (D(2024, 1, 20), None, 1),
        (D(2024, 1, 30), 70, 1),
        (D(2024, 2, 2), 50, 1),
        (D(2024, 3, 3), 20, 1),
    ]
    assert os.path.isdir(f"{run}/out/order_year=2024/order_month=1")


def test_first_batch_without_orders_or_customers(spark, scratch_dir):
    run = f"{scratch_dir}/bare-stream"
    bare = _line(None, None, D(2024, 1, 5), 100, 1, TS(2024, 1, 5, 9))
    for lines in ([bare], [_line("A1", 4, D(2024, 1, 6), 10, 1, TS(2024, 1, 6, 9))]):
        _land(spark, f"{run}/landing", [lines])
        start_monthly_trend(
            spark, f"{run}/landing", f"{run}/out", f"{run}/state", checkpoint=f"{run}/ckpt", available_now=True
        ).awaitTermination()
        (row,) = read_monthly_trend(spark, f"{run}/out").collect()
        known = int(lines[0][0] is not None)
        assert (row["total_orders"], row["total_customers"], row["total_revenue"]) == (known, known, 100 + 10 * known)
