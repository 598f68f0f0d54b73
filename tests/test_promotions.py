"""Promotions recorded from a stream equal those worked out arrival by arrival."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens.sources import FACT_SALES
from ledgerlens.streaming import merge_promotion_batch, read_segment_promotions, start_segment_promotions

D, TS = dt.date, dt.datetime


def _line(customer, day, amount, loaded):
    return ("A", 10, customer, day, day, day, amount, 1, amount, loaded)


def _one_by_one(lines, customers):
    """The segment of each customer after every arrival, from all lines until then."""
    reached = {}
    for time in sorted({x[-1] for x in lines}):
        for customer in {x[2] for x in lines if x[-1] == time} & set(customers):
            so_far = [x for x in lines if x[2] == customer and x[-1] <= time]
            days = [x[3] for x in so_far if x[3]]
            revenue = sum(x[6] for x in so_far if x[6] is not None)
            months = 12 * (max(days).year - min(days).year) + max(days).month - min(days).month if days else 0
            vip, regular = months >= 12 and revenue > 5000, months >= 6 and revenue > 1000
            if vip or regular:
                reached.setdefault((customer, "VIP" if vip else "Regular"), (time, revenue))
    return sorted((*key, *value) for key, value in reached.items())


def _made_up_lines():
    rng = random.Random(5)
    lines = []
    for _ in range(400):
        loaded = TS(2022, 1, 1) + dt.timedelta(hours=6 * rng.randrange(4000))
        day = rng.choice([loaded.date(), loaded.date() - dt.timedelta(days=200), None])
        lines.append(_line(rng.choice([1, 1, 1, *range(2, 12), None]), day, rng.choice([None, -900, 300, 700, 1500]), loaded))
    return sorted(lines, key=lambda x: x[-1])


def test_stream_across_a_restart(spark, scratch_dir):
    run, lines = f"{scratch_dir}/promotions", _made_up_lines()
    customers = spark.createDataFrame([(k,) for k in range(1, 10)], "customer_key bigint")
    times = sorted({x[-1] for x in lines})
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], TS(2100, 1, 1)]
    for start, end in zip(cuts, cuts[1:]):
        part = [x for x in lines if start <= x[-1] < end]
        random.Random(1).shuffle(part)
        spark.createDataFrame(part, FACT_SALES).repartition(3).write.mode("append").parquet(f"{run}/landing")
        start_segment_promotions(
            spark, f"{run}/landing", customers, f"{run}/out", f"{run}/state",
            checkpoint=f"{run}/checkpoint", available_now=True,
        ).awaitTermination()
    want = _one_by_one(lines, range(1, 10))
    assert {x[1] for x in want} == {"Regular", "VIP"}
    assert sorted(tuple(r) for r in read_segment_promotions(spark, f"{run}/out").collect()) == want


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    run = f"{scratch_dir}/promotions-again"
    customers = spark.createDataFrame([(1,), (2,)], "customer_key bigint")
    batches = [
        [_line(1, D(2023, 1, 1), 900, TS(2023, 1, 1)), _line(2, D(2023, 1, 1), 9000, TS(2023, 1, 1))],
        [_line(1, D(2023, 7, 1), 101, TS(2023, 7, 1)), _line(2, D(2024, 1, 1), None, TS(2024, 1, 1))],
        [_line(1, D(2023, 8, 1), -500, TS(2024, 2, 1)), _line(2, D(2024, 1, 1), -5000, TS(2024, 2, 1))],
    ]
    for number in (0, 0, 1, 1, 2, 2):
        lines = spark.createDataFrame(batches[number], FACT_SALES)
        merge_promotion_batch(lines, number, customers, f"{run}/state", f"{run}/out")
    assert [tuple(r) for r in read_segment_promotions(spark, f"{run}/out").collect()] == [
        (1, "Regular", TS(2023, 7, 1), 1001),
        (2, "VIP", TS(2024, 1, 1), 9000),
        (2, "Regular", TS(2024, 2, 1), 4000),
    ]
