"""Distinct-count operators against a brute-force count in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.operators import distinct_total, with_distinct_counts


def _lines(spark):
    rng = random.Random(7)
    groups = ["a", "b", None, "empty"]
    rows = []
    for _ in range(400):
        g = rng.choice(groups[:3])
        rows.append((g, rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, "x", "y", "z"])))
    # A group whose counted columns are all NULL, and a repeated row.
    rows += [("empty", None, None), ("empty", None, None), ("a", 1, "x"), ("a", 1, "x")]
    return rows, spark.createDataFrame(rows, "g string, k bigint, s string")


def test_grouped_distinct_counts_match_brute_force(spark):
    rows, lines = _lines(spark)
    base = lines.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    got = {
        r["g"]: (r["n"], r["keys"], r["labels"])
        for r in with_distinct_counts(base, lines, ["g"], {"keys": "k", "labels": "s"}).collect()
    }
    expected = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        expected[g] = (
            len(mine),
            len({r[1] for r in mine if r[1] is not None}),
            len({r[2] for r in mine if r[2] is not None}),
        )
    assert got == expected
    assert got["empty"][1:] == (0, 0)


def test_distinct_total_matches_brute_force(spark):
    rows, lines = _lines(spark)
    got = lines.select(distinct_total(lines, "k").alias("keys")).limit(1).first()["keys"]
    assert got == len({r[1] for r in rows if r[1] is not None})
    empty = lines.where(F.lit(False))
    assert spark.range(1).select(distinct_total(empty, "k")).first()[0] == 0
