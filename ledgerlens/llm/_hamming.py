"""Links between 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm._store import settle

#: Fingerprints under one key that are still compared pair by pair.
PAIRWISE = 64


def bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_links(keyed: DataFrame, once: Column | None = None) -> DataFrame:
    """Links ``(a, b)`` between fingerprints at most two bits apart, as components need them.

    ``keyed(key, fp)`` must put any two such fingerprints under at least one common key,
    and hold no row twice.  Keys with up to ``PAIRWISE`` fingerprints are joined with
    themselves and every pair is verified.  ``once``, a condition on ``x`` and ``y``, may
    drop pairs that another common key yields.

    A key with more fingerprints, such as that of a text with thousands of variants, would
    give a number of pairs that grows with the square of the group.  Its fingerprints meet
    halfway instead: two of them are at most two bits apart exactly if one value is at
    most one bit from both.  Each names its 65 such values, and all that name the same
    value are linked to the smallest of them.  These are at most 65, whatever the group.
    """
    size = F.count("*").over(Window.partitionBy("key"))
    shared = settle(keyed.withColumn("size", size).where("size > 1"))
    few = shared.where(F.col("size") <= PAIRWISE).select("key", "fp")
    x, y = few.alias("x"), few.alias("y")
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") > F.col("y.fp"))
    near &= bits_apart(F.col("x.fp"), F.col("y.fp")) <= 2
    pairs = x.join(y, near if once is None else near & once).select(
        F.col("x.fp").alias("a"), F.col("y.fp").alias("b")
    )
    many = shared.where(F.col("size") > PAIRWISE).select("fp").distinct()
    bit = F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit")
    flipped = F.expr("if(bit = 64, fp, fp ^ shiftleft(1L, bit))").alias("middle")
    met = many.select("fp", bit).select("fp", flipped)
    groups = met.groupBy("middle").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    halfway = groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b"))
    return pairs.union(halfway.where("a != b"))
