"""Sharding: cut the corpus into shards of nearly equal bytes, with equal texts together.

Texts are put in the order of a hash.  The hash has a fixed number of values, the *cells*;
equal texts share a cell, and a cell is never cut.  So the cells are atomic groups in a
fixed order, and a shard is a run of consecutive cells.  The best cut makes the largest
shard as small as possible.  A binary search finds that capacity: for each one tried, a
greedy pass fills shard after shard and tells whether they suffice.

Only the size of each cell reaches the driver, the same number of rows for any corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm._store import read_table, settle

SHARDS = 16
#: Atomic groups: at a hundred terabytes, each has about 1.5 GB.
CELLS = 65_536
#: Parts of a shard that are numbered independently.
STRIPES = 1024


def greedy_cuts(ends: list[int], capacity: int) -> list[int]:
    """Ends of the shards that a greedy pass fills up to ``capacity``.

    ``ends`` are running totals of the group sizes; no single group may be larger.
    """
    cuts, start = [], 0
    while start < len(ends):
        start = bisect_right(ends, (ends[start - 1] if start else 0) + capacity, start)
        cuts.append(start)
    return cuts


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered groups into at most ``shards`` runs with the least maximum."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(ends, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(ends, low)


def text_cell(text: Column, cells: int = CELLS) -> Column:
    """The atomic group of a text; equal texts have the same one, and NULL is a text."""
    return F.pmod(F.xxhash64(text), F.lit(cells)).cast("int")


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text in UTF-8 bytes plus one; a missing text has no bytes and the
    checksum 0.  Shards count from 0, and so do the slots in each, without gaps.  With few
    different texts, the last shards may be empty.  Repeated ids get slots of their own.
    """
    text = docs[text_col]
    slim = settle(
        docs.select(
            docs[id_col].alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            text_cell(text).alias("cell"),
        )
    )
    sizes = [0] * CELLS
    for cell, size in slim.groupBy("cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    cuts = smallest_capacity_cuts(sizes, shards)
    shard = F.lit(0)
    for cut in cuts[:-1]:
        shard = shard + (F.col("cell") >= cut).cast("int")
    # A shard holds a fixed share of the corpus, too much to number in one task.  Its rows are
    # dealt to stripes, numbered there, and moved up by the rows in the stripes before.
    placed = slim.withColumn("shard", shard).withColumn(
        "stripe", F.pmod(F.xxhash64("id"), F.lit(STRIPES)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "stripe").agg(F.count("*").alias("n"))
    offsets = counts.select(
        "shard", "stripe", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    order = Window.partitionBy("shard", "stripe").orderBy("id", "text_crc32")
    return (
        placed.withColumn("at", F.row_number().over(order))
        .join(offsets, ["shard", "stripe"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("at") - 1).alias("slot"),
        )
    )


def sharding_report(docs: DataFrame) -> DataFrame:
    """Shard and slot of every document, under the law that shard sizes are near equal."""
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharding_job(spark: SparkSession, path: str) -> DataFrame:
    """Shards of all documents under ``path``."""
    return sharding_report(read_table(spark, path, "documents"))
