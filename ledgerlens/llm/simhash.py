"""SimHash near-duplicates: groups of documents whose fingerprints differ in few bits.

A fingerprint has 64 bits.  Each bit is the majority vote of that bit in the hashes of all
word shingles, so texts that share most shingles share most bits.

Two fingerprints that differ in at most two bits differ in at most one bit within one of
their halves.  Each half is therefore indexed under 32 variants, each with another bit
deleted: two halves that are one bit apart are equal in the variant without that bit.  An
equality join on the variants finds all candidates, and the full distance is verified.
Equal fingerprints are reduced to one before this, so copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._components import components
from ledgerlens.llm._hamming import close_links
from ledgerlens.llm._store import read_table, settle

SHINGLE_WORDS = 3
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed integer; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = np.array(hashes[start : start + 100_000], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def deletion_variants(fingerprints: DataFrame) -> DataFrame:
    """``(key, fp)`` for each half of each ``fp`` and each bit deleted from it."""
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    half = "if(bit < 32, fp & 4294967295L, shiftrightunsigned(fp, 32))"
    key = f"shiftleft(cast(bit as bigint), 32) | ({half} & ~shiftleft(1L, bit % 32))"
    return fingerprints.select("fp", bit).select(F.expr(key).alias("key"), "fp")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``fp`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most two bits.
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included.  Missing and empty texts have fingerprint 0 and are linked like any other.
    Ids are unique and of any type that can be sorted.
    """

    def setup():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    marked = settle(map_texts(docs, id_col, text_col, "fp long", setup))
    distinct = settle(marked.groupBy("fp").agg(F.min(id_col).alias("first")))
    # Equal halves meet under all 32 variants; the pair is taken from the first of them, or
    # from the variant without the bit in which they differ.
    deleted = "cast(shiftrightunsigned(x.key, 32) as int)"
    once = F.expr(
        f"{deleted} % 32 = 0 or shiftrightunsigned(x.fp ^ y.fp, {deleted}) & 1 = 1"
    )
    links = close_links(deletion_variants(distinct), once)
    group = components(links)
    joined = distinct.join(group, distinct["fp"] == group["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    known = joined.join(least, "root").select("fp", "component_id")
    return marked.join(known, "fp").select(id_col, "fp", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_job(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``path``."""
    return near_duplicate_report(read_table(spark, path, "documents"))
