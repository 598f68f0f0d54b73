"""Benchmark decontamination: which documents repeat passages of test items.

Texts are compared as words: ASCII letters in lower case, digits and everything outside
ASCII; all other characters separate words.  Each run of ``window`` consecutive item
words is a test string, and an item with fewer words is one test string as a whole.

The search is that of Wu and Manber, with words as letters and two words as a block.  A
shift table tells for each block how far the next occurrence of any test string must be
away, so most positions are never looked at.  Where the shift is zero, the buckets of
the last and the first block leave a few test strings, which are then compared word by
word.  Test strings of different lengths have tables of their own, so that a short item
doesn't shorten the shifts of all others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table

WINDOW = 10
#: Bytes of item texts that are sent to the executors at once.  More items are searched
#: for in further passes over the documents.
ITEM_BLOCK_BYTES = 4_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_ITEMS = pa.list_(pa.string())
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a missing text."""
    return (text or b"").translate(_WORD_BYTES).split()


class PhraseSearch:
    """Finds all occurrences of phrases that have the same number of words."""

    def __init__(self, phrases: Iterable[tuple[bytes, ...]], length: int):
        self.length = length
        self.block = block = min(2, length)
        self.longest_shift = length - block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for phrase in phrases:
            for end in range(block, length + 1):
                key = phrase[end - block : end]
                self.shifts[key] = min(self.shifts.get(key, length), length - end)
            self.buckets[phrase[-block:]][phrase[:block]].append(phrase)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(first word, phrase) of each occurrence, from left to right."""
        length, block, shifts, longest = self.length, self.block, self.shifts, self.longest_shift
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            if shift := shifts.get(last, longest):
                end += shift
                continue
            start = end - length
            for phrase in self.buckets[last].get(tuple(words[start : start + block]), ()):
                if tuple(words[start:end]) == phrase:
                    yield start, phrase
            end += 1


def _searches(items: list[tuple[str | None, bytes]], window: int):
    """Searches by phrase length, and the ids of the items that hold each phrase."""
    holders: dict[tuple[bytes, ...], set] = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            holders[tuple(words[start : start + window])].add(item)
    by_length = defaultdict(list)
    for phrase in holders:
        by_length[len(phrase)].append(phrase)
    return [PhraseSearch(phrases, n) for n, phrases in by_length.items()], holders


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_blocks(items: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list]:
    """The distinct items in lists of at most ``limit`` bytes of text."""
    rows = items.select(items[item_col].cast("string"), items[text_col].cast("binary")).distinct()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if block and size + len(text or b"") > limit:
            yield block
            block, size = [], 0
        block.append((item, bytes(text or b"")))
        size += len(text or b"")
    yield block


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Passages of ``items`` in every document: one row per row of ``docs``.

    Columns: ``id_col``; ``n_words``; ``spans``, the stretches of words inside occurrences
    (first word, word after the last; apart from each other); ``items``, the ids as
    strings of the items found, without NULL ids.  Missing and empty texts have no words
    and no spans, on either side.  Repeated items count once.
    """
    id_type, parts = docs.schema[id_col].dataType, []
    # Rows are told apart by their text as well, for when the results of several blocks are joined.
    rows = docs.select(
        F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("hash")).alias("row"),
        docs[text_col].alias("text"),
    )
    for block in _item_blocks(items, item_col, item_text_col, item_block_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def setup(sent=sent):
            searches, holders = _searches(sent.value, window)

            def work(texts):
                counts, all_spans, all_items = [], [], []
                for text in texts:
                    words = words_of(text)
                    found = [x for search in searches for x in search.occurrences(words)]
                    counts.append(len(words))
                    spans = _merged([(start, start + len(phrase)) for start, phrase in found])
                    all_spans.append([{"start": a, "stop": b} for a, b in spans])
                    ids = {i for phrase in {p for _, p in found} for i in holders[phrase]}
                    all_items.append(sorted(ids - {None}))
                return [counts, pa.array(all_spans, _SPANS), pa.array(all_items, _ITEMS)]

            return work

        columns = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
        parts.append(map_texts(rows, "row", "text", columns, setup))
    own_id = F.col("row.id").cast(id_type).alias(id_col)
    if len(parts) == 1:
        return parts[0].select(own_id, "n_words", "spans", "items")
    # Each block of items gives sorted spans of its own; blocks are few, so are the lists.
    merged = F.expr(
        """aggregate(array_sort(flatten(collect_list(spans))),
             cast(array() as array<struct<start: bigint, stop: bigint>>),
             (done, s) -> if(size(done) > 0 and s.start <= element_at(done, -1).stop,
               concat(slice(done, 1, size(done) - 1),
                 array(named_struct('start', element_at(done, -1).start,
                                    'stop', greatest(s.stop, element_at(done, -1).stop)))),
               concat(done, array(s))))"""
    )
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("row")
        .agg(
            F.count("*").alias("n"),
            F.max("n_words").alias("n_words"),
            merged.alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        # Equal rows have equal results, and each of them comes back.
        .select(own_id, "n_words", "spans", "items", F.explode(F.expr(f"sequence(1, n div {len(parts)})")))
        .drop("col")
    )


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items they are from."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, path: str) -> DataFrame:
    """Contamination of every document under ``path`` by the ``benchmark`` items."""
    return contamination_report(
        read_table(spark, path, "documents"), read_table(spark, path, "benchmark")
    )
