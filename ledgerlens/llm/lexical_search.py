"""Ranked lexical search: the best documents for each item of a query set.

Terms are runs of letters and digits, with every character outside of ASCII taken as a letter.
A document's score is a sum over the terms of the item; each adds the term's weight times a
value that grows with its occurrences and is smaller in long documents.  All of it but the
logarithm is whole-number arithmetic, so scores don't depend on the order of sums.

A score depends only on how often the terms of the query set occur in a document and on its
length value.  Documents that agree in these form a class: they are brought together by a hash
and compared, and each class is scored once.  Its members have equal scores and rank by their
ids, so more than the first few of them can never be among the best, and a class of any size
passes on only those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table, settle

#: Documents that are returned for each item.
BEST = 10
#: Bytes of items that are searched in one pass over the documents.
BLOCK_BYTES = 4_000_000
#: Bytes of a text whose terms are counted at once.
PART_BYTES = 1_000_000
#: Products of a term's value and its weight in an item that are summed at once.
PRODUCTS = 2_000_000

#: Turns A-Z into lower case and all other ASCII characters but letters and digits into spaces.
_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    text, counts, start = text.translate(_FOLDED), Counter(), 0
    while start < len(text):
        stop = text.find(b" ", start + PART_BYTES)
        stop = len(text) if stop < 0 else stop
        counts.update(text[start:stop].split())
        start = stop
    return counts


def bags(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n``, the number of all terms, and the ``terms`` of ``vocabulary`` with ``counts``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def setup():
        numbers = sent.value

        def work(texts):
            sizes, terms, counts = [], [], []
            for text in texts:
                found = count_terms(text or b"")
                known = sorted((numbers[t], found[t]) for t in found.keys() & numbers.keys())
                sizes.append(found.total())
                terms.append([t for t, _ in known])
                counts.append([n for _, n in known])
            whole = pa.list_(pa.int64())
            return [pa.array(sizes, pa.int64()), pa.array(terms, whole), pa.array(counts, whole)]

        return work

    made = map_texts(docs, id_col, text_col, "n long, terms array<long>, counts array<long>", setup)
    return made.withColumnRenamed(id_col, "id")


def classes(found: DataFrame, texts: int, terms: int, best: int) -> DataFrame:
    """``m``, ``terms`` and ``counts`` of each class, with its first ``best`` members as ``ids``."""
    # 25 for an empty text, 100 for one of average length.
    length = F.expr(f"25 + (75 * n * {texts}L) div {max(terms, 1)}L").alias("m")
    members = found.where(F.size("terms") > 0).select("id", length, "terms", "counts")
    same = ["hash", "m", "terms", "counts"]
    members = members.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("id").asc_nulls_last()))
    firsts = members.withColumn("place", place).where(F.col("place") <= best)
    return firsts.groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("ids")).select(
        F.col("ids.id").alias("ids"), "m", "terms", "counts"
    )


def _best_of_classes(items: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray, best: int):
    """A function for ``mapInArrow`` from classes to the best documents of each partition."""
    # For each term, in the order of their numbers, the items that have it and what it adds there.
    entries = sorted((vocabulary[t], i, n) for i, item in enumerate(items) for t, n in item.items())
    term, item, repeats = np.array(entries, np.int64).reshape(-1, 3).T
    added = weights[term] * repeats
    first = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    lengths = np.diff(first)
    rows = max(1, PRODUCTS // (len(entries) + len(items) + 1))

    def scores(part: pa.RecordBatch) -> np.ndarray:
        """Scores by (class, item)."""
        sizes = part.column(2).value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        terms, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
        value = 1_000_000_000 * counts // (1000 * counts + 8 * part.column(1).to_numpy()[owner])
        n = lengths[terms]
        at = np.arange(n.sum()) + np.repeat(first[terms] - (np.cumsum(n) - n), n)
        out = np.zeros((len(sizes), len(items)), np.int64)
        np.add.at(out, (np.repeat(owner, n), item[at]), np.repeat(value, n) * added[at])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(items), np.int64)  # what a class needs to be among the best so far
        leaders: list[list] = [[] for _ in items]
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type.value_type
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                made = scores(part)
                if len(made) > best:
                    least = np.maximum(least, np.partition(made, -best, axis=0)[-best])
                hits = np.nonzero(made >= least)
                ids = {i: part.column(0)[i].as_py() for i in np.unique(hits[0]).tolist()}
                for i, k in zip(*(x.tolist() for x in hits), strict=True):
                    leaders[k].append((-int(made[i, k]), ids[i][0] is None, ids[i]))
                for k in np.unique(hits[1]).tolist():
                    leaders[k].sort()
                    del leaders[k][best:]
                    if len(leaders[k]) == best:
                        least[k] = max(least[k], -leaders[k][-1][0])
        out = []
        for k, found in enumerate(leaders):
            each = sorted((score, id is None, id) for score, _, ids in found for id in ids)
            out += [(k, id, -score) for score, _, id in each[:best]]
        if out:
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), kind, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["item", "id", "score"]
            )

    return run


def _search_block(docs: DataFrame, block: list, best: int, id_col: str, text_col: str) -> DataFrame:
    items = [count_terms((row["text"] or "").encode()) for row in block]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    found = settle(bags(docs, vocabulary, id_col, text_col))
    texts, terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()]
    run = _best_of_classes(items, vocabulary, np.array(weights, np.int64), best)
    schema = StructType([*StructType.fromDDL("item long"), found.schema["id"], *StructType.fromDDL("score long")])
    return classes(found, texts, terms, best).mapInArrow(run, schema)


def search(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``best`` documents with a score above 0 for each item, with ``rank`` and ``score``.

    Equal scores rank by ascending id, without an id last.  Ids of documents are numbers or
    strings.  Missing and empty texts have no terms; they are never found, and find nothing.
    Repeated rows of ``docs`` rank one by one, and repeated rows of ``items`` count once;
    different texts under one item id are ranked each on its own.  The items are searched in
    blocks of about ``block_bytes``, each in a pass over all documents.
    """
    rows = items.select(items[item_id_col].alias("item_id"), items[item_text_col].alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    answers = []
    for number in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block.sort(key=str)
        found = _search_block(docs, block, best, id_col, text_col)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ids = docs.sparkSession.createDataFrame(
            [(i, row["item_id"]) for i, row in enumerate(block)],
            StructType([*StructType.fromDDL("item long"), rows.schema["item_id"]]),
        )
        answers.append(
            ranked.join(ids, "item").select(
                F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score"
            )
        )
    return reduce(DataFrame.union, answers)


#: The best documents for each item, over views named ``documents`` and ``benchmark``.
SEARCH_SQL = r"""
WITH d AS (
  SELECT doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), i AS (
  SELECT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), n AS (SELECT doc_id, count(*) AS n FROM d GROUP BY doc_id),
s AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM n),
m AS (SELECT doc_id, 25 + (75 * n * n_docs) // n_terms AS m FROM n, s),
t AS (SELECT doc_id, term, count(*) AS tf FROM d WHERE term IN (SELECT term FROM i) GROUP BY ALL),
w AS (
  SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM t, s GROUP BY term, n_docs
), r AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM i JOIN w USING (term) JOIN t USING (term) JOIN m USING (doc_id) GROUP BY item_id, doc_id
), q AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
         doc_id, score
  FROM r WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM q WHERE rank <= 10
"""


def search_job(spark: SparkSession, path: str) -> DataFrame:
    """The best of all documents under ``path`` for each of its ``benchmark`` items."""
    return search(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
