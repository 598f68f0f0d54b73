import math
import re
from collections import Counter

import duckdb
import pytest

from ledgerlens.llm.lexical_search import PART_BYTES, SEARCH_SQL, count_terms, search, search_job

TERM = re.compile("[0-9a-z\x80-\U0010ffff]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, best):
    """The ranking, document by document and item by item."""
    bags = {i: Counter(terms(text)) for i, text in docs}
    bags = {i: bag for i, bag in bags.items() if bag}
    total = sum(bag.total() for bag in bags.values())
    rows = []
    for item, text in items:
        found = []
        for i, bag in bags.items():
            m, score = 25 + 75 * bag.total() * len(bags) // total, 0
            for t in terms(text):
                df = sum(t in b for b in bags.values())
                w = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df + 1)))
                score += w * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score:
                found.append((-score, i))
        rows += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(found)[:best])]
    return sorted(rows)


DOCS = [
    (1, "The cat sat on the mat."), (2, "the CAT, the cat; a dog"), (3, None), (4, ""), (5, "... !"),
    (6, "Über straße über"), (7, "naïve_cat 42 dogs"), (8, "mat " * 50), (9, "nothing of it"),
    *[(i, "a copied text about a cat and a dog") for i in range(40, 10, -1)],
    *[(i, "a copied text about a cat and a bird") for i in range(41, 50)],
]
ITEMS = [(1, "cat on a mat"), (2, "dog dog cat"), (3, "ÜBER straße"), (4, None), (5, "?"), (6, "zebra"), (7, "Über 42")]


@pytest.mark.parametrize("best,block_bytes", [(10, 10**6), (3, 5)])
def test_ranking_matches_brute_force(spark, best, block_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS id", "3 AS terms")
    items = spark.createDataFrame(ITEMS + ITEMS[:2], "item_id long, text string")
    got = search(docs, items, best, block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == by_hand(DOCS, ITEMS, best)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a cat"), (2, "a cat"), (2, "a cat")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "cat")], "item_id string, text string")
    assert [(r["rank"], r["doc_id"]) for r in search(docs, items).orderBy("rank").collect()] == [(1, 2), (2, 2), (3, None)]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_terms_of_very_long_texts():
    text = "Some words, again. " * (PART_BYTES // 8)
    assert count_terms(text.encode()) == {b"some": PART_BYTES // 8, b"words": PART_BYTES // 8, b"again": PART_BYTES // 8}
    assert count_terms(b"x" * 3 * PART_BYTES) == {b"x" * 3 * PART_BYTES: 1}


def test_stored_tables_match_sql(spark, data_root):
    path, con = f"{data_root}/odd", duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    want = con.execute(SEARCH_SQL).fetchall()
    assert sorted(tuple(r) for r in search_job(spark, path).collect()) == sorted(want)
