import hashlib

import pytest

from ledgerlens.llm.decontamination import contamination_report, find_passages

ITEM = "one two three four five six seven eight nine ten eleven"
ITEMS = [(1, ITEM), (2, "short item"), (3, None), (4, "..."), (2, "short item"), (10, "zwölf Éclair 3")]
DOCS = [
    (0, "x " + ITEM.upper().replace(" ", "--") + " y"),
    (1, "one two three four five six seven eight nine TEN, then more"),
    (2, "one two three four five six seven eight nine"),
    (3, "A short item, a short short item. zwölf Éclair 3"),
    (4, "zwölf éclair 3"),
    (5, None),
    (6, ""),
    (7, "two one two three four five six seven eight nine ten eleven twelve " * 3),
]


def brute_force(text, items, window=10):
    def words(t):
        keep = "".join(
            c.lower() if "A" <= c <= "Z" else c if c.isalnum() and c.isascii() or ord(c) > 127 else " "
            for c in t or ""
        )
        return keep.split(" ")

    doc = [w for w in words(text) if w]
    hit, found = set(), set()
    for item, item_text in items:
        wanted = [w for w in words(item_text) if w]
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == wanted[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def tables(spark, docs=DOCS, items=ITEMS):
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def test_report_equals_brute_force(spark):
    got = {r[0]: tuple(r[1:]) for r in contamination_report(*tables(spark)).collect()}
    assert got == {i: brute_force(t, ITEMS) for i, t in DOCS}
    assert got[0][1] == 11 and got[2][1] == 0


def test_items_in_several_blocks_give_the_same(spark):
    docs, items = tables(spark)
    whole = {r["doc_id"]: r for r in find_passages(docs, items).collect()}
    blocks = {r["doc_id"]: r for r in find_passages(docs, items, item_block_bytes=12).collect()}
    assert blocks == whole


def test_empty_tables_and_clashing_columns(spark):
    docs, items = tables(spark)
    assert contamination_report(docs.limit(0), items).count() == 0
    assert not contamination_report(docs, items.limit(0)).where("contaminated").count()
    odd = docs.selectExpr("*", "1 AS n_words", "2 AS items", "3 AS id")
    assert contamination_report(odd, items).count() == len(DOCS)


@pytest.mark.parametrize("size", ["sf0.001"])
def test_stored_documents(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    items = spark.read.parquet(f"{data_root}/{size}/benchmark.parquet")
    listed = [tuple(r) for r in items.select("item_id", "text").collect()]
    got = {r[0]: tuple(r[1:]) for r in contamination_report(docs, items).collect()}
    short = docs.where("length(text) < 3000").select("doc_id", "text").limit(60).collect()
    assert short and all(got[i] == brute_force(t, listed) for i, t in short)


def test_repeated_ids_and_several_blocks(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, passage), (1, passage), (1, "other words"), (None, passage), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(i, f"item {i} " + passage) for i in range(3)], "item_id long, text string")
    for size in (10**6, 12):
        found = find_passages(docs, items, item_block_bytes=size)
        assert found.columns == ["doc_id", "n_words", "spans", "items"]
        assert sorted(((r["doc_id"], r["n_words"], len(r["items"])) for r in found.collect()), key=str) == [
            (1, 12, 3), (1, 12, 3), (1, 2, 0), (2, 0, 0), (None, 12, 3)
        ]
