import os
import random

import sentencepiece

from ledgerlens.llm.token_counts import PrefixCounts, count_tokens, model_file, token_count_report

ODD_TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "\n\n \t x\r\n", "<s>name</s> <unk>", "▁x▁", "日本語テキスト",
    "🙂① \x00 é é", "x" * 3000, " " * 700 + "y", "word " * 3000, "same", "same",
]


def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_file())


def test_every_prefix_has_the_count_of_the_library():
    model, counts, rng = library(), PrefixCounts(model_file()), random.Random(1)
    texts = [t for t in ODD_TEXTS if t is not None and len(t) < 100]
    texts += ["".join(rng.choices("aaab the  \n.ing ion", k=40)) for _ in range(150)]
    for text in texts:
        want = [len(model.encode(text[:n])) for n in range(len(text) + 1)]
        assert counts.table(text).tolist() == want


def test_documents(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS, 10**6)), "doc_id long, text string")
    docs = stored.union(odd)
    model, texts = library(), dict(tuple(r) for r in docs.collect())
    rows = token_count_report(docs.selectExpr("*", "1 AS n_tokens", "2 AS id")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(model.encode(texts[r["doc_id"]] or ""))
        assert (r["n_bytes"], r["n_tokens"]) == (len((texts[r["doc_id"]] or "").encode()), n)
        assert r["over_limit"] == (n > 4096)
    assert token_count_report(docs.limit(0)).count() == 0


def test_longest_prefix_within_a_limit(spark):
    text, model = "several words, and more of them than the limit lets through", library()
    docs = spark.createDataFrame([(1, text), (2, "a"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_chars_within"] for r in count_tokens(docs, model_file(), limit=5).collect()}
    assert got == {1: max(n for n in range(len(text)) if len(model.encode(text[:n])) <= 5), 2: 1, 3: 0}
