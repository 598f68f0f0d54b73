import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.packing import balance, load_encoding, pack, packing_report, tokenizer_file

ODD_TEXTS = [
    None, "", "a", " ", "\n\n  \t x", "I'll say: it's 3,000 €!", "日本語     text", "🙂🙂 ok",
    "before <|endoftext|> after", "x" * 5000, "word " * 3000, "same", "same",
]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_gives_the_ids_of_the_tokenizer_file(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    fast, slow = load_encoding(path), tokenizer()
    stored = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    for text in [*ODD_TEXTS, *(r[0] for r in stored)]:
        ids = slow.encode(text or "", add_special_tokens=False).ids
        assert fast.encode(text or "", allowed_special="all") == ids


def test_every_token_lies_in_one_piece(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts, places = defaultdict(list), defaultdict(list)
    for r in pack(docs.repartition(2), path, batch_tokens=3000).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        parts[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    slow = tokenizer()
    for doc, text in enumerate(ODD_TEXTS):
        whole = [x for _, ids, _ in sorted(parts[doc]) for x in ids]
        assert whole == [*slow.encode(text or "", add_special_tokens=False).ids, 0]
        assert {n for _, _, n in parts[doc]} == {len(whole)}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_padding_is_less_than_one_sequence_and_costs_are_even():
    rng = np.random.default_rng(7)
    lengths = rng.integers(1, 700, 2000)
    rows = balance(lengths)
    used, cost = defaultdict(int), defaultdict(float)
    for _, _, n, sequence, _ in rows:
        used[sequence] += n
        cost[sequence] += n + n * n / 4096
    assert len(used) * 1024 - lengths.sum() < 1024
    assert len(rows) < 1.4 * len(lengths)
    full = sorted(cost.values())[1:]
    assert max(full) < 1.1 * min(full)


def test_report(spark):
    docs = spark.createDataFrame([(5, "a b")], "doc_id long, text string")
    (row,) = packing_report(docs.selectExpr("*", "1 AS ids", "2 AS id")).collect()
    ids = [*tokenizer().encode("a b", add_special_tokens=False).ids, 0]
    assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert packing_report(docs.limit(0)).count() == 0


def test_very_long_runs_of_spaces(spark):
    path = tokenizer_file()
    text = " " * 2_000_000 + "a"
    docs = spark.createDataFrame([(1, text), (2, "some words")], "doc_id long, text string")
    pieces = [r for r in pack(docs, path).orderBy("start").collect() if r["doc_id"] == 1]
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [0]
    assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == want
