import random
import re

import pytest

from ledgerlens.llm.host_quality import host_rates, judge, measures, quality_report


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(lines), len(inside)


def test_measures_equal_brute_force():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b c", "a a a a", "é x 🙂 <b>\n\n \né x 🙂 <b>\r\n", "a\x1cb \x0bc"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "a b c ", "##"], k=60)) for _ in range(50)]
    for text in texts:
        assert measures(None if text is None else text.encode()) == brute_measures(text)


def test_small_hosts_move_towards_the_overall_rate(spark):
    rows = [("big", i < 10) for i in range(100)] + [("bad", i < 90) for i in range(100)]
    rows += [("tiny", True), (None, False)]
    rates = {r[0]: r[1] for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["big"] == pytest.approx(0.1, abs=0.02) and rates["bad"] == pytest.approx(0.9, abs=0.02)
    assert 0.5 < rates["tiny"] < 1 and 0 < rates[None] < 0.5


def test_signs_count_only_on_bad_hosts(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    signed = clean + " #" * 30
    rows = [(i, signed if i % 2 else clean, "bad") for i in range(40)]
    rows += [(100 + i, clean if i else signed, "good") for i in range(60)]
    rows += [(200, None, None), (201, "", "good"), (202, "few words", "good"), (203, clean, None), (203, clean, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = judge(docs.selectExpr("*", "1 AS host", "2 AS kept", "3 AS sign")).collect()
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert len(got) == len(rows)
    assert kept == {i for i in range(0, 40, 2)} | {100 + i for i in range(60)} | {203}
    assert judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("better,worse", [(1, 10), (12, 19)])
def test_hosts_are_judged_against_the_overall_rate(spark, better, worse):
    """Of 20 documents of a host, so many show a sign; overall that is rare or common."""
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [
        (1000 * host + i, clean + " #" * 30 * (i % 20 < (worse if host == 9 else better)), f"host{host}")
        for host in range(10)
        for i in range(100)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dropped = {r["doc_id"] for r in judge(docs).where("NOT kept").collect()}
    assert dropped == {i for i, text, _ in rows if i >= 9000 and "#" in text}


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = quality_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if len(texts[r["doc_id"]]) < 4000:
            words, chars, symbols, lines, _, repeated = brute_measures(texts[r["doc_id"]])
            assert tuple(r)[1:6] == (words, chars, symbols, lines, repeated)
            assert r["base_failed"] == (words < 50 or 100 * repeated > 50 * words)
            assert not (r["kept"] and r["base_failed"])
