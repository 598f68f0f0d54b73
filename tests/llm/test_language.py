import random

import numpy as np

from ledgerlens.llm.language import (
    CrossParser,
    identify_languages,
    language_report,
    learn_languages,
    letter_table,
    letters_of,
)


def brute_phrases(text: str, sample: str) -> int:
    """Greedy longest matches; a letter without any match is a phrase of its own."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(5)
    sample = "".join(rng.choices("abc ", weights=[5, 3, 2, 1], k=400))
    parser = CrossParser({"x": sample})
    bits = parser.parsers[0][-1]
    clean = " ".join(sample.split()) + " " * (sample[-1] == " ")
    for _ in range(40):
        text = " ".join("".join(rng.choices("abcd ", k=rng.randrange(1, 200))).split())
        if text:
            want = brute_phrases(text, clean)
            got = parser.costs([text.encode()])[0, 0] * len(text) / bits
            assert round(got) == want
    assert np.isnan(parser.costs([None, b"", b"12 !"])).all()


def test_letters():
    table = letter_table()
    assert letters_of("A, b1\n\nÉ ".encode(), table).tolist() == [1, 0, 1, 0, 1, 0]
    assert letters_of(None, table).tolist() == letters_of(b"..", table).tolist() == []


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    langs = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    rows = language_report(docs.selectExpr("*", "1 AS score", "2 AS id")).collect()
    assert len(rows) == len(langs) and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"]]
    right = sum(r["lang_pred"] == langs[r["doc_id"]] for r in held)
    assert len(held) > 150 and right > 0.98 * len(held)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 .. 🙂", None), (4, "the cat", "en"), (4, "the cat", "en"), (5, "la vie", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = learn_languages(docs)
    got = sorted(tuple(r)[:2] for r in identify_languages(docs, parser).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr")]
    nothing = learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), parser).count() == 0


def test_languages_in_few_long_texts_are_learnt(spark):
    # Made-up texts; the letters of each language stand only after the first thousands of digits.
    rng = random.Random(3)
    rows = []
    for lang, letters in (("x", "abcdef"), ("y", "ghijkl"), ("z", "mnopqr")):
        for _ in range(2):
            words = ["".join(rng.choices(letters, k=5)) for _ in range(60_000)]
            rows.append((len(rows), "1" * 9_000 + " ".join(words), lang))
    rows += [(len(rows), "stuvw stuvw " * 30, "copied")] * 2_000 + [(len(rows) + 1, "wvuts wutvs", "copied")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = learn_languages(docs)
    assert parser.languages == ["copied", "x", "y", "z"]
    assert {(r["doc_id"], r["lang_pred"]) for r in identify_languages(docs, parser).collect()} == {
        (i, lang) for i, _, lang in rows
    }
