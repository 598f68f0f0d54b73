from itertools import product

import numpy as np

from ledgerlens.llm.toxicity import learn_from_labels, marginals, toxic_spans, toxicity_report


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    weights, pairs = rng.normal(size=(2, 5)), rng.normal(size=(2, 2))
    filled = np.array([[True] * 5, [True] * 3 + [False] * 2])
    found, both = marginals(np.where(filled, weights, 0), filled, pairs)
    want_pairs = np.zeros((2, 2))
    for row, size in ((0, 5), (1, 3)):
        total, toxic, seen = 0.0, np.zeros(size), np.zeros((2, 2))
        for tags in product((0, 1), repeat=size):
            steps = list(zip(tags, tags[1:], strict=False))
            mass = np.exp(np.dot(tags, weights[row, :size]) + sum(pairs[a, b] for a, b in steps))
            total, toxic = total + mass, toxic + mass * np.array(tags)
            for a, b in steps:
                seen[a, b] += mass
        assert np.allclose(found[row, :size], toxic / total)
        want_pairs += seen / total
    assert np.allclose(both, want_pairs)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = toxicity_report(docs.selectExpr("*", "1 AS toxic", "2 AS id"), labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    toxic = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    held = [(toxic[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in toxic]
    found = held.count((1, 1))
    assert found > 0.9 * sum(t for t, _ in held)  # some labels have no visible reason
    assert held.count((0, 1)) < 0.05 * found + 2


def test_spans_and_odd_rows(spark):
    # Made-up insults and neutral words.
    rows = [(i, f"the cat number{i} sat there" + (" with me", " you blockhead")[i % 3 == 0] + " again" * (i % 7)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(500, None)], "doc_id long, toxic int")
    model = learn_from_labels(docs, labels)
    odd = [(1, None), (2, ""), (3, "12 !"), (4, "İ the cat sat there, BLOCKHEAD"), (4, "the cat"), (5, "cat " * 5000)]
    got = toxic_spans(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    marked = [(r["doc_id"], [(s["start"], s["stop"]) for s in r["spans"]]) for r in got if r["spans"]]
    assert [i for i, _ in marked] == [4] and (21, 30) in marked[0][1] and (6, 9) not in marked[0][1]
    assert [r["score"] >= 0.5 for r in got] == [False] * 3 + [True, False, False]
    nothing = learn_from_labels(docs, labels.limit(0))
    assert not any(r["score"] >= 0.5 for r in toxic_spans(docs, nothing).collect())
    assert toxic_spans(docs.limit(0), model).count() == 0
