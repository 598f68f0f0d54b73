import random
import zlib

import numpy as np
import pytest

from ledgerlens.llm.quality_classifier import (
    FOLDS,
    N_STATISTICS,
    PART_BYTES,
    Kernel,
    classify_quality,
    isotonic,
    normal_equations,
    quality_job,
    solve,
    statistics,
)


def made_up_text(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$$", "|"]) for w in words)


def made_up_documents(spark, n=300):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "quality")


def scores(frame):
    return {r["doc_id"]: r["score"] for r in frame.collect()}


def test_good_and_bad_texts_are_told_apart(spark):
    docs, labels = made_up_documents(spark)
    got = scores(classify_quality(docs.selectExpr("*", "1 AS stats", "2 AS fold"), labels.where("doc_id < 200")))
    assert len(got) == 300
    assert all((got[i] > 0.7) == (i % 4 > 0) and 0 <= got[i] <= 1 for i in range(200, 300))


def test_odd_rows(spark):
    docs, labels = made_up_documents(spark, 120)
    odd = spark.createDataFrame(
        [(500, None), (501, ""), (None, "some words"), (502, "x " * 500_000), (502, "twice ### $$$")], docs.schema
    )
    # Repeated labels count once; missing and contradicting ones, and those without a document, not at all.
    more = spark.createDataFrame([(500, None), (501, 0), (501, 1), (None, 1), (999, 1), (1, 1)], labels.schema)
    got = classify_quality(docs.union(odd), labels.union(more)).collect()
    assert len(got) == 125 and all(0 <= r["score"] <= 1 for r in got)
    by_id = {r["doc_id"]: r["score"] for r in got}
    assert by_id[500] == by_id[501]
    plain = scores(classify_quality(docs, labels))
    assert all(abs(by_id[i] - plain[i]) < 1e-6 for i in plain)


def test_without_documents_or_labels(spark):
    docs, labels = made_up_documents(spark, 40)
    assert classify_quality(docs.limit(0), labels).count() == 0
    assert set(scores(classify_quality(docs, labels.limit(0))).values()) == {0.5}
    assert all(s > 0.9 for s in scores(classify_quality(docs, labels.where("quality = 1"))).values())


def test_normal_equations_are_those_of_all_rows(spark):
    rng = np.random.default_rng(2)
    stats, label = rng.normal(size=(500, N_STATISTICS)), rng.integers(0, 2, 500).astype(float)
    rows = [(i % FOLDS, float(y), x.tolist()) for i, (x, y) in enumerate(zip(stats, label, strict=True))]
    frame = spark.createDataFrame(rows, "fold long, label double, stats array<double>").repartition(7)
    kernel = Kernel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 20)
    total = sum(normal_equations(frame, kernel).values())
    made = np.hstack([kernel.features(stats), label[:, None]])
    assert np.allclose(total, made.T @ made)
    weights = solve(total)
    slope = made[:, :-1].T @ (made[:, :-1] @ weights - label)
    assert np.allclose(slope[1:], -(1e-4 * 500 + 1e-9) * weights[1:], atol=1e-6)


def test_features_approximate_a_gaussian_kernel():
    kernel = Kernel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 20_000)
    x = np.random.default_rng(5).normal(size=(6, N_STATISTICS))
    made = kernel.features(x)[:, 1:]
    apart = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    assert np.allclose(made @ made.T, np.exp(-apart / (2 * 3.0**2)), atol=0.05)


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_regression(seed):
    rng = np.random.default_rng(seed)
    values, weights = rng.random(30), rng.integers(1, 9, 30).astype(float)
    got = isotonic(values, weights)
    # The value at a place is the largest of the smallest means of all stretches around it.
    mean = lambda i, j: np.average(values[i : j + 1], weights=weights[i : j + 1])
    assert np.allclose(got, [max(min(mean(i, j) for j in range(k, 30)) for i in range(k + 1)) for k in range(30)])


def test_statistics_of_very_long_texts():
    line = b"Some words here, and 12 more.\n"
    assert len(statistics(line)) == N_STATISTICS == len(statistics(b""))
    long = line * (2 * PART_BYTES // len(line))
    assert np.allclose(statistics(long)[1:8], statistics(line)[1:8])


def test_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    got = quality_job(spark, path)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.join(spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality"), "doc_id", "left").collect()
    assert len(rows) == 10_000
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    known = [r for r in rows if r["held_out"] and r["quality"] is not None]
    assert np.mean([r["predicted"] for r in known if r["quality"]]) > 0.99
    assert np.mean([r["predicted"] for r in known if not r["quality"]]) < 0.05
