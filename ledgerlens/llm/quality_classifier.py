"""Quality classifier: kernel ridge regression on document statistics, with calibrated scores.

A document is described by a few statistics of its whole text, such as its share of symbols or of
repeated words.  Random Fourier features turn them into values whose products approximate a
Gaussian kernel, so a linear model of them draws curved borders.  Its normal equations are sums over
documents: each task sums its own, Spark adds them up, and a small system is solved on the driver.

The raw scores are then made into probabilities by the rising step function that fits the labels
best (isotonic regression).  It is fitted to scores that each labelled document got from
weights that were learnt without it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table, settle
from ledgerlens.llm.toxicity import held_out

#: Random features, and the seed that they are drawn with.
FEATURES, SEED = 160, 7
#: Statistics that lie within this many deviations from each other count as similar.
WIDTH = 3.0
#: Pull of the weights towards zero, for each document learnt from.
RIDGE = 1e-4
#: Parts of the labelled documents; each is scored by weights learnt from the others.
FOLDS = 4
#: Steps between 0 and 1 to which raw scores are rounded for the calibration.
STEPS = 2_000
#: Share of the raw score in the final one, so that documents on one step keep their order.
RAW_SHARE = 0.01

#: Kinds of bytes: 0 other symbols, 1 small letters, 2 capitals, 3 digits, 4 white space,
#: 5 punctuation of prose, 6 first bytes of characters outside ASCII, 7 their further bytes.
_KINDS = np.array(
    [
        7 if 128 <= b < 192 else 6 if b >= 192 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90
        else 3 if 48 <= b <= 57 else 4 if chr(b).isspace() else 5 if chr(b) in ".,;:!?'\"()-" else 0
        for b in range(256)
    ],
    np.uint8,
)
#: Bytes of a text that are looked at together.
PART_BYTES = 4_000_000
N_STATISTICS = 15


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a UTF-8 text; all are zero for one without words."""
    kinds, words, lines, start, twice = np.zeros(8), Counter(), Counter(), 0, 0
    while start < len(text):
        stop = text.find(b"\n", start + PART_BYTES)
        stop = len(text) if stop < 0 else stop + 1
        part = text[start:stop]
        kinds += np.bincount(_KINDS[np.frombuffer(part, np.uint8)], minlength=8)
        found = part.split()
        words.update(found)
        twice += sum(map(eq, found, islice(found, 1, None)))
        lines.update(line for line in part.split(b"\n") if line)
        start = stop
    n = words.total()
    if not n:
        return [0.0] * N_STATISTICS
    chars, n_lines = kinds[:7].sum(), lines.total()
    lengths = np.fromiter(map(len, words), float, len(words))
    counts = np.fromiter(words.values(), float, len(words))
    return [
        math.log(n),
        *(kinds[:7] / chars),
        math.log(float(lengths @ counts) / n),
        float(counts[lengths <= 3].sum()) / n,
        math.log(len(words)) / math.log(n + 1),
        float(counts.max()) / n,
        twice / n,
        1 - len(lines) / n_lines,
        math.log(n / n_lines),
    ]


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``stats`` of every document; those of a missing text are zeros."""
    one = lambda: lambda texts: [[statistics(t or b"") for t in texts]]
    return map_texts(docs, id_col, text_col, "stats array<double>", one)


class Kernel:
    """Random features of statistics, which are first brought to a common scale."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int = FEATURES):
        rng = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = rng.normal(0, 1 / WIDTH, (len(mean), features))
        self.phases = rng.uniform(0, 2 * np.pi, features)

    def features(self, stats: np.ndarray) -> np.ndarray:
        """One row for each document: a constant, then the random features."""
        scaled = np.clip((stats - self.mean) / self.deviation, -10, 10)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(stats), 1)), waves])


def _stats_of(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, N_STATISTICS)


def normal_equations(rows: DataFrame, kernel: Kernel) -> dict[int, np.ndarray]:
    """Sums of products of all features and the label, by ``fold``, over ``rows(fold, label, stats)``.

    Each task sends one row for each fold and feature, whatever the number of documents.
    """
    size = len(kernel.phases) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                part = batch.slice(start, 2_000)
                fold, label = (part.column(i).to_numpy() for i in (0, 1))
                made = np.hstack([kernel.features(_stats_of(part, 2)), label[:, None]])
                for k in range(FOLDS):
                    sums[k] += made[fold == k].T @ made[fold == k]
        places = np.indices(sums.shape[:2]).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, places), pa.array(list(sums.reshape(-1, size)))], ["fold", "line", "sums"]
        )

    partial = rows.select("fold", "label", "stats").mapInArrow(run, "fold long, line long, sums array<double>")
    added = F.array(*(F.sum(F.col("sums")[i]) for i in range(size)))
    out = {k: np.zeros((size, size)) for k in range(FOLDS)}
    for fold, line, sums in partial.groupBy("fold", "line").agg(added).collect():
        out[fold][line] = sums
    return out


def solve(sums: np.ndarray) -> np.ndarray:
    """Weights of the ridge regression with these sums."""
    products, n = sums[:-1, :-1], sums[0, 0]
    pull = np.eye(len(products)) * (RIDGE * n + 1e-9)
    pull[0, 0] = 1e-9  # the constant is free
    return np.linalg.solve(products + pull, sums[:-1, -1])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence with the least weighted squared distance from ``values``."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + mean * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def score_stats(
    described: DataFrame, kernel: Kernel, weights: np.ndarray, keep: list[str], curve: tuple | None = None
) -> DataFrame:
    """``keep`` and ``score`` of every row of ``described``, which has ``stats``.

    ``weights`` has a row for each ``fold`` of the rows, or one row for all.  ``curve`` are the raw
    scores and probabilities between which scores are calibrated; without it they stay raw.
    """
    columns = [*keep, "stats"]
    fold = keep.index("fold") if len(weights) > 1 else None
    schema = StructType([*described.select(*keep).schema, *StructType.fromDDL("score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = kernel.features(_stats_of(batch, len(keep)))
            own = weights[batch.column(fold).to_numpy()] if fold is not None else weights
            raw = np.clip((made * own).sum(axis=1), 0, 1)
            if curve:
                raw = (1 - RAW_SHARE) * np.interp(raw, *curve) + RAW_SHARE * raw
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(raw)], schema.names)

    return described.select(*columns).mapInArrow(run, schema)


def learn_quality(described: DataFrame, labels: DataFrame, id_col: str, label_col: str):
    """The kernel, the weights and the calibration curve, from all labelled documents.

    Documents whose label is missing, or that have contradicting labels, teach nothing.  Without any
    label every score is 0.5.
    """
    known = labels.select(labels[id_col].alias("id"), (labels[label_col] > 0).cast("double").alias("label"))
    known = known.dropna().groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    rows = described.withColumnRenamed(id_col, "id").join(known.where("label = most"), "id")
    rows = settle(rows.select(fold, "label", "stats"))
    moments = [f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]
    n, *found = rows.agg(F.count("*"), *moments).first()
    if not n:
        kernel = Kernel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
        return kernel, np.array([[0.5] + [0.0] * FEATURES]), None
    kernel = Kernel(*np.array(found).reshape(2, -1))
    sums = normal_equations(rows, kernel)
    total = sum(sums.values())
    others = np.array([solve(total - sums[k] if total[0, 0] > sums[k][0, 0] else total) for k in range(FOLDS)])
    scored = score_stats(rows, kernel, others, ["fold", "label"])
    step = F.round(F.col("score") * STEPS).alias("step")
    steps = scored.groupBy(step).agg(F.avg("label"), F.count("*")).orderBy("step").collect()
    at, share, count = np.array(steps, float).T
    return kernel, solve(total)[None], (at / STEPS, isotonic(share, count))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, of every document.

    ``labels`` are those to learn from.  A missing text is scored like an empty one.  Repeated rows of
    ``docs`` each get a score, and repeated labels count once.
    """
    described = settle(describe(docs, id_col, text_col))
    kernel, weights, curve = learn_quality(described, labels, id_col, label_col)
    return score_stats(described, kernel, weights, [id_col], curve)


#: Documents with at least this score are predicted to be good.
LEAST_SCORE = 0.3


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from labelled ones that are not held out."""
    return classify_quality(docs, labels.where(~held_out())).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )


def quality_job(spark: SparkSession, path: str) -> DataFrame:
    """Quality of all documents under ``path``, as its ``labels`` mark it."""
    return quality_report(read_table(spark, path, "documents"), read_table(spark, path, "labels"))
