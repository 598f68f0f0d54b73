"""Toxicity: a conditional random field marks toxic words, and the marks make a score.

The field is a linear chain over the words of a text with two tags, toxic or not.  A
word's weight is the sum of what was learnt for the word and its beginnings, and pairs of
neighbouring tags have weights too, so that words around an insult count as context.  The
forward-backward algorithm gives each word its probability of being toxic.

Only whole documents are labelled.  The words to learn from are therefore labelled first: a
word is toxic in a toxic document if it, or a beginning of it, occurs in clearly more toxic
documents than clean ones.  A logistic function of the expected number of toxic words and the
length of the text, fitted to the document labels, turns the marks into a score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table

#: Labelled documents of each kind, toxic or clean, that are learnt from at most.
SAMPLE_DOCUMENTS = 1_500
#: Bytes of the longest text that is learnt from, so that the sample fits into memory.
SAMPLE_TEXT_BYTES = 64_000
#: Lengths of the beginnings of words that have weights.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A word is labelled if its log odds ratio is this many standard errors above ``LEAST_ODDS``.
CERTAINTY = 2.0
LEAST_ODDS = 0.7
#: Words in one chain; longer texts are several.
CHAIN = 64
#: Smaller probabilities of a word count nothing, or long texts would gather them.
LEAST_FOUND = 0.02
STEPS = 30

_WORD = re.compile(r"[^\W\d_]+")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def lowered(text: str) -> str:
    """``text`` in lower case, with every character in its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low


def features(word: str) -> list[str]:
    """The word as a whole and its beginnings."""
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def _grid(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` of texts with these lengths as a (chain, word) table, and where it is filled."""
    rows = -(-lengths // CHAIN)
    filled = np.ones((int(rows.sum()), CHAIN), dtype=bool)
    last = np.cumsum(rows)[rows > 0] - 1
    filled[last] = np.arange(CHAIN) < (lengths - (rows - 1) * CHAIN)[rows > 0, None]
    grid = np.zeros(filled.shape)
    grid[filled] = values
    return grid, filled


def marginals(
    weights: np.ndarray, filled: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word, and expected counts of pairs of tags.

    ``weights`` are the log odds of the words by (chain, position), ``pairs`` the weights of
    (tag, next tag).  What isn't ``filled`` comes after the end of its chain.
    """
    odds, step = np.exp(np.clip(weights, -30, 30)).T, np.exp(pairs)
    inside, (size, rows) = filled.T, odds.shape
    ahead = np.empty((size, 2, rows))
    tags = np.array([np.ones(rows), odds[0]])
    for t in range(size):
        if t:
            tags = step.T @ tags
            tags[1] *= odds[t]
        tags /= tags.sum(axis=0)
        ahead[t] = tags
    both, out = np.zeros((2, 2)), np.empty((size, rows))
    behind = np.ones((2, rows))
    for t in range(size - 1, -1, -1):
        joint = ahead[t] * behind
        out[t] = joint[1] / joint.sum(axis=0)
        if t:
            next_tags = behind.copy()
            next_tags[1] *= odds[t]
            pair = ahead[t - 1][:, None] * step[:, :, None] * next_tags[None]
            both += (pair / pair.sum(axis=(0, 1)) * inside[t]).sum(axis=2)
            behind = np.where(inside[t], step @ next_tags, 1.0)
            behind /= behind.sum(axis=0)
    return out.T, both


class ToxicWords(dict):
    """Log odds by word, from the weights of its features; unseen features count nothing."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        found = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        if len(self) < 1_000_000:
            self[word] = found
        return found


def _labelled_words(texts: list[list[str]], toxic: np.ndarray) -> tuple[Counter, set[str]]:
    """Documents by feature, and the features that mark a word in a toxic text as toxic."""
    counts = (Counter(), Counter())
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label)].update({f for w in set(words) for f in features(w)})
    totals = [len(toxic) - toxic.sum() + 1, toxic.sum() + 1]
    marks = set()
    for f, n in counts[1].items():
        if n > 2:
            seen = np.array([counts[0][f], n]) + 0.5
            clean, bad = seen / (totals - seen + 0.5)
            error = np.sqrt((1 / seen).sum())
            if np.log(bad / clean) - CERTAINTY * error > LEAST_ODDS:
                marks.add(f)
    return counts[0] + counts[1], marks


def _document_features(found: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Inputs of the score, from the probabilities of all words of texts with these lengths."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    toxic = np.bincount(owner, found * (found > LEAST_FOUND), len(lengths))
    return np.stack([np.ones(len(lengths)), np.log(toxic + 0.01), np.log(lengths + 10)], axis=1)


def learn_toxicity(texts: list[str], toxic: list[int], shares: tuple[float, float] = (1, 1)) -> dict:
    """Weights of the field and of the document score.

    ``shares`` are the parts of all clean and of all toxic documents that the sample holds.
    """
    label = np.array(toxic, dtype=bool)
    words = [_WORD.findall(lowered(t)) for t in texts]
    lengths = np.array([len(w) for w in words])
    if not label.any() or label.all() or not lengths.sum():
        return {"weights": {}, "bias": -20.0, "pairs": np.zeros((2, 2)), "score": [-5.0, 0, 0]}
    counts, marks = _labelled_words(words, label)
    number: dict[str, int] = {}
    tokens = np.array([number.setdefault(w, len(number)) for text in words for w in text])
    known = {f: i for i, f in enumerate(f for f, n in counts.items() if n > 2)}
    entries = [(i, known[f]) for w, i in number.items() for f in features(w) if f in known]
    word_of, feature_of = np.array(entries, dtype=np.int64).reshape(-1, 2).T
    marked = np.array([any(f in marks for f in features(w)) for w in number])
    tags, filled = _grid(marked[tokens] & np.repeat(label, lengths), lengths)
    tokens_at = _grid(tokens, lengths)[0].astype(np.int64)
    here, after = tags[:, :-1].astype(int), tags[:, 1:].astype(int)
    seen = np.bincount((2 * here + after)[filled[:, 1:]], minlength=4).reshape(2, 2)
    # Gradient steps with a size for each weight; what is rare learns as fast as the rest.
    weight, bias, pairs = np.zeros(len(known)), -4.0, np.zeros((2, 2))
    squares = [np.full(len(known), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(STEPS):
        by_word = bias + np.bincount(word_of, weight[feature_of], len(number))
        found, both = marginals(by_word[tokens_at], filled, pairs)
        missing = np.bincount(tokens_at[filled], (tags - found)[filled], len(number))
        slopes = [
            np.bincount(feature_of, missing[word_of], len(known)) - weight,
            missing.sum(),
            seen - both,
        ]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        weight, bias, pairs = (
            x + 0.5 * g / np.sqrt(s)
            for x, g, s in zip((weight, bias, pairs), slopes, squares, strict=True)
        )
    kept = {f: float(weight[i]) for f, i in known.items() if abs(weight[i]) > 1e-3}
    model = {"weights": kept, "bias": float(bias), "pairs": pairs, "score": [0, 0, 0]}
    by_word = bias + np.bincount(word_of, weight[feature_of], len(number))
    found, _ = marginals(by_word[tokens_at], filled, pairs)
    inputs = _document_features(found[filled], lengths)
    importance = np.where(label, 1 / shares[1], 1 / shares[0])
    score = np.zeros(3)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(inputs @ score, -30, 30)))
        slope = inputs.T @ (importance * (label - p)) - 0.1 * score
        bend = (inputs * (importance * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3)
        score += np.linalg.solve(bend, slope)
    return model | {"score": score.tolist()}


def learn_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> dict:
    """The model of :func:`learn_toxicity` from a bounded sample of the labelled documents.

    About ``sample_documents`` toxic and as many clean ones are drawn by a hash of their ids
    and learnt on the driver.  Documents without a text or label teach nothing, and those with more than
    ``SAMPLE_TEXT_BYTES`` are left out.  A document's labels count once: it is toxic if one of them says so.
    """
    known = labels.select(
        labels[id_col].alias("id"), (labels[label_col] > 0).cast("int").alias("toxic")
    ).dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shares = tuple(min(1.0, sample_documents / sizes.get(k, 1)) for k in (0, 1))
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(drawn < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).dropna()
    texts = texts.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    rows = texts.join(F.broadcast(sample), "id").select("text", "toxic").collect()
    rows.sort()
    return learn_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows], shares)


def toxic_spans(
    docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` and ``spans`` of every document.

    ``score`` is the probability that the document is toxic.  ``spans`` are the places (first
    character, character after the last) of words that are more likely toxic than not.
    Missing texts and texts without words have no spans and the score of an empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        model = sent.value
        odds = ToxicWords(model["weights"], model["bias"])

        def work(texts):
            folded = [lowered((t or b"").decode()) for t in texts]
            words = [_WORD.findall(t) for t in folded]
            lengths = np.array([len(w) for w in words])
            values = np.array([odds[w] for text in words for w in text], dtype=float)
            found, spans = values, [[] for _ in texts]
            if len(values):
                grid, filled = _grid(values, lengths)
                found = marginals(grid, filled, model["pairs"])[0][filled]
                owner = np.repeat(np.arange(len(texts)), lengths)
                first = np.cumsum(lengths) - lengths
                for d in np.unique(owner[found > 0.5]):
                    marks = found[first[d] : first[d] + lengths[d]] > 0.5
                    places = _WORD.finditer(folded[d])
                    spans[d] = [
                        {"start": m.start(), "stop": m.end()}
                        for m, mark in zip(places, marks, strict=True)
                        if mark
                    ]
            line = np.clip(_document_features(found, lengths) @ model["score"], -30, 30)
            return [(1 / (1 + np.exp(-line))).tolist(), pa.array(spans, _SPANS)]

        return work

    columns = "score double, spans array<struct<start: long, stop: long>>"
    return map_texts(docs, id_col, text_col, columns, setup)


def held_out(remainders: int = 5, remainder: int = 0, id_col: str = "doc_id"):
    """Whether a document is kept from learning, by the checksum of its id; one without an id isn't."""
    kept = F.crc32(F.col(id_col).cast("string").cast("binary")) % remainders == remainder
    return F.coalesce(kept, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones that are not held out."""
    model = learn_from_labels(docs, labels.where(~held_out()))
    return toxic_spans(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def toxicity_job(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of all documents under ``path``, as its ``labels`` mark it."""
    return toxicity_report(read_table(spark, path, "documents"), read_table(spark, path, "labels"))
