"""Host-level quality rules: doubtful documents are judged by the company they keep.

Each document is measured against simple rules.  Two of them decide by themselves: a text
with very few words, or one that mostly repeats itself, is dropped.  The others are only
signs, which a good page may show now and then.  So the documents of each host that break
any rule are counted, and one that shows a sign is dropped if its host has many more of them
than the corpus as a whole.  What counts is the ratio of odds, so hosts are told apart whether such
documents are rare or common.

The rate of a host with few documents says little.  All hosts together give a beta
distribution of rates, and each host's own counts are added to it, so that small hosts
are moved towards the overall rate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table, settle

LEAST_WORDS = 50
#: Words in runs that occur more than once, in percent of all words.
REPEATED_PERCENT = 50
#: Signs of bad texts: symbols for each word, repeated lines for each line with words, and
#: mean lengths of words outside these bounds.
SYMBOLS_PER_WORD = 0.1
REPEATED_LINES = 0.5
WORD_LENGTHS = (3.0, 10.0)
#: Signs count on hosts whose odds of a document that breaks rules are this many times those of
#: all documents.
HOST_ODDS = 1.5
RUN_WORDS = 3

_SPACES = b"\t\n\v\f\r "
_SYMBOLS = b"#*$%&|<>"
_CONTINUED = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes], run: int = RUN_WORDS) -> int:
    """Words inside runs of ``run`` words that occur at least twice in the text."""
    if len(words) <= run:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words])
    keys = ids[: len(ids) - run + 1]
    for k in range(1, run):  # a number for each different run of k + 1 words
        keys = keys * len(number) + ids[k : len(ids) - run + 1 + k]
        keys = np.unique(keys, return_inverse=True)[1]
    starts = np.flatnonzero(np.bincount(keys)[keys] > 1)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + run, -1)
    return int((np.cumsum(inside) > 0).sum())


def measures(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, lines with words, repeated words."""
    text = text or b""
    words = text.split()
    letters = len(text.translate(None, _SPACES + _CONTINUED))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), letters, symbols, len(lines) - len(set(lines)), len(lines), repeated_words(words)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the :func:`measures` of every document; zeros for a missing text."""

    def setup():
        return lambda texts: list(zip(*map(measures, texts), strict=True))

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, "
        "n_repeat_words long"
    )
    return map_texts(docs, id_col, text_col, columns, setup)


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, ``host_rate``, the shrunk share of its documents that failed, and ``overall_rate``.

    ``judged`` has ``host`` and the boolean ``failed``.  The beta prior has the mean and the
    variance of the rates of all hosts, each counted by its documents.  Rates of few documents vary by
    chance; what is to be expected of that is taken off the variance.
    """
    n, k = F.col("n_docs"), F.col("n_failed")
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    mean = F.sum(k) / F.sum(n)
    chance = F.count("*") * mean * (1 - mean) / F.sum(n)
    prior = hosts.agg(mean.alias("mean"), (F.sum(k * k / n) / F.sum(n) - mean * mean - chance).alias("variance"))
    # A beta distribution is as strong as this many documents.
    strength = F.greatest(
        F.col("mean") * (1 - F.col("mean")) / F.greatest("variance", F.lit(1e-6)) - 1, F.lit(1.0)
    )
    rate = (k + F.col("mean") * strength) / (n + strength)
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", rate.alias("host_rate"), F.col("mean").alias("overall_rate")
    )


def judge(
    docs: DataFrame,
    host_odds: float = HOST_ODDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """``id_col``, the measures, ``base_failed``, ``host_rate`` and ``kept`` of every document.

    A missing or empty text has no words and fails.  Documents without a host are judged as
    one host.  Repeated ids are judged one by one.
    """
    rows = docs.select(
        F.struct(docs[id_col].alias("id"), docs[host_col].alias("host")).alias("row"),
        docs[text_col].alias("text"),
    )
    words = F.col("n_words")
    base_failed = (words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * words)
    length = F.col("word_chars") / F.greatest(words, F.lit(1))
    sign = (
        (F.col("n_symbols") > SYMBOLS_PER_WORD * words)
        | (F.col("n_dup_lines") > REPEATED_LINES * F.col("n_lines"))
        | ~length.between(*WORD_LENGTHS)
    )
    judged = settle(
        measure(rows, "row")
        .select("row.*", "*")
        .drop("row")
        .withColumns({"base_failed": base_failed, "sign": sign})
        .withColumn("failed", F.col("base_failed") | F.col("sign"))
    )
    hosts = host_rates(judged).withColumnRenamed("host", "known_host")
    rate, overall = F.col("host_rate"), F.col("overall_rate")
    bad_host = rate * (1 - overall) > host_odds * overall * (1 - rate)
    kept = ~F.col("base_failed") & ~(F.col("sign") & bad_host)
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("known_host"))).select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_rate", kept.alias("kept"),
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures of every document and whether it is kept."""
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate",
    )


def quality_job(spark: SparkSession, path: str) -> DataFrame:
    """Quality of all documents under ``path``, with their sources as hosts."""
    return quality_report(read_table(spark, path, "documents"))
