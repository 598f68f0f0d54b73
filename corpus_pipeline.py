"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that the last one kept, and returns documents with the same
columns; the last one returns pieces of sequences instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language, line_dedup, packing, simhash
from ledgerlens.session import checkpoint_root


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that it needs no join afterwards."""
    return docs.select(F.struct("*").alias("doc"), "text")


def _kept(judged: DataFrame, condition: Column) -> DataFrame:
    return judged.where(condition).select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    parser = language.learn_languages(docs)
    if not parser.languages:  # no document says its language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify_languages(_whole_rows(docs), parser, id_col="doc")
    return _kept(judged, F.col("lang_pred") != language.UNKNOWN)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat those of earlier documents."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    ``docs`` is a stored table.  Its rows are told apart by their place in it, as ids can be
    missing or repeated; documents without an id come last.
    """
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    place = F.struct(last.alias("id"), F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")
    placed = docs.select("*", place.alias("place"))
    groups = simhash.near_duplicates(placed, id_col="place")
    firsts = groups.where("place = component_id").select("place")
    return placed.join(firsts, "place", "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Items with fewer words than a passage can turn up anywhere and don't count.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_passages(_whole_rows(docs), items, id_col="doc")
    long = F.exists("spans", lambda s: s["stop"] - s["start"] >= decontamination.WINDOW)
    return _kept(found, ~long)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in a sequence."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, each to what the last one kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
