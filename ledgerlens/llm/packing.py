"""Packing: fill fixed-length training sequences with whole documents where possible.

Attention costs grow with the square of a document's length, so sequences with the same
number of tokens can take different time, and the slowest one holds up a training step.
Documents are therefore placed from long to short, each into the sequence with the
lowest estimated cost that still has room for it.  A document longer than a sequence
first fills sequences of its own.  Only when no sequence has room for a whole piece is it
cut, into the sequences with most room.  Since a batch gets just as many sequences as its
tokens need, at most one sequence length per batch is padding.

Batches are consecutive documents of one input partition.  Nothing is shuffled, and a task
that is run again gives the same sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm._arrow import slices
from ledgerlens.llm._store import read_table

SEQUENCE_LENGTH = 1024
SEPARATOR = 0
#: Tokens that are packed together.
BATCH_TOKENS = 1_000_000
#: Cost of a piece of n tokens: n + n * n / EVEN_LENGTH.  At EVEN_LENGTH tokens, attention
#: costs as much as everything that grows in proportion.
EVEN_LENGTH = 4096

#: How byte-level vocabularies write each byte as a printable character: printable ones as
#: they are, the others from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_REST = [b for b in range(256) if b not in _PRINTABLE]
BYTE_OF_CHARACTER = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(_REST)}
#: The pattern by which byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def load_encoding(path: str):
    """A fast encoder with the vocabulary of a byte-level ``tokenizers`` JSON file.

    In these vocabularies ids follow the order of merges, so the ids serve as ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {
        bytes(BYTE_OF_CHARACTER[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


class Encoder:
    """Token ids of texts; what the fast encoder can't take goes to the vocabulary's own library."""

    def __init__(self, path: str):
        self.path, self.fast, self.exact = path, load_encoding(path), None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # such as a very long run of spaces
            if self.exact is None:
                from tokenizers import Tokenizer

                self.exact = Tokenizer.from_file(self.path)
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


def balance(
    lengths: np.ndarray, sequence_length: int = SEQUENCE_LENGTH
) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: (document, start, length, sequence, offset) rows."""
    placed, rest, sequences = [], [], 0
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - sequence_length + 1, sequence_length):
            placed.append((doc, start, sequence_length, sequences, 0))
            sequences += 1
        if n % sequence_length:
            rest.append((n % sequence_length, doc, n - n % sequence_length))
    rest.sort(key=lambda x: (-x[0], x[1]))
    room = np.full(-(-sum(x[0] for x in rest) // sequence_length), sequence_length)
    cost = np.zeros(len(room))
    for n, doc, start in rest:
        while n:
            fits = np.where(room >= n, cost, np.inf)
            at = int(fits.argmin())
            if fits[at] == np.inf:
                at = int(room.argmax())
            size = min(n, int(room[at]))
            placed.append((doc, start, size, sequences + at, sequence_length - int(room[at])))
            room[at] -= size
            cost[at] += size + size * size / EVEN_LENGTH
            start, n = start + size, n - size
    return placed


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR,
    batch_tokens: int = BATCH_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents, with their place in sequences of ``sequence_length`` tokens.

    Each document is its token ids and then ``separator``; a missing text counts as empty,
    so every document has at least one token.  Documents of equal length are placed in their order, and
    repeated rows are packed one by one.  Columns: ``id_col``; ``start``, the tokens
    of the document before the piece; ``length``; ``doc_tokens``; ``sequence_id``, unique
    but not gapless; ``offset`` in the sequence; ``ids``, little-endian unsigned 32-bit
    token ids.
    """
    columns = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(columns)])

    def packed(ids: list[pa.Array], tokens: list[np.ndarray], first: int):
        pieces = sorted(
            balance(np.array([len(x) for x in tokens]), sequence_length), key=lambda x: x[3:]
        )
        doc, start, length, sequence, offset = (np.array(x) for x in zip(*pieces, strict=True))
        made = [tokens[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
        sizes = np.array([len(x) for x in tokens])[doc]
        arrays = [start, length, sizes, sequence + first, offset]
        batch = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).take(pa.array(doc)), *map(pa.array, arrays), pa.array(made)],
            schema.names,
        )
        return batch, int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        end = np.array([separator], "<u4")
        first = TaskContext.get().partitionId() << 40
        ids, tokens, n = [], [], 0
        for batch in batches:
            for part in slices(batch, 1_000_000):
                ids.append(part.column(0))
                for text in part.column(1).to_pylist():
                    tokens.append(np.concatenate([encoder.encode(text or ""), end]))
                    n += len(tokens[-1])
                if n >= batch_tokens:
                    out, used = packed(ids, tokens, first)
                    yield out
                    first, ids, tokens, n = first + used, [], [], 0
        if tokens:
            yield packed(ids, tokens, first)[0]

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary that sequences are packed with; TOKENIZER_DIR names its folder."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a checksum instead of its token ids."""
    return pack(docs, tokenizer_file(tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packing_job(spark: SparkSession, path: str) -> DataFrame:
    """Pack every document under ``path``; tokenizer files come from TOKENIZER_DIR."""
    return packing_report(read_table(spark, path, "documents"))
