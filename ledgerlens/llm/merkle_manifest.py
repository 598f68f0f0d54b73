"""Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

The rows of each group, such as a source, are the leaves of a tree.  Every 16 neighbours are hashed
into one node of the next level until one is left, and the roots of all groups are the leaves of
one more tree.  A row can then be checked alone: its digest and the siblings on the way up must
give the dataset's root again.

Trees are cut into blocks, aligned subtrees with up to 256 leaves.  Each is built in one task and
stored as one array of digests in van Emde Boas order: a tree of some levels is split at half its
height, the upper part comes first and the lower subtrees follow, each stored by the same rule.
The nodes on a way through the tree are then close together whatever the size of a cache, and a node's
place follows from its level and number alone.  The roots of blocks are the leaves of the next
round of blocks, so a few rounds build a tree of any size, and siblings are looked up from
the last round down to the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm._store import read_table, settle

FANOUT = 16
#: Levels above the leaves of a block.
HEIGHT = 2
BLOCK = FANOUT**HEIGHT

_PATH = "path array<struct<at: int, siblings: string>>"
_STEPS = pa.list_(pa.struct([("at", pa.int32()), ("siblings", pa.string())]))


def address(level: int, number: int, levels: int) -> int:
    """Place of a node in the array of a tree with so many levels; the root's level is 0."""
    size, place = lambda n: (FANOUT**n - 1) // (FANOUT - 1), 0
    while levels > 1:
        upper = levels // 2
        if level < upper:
            levels = upper
        else:
            subtree, number = divmod(number, FANOUT ** (level - upper))
            place += size(upper) + subtree * size(levels - upper)
            level, levels = level - upper, levels - upper
    return place


_ADDRESSES: dict[int, list[list[int]]] = {}


def addresses(levels: int) -> list[list[int]]:
    """Places of all nodes by level and number, worked out once."""
    if levels not in _ADDRESSES:
        _ADDRESSES[levels] = [[address(k, i, levels) for i in range(FANOUT**k)] for k in range(levels)]
    return _ADDRESSES[levels]


def build_block(leaves: Sequence[str], height: int) -> tuple[str, bytes]:
    """Root of ``leaves`` after ``height`` levels, and the array of all nodes."""
    places, nodes, stored = addresses(height + 1), list(leaves), {}
    for level in range(height, -1, -1):
        stored |= dict(zip(places[level], nodes, strict=False))
        if level:
            runs = ("".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT))
            nodes = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
    return nodes[0], b"".join(bytes.fromhex(stored.get(i, "00" * 32)) for i in range(max(stored) + 1))


def siblings(array: bytes, leaves: int, height: int, leaf: int) -> list[tuple[int, str]]:
    """For each level from the leaf up: its place among its siblings, and the others' digests."""
    steps = []
    for level in range(height, 0, -1):
        start, at = leaf - leaf % FANOUT, leaf % FANOUT
        run = addresses(height + 1)[level][start : min(start + FANOUT, leaves)]
        others = (array[32 * i : 32 * i + 32].hex() for i in run[:at] + run[at + 1 :])
        steps.append((at, "".join(others)))
        leaf, leaves = leaf // FANOUT, -(-leaves // FANOUT)
    return steps


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their place ``at`` within their ``tree``, and its ``total`` of nodes.

    Rows are sorted across the cluster and counted by partition, so a tree of any size is numbered
    by many tasks.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = settle(rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy("tree")).alias("total")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), total)
    at = (F.col("row") + F.col("shift")).alias("at")
    return settle(rows.join(parts, ["tree", "part"]).select(*nodes.columns, at, "total"))


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"at div {BLOCK}"))


def build_rounds(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of ``nodes(tree, at, total, digest)``, then those of their roots, and so on.

    Blocks have the columns of nodes, for their roots, and ``leaves``, ``height`` and ``array``.  The last
    round has one block for each tree.
    """

    def build(table: pa.Table) -> pa.Table:
        rows = table.sort_by("at")
        leaves, total = rows["digest"].to_pylist(), rows["total"][0].as_py()
        # A tree ends where one node is left; until then every level is hashed to its end.
        height = next((h for h in range(HEIGHT) if total <= FANOUT**h), HEIGHT)
        root, array = build_block(leaves, height)
        made = {
            "tree": rows["tree"][0].as_py(), "at": rows["at"][0].as_py() // BLOCK,
            "total": -(-total // BLOCK), "digest": root, "leaves": len(leaves), "height": height, "array": array,
        }
        return pa.Table.from_pylist([made], kinds)

    kinds = pa.schema(
        [("tree", pa.string()), ("at", pa.int64()), ("total", pa.int64()), ("digest", pa.string()),
         ("leaves", pa.int64()), ("height", pa.int64()), ("array", pa.binary())]
    )
    schema = "tree string, at long, total long, digest string, leaves long, height long, array binary"
    most, rounds = nodes.agg(F.max("total")).first()[0] or 0, []
    while True:
        nodes = nodes.select("tree", "at", "total", "digest")
        nodes = settle(_in_blocks(nodes).applyInArrow(build, schema))
        rounds.append(nodes)
        if most <= BLOCK:
            return rounds
        most = -(-most // BLOCK)


def _with_paths(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with their ``path`` up to the last root, and the ``top`` of their tree.

    ``blocks`` are those of the nodes, with the paths of their own roots.
    """

    def look_up(rows: pa.Table, block: pa.Table) -> pa.Table:
        (block,) = block.to_pylist()
        above = [(step["at"], step["siblings"]) for step in block["path"]]
        steps, ends = [], [0]
        for at in rows["at"].to_pylist():
            steps += siblings(block["array"], block["leaves"], block["height"], at % BLOCK) + above
            ends.append(len(steps))
        columns = [pa.array([s[0] for s in steps], pa.int32()), pa.array([s[1] for s in steps], pa.string())]
        path = pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["at", "siblings"])
        )
        top = pa.array([block["top"]] * len(rows), pa.string())
        return rows.append_column("path", path.cast(_STEPS)).append_column("top", top)

    schema = StructType([*nodes.schema, *StructType.fromDDL(f"{_PATH}, top string")])
    sought = blocks.select("tree", "at", "leaves", "height", "array", "path", "top").groupBy("tree", "at")
    return _in_blocks(nodes).cogroup(sought).applyInArrow(look_up, schema)


def _proved(nodes: DataFrame, rounds: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``nodes`` with their paths; ``above(tree, path)`` continues those of each tree."""
    *lower, blocks = rounds
    blocks = blocks.withColumn("top", F.col("digest"))
    if above is None:
        blocks = blocks.withColumn("path", F.expr(f"cast(array() as {_PATH.split(' ', 1)[1]})"))
    else:
        blocks = blocks.join(above, "tree")
    for each in reversed(lower):
        blocks = _with_paths(each, blocks)
    return _with_paths(nodes, blocks)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values, each with its length in front so that no two rows read the same."""
    texts = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` has with the siblings of ``path``."""

    def up(node: Column, step: Column) -> Column:
        before = step["at"] * 64
        left = F.substring(step["siblings"], F.lit(1), before)
        return F.sha2(F.concat(left, node, F.substring(step["siblings"], before + 1, F.lit(64 * FANOUT))), 256)

    return F.aggregate(path, leaf, up)


def manifest(
    docs: DataFrame,
    columns: Sequence[str],
    group_col: str = "source",
    id_col: str = "doc_id",
    beside: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``leaf``, ``path``, ``subroot`` and ``root`` of every row of ``docs``.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` the root of its group and ``root``
    that of the dataset.  ``path`` has a step for each level from the leaf to the root: the node's
    place ``at`` among its siblings, and the digests of the others in order.  The expressions of
    ``beside`` are kept as further columns.

    Rows are ordered by id within their group, those without an id first and rows with the same id by
    their digests.  Rows without a group are a group of their own and come first, then groups
    by the bytes of their names.  Every row of ``docs`` is a leaf, repeated rows too.
    """
    # A letter in front keeps an empty name apart from a missing one, and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit(""))
    digest = row_digest(*(docs[c] for c in columns))
    extra = [c.alias(name) for name, c in (beside or {}).items()]
    leaves = settle(docs.select(tree.alias("tree"), docs[id_col].alias("id"), digest.alias("digest"), *extra))
    leaves = numbered(leaves, ["id", "digest"])
    rounds = build_rounds(leaves)
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = numbered(groups, ["name"])
    groups = settle(_proved(groups, build_rounds(groups)))
    root = groups.select("top").first()
    proved = _proved(leaves, rounds, groups.select(F.col("name").alias("tree"), "path"))
    return proved.select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        "path",
        F.col("top").alias("subroot"),
        F.lit(root and root["top"]).cast("string").alias("root"),
        *(beside or {}),
    )


#: Columns of documents that their digests cover.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def tamper_report(docs: DataFrame) -> DataFrame:
    """Whether each document still belongs to the dataset after some were tampered with.

    The manifest is that of the documents as they are.  Then the texts of about a fifth of them, by
    the checksum of their ids, lose their capital letters, and every document is checked.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.translate("text", capitals, capitals.lower())
    values = [altered if c == "text" else F.col(c) for c in COVERED]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = manifest(docs, COVERED, beside={"altered": F.when(chosen, row_digest(*values))})
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("path.siblings", ""), 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tamper_job(spark: SparkSession, path: str) -> DataFrame:
    """Check all documents under ``path`` against their manifest."""
    return tamper_report(read_table(spark, path, "documents"))
