import random
import zlib
from hashlib import sha256

import pytest

from ledgerlens.llm.merkle_manifest import (
    address,
    build_block,
    manifest,
    numbered,
    build_rounds,
    siblings,
    tamper_job,
    tamper_report,
)


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of nodes, and the siblings of each by level."""
    steps, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = nodes[at - at % 16 : at - at % 16 + 16]
            steps[i].append((at % 16, run[: at % 16] + run[at % 16 + 1 :]))
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        where = [at // 16 for at in where]
    return nodes[0], steps


def by_hand(rows):
    """What the report returns, tree by tree."""
    sources, out = {}, []
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"]))):
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(r, r["text"]) for r in sources[s]]) for s in order]
    root, above = climb([tree[0] for tree in trees])
    for source, (subroot, steps), upper in zip(order, trees, above, strict=True):
        for row, own in zip(sources[source], steps, strict=True):
            text = row["text"]
            if text and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(row, text)
            for at, others in own + upper:
                node = digest("".join(others[:at] + [node] + others[at:]))
            proof = digest("".join("".join(others) for _, others in own + upper))
            first = leaf(row, row["text"])
            out.append((row["doc_id"], first, subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def found(report):
    assert report.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted((tuple(r) for r in report.collect()), key=str)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_report_matches_brute_force(spark):
    rng = random.Random(3)
    # Sources of one row, of one and several runs of 16, and of several blocks.
    sizes = {None: 3, "": 1, "a": 1, "é": 16, "b": 17, "large": 700, "B": 256, "c": 257}
    rows = [(rng.choice(["Text", "ÄB c", "", None, "x" * 9]), s) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, text, rng.choice(["en", None]), s, i % 7 or None) for i, (text, s) in enumerate(rows)]
    rows += [rows[5], rows[5], (None, "A", None, "b", 1), (None, "B", None, "b", 1), (9, "A very long text. " * 100_000, "en", "b", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = found(tamper_report(docs.selectExpr("*", "1 AS tree", "2 AS id", "3 AS at").repartition(5)))
    assert got == by_hand([r.asDict() for r in docs.collect()])
    assert any(not r[-1] for r in got)


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert found(tamper_job(spark, f"{data_root}/odd")) == by_hand([r.asDict() for r in docs.collect()])
    assert tamper_report(docs.limit(0)).count() == 0
    one = manifest(docs.limit(1), ["text"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []


def test_three_rounds_of_blocks(spark):
    nodes = spark.range(70_000).selectExpr("'=x' AS tree", "id", "sha2(string(id), 256) AS digest")
    rounds = build_rounds(numbered(nodes, ["id"]))
    assert [r.count() for r in rounds] == [274, 2, 1]
    assert rounds[-1].first()["digest"] == climb([digest(str(i)) for i in range(70_000)])[0]


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_place(levels):
    nodes = [(k, i) for k in range(levels) for i in range(16**k)]
    assert sorted(address(k, i, levels) for k, i in nodes) == list(range(len(nodes)))


@pytest.mark.parametrize("n,height", [(1, 0), (9, 1), (256, 2), (300, 3), (1, 3)])
def test_siblings_of_a_block(n, height):
    leaves = [digest(str(i)) for i in range(n)]
    root, array = build_block(leaves, height)
    for i in {0, n // 2, n - 1}:
        node = leaves[i]
        for at, others in siblings(array, n, height, i):
            node = digest(others[: 64 * at] + node + others[64 * at :])
        assert node == root
