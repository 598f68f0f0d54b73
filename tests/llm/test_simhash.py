import random

import xxhash

from ledgerlens.llm._components import components
from ledgerlens.llm._hamming import close_links
from ledgerlens.llm.simhash import deletion_variants, fingerprint, near_duplicate_report


def brute_components(fingerprints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints.items():
            for j, b in fingerprints.items():
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  brown\nfox jumps ÉTÉ"
    words = ["the", "quick", "brown", "fox", "jumps", "ÉtÉ"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert fingerprint(text.encode()) % 2**64 == want
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"A b") % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)


def near_values(rng, count):
    """Fingerprints in dense clusters, so that chains and large keys both occur."""
    out = []
    for centre in [rng.getrandbits(64) for _ in range(count)] + [0, 2**64 - 1]:
        for _ in range(12):
            value = centre
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
            out.append(value)
    return sorted({v - 2**64 if v >= 2**63 else v for v in out})


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    values = near_values(random.Random(3), 12)
    want = brute_components({v: v for v in values})
    for limit in (64, 2):  # with 2, most keys are linked halfway
        monkeypatch.setattr("ledgerlens.llm._hamming.PAIRWISE", limit)
        frame = spark.createDataFrame([(v,) for v in values], "fp long")
        links = close_links(deletion_variants(frame))
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in links.collect())
        got = {r["node"]: r["root"] for r in components(links).collect()}
        assert {v: got.get(v, v) for v in values} == want


def test_documents(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = [(900, None), (901, ""), (902, "  "), (903, "one"), (904, "ONE"), (905, "one two")]
    docs = stored.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = near_duplicate_report(docs.selectExpr("*", "1 AS fp", "2 AS first")).collect()
    assert len(rows) == docs.count()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_components(prints)
    assert prints[900] == prints[901] == prints[902] == 0 and prints[903] == prints[904]
    assert near_duplicate_report(docs.limit(0)).count() == 0


def test_chain_of_links_is_one_component(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}
