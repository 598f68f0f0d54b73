import zlib
from itertools import combinations

from ledgerlens.llm.sharding import assign_shards, sharding_report, smallest_capacity_cuts


def largest(sizes, cuts):
    return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts, strict=False))


def test_cuts_are_as_good_as_the_best_of_all():
    for sizes in ([5, 1, 1, 9, 2, 2, 7], [1] * 8, [100, 1, 1, 1], [0, 0, 3, 0], [4]):
        for shards in (1, 2, 3, 4):
            cuts = smallest_capacity_cuts(sizes, shards)
            assert len(cuts) <= shards and cuts[-1] == len(sizes)
            every = (
                [*inner, len(sizes)]
                for k in range(min(shards, len(sizes)))
                for inner in combinations(range(1, len(sizes)), k)
            )
            assert largest(sizes, cuts) == min(largest(sizes, c) for c in every)


def test_documents(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "é"), (-4, "é"), (-4, "é")]
    docs = stored.union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = sharding_report(docs.selectExpr("*", "1 AS shard", "2 AS cell", "3 AS id")).collect()
    texts = dict(tuple(r) for r in docs.collect())
    assert len(rows) == docs.count()
    totals, slots, homes = [0] * 16, [[] for _ in range(16)], {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        totals[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert homes.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    longest = max(len((t or "").encode()) for t in texts.values())
    assert max(totals) <= sum(totals) / 16 + 2 * longest


def test_empty_and_single(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(none).count() == 0
    one = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r) for r in assign_shards(one).collect()] == [(1, 1, 0, 0, 0)]
