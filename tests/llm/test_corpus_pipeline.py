import random

import corpus_pipeline


def stored(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


def test_missing_and_repeated_ids(spark, scratch_dir):
    one, two, three = ("".join(f"{w}{i} " for i in range(50)) for w in ("tree", "lake", "hill"))
    rows = [(None, one, "en"), (None, two, "en"), (7, two, "en"), (8, three, "en"), (8, three, "en"), (8, one + two, "en")]
    docs = stored(spark, f"{scratch_dir}/ids", rows)
    got = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_documents_stay_if_no_language_is_known(spark, scratch_dir):
    docs = stored(spark, f"{scratch_dir}/unlabelled", [(1, "some words", None), (2, "12 ..", None), (3, None, None)])
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_all_stages(spark, scratch_dir):
    """Each stage drops what it should of a small made-up corpus, and the rest is packed."""
    rng = random.Random(9)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(120))
    plain = [prose("abcdefgh") for _ in range(8)]
    notice = "this notice stands at the end of many texts and says nothing about them at all"
    passage = " ".join(f"exam{c}" for c in "abcdefghijklmnop")
    rows = [(i, f"{text}\n{notice}", "xx", "s", 1) for i, text in enumerate(plain)]
    rows += [(20, "12345 !!", "xx", "s", 1), (21, plain[0].replace(" ", "  ", 1), "xx", "s", 1), (22, f"{prose('abcdefgh')} {passage}", "xx", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = f"{scratch_dir}/corpus"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{folder}/{number}")
        seen.append({r["doc_id"]: r for r in docs.collect()})
        assert number == 4 or docs.columns == columns
    known, lines, distinct, clean, packed = seen
    assert set(known) == {*range(8), 21, 22}
    assert [i for i, r in lines.items() if r["text"] and notice in r["text"]] == [0]
    assert lines[3]["text"] == plain[3] and lines[3]["n_chars"] == len(plain[3]) and lines[21]["text"] == ""
    assert set(distinct) == {*range(8), 21, 22} and set(clean) == {*range(8), 21} == set(packed)
    whole = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in whole.collect()} == set(packed)
