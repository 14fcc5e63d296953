"""The whole corpus pipeline on a small corpus with planted copies, junk and leaks."""

from __future__ import annotations

import corpus_pipeline

from .frames import documents, prose


def test_run(spark, scratch):
    clean = [(i, prose(80 + i % 40, i)) for i in range(200)]
    leak = prose(30, 7777)
    texts = [*clean, (500, clean[3][1]), (501, clean[3][1] + " end"), (600, "too short"), (601, None), (700, clean[9][1] + " " + prose(60, 5) + " " + leak)]
    documents(spark, texts).withColumnRenamed("n_chars", "size").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {i for i, _ in texts} - {600, 601} and kept[1] == kept[0] - {500, 501} and kept[2] == kept[1] - {700} == set(range(200))
    assert kept[3] == set(range(200))  # one source takes one and a half times its words
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert 280 < len(rows) < 320 and {r.doc_id for r in rows} == set(range(200)) and {r.shard for r in rows} == set(range(16))


def test_null_and_repeated_ids(spark, scratch):
    """A document is judged by itself, whatever others have its id."""
    leak, copied = prose(30, 7777), prose(80, 1)
    texts = [(None, prose(80, 2)), (None, prose(60, 3) + " " + leak), (5, prose(80, 4)), (5, prose(60, 5) + " " + leak),
             (None, copied), (None, copied + " end"), (7, copied + " stop")]
    docs = documents(spark, texts)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert {r.text for r in clean.collect()} == {t for _, t in texts if leak not in t}
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert sorted(r.text for r in single.collect()) == sorted(t for _, t in texts if t not in (copied, copied + " end"))


def test_shards_keep_the_training_order(spark, scratch):
    """One source fades out and another comes in; so they do in every shard, and copies lie apart."""
    docs = documents(spark, {i: prose(20, i) for i in range(600)}, source="fading").union(documents(spark, {i: prose(20, i) for i in range(600, 1200)}, source="rising"))
    for name, stage in corpus_pipeline.STAGES[-2:]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    rows = docs.collect()
    sizes = {s: sum(r.shard == s for r in rows) for s in range(16)}
    early, late = ([r.source for r in rows if low <= r.slot / sizes[r.shard] < low + 0.25] for low in (0, 0.75))
    assert early.count("rising") / len(early) + 0.1 < late.count("rising") / len(late)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    places: dict = {}
    for r in rows:
        places.setdefault(r.doc_id, []).append(r.slot / sizes[r.shard])
    apart = sorted(max(p) - min(p) for p in places.values() if len(p) > 1)
    assert len(apart) > 100 and apart[len(apart) // 10] > 0.2


def test_short_items_drop_no_documents(spark, scratch):
    docs = documents(spark, {1: prose(60, 1) + " yes", 2: prose(60, 2) + " " + prose(9, 50)})
    spark.createDataFrame([(1, "Yes"), (2, prose(9, 50))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()] == [1]
