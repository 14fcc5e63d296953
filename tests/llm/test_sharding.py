"""Sharding: smallest capacity, even shards, whole groups, gapless slots."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from riskloom.llm.sharding import assign_shards, shard_starts, smallest_capacity

from .frames import ODD, documents, prose


def test_capacity_is_the_smallest_possible(spark):
    rng = random.Random(5)
    cases = [[rng.choice((1, 2, 3, 9, 30)) for _ in range(rng.randint(1, 9))] for _ in range(40)] + [[6, 1, 7, 1, 3]]
    rows = [(i, [(k, s) for k, s in enumerate(c)], sum(c), max(c)) for i, c in enumerate(cases)]
    table = spark.createDataFrame(rows, "i int, groups array<struct<group:long,size:long>>, total long, largest long")
    groups, total = F.col("groups"), F.col("total")
    found = table.withColumn("capacity", smallest_capacity(groups, total, F.col("largest"), 3)) \
        .withColumn("starts", shard_starts(groups, total, F.col("capacity"), 3)).collect()
    for r in found:
        sizes = cases[r.i]
        cuts = [(0, a, b, len(sizes)) for a, b in combinations(range(len(sizes) + 1), 2)] + [(0, a, a, len(sizes)) for a in range(len(sizes) + 1)]
        best = min(max(sum(sizes[x:y]) for x, y in zip(c, c[1:])) for c in cuts)
        own = [0, *r.starts, len(sizes)]
        assert r.capacity == best and max(sum(sizes[x:y]) for x, y in zip(own, own[1:])) <= best and len(r.starts) <= 2


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [(i, prose(20, i % 700)) for i in range(2000)] + [(5000 + i, "the same text") for i in range(900)]
    rows = assign_shards(documents(spark, texts), 4).collect()
    by_text, by_shard = {}, {}
    for r in rows:
        by_text.setdefault(r.doc.text, set()).add(r.shard)
        by_shard.setdefault(r.shard, []).append(r)
    assert all(len(s) == 1 for s in by_text.values()) and sorted(by_shard) == [0, 1, 2, 3]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r.size for r in own) for own in by_shard.values()]
    assert max(sizes) < 1.2 * min(sizes)


def test_odd_rows(spark):
    rows = assign_shards(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r.size == len((r.doc.text or "").encode()) + 1 for r in rows)
    assert assign_shards(documents(spark, [])).count() == 0
