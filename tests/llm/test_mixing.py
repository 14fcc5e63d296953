"""Mixing: targets, use counts and training positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import area, mix_sources, progress_at, training_order


RISING, FLAT, FALLING = ((0.0, 0.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 4.0), (0.5, 3.0), (1.0, 1.0))


def sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_progress_inverts_the_area(spark):
    for schedule in (RISING, FLAT, FALLING):
        shares = [i / 20 for i in range(21)]
        found = [r[0] for r in spark.createDataFrame([(s,) for s in shares], "s double").select(progress_at(schedule, F.col("s"))).collect()]
        for share, t in zip(shares, found):
            behind = 0.0
            for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
                end = min(max(t, t0), t1)
                behind += (end - t0) * (w0 + w0 + (w1 - w0) * (end - t0) / (t1 - t0)) / 2
            assert behind / area(schedule) == pytest.approx(share, abs=1e-9)


def water_filling(totals, weights, budget, most):
    """Targets by handing the excess of sources at their limit to the others until none is left."""
    left, free, targets = budget * sum(totals), set(range(len(totals))), {}
    while free:
        rate = left / sum(weights[i] for i in free)
        full = {i for i in free if rate * weights[i] >= most * totals[i]}
        for i in full or free:
            targets[i] = most * totals[i] if full else rate * weights[i]
        left -= sum(targets[i] for i in full)
        free -= full or free
    return targets


def test_targets_and_uses(spark):
    sizes = {None: 70, "": 5, "B": 400, "b": 30, "é": 90, "z": 11}
    rows = [(i * 10 + k, s, n // 10 + k % 3) for i, (s, n) in enumerate(sizes.items()) for k in range(10)]
    mix = mix_sources(sized(spark, rows), "size", (FALLING, FLAT, RISING)).collect()
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    totals = [sum(n for _, x, n in rows if x == s) for s in order]
    weights = [area((FALLING, FLAT, RISING)[i % 3]) for i in range(len(order))]
    want = water_filling(totals, weights, 1.5, 2.0)
    for i, s in enumerate(order):
        own = [r for r in mix if r.doc.source == s]
        assert own[0].target == pytest.approx(want[i]) and own[0].source_size == totals[i]
        assert abs(sum(r.passes * r.doc.size for r in own) - want[i]) <= max(r.doc.size for r in own)
        assert all(r.passes <= 2 and len(r.positions) == r.passes and r.positions == sorted(r.positions) for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)


def test_one_source_with_most_rows_and_reruns(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", i % 50) for i in range(3000)]
    first, second = (sorted(mix_sources(sized(spark, rows).repartition(n), "size", (FLAT,)).select("doc.doc_id", "passes").collect()) for n in (1, 7))
    assert first == second and len(first) == 3000


def test_odd_rows_and_order(spark):
    rows = [(None, None, 0), (None, None, 0), (1, "a", 0), (1, "a", 5), (1, "a", 5)]
    mix = mix_sources(sized(spark, rows), "size", (FLAT, RISING))
    assert mix.count() == 5
    ordered = training_order(mix)
    assert ordered.columns == ["doc_id", "source", "size"] and sum(r["size"] for r in ordered.collect()) == 15
    assert mix_sources(sized(spark, []), "size", (FLAT,)).count() == 0
