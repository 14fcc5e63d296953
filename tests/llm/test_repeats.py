"""Runs of repeated words against a search over all periods, and the collapsed texts."""

from __future__ import annotations

import random

from riskloom.llm.repeats import periodic_runs

from .frames import ODD, SCHEMA, documents, prose


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            stretch = words[start:start + length]
            if length >= max(6, 4 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_equals_plain_search(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abA"[:k]) for _ in range(rng.randint(0, 60))) for k in (1, 2, 2, 2, 3) for _ in range(60)]
    for _ in range(60):
        # Phrases of up to 40 words that hold a repeated phrase themselves.
        phrase = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 20))] + ["x", "y"] * rng.randint(0, 10)
        texts.append(" ".join((phrase * rng.randint(3, 7))[rng.randint(0, 3):]) + "\n" + prose(5, 1))
    found = {r.doc_id: r.repeats for r in periodic_runs(documents(spark, dict(enumerate(texts)))).collect()}
    assert sum(len(r.runs) for r in found.values()) > 300
    for i, text in enumerate(texts):
        runs = plain_runs(text.split())
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed == collapse(text.split(), runs), text


def test_long_and_odd_texts(spark):
    period = prose(9_000, 4)
    rows = [*ODD, (90, f"{period} " * 5), (91, "la " * 200_000), (92, prose(30_000, 5))]
    found = periodic_runs(documents(spark, rows).withColumnRenamed("source", "repeats"))
    assert found.columns.count("repeats") == 1
    by_id = {r.doc_id: r.repeats for r in found.collect()}
    assert [tuple(r) for r in by_id[90].runs] == [(0, 45_000, 9_000)] and by_id[90].collapsed == period
    assert [tuple(r) for r in by_id[91].runs] == [(0, 200_000, 1)] and by_id[91].collapsed == "la"
    assert by_id[92].runs == [] and by_id[92].collapsed == prose(30_000, 5)
    assert all(tuple(by_id[i]) == ([], "") for i in (1, 2, 3)) and by_id[6].collapsed == "é😀 漢字"
    assert found.count() == len(rows) and periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
