"""Removal of shared lines against a plain version, and rows that could trip it."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from riskloom.llm.lines import drop_shared_lines

from .frames import ODD, SCHEMA, documents

BLANKS = " \t\n\r\x0b\x0c"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(texts: dict[int, str], documents_: int) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(BLANKS).translate(SMALL)].add(i)

    def stays(i: int, line: str) -> bool:
        key = line.strip(BLANKS).translate(SMALL)
        return len(key) < 10 or len(holders[key]) < documents_ or min(holders[key]) == i
    return {i: (len(lines), sum(not stays(i, x) for x in lines), "\n".join(x for x in lines if stays(i, x)))
            for i, lines in ((i, t.split("\n")) for i, t in texts.items())}


@pytest.mark.parametrize("documents_", [2, 4])
def test_equals_plain_version(spark, documents_):
    rng = random.Random(8)
    lines = ["", "short", "nine char", "ten chars!", "  Ten Chars! \t", "ÄÖÜäöü 漢字 ß", "äöüäöü 漢字 ß", "\x0ba longer line of a footer\r", "A longer line of a footer"]
    lines += [f"line number {i}" for i in range(200)]
    texts = {i: "\n".join(rng.choice(lines[:9] if rng.random() < 0.3 else lines) for _ in range(rng.randint(1, 12))) for i in range(150)}
    found = drop_shared_lines(documents(spark, texts), documents=documents_).collect()
    want = plain(texts, documents_)
    assert {r.doc_id: tuple(r.deduplicated) for r in found} == want and any(n for _, n, _ in want.values())


def test_odd_rows(spark):
    footer = "the same footer everywhere"
    rows = [*ODD, (20, footer), (21, f"{footer}\nown\n{footer}"), (21, footer), (None, f"x\n{footer}")]
    docs = documents(spark, rows).withColumnRenamed("source", "deduplicated").withColumnRenamed("lang", "line")
    found = drop_shared_lines(docs).collect()
    assert len(found) == len(rows)
    kept = sorted((r.doc_id or 0, r.deduplicated.text) for r in found if r.text and footer in r.text)
    assert kept == [(0, "x"), (20, footer), (21, ""), (21, "own")]
    assert {tuple(r.deduplicated) for r in found if not r.text} == {(1, 0, "")}
    assert all(r.deduplicated.text == (r.text or "") for r in found if not (r.text and footer in r.text))
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
