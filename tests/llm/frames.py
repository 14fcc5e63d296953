"""Small tables of documents that the tests of the corpus operations share."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta", "vi") for b in ("bar", "den", "fil", "gon", "hul", "jam", "pek", "rus", "tol", "wez")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int, seed: int) -> str:
    """``n`` made-up words; the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("aeiou") * rng.randint(0, 3) for _ in range(n))


def documents(spark, texts: dict | list, source="a", lang="en"):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], SCHEMA)


#: Texts that no operation may stumble over.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a b c d"), (5, "a b c d"), (None, "no key here"), (None, None),
       (6, "é😀 漢字 " * 30), (7, "x" * 50_000), (8, "\x00\x0b\x1f odd")]
