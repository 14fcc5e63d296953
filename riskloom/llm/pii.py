r"""Finding personal data in texts, also where it is written in disguise.

Identifiers in plain writing are found in the text as it is. A transducer then rewrites
disguises (look-alike letters, spelled digits, "(at)" and "dot", in English, German, Spanish and
French) to plain characters and keeps for every rewritten piece where it stood. The same patterns run over the rewritten text, and
what they find is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import ship_package

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]\.[0-9]")
# A run of digits is only tried from its first one: later ones can't match where that fails.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters, and the Latin letters that they look like.
LOOK_ALIKE = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοανιρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhqwABEKMHOPCTXIJSoavipABEZHIKMNOPTYX", strict=True))
# The digits from zero to nine as spelled in English, German, Spanish and French.
DIGITS = {w: str(i) for words in ("zero one two three four five six seven eight nine",
                                  "null eins zwei drei vier fünf sechs sieben acht neun",
                                  "cero uno dos tres cuatro cinco seis siete ocho nueve",
                                  "zéro un deux trois quatre cinq six sept huit neuf") for i, w in enumerate(words.split())}
DOTS = ("dot", "punkt", "punto", "point")
#: Names of the @ sign; unlike "at" they have no other meaning.
SIGNS = ("arroba", "arobase", "klammeraffe")
#: Words before "at" that speak of a place instead of naming a mailbox, as in "visit us at example dot com".
PLACES = ("us", "me", "him", "her", "them", "it", "here", "online", "site", "website", "page", "blog", "store", "shop", "article",
          "more", "live", "look", "looking", "available", "found", "hosted", "details", "information", "is", "are", "was", "were")
_DIGIT, _DOT, _SIGN = "|".join(DIGITS), "|".join(DOTS), "|".join(SIGNS)
DISGUISE = re.compile(
    rf"(?P<at>\s?[\[({{<]\s?(?:at|ät|{_SIGN})\s?[\])}}>]\s?|(?<=[a-z0-9])\s(?:{_SIGN})\s(?=[a-z0-9])"
    rf"|(?<=[a-z0-9])(?=\s[aä]t\s){''.join(rf'(?<!\b{w})' for w in PLACES)}\s[aä]t\s(?=[a-z0-9-]+(?:\s(?:{_DOT})\s[a-z0-9-]+)+))"
    rf"|(?P<dot>\s?[\[({{<]\s?(?:{_DOT})\s?[\])}}>]\s?|(?<=[a-z0-9])\s(?:{_DOT})\s(?=[a-z0-9]))"
    rf"|(?P<plus>\b(?:plus|más)[\s-]+(?=(?:{_DIGIT})\b))"
    rf"|(?P<article>\b(?:uno|un)\b(?![\s.-]+(?:{_DIGIT}|{_DOT})\b))"
    rf"|(?P<digit>\b(?:{_DIGIT})\b(?:[\s-](?=(?:{_DIGIT})\b))?)"
    r"|(?P<letter>[Ͱ-ӿԀ-ԯ！-～])", re.IGNORECASE)

# Where case is ignored, İ and ı also match an i, and ſ an s.
FOREIGN = re.compile("[İıſͰ-ӿԀ-ԯ！-～]")
# Patterns that begin with a fixed word are the fastest to look for. The articles count only beside another of these or in a row.
TELLING = {w: re.compile(rf"{w}(?<!\w{w})\b") for w in (*DIGITS, *DOTS, *SIGNS) if w not in ("un", "uno")}
ONES = re.compile(r"un(?<!\wun)o?[\s.-]+uno?\b")
BRACKETED = re.compile(r"[\[({<]\s?[aä]t")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers in plain writing, by kind as listed, then by start."""
    found, behind = [], 0
    for m in AT_DOMAIN.finditer(text):
        # What may stand before the @ reaches back to the character that ends it.
        start = m.start()
        while start > behind and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            behind = m.end()
    found += [("ip", *m.span()) for m in (IP.finditer(text) if DOTTED.search(text) else ())
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def may_be_disguised(text: str) -> bool:
    """False only if :data:`DISGUISE` rewrites nothing in ``text``; cheaper than looking for it."""
    lower = text.lower()
    return (not text.isascii() and bool(FOREIGN.search(text))
            or any(w in lower and word.search(lower) for w, word in TELLING.items())
            or bool(BRACKETED.search(lower) or ONES.search(lower)))


def reveal(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]] | None:
    """The text with disguises rewritten, and a map from its spans to spans of ``text``; None without any."""
    out, at, length, places = [], 0, 0, [(0, 0, None)]
    for m in DISGUISE.finditer(text):
        kind, piece = m.lastgroup, m[0]
        if kind == "article" and (not out or m.start() > at + 1):
            continue  # "un" is a digit only beside other parts of a number
        if kind == "letter":
            new = LOOK_ALIKE.get(piece) or (chr(ord(piece) - 0xFEE0) if piece >= "！" else None)
            if new is None:
                continue
        else:
            new = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or next(d for w, d in DIGITS.items() if re.match(w, piece, re.IGNORECASE))
        out += [text[at:m.start()], new]
        length += m.start() - at
        # Rewritten pieces keep their source span; the text after one is copied again.
        places += [(length, m.start(), m.end()), (length + 1, m.end(), None)]
        length, at = length + 1, m.end()
    if not out:
        return None
    starts = [p[0] for p in places]

    def source(start: int, end: int) -> tuple[int, int]:
        new, old, until = places[bisect_right(starts, start) - 1]
        first = old if until else old + start - new
        new, old, until = places[bisect_right(starts, end - 1) - 1]
        return first, until or old + end - new
    return "".join([*out, text[at:]]), source


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers as (kind, start, end, disguised), by kind, then start; a null text has none.

    Positions are in code points, the end exclusive. A disguised one is left out only if a
    plain one of its kind covers it wholly; one that reaches further is given beside the plain one.
    """
    if not text:
        return []
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    revealed = reveal(text) if may_be_disguised(text) else None
    if revealed:
        for kind, *span in plain_spans(revealed[0]):
            start, end = revealed[1](*span)
            if not any(k == kind and s <= start and end <= e for k, s, e in plain):
                found.append((kind, start, end, True))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, the personal data of each text as :func:`find_spans` gives it.

    An input column named ``spans`` is replaced. Every row is searched by itself, as a whole;
    a table without rows gives none.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "disguised"), s)) for s in find_spans(t)]
                             for t in texts], dtype=object)
    return docs.withColumn("spans", spans(F.col(text)))
