"""Finding stretches of a text that repeat themselves, such as a phrase generated over and over.

A run is a stretch of words with a period: words that far apart are identical. A run that holds
its period four times matches itself, moved by one period, over at least three periods. So runs
are sought by classes of periods, each twice as long as the one before, with sequences of words
as long as that overlap guarantees. The places of a sequence in a document are sorted, and two
that follow each other are a seed: a diagonal, which is extended to both sides as far as the
words agree. Seeds that an extension at the same distance has already covered are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.llm.common import ship_package
from riskloom.llm.shingles import BASE, chunks, powers, scramble

#: A run has at least so many words and holds its period at least so many times.
LEAST, TIMES = 6, 4
COLUMN = "repeats struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
FOUND = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of ``a`` and ``b``, compared in growing pieces."""
    done, step = 0, 64
    while done < len(a):
        differs = a[done:done + step] != b[done:done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + len(differs), step * 2
    return done


def seeds(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, distances) of neighbouring equal sequences, for one class of periods after another.

    ``words`` are numbers for the words of several documents, which begin at ``first``. Only places
    whose sequence occurs again in the document can hold a longer one that does.
    """
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][document]
    places, period = np.arange(len(words)), 1
    hashed = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(scramble(words.astype(np.uint64) + np.uint64(1)) * powers(int(BASE), len(words)), out=hashed[1:])
    inverse = powers(pow(int(BASE), -1, 1 << 64), len(words) + 1)
    while len(places):
        width = max((TIMES - 1) * period, LEAST - period)
        places = places[places + width <= end[places]]
        found = scramble((hashed[places + width] - hashed[places]) * inverse[places]) + document[places].astype(np.uint64) * BASE
        order = np.argsort(found, kind="stable")
        twin = found[order[1:]] == found[order[:-1]]
        start, distance = places[order[:-1]][twin], (places[order[1:]] - places[order[:-1]])[twin]
        fits = (distance >= period) & (distance < 2 * period)
        yield start[fits], distance[fits]
        again = np.zeros(len(places), bool)
        again[order[1:][twin]] = again[order[:-1][twin]] = True
        places, period = places[again], period * 2


def find_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in the documents that begin at ``first``, by start and period."""
    runs = []
    for places, distances in seeds(words, first):
        order = np.lexsort((places, distances))
        places, distances = places[order], distances[order]
        # Of places in a row at one distance, the first one's extension covers the rest.
        fresh = np.ones(len(places), bool)
        fresh[1:] = (places[1:] != places[:-1] + 1) | (distances[1:] != distances[:-1])
        covered: dict[int, int] = {}
        for place, period in zip(places[fresh].tolist(), distances[fresh].tolist()):
            if place < covered.get(period, 0):
                continue
            document = int(np.searchsorted(first, place, "right")) - 1
            begin, end = int(first[document]), int(first[document + 1])
            after = place + agreement(words[place:end - period], words[place + period:end])
            start = place - agreement(words[begin:place][::-1], words[begin + period:place + period][::-1])
            covered[period] = after
            if after + period - start >= max(LEAST, TIMES * period):
                runs.append((start, after + period - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: pa.Array) -> Iterator[dict]:
    """``runs`` and ``collapsed`` of each text."""
    for _, data, offsets in chunks(texts):
        # Bytes are split at exactly the six ASCII blanks.
        split = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
        first = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
        numbers = pd.factorize(np.array([w for words in split for w in words], dtype=object))[0]
        with np.errstate(over="ignore"):
            found = find_runs(numbers, first)
        at = np.searchsorted([start for start, _, _ in found], first)
        for i, words in enumerate(split):
            runs = [(start - int(first[i]), length, period) for start, length, period in found[at[i]:at[i + 1]]]
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [w for w, k in zip(words, kept.tolist()) if k]
            yield {"runs": [dict(zip(("start", "length", "period"), run)) for run in runs], "collapsed": b" ".join(words).decode()}


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``repeats``: the ``runs`` of each text, and the text ``collapsed`` to one period of each.

    A run has a ``start`` (number of its first word, from 0), a ``length`` and a smallest ``period``, all in
    words; its length is at least 6 and four periods, and no neighbouring word extends it. Runs may
    overlap; they come by start, then period. ``collapsed`` leaves out every word that stands in a run
    after its first period and joins the others by single blanks. Words are told apart exactly. Null
    and empty texts have no runs and collapse to an empty text. Every row is searched by itself, as a
    whole; an input column named ``repeats`` is replaced.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("repeats")
    place = rows.columns.index(text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(runs_of_texts(batch.column(place)), FOUND)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "repeats"])
    return rows.mapInArrow(search, StructType([*rows.schema.fields, *StructType.fromDDL(COLUMN).fields]))
