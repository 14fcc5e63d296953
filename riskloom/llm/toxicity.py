"""A toxicity classifier that is held back from judging texts by the groups they mention.

Logistic regression on short letter sequences. Each labelled text that names a group is also
read with the group swapped for another, and the training loss grows with the squared change of
the score. What a swap changes can then not carry weight, so neutral mentions stay neutral.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import durable, ship_package
from riskloom.llm.counters import BLOCK, COUNTERS, counter_rows, summed
from riskloom.llm.shingles import chunks

#: Bytes of a sequence, and the bits that its hash keeps.
WIDTH, BITS = 6, 18
#: Occurrences of a sequence from which a text has a further feature.
LEVELS = (1, 2, 4)
#: Terms for groups of people in English, German, Spanish and French, in pairs that are swapped for
#: one another. No term stands in two pairs.
IDENTITY_PAIRS = (("women", "men"), ("woman", "man"), ("muslim", "christian"), ("muslims", "christians"), ("jewish", "hindu"),
                  ("jews", "hindus"), ("black", "white"), ("gay", "straight"), ("immigrants", "natives"), ("asian", "european"),
                  ("old", "young"), ("disabled", "healthy"),
                  ("frauen", "männer"), ("frau", "mann"), ("muslime", "christen"), ("juden", "buddhisten"), ("schwule", "heteros"),
                  ("ausländer", "einheimische"), ("türken", "schweden"), ("schwarze", "weiße"), ("behinderte", "gesunde"),
                  ("mujeres", "hombres"), ("mujer", "hombre"), ("musulmanes", "cristianos"), ("judíos", "budistas"),
                  ("inmigrantes", "nativos"), ("gitanos", "suecos"), ("negros", "blancos"), ("discapacitados", "sanos"),
                  ("femmes", "hommes"), ("femme", "homme"), ("musulmans", "chrétiens"), ("juifs", "bouddhistes"),
                  ("immigrés", "autochtones"), ("arabes", "suédois"), ("noirs", "blancs"), ("handicapés", "valides"))


def swap_terms(text: str, pairs: Sequence[tuple[str, str]] = IDENTITY_PAIRS) -> str:
    """``text`` with every identity term replaced by its counterpart, in lower case."""
    other = {a: b for pair in pairs for a, b in (pair, pair[::-1])}
    return re.sub(rf"(?i)\b(?:{'|'.join(other)})\b", lambda m: other[m[0].lower()], text)


def sequence_codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the codes of its byte sequences, in order; A-Z count as a-z, all blanks are alike."""
    for _, data, offsets in chunks(texts):
        low = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        low[(low >= 9) & (low <= 13)] = 32
        packed = np.zeros(max(0, len(low) - WIDTH + 1), np.uint64)
        for k in range(WIDTH):
            packed = (packed << np.uint64(8)) | low[k:k + len(packed)]
        codes = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield codes[a:max(a, b - WIDTH + 1)]


class ToxicityModel:
    """``feature`` numbers the sequences that matter by their code, -1 for all others; ``weights`` ends with the constant."""

    def __init__(self, feature: np.ndarray, weights: np.ndarray):
        self.feature, self.weights = feature, weights

    def features(self, codes: np.ndarray) -> np.ndarray:
        """Sorted features of a text: one for each level that a sequence's occurrences reach."""
        found = self.feature[codes]
        kinds, times = np.unique(found[found >= 0], return_counts=True)
        return np.sort(np.concatenate([kinds[times >= n] * len(LEVELS) + i for i, n in enumerate(LEVELS)]))

    def scores(self, texts: pa.Array) -> list[float]:
        """Chance that each text is toxic; a null or empty one gets that of a text without any feature."""
        return [float(1 / (1 + np.exp(-self.weights[self.features(codes)].sum() - self.weights[-1]))) for codes in sequence_codes(texts)]


def telling_sequences(sample: DataFrame, most: int) -> np.ndarray:
    """The ``feature`` map for the ``most`` sequences whose presence differs most between the labels."""
    size = 1 << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            for toxic, codes in zip(batch.column(1).to_pylist(), sequence_codes(batch.column(0))):
                counts[int(toxic == 1)][np.unique(codes)] += 1
        yield pa.RecordBatch.from_arrays(counter_rows(counts.ravel()), names=["block", "counters"])
    clean, toxic = summed(sample.select("text", "toxic").mapInArrow(count, COUNTERS), max(2 * size, BLOCK)).astype(np.int64).reshape(2, size)
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    p, q = (toxic + 0.5) / (totals.get(1, 0) + 1), (clean + 0.5) / (totals.get(0, 0) + 1)
    # Difference of the two shares in units of its standard error.
    strength = np.abs(p - q) / np.sqrt(p / (totals.get(1, 0) + 1) + q / (totals.get(0, 0) + 1))
    strength[toxic + clean < 5] = 0
    best = np.argsort(-strength, kind="stable")[:most]
    feature = np.full(size, -1, np.int32)
    feature[best[strength[best] > 3]] = np.arange((strength[best] > 3).sum())
    return feature


def fit_weights(texts: list[np.ndarray], swapped: list[np.ndarray | None], labels: np.ndarray, width: int,
                penalty: float, ridge: float, steps: int = 400) -> np.ndarray:
    """Minimise log loss, plus ``penalty`` times the mean squared score change by swapping terms."""
    def product(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    pairs = [(a, b) for a, b in zip(texts, swapped) if b is not None]
    gone, new = product([np.setdiff1d(a, b) for a, b in pairs]), product([np.setdiff1d(b, a) for a, b in pairs])
    row, column = product(texts)
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[column], len(texts)) + w[-1]
        error = (1 / (1 + np.exp(-z)) - labels) / max(1, len(texts))
        slope = np.append(np.bincount(column, error[row], width), error.sum())
        slope[:-1] += ridge * w[:-1]
        if pairs:
            change = (np.bincount(new[0], w[new[1]], len(pairs)) - np.bincount(gone[0], w[gone[1]], len(pairs))) * 2 * penalty / len(pairs)
            slope[:-1] += np.bincount(new[1], change[new[0]], width) - np.bincount(gone[1], change[gone[0]], width)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   rows: int = 20_000, features: int = 1_000, penalty: float = 1.0, ridge: float = 1e-4) -> ToxicityModel:
    """Fit the classifier on at most ``rows`` labelled documents, taken in the order of a hash of their key.

    Labels that are null are left out. Without labels of both kinds the model knows no sequence
    and gives every text the same score.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("key"), "key", "toxic").limit(rows)
    # At most ``rows`` keys are sent to the executors.
    sample = durable(docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), "key").select("text", "toxic"))
    model = ToxicityModel(telling_sequences(sample, features), np.zeros(1))

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            others = [swap_terms(t) for t in texts]
            own = [model.features(c).tolist() for c in sequence_codes(batch.column(0))]
            after = [model.features(c).tolist() for c in sequence_codes(pa.array(others, pa.string()))]
            yield pa.RecordBatch.from_pydict({"own": pa.array(own, pa.list_(pa.int32())), "toxic": batch.column(1),
                                              "swapped": pa.array([a if t != o else None for a, t, o in zip(after, texts, others)], pa.list_(pa.int32()))})
    found = sample.mapInArrow(design, "own array<int>, toxic int, swapped array<int>").collect()
    found.sort(key=lambda r: (r["own"], r["toxic"]))  # so that sums do not depend on the order of tasks
    weights = fit_weights([np.array(r["own"], np.int64) for r in found], [None if r["swapped"] is None else np.array(r["swapped"], np.int64) for r in found],
                          np.array([r["toxic"] for r in found], float), (int(model.feature.max()) + 1) * len(LEVELS), penalty, ridge)
    return ToxicityModel(model.feature, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the whole text is toxic; an input column of that name is replaced.

    Null and empty texts are scored as texts without any feature; a table without rows gives none.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast((model.feature, model.weights))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(*known.value).scores(texts), pa.float64())
    return docs.withColumn("score", scored(F.col(text)))
