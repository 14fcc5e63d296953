"""A random forest for many trees and rows, grown level by level.

Every level is one Spark job over all rows: each task counts labels per node, feature and bin for its rows, the
counts are added up by tree, and each tree's best splits come back. Only the trees themselves reach the driver.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How often a row is drawn when as many rows are drawn as there are (Poisson with mean 1), by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)
#: Blocks of rows that are counted together: enough for long runs of rows in a node, few enough for a processor's cache.
TOGETHER = 20
RANKS = 1001
TREES = "tree int, feature array<int>, threshold array<double>, share array<double>"
SPLITS = "tree int, node int, choice int, bin int, gain double, left0 long, left1 long, all0 long, all1 long"


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def descend(values: np.ndarray, start: np.ndarray, feature: np.ndarray, threshold: np.ndarray, steps: int) -> np.ndarray:
    """The node that each row reaches; node i has the children 2i+1 and, for values above its threshold, 2i+2.

    ``start`` says where in the flat ``values`` each row begins.
    """
    node = np.zeros(len(start), np.int64)
    for _ in range(steps):
        node = 2 * node + 1 + (values.take(start + feature.take(node)) > threshold.take(node))
    return node


def evenly(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each column, the values at ``RANKS`` even ranks from the least to the greatest, of rows that count by weight."""
    order = values.argsort(axis=0)
    reach = weight[order].cumsum(axis=0)
    at = np.linspace(0, 1, RANKS)
    return np.stack([values[o, f][np.searchsorted(r, at * r[-1])] for f, (o, r) in enumerate(zip(order.T, reach.T))], axis=1)


def bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Per feature, up to ``bins - 1`` thresholds: between all its values if they are few, else at even quantiles.

    Each task sends its rows' values at even ranks, so a quantile is off by a few thousandths of the rows at most.
    """
    def merged(parts: list[tuple[int, np.ndarray]]) -> np.ndarray:
        return evenly(np.concatenate([p for _, p in parts]), np.concatenate([np.full(len(p), n / len(p)) for n, p in parts]))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(len(x), np.sort(x.T).T[np.ceil(np.linspace(0, 1, RANKS) * len(x)).astype(int).clip(1) - 1]) for x in (matrix(b.column("x")) for b in batches if b.num_rows)]
        if parts:
            yield pa.RecordBatch.from_pydict({"n": [sum(n for n, _ in parts)], "ranked": [merged(parts).tobytes()]})
    found = rows.select("x").mapInArrow(summary, "n long, ranked binary").collect()
    if not found:
        raise ValueError("a forest needs training rows")
    edges = []
    for ranked in merged([(r["n"], np.frombuffer(r["ranked"]).reshape(RANKS, -1)) for r in found]).T:
        values = np.unique(ranked)
        if len(values) > bins:
            values = np.unique(ranked[np.linspace(0, RANKS - 1, bins + 1).astype(int)[:-1]])
        edges.append((values[:-1] + values[1:]) / 2)
    return edges


def code_type(bins: int) -> np.dtype:
    return np.min_scalar_type(2 * bins - 1)


def binned(rows: DataFrame, edges: list[np.ndarray], bins: int) -> DataFrame:
    """Blocks of rows, feature by feature: twice the number of each value's bin, plus the row's label."""
    kind = code_type(bins)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            x, label = matrix(batch.column("x")), batch.column("label").to_numpy().astype(kind)
            codes = np.stack([2 * np.searchsorted(e, x[:, f]).astype(kind) + label for f, e in enumerate(edges)])
            yield pa.RecordBatch.from_pydict({"part": [part], "block": [i], "size": [len(label)], "codes": [codes.tobytes()]})
    return rows.mapInArrow(pack, "part long, block long, size long, codes binary")


def rows_by_node(codes: np.ndarray, drawn: np.ndarray, feature: np.ndarray, split: np.ndarray, level: int) -> list[np.ndarray]:
    """The rows drawn, for each node of a level; a node that was not split hands all its rows to its left child."""
    node = np.zeros(len(drawn), np.min_scalar_type(2 ** level - 1))
    for depth in range(level):
        right = np.zeros(len(drawn), bool)
        for n in range(2 ** depth):
            at = 2 ** depth - 1 + n
            if split[at] >= 0:
                right |= (codes[feature[at]] > 2 * int(split[at]) + 1) & (node == n)
        node += node + right
    rows = np.flatnonzero(drawn > 0)
    node = node.take(rows)
    return np.split(rows.take(node.argsort(kind="stable")), np.bincount(node, minlength=2 ** level).cumsum()[:-1])


def label_counts(blocks: DataFrame, level: int, feature: np.ndarray, split: np.ndarray, slot: np.ndarray, subset: np.ndarray,
                 bins: int, seed: int) -> DataFrame:
    """Per task and tree: the rows drawn by node to split, candidate feature, bin and label."""
    tried, width, kind = subset.shape[2], 2 * bins, code_type(bins)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((n, tried, width), np.int32) for n in slot.max(axis=1) + 1]
        growing = [t for t, c in enumerate(counts) if len(c)]
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
            part, block, size, packed = (batch.column(c).to_pylist() for c in ("part", "block", "size", "codes"))
            codes = np.concatenate([np.frombuffer(p, kind).reshape(-1, n) for p, n in zip(packed, size)], axis=1)
            for t in growing:
                drawn = DRAWS.take(np.concatenate([np.random.default_rng([seed, t, *at]).integers(0, 65536, n, np.uint16)
                                                   for *at, n in zip(part, block, size)]))
                for rows, place, tries in zip(rows_by_node(codes, drawn, feature[t], split[t], level), slot[t], subset[t]):
                    if place >= 0 and len(rows):
                        times = drawn.take(rows).astype(float)
                        for i, f in enumerate(tries):
                            counts[t][place, i] += np.bincount(codes[f].take(rows, mode="clip"), times, width).astype(np.int32)
        for t in growing:
            yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "counts": [counts[t].tobytes()]})
    return blocks.mapInArrow(count, "tree int, counts binary")


def best_splits(counts: DataFrame, tried: int, bins: int, least: int) -> DataFrame:
    """For each node the split that lowers the Gini impurity most, with at least ``least`` rows on either side."""
    def impurity(n: np.ndarray) -> np.ndarray:
        """Gini impurity times rows; labels are on the last axis."""
        total = n.sum(axis=-1)
        return 2.0 * n[..., 0] * n[..., 1] / np.maximum(total, 1)

    def best(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in group["counts"])
        left = total.reshape(-1, tried, bins, 2).cumsum(axis=2)
        whole = left[:, :, -1:]
        right = whole - left
        gain = impurity(whole) - impurity(left) - impurity(right)
        gain[(left.sum(axis=-1) < least) | (right.sum(axis=-1) < least)] = 0
        flat = gain.reshape(len(gain), -1)
        node, top = np.arange(len(flat)), flat.argmax(axis=1)
        chosen, everything = left.reshape(len(flat), -1, 2)[node, top], whole[:, 0, 0]
        return pd.DataFrame({"tree": group["tree"].iloc[0], "node": node, "choice": top // bins, "bin": top % bins, "gain": flat[node, top],
                             "left0": chosen[:, 0], "left1": chosen[:, 1], "all0": everything[:, 0], "all1": everything[:, 1]})
    return counts.groupBy("tree").applyInPandas(best, SPLITS)


class Forest(Estimator):
    """Fits ``trees`` trees, each on its own draw of all rows, trying the square root of all features at each node."""

    def __init__(self, label: str, trees: int, depth: int, least: int, bins: int, seed: int):
        super().__init__()
        self.label, self.trees, self.depth, self.least, self.bins, self.seed = label, trees, depth, least, bins, seed

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        rows = dataset.select(vector_to_array("features").alias("x"), F.col(self.label).cast("double").alias("label"))
        edges = bin_edges(rows, self.bins)
        blocks = binned(rows, edges, self.bins).persist()
        try:
            return self._grow(blocks, edges)
        finally:
            blocks.unpersist()

    def _grow(self, blocks: DataFrame, edges: list[np.ndarray]) -> "ForestModel":
        width = len(edges)
        nodes, tried = 2 ** (self.depth + 1) - 1, math.ceil(math.sqrt(width))
        feature, split = np.zeros((self.trees, nodes), np.int64), np.full((self.trees, nodes), -1)
        threshold, share = np.full((self.trees, nodes), np.inf), np.zeros((self.trees, nodes))
        importance = np.zeros((self.trees, width))
        growing = np.ones((self.trees, 1), bool)
        rng = np.random.default_rng(self.seed)
        for level in range(self.depth):
            start, slot = 2 ** level - 1, np.where(growing, growing.cumsum(axis=1) - 1, -1)
            subset = rng.random((*growing.shape, width)).argpartition(tried - 1, axis=2)[..., :tried]
            counts = label_counts(blocks, level, feature, split, slot, subset, self.bins, self.seed)
            found = best_splits(counts, tried, self.bins, self.least).toPandas().sort_values(["tree", "node"])
            # Slots count the growing nodes of a tree in order, and so do the rows found.
            t, n = np.nonzero(growing)
            left, both = found[["left0", "left1"]].to_numpy(), found[["all0", "all1"]].to_numpy()
            if level == 0:
                share[:, 0] = both[:, 1] / both.sum(axis=1).clip(1)
            growing = np.zeros((self.trees, 2 ** (level + 1)), bool)
            good = found["gain"].to_numpy() > 1e-9
            t, n, left, both, found = t[good], n[good], left[good], both[good], found[good]
            f = subset[t, n, found["choice"]]
            feature[t, start + n], split[t, start + n] = f, found["bin"]
            threshold[t, start + n] = [edges[i][b] for i, b in zip(f, found["bin"])]
            np.add.at(importance, (t, f), found["gain"])
            for side, part in enumerate((left, both - left)):
                share[t, 2 * (start + n) + 1 + side] = part[:, 1] / part.sum(axis=1)
                growing[t, 2 * n + side] = (part.sum(axis=1) >= 2 * self.least) & (part > 0).all(axis=1)
            if not growing.any():
                break
        # A node that is not split hands all its rows to its left child.
        for at in range(nodes // 2):
            whole = np.isinf(threshold[:, at])
            share[whole, 2 * at + 1] = share[whole, at]
        importance /= np.maximum(importance.sum(axis=1, keepdims=True), 1e-300)
        return ForestModel(feature, threshold, share, importance.sum(axis=0) / max(importance.sum(), 1e-300))


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest: adds ``probability`` (of label 0 and 1, the mean over the trees) and ``prediction``."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, share: np.ndarray, importance: np.ndarray):
        super().__init__()
        self.feature, self.threshold, self.share, self.importance = feature, threshold, share, importance

    @property
    def numFeatures(self) -> int:
        return len(self.importance)

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.importance)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, threshold, share = self.feature, self.threshold, self.share
        depth = int(math.log2(feature.shape[1] + 1)) - 1

        @F.arrow_udf("double")
        def risk(column: pa.Array) -> pa.Array:
            x = matrix(column)
            values, start, total = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x))
            for f, limit, s in zip(feature, threshold, share):
                total += s.take(descend(values, start, f, limit, depth))
            return pa.array(total / len(feature))
        scored = dataset.withColumn("_risk", risk(vector_to_array("features")))
        return (scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_risk"), F.col("_risk"))))
                .withColumn("prediction", (F.col("_risk") > 1 - F.col("_risk")).cast("double")).drop("_risk"))

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, {"importance": m.importance.tolist()})
        rows = [(i, *(a.tolist() for a in tree)) for i, tree in enumerate(zip(m.feature, m.threshold, m.share))]
        self.sparkSession.createDataFrame(rows, TREES).coalesce(1).write.parquet(os.path.join(path, "trees"))


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.schema(TREES).parquet(os.path.join(path, "trees")).orderBy("tree").collect()
        feature, threshold, share = (np.array([r[c] for r in trees]) for c in ("feature", "threshold", "share"))
        return ForestModel(feature.astype(np.int64), threshold, share, np.array(about["importance"]))._resetUid(about["uid"])
