"""The forest: splits where the label changes, leaves of the size asked for, equal results whatever the order of the rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskloom.operators.forest import Forest, ForestModel, bin_edges, rows_by_node
from riskloom.plans import modelling as ml


def points(spark, rows: list[tuple]):
    """Rows made up for the test: a label and its features."""
    return spark.createDataFrame(rows, "label int, x array<double>").select("label", "x", array_to_vector("x").alias("features"))


def test_bins_keep_rare_values_and_even_shares(spark):
    rng = random.Random(1)
    rows = points(spark, [(0, [float(i % 50 == 0), float(rng.choice((1, 1, 1, 1, 1, 1, 2, 7))), rng.random() ** 4]) for i in range(20_000)]).repartition(5)
    flag, few, many = bin_edges(rows, 16)
    assert flag.tolist() == [0.5] and few.tolist() == [1.5, 4.5] and len(many) == 15
    shares = np.histogram([r["x"][2] for r in rows.collect()], [-1, *many, 2])[0] / 20_000
    assert abs(shares - 1 / 16).max() < 0.01 + 1 / 32


def test_trees_split_where_the_label_changes(spark, scratch):
    rng = random.Random(2)
    rows = [(int(x > 0.5), [x]) for x in (rng.randrange(20) / 20 for _ in range(3000))]
    frame = points(spark, rows).repartition(4).sortWithinPartitions("x")
    model = Forest("label", trees=4, depth=3, least=5, bins=32, seed=1).fit(frame)
    assert np.allclose(model.threshold[:, 0], 0.525) and np.isinf(model.threshold[:, 1:]).all()
    model.save(f"{scratch}/forest")
    for m in (model, ForestModel.load(f"{scratch}/forest")):
        scored = m.transform(frame)
        assert scored.where("prediction = label").count() == 3000 and m.featureImportances.toArray().tolist() == [1.0]


def test_no_leaf_is_smaller_than_asked_for(spark):
    # Four rows of 4,000 differ: with draws of the same size no tree may part fewer than 40 rows from the others.
    frame = points(spark, [(int(i < 4), [float(i < 4)]) for i in range(4000)])
    model = Forest("label", trees=5, depth=2, least=40, bins=8, seed=3).fit(frame)
    assert np.isinf(model.threshold).all() and model.transform(frame).select("probability").distinct().count() == 1


def test_forest_counts_labels_in_one_pass_a_level(spark, monkeypatch):
    from riskloom.operators import forest
    passes, count = [], forest.label_counts
    monkeypatch.setattr(forest, "label_counts", lambda blocks, level, *rest: passes.append(level) or count(blocks, level, *rest))
    rng = random.Random(4)
    rows = [(i, 1, int(rng.random() < 0.3), *[rng.random() for _ in ml.NUMERIC[1:]]) for i in range(900)]
    table = spark.createDataFrame(rows, "proposal_number bigint, life_seq bigint, label1 int, " + ", ".join(f"{c} double" for c in ml.NUMERIC[1:]))
    table = table.withColumns({c: F.lit("x") for c in ml.CATEGORICAL})
    settings = ml.ForestSettings(num_trees=40, max_depth=4)
    monkeypatch.setattr(ml, "ROWS_PER_TASK", 50)
    first = ml.score(ml.fit_forest(table, settings), table).collect()
    assert passes == [0, 1, 2, 3]
    again = ml.score(ml.fit_forest(table.orderBy(F.desc("proposal_number")), settings), table).collect()
    assert sorted(first) == sorted(again)


def test_rows_are_counted_node_by_node():
    # Two features with four bins each; the root splits on the first, its right child on the second.
    bins, label = np.array([[0, 1, 2, 3, 3, 2], [3, 0, 1, 2, 0, 3]]), np.array([0, 1, 0, 1, 1, 0])
    drawn = np.array([1, 2, 1, 0, 3, 1], np.uint8)
    found = rows_by_node((2 * bins + label).astype(np.uint8), drawn, np.array([0, 0, 1]), np.array([1, -1, 1]), 2)
    assert [rows.tolist() for rows in found] == [[0, 1], [], [2, 4], [5]]


def test_cross_validation_deals_out_the_rows_once(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, 1, int(rng.random() < 0.4), *[rng.random() for _ in ml.NUMERIC[1:]]) for i in range(300)]
    table = spark.createDataFrame(rows, "proposal_number bigint, life_seq bigint, label1 int, " + ", ".join(f"{c} double" for c in ml.NUMERIC[1:]))
    table = table.withColumns({c: F.lit("x") for c in ml.CATEGORICAL}).withColumn("proposal_date", F.lit("2017-01-01").cast("timestamp_ntz"))
    settings = ml.ForestSettings(num_trees=5, max_depth=3)
    dealt, spread = [], ml.spread_rows
    monkeypatch.setattr(ml, "spread_rows", lambda *args: dealt.append(args) or spread(*args))
    found = {r["fold"]: r["accuracy"] for r in ml.cross_validate(table, settings, folds=2).collect()}
    assert len(dealt) == 1
    assigned = ml.stratified_folds(table, 2)
    for k in (1, 2):
        scored = ml.score(ml.fit_forest(assigned.where(F.col("fold") != k), settings), assigned.where(F.col("fold") == k))
        assert found[k] == scored.where("label1 = prediction").count() / scored.count()
