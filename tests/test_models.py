"""Model invariants: encodings, probabilities, reloads, folds and importances, with a small forest."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans import modelling as ml

SMALL = ml.ForestSettings(num_trees=12, max_depth=5)


def _model_table(spark, tables):
    return jobs.underwriting_model_table(spark, tables).checkpoint()


def test_one_hot_vocabulary_from_training_rows_only(spark):
    rows = [(i, 1, f, "2017-06-01 00:00:00") for i, f in enumerate([1, 2, 12])]
    rows += [(10, 1, 12, "2019-02-01 00:00:00"), (11, 1, 4, "2019-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "proposal_number bigint, life_seq bigint, frequence int, d string") \
        .withColumn("proposal_date", F.col("d").cast("timestamp_ntz")).drop("d")
    for c in ("is_po", "ym"):
        df = df.withColumn(c, F.lit(1))
    for c in ("gender", "married_status"):
        df = df.withColumn(c, F.lit("M"))
    out = {(r["proposal_number"]): (r["value_text"], r["position"], r["vocabulary_size"])
           for r in ml.one_hot_positions(df).where(F.col("feature") == "frequence").collect()}
    # Byte order: "1" < "12" < "2"; the unseen "4" has no position.
    assert out[10] == ("12", 1, 3) and out[11] == ("4", None, 3)


def test_one_hot_encoding_builds_the_model_table_once(spark, small_tables):
    # The vocabularies and the encoded rows come from one stored table, so the inputs are not read again.
    assert jobs.underwriting_model_table(spark, small_tables).inputFiles()
    assert not jobs.one_hot_encoding(spark, small_tables).inputFiles()


def test_forest_scores_reload_and_importances(spark, small_tables, scratch):
    table = _model_table(spark, small_tables)
    train = table.where(F.col("proposal_date") < F.lit("2019-01-01 00:00:00").cast("timestamp_ntz"))
    model = ml.fit_forest(train, SMALL)
    scored = ml.score(model, table)
    bad = scored.where((F.abs(F.col("risk_pct") + F.col("nonrisk_pct") - 1) > 1e-9)
                       | (F.col("risk_pct") < 0) | (F.col("risk_pct") > 1)).count()
    assert bad == 0
    path = os.path.join(scratch, "model")
    ml.save_model(model, path)
    again = ml.score(ml.load_model(path, spark.newSession()), table)
    joined = scored.alias("a").join(again.alias("b"), ml.KEY)
    assert joined.where(F.col("a.risk_pct") != F.col("b.risk_pct")).count() == 0
    imp = ml.feature_importance(spark, model, top=1000).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9 and min(r["importance"] for r in imp) >= 0
    width = len(ml.NUMERIC) + sum(len(v) for v in ml.vocabularies(model).values())
    assert len(imp) == width == model.stages[-1].numFeatures


def test_forest_finds_a_planted_signal(spark):
    import random
    rnd = random.Random(3)
    # Every numeric feature is a noisy reading of one hidden risk, which sets the label.
    features = [c for c in ml.NUMERIC if c != "life_seq"]
    rows = []
    for i in range(600):
        signal = rnd.random()
        rows.append((i, 1, 1 if signal > 0.7 else 0, *[signal + rnd.gauss(0, 0.02) for _ in features]))
    schema = "proposal_number bigint, life_seq bigint, label1 int, " + ", ".join(f"{c} double" for c in features)
    df = spark.createDataFrame(rows, schema)
    for c in ml.CATEGORICAL:
        df = df.withColumn(c, F.lit("x"))
    model = ml.fit_forest(df, SMALL)
    acc = ml.score(model, df).where(F.col("prediction") == F.col("label1")).count() / 600
    assert acc > 0.95


def test_folds_are_disjoint_stratified_and_balanced(spark, small_tables):
    train = ml.training_rows(_model_table(spark, small_tables))
    folds = ml.stratified_folds(train).checkpoint()
    assert folds.count() == train.count()
    assert folds.select(*ml.KEY).distinct().count() == folds.count()
    sizes = folds.groupBy("label1", "fold").count().collect()
    for label in (0, 1):
        counts = sorted(((r["fold"], r["count"]) for r in sizes if r["label1"] == label))
        values = [c for _, c in counts]
        assert max(values) - min(values) <= 1
        assert values == sorted(values, reverse=True)


def test_cross_validation_metrics_lie_in_range(spark, small_tables):
    train = ml.training_rows(_model_table(spark, small_tables))
    cv = ml.cross_validate(train, ml.ForestSettings(num_trees=5, max_depth=3), folds=3).collect()
    assert [r["fold"] for r in cv] == [1, 2, 3]
    assert sum(r["test_rows"] for r in cv) == train.count()
    assert all(0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1 for r in cv)


def test_forest_reports_hold_their_invariants(spark, small_tables):
    import math
    scored = jobs.forest_batch_scoring(spark, small_tables).toPandas()
    n, positives = len(scored), int((scored["label1"] == 1).sum())
    assert n >= 11
    assert ((scored["risk_pct"] + scored["nonrisk_pct"] - 1).abs() < 1e-9).all()
    report = jobs.holdout_decile_report(spark, small_tables).toPandas().sort_values("decile")
    assert report["decile"].tolist() == list(range(1, 11))
    edges = [math.floor(k * (n - 1) / 10) for k in range(11)]
    sizes = [edges[1] + 1] + [edges[k] - edges[k - 1] for k in range(2, 11)]
    assert report["total"].tolist() == sizes
    assert int(report["n_pos"].sum()) == positives
    assert (report["proba_min"] <= report["proba_max"]).all()
    assert (report["proba_max"].to_numpy()[:-1] <= report["proba_min"].to_numpy()[1:]).all()
    listed = jobs.xpress_candidate_list(spark, small_tables).toPandas()
    assert len(listed) == sum(sizes[:3])
    unlisted = scored[~scored.set_index(ml.KEY).index.isin(listed.set_index(ml.KEY).index)]
    assert listed["risk_pct"].max() <= unlisted["risk_pct"].min()
    conf = jobs.forest_confusion_matrix(spark, small_tables).toPandas()
    assert len(conf) == 4 and int(conf["count"].sum()) == n
    counts = jobs.forest_prediction_counts(spark, small_tables).toPandas()
    assert int(counts["rows"].sum()) == n
    summary = jobs.forest_score_summary(spark, small_tables).toPandas().set_index("label")
    for label, g in scored.groupby("label1"):
        v = sorted(g["risk_pct"])
        pos = 0.5 * (len(v) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert math.isclose(summary.loc[label, "median"], v[lo] + (v[hi] - v[lo]) * (pos - lo), rel_tol=1e-12)
        assert summary.loc[label, "rows"] == len(v)
        assert summary.loc[label, "min"] <= summary.loc[label, "q25"] <= summary.loc[label, "median"] \
            <= summary.loc[label, "q75"] <= summary.loc[label, "max"]
    top = jobs.forest_feature_importance(spark, small_tables).toPandas()
    assert top["rank"].tolist() == list(range(1, 21)) and (top["importance"] >= 0).all()
    assert top["importance"].is_monotonic_decreasing


def test_scores_follow_the_tables(spark, small_tables, scratch):
    import shutil

    import pytest
    folder = os.path.join(scratch, "tables")
    shutil.copytree(small_tables, folder, copy_function=shutil.copyfile)
    first = jobs.forest_batch_scoring(spark, folder).count()
    path = os.path.join(folder, "proposals.parquet")
    spark.read.parquet(path).where("proposal_id % 3 > 0").coalesce(1).write.parquet(os.path.join(scratch, "fewer"))
    part = next(n for n in os.listdir(os.path.join(scratch, "fewer")) if n.endswith(".parquet"))
    shutil.copyfile(os.path.join(scratch, "fewer", part), path)
    table = jobs.underwriting_model_table(spark, folder)
    assert jobs.forest_batch_scoring(spark, folder).count() == ml.test_rows(table).count() < first
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.forest_batch_scoring(spark, os.path.join(scratch, "missing"))


def test_current_applicants_are_placed_on_the_holdout_scale(spark, small_tables):
    rows = jobs.score_current_applicants(spark, small_tables).toPandas()
    base = jobs.proposal_life_base(spark, small_tables).where("proposal_date >= '2019-06-01'")
    assert len(rows) == base.count() and not rows.duplicated(ml.KEY).any()
    edges = {r["decile"]: r["proba_min"] for r in jobs.holdout_decile_report(spark, small_tables).collect()}
    for r in rows.itertuples():
        if r.scorable:
            assert r.decile == max([1, *(d for d, least in edges.items() if least <= r.risk_pct)])
        else:
            assert r.risk_pct != r.risk_pct and r.decile != r.decile
    later = jobs.score_current_applicants(spark, small_tables, "2019-09-01").toPandas()
    both = later.merge(rows, on=ml.KEY)
    assert len(both) == len(later) and both["risk_pct_x"].equals(both["risk_pct_y"])


def test_first_scoring_builds_the_model_table_once(spark, small_tables, scratch, monkeypatch):
    built, build = [], jobs.underwriting_model_table
    monkeypatch.setattr(jobs, "underwriting_model_table", lambda *a: built.append(a) or build(*a))
    monkeypatch.setattr(jobs, "_forest_settings", lambda: SMALL)
    monkeypatch.setattr(jobs, "_store", lambda *_: scratch)
    assert jobs.score_current_applicants(spark, small_tables).count() and len(built) == 1


def test_forest_queries_build_only_the_months_they_read(spark, small_tables, scratch, monkeypatch):
    built, build = [], jobs.underwriting_model_table

    def table(*args):
        built.append(args[2])
        return build(*args)
    monkeypatch.setattr(jobs, "underwriting_model_table", table)
    monkeypatch.setattr(jobs, "_forest_settings", lambda: SMALL)
    monkeypatch.setattr(jobs, "_store", lambda *_: scratch)
    train, test = [*range(201701, 201713), *range(201801, 201813)], [*range(201901, 201906)]
    assert jobs.forest_feature_importance(spark, small_tables).count() == 20 and built == [train]
    scored = jobs.forest_batch_scoring(spark, small_tables)
    assert built == [train, test]
    assert sorted(scored.select(*ml.KEY).collect()) == sorted(ml.test_rows(build(spark, small_tables)).select(*ml.KEY).collect())
    check = jobs.model_reload_check(spark, small_tables).first()
    assert built == [train, test, train + test] and tuple(check) == (scored.count(), 0)


def test_saved_forest_scores_a_new_applicant_without_fitting_again(spark, small_tables, scratch, monkeypatch):
    import shutil
    folder = os.path.join(scratch, "tables")
    shutil.copytree(small_tables, folder, copy_function=shutil.copyfile)
    before = {(r.proposal_number, r.life_seq): r.risk_pct for r in jobs.score_current_applicants(spark, folder).collect()}
    # One more proposal: a copy of an applicant's newest one, under a number that no other has.
    known = jobs.proposal_life_base(spark, folder).where("proposal_date >= '2019-06-01'").orderBy("proposal_id").first()
    for name, ids in (("proposals", ["proposal_id", "proposal_num"]), ("lives", ["proposal_id"])):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        copied = table.where(F.col("proposal_id") == known.proposal_id)
        for c in ids:
            copied = copied.withColumn(c, F.lit("99999999" if c == "proposal_num" else 99_999_999).cast(table.schema[c].dataType))
        table.union(copied).coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(n for n in os.listdir(f"{scratch}/{name}") if n.endswith(".parquet"))
        shutil.copyfile(f"{scratch}/{name}/{part}", f"{folder}/{name}.parquet")

    def no_fit(*_):
        raise AssertionError("a model was fitted again")
    monkeypatch.setattr(ml, "fit_forest", no_fit)
    after = {(r.proposal_number, r.life_seq): r.risk_pct for r in jobs.score_current_applicants(spark, folder).collect()}
    assert {k for k in after if k[0] == 99_999_999} and {k: v for k, v in after.items() if k[0] != 99_999_999} == before
    monkeypatch.setattr(jobs, "underwriting_model_table", no_fit)
    assert jobs.forest_feature_importance(spark, folder).count() == 20
