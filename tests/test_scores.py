"""The lapse model, calibrated risk scores and the uncertainty of the decile report."""

from __future__ import annotations

import math
import random

import numpy as np

from riskloom import jobs
from riskloom.operators.gains import decile_report, risk_intervals
from riskloom.plans import modelling as ml

PANEL = "ym int, policyid bigint, accident_r bigint, ci_r bigint, health_r bigint, term_r bigint, sumins double, policy_months int, lapsed int"


def made_panel(spark, months, seed: int, flipped: bool = False):
    """Policies made up for the test: those without riders and of low cover lapse often, the others hardly ever."""
    rng, rows = random.Random(seed), []
    for ym in months:
        for policy in range(400):
            riders, cover = rng.randint(0, 2), rng.choice((1e3, 1e5, 1e6))
            weak = riders == 0 and cover < 1e5
            rows.append((ym, policy, riders, 0, 0, 0, cover, rng.choice((None, 5, 40)), int((rng.random() < (0.5 if weak else 0.01)) != flipped)))
    return spark.createDataFrame(rows, PANEL)


def pooled(points: dict[float, list[int]]) -> dict[float, float]:
    """Non-decreasing means by score: neighbours in the wrong order are put together until none are."""
    blocks: list[list] = []
    for score in sorted(points):
        blocks.append([sum(points[score]), len(points[score]), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {score: s / n for s, n, scores in blocks for score in scores}


def test_calibration_is_the_nearest_rising_curve(spark):
    rng = random.Random(4)
    known = [(round(rng.random(), 2), 0) for _ in range(3000)]
    known = [(s, int(rng.random() < s * s)) for s, _ in known]
    points: dict[float, list[int]] = {}
    for s, label in known:
        points.setdefault(s, []).append(label)
    curve = pooled(points)
    frame = spark.createDataFrame(known, "risk_pct double, label1 int")
    scored = spark.createDataFrame([(x,) for x in [*curve, -1.0, 2.0, 0.505]], "risk_pct double")
    found = {r["risk_pct"]: r["calibrated_pct"] for r in ml.calibrated(scored, frame).collect()}
    assert all(math.isclose(found[s], rate, abs_tol=1e-9) for s, rate in curve.items())
    assert found[-1.0] == found[min(curve)] and found[2.0] == found[max(curve)] and found[0.5] <= found[0.505] <= found[0.51]
    assert math.isclose(sum(found[s] for s, _ in known), sum(label for _, label in known), rel_tol=1e-9)
    # Scores that stood for their square are far off before and close after.
    assert np.mean([abs(found[s] - s * s) for s in curve]) < 0.3 * np.mean([abs(s - s * s) for s in curve])


def test_calibrated_scores_keep_the_order(spark, small_tables, monkeypatch):
    monkeypatch.setattr(jobs, "_forest_settings", lambda: ml.ForestSettings(num_trees=10, max_depth=4))
    rows = sorted((r["risk_pct"], r["calibrated_pct"]) for r in jobs.calibrated_risk_scores(spark, small_tables, folds=3).collect())
    assert len(rows) == jobs.forest_batch_scoring(spark, small_tables).count()
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:])) and 0 <= rows[0][1] <= rows[-1][1] <= 1


def binomial_quantiles(n: int, p: float, at: list[float]) -> list[int]:
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log(1 - p) for k in range(n + 1)]
    return [int(np.searchsorted(np.cumsum(np.exp(logs)), q)) for q in at]


def test_intervals_agree_with_the_exact_distribution(spark):
    rows = [(i // 50 + 1, int(i % 50 < i // 50 + 1)) for i in range(500)]
    scored = spark.createDataFrame(rows, "decile int, label int").selectExpr("*", "double(decile) AS score")
    found = {r["decile"]: r for r in risk_intervals(decile_report(scored)).collect()}
    last = found[10]
    assert (last["accepted"], last["positives"]) == (500, 55)
    two, eight, high_from, high_to = binomial_quantiles(500, 55 / 500, [0.02, 0.08, 0.92, 0.98])
    assert two <= last["low"] * 500 <= eight and high_from <= last["high"] * 500 <= high_to
    assert all(r["low"] <= r["risk_if_xpress"] <= r["high"] for r in found.values())
    again = risk_intervals(decile_report(scored.repartition(7)))
    assert sorted(again.collect()) == sorted(found.values())


def test_intervals_cover_the_true_rate_about_as_often_as_stated(spark):
    rng, hits = np.random.default_rng(6), 0
    for _ in range(60):
        rows = [(d, int(n), 80) for d, n in zip(range(1, 11), rng.binomial(80, 0.2, 10))]
        last = risk_intervals(spark.createDataFrame(rows, "decile int, n_pos bigint, total bigint"), draws=2000).where("decile = 10").first()
        hits += last["low"] <= 0.2 <= last["high"]
    assert 46 <= hits <= 60
