"""Drift distances equal a direct comparison of the two distributions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from riskloom.plans.drift import CATEGORIES, feature_drift_report
from riskloom.plans.modelling import NUMERIC

SCHEMA = "proposal_date timestamp_ntz, ym int, frequence int, is_po int, gender string, married_status string, " \
    + ", ".join(f"{c} double" for c in NUMERIC)


def model_rows(months: dict[str, int], draw) -> list[tuple]:
    return [(dt.datetime.fromisoformat(f"{m}-05"), int(m.replace("-", "")), *draw(m)) for m, n in months.items() for _ in range(n)]


def greatest_gap(base: list[float], month: list[float]) -> float:
    rank = lambda v: (1, 0.0) if math.isnan(v) else (0, v)
    base, month = [rank(v) for v in base], [rank(v) for v in month]
    return max(abs(sum(b <= v for b in base) / len(base) - sum(m <= v for m in month) / len(month)) for v in {*base, *month})


def test_distances_match_brute_force(spark):
    rnd = random.Random(5)

    def draw(month):
        values = [rnd.choice([0.0, 0.0, float(i), rnd.random() * 9, math.nan]) + (month > "2019") for i in range(len(NUMERIC))]
        return rnd.choice([1, 2, 12]), 1, rnd.choice("MF"), rnd.choice(["M", "m", " M", "S"]), *values
    rows = model_rows({"2016-12": 9, "2017-03": 60, "2018-12": 41, "2019-01": 30, "2019-02": 1, "2020-01": 17}, draw)
    got = {(r["ym"], r["feature"]): r for r in feature_drift_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    names = ["proposal_date", "ym", *CATEGORIES, *NUMERIC]
    base = [r for r in rows if 201701 <= r[1] < 201901]
    assert len(got) == 3 * (len(names) - 2)
    for ym in (201901, 201902, 202001):
        month = [r for r in rows if r[1] == ym]
        for i, name in enumerate(names[2:], 2):
            a, b = [r[i] for r in base], [r[i] for r in month]
            want = greatest_gap(a, b) if name in NUMERIC else sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
            assert got[ym, name]["rows"] == len(month)
            assert got[ym, name]["distance"] == pytest.approx(want, abs=1e-12)


def test_equal_and_disjoint_distributions_are_exact(spark):
    rows = model_rows({"2017-03": 3, "2018-03": 3, "2019-01": 2, "2019-02": 7},
                      lambda m: (1, 1, "M", "S" if m < "2019-02" else "W", *[1.0] * len(NUMERIC)))
    got = {(r["ym"], r["feature"]): r["distance"] for r in feature_drift_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop((201902, "married_status")) == 1
    assert set(got.values()) == {0.0}


def test_nothing_without_a_training_window(spark):
    rows = model_rows({"2019-01": 2}, lambda m: (1, 1, "M", "S", *[1.0] * len(NUMERIC)))
    assert feature_drift_report(spark.createDataFrame(rows, SCHEMA)).count() == 0
