"""Jobs without reference SQL, checked against brute-force pandas / numpy versions."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

from riskloom import jobs
from riskloom.sources.tables import Tables

KEY = ["proposal_number", "life_seq"]


def _pd(df) -> pd.DataFrame:
    return df.toPandas()


def test_cubic_extension_matches_numpy_least_squares(spark, small_tables):
    tf = _pd(Tables(spark, small_tables).term_factors).dropna()
    got = _pd(jobs.factor_curve_extension(spark, small_tables)).set_index("benefit_term")
    t = tf["benefit_term"].to_numpy(dtype=float)
    for col in ("factor_pow7", "factor_others"):
        coef = np.polyfit(t, tf[col].to_numpy(dtype=float), 3)
        for term in range(48, 78):
            want = np.polyval(coef, term)
            assert math.isclose(got.loc[term, col], want, rel_tol=1e-7, abs_tol=1e-7)
            assert bool(got.loc[term, "predicted"])
    observed = got[~got["predicted"]]
    assert len(observed) == len(tf)


def test_weighted_exposure_matches_pandas(spark, small_tables):
    covers = _pd(jobs.component_master(spark, small_tables))
    base = _pd(jobs.proposal_life_base(spark, small_tables))[KEY + ["frequence"]]
    curve = _pd(jobs.factor_curve_extension(spark, small_tables)).set_index("benefit_term")
    flat = _pd(jobs.factor_alias_expansion(spark, small_tables)).set_index("code")["flat_factor"]
    rows = covers.merge(base, on=KEY, how="left")
    total = {}
    for r in rows.itertuples(index=False):
        code = r.component_code
        if re.search("OPW[0-9]|UCW[0-9]|DSR[0-9]", code):
            if pd.isna(r.premium_term) or r.premium_term not in curve.index:
                e = math.nan
            else:
                f = curve.loc[r.premium_term, "factor_pow7" if code == "OPW7" else "factor_others"]
                e = f * r.frequence * r.sum_assured
        else:
            e = flat.get(code, math.nan) * r.sum_assured
        k = (r.proposal_number, r.life_seq)
        total[k] = total.get(k, 0.0) + (0.0 if pd.isna(e) else e)
    got = _pd(jobs.weighted_exposure(spark, small_tables))
    assert len(got) == len(base)
    for r in got.itertuples(index=False):
        want = total.get((r.proposal_number, r.life_seq))
        if want is None:
            assert pd.isna(r.manually_uab)
        else:
            assert math.isclose(r.manually_uab, want, rel_tol=1e-9, abs_tol=1e-6)


def test_model_table_is_its_features_cleaned(spark, small_tables):
    base = _pd(jobs.proposal_life_base(spark, small_tables))
    parts = [
        _pd(jobs.body_build(spark, small_tables)),
        _pd(jobs.attach_labels(spark, small_tables))[KEY + ["label1", "ds_ps_ismedci"]],
        _pd(jobs.total_sum_assured(spark, small_tables)),
        _pd(jobs.alcohol_feature(spark, small_tables)),
        _pd(jobs.tobacco_features(spark, small_tables)),
        _pd(jobs.impairment_count(spark, small_tables)),
        _pd(jobs.agent_month_quality(spark, small_tables)),
        _pd(jobs.agent_risk_score(spark, small_tables)),
        _pd(jobs.weighted_exposure(spark, small_tables)),
        _pd(jobs.product_basket_risk(spark, small_tables))[KEY + ["productline_risk_score"]],
        _pd(jobs.occupation_risk(spark, small_tables))[KEY + ["job_historical_riskscore"]],
    ]
    m = base.merge(parts[0], on=KEY, how="inner")
    for p in parts[1:]:
        m = m.merge(p, on=KEY, how="left")
    m["uw_decision"] = m["uw_decision"].fillna("xpress")
    ms = m["married_status"]
    m["married_status"] = ms.where(~(ms.isna() | ms.isin(["", " ", "U", "DD"])), "unknown")
    m["l12m_smoked"] = (m["l12m_smoked"] == "Yes").astype(int)

    def cig(v):
        if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
            return int(v)
        return 0

    m["avg_daily_cig"] = m["avg_daily_cig"].map(cig)
    for c in ("label1", "daily_alcohol_consumption", "average_income", "agsale_pol_bad",
              "agsale_risk_score", "productline_risk_score", "job_historical_riskscore"):
        m[c] = m[c].fillna(0)
    got = _pd(jobs.underwriting_model_table(spark, small_tables))
    want = m[got.columns].dropna()
    assert len(got) == len(want)
    g = got.sort_values(KEY).reset_index(drop=True)
    w = want.sort_values(KEY).reset_index(drop=True)
    for c in got.columns:
        a, b = g[c], w[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-6), c
        else:
            assert (a.astype(str) == b.astype(str)).all(), c


def _model(spark, tables):
    return _pd(jobs.underwriting_model_table(spark, tables))


def _quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_score_summary_matches_pandas(spark, small_tables):
    m = _model(spark, small_tables)
    got = _pd(jobs.score_summary_by_label(spark, small_tables)).set_index("label1")
    for label, g in m.groupby("label1"):
        v = g["agsale_risk_score"].astype(float).tolist()
        row = got.loc[label]
        assert row["rows"] == len(v)
        assert math.isclose(row["mean"], float(np.mean(v)), rel_tol=1e-9)
        if len(v) >= 2:
            assert math.isclose(row["std"], float(np.std(v, ddof=1)), rel_tol=1e-9, abs_tol=1e-12)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert math.isclose(row[name], _quantile(v, p), rel_tol=1e-9, abs_tol=1e-12)
        assert row["min"] == min(v) and row["max"] == max(v)


def test_histogram_matches_pandas(spark, small_tables):
    v = [x for x in _model(spark, small_tables)["agsale_risk_score"].astype(float) if x < 100]
    got = _pd(jobs.feature_histogram(spark, small_tables)).sort_values("bin")
    lo, hi = min(v), max(v)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 10
    want = [0] * 10
    for x in v:
        k = next(k for k in range(10, 0, -1) if x >= lo + (k - 1) * w)
        want[k - 1] += 1
    assert got["rows"].tolist() == want
    assert np.allclose(got["lower"], [lo + k * w for k in range(10)])


def test_box_stats_match_pandas(spark, small_tables):
    m = _model(spark, small_tables)
    got = {(r.slice, r.label1): r for r in _pd(jobs.box_stats(spark, small_tables)).itertuples(index=False)}
    m["slice"] = np.where(m["agsale_risk_score"] <= 30, "le30",
                          np.where(m["agsale_risk_score"] > 100, "gt100", None))
    groups = m[m["slice"].notna()].groupby(["slice", "label1"])
    assert set(got) == set(groups.groups)
    for key, g in groups:
        v = g["agsale_risk_score"].astype(float).tolist()
        q1, med, q3 = (_quantile(v, p) for p in (0.25, 0.5, 0.75))
        iqr = q3 - q1
        wl = min(x for x in v if x >= q1 - 1.5 * iqr)
        wh = max(x for x in v if x <= q3 + 1.5 * iqr)
        r = got[key]
        assert (r.rows, r.whisker_low, r.whisker_high) == (len(v), wl, wh)
        assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
        assert r.outliers == sum(1 for x in v if x < wl or x > wh)


def test_one_hot_positions_match_pandas(spark, small_tables):
    m = _model(spark, small_tables)
    got = _pd(jobs.one_hot_encoding(spark, small_tables))
    train = m[(m["proposal_date"] >= "2017-01-01") & (m["proposal_date"] < "2019-01-01")]
    assert len(got) == 5 * len(m)
    for feature in ("frequence", "is_po", "gender", "married_status", "ym"):
        vocab = sorted(set(train[feature].astype(str)), key=lambda s: s.encode())
        part = got[got["feature"] == feature]
        assert (part["vocabulary_size"] == len(vocab)).all()
        for r in part.itertuples(index=False):
            want = vocab.index(r.value_text) if r.value_text in vocab else None
            assert (r.position if not pd.isna(r.position) else None) == want


def test_time_split_and_decision_confusion_match_pandas(spark, small_tables):
    m = _model(spark, small_tables)
    split = np.where((m["proposal_date"] >= "2017-01-01") & (m["proposal_date"] < "2019-01-01"), "train",
                     np.where((m["proposal_date"] >= "2019-01-01") & (m["proposal_date"] < "2019-06-01"),
                              "test", "other"))
    got = _pd(jobs.time_split_label_balance(spark, small_tables)).set_index("split")
    for name in set(split):
        rows = m[split == name]
        assert got.loc[name, "rows"] == len(rows) and got.loc[name, "positives"] == (rows["label1"] == 1).sum()
    risky = m["uw_decision"].isin(["CA", "PP", "PP1", "PP2", "PP3", "DC", "DC1", "ME/IS"]).astype(int)
    conf = {(r.label, r.prediction): r for r in _pd(jobs.uw_decision_confusion(spark, small_tables))
            .itertuples(index=False)}
    assert len(conf) == 4
    for (lab, pred), r in conf.items():
        assert r.count == ((m["label1"] == lab) & (risky == pred)).sum()
