"""Ten-row gains and auto-accept report over ranked deciles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decile_report(ranked: DataFrame, label: str = "label", score: str = "score",
                  decile: str = "decile") -> DataFrame:
    """Per decile: counts, risk rates, share of risk covered and risk left if auto-accepted.

    ``ranked`` has one row per scored entity with a 0/1 ``label``, its ``score`` and
    ``decile`` 1..10 (10 riskiest). One aggregation reduces it to ten rows; the running
    shares are windows over those ten rows only. Rows come out from decile 10 to 1.
    """
    per = (ranked.groupBy(F.col(decile).alias("decile"))
           .agg(F.count_if(F.col(label) == 0).alias("n_neg"),
                F.count_if(F.col(label) == 1).alias("n_pos"),
                F.count(F.lit(1)).alias("total"),
                F.min(F.col(score)).cast("double").alias("proba_min"),
                F.max(F.col(score)).cast("double").alias("proba_max")))
    whole = Window.partitionBy(F.lit(0))
    riskier = whole.orderBy(F.col("decile").desc()).rowsBetween(Window.unboundedPreceding, 0)
    safer = whole.orderBy(F.col("decile").asc()).rowsBetween(Window.unboundedPreceding, 0)
    out = per.select(
        "decile", "n_neg", "n_pos", "total",
        F.try_divide(F.sum("n_pos").over(riskier), F.sum("total").over(riskier)).alias("cs_risk_rate"),
        F.concat((F.col("decile") * 10).cast("string"), F.lit("%")).alias("target_xpress_rate"),
        F.try_divide(F.sum("n_pos").over(safer), F.sum("total").over(safer)).alias("risk_if_xpress"),
        F.try_divide(F.sum("n_pos").over(riskier), F.sum("n_pos").over(whole)).alias("pct_risk_covered"),
        F.try_divide(F.col("n_pos"), F.col("total")).alias("decile_riskrate"),
        "proba_min", "proba_max")
    return out.select(F.col("decile").cast("int"), "n_neg", "n_pos", "total",
                      *[F.col(c).cast("double") for c in
                        ("cs_risk_rate",)], "target_xpress_rate",
                      *[F.col(c).cast("double") for c in
                        ("risk_if_xpress", "pct_risk_covered", "decile_riskrate",
                         "proba_min", "proba_max")]).orderBy(F.col("decile").desc())


def risk_intervals(report: DataFrame, draws: int = 20_000, within: tuple[float, float] = (0.05, 0.95), seed: int = 2019) -> DataFrame:
    """How far ``risk_if_xpress`` of a decile report could differ if other rows had been tested.

    The tested rows are drawn anew ``draws`` times, with replacement. As a row keeps its decile and
    label, a draw only changes how many rows there are of each, so the report's counts are all that
    is drawn from, and the result depends on nothing else.
    """
    rows = sorted(report.select("decile", "n_pos", "total").collect())
    positives, total = np.array([r["n_pos"] for r in rows], np.int64), np.array([r["total"] for r in rows], np.int64)
    cells = np.concatenate([positives, total - positives])
    drawn = np.random.default_rng(seed).multinomial(cells.sum(), cells / cells.sum(), size=draws)
    hits = drawn[:, :len(rows)].cumsum(axis=1)
    accepted = hits + drawn[:, len(rows):].cumsum(axis=1)
    # A draw may leave the safest deciles without rows; it says nothing about them.
    rates = np.where(accepted > 0, hits / np.maximum(accepted, 1), np.nan)
    low, high = np.nanquantile(rates, within, axis=0)
    out = [(int(r["decile"]), int(n), int(p), float(p / n), float(a), float(b))
           for r, n, p, a, b in zip(rows, total.cumsum(), positives.cumsum(), low, high)]
    return report.sparkSession.createDataFrame(out, "decile int, accepted bigint, positives bigint, risk_if_xpress double, low double, high double")
