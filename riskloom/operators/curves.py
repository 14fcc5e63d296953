"""Least-squares cubic fit by aggregated power sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CubicFit:
    """y = c0 + c1 u + c2 u^2 + c3 u^3 with u = (x - center) / scale."""
    center: float
    scale: float
    coefficients: tuple[float, float, float, float]


def _solve(matrix: list[list[float]], rhs: list[float]) -> list[float]:
    """Gaussian elimination with partial pivoting for a small dense system."""
    n = len(rhs)
    a = [row[:] + [rhs[i]] for i, row in enumerate(matrix)]
    for col in range(n):
        pivot = max(range(col, n), key=lambda r: abs(a[r][col]))
        if abs(a[pivot][col]) < 1e-300:
            raise ValueError("singular normal equations")
        a[col], a[pivot] = a[pivot], a[col]
        for r in range(col + 1, n):
            f = a[r][col] / a[col][col]
            for c in range(col, n + 1):
                a[r][c] -= f * a[col][c]
    x = [0.0] * n
    for r in range(n - 1, -1, -1):
        x[r] = (a[r][n] - sum(a[r][c] * x[c] for c in range(r + 1, n))) / a[r][r]
    return x


def cubic_fit(df: DataFrame, x: str, ys: Sequence[str]) -> dict[str, CubicFit]:
    """Ordinary least-squares cubic of each ``ys`` column on ``x``.

    Two aggregations: the range of ``x``, then power sums of the centred and scaled
    variable. Centring keeps the 4 x 4 normal equations well conditioned. Needs at
    least four distinct ``x`` values.
    """
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                    F.count_distinct(x).alias("distinct")).first()
    if bounds is None or bounds["distinct"] is None or bounds["distinct"] < 4:
        raise ValueError("a cubic fit needs at least four distinct terms")
    center = (float(bounds["lo"]) + float(bounds["hi"])) / 2.0
    scale = (float(bounds["hi"]) - float(bounds["lo"])) / 2.0 or 1.0
    u = (F.col(x).cast("double") - F.lit(center)) / F.lit(scale)
    aggs = [F.sum(F.pow(u, k)).alias(f"s{k}") for k in range(7)]
    for y in ys:
        aggs += [F.sum(F.col(y) * F.pow(u, k)).alias(f"{y}_t{k}") for k in range(4)]
    sums = df.agg(*aggs).first()
    gram = [[float(sums[f"s{i + j}"]) for j in range(4)] for i in range(4)]
    fits = {}
    for y in ys:
        rhs = [float(sums[f"{y}_t{k}"]) for k in range(4)]
        fits[y] = CubicFit(center, scale, tuple(_solve(gram, rhs)))
    return fits


def cubic_predict(fit: CubicFit, x: str | Column) -> Column:
    """Column expression of the fitted cubic at ``x`` (Horner form)."""
    xc = F.col(x) if isinstance(x, str) else x
    u = (xc.cast("double") - F.lit(fit.center)) / F.lit(fit.scale)
    c0, c1, c2, c3 = fit.coefficients
    return F.lit(c0) + u * (F.lit(c1) + u * (F.lit(c2) + u * F.lit(c3)))
