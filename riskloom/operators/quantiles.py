"""Exact per-group quantiles by linear interpolation, computed from distributed ranks.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory;
these helpers rank the rows instead (range-partitioned, see
:func:`riskloom.operators.ranking.exact_positions`) and pick the values at the
interpolation positions with one more aggregation, so no group is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import exact_positions


def group_positions(df: DataFrame, groups: Sequence[str], value: str, tiebreak: Sequence[str] = ()
                    ) -> DataFrame:
    """Rows with ``_idx`` = 0-based position of ``value`` within its group and ``_n`` = group size.

    ``tiebreak`` columns split runs of equal values across ranges, so one very common
    value does not land in a single task.
    """
    return exact_positions(df.where(F.col(value).isNotNull()), [value, *tiebreak], position="_idx", total="_n",
                           groups=groups)


def quantile_aggs(value: str, probs: dict[str, float]) -> list:
    """Aggregates over :func:`group_positions` rows giving each named quantile."""
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.max(F.when(F.col("_idx") == lo, F.col(value).cast("double")))
        v_hi = F.max(F.when(F.col("_idx") == hi, F.col(value).cast("double")))
        frac = F.max(pos - lo)
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return aggs


def summary_with_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                           probs: dict[str, float], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, mean, sample std (null under 2 rows), min, the quantiles and max."""
    ranked = group_positions(df, groups, value, tiebreak)
    v = F.col(value).cast("double")
    return ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(v).alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"), *quantile_aggs(value, probs), F.max(v).alias("max"))
