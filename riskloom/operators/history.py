"""Prior-history join: each requested (group, month) gets its group's totals over strictly earlier months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_totals(events: DataFrame, group: str, month: str, measures: dict[str, str]) -> DataFrame:
    """One row per (group, month) with ``rows`` and the sum of each measure column.

    ``measures`` maps output name to input column. Events with a null group are dropped.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.sum(src), F.lit(0)).alias(name) for name, src in measures.items()]
    return events.where(F.col(group).isNotNull()).groupBy(group, month).agg(*aggs)


def prior_totals(totals: DataFrame, requests: DataFrame, group: str, month: str,
                 measures: Sequence[str]) -> DataFrame:
    """Totals over strictly earlier months for each requested (group, month) pair.

    ``totals`` has one row per (group, month) with ``rows`` and the measure columns, as
    from :func:`monthly_totals`; ``requests`` holds the (group, month) pairs to answer.
    Returns one row per distinct pair of either input with ``prior_rows`` and
    ``prior_<measure>`` (0 when nothing came before).

    Written as a union and a running window, not an inequality join: after the
    aggregation a group has at most one row per month, so each window partition is
    bounded by the number of months however hot the group is.
    """
    zero = {m: F.lit(0).cast("bigint") for m in measures}
    asked = (requests.select(group, month).where(F.col(group).isNotNull()).distinct()
             .withColumns({"rows": F.lit(0).cast("bigint"), **zero}))
    have = totals.select(group, month, F.col("rows").cast("bigint").alias("rows"),
                         *[F.col(m).cast("bigint").alias(m) for m in measures])
    merged = (have.unionByName(asked).groupBy(group, month)
                  .agg(F.sum("rows").alias("rows"), *[F.sum(m).alias(m) for m in measures]))
    earlier = (Window.partitionBy(group).orderBy(month)
               .rowsBetween(Window.unboundedPreceding, -1))
    out = merged.withColumn("prior_rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    for m in measures:
        out = out.withColumn(f"prior_{m}", F.coalesce(F.sum(m).over(earlier), F.lit(0)))
    return out
