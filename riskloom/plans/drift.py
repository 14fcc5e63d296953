"""How far the model's features have moved from the window that the forest was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import placed_in_ranges
from riskloom.plans.modelling import NUMERIC, training_rows
from riskloom.plans.reports import TEST_WINDOW

CATEGORIES = ["frequence", "is_po", "gender", "married_status"]
BASE = 0


def long_counts(model: DataFrame, features: list[str], kind: str) -> DataFrame:
    """``rows`` per ``feature``, ``value`` and ``ym``, which is ``BASE`` for the training window.

    Values are counted before anything else happens, so a very common one is a single row per month.
    """
    recent = model.where(F.col("proposal_date") >= F.lit(f"{TEST_WINDOW[0]} 00:00:00").cast("timestamp_ntz"))
    rows = training_rows(model).withColumn("ym", F.lit(BASE)).unionByName(recent)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features]))
    return rows.select("ym", pairs.alias("kv")).groupBy("ym", "kv.feature", "kv.value").agg(F.count("*").alias("rows"))


def numeric_distance(counts: DataFrame) -> DataFrame:
    """Greatest difference between the two cumulative distributions (Kolmogorov-Smirnov) per month and feature.

    Between two values of a month its distribution stands still while the other only rises, so it
    suffices to look at, and just below, the month's own values. The values are range-partitioned;
    running counts within a range start from what the ranges before it hold.
    """
    # A value's counts, one per month, must stay in one range.
    placed = placed_in_ranges(counts, ["feature", "value"])
    sums = placed.groupBy("feature", "ym", "_range").agg(F.sum("rows").alias("held"))
    whole = Window.partitionBy("feature", "ym")
    # A month needs the training window's start in its own ranges, which may lie between those the window has rows in.
    base = sums.where(F.col("ym") == BASE).select("feature", F.col("_range").alias("base_range"), F.col("held").alias("base_held"))
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    months = sums.where(F.col("ym") != BASE).select(
        "feature", "ym", "_range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"), F.sum("held").over(whole).alias("total"))
    starts = months.join(base, "feature").groupBy("feature", "ym", "_range", "start", "total").agg(
        F.coalesce(F.sum(F.when(F.col("base_range") < F.col("_range"), F.col("base_held"))), F.lit(0)).alias("base_start"),
        F.sum("base_held").alias("base_total"))

    upto = Window.partitionBy("_range", "feature").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at = Window.partitionBy("_range", "feature", "value")
    in_base = F.when(F.col("ym") == BASE, F.col("rows")).otherwise(0)
    own = Window.partitionBy("_range", "feature", "ym").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.select("_range", "feature", "ym", "value", "rows", F.sum(in_base).over(upto).alias("base_upto"),
                            F.sum(in_base).over(at).alias("base_here"), F.sum("rows").over(own).alias("upto"))
    base_upto, upto_ = F.col("base_start") + F.col("base_upto"), F.col("start") + F.col("upto")
    there = F.abs(base_upto / F.col("base_total") - upto_ / F.col("total"))
    below = F.abs((base_upto - F.col("base_here")) / F.col("base_total") - (upto_ - F.col("rows")) / F.col("total"))
    return (running.join(starts, ["_range", "feature", "ym"]).groupBy("ym", "feature")
            .agg(F.max("total").alias("rows"), F.max(F.greatest(there, below)).alias("distance")))


def category_distance(counts: DataFrame) -> DataFrame:
    """Half the sum of the differences between the shares of every value (total variation) per month and feature.

    Added up in whole numbers, so that equal distributions give exactly 0 and disjoint ones exactly 1.
    """
    wide = F.col("rows").cast("decimal(19,0)")
    base = counts.where(F.col("ym") == BASE).select("feature", "value", wide.alias("b"))
    month = counts.where(F.col("ym") != BASE).select("ym", "feature", "value", wide.alias("m"))
    base_total = base.groupBy("feature").agg(F.sum("b").cast("decimal(19,0)").alias("base_total"))
    total = month.groupBy("ym", "feature").agg(F.sum("m").cast("decimal(19,0)").alias("total"))
    both = month.join(base, ["feature", "value"], "left").fillna(0, ["b"]).join(total, ["ym", "feature"]).join(base_total, "feature")
    apart = F.sum(F.abs(F.col("b") * F.col("total") - F.col("m") * F.col("base_total")))
    # Values that the month lacks differ by their whole share.
    summed = both.groupBy("ym", "feature", "total", "base_total").agg(apart.alias("apart"), F.sum("b").alias("met"))
    whole = F.col("base_total").cast("double") * F.col("total").cast("double")
    missing = (F.col("base_total") - F.col("met")) * F.col("total")
    return summed.select("ym", "feature", F.col("total").cast("long").alias("rows"),
                         ((F.col("apart") + missing).cast("double") / (2 * whole)).alias("distance"))


def feature_drift_report(model: DataFrame) -> DataFrame:
    """Per proposal month since the training window and per feature: its rows and how far, from 0 to 1, it has moved."""
    numbers = numeric_distance(long_counts(model, NUMERIC, "double"))
    return numbers.unionByName(category_distance(long_counts(model, CATEGORIES, "string"))).select("ym", "feature", "rows", "distance")
