"""Frequent combinations of items, counted with a label, by growing them one item at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.reuse import reuse


def frequent_combinations(baskets: DataFrame, items: str, label: str, least_share: float) -> DataFrame:
    """``combination`` (sorted items), ``holders`` and ``positives`` for what at least ``least_share`` of the baskets hold.

    ``items`` are distinct within a basket, ``label`` is 0 or 1. Equal baskets are counted together
    first. A combination can only be frequent if it is without its last item, so each round extends
    the frequent ones by one later item of the baskets that hold them, until none is frequent.
    """
    counted = baskets.groupBy(F.array_sort(items).alias("rest")).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("p"))
    grown = reuse(counted.withColumn("combination", F.array().cast(baskets.schema[items].dataType)))
    total = grown.agg(F.sum("n")).first()[0] or 0
    found = grown.select("combination", F.col("n").alias("holders"), F.col("p").alias("positives")).limit(0)
    while True:
        extended = grown.select("combination", "rest", "n", "p", F.posexplode("rest").alias("at", "item")).select(
            F.array_append("combination", F.col("item")).alias("combination"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n", "p")
        frequent = reuse(extended.groupBy("combination").agg(F.sum("n").alias("holders"), F.sum("p").alias("positives"))
                         .where(F.col("holders") / F.lit(float(total or 1)) >= least_share))
        if frequent.isEmpty():
            return found
        found = found.union(frequent)
        grown = reuse(extended.join(frequent, "combination", "left_semi"))
