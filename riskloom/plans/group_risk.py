"""Early-claim rates of groups of lives: by agent, by occupation, by combination of covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.itemsets import frequent_combinations
from riskloom.operators.joins import left_join_on_key
from riskloom.plans import underwriting as uw


def lives_with_early_claims(base: DataFrame, labels: DataFrame) -> DataFrame:
    """``base`` with ``early``: 1 if the life's client had a claim within 24 months of issue."""
    early = uw.early_claimants(labels).withColumn("early", F.lit(1))
    return left_join_on_key(base, early, "client_code").withColumn("early", F.coalesce("early", F.lit(0)))


def shrunken_rates(groups: DataFrame) -> DataFrame:
    """Add ``raw_rate`` and ``steady_rate`` to the ``lives`` and ``early_claimers`` of each ``kind`` and ``group_code``.

    Part of the spread between groups is chance, the more so the smaller they are. The rest is
    estimated from the rates themselves, and every group keeps the share of its distance to the
    average that this explains. Where it can't be estimated, groups get the average.
    """
    n, r, p = F.col("lives"), F.col("raw_rate"), F.col("p")
    rated = groups.withColumn("raw_rate", F.col("early_claimers") / n)
    average = rated.groupBy("kind").agg((F.sum("early_claimers") / F.sum("lives")).alias("p"))
    # One row for each kind in both.
    spread = rated.join(F.broadcast(average), "kind").groupBy("kind", "p").agg(
        F.sum("lives").alias("N"), F.count(F.lit(1)).alias("G"), F.sum(n * r * (1 - r)).alias("within"),
        F.sum(n * (r - p) * (r - p)).alias("between"), F.sum(n.cast("double") * n).alias("squares"))
    chance = F.try_divide("within", F.col("N") - F.col("G"))
    real = F.try_divide(F.col("between") - (F.col("G") - 1) * F.col("chance"), F.col("N") - F.col("squares") / F.col("N"))
    spread = spread.withColumn("chance", chance).withColumn("real", F.when(real > 0, real).otherwise(F.lit(0.0)))
    kept = F.coalesce(F.try_divide(n * F.col("real"), n * F.col("real") + F.col("chance")), F.lit(0.0))
    return rated.join(F.broadcast(spread), "kind").select("kind", "group_code", "lives", "early_claimers", "raw_rate", (kept * r + (1 - kept) * p).alias("steady_rate"))


def steady_group_risk(base: DataFrame, labels: DataFrame, client_jobs: DataFrame) -> DataFrame:
    """Early-claim rates of agents and occupations, with those of small groups drawn towards the average."""
    lives = lives_with_early_claims(base.select("agent_code", "client_code"), labels)
    occupations = uw.client_occupations(client_jobs).withColumnRenamed("client_number", "client_code")
    known = left_join_on_key(lives, occupations, "client_code")
    kinds = F.array(F.struct(F.lit("agent").alias("kind"), F.col("agent_code").cast("string").alias("group_code")),
                    F.struct(F.lit("occupation").alias("kind"), F.coalesce("occupation", F.lit("0")).alias("group_code")))
    groups = (known.select("early", F.inline(kinds)).where(F.col("group_code").isNotNull())
              .groupBy("kind", "group_code").agg(F.count(F.lit(1)).alias("lives"), F.sum("early").alias("early_claimers")))
    return shrunken_rates(groups)


def cover_combination_claims(base: DataFrame, labels: DataFrame, covers: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Combinations of covers that at least ``least_share`` of the lives hold, with their early-claim rates."""
    held = covers.groupBy(*uw.KEY).agg(F.collect_set("component_code").alias("codes"))
    lives = lives_with_early_claims(base.select(*uw.KEY, "client_code"), labels).join(held, uw.KEY).select("codes", "early")
    overall = lives.agg(F.avg("early").alias("overall"))
    found = frequent_combinations(lives, "codes", "early", least_share)
    rate = F.col("positives") / F.col("holders")
    return found.join(F.broadcast(overall)).select(  # one row
        F.array_join("combination", ",").alias("combination"), F.size("combination").alias("n_codes"), F.col("holders").alias("lives"),
        F.col("positives").alias("early_claimers"), rate.alias("early_rate"), F.try_divide(rate, F.col("overall")).alias("lift"))
