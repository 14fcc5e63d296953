"""Reports over proposals, claims and the model table: volumes, curves, audits and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import elapsed_average_months, month_key
from riskloom.operators.quantiles import group_positions, quantile_aggs, summary_with_quantiles
from riskloom.plans import underwriting as uw
from riskloom.sources.partitions import next_month
from riskloom.sources.schemas import FILLED

KEY = uw.KEY

TRAIN_WINDOW = ("2017-01-01", "2019-01-01")
TEST_WINDOW = ("2019-01-01", "2019-06-01")


def in_window(ts: str, window: tuple[str, str]):
    lo, hi = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in window)
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def window_months(*windows: tuple[str, str]) -> list[int]:
    """The months (yyyyMM) that any of the windows touches."""
    months = set()
    for first, end in windows:
        month = int(first[:4]) * 100 + int(first[5:7])
        while f"{month // 100:04}-{month % 100:02}-01" < end:
            months.add(month)
            month = next_month(month)
    return sorted(months)


def office_month_volume(versions: DataFrame) -> DataFrame:
    """New-business volume per cleaned office code and proposal month."""
    return (versions.groupBy(F.upper(F.trim("office_code")).alias("office"),
                             month_key("proposal_date").alias("ym"))
            .agg(F.count(F.lit(1)).alias("proposals"), F.sum("total_premium").alias("total_premium"),
                 F.sum("ape").alias("ape")))


def early_claim_curve(labels: DataFrame, policies: DataFrame, horizon: int = 24) -> DataFrame:
    """Claims by issue month and whole months since issue (0..horizon), with running totals."""
    md = F.col("month_diff")
    c = (labels.where(F.col("issue_date").isNotNull() & (md == F.floor(md)) & md.between(0, horizon))
         .groupBy(month_key("issue_date").alias("issue_ym"), md.cast("int").alias("month_diff"))
         .agg(F.count(F.lit(1)).alias("claim_rows"),
              F.count_if(F.col("ds_claimtype") == "medci").alias("medci_rows")))
    upto = Window.partitionBy("issue_ym").orderBy("month_diff").rowsBetween(Window.unboundedPreceding, 0)
    issued = (policies.where(F.col("issue_date").isNotNull())
              .groupBy(month_key("issue_date").alias("issue_ym")).agg(F.count(F.lit(1)).alias("policies_issued")))
    return (c.withColumn("cum_claim_rows", F.sum("claim_rows").over(upto))
            .join(issued, "issue_ym", "left")
            .select("issue_ym", "month_diff", "claim_rows", "medci_rows", "cum_claim_rows",
                    F.coalesce("policies_issued", F.lit(0)).alias("policies_issued")))


def claim_month_diff_audit(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose supplied months since issue differ from the months computed from the dates."""
    c = claims.where(F.col("polno").isNotNull() & F.col("eventdate").isNotNull()
                     & F.col("month_diff").isNotNull())
    p = policies.select(F.col("policyid").alias("polno"), "issue_date").where(F.col("issue_date").isNotNull())
    j = c.join(p, "polno", "inner").withColumn("computed", elapsed_average_months("issue_date", "eventdate"))
    return (j.where(F.col("computed") != F.col("month_diff"))
            .select("polno", "la_num", "eventdate", "issue_date", "month_diff",
                    F.col("computed").cast("bigint"),
                    (F.col("month_diff") - F.col("computed")).alias("difference")))


def text_key_collision_audit(base: DataFrame) -> DataFrame:
    """Lives whose run-together text key (proposal number then life sequence) is shared."""
    keyed = base.select(*KEY, F.concat(F.col("proposal_number").cast("string"),
                                       F.col("life_seq").cast("string")).alias("text_key"))
    shared = (keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("lives_sharing"))
              .where(F.col("lives_sharing") > 1))
    return keyed.join(shared, "text_key", "inner").select(*KEY, "text_key", "lives_sharing")


def decision_outcome_claim_rates(base: DataFrame, labels: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Early-claim rate of lives per latest decision-engine outcome (null outcome is its own group)."""
    client = uw.client_claim_labels(labels).select(F.col("la_num").alias("client_code"), "label1")
    j = (base.select(*KEY, "client_code").join(uw.latest_decision_outcome(outcomes), KEY, "left")
         .join(client, "client_code", "left"))
    return (j.groupBy("p3_decision")
            .agg(F.count(F.lit(1)).alias("lives"), F.count_if(F.col("label1") == 1).alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("lives")))


def agent_month_profile(base: DataFrame, labels: DataFrame, policies: DataFrame) -> DataFrame:
    """Per (agent, proposal month): proposals, lives, early claimers, quality and claim figures."""
    flags = uw.underwriting_flags(base, labels).select(*KEY, "earlyclaim")
    b = base.where(F.col("agent_code").isNotNull()).select(*KEY, "agent_code", "ym").join(flags, KEY, "left")
    g = (b.groupBy("agent_code", "ym")
         .agg(F.count_distinct("proposal_number").alias("proposals"), F.count(F.lit(1)).alias("lives"),
              F.count_if(F.col("earlyclaim") == 1).alias("early_claimers")))
    quality = uw.agent_month_policy_quality(policies)
    claims = uw.agent_month_claims(base, labels)
    return (g.join(quality, ["agent_code", "ym"], "left").join(claims, ["agent_code", "ym"], "left")
            .select("agent_code", "ym", "proposals", "lives", "early_claimers", "agsale_pol_bad",
                    F.col("claims").cast("bigint")))


# ---------------------------------------------------------------- model-table reports


def split_name(ts: str = "proposal_date"):
    return (F.when(in_window(ts, TRAIN_WINDOW), "train").when(in_window(ts, TEST_WINDOW), "test")
            .otherwise("other"))


def time_split_label_balance(model: DataFrame) -> DataFrame:
    """Rows and label1 positives of the training, test and other windows."""
    return (model.groupBy(split_name().alias("split"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label1") == 1).alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("rows")))


def binary_confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts and shares of the four (label, prediction) cells, all four even when empty.

    One global aggregation of conditional counts, exploded into four rows: no join.
    """
    cells = [(lab, pred) for lab in (0, 1) for pred in (0, 1)]
    aggs = [F.count_if((F.col(label) == lab) & (F.col(prediction) == pred)).alias(f"c{lab}{pred}")
            for lab, pred in cells]
    counts = df.agg(*aggs)

    def cell(lab, pred):
        c = F.col(f"c{lab}{pred}")
        by_true = F.col(f"c{lab}0") + F.col(f"c{lab}1")
        by_pred = F.col(f"c0{pred}") + F.col(f"c1{pred}")
        return F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), c.alias("count"),
                        F.try_divide(c, by_true).cast("double").alias("share_of_true"),
                        F.try_divide(c, by_pred).cast("double").alias("share_of_pred"))

    return counts.select(F.explode(F.array(*[cell(lab, pred) for lab, pred in cells])).alias("cell")) \
                 .select("cell.*")


def uw_decision_confusion(model: DataFrame) -> DataFrame:
    """Risky manual decisions (prediction) against the early-claim label."""
    m = model.select(F.col("label1").alias("label"),
                     F.col("uw_decision").isin(*uw.RISKY_UW_DECISIONS).cast("int").alias("prediction"))
    return binary_confusion(m, "label", "prediction")


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def score_summary(df: DataFrame, group: str, value: str, tiebreak: Sequence[str] = KEY) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ``value`` per ``group``."""
    s = summary_with_quantiles(df, [group], value, QUARTILES, tiebreak)
    return s.select(group, "rows", "mean", "std", "min", "q25", "median", "q75", "max")


def feature_histogram(model: DataFrame, value: str = "agsale_risk_score", below: float = 100.0,
                      bins: int = 10) -> DataFrame:
    """Equal-width bins of ``value`` below ``below``, the last bin closed; all bins even when empty.

    The two bounds are collected (small metadata); values are then binned by literal
    edges in one aggregation. A value sits in the bin whose [lower, upper) holds it.
    """
    spark = model.sparkSession
    v = model.where(F.col(value) < below).select(F.col(value).cast("double").alias("v"))
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, lower double, upper double, rows bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    lowers = [lo + (k - 1) * w for k in range(1, bins + 1)]
    bin_of = F.lit(1)
    for k in range(2, bins + 1):
        bin_of = F.when(F.col("v") >= F.lit(lowers[k - 1]), F.lit(k)).otherwise(bin_of)
    counted = v.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = spark.createDataFrame(
        [(k, lowers[k - 1], hi if k == bins else lo + k * w) for k in range(1, bins + 1)],
        "bin int, lower double, upper double")
    return (edges.join(counted, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def box_stats(model: DataFrame, value: str = "agsale_risk_score", low: float = 30.0, high: float = 100.0
              ) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per (slice, label1) for low and very high values."""
    v = F.col(value)
    rows = (model.where(v.isNotNull() & ((v <= low) | (v > high)))
            .select(*KEY, "label1", v.cast("double").alias("v"),
                    F.when(v <= low, "le30").otherwise("gt100").alias("slice")))
    ranked = group_positions(rows, ["slice", "label1"], "v", KEY)
    quart = ranked.groupBy("slice", "label1").agg(
        F.count(F.lit(1)).alias("rows"), *quantile_aggs("v", {"q1": 0.25, "median": 0.5, "q3": 0.75}))
    # Two slices by two labels: these tables have four rows, and no group's rows need to meet for the joins.
    quart = F.broadcast(quart.withColumn("iqr", F.col("q3") - F.col("q1")))
    j = rows.join(quart, ["slice", "label1"], "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = j.groupBy("slice", "label1").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"))
    k = j.join(F.broadcast(whiskers), ["slice", "label1"], "inner")
    outliers = k.groupBy("slice", "label1").agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("outliers"))
    return (quart.join(whiskers, ["slice", "label1"]).join(outliers, ["slice", "label1"])
            .select("slice", "label1", "rows", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                    "outliers"))


def score_quartiles_approx(model: DataFrame, value: str = "total_sa", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per label1 (rank error about 1/accuracy), exact row counts."""
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (model.where(F.col(value).isNotNull()).groupBy("label1")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("label1", "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and non-null count of every column: one aggregation, unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], df.columns, "column_name", "non_null")
    return long.select("column_name", F.col("__rows").alias("rows"), "non_null")


def input_null_profile(tables) -> DataFrame:
    """Rows and non-null counts per column of every input table; fails on a broken non-null promise."""
    parts = []
    for name in FILLED:
        prof = null_profile(tables[name]).withColumn("table_name", F.lit(name))
        promised = F.col("column_name").isin(*FILLED[name])
        checked = F.when(promised & (F.col("non_null") < F.col("rows")),
                         F.raise_error(F.concat(F.lit(f"{name}."), F.col("column_name"),
                                                F.lit(" holds nulls but is promised non-null"))).cast("bigint")
                         ).otherwise(F.col("non_null"))
        parts.append(prof.select("table_name", "column_name", "rows", checked.alias("non_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
