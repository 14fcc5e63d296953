"""The underwriting model table: one cleaned feature row per insured life, with its label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import integer_text
from riskloom.operators.reuse import reuse
from riskloom.plans import lapse
from riskloom.plans import underwriting as uw

KEY = uw.KEY

MODEL_TYPES = {
    "proposal_number": "bigint", "life_seq": "bigint", "proposal_date": "timestamp_ntz", "uw_decision": "string",
    "label1": "int", "frequence": "int", "total_premium": "double", "ape": "double", "height": "double",
    "weight": "double", "average_income": "double", "gender": "string", "married_status": "string", "is_po": "int",
    "ym": "int", "total_sa": "double", "daily_alcohol_consumption": "double", "l12m_smoked": "int",
    "avg_daily_cig": "int", "impairments_count": "bigint", "attended_age": "bigint", "bmi": "double",
    "ds_ps_ismedci": "int", "agsale_pol_bad": "double", "agsale_risk_score": "bigint", "manually_uab": "double",
    "productline_risk_score": "bigint", "job_historical_riskscore": "bigint"}
MODEL_COLUMNS = list(MODEL_TYPES)

# Marital status texts that mean the status is not known.
UNKNOWN_MARITAL = ("", " ", "U", "DD")

# Features set to 0 when missing before the final null drop.
ZERO_FILLED = ("label1", "daily_alcohol_consumption", "average_income", "agsale_pol_bad",
               "agsale_risk_score", "productline_risk_score", "job_historical_riskscore")


@dataclass
class UnderwritingInputs:
    """The raw tables the underwriting features read."""
    proposals: DataFrame
    lives: DataFrame
    applicants: DataFrame
    components: DataFrame
    answers: DataFrame
    claims: DataFrame
    policies: DataFrame
    coverages: DataFrame
    client_jobs: DataFrame
    decision_outcomes: DataFrame
    product_codes: DataFrame
    term_factors: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "UnderwritingInputs":
        return cls(**{name: tables[name] for name in cls.__dataclass_fields__})


def raw_features(inp: UnderwritingInputs, months: Sequence[int] | None = None) -> DataFrame:
    """Every model-table feature per kept life, before cleaning (nulls as the features give them).

    With ``months`` (yyyyMM) only lives proposed then get features; the histories behind them stay whole.
    """
    base = reuse(uw.proposal_life_base(inp.proposals, inp.lives, inp.applicants, months))
    labels = reuse(uw.claim_labels(inp.claims, inp.policies))
    client = (uw.client_claim_labels(labels).select(F.col("la_num").alias("client_code"), "label1"))
    curve = uw.factor_curve_extension(inp.term_factors)
    flat = uw.factor_alias_expansion(inp.product_codes)
    covers = reuse(uw.life_covers(uw.component_rows(base, inp.components, inp.product_codes), curve, flat))
    # Only claims look up what their clients hold.
    baskets = lapse.client_coverage_baskets(inp.coverages, labels.select(F.col("la_num").alias("lifcnum")).distinct())

    # Every feature is a narrow frame keyed on the life, so the wide row is shuffled
    # once on that key and keeps its partitioning through the whole chain of joins.
    # Features that are grouped by life come as they are, without the lives that lack them.
    feats = [
        base.select(*KEY, "client_code").join(client, "client_code", "inner").select(*KEY, "label1"),
        uw.total_sum_assured(base, inp.components),
        uw.answer_features(inp.answers).withColumnRenamed("client_id", "life_seq"),
        covers.select(*KEY, "ds_ps_ismedci", "manually_uab"),
        uw.agent_features(base, inp.policies, uw.agent_month_claims(base, labels)),
        uw.basket_risk(base.select(*KEY, "ym").join(covers.select(*KEY, "basket"), KEY, "left"), labels, baskets)
        .select(*KEY, "productline_risk_score"),
        uw.occupation_risk(base, labels, inp.client_jobs).select(*KEY, "job_historical_riskscore"),
    ]
    j = uw.with_body_build(base)
    for f in feats:
        j = j.join(f, KEY, "left")
    return j.withColumn("impairments_count", F.coalesce("impairments_count", F.lit(0)).cast("bigint"))


def clean_features(raw: DataFrame) -> DataFrame:
    """Model-table cleaning: defaults, recodes and zero fills; rows holding a null remain."""
    ms = F.col("married_status")
    cleaned = raw.select(
        "proposal_number", "life_seq", "proposal_date",
        F.coalesce("uw_decision", F.lit("xpress")).alias("uw_decision"),
        F.col("label1").cast("int").alias("label1"), "frequence", "total_premium", "ape", "height",
        "weight", "average_income", "gender",
        F.when(ms.isNull() | ms.isin(*UNKNOWN_MARITAL), F.lit("unknown")).otherwise(ms).alias("married_status"),
        "is_po", "ym", "total_sa", "daily_alcohol_consumption",
        F.when(F.col("l12m_smoked") == "Yes", F.lit(1)).otherwise(F.lit(0)).cast("int").alias("l12m_smoked"),
        F.coalesce(integer_text("avg_daily_cig", "int"), F.lit(0)).alias("avg_daily_cig"),
        F.col("impairments_count").cast("bigint"), F.col("attended_age").cast("bigint"), "bmi",
        F.col("ds_ps_ismedci").cast("int"), "agsale_pol_bad",
        F.col("agsale_risk_score").cast("bigint"), "manually_uab",
        F.col("productline_risk_score").cast("bigint"), F.col("job_historical_riskscore").cast("bigint"))
    fills = {c: 0 for c in ZERO_FILLED}
    return cleaned.na.fill(fills).select(*MODEL_COLUMNS)


def model_features_before_drop(inp: UnderwritingInputs, months: Sequence[int] | None = None) -> DataFrame:
    return clean_features(raw_features(inp, months))


def underwriting_model_table(inp: UnderwritingInputs, months: Sequence[int] | None = None) -> DataFrame:
    """One cleaned feature row per insured life; rows still holding a null are dropped."""
    return model_features_before_drop(inp, months).na.drop(how="any")
