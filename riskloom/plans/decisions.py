"""Legacy decision-engine outcomes, legacy policy decision flags and medical-request flags.

These read extracts that come from outside the new-business tables (the old
decision engine's per-proposal records, the policy administration system's express
decision records and medical examination requests); each function takes the extract
as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import digits_value, flag, zero_pad
from riskloom.operators.latest import latest_per_key
from riskloom.operators.reuse import reuse
from riskloom.plans import underwriting as uw

# Express decision codes of the legacy policy system that mark a rated or excluded case.
LEGACY_RATED_CODES = ("RAT", "EAL", "RHS", "REX", "RER", "RCI")

# Outcome words looked for in the joined legacy decision text.
LEGACY_OUTCOME_WORDS = {"xpress": "Standard", "refer": "Refer", "decline": "Decline"}


def client_number_columns(decisions: DataFrame) -> list[str]:
    """The repeating client-number columns (name contains ``client_num``, last character = life)."""
    return [c for c in decisions.columns if "client_num" in c]


def legacy_decision_outcomes(decisions: DataFrame, client_columns: Sequence[str] | None = None) -> DataFrame:
    """Old decision-engine result per (proposal, life, decision date), with outcome flags.

    Keeps the latest record per (proposal_num, decision_code). The client-number columns
    are unpivoted (blank slots dropped); the life number is the column name's last
    character. Decision texts of a life (first character of the decision code) are
    joined with commas in decision-date order and matched to the unpivoted clients.
    """
    cols = list(client_columns or client_number_columns(decisions))
    latest = latest_per_key(decisions, ["proposal_num", "decision_code"],
                            [F.col("underwriten_date").desc_nulls_last()])
    clients = (latest.select("proposal_num", "underwriten_date", *cols).distinct()
               .unpivot(["proposal_num", "underwriten_date"], cols, "slot", "client")
               .where(F.col("client").isNotNull() & (F.col("client") != " "))
               .withColumn("life_seq", F.substring("slot", -1, 1).try_cast("bigint")))
    texts = (latest.where(F.col("decision_data").isNotNull())
             .withColumn("life_seq", F.substring("decision_code", 1, 1).try_cast("bigint"))
             .groupBy("proposal_num", "life_seq")
             .agg(F.array_sort(F.collect_list(F.struct("underwriten_date", "decision_code", "decision_data")))
                  .alias("_texts")))
    joined = F.array_join(F.transform("_texts", lambda x: x["decision_data"]), ",")
    j = clients.join(texts, ["proposal_num", "life_seq"], "inner")
    result = F.regexp_replace(joined, r"^\s+|\s+$", "")
    return j.select(
        "proposal_num", "life_seq", F.col("underwriten_date").alias("decision_date"),
        zero_pad("client", 8).alias("client_code"), result.alias("old_decisionengine_result"),
        *[flag(result.contains(word)).alias(f"old_decisionengine_{name}")
          for name, word in LEGACY_OUTCOME_WORDS.items()])


def legacy_decision_flag(records: DataFrame) -> DataFrame:
    """``old_decisionengine_uwdec`` = 1 for legacy policy decisions with a rated or excluded code."""
    return records.withColumn("old_decisionengine_uwdec", flag(F.col("xpressdcs").isin(*LEGACY_RATED_CODES)))


def medical_request_flag(base: DataFrame, requests: DataFrame) -> DataFrame:
    """``me_requested`` = 1 for lives with a medical request whose status is not Inactive (null counts)."""
    active = (requests.where(~F.col("status").eqNullSafe("Inactive")).where(F.col("la_info_id").isNotNull())
              .select("la_info_id").distinct().withColumn("_active", F.lit(1)))
    return (base.select("proposal_number", "life_seq", "la_info_id").join(active, "la_info_id", "left")
            .select("proposal_number", "life_seq", F.coalesce("_active", F.lit(0)).cast("int").alias("me_requested")))


def decision_engine_migration(base: DataFrame, old: DataFrame, outcomes: DataFrame, labels: DataFrame,
                              requests: DataFrame) -> DataFrame:
    """Lives that both decision engines judged, by what each decided, with their early claims.

    ``old`` holds the legacy outcomes of :func:`legacy_decision_outcomes`. A life counts once,
    however many records either engine has of it; lives without claims count as claim-free.
    """
    flags = {name: f"old_{name}" for name in LEGACY_OUTCOME_WORDS}
    judged = (old.groupBy(F.col("proposal_num").alias("proposal_number"), "life_seq")
              .agg(*[F.max(f"old_decisionengine_{name}").alias(column) for name, column in flags.items()]))
    client = uw.client_claim_labels(labels).select(F.col("la_num").alias("client_code"), "label1")
    lives = (base.select(*uw.KEY, "client_code").join(judged, uw.KEY, "inner")
             .join(uw.latest_decision_outcome(outcomes), uw.KEY, "inner")
             .join(medical_request_flag(base, requests), uw.KEY, "inner")
             .join(client, "client_code", "left"))
    return (lives.groupBy(*flags.values(), "p3_decision")
            .agg(F.count(F.lit(1)).alias("lives"), F.count_if(F.col("me_requested") == 1).alias("me_requested"),
                 F.count_if(F.col("label1") == 1).alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("lives")))


def early_claim_review(labels: DataFrame, base: DataFrame, proposals: DataFrame, answers: DataFrame, outcomes: DataFrame,
                       requests: DataFrame) -> DataFrame:
    """Every claim within 24 months of issue, beside what the insured life declared and how it was underwritten.

    The life is the insured client's own on the proposal that became the policy claimed on. Claims
    without such a life stay in the list.
    """
    early = labels.where(F.col("claim24") == 1).select("polno", "la_num", "claimtype", "eventdate", "month_diff").distinct()
    policies = proposals.select("proposal_id", digits_value("policy_num").alias("polno")).where(F.col("polno").isNotNull())
    insured = base.join(policies, "proposal_id").withColumn("la_num", F.col("client_code")).join(early.select("polno", "la_num").distinct(), ["polno", "la_num"], "left_semi")
    lives = reuse(latest_per_key(insured, ["polno", "la_num"], [F.col("proposal_id").desc(), F.col("life_seq").asc()], tiebreak_all=False))
    declared = (lives.select("polno", "la_num", *uw.KEY, "uw_decision")
                .join(uw.life_answer_features(lives, answers).distinct(), uw.KEY, "left")
                .join(uw.latest_decision_outcome(outcomes), uw.KEY, "left")
                .join(medical_request_flag(lives, requests).distinct(), uw.KEY, "left"))
    return early.join(declared, ["polno", "la_num"], "left").select(
        *early.columns, *uw.KEY, "uw_decision", "daily_alcohol_consumption", "l12m_smoked", "impairments_count", "p3_decision", "me_requested")
