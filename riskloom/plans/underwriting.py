"""Underwriting features and labels, one row per insured life of each current proposal.

Every function takes DataFrames and returns a DataFrame. Entity key throughout is
(proposal_number, life_seq): two long columns, never a text concatenation.
Feature functions return narrow frames keyed on it so the model table joins them
all on one key and Spark keeps that partitioning from join to join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (digits_value, elapsed_average_months, flag, integer_text,
                                        month_key, whole_days, zero_pad)
from riskloom.operators.history import monthly_totals, prior_totals
from riskloom.operators.joins import left_join_on_key
from riskloom.operators.latest import latest_per_key

KEY = ["proposal_number", "life_seq"]

# Manual underwriting decisions that count as risky.
RISKY_UW_DECISIONS = ("CA", "PP", "PP1", "PP2", "PP3", "DC", "DC1", "ME/IS")

# Alcohol amount bands and the drinks each stands for.
ALCOHOL_BANDS = {"1-2": 1.5, "3-4": 3.5, "5-6": 5.5, "7-10": 8.5, ">10": 20.0}

# Product codes priced by premium-term factors: OPW, UCW or DSR followed by a digit.
SPECIAL_PLAN_PATTERN = "OPW[0-9]|UCW[0-9]|DSR[0-9]"

# Marketing types that mark a critical-illness or health cover.
MEDCI_TYPE_MARKERS = ("CI", "Health")


# ---------------------------------------------------------------- claims


def claim_labels(claims: DataFrame, policies: DataFrame, horizon_short: int = 12,
                 horizon_long: int = 24) -> DataFrame:
    """Each usable claim with its months since policy issue and early-claim labels.

    Claims without a policy number or an event date are dropped. ``month_diff`` is the
    supplied value, else the average months from issue to event, rounded up; claims
    where it stays unknown are dropped. Repeated rows stay repeated.
    """
    c = claims.where(F.col("polno").isNotNull() & F.col("eventdate").isNotNull())
    p = policies.select(F.col("policyid").alias("polno"), "issue_date")
    j = c.join(p, "polno", "left")
    md = F.coalesce(F.col("month_diff"), elapsed_average_months("issue_date", "eventdate").cast("double"))
    j = j.withColumn("month_diff", md).where(F.col("month_diff").isNotNull())
    ct = F.col("claimtype")
    medci = F.coalesce(ct.contains("MED") | ct.contains("CIL"), F.lit(False))
    within_long = F.col("month_diff").between(0, horizon_long)
    return j.select(
        "polno", "la_num", "agentnumber", "claimtype", "eventdate", "issue_date", "month_diff",
        flag(F.col("month_diff").between(0, horizon_short)).alias("claim12"),
        flag(within_long).alias("claim24"),
        F.when(medci, "medci").otherwise("life").alias("ds_claimtype"),
        flag(within_long & medci).alias("label1"),
        flag(within_long & medci & ~F.coalesce(ct.contains("TPD"), F.lit(False))).alias("label2"),
        flag(within_long & ct.eqNullSafe("DTH ")).alias("label3"),
        flag(within_long & ~ct.eqNullSafe("DTH ")).alias("label4"),
    )


def client_claim_labels(labels: DataFrame) -> DataFrame:
    """Labels rolled up to the insured client: 1 if any of the client's claims has it."""
    return (labels.where(F.col("la_num").isNotNull()).groupBy("la_num")
            .agg(*[F.max(f"label{i}").cast("int").alias(f"label{i}") for i in range(1, 5)],
                 F.count(F.lit(1)).alias("claim_rows")))


# ---------------------------------------------------------------- proposals and lives


def latest_proposal_versions(proposals: DataFrame) -> DataFrame:
    """Each proposal number's current version: the highest proposal_id among updated versions."""
    p = (proposals.where(F.col("updated_date").isNotNull())
         .withColumn("proposal_number", digits_value("proposal_num"))
         .where(F.col("proposal_number").isNotNull()))
    latest = latest_per_key(p, ["proposal_number"], [F.col("proposal_id").desc()], tiebreak_all=False)
    return latest.select(
        "proposal_number", "proposal_id", zero_pad("proposal_num", 9).alias("proposal_num_padded"),
        "proposal_date", "updated_date", "agent_code", "frequence", "basic_component_id",
        "total_premium", "ape", "office_code", "po_id")


def owner_flag(applicants: DataFrame, proposals: DataFrame) -> DataFrame:
    """``is_po`` per customer record: it owns a proposal, or shares a client code with one that does."""
    owners = (proposals.where(F.col("po_id").isNotNull())
              .select(F.col("po_id").alias("customer_id")).distinct()
              .withColumn("in_owner", F.lit(1)))
    a = (applicants.join(owners, "customer_id", "left")
         .withColumn("in_owner", F.coalesce("in_owner", F.lit(0))))
    by_client = (a.where(F.col("client_code").isNotNull()).groupBy("client_code")
                 .agg(F.max("in_owner").alias("client_owner")))
    return (left_join_on_key(a, by_client, "client_code")
            .withColumn("is_po", F.greatest("in_owner", F.coalesce("client_owner", F.lit(0))).cast("int"))
            .drop("in_owner", "client_owner"))


BASE_COLUMNS = [
    "proposal_number", "life_seq", "proposal_id", "la_info_id", "customer_id", "uw_decision",
    "client_code", "dob", "height", "weight", "gender", "married_status", "average_income",
    "proposal_date", "agent_code", "frequence", "basic_component_id", "total_premium", "ape",
    "ym", "is_po"]


def proposal_life_base(proposals: DataFrame, lives: DataFrame, applicants: DataFrame,
                       months: Sequence[int] | None = None) -> DataFrame:
    """One row per insured life on each current proposal version: the grain of every feature.

    Lives without a life sequence are dropped; a sequence listed twice on a version
    keeps the higher la_info_id. Customer attributes and the owner flag come from the
    customer record (nulls when it is missing). With ``months`` (yyyyMM) only lives proposed then.
    """
    versions = latest_proposal_versions(proposals).drop("office_code", "updated_date",
                                                        "proposal_num_padded", "po_id")
    if months is not None:
        versions = versions.where(month_key("proposal_date").isin(list(months)))
    l = lives.where(F.col("life_seq").isNotNull())
    j = versions.join(l, "proposal_id", "inner")
    # Partitioned by proposal_id from the join, so this window adds no shuffle.
    j = latest_per_key(j, ["proposal_id", "life_seq"], [F.col("la_info_id").desc()])
    profile = owner_flag(applicants, proposals)
    j = j.join(profile, "customer_id", "left")
    return j.select(*[c for c in BASE_COLUMNS if c not in ("ym", "is_po")],
                    month_key("proposal_date").alias("ym"),
                    F.coalesce("is_po", F.lit(0)).cast("int").alias("is_po"))


# ---------------------------------------------------------------- cover


def total_sum_assured(base: DataFrame, components: DataFrame) -> DataFrame:
    """``total_sa``: the life's riders plus the basic cover, the basic counted only for life 1."""
    riders = (components.where(F.col("la_info_id").isNotNull()).groupBy("la_info_id")
              .agg(F.coalesce(F.sum("sum_assured"), F.lit(0.0)).alias("rider_sa")))
    basic = components.select(F.col("component_id").alias("basic_component_id"),
                              F.col("sum_assured").alias("basic_sum"))
    j = (base.select(*KEY, "la_info_id", "basic_component_id")
         .join(riders, "la_info_id", "left").join(basic, "basic_component_id", "left"))
    first = F.col("life_seq") == 1
    total = (F.when(F.col("basic_component_id").isNull(), F.lit(None).cast("double"))
             .when(first & F.col("basic_sum").isNull(), F.lit(None).cast("double"))
             .otherwise(F.coalesce("rider_sa", F.lit(0.0))
                        + F.when(first, F.col("basic_sum")).otherwise(F.lit(0.0))))
    return j.select(*KEY, total.alias("total_sa"))


def _code_lookup(product_codes: DataFrame) -> DataFrame:
    return product_codes.select(F.col("code").alias("_code"), F.col("alias").alias("_alias"),
                                F.col("component_type").alias("_type"))


def component_rows(base: DataFrame, components: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Covers of each life (its riders plus the proposal's basic cover), with the life's frequency.

    Codes with an alias become the alias (one hop); the marketing type is that of the
    resulting code. Rows without a code are dropped, identical rows collapse.
    """
    comp = components.select("component_id", "la_info_id", "component_code", "sum_assured",
                             "premium_term")
    lives = base.select(*KEY, "la_info_id", "basic_component_id", "frequence")
    riders = (lives.join(comp.drop("component_id"), "la_info_id", "inner")
              .select(*KEY, "frequence", "component_code", "sum_assured", "premium_term"))
    basics = (lives.join(comp.drop("la_info_id").withColumnRenamed("component_id", "basic_component_id"),
                         "basic_component_id", "inner")
              .select(*KEY, "frequence", "component_code", "sum_assured", "premium_term"))
    lookup = _code_lookup(product_codes)
    rows = riders.unionByName(basics)
    aliased = (rows.join(lookup.select("_code", "_alias"), rows.component_code == F.col("_code"), "left")
               .withColumn("component_code", F.coalesce("_alias", "component_code"))
               .drop("_code", "_alias"))
    typed = (aliased.join(lookup.select("_code", "_type"), aliased.component_code == F.col("_code"), "left")
             .withColumnRenamed("_type", "component_type").drop("_code"))
    return (typed.where(F.col("component_code").isNotNull())
            .select(*KEY, "component_code", "sum_assured", "premium_term", "component_type", "frequence")
            .distinct())


def component_master(base: DataFrame, components: DataFrame, product_codes: DataFrame) -> DataFrame:
    return component_rows(base, components, product_codes).drop("frequence")


def _contains_any(text: Column, markers) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | text.contains(m)
    return cond


def cover_types(covers: DataFrame) -> DataFrame:
    """Per life with typed covers: their sorted distinct marketing types and whether any is CI or health."""
    types = (covers.where(F.col("component_type").isNotNull()).groupBy(*KEY)
             .agg(F.array_sort(F.collect_set("component_type")).alias("_types")))
    medci = F.exists("_types", lambda t: _contains_any(t, MEDCI_TYPE_MARKERS))
    return types.select(*KEY, F.array_join("_types", ",").alias("component_types"), flag(medci).alias("ds_ps_ismedci"))


def product_mix_flag(base: DataFrame, covers: DataFrame) -> DataFrame:
    """:func:`cover_types` of every life; nulls for one without typed covers."""
    return base.select(*KEY).join(cover_types(covers), KEY, "left")


def factor_curve_extension(term_factors: DataFrame, first_new: int = 48, last_new: int = 77) -> DataFrame:
    """Observed term factors plus least-squares cubic predictions for terms ``first_new..last_new``.

    The fit is a Spark aggregation of power sums of the centred and scaled term, so it
    is well conditioned and works for a table of any size; only the 4 x 4 normal
    equations (coefficients, small metadata) are solved on the driver.
    """
    from riskloom.operators.curves import cubic_fit, cubic_predict

    kept = term_factors.where(F.col("benefit_term").isNotNull() & F.col("factor_pow7").isNotNull()
                              & F.col("factor_others").isNotNull())
    fits = cubic_fit(kept, "benefit_term", ["factor_pow7", "factor_others"])
    spark = term_factors.sparkSession
    new = spark.range(first_new, last_new + 1).select(F.col("id").cast("int").alias("benefit_term"))
    predicted = new.select("benefit_term",
                           cubic_predict(fits["factor_pow7"], "benefit_term").alias("factor_pow7"),
                           cubic_predict(fits["factor_others"], "benefit_term").alias("factor_others"),
                           F.lit(True).alias("predicted"))
    observed = kept.select("benefit_term", "factor_pow7", "factor_others", F.lit(False).alias("predicted"))
    predicted = predicted.join(observed.select("benefit_term"), "benefit_term", "left_anti")
    return observed.unionByName(predicted)


def factor_alias_expansion(product_codes: DataFrame) -> DataFrame:
    """Flat exposure factor per code, borrowed across an alias pair when one side lacks it."""
    observed = (product_codes.where(F.col("flat_factor").isNotNull())
                .select("code", F.col("flat_factor").alias("_observed")))
    linked = product_codes.where(F.col("alias").isNotNull())
    pairs = (linked.select(F.col("code").alias("_from"), F.col("alias").alias("_to"))
             .unionByName(linked.select(F.col("alias").alias("_from"), F.col("code").alias("_to"))))
    borrowed = (pairs.join(observed.withColumnRenamed("code", "_to"), "_to", "inner")
                .groupBy(F.col("_from").alias("code")).agg(F.max("_observed").alias("_borrowed")))
    codes = product_codes.select("code").unionByName(linked.select(F.col("alias").alias("code"))).distinct()
    j = codes.join(observed, "code", "left").join(borrowed, "code", "left")
    return (j.where(F.col("_observed").isNotNull() | F.col("_borrowed").isNotNull())
            .select("code", F.coalesce("_observed", "_borrowed").alias("flat_factor"),
                    F.when(F.col("_observed").isNotNull(), "observed").otherwise("alias").alias("source")))


def with_exposure(covers: DataFrame, term_curve: DataFrame, flat_factors: DataFrame) -> DataFrame:
    """Add ``exposure``, the factor-weighted sum assured of each cover; null when its factor is missing.

    Special plans (OPW/UCW/DSR plus a digit) use the premium-term factor times the
    payment frequency times the sum assured; other codes use the flat factor times the
    sum assured.
    """
    special = F.col("component_code").rlike(SPECIAL_PLAN_PATTERN)
    curve = term_curve.select(F.col("benefit_term").alias("premium_term"), "factor_pow7", "factor_others")
    flat = flat_factors.select(F.col("code").alias("component_code"), "flat_factor")
    j = covers.join(curve, "premium_term", "left").join(flat, "component_code", "left")
    term_factor = F.when(F.col("component_code") == "OPW7", F.col("factor_pow7")).otherwise(F.col("factor_others"))
    exposure = F.when(special, term_factor * F.col("frequence") * F.col("sum_assured")) \
                .otherwise(F.col("flat_factor") * F.col("sum_assured"))
    return j.select(*covers.columns, exposure.alias("exposure"))


def cover_exposure(covers: DataFrame, term_curve: DataFrame, flat_factors: DataFrame) -> DataFrame:
    """``manually_uab`` per life with covers: their exposure in all. Missing factors add 0."""
    return (with_exposure(covers, term_curve, flat_factors).groupBy(*KEY)
            .agg(F.coalesce(F.sum("exposure"), F.lit(0.0)).alias("manually_uab")))


def life_covers(covers: DataFrame, term_curve: DataFrame, flat_factors: DataFrame) -> DataFrame:
    """``ds_ps_ismedci``, ``manually_uab`` and ``basket`` of each life with covers, as the functions for each give them.

    The covers are brought together by life once for all three.
    """
    typed = F.col("component_type").isNotNull()
    by_code = (with_exposure(covers, term_curve, flat_factors).repartition(*KEY)
               .groupBy(*KEY, "component_code", "component_type").agg(F.count(F.lit(1)).alias("_n"), F.sum("exposure").alias("_exposure")))
    return by_code.groupBy(*KEY).agg(
        F.max(F.when(typed, flag(_contains_any(F.col("component_type"), MEDCI_TYPE_MARKERS)))).alias("ds_ps_ismedci"),
        F.coalesce(F.sum("_exposure"), F.lit(0.0)).alias("manually_uab"),
        joined_codes(F.collect_list(F.struct(F.col("component_code").alias("c"), F.col("_n").alias("n")))).alias("basket"))


def weighted_exposure(base: DataFrame, covers: DataFrame, term_curve: DataFrame,
                      flat_factors: DataFrame) -> DataFrame:
    """:func:`cover_exposure` of every life; null for one without covers."""
    return base.select(*KEY).join(cover_exposure(covers, term_curve, flat_factors), KEY, "left")


# ---------------------------------------------------------------- questionnaire


def _latest_struct(*fields: str) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def answer_locator_state(answers: DataFrame) -> DataFrame:
    """Per (proposal_number, client_id, question_locator): the latest answer under two orderings.

    ``by_answer`` orders by created_date, then answer, then question_code; ``by_code``
    by created_date, then question_code, then answer. Nulls are lowest in both, so an
    undated answer only wins when no dated one exists. Max of a struct is associative,
    so partial aggregation collapses re-answered questions before the shuffle and the
    same state can be merged again from streamed batches.
    """
    return (answers.groupBy("proposal_number", "client_id", "question_locator")
            .agg(F.max(_latest_struct("created_date", "answer", "question_code")).alias("by_answer"),
                 F.max(_latest_struct("created_date", "question_code", "answer")).alias("by_code"),
                 F.count(F.lit(1)).alias("answer_rows")))


def merge_locator_state(state: DataFrame) -> DataFrame:
    """Combine several partial states of the same locator into one (max of maxes, sum of counts)."""
    return (state.groupBy("proposal_number", "client_id", "question_locator")
            .agg(F.max("by_answer").alias("by_answer"), F.max("by_code").alias("by_code"),
                 F.sum("answer_rows").alias("answer_rows")))


def latest_answers(answers: DataFrame) -> DataFrame:
    """One current answer per life and question, and how often the question was answered.

    Grouping sorts the rows of a task, and a file of answers unpacks to many times its size. So the
    rows are first dealt out, by all columns, which also spreads a life with very many answers.
    """
    s = answer_locator_state(answers.repartition(*answers.columns))
    return s.select("proposal_number", "client_id", "question_locator",
                    F.col("by_answer.question_code").alias("question_code"),
                    F.col("by_answer.answer").alias("answer"),
                    F.col("by_answer.created_date").alias("created_date"),
                    F.col("answer_rows").cast("bigint"))


def _band_value(band: Column) -> Column:
    pairs = []
    for text, value in ALCOHOL_BANDS.items():
        pairs += [F.lit(text), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), band)


def answer_features_from_state(state: DataFrame) -> DataFrame:
    """Questionnaire features per answered (proposal_number, client_id) from locator state.

    daily_alcohol_consumption: latest drinking-days answer (as an integer) times the
    value of the latest amount band. l12m_smoked / avg_daily_cig: question code of the
    latest tobacco-use answer and the latest cigarettes answer, only with a tobacco-use
    answer. impairments_count: locators matching ``.type`` whose latest answer is not
    null, 0 when a second impairment group was answered.
    """
    loc = F.col("question_locator")

    def latest(cond: Column, field: str) -> Column:
        return F.max(F.when(cond, F.col(field)))

    feats = (state.groupBy("proposal_number", "client_id").agg(
        latest(loc.contains("ConsumptionDaysPerWeek"), "by_answer").alias("_days"),
        latest(loc.contains("ConsumptionAmount"), "by_answer").alias("_amount"),
        latest(loc.contains("TobaccoUse"), "by_code").alias("_tobacco"),
        latest(loc.contains("CigarettesPerDay"), "by_code").alias("_cig"),
        F.bool_or(loc.contains("mpairmentsGroup2")).alias("_group2"),
        F.count_if(loc.rlike(".type") & F.col("by_answer.answer").isNotNull()).alias("_impairments")))
    days = integer_text(F.col("_days.answer"))
    alcohol = (days.cast("double") * _band_value(F.col("_amount.answer")))
    has_tobacco = F.col("_tobacco").isNotNull()
    return feats.select(
        "proposal_number", "client_id",
        alcohol.alias("daily_alcohol_consumption"),
        F.when(has_tobacco, F.col("_tobacco.question_code")).alias("l12m_smoked"),
        F.when(has_tobacco, F.col("_cig.answer")).alias("avg_daily_cig"),
        F.when(F.col("_group2"), F.lit(0)).otherwise(F.col("_impairments")).cast("bigint")
        .alias("impairments_count"))


FEATURE_LOCATORS = ("ConsumptionDaysPerWeek", "ConsumptionAmount", "TobaccoUse", "CigarettesPerDay", "mpairmentsGroup2")


def is_feature_locator(locator: Column) -> Column:
    """Whether a feature reads the answers at ``locator``. Few do, and plain text search rules out the others fastest."""
    return _contains_any(locator, FEATURE_LOCATORS) | (locator.contains("type") & locator.rlike(".type"))


def answer_features(answers: DataFrame) -> DataFrame:
    """Questionnaire features for every answered (proposal_number, client_id).

    A life's answers are brought together once, so that both groupings and a join on the life need one shuffle and one sort.
    """
    relevant = answers.where(is_feature_locator(F.col("question_locator")))
    return answer_features_from_state(answer_locator_state(relevant.repartition("proposal_number", "client_id")))


def life_answer_features(base: DataFrame, answers: DataFrame) -> DataFrame:
    """Questionnaire features of each life; answers match on (proposal_number, life_seq)."""
    feats = answer_features(answers).withColumnRenamed("client_id", "life_seq")
    return (base.select(*KEY).join(feats, KEY, "left")
            .withColumn("impairments_count", F.coalesce("impairments_count", F.lit(0)).cast("bigint")))


def alcohol_feature(base: DataFrame, answers: DataFrame) -> DataFrame:
    return life_answer_features(base, answers).select(*KEY, "daily_alcohol_consumption")


def tobacco_features(base: DataFrame, answers: DataFrame) -> DataFrame:
    return life_answer_features(base, answers).select(*KEY, "l12m_smoked", "avg_daily_cig")


def impairment_count(base: DataFrame, answers: DataFrame) -> DataFrame:
    return life_answer_features(base, answers).select(*KEY, "impairments_count")


# ---------------------------------------------------------------- body build


def birth_date(dob: str | Column) -> Column:
    """A yyyy-MM-dd text as a date; other text and impossible dates give null."""
    d = F.col(dob) if isinstance(dob, str) else dob
    return F.when(d.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd"))


def with_body_build(base: DataFrame, earliest_birth_year: int = 1900) -> DataFrame:
    """Add age at proposal (365-day years) and BMI; lives without a credible birth date are dropped."""
    b = base.withColumn("_dob", birth_date("dob"))
    b = b.where(F.col("_dob").isNotNull() & (F.year("_dob") >= earliest_birth_year))
    days = whole_days(F.col("_dob").cast("timestamp_ntz"), "proposal_date")
    height_m = F.col("height") / 100
    return b.select(*base.columns, F.floor(days / 365).cast("bigint").alias("attended_age"),
                    F.try_divide(F.col("weight"), height_m * height_m).alias("bmi"))


def body_build(base: DataFrame) -> DataFrame:
    """Age at proposal and BMI of each life with a credible birth date."""
    return with_body_build(base).select(*KEY, "attended_age", "bmi")


# ---------------------------------------------------------------- agents


def agent_month_policy_quality(policies: DataFrame) -> DataFrame:
    """Per (agent, issue month): bad-policy count of the agent's last policy issued that month."""
    p = (policies.where(F.col("agentid_agsale").isNotNull() & F.col("issue_date").isNotNull())
         .select(F.col("agentid_agsale").alias("agent_code"), month_key("issue_date").alias("ym"),
                 "issue_date", "policyid", "agsale_pol_bad"))
    latest = latest_per_key(p, ["agent_code", "ym"],
                            [F.col("issue_date").desc(), F.col("policyid").desc()], tiebreak_all=False)
    return latest.select("agent_code", "ym", "agsale_pol_bad")


def agent_month_quality(base: DataFrame, policies: DataFrame) -> DataFrame:
    q = agent_month_policy_quality(policies)
    return base.select(*KEY, "agent_code", "ym").join(q, ["agent_code", "ym"], "left") \
               .select(*KEY, "agsale_pol_bad")


def agent_month_claims(base: DataFrame, labels: DataFrame) -> DataFrame:
    """Claims per selling agent and event month, for months in which proposals were made."""
    months = base.select("ym").distinct()
    c = labels.where(F.col("agentnumber").isNotNull()).withColumn("ym", month_key("eventdate"))
    c = c.join(months, "ym", "left_semi")
    return (c.groupBy(F.col("agentnumber").alias("agent_code"), "ym")
            .agg(F.count("la_num").alias("claims")).select("agent_code", "ym", "claims"))


def agent_risk_score(base: DataFrame, agent_claims: DataFrame) -> DataFrame:
    """The agent's claim count in the proposal's own month; null without one."""
    return (base.select(*KEY, "agent_code", "ym")
            .join(agent_claims, ["agent_code", "ym"], "left")
            .select(*KEY, F.col("claims").cast("bigint").alias("agsale_risk_score")))


def agent_features(base: DataFrame, policies: DataFrame, agent_claims: DataFrame) -> DataFrame:
    """Both agent features of each life; the lives meet the two agent-month tables in one shuffle."""
    by_month = ["agent_code", "ym"]
    return (base.select(*KEY, *by_month)
            .join(agent_month_policy_quality(policies), by_month, "left").join(agent_claims, by_month, "left")
            .select(*KEY, "agsale_pol_bad", F.col("claims").cast("bigint").alias("agsale_risk_score")))


# ---------------------------------------------------------------- flags and labels


def early_claimants(labels: DataFrame) -> DataFrame:
    """Distinct client codes with a claim 0..24 months after issue."""
    return (labels.where(F.col("claim24") == 1).where(F.col("la_num").isNotNull())
            .select(F.col("la_num").alias("client_code")).distinct())


def underwriting_flags(base: DataFrame, labels: DataFrame) -> DataFrame:
    """``earlyclaim``: the client had a claim 0..24 months after issue; ``uwrisk``: risky manual decision."""
    early = early_claimants(labels).withColumn("_early", F.lit(1))
    return (left_join_on_key(base.select(*KEY, "client_code", "uw_decision"), early, "client_code")
            .select(*KEY, F.coalesce("_early", F.lit(0)).cast("int").alias("earlyclaim"),
                    flag(F.col("uw_decision").isin(*RISKY_UW_DECISIONS)).alias("uwrisk")))


def decision_outcome_flags(outcomes: DataFrame) -> DataFrame:
    """``no_code`` = 1 for runs with no supporting, requirement, medical, inspection or adjustment code."""
    none = ((F.col("supporting_code") == "No supporting code") & F.col("requirement_code").isNull()
            & F.col("me_code").isNull() & F.col("is_code").isNull() & F.col("adjustment").isNull())
    return outcomes.select("proposal_number", "client_id", "created_date", "final_decision",
                           flag(none).alias("no_code"))


def latest_decision_outcome(outcomes: DataFrame) -> DataFrame:
    """Final decision of each life's latest decision-engine run (ties by greater decision)."""
    o = outcomes.select("proposal_number", F.col("client_id").alias("life_seq"), "created_date",
                        "final_decision")
    latest = latest_per_key(o, KEY, [F.col("created_date").desc_nulls_last(),
                                     F.col("final_decision").desc_nulls_last()])
    return latest.select(*KEY, F.col("final_decision").alias("p3_decision"))


def attach_labels(base: DataFrame, labels: DataFrame, outcomes: DataFrame, covers: DataFrame) -> DataFrame:
    """Client claim labels, latest decision-engine outcome, underwriting flags and product mix per life."""
    client = client_claim_labels(labels).drop("claim_rows").withColumnRenamed("la_num", "client_code")
    b = base.select(*KEY, "client_code")
    j = (left_join_on_key(b, client, "client_code")
         .join(latest_decision_outcome(outcomes), KEY, "left")
         .join(underwriting_flags(base, labels), KEY, "left")
         .join(product_mix_flag(base, covers), KEY, "left"))
    return j.select(*KEY, "label1", "label2", "label3", "label4", "p3_decision", "earlyclaim",
                    "uwrisk", "component_types", "ds_ps_ismedci")


# ---------------------------------------------------------------- occupation and basket history


def client_occupations(client_jobs: DataFrame) -> DataFrame:
    """Occupation per numeric client number; two rows for one number keep the greater code."""
    return (client_jobs.withColumn("client_number", digits_value("clntnum"))
            .where(F.col("client_number").isNotNull())
            .groupBy("client_number").agg(F.max("cleaned_occpcode").alias("occupation")))


def claim_occupations(labels: DataFrame, occupations: DataFrame) -> DataFrame:
    """Claim rows with the occupation of their client; rows without one are dropped."""
    occ = occupations.where(F.col("occupation").isNotNull()) \
                     .select(F.col("client_number").alias("la_num"), "occupation")
    return labels.join(occ, "la_num", "inner").withColumn("ym", month_key("eventdate"))


def claim_history(claim_rows: DataFrame, group: str) -> DataFrame:
    """Per (group, event month): claim rows, label1 sum, and label1 over strictly earlier months."""
    totals = monthly_totals(claim_rows, group, "ym", {"label1_sum": "label1"})
    hist = prior_totals(totals, totals.select(group, "ym"), group, "ym", ["label1_sum"])
    return hist.select(group, F.col("ym").cast("int"), F.col("rows").alias("claim_rows"),
                       "label1_sum", F.col("prior_label1_sum").alias("prior_label1"))


def prior_label_score(life_groups: DataFrame, claim_rows: DataFrame, group: str) -> DataFrame:
    """For each (group, ym) of ``life_groups``: rows and label1 of claims in strictly earlier months."""
    totals = monthly_totals(claim_rows, group, "ym", {"label1_sum": "label1"})
    return prior_totals(totals, life_groups, group, "ym", ["label1_sum"]) \
        .select(group, "ym", "prior_rows", "prior_label1_sum")


def occupation_risk(base: DataFrame, labels: DataFrame, client_jobs: DataFrame) -> DataFrame:
    """Sum of label1 of same-occupation claims in strictly earlier months; null without any."""
    occ = client_occupations(client_jobs)
    claims = claim_occupations(labels, occ)
    jobs_by_client = occ.select(F.col("client_number").alias("client_code"), F.col("occupation").alias("_occ"))
    lives = (left_join_on_key(base.select(*KEY, "client_code", "ym"), jobs_by_client, "client_code")
             .withColumn("occupation", F.coalesce("_occ", F.lit("0"))).drop("_occ"))
    prior = prior_label_score(lives.select("occupation", "ym"), claims, "occupation")
    return (lives.join(prior, ["occupation", "ym"], "left")
            .select(*KEY, "occupation",
                    F.when(F.col("prior_rows") > 0, F.col("prior_label1_sum")).cast("bigint")
                    .alias("job_historical_riskscore")))


def occupation_claim_history(labels: DataFrame, client_jobs: DataFrame) -> DataFrame:
    return claim_history(claim_occupations(labels, client_occupations(client_jobs)), "occupation")


def joined_codes(counted: Column) -> Column:
    """The codes of an array of (``c`` code, ``n`` times), sorted by byte order, each as often as counted, joined with ','."""
    return F.array_join(F.flatten(F.transform(F.array_sort(counted), lambda x: F.array_repeat(x["c"], x["n"].cast("int")))), ",")


def sorted_code_list(rows: DataFrame, keys: list[str], code: str) -> DataFrame:
    """Per key: non-null codes sorted by byte order, repeats kept, joined with ','.

    Codes are first counted per (key, code), so the per-key collection holds distinct
    codes only, however many rows a key has; repeats are restored by ``array_repeat``.
    """
    counted = (rows.where(F.col(code).isNotNull()).groupBy(*keys, code)
               .agg(F.count(F.lit(1)).alias("_n")))
    per_key = counted.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col(code).alias("c"), F.col("_n").alias("n"))).alias("_codes"),
        F.sum("_n").alias("n_codes"))
    return per_key.select(*keys, joined_codes(F.col("_codes")).alias("basket"), "n_codes")


def life_baskets(base: DataFrame, covers: DataFrame) -> DataFrame:
    return base.select(*KEY).join(sorted_code_list(covers, KEY, "component_code").drop("n_codes"), KEY, "left")


def claim_baskets(labels: DataFrame, baskets: DataFrame) -> DataFrame:
    """Claim rows with their client's coverage basket (left join; null when the client has none)."""
    b = baskets.select(F.col("lifcnum").alias("la_num"), "basket")
    return labels.join(b, "la_num", "left").withColumn("ym", month_key("eventdate"))


def product_basket_risk(base: DataFrame, covers: DataFrame, labels: DataFrame, baskets: DataFrame) -> DataFrame:
    return basket_risk(life_baskets(base, covers).join(base.select(*KEY, "ym"), KEY, "inner"), labels, baskets)


def basket_risk(lives: DataFrame, labels: DataFrame, baskets: DataFrame) -> DataFrame:
    """Sum of label1 of earlier claims whose client basket equals the life's proposed basket."""
    claims = claim_baskets(labels, baskets).where(F.col("basket").isNotNull())
    prior = prior_label_score(lives.select("basket", "ym"), claims, "basket")
    return (lives.join(prior, ["basket", "ym"], "left")
            .select(*KEY, "basket", F.coalesce("prior_label1_sum", F.lit(0)).cast("bigint")
                    .alias("productline_risk_score")))


def basket_claim_history(labels: DataFrame, baskets: DataFrame) -> DataFrame:
    claims = claim_baskets(labels, baskets).where(F.col("basket").isNotNull())
    return claim_history(claims, "basket")
