"""Runnable jobs: each reads the input tables from one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input tables
as ``<name>.parquet``. Jobs that store results write them under ``out_dir`` or, by
default, under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.gains import decile_report
from riskloom.operators.ranking import rank_deciles as rank_by_position
from riskloom.plans import model_table as mt
from riskloom.plans import underwriting as uw
from riskloom.sources.tables import Tables

KEY = uw.KEY


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _base(t: Tables) -> DataFrame:
    return uw.proposal_life_base(t.proposals, t.lives, t.applicants)


def _labels(t: Tables) -> DataFrame:
    return uw.claim_labels(t.claims, t.policies)


def _covers(t: Tables, base: DataFrame) -> DataFrame:
    return uw.component_rows(base, t.components, t.product_codes)


# ---------------------------------------------------------------- claims and proposals


def claim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable claim with months since issue and early-claim labels."""
    return _labels(_t(spark, tables_dir))


def client_claim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-claim labels rolled up to the insured client."""
    return uw.client_claim_labels(_labels(_t(spark, tables_dir)))


def latest_proposal_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each proposal number's current version."""
    return uw.latest_proposal_versions(_t(spark, tables_dir).proposals).drop("po_id")


def owner_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who own a proposal or share a client code with an owner."""
    t = _t(spark, tables_dir)
    return uw.owner_flag(t.applicants, t.proposals).select("customer_id", "client_code", "is_po")


def proposal_life_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per insured life of each current proposal version."""
    return _base(_t(spark, tables_dir))


# ---------------------------------------------------------------- features


def total_sum_assured(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.total_sum_assured(_base(t), t.components)


def alcohol_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.alcohol_feature(_base(t), t.answers)


def tobacco_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.tobacco_features(_base(t), t.answers)


def impairment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.impairment_count(_base(t), t.answers)


def body_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uw.body_build(_base(_t(spark, tables_dir)))


def agent_month_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.agent_month_quality(_base(t), t.policies)


def agent_month_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.agent_month_claims(_base(t), _labels(t))


def agent_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    base = _base(t)
    return uw.agent_risk_score(base, uw.agent_month_claims(base, _labels(t)))


def component_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.component_master(_base(t), t.components, t.product_codes)


def factor_curve_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uw.factor_curve_extension(_t(spark, tables_dir).term_factors)


def factor_alias_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uw.factor_alias_expansion(_t(spark, tables_dir).product_codes)


def weighted_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    base = _base(t)
    return uw.weighted_exposure(base, _covers(t, base), uw.factor_curve_extension(t.term_factors),
                                uw.factor_alias_expansion(t.product_codes))


def product_mix_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    base = _base(t)
    return uw.product_mix_flag(base, _covers(t, base))


def underwriting_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.underwriting_flags(_base(t), _labels(t))


def decision_outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uw.decision_outcome_flags(_t(spark, tables_dir).decision_outcomes)


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    base = _base(t)
    return uw.attach_labels(base, _labels(t), t.decision_outcomes, _covers(t, base))


def latest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uw.latest_answers(_t(spark, tables_dir).answers)


# ---------------------------------------------------------------- history scores


def occupation_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.occupation_risk(_base(t), _labels(t), t.client_jobs)


def occupation_claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return uw.occupation_claim_history(_labels(t), t.client_jobs)


def client_coverage_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.lapse import client_coverage_baskets as baskets
    return baskets(_t(spark, tables_dir).coverages)


def product_basket_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.lapse import client_coverage_baskets as baskets
    t = _t(spark, tables_dir)
    base = _base(t)
    return uw.product_basket_risk(base, _covers(t, base), _labels(t), baskets(t.coverages))


def basket_claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.lapse import client_coverage_baskets as baskets
    t = _t(spark, tables_dir)
    return uw.basket_claim_history(_labels(t), baskets(t.coverages))


def _occupation_ranked(t: Tables) -> DataFrame:
    base = _base(t)
    labels = _labels(t)
    score = uw.occupation_risk(base, labels, t.client_jobs)
    client = uw.client_claim_labels(labels).select(F.col("la_num").alias("client_code"), "label1")
    rows = (base.select(*KEY, "client_code").join(score, KEY, "left").join(client, "client_code", "left")
            .select(*KEY, F.coalesce("job_historical_riskscore", F.lit(0)).cast("bigint").alias("score"),
                    F.coalesce("label1", F.lit(0)).alias("label")))
    return rank_by_position(rows, "score", KEY)


def rank_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile of occupation risk for every insured life, edges placed on positions."""
    ranked = _occupation_ranked(_t(spark, tables_dir))
    return ranked.select(*KEY, "score", F.col("position").cast("bigint"), "decile")


def occupation_risk_decile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much early-claim risk remains if the lives safest by occupation history skip manual review."""
    return decile_report(_occupation_ranked(_t(spark, tables_dir)), label="label", score="score")


# ---------------------------------------------------------------- model table


def _inputs(spark: SparkSession, tables_dir: str) -> mt.UnderwritingInputs:
    return mt.UnderwritingInputs.from_tables(_t(spark, tables_dir))


def _inputs_state(spark: SparkSession, tables_dir: str) -> str:
    """Changes when a file of the underwriting tables does."""
    from riskloom.sources.tables import fingerprint
    return fingerprint(spark, tables_dir, mt.UnderwritingInputs.__dataclass_fields__)


def underwriting_model_table(spark: SparkSession, tables_dir: str, months: list[int] | None = None) -> DataFrame:
    """Cleaned feature row per insured life (computed, not stored; see the stored variant in ``store``).

    With ``months`` (yyyyMM) only the rows of lives proposed then, which are the same as in the whole table.
    """
    return mt.underwriting_model_table(_inputs(spark, tables_dir), months)


# ---------------------------------------------------------------- reports


def office_month_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import office_month_volume as volume
    return volume(uw.latest_proposal_versions(_t(spark, tables_dir).proposals))


def early_claim_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import early_claim_curve as curve
    t = _t(spark, tables_dir)
    return curve(_labels(t), t.policies)


def claim_month_diff_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import claim_month_diff_audit as audit
    t = _t(spark, tables_dir)
    return audit(t.claims, t.policies)


def text_key_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import text_key_collision_audit as audit
    return audit(_base(_t(spark, tables_dir)))


def decision_outcome_claim_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import decision_outcome_claim_rates as rates
    t = _t(spark, tables_dir)
    return rates(_base(t), _labels(t), t.decision_outcomes)


def agent_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import agent_month_profile as profile
    t = _t(spark, tables_dir)
    return profile(_base(t), _labels(t), t.policies)


def input_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest validation: rows and non-null counts of every input column, failing on broken promises."""
    from riskloom.plans.reports import input_null_profile as profile
    return profile(_t(spark, tables_dir))


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null counts of every model-table column before the final null drop."""
    from riskloom.plans.reports import null_profile
    return null_profile(mt.model_features_before_drop(_inputs(spark, tables_dir)))


def time_split_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import time_split_label_balance as balance
    return balance(underwriting_model_table(spark, tables_dir))


def uw_decision_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import uw_decision_confusion as confusion
    return confusion(underwriting_model_table(spark, tables_dir))


def score_summary_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the agent risk score within each early-claim class."""
    from riskloom.plans.reports import score_summary
    return score_summary(underwriting_model_table(spark, tables_dir), "label1", "agsale_risk_score")


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import feature_histogram as histogram
    return histogram(underwriting_model_table(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import box_stats as box
    return box(underwriting_model_table(spark, tables_dir))


def score_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.reports import score_quartiles_approx as quartiles
    return quartiles(underwriting_model_table(spark, tables_dir))


# ---------------------------------------------------------------- decision engines


def legacy_decision_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old decision engine's result per life, with standard, refer and decline flags."""
    from riskloom.plans import decisions
    return decisions.legacy_decision_outcomes(_t(spark, tables_dir).legacy_decisions)


def legacy_decision_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The express decision records of the old engine's policies, with a flag for rated and excluded cases."""
    from riskloom.plans import decisions
    return decisions.legacy_decision_flag(_t(spark, tables_dir).legacy_policy_decisions)


def medical_request_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each insured life has a medical examination request that is not inactive."""
    from riskloom.plans import decisions
    t = _t(spark, tables_dir)
    return decisions.medical_request_flag(_base(t), t.medical_requests)


def decision_engine_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the old and the new decision engine disagree, and which of them early claims bear out."""
    from riskloom.plans import decisions
    t = _t(spark, tables_dir)
    return decisions.decision_engine_migration(_base(t), decisions.legacy_decision_outcomes(t.legacy_decisions),
                                               t.decision_outcomes, _labels(t), t.medical_requests)


def early_claim_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every early claim beside what its insured declared and how the life was underwritten."""
    from riskloom.plans import decisions
    t = _t(spark, tables_dir)
    return decisions.early_claim_review(_labels(t), _base(t), t.proposals, t.answers, t.decision_outcomes, t.medical_requests)


def steady_group_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-claim rates of agents and occupations, with those of small groups drawn towards the average."""
    from riskloom.plans.group_risk import steady_group_risk as rates
    t = _t(spark, tables_dir)
    return rates(_base(t), _labels(t), t.client_jobs)


def cover_combination_claims(spark: SparkSession, tables_dir: str, least_share: float = 0.01) -> DataFrame:
    """Combinations of covers that applicants often buy together, and how often their holders claim early."""
    from riskloom.plans.group_risk import cover_combination_claims as combinations
    t = _t(spark, tables_dir)
    base = _materialised(_base(t))
    return combinations(base, _labels(t), _covers(t, base), least_share)


# ---------------------------------------------------------------- stored model table


def _materialised(df: DataFrame) -> DataFrame:
    """Materialise a frame that several steps read.

    Checkpointed into the shared folder when one is configured (lineage cut); else
    kept in memory and on disk for the rest of the session, recomputed if lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def store_model_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """Build the model table, write it as Parquet and as tab-separated text with a header.

    Returns the paths and how many rows the final null drop removed; the counts are
    observed while the table is written, so the table is computed once.
    """
    import os

    from pyspark.sql import Observation

    from riskloom.session import fresh_dir
    from riskloom.sources.delimited import write_delimited

    # Without a folder of its own a run would replace what the result of an earlier one reads.
    root = out_dir or fresh_dir(spark, "underwriting_model_table")
    before = mt.model_features_before_drop(_inputs(spark, tables_dir))
    seen_before, seen_after = Observation("before_drop"), Observation("after_drop")
    kept = (before.observe(seen_before, F.count(F.lit(1)).alias("rows"))
            .na.drop(how="any").observe(seen_after, F.count(F.lit(1)).alias("rows")))
    parquet_path = os.path.join(root, "parquet")
    kept.write.mode("overwrite").parquet(parquet_path)
    stored = spark.read.parquet(parquet_path)
    tsv_path = os.path.join(root, "tsv")
    write_delimited(stored, tsv_path)
    dropped = seen_before.get["rows"] - seen_after.get["rows"]
    report = spark.createDataFrame([(seen_before.get["rows"], seen_after.get["rows"], dropped)],
                                   "rows_before_drop bigint, rows_kept bigint, rows_dropped bigint")
    report.write.mode("overwrite").parquet(os.path.join(root, "null_drop_report"))
    return {"parquet": parquet_path, "tsv": tsv_path, "rows_dropped": dropped}


def stored_underwriting_model_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                                    ) -> DataFrame:
    """Build, store and export the model table; return the stored rows."""
    paths = store_model_table(spark, tables_dir, out_dir)
    return spark.read.parquet(paths["parquet"])


def model_table_from_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model table read back from its tab-separated export, with each row's window (train, test or other)."""
    from riskloom.plans.reports import split_name
    from riskloom.sources.delimited import read_delimited
    paths = store_model_table(spark, tables_dir, out_dir)
    rows = read_delimited(spark, paths["tsv"], spark.read.parquet(paths["parquet"]).schema)
    return rows.withColumn("split", split_name())


def one_hot_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary position of each categorical model feature, vocabularies from the training window."""
    from riskloom.plans.modelling import one_hot_positions
    return one_hot_positions(_model_rows(spark, tables_dir))


# ---------------------------------------------------------------- risk forest


def _forest_settings():
    from riskloom.plans.modelling import ForestSettings
    return ForestSettings()


def _model_rows(spark: SparkSession, tables_dir: str, *windows: tuple[str, str]) -> DataFrame:
    """The model table; with ``windows``, of the months that they touch."""
    from riskloom.plans.reports import window_months
    return _materialised(underwriting_model_table(spark, tables_dir, window_months(*windows) if windows else None))


def train_and_save_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows: DataFrame | None = None):
    """Fit the forest and its encoders on the training window and save them together, as the newest model.

    ``rows`` is the model table, if the caller has built it already; else only the training window's rows are built.
    """
    from riskloom.plans import modelling as ml
    from riskloom.sources.models import save_version
    rows = _model_rows(spark, tables_dir, ml.TRAIN_WINDOW) if rows is None else rows
    train = ml.training_rows(rows)
    settings = _forest_settings()
    model = ml.fit_forest(train, settings)
    save_version(spark, model, _store(spark, "risk_forest", tables_dir, out_dir))
    return model, rows, train, settings


def saved_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows: DataFrame | None = None):
    """The forest that was last trained for ``tables_dir``; only the first use trains one.

    It also serves when the tables have changed since. ``risk_forest_training`` fits a new one.
    """
    from riskloom.sources.models import load_newest
    return load_newest(spark, _store(spark, "risk_forest", tables_dir, out_dir)) or train_and_save_forest(spark, tables_dir, out_dir, rows)[0]


def risk_forest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the early-claim forest; one row describing the training set and width."""
    from riskloom.plans import modelling as ml
    model, _, train, settings = train_and_save_forest(spark, tables_dir)
    return ml.training_summary(train, model, settings)


def forest_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk probability, its complement and the predicted class for each test-window life."""
    from riskloom.plans import modelling as ml
    from riskloom.sources.models import load_newest
    model = load_newest(spark, _store(spark, "risk_forest", tables_dir, None))
    if model is None:
        rows = _model_rows(spark, tables_dir, ml.TRAIN_WINDOW, ml.TEST_WINDOW)
        model = train_and_save_forest(spark, tables_dir, rows=rows)[0]
    else:
        rows = _model_rows(spark, tables_dir, ml.TEST_WINDOW)
    return ml.score(model, ml.test_rows(rows))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialised(forest_batch_scoring(spark, tables_dir))


def holdout_decile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains table of the forest's risk deciles on the out-of-time test window."""
    ranked = rank_by_position(_scored(spark, tables_dir), "risk_pct", KEY)
    return decile_report(ranked, label="label1", score="risk_pct")


def score_current_applicants(spark: SparkSession, tables_dir: str, since: str = "2019-06-01") -> DataFrame:
    """Early-claim risk of every life proposed at or after ``since``, and the decile of the holdout report it falls in.

    Lives without a model-table row stay, without a score. The test window's deciles are the
    scale, so a life's decile does not depend on who is scored with it.
    """
    from riskloom.plans import modelling as ml
    rows = _model_rows(spark, tables_dir)
    model = saved_forest(spark, tables_dir, rows=rows)
    tested = rank_by_position(_materialised(ml.score(model, ml.test_rows(rows))), "risk_pct", KEY)
    edges = decile_report(tested, label="label1", score="risk_pct").select("decile", "proba_min").collect()
    current = F.col("proposal_date") >= F.lit(since).cast("timestamp_ntz")
    scored = ml.score(model, rows.where(current)).select(*KEY, "risk_pct")
    reached = [F.when(F.col("risk_pct") >= e["proba_min"], e["decile"]) for e in edges]
    return (_base(_t(spark, tables_dir)).where(current).select(*KEY, "proposal_date").join(scored, KEY, "left")
            .select(*KEY, "proposal_date", F.col("risk_pct").isNotNull().cast("int").alias("scorable"), "risk_pct",
                    F.when(F.col("risk_pct").isNotNull(), F.greatest(F.lit(1), *reached)).alias("decile")))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature has moved from the training window, per proposal month."""
    from riskloom.plans.drift import feature_drift_report as report
    return report(_materialised(underwriting_model_table(spark, tables_dir)))


def xpress_candidate_list(spark: SparkSession, tables_dir: str, safest_deciles: int = 3) -> DataFrame:
    """Test-window lives in the ``safest_deciles`` lowest risk deciles."""
    ranked = rank_by_position(_scored(spark, tables_dir), "risk_pct", KEY)
    return ranked.where(F.col("decile") <= safest_deciles).select(*KEY, "risk_pct", "decile")


def forest_confusion_matrix(spark: SparkSession, tables_dir: str, label: str = "label1") -> DataFrame:
    from riskloom.plans.reports import binary_confusion
    return binary_confusion(_scored(spark, tables_dir), label, "prediction")


def forest_prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).groupBy("prediction").agg(F.count(F.lit(1)).alias("rows"))


def forest_score_summary(spark: SparkSession, tables_dir: str, label: str = "label1") -> DataFrame:
    """Distribution of the forest's risk score within each true class."""
    from riskloom.plans.reports import score_summary
    return score_summary(_scored(spark, tables_dir), label, "risk_pct").withColumnRenamed(label, "label")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.plans.modelling import feature_importance
    return feature_importance(spark, saved_forest(spark, tables_dir))


def forest_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold stratified, unshuffled cross-validated accuracy and F1 on the training window."""
    from riskloom.plans import modelling as ml
    train = ml.training_rows(_model_rows(spark, tables_dir, ml.TRAIN_WINDOW))
    return ml.cross_validate(train, _forest_settings())


def calibrated_risk_scores(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Test-window lives with the forest's score and the early-claim probability that it stands for.

    What a score stands for is learned on the training window, from forests that had not seen the row.
    """
    from riskloom.plans import modelling as ml
    rows = _model_rows(spark, tables_dir, ml.TRAIN_WINDOW, ml.TEST_WINDOW)
    scored = ml.score(saved_forest(spark, tables_dir, rows=rows), ml.test_rows(rows))
    known = _materialised(ml.held_out_scores(ml.training_rows(rows), _forest_settings(), folds))
    return ml.calibrated(scored, known).select(*KEY, "label1", "risk_pct", "calibrated_pct")


def decile_report_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain the forest's decile report is: a range for the risk that remains if the safest share is accepted."""
    from riskloom.operators.gains import risk_intervals
    return risk_intervals(holdout_decile_report(spark, tables_dir))


def model_reload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test window with the fitted forest and with its saved copy loaded in a new session."""
    from riskloom.plans import modelling as ml
    from riskloom.session import fresh_dir
    rows = _model_rows(spark, tables_dir, ml.TRAIN_WINDOW, ml.TEST_WINDOW)
    model = train_and_save_forest(spark, tables_dir, rows=rows)[0]
    path = fresh_dir(spark, "model_reload_check")
    ml.save_model(model, path)
    other = spark.newSession()
    reloaded = ml.load_model(path, other)
    test = ml.test_rows(rows)
    a = ml.score(model, test).select(*KEY, F.col("risk_pct").alias("a"))
    b = ml.score(reloaded, test).select(*KEY, F.col("risk_pct").alias("b"))
    return (a.join(b, KEY, "full_outer")
            .agg(F.count(F.lit(1)).alias("rows_scored"),
                 F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("rows_differing")))


# ---------------------------------------------------------------- stored monthly tables


def _store(spark: SparkSession, name: str, tables_dir: str, out_dir: str | None) -> str:
    """Default location of a stored table built from ``tables_dir``."""
    import hashlib
    import os

    from riskloom.session import work_dir
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    return work_dir(spark, f"{name}/{tag}")


def _files_state(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Changes when a file of the named tables does; a stopped run resumes only on the same files."""
    from riskloom.sources.tables import fingerprint
    return fingerprint(spark, tables_dir, names)


def _all_months(spark: SparkSession, t: Tables, path: str) -> list[int]:
    """Months (yyyyMM) in which proposals were made, and those stored at ``path``, which may have lost their rows."""
    from riskloom.functions.columns import month_key
    from riskloom.sources.partitions import current_parts
    made = {r["ym"] for r in t.proposals.where("proposal_date is not null").select(month_key("proposal_date").alias("ym")).distinct().collect()}
    return sorted(made | {int(m) for m in current_parts(spark, path)[2]})


def coverage_months(coverages: DataFrame) -> tuple[int, int] | None:
    """First and last month (yyyyMM) of the coverage change times (small metadata); None without changes."""
    from riskloom.functions.columns import month_key
    r = coverages.agg(F.min(month_key("datime")).alias("lo"), F.max(month_key("datime")).alias("hi")).first()
    return None if r["lo"] is None else (int(r["lo"]), int(r["hi"]))


#: Stands for the newest month where there is none; no month is as early.
NO_MONTH = 101


def _newest_month(coverages: DataFrame) -> int:
    return (coverage_months(coverages) or (NO_MONTH, NO_MONTH))[1]


def coverage_snapshot_as_of(spark: SparkSession, tables_dir: str, month: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Write the coverage state at the end of ``month`` (default: newest month) as its partition."""
    from riskloom.plans import lapse
    from riskloom.sources.partitions import overwrite_partitions, read_months
    t = _t(spark, tables_dir)
    month = month or _newest_month(t.coverages)
    path = _store(spark, "coverage_snapshot", tables_dir, out_dir)
    snap = lapse.coverage_snapshot_as_of(t.coverages, month)
    overwrite_partitions(snap, path, "snapshot_ym", [month])
    return read_months(spark, path, snap.schema, month, month, "snapshot_ym")


def newest_coverage_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest snapshot that :func:`coverage_snapshot_as_of` has stored; it is taken first if there is none."""
    from riskloom.plans import lapse
    from riskloom.sources.partitions import current_parts, read_latest_partition
    path = _store(spark, "coverage_snapshot", tables_dir, out_dir)
    if not current_parts(spark, path)[2]:
        coverage_snapshot_as_of(spark, tables_dir, out_dir=out_dir)
    return read_latest_partition(spark, path, lapse.coverage_snapshot_as_of(_t(spark, tables_dir).coverages, NO_MONTH).schema)


def product_info_monthly(spark: SparkSession, tables_dir: str, month: int | None = None,
                         out_dir: str | None = None, snapshot: DataFrame | None = None) -> DataFrame:
    """Write the month's snapshot with product alias and marketing type as partition ``snapshot_ym``.

    ``snapshot`` may be the month's stored one; else it is computed.
    """
    from riskloom.plans import lapse
    from riskloom.sources.partitions import overwrite_partitions, read_partitioned
    t = _t(spark, tables_dir)
    month = month or _newest_month(t.coverages)
    path = _store(spark, "product_info", tables_dir, out_dir)
    snapshot = snapshot or lapse.coverage_snapshot_as_of(t.coverages, month)
    info = lapse.product_info_monthly(snapshot, t.product_codes)
    overwrite_partitions(info, path, "snapshot_ym", [month])
    cols = [c for c in info.columns]
    return read_partitioned(spark, path, info.select(*[c for c in cols if c != "snapshot_ym"], "snapshot_ym")
                            .schema).where(F.col("snapshot_ym") == month).select(*cols)


def _month_bounds(coverages: DataFrame, first: int | None, last: int | None) -> tuple[int, int]:
    """The given months; a bound that is left out is that of the data."""
    if first is not None and last is not None:
        return first, last
    lo, hi = coverage_months(coverages) or (NO_MONTH, NO_MONTH - 1)
    return (lo if first is None else first), (hi if last is None else last)


def monthly_change_extract(spark: SparkSession, tables_dir: str, first: int | None = None,
                           last: int | None = None, out_dir: str | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Store coverage changes by month for ``first..last``; a rerun replaces only those months.

    A stopped run resumes from its first unfinished month if the tables are still the same.
    """
    from riskloom.plans import lapse
    from riskloom.sources.partitions import month_range, read_partitioned, run_by_parts
    t = _t(spark, tables_dir)
    lo, hi = _month_bounds(t.coverages, first, last)
    months = month_range(lo, hi)
    path = _store(spark, "monthly_change_extract", tables_dir, out_dir)

    def build(chunk):
        return lapse.monthly_change_extract(t.coverages, min(chunk), max(chunk))

    run_by_parts(spark, path, "ym", months, build, run_id=run_id, inputs=_files_state(spark, tables_dir, "coverages"))
    schema = lapse.monthly_change_extract(t.coverages, lo, hi).schema
    return read_partitioned(spark, path, schema).where(F.col("ym").isin(months))


def rider_history_monthly(spark: SparkSession, tables_dir: str, first: int | None = None,
                          last: int | None = None, out_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Store per-policy monthly rider counts and sums insured by month for ``first..last``."""
    from riskloom.plans import lapse
    from riskloom.sources.partitions import month_range, read_partitioned, run_by_parts
    t = _t(spark, tables_dir)
    lo, hi = _month_bounds(t.coverages, first, last)
    months = month_range(lo, hi)
    path = _store(spark, "rider_history_monthly", tables_dir, out_dir)

    def build(chunk):
        return lapse.rider_history_monthly(lapse.monthly_change_extract(t.coverages, min(chunk), max(chunk)))

    run_by_parts(spark, path, "ym", months, build, run_id=run_id, inputs=_files_state(spark, tables_dir, "coverages"))
    out = lapse.rider_history_monthly(lapse.monthly_change_extract(t.coverages, lo, hi))
    stored_schema = out.select(*[c for c in out.columns if c != "ym"], "ym").schema
    return read_partitioned(spark, path, stored_schema).where(F.col("ym").isin(months)).select(*out.columns)


def lapse_month_backfill(spark: SparkSession, tables_dir: str, first: int | None = None,
                         last: int | None = None, as_of: int | None = None, out_dir: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Backfill lapse features for ``first..last`` with ``as_of`` in place of the clock.

    Writes the snapshot and product information for ``as_of`` and the monthly change
    extracts and rider histories for each month of the range, each under ``out_dir``;
    months outside the range are untouched. Returns the rider history of the range.
    """
    import os
    t = _t(spark, tables_dir)
    first, last = _month_bounds(t.coverages, first, last)
    as_of = as_of or max(first, last)
    root = _store(spark, "lapse_backfill", tables_dir, out_dir)
    snapshot = coverage_snapshot_as_of(spark, tables_dir, as_of, os.path.join(root, "coverage_snapshot"))
    product_info_monthly(spark, tables_dir, as_of, os.path.join(root, "product_info"), snapshot)
    monthly_change_extract(spark, tables_dir, first, last, os.path.join(root, "monthly_change_extract"),
                           run_id)
    return rider_history_monthly(spark, tables_dir, first, last, os.path.join(root, "rider_history"), run_id)


def lapse_training_panel(spark: SparkSession, tables_dir: str, first: int | None = None, last: int | None = None,
                         horizon: int = 3, out_dir: str | None = None) -> DataFrame:
    """Store, by month, each policy in force with its riders, cover and age, and whether it lapses within ``horizon`` months.

    Months without changes, and those too recent for their outcome to be known, are left out.
    """
    from riskloom.functions.columns import month_key
    from riskloom.plans import lapse
    from riskloom.sources.partitions import read_partitioned, run_by_parts
    t = _t(spark, tables_dir)
    present = sorted(r["ym"] for r in t.coverages.select(month_key("datime").alias("ym")).distinct().collect())
    months = [m for m in present if lapse.month_number(m) + horizon <= lapse.month_number(present[-1])
              and (first is None or m >= first) and (last is None or m <= last)]
    path = _store(spark, f"lapse_training_panel_{horizon}", tables_dir, out_dir)

    def build(chunk):
        return lapse.lapse_training_panel(t.coverages, t.policies, chunk, horizon)

    run_by_parts(spark, path, "ym", months, build, inputs=_files_state(spark, tables_dir, "coverages", "policies"))
    out = lapse.lapse_training_panel(t.coverages, t.policies, [200001], horizon)
    stored_schema = out.select(*[c for c in out.columns if c != "ym"], "ym").schema
    return read_partitioned(spark, path, stored_schema).where(F.col("ym").isin(months)).select(*out.columns)


LAPSE_HORIZON = 3


def lapse_model_report(spark: SparkSession, tables_dir: str, test_from: int = 202001, out_dir: str | None = None) -> DataFrame:
    """Train and save the lapse model, and report per decile how well it finds lapses from month ``test_from`` on."""
    from riskloom.plans import lapse_model as lm
    from riskloom.sources.models import load_newest, save_version
    folder = _store(spark, "lapse_model", tables_dir, out_dir)
    train, test = lm.split_panel(lapse_training_panel(spark, tables_dir, horizon=LAPSE_HORIZON), test_from, LAPSE_HORIZON)
    save_version(spark, lm.fit_lapse_model(train), folder)
    return lm.lapse_model_report(lm.score_lapse(load_newest(spark, folder), test))


def lapse_watch_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every policy in force at the end of the newest month, with its chance of a lapse by the saved model.

    Only the first use trains a model; :func:`lapse_model_report` fits a new one.
    """
    from riskloom.plans import lapse, lapse_model as lm
    from riskloom.sources.models import load_newest
    folder = _store(spark, "lapse_model", tables_dir, out_dir)
    model = load_newest(spark, folder)
    if model is None:
        lapse_model_report(spark, tables_dir, out_dir=out_dir)
        model = load_newest(spark, folder)
    t = _t(spark, tables_dir)
    today = lapse.lapse_training_panel(t.coverages, t.policies, [_newest_month(t.coverages)], 0)
    return lm.lapse_watch_list(lm.score_lapse(model, today))


def claim_covers_held(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim with the covers that its insured held when the event happened."""
    from riskloom.plans import exposure
    t = _t(spark, tables_dir)
    return exposure.claim_covers_held(_labels(t), t.coverages)


def policy_exposure_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken periods in which each policy was in force."""
    from riskloom.plans import exposure
    t = _t(spark, tables_dir)
    return exposure.policy_exposure_periods(t.coverages, t.policies, *(coverage_months(t.coverages) or (NO_MONTH, NO_MONTH)))


def claim_experience_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims over the time that policies were exposed to them, by main cover and policy year."""
    from riskloom.plans import exposure
    t = _t(spark, tables_dir)
    return exposure.claim_experience_study(policy_exposure_periods(spark, tables_dir), t.policies, t.claims, exposure.main_products(t.coverages))


def lapse_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of policies free of lapse by months since issue, per main cover and issue year."""
    from riskloom.plans import exposure
    t = _t(spark, tables_dir)
    return exposure.lapse_survival_curve(t.coverages, t.policies, *(coverage_months(t.coverages) or (NO_MONTH, NO_MONTH)))


def agent_month_claim_files(spark: SparkSession, tables_dir: str, months: list[int] | None = None,
                            out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Store agent-month claim counts one partition per event month, replacing only processed months."""
    from riskloom.functions.columns import month_key
    from riskloom.sources.partitions import read_partitioned, run_by_parts
    t = _t(spark, tables_dir)
    path = _store(spark, "agent_month_claims", tables_dir, out_dir)
    months = _all_months(spark, t, path) if months is None else months
    state = _files_state(spark, tables_dir, "proposals", "lives", "applicants", "claims", "policies")

    def build(chunk):
        return uw.agent_month_claims(_base(t).where(F.col("ym").isin(chunk)), _labels(t).where(month_key("eventdate").isin(chunk)))

    run_by_parts(spark, path, "ym", months, build, run_id=run_id, inputs=state)
    schema = build([]).select("agent_code", "claims", "ym").schema
    return read_partitioned(spark, path, schema).select("agent_code", "ym", "claims")


def incremental_model_table_refresh(spark: SparkSession, tables_dir: str, months: list[int] | None = None,
                                    store: str | None = None, run_id: str | None = None) -> DataFrame:
    """Replace the stored model-table rows of ``months`` with freshly computed rows.

    Only lives proposed in these months get features. Months are processed in chunks and
    recorded as finished, so a stopped run resumes; months not listed keep their stored rows, also
    when the input files have changed. Without ``months`` all are replaced.
    """
    from riskloom.sources.partitions import read_partitioned, run_by_parts
    inputs = _inputs(spark, tables_dir)
    path = _store(spark, "model_table_store", tables_dir, store)
    months = _all_months(spark, _t(spark, tables_dir), path) if months is None else months
    state = _inputs_state(spark, tables_dir)
    run_by_parts(spark, path, "ym", months, lambda chunk: mt.underwriting_model_table(inputs, chunk), run_id=run_id,
                 inputs=state)
    schema = spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in mt.MODEL_TYPES.items())).schema
    return read_partitioned(spark, path, schema).select(*mt.MODEL_COLUMNS)


# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    return _store(spark, "streams", tables_dir, out_dir)


def coverage_snapshot_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every coverage, kept from the coverage-change stream (restartable)."""
    from riskloom.sources.tables import table_path
    from riskloom.streaming.features import coverage_state_stream
    return coverage_state_stream(spark, table_path(tables_dir, "coverages"),
                                 _stream_root(spark, tables_dir, out_dir))


def answer_features_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Questionnaire features per answered life, kept from the answer stream (restartable)."""
    from riskloom.sources.tables import table_path
    from riskloom.streaming.features import answer_features_stream as features
    return features(spark, table_path(tables_dir, "answers"), _stream_root(spark, tables_dir, out_dir))


def client_label_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Client early-claim labels, kept from the claim stream against the static policies (restartable)."""
    from riskloom.sources.tables import table_path
    from riskloom.streaming.features import client_label_stream as labels
    return labels(spark, table_path(tables_dir, "claims"), _t(spark, tables_dir).policies,
                  _stream_root(spark, tables_dir, out_dir))


def answers_after_decision_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers given after the decision engine had judged the life, found as both arrive (restartable)."""
    from riskloom.sources.tables import table_path
    from riskloom.streaming.late_answers import answers_after_decision_stream as late_answers
    return late_answers(spark, table_path(tables_dir, "answers"), table_path(tables_dir, "decision_outcomes"), _stream_root(spark, tables_dir, out_dir))
