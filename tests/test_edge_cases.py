"""Hand-computed cases for the feature rules, on rows built by each test."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.functions.columns import zero_pad
from riskloom.operators.gains import decile_report
from riskloom.operators.ranking import rank_deciles
from riskloom.plans import lapse
from riskloom.plans import underwriting as uw
from riskloom.sources.tables import Tables

from .tables import frame, ts

KEY = uw.KEY


def _claims_with_issue(spark, claims, issue="2019-01-01 00:00:00"):
    policies = frame(spark, "policies", [{"policyid": 1, "issue_date": ts(issue)}])
    return uw.claim_labels(frame(spark, "claims", claims), policies)


def test_months_since_issue_round_up_by_average_month(spark):
    # 730 days is 23.98 average months, 731 days is 24.01.
    rows = [{"polno": 1, "la_num": i, "claimtype": "MED ", "eventdate": ts(d), "faceamount": 1.0,
             "claimstatus": "P"}
            for i, d in enumerate(["2020-12-31 00:00:00", "2021-01-01 00:00:00",
                                   "2018-12-22 00:00:00", "2018-12-01 00:00:00"])]
    out = {r["la_num"]: r for r in _claims_with_issue(spark, rows).collect()}
    assert (out[0]["month_diff"], out[0]["claim24"]) == (24.0, 1)
    assert (out[1]["month_diff"], out[1]["claim24"]) == (25.0, 0)
    assert (out[2]["month_diff"], out[2]["claim24"]) == (0.0, 1)
    assert (out[3]["month_diff"], out[3]["claim24"]) == (-1.0, 0)


def test_supplied_months_win_over_dates(spark):
    rows = [{"polno": 1, "la_num": 1, "month_diff": 3.0, "eventdate": ts("2022-05-01 00:00:00"),
             "claimtype": "MED ", "faceamount": 1.0, "claimstatus": "P"}]
    assert _claims_with_issue(spark, rows).first()["month_diff"] == 3.0


def test_claim_type_labels_keep_trailing_blanks(spark):
    types = ["MED ", "CILTPD", "DTH ", "DTH", None]
    rows = [{"polno": 1, "la_num": i, "month_diff": 5.0, "claimtype": t, "eventdate": ts("2019-06-01 00:00:00"),
             "faceamount": 1.0, "claimstatus": "P"} for i, t in enumerate(types)]
    out = {r["la_num"]: "".join(str(r[f"label{k}"]) for k in range(1, 5))
           for r in _claims_with_issue(spark, rows).collect()}
    assert [out[i] for i in range(5)] == ["1101", "1001", "0010", "0001", "0001"]


def test_claims_without_policy_or_date_are_dropped(spark):
    rows = [{"polno": None, "la_num": 1, "eventdate": ts("2019-06-01 00:00:00"), "faceamount": 1.0,
             "claimstatus": "P"},
            {"polno": 1, "la_num": 2, "eventdate": None, "faceamount": 1.0, "claimstatus": "P"},
            {"polno": 2, "la_num": 3, "eventdate": ts("2019-06-01 00:00:00"), "faceamount": 1.0,
             "claimstatus": "P"}]
    # Policy 2 is unknown, so its months stay unknown and the claim is dropped too.
    assert _claims_with_issue(spark, rows).count() == 0


def _proposals(spark, rows):
    return frame(spark, "proposals", rows)


def test_current_version_ignores_versions_never_updated(spark):
    d = ts("2019-01-01 00:00:00")
    p = _proposals(spark, [
        {"proposal_id": 1, "proposal_num": "010000001", "proposal_date": d, "updated_date": d},
        {"proposal_id": 2, "proposal_num": "10000001", "proposal_date": d, "updated_date": d},
        {"proposal_id": 3, "proposal_num": "10000001", "proposal_date": d, "updated_date": None}])
    out = uw.latest_proposal_versions(p).collect()
    assert [(r["proposal_number"], r["proposal_id"], r["proposal_num_padded"]) for r in out] == \
        [(10000001, 2, "010000001")]


def test_owner_flag_spreads_over_client_code(spark):
    d = ts("2019-01-01 00:00:00")
    p = _proposals(spark, [{"proposal_id": 1, "proposal_num": "1", "proposal_date": d, "po_id": 10}])
    a = frame(spark, "applicants", [{"customer_id": 10, "client_code": 7}, {"customer_id": 11, "client_code": 7},
                                    {"customer_id": 12, "client_code": None}, {"customer_id": 13, "client_code": 8}])
    out = {r["customer_id"]: r["is_po"] for r in uw.owner_flag(a, p).collect()}
    assert out == {10: 1, 11: 1, 12: 0, 13: 0}


def _base(spark, lives):
    """A base frame with the columns the feature functions read."""
    cols = {"proposal_number": 1, "life_seq": 1, "la_info_id": None, "basic_component_id": None,
            "frequence": 1, "ym": 201901, "client_code": None, "agent_code": None,
            "proposal_date": ts("2019-12-28 00:00:00"), "dob": None, "height": None, "weight": None,
            "uw_decision": None}
    rows = [{**cols, **life} for life in lives]
    schema = ("proposal_number bigint, life_seq bigint, la_info_id bigint, basic_component_id bigint, "
              "frequence int, ym int, client_code bigint, agent_code bigint, proposal_date timestamp_ntz, "
              "dob string, height double, weight double, uw_decision string")
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def test_total_sum_assured_counts_basic_for_first_life_only(spark):
    base = _base(spark, [{"life_seq": 1, "la_info_id": 11, "basic_component_id": 100},
                         {"life_seq": 2, "la_info_id": 12, "basic_component_id": 100}])
    comps = frame(spark, "components", [
        {"component_id": 100, "sum_assured": 100.0, "component_status": "IF"},
        {"component_id": 1, "la_info_id": 11, "sum_assured": 10.0, "component_status": "IF"},
        {"component_id": 2, "la_info_id": 11, "sum_assured": 20.0, "component_status": "IF"}])
    out = {r["life_seq"]: r["total_sa"] for r in uw.total_sum_assured(base, comps).collect()}
    assert out == {1: 130.0, 2: 0.0}


def _answers(spark, rows):
    full = [{"proposal_number": 1, "client_id": 1, "question_code": "Q", "created_date": ts("2019-01-01 00:00:00"),
             **r} for r in rows]
    return frame(spark, "answers", full)


def test_alcohol_days_times_band_value(spark):
    base = _base(spark, [{"life_seq": 1}, {"life_seq": 2}])
    ans = _answers(spark, [
        {"question_locator": "Lifestyle.Alcohol.ConsumptionDaysPerWeek", "answer": "3"},
        {"question_locator": "Lifestyle.Alcohol.ConsumptionAmount", "answer": "3-4"},
        {"client_id": 2, "question_locator": "Lifestyle.Alcohol.ConsumptionDaysPerWeek", "answer": "3"},
        {"client_id": 2, "question_locator": "Lifestyle.Alcohol.ConsumptionAmount", "answer": "0"}])
    out = {r["life_seq"]: r["daily_alcohol_consumption"] for r in uw.alcohol_feature(base, ans).collect()}
    assert out == {1: 10.5, 2: None}


def test_latest_answer_wins_and_undated_answers_lose(spark):
    base = _base(spark, [{"life_seq": 1}])
    ans = _answers(spark, [
        {"question_locator": "A.ConsumptionDaysPerWeek", "answer": "2", "created_date": ts("2019-01-01 00:00:00")},
        {"question_locator": "A.ConsumptionDaysPerWeek", "answer": "5", "created_date": ts("2019-02-01 00:00:00")},
        {"question_locator": "A.ConsumptionDaysPerWeek", "answer": "7", "created_date": None},
        {"question_locator": "A.ConsumptionAmount", "answer": "1-2"}])
    assert uw.alcohol_feature(base, ans).first()["daily_alcohol_consumption"] == 7.5


def test_cigarettes_need_a_tobacco_use_answer(spark):
    base = _base(spark, [{"life_seq": 1}, {"life_seq": 2}])
    ans = _answers(spark, [
        {"question_locator": "Lifestyle.Tobacco.CigarettesPerDay", "answer": "10"},
        {"client_id": 2, "question_locator": "Lifestyle.Tobacco.TobaccoUse", "question_code": "Yes", "answer": "x"},
        {"client_id": 2, "question_locator": "Lifestyle.Tobacco.CigarettesPerDay", "answer": "4"}])
    out = {r["life_seq"]: (r["l12m_smoked"], r["avg_daily_cig"]) for r in uw.tobacco_features(base, ans).collect()}
    assert out == {1: (None, None), 2: ("Yes", "4")}


def test_second_impairment_group_zeroes_the_count(spark):
    base = _base(spark, [{"life_seq": 1}, {"life_seq": 2}, {"life_seq": 3}])
    rows = []
    for life in (1, 2):
        rows += [{"client_id": life, "question_locator": f"Medical.ImpairmentsGroup1[{i}].type", "answer": "a"}
                 for i in range(2)]
    rows.append({"client_id": 2, "question_locator": "Medical.ImpairmentsGroup2[0].detail", "answer": "b"})
    out = {r["life_seq"]: r["impairments_count"] for r in uw.impairment_count(base, _answers(spark, rows)).collect()}
    assert out == {1: 2, 2: 0, 3: 0}


def test_body_build_age_in_365_day_years_and_bmi(spark):
    base = _base(spark, [{"life_seq": 1, "dob": "2000-01-01", "height": 180.0, "weight": 81.0},
                         {"life_seq": 2, "dob": "1899-06-01", "height": 180.0, "weight": 81.0},
                         {"life_seq": 3, "dob": "1985-02-31", "height": 180.0, "weight": 81.0},
                         {"life_seq": 4, "dob": "1990-05-05", "height": 0.0, "weight": 81.0}])
    out = {r["life_seq"]: (r["attended_age"], r["bmi"]) for r in uw.body_build(base).collect()}
    assert set(out) == {1, 4}
    assert out[1][0] == 20 and abs(out[1][1] - 25.0) < 1e-9
    assert out[4][1] is None


def test_cubic_extension_of_exact_cubic(spark):
    tf = frame(spark, "term_factors", [{"benefit_term": t, "factor_pow7": float(t ** 3),
                                        "factor_others": float(t ** 3)} for t in range(1, 48)])
    out = {r["benefit_term"]: r for r in uw.factor_curve_extension(tf).collect()}
    assert len(out) == 77
    assert sum(r["predicted"] for r in out.values()) == 30
    assert abs(out[48]["factor_pow7"] - 110592) < 1e-4
    assert abs(out[77]["factor_others"] - 456533) < 1e-3


def test_weighted_exposure_mixes_term_and_flat_factors(spark):
    base = _base(spark, [{"life_seq": 1, "frequence": 12}])
    covers = spark.createDataFrame(
        [(1, 1, "OPW7", 10.0, 5, None, 12), (1, 1, "FLAT", 100.0, 5, None, 12), (1, 1, "NONE", 7.0, 5, None, 12)],
        "proposal_number bigint, life_seq bigint, component_code string, sum_assured double, premium_term int, "
        "component_type string, frequence int")
    curve = spark.createDataFrame([(5, 2.0, 3.0, False)],
                                  "benefit_term int, factor_pow7 double, factor_others double, predicted boolean")
    flat = spark.createDataFrame([("FLAT", 0.5, "observed")], "code string, flat_factor double, source string")
    assert uw.weighted_exposure(base, covers, curve, flat).first()["manually_uab"] == 290.0


def test_basket_codes_sorted_before_matching(spark):
    rows = spark.createDataFrame([(1, "B"), (1, "A"), (2, "A"), (2, "B"), (2, "A")], "k bigint, code string")
    out = {r["k"]: r["basket"] for r in uw.sorted_code_list(rows, ["k"], "code").collect()}
    assert out == {1: "A,B", 2: "A,A,B"}


def test_prior_history_uses_strictly_earlier_months(spark):
    # Two labelled claims in January, one in March; lives proposed January to April.
    claims = spark.createDataFrame([("X", 201901, 1), ("X", 201901, 1), ("X", 201903, 1)],
                                   "occupation string, ym int, label1 int")
    lives = spark.createDataFrame([("X", m) for m in (201901, 201902, 201903, 201904)], "occupation string, ym int")
    prior = uw.prior_label_score(lives, claims, "occupation")
    out = {r["ym"]: (r["prior_label1_sum"] if r["prior_rows"] > 0 else None) for r in prior.collect()}
    assert [out[m] for m in (201901, 201902, 201903, 201904)] == [None, 2, 2, 3]


def test_rider_history_counts_families(spark):
    cov = frame(spark, "coverages", [
        {"policyid": 1, "life": 1, "coverage": c, "crtable": code, "statcode": "IF", "validflag": "1",
         "sumins": s, "rider_flag": 1, "datime": ts("2019-03-05 00:00:00")}
        for c, code, s in [(2, "HCR", 10.0), (3, "HSR", 20.0), (4, "ADD", 5.0)]])
    r = lapse.rider_history_monthly(lapse.monthly_change_extract(cov, 201903, 201903)).first()
    assert (r["health_r"], r["accident_r"], r["ci_r"], r["sumins"], r["rider_flag"]) == (2, 1, None, 35.0, 3)


def test_midnight_on_the_first_belongs_to_that_month(spark):
    cov = frame(spark, "coverages", [{"policyid": 1, "life": 1, "coverage": 1, "statcode": "IF",
                                      "validflag": "1", "rider_flag": 0, "datime": ts("2019-02-01 00:00:00")}])
    assert lapse.monthly_change_extract(cov, 201901, 201901).count() == 0
    assert [r["ym"] for r in lapse.monthly_change_extract(cov, 201902, 201902).collect()] == [201902]


def test_zero_pad_never_cuts(spark):
    df = spark.createDataFrame([("123",), ("1234567890",)], "v string")
    assert [r[0] for r in df.select(zero_pad("v", 9)).collect()] == ["000000123", "1234567890"]


def test_decile_sizes_follow_position_edges(spark):
    df = spark.createDataFrame([(i, 1, i % 3) for i in range(25)], "proposal_number bigint, life_seq bigint, score bigint")
    ranked = rank_deciles(df, "score", KEY)
    sizes = {r["decile"]: r["count"] for r in ranked.groupBy("decile").count().collect()}
    assert [sizes[d] for d in range(1, 11)] == [3, 2, 3, 2, 3, 2, 2, 3, 2, 3]


def test_too_few_rows_for_deciles_fails(spark):
    import pytest
    df = spark.createDataFrame([(i, 1, i) for i in range(10)], "proposal_number bigint, life_seq bigint, score bigint")
    with pytest.raises(Exception):
        rank_deciles(df, "score", KEY).collect()


def test_gains_report_when_only_the_riskiest_tenth_is_positive(spark):
    df = spark.createDataFrame([(i, 1, i, 1 if i >= 90 else 0) for i in range(100)],
                               "proposal_number bigint, life_seq bigint, score bigint, label int")
    report = {r["decile"]: r for r in decile_report(rank_deciles(df, "score", KEY)).collect()}
    assert report[10]["pct_risk_covered"] == 1.0
    assert abs(report[10]["risk_if_xpress"] - 0.1) < 1e-12
    assert abs(report[9]["cs_risk_rate"] - 0.5) < 1e-12
    assert report[9]["risk_if_xpress"] == 0.0
    assert report[10]["target_xpress_rate"] == "100%"


def test_hot_score_is_split_across_ranges(spark):
    # A third of the rows share one score; positions must still be exact and unique.
    rows = [(i, 1, 0 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "proposal_number bigint, life_seq bigint, score bigint")
    ranked = rank_deciles(df, "score", KEY, num_partitions=16).select("proposal_number", "position").collect()
    expected = sorted(rows, key=lambda r: (r[2], r[0]))
    want = {r[0]: i for i, r in enumerate(expected)}
    assert {r["proposal_number"]: r["position"] for r in ranked} == want


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    from riskloom import jobs
    a = sorted(jobs.occupation_risk(spark, small_tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(jobs.occupation_risk(spark, small_tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_later_claims_do_not_change_prior_scores(spark):
    claims = spark.createDataFrame([("X", 201901, 1)], "occupation string, ym int, label1 int")
    more = claims.unionByName(spark.createDataFrame([("X", 201903, 1), ("X", 201905, 1)],
                                                    "occupation string, ym int, label1 int"))
    lives = spark.createDataFrame([("X", 201903)], "occupation string, ym int")
    a = uw.prior_label_score(lives, claims, "occupation").where(F.col("ym") == 201903).first()
    b = uw.prior_label_score(lives, more, "occupation").where(F.col("ym") == 201903).first()
    assert a["prior_label1_sum"] == b["prior_label1_sum"] == 1


def test_null_keys_bypass_the_join_and_keep_their_rows(spark):
    from riskloom.operators.joins import left_join_on_key
    # A third of the rows carry no key.
    left = spark.createDataFrame([(i, None if i % 3 == 0 else i % 5) for i in range(30)], "id bigint, k bigint")
    right = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    out = {r["id"]: r["v"] for r in left_join_on_key(left, right, "k").collect()}
    assert len(out) == 30
    assert all(out[i] is None for i in range(0, 30, 3))
    assert out[1] == "a" and out[2] == "b" and out[4] is None


def test_hot_key_keeps_exact_results(spark):
    from riskloom.operators.latest import latest_per_key
    # Key 0 holds a third of all rows; the latest row per key must still be exact.
    rows = [(0 if i % 3 == 0 else i % 50, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(16)
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    want = {}
    for k, v in rows:
        want[k] = max(v, want.get(k, -1))
    assert got == want


def test_hot_answer_key_keeps_every_locator(spark):
    # One life answers most of the questionnaire rows; its counts must stay whole.
    rows = [{"question_locator": f"Medical.ImpairmentsGroup1[{i % 40}].type", "answer": str(i),
             "created_date": ts(f"2019-01-{1 + i % 28:02d} 00:00:00")} for i in range(2000)]
    rows += [{"client_id": 2, "question_locator": "Medical.ImpairmentsGroup1[0].type", "answer": "x"}]
    out = {r["client_id"]: r["impairments_count"] for r in uw.answer_features(_answers(spark, rows)).collect()}
    assert out == {1: 40, 2: 1}


def test_positions_from_many_partitions_with_a_hot_score(spark):
    from riskloom.operators.ranking import exact_positions
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, null, if(id % 5 < 4, 7, id)) as score").repartition(80)
    ranked = exact_positions(rows, ["score", "id"], 64).collect()
    want = sorted(ranked, key=lambda r: (r["score"] is not None, r["score"] or 0, r["id"]))
    assert [r["position"] for r in want] == list(range(3000)) and {r["n_rows"] for r in ranked} == {3000}


def test_one_month_bound_is_enough(spark, small_tables, scratch):
    from pyspark.sql import functions as F
    from riskloom import jobs
    found = jobs.monthly_change_extract(spark, small_tables, first=201901, out_dir=scratch)
    assert found.agg(F.min("ym")).first()[0] >= 201901


def test_latest_answers_spread_a_file_before_they_sort_it(spark, small_tables):
    plan = uw.latest_answers(Tables(spark, small_tables).answers)._jdf.queryExecution().executedPlan().toString()
    # The plan's text begins with the result and ends with the scan.
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Aggregate(")


def test_answer_features_shuffle_the_answers_once(spark, small_tables):
    plan = uw.answer_features(Tables(spark, small_tables).answers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_life_covers_agree_with_each_feature_by_itself(spark):
    life = "proposal_number bigint, life_seq bigint"
    rows = [(1, 1, "HCR", 10.0, 5, "Health", 1), (1, 1, "HCR", 20.0, 5, "Health", 1), (1, 1, "ADD", None, 5, "Accident", 1),
            (2, 1, "OPW7", 30.0, 7, "Investment", 2), (3, 1, "XYZ", 40.0, None, None, 4)]
    covers = spark.createDataFrame(rows, f"{life}, component_code string, sum_assured double, premium_term int, component_type string, frequence int")
    factors = (spark.createDataFrame([(7, 0.5, 0.25)], "benefit_term int, factor_pow7 double, factor_others double"),
               spark.createDataFrame([("HCR", 0.1), ("ADD", 0.2)], "code string, flat_factor double"))
    found = sorted(uw.life_covers(covers, *factors).select(*uw.KEY, "ds_ps_ismedci", "manually_uab", "basket").collect())
    assert [tuple(r) for r in found] == [(1, 1, 1, 3.0, "ADD,HCR,HCR"), (2, 1, 0, 30.0, "OPW7"), (3, 1, None, 0.0, "XYZ")]
    apart = (uw.cover_exposure(covers, *factors).join(uw.product_mix_flag(covers.select(*uw.KEY).distinct(), covers), uw.KEY)
             .join(uw.life_baskets(covers.select(*uw.KEY).distinct(), covers), uw.KEY))
    assert found == sorted(apart.select(*uw.KEY, "ds_ps_ismedci", "manually_uab", "basket").collect())
