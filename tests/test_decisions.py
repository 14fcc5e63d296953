"""Decisions of the old and the new engine, medical requests and rated codes, on hand-made rows."""

from __future__ import annotations

from riskloom.plans import decisions
from riskloom.plans import underwriting as uw
from riskloom.sources.schemas import DECISION_SCHEMAS

from .tables import frame, ts


def extract(spark, name, rows):
    schema = DECISION_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def lives(spark):
    return spark.createDataFrame([(7, 1, 70, 700), (7, 4, 71, 701), (8, 1, 72, 702), (9, 1, 73, None)],
                                 "proposal_number long, life_seq long, la_info_id long, client_code long")


def old_runs(spark):
    run = dict(underwriten_date=ts("2017-01-02"), client_num1="700", client_num2=" ", client_num4="701")
    return extract(spark, "legacy_decisions", [
        run | dict(proposal_num=7, decision_code="1LIFE", decision_data="Decline", underwriten_date=ts("2017-01-01")),
        run | dict(proposal_num=7, decision_code="1LIFE", decision_data="Standard"),
        run | dict(proposal_num=7, decision_code="1HLTH", decision_data="Refer: build"),
        run | dict(proposal_num=7, decision_code="4LIFE", decision_data="Decline"),
        run | dict(proposal_num=9, decision_code="1LIFE", decision_data="Standard")])


def requests(spark):
    return extract(spark, "medical_requests", [
        dict(la_info_id=70, status="Inactive"), dict(la_info_id=71, status="Inactive"), dict(la_info_id=71, status="Active"),
        dict(la_info_id=72, status=None), dict(la_info_id=None, status="Active")])


def test_old_outcomes_use_the_latest_run_of_each_code_and_reach_the_fourth_life(spark):
    rows = decisions.legacy_decision_outcomes(old_runs(spark)).where("proposal_num = 7").collect()
    assert {(r.life_seq, r.client_code, r.old_decisionengine_result) for r in rows} == {
        (1, "00000700", "Refer: build,Standard"), (4, "00000701", "Decline")}
    assert {tuple(r)[-3:] for r in rows if r.life_seq == 4} == {(0, 0, 1)}


def test_medical_request_counts_unless_inactive(spark):
    found = decisions.medical_request_flag(lives(spark), requests(spark)).collect()
    assert {tuple(r) for r in found} == {(7, 1, 0), (7, 4, 1), (8, 1, 1), (9, 1, 0)}


def test_rated_codes(spark):
    codes = spark.createDataFrame([("RAT",), ("RCI",), ("STD",), (None,)], "xpressdcs string")
    assert [r.old_decisionengine_uwdec for r in decisions.legacy_decision_flag(codes).collect()] == [1, 1, 0, 0]


def test_migration_counts_each_life_that_both_engines_judged_once(spark):
    run = dict(created_date=ts("2018-01-01"))
    outcomes = frame(spark, "decision_outcomes", [
        run | dict(proposal_number=7, client_id=1, final_decision="Xpress"),
        run | dict(proposal_number=7, client_id=1, final_decision="Refer", created_date=ts("2018-01-02")),
        run | dict(proposal_number=7, client_id=4), run | dict(proposal_number=8, client_id=1, final_decision="Xpress"),
        run | dict(proposal_number=9, client_id=1, final_decision="Refer")])
    claims = frame(spark, "claims", [dict(polno=1, la_num=701, claimstatus="AC", claimtype="MED ", month_diff=3.0,
                                          faceamount=1.0, eventdate=ts("2019-04-01"))])
    policies = frame(spark, "policies", [dict(policyid=1, issue_date=ts("2019-01-01"))])
    old = decisions.legacy_decision_outcomes(old_runs(spark))
    rows = decisions.decision_engine_migration(lives(spark), old, outcomes, uw.claim_labels(claims, policies),
                                               requests(spark)).collect()
    assert {tuple(r) for r in rows} == {(1, 1, 0, "Refer", 1, 0, 0, 0.0), (0, 0, 1, None, 1, 1, 1, 1.0),
                                        (1, 0, 0, "Refer", 1, 0, 0, 0.0)}
