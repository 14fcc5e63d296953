"""Covers in force, exposure, survival and group rates: against reference SQL, and on cases worked out by hand."""

from __future__ import annotations

from itertools import combinations

import pytest

from riskloom import jobs
from riskloom.plans import exposure, group_risk
from riskloom.plans import underwriting as uw
from riskloom.plans.exposure_sql import EXPOSURE_SQL

from .compare import assert_same, duck
from .tables import frame, ts


@pytest.mark.parametrize("name", sorted(EXPOSURE_SQL))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    connection = duck(folder)
    connection.execute(f"CREATE VIEW medical_requests AS SELECT * FROM read_parquet('{folder}/medical_requests.parquet')")
    assert_same(getattr(jobs, name)(spark, folder), connection, EXPOSURE_SQL[name])


def change(policy: int, at: str, statcode: str = "IF", code: str = "AAA", cover: int = 1, client: int | None = 7, sumins: float = 1.0) -> dict:
    return {"policyid": policy, "life": 1, "coverage": cover, "crtable": code, "statcode": statcode, "validflag": "1", "sumins": sumins,
            "rider_flag": 0, "lifcnum": client, "datime": ts(at)}


def test_later_changes_do_not_alter_what_an_event_saw(spark):
    claims = frame(spark, "claims", [{"polno": 1, "la_num": 7, "claimstatus": "P", "claimtype": "MED", "faceamount": 1.0, "month_diff": 3.0, "eventdate": ts(at)}
                                     for at in ("2018-02-01", "2018-03-01", "2018-03-01", "2018-03-02", "2018-05-01")])
    labels = uw.claim_labels(claims, frame(spark, "policies", []))
    changes = [change(1, "2018-02-01"), change(1, "2018-02-01", code="BBB", cover=2), change(2, "2018-02-10", code="BBB"),
               change(1, "2018-03-01", "LA", "BBB", 2), change(2, "2018-04-01", client=8, code="BBB"), change(3, "2018-01-01", code=None)]

    def held(rows):
        found = exposure.claim_covers_held(labels, frame(spark, "coverages", rows)).collect()
        return sorted((r["eventdate"].strftime("%m-%d"), r["basket"], r["n_codes"]) for r in found)
    want = [("02-01", None, 0), ("03-01", "AAA,BBB,BBB", 3), ("03-01", "AAA,BBB,BBB", 3), ("03-02", "AAA,BBB", 2), ("05-01", "AAA", 1)]
    assert held(changes) == want == held([*changes, *changes]) == held([*changes, change(1, "2018-05-01", "LA"), change(9, "2018-06-01")])


def test_periods_merge_touching_spans(spark):
    changes = [change(1, "2018-03-01", "LA"), change(1, "2018-04-01"), change(1, "2018-05-01", "SU"), change(1, "2018-05-01", cover=2),
               change(1, "2018-06-01", "LA", cover=2), change(2, "2018-02-01", "LA"), change(3, "2018-07-10")]
    policies = frame(spark, "policies", [{"policyid": 1, "issue_date": ts("2018-02-10")}, {"policyid": 2}, {"policyid": 3, "issue_date": ts("2018-08-01")}])
    found = exposure.policy_exposure_periods(frame(spark, "coverages", changes), policies, 201802, 201807).collect()
    assert sorted((r["policyid"], str(r["start_time"].date()), str(r["end_time"].date())) for r in found) == [
        (1, "2018-02-10", "2018-03-01"), (1, "2018-04-01", "2018-06-01"), (3, "2018-07-10", "2018-08-01")]


def test_survival_by_hand(spark):
    """Five policies of one month: lapses after 2 and 4 months, one surrendered after 2, two still in force."""
    exits = {1: ("2018-03-05", "LA"), 2: ("2018-03-20", "SU"), 3: ("2018-05-01", "LA")}
    changes = [change(i, "2018-01-02") for i in range(1, 6)] + [change(i, at, code) for i, (at, code) in exits.items()] + [change(99, "2018-06-30")]
    policies = frame(spark, "policies", [{"policyid": i, "issue_date": ts("2018-01-01")} for i in range(1, 6)])
    found = exposure.lapse_survival_curve(frame(spark, "coverages", changes), policies, 201801, 201806).collect()
    got = [(r["months"], r["at_risk"], r["lapses"], round(r["survival"], 9)) for r in sorted(found, key=lambda r: r["months"])]
    assert got == [(2, 5, 1, 0.8), (4, 3, 1, round(0.8 * 2 / 3, 9)), (5, 2, 0, round(0.8 * 2 / 3, 9))]


def test_steady_rates_are_nearer_to_planted_ones(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    planted = rng.beta(4, 36, 400)
    sizes = rng.integers(5, 200, 400)
    rows = [("agent", str(i), int(n), int(rng.binomial(n, p))) for i, (p, n) in enumerate(zip(planted, sizes))]
    found = group_risk.shrunken_rates(spark.createDataFrame(rows, "kind string, group_code string, lives bigint, early_claimers bigint")).collect()
    raw, steady = (np.array([(r[c] - planted[int(r["group_code"])]) ** 2 for r in found]).mean() for c in ("raw_rate", "steady_rate"))
    assert steady < 0.6 * raw


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_combinations_equal_brute_force(spark, small_tables, share):
    held: dict = {}
    for r in jobs.component_master(spark, small_tables).collect():
        held.setdefault((r["proposal_number"], r["life_seq"]), set()).update({r["component_code"]} - {None})
    early = {(r["proposal_number"], r["life_seq"]): r["earlyclaim"] for r in jobs.underwriting_flags(spark, small_tables).collect()}
    counts: dict = {}
    for life, codes in held.items():
        for k in range(1, len(codes) + 1):
            for c in combinations(sorted(codes), k):
                n, p = counts.get(c, (0, 0))
                counts[c] = n + 1, p + early[life]
    overall = sum(early[k] for k in held) / len(held)
    want = {",".join(c): (len(c), n, p, p / n, round(p / n / overall, 9)) for c, (n, p) in counts.items() if n / len(held) >= share}
    found = jobs.cover_combination_claims(spark, small_tables, share).collect()
    assert {r["combination"]: (r["n_codes"], r["lives"], r["early_claimers"], r["early_rate"], round(r["lift"], 9)) for r in found} == want and len(found) == len(want)
