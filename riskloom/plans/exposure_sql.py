"""Reference SQL (DuckDB dialect) for the jobs on covers in force, exposure, group rates and early claims.

Like those in :mod:`riskloom.plans.reference_sql`, the statements go other ways than the Spark
code: events are compared with every change, periods are found by their ends, and those at risk
are counted anew for each month.
"""

from __future__ import annotations

from riskloom.plans.reference_sql import (ALCOHOL_FEATURE_SQL, ATTACH_LABELS_SQL, BASE_CTE, CLAIMS_CTE, FLAGS_CTE, IMPAIRMENT_COUNT_SQL,
                                          OCCUPATION_RISK_SQL, TOBACCO_FEATURES_SQL)

STATE_ORDER = "datime DESC, (validflag = '1') DESC, statcode DESC, sumins DESC NULLS LAST, crtable DESC NULLS LAST, lifcnum DESC NULLS LAST"

CLAIM_COVERS_HELD_SQL = f"""WITH {CLAIMS_CTE},
numbered AS (SELECT *, row_number() OVER () AS claim FROM claim_labels),
events AS (SELECT DISTINCT la_num, eventdate FROM claim_labels),
states AS (
  SELECT e.la_num AS client, e.eventdate AS at, c.*,
         row_number() OVER (PARTITION BY e.la_num, e.eventdate, policyid, life, coverage ORDER BY {STATE_ORDER}) AS rn
  FROM events e JOIN coverages c ON c.datime < e.eventdate
)
SELECT n.polno, n.la_num, n.claimtype, n.eventdate, n.label1, string_agg(s.crtable, ',' ORDER BY s.crtable) AS basket, count(s.crtable) AS n_codes
FROM numbered n LEFT JOIN states s ON s.client = n.la_num AND s.at = n.eventdate AND s.rn = 1 AND s.statcode = 'IF' AND s.lifcnum = n.la_num
GROUP BY n.claim, n.polno, n.la_num, n.claimtype, n.eventdate, n.label1"""

TIMELINE_CTE = f"""
timeline AS (
  SELECT *, lead(datime) OVER (PARTITION BY policyid, life, coverage ORDER BY datime) AS until FROM (
    SELECT *, row_number() OVER (PARTITION BY policyid, life, coverage, datime ORDER BY {STATE_ORDER}) AS rn FROM coverages) WHERE rn = 1
),
bounds AS (SELECT date_trunc('month', min(datime)) AS lo, date_trunc('month', max(datime)) + INTERVAL 1 MONTH AS hi FROM coverages),
products AS (SELECT policyid, crtable AS product FROM timeline WHERE life = 1 AND coverage = 1 AND until IS NULL)"""

PERIODS_CTE = f"""{TIMELINE_CTE},
spans AS (
  SELECT policyid, datime AS a, COALESCE(until, hi) AS b FROM timeline, bounds WHERE statcode = 'IF'
  UNION ALL
  SELECT t.policyid, greatest(issue_date, lo), min(datime) FROM timeline t JOIN policies p ON p.policyid = t.policyid, bounds
  WHERE life = 1 AND coverage = 1 AND issue_date IS NOT NULL GROUP BY t.policyid, issue_date, lo
),
real_spans AS (SELECT * FROM spans WHERE a < b),
starts AS (SELECT DISTINCT policyid, a FROM real_spans x WHERE NOT EXISTS (
  SELECT 1 FROM real_spans y WHERE y.policyid = x.policyid AND y.a < x.a AND y.b >= x.a)),
ends AS (SELECT DISTINCT policyid, b FROM real_spans x WHERE NOT EXISTS (
  SELECT 1 FROM real_spans y WHERE y.policyid = x.policyid AND y.a <= x.b AND y.b > x.b)),
periods AS (SELECT s.policyid, s.a AS start_time, min(e.b) AS end_time FROM starts s JOIN ends e ON e.policyid = s.policyid AND e.b > s.a GROUP BY s.policyid, s.a)"""

POLICY_EXPOSURE_PERIODS_SQL = f"""WITH {PERIODS_CTE}
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 31556952000000.0 AS exposure_years FROM periods"""

CLAIM_EXPERIENCE_STUDY_SQL = f"""WITH {PERIODS_CTE},
pieces AS (
  SELECT * FROM (
    SELECT policyid, y + 1 AS policy_year, greatest(epoch_us(start_time), epoch_us(issue_date) + y * 31556952000000) AS a,
           least(epoch_us(end_time), epoch_us(issue_date) + (y + 1) * 31556952000000) AS b
    FROM periods JOIN policies USING (policyid), (SELECT unnest(range(0, 60)) AS y) WHERE issue_date IS NOT NULL) WHERE a < b
),
hits AS (SELECT policyid, policy_year, count(*) AS n FROM pieces JOIN (SELECT DISTINCT * FROM claims) ON polno = policyid
         WHERE epoch_us(eventdate) >= a AND epoch_us(eventdate) < b GROUP BY policyid, policy_year),
exposed AS (SELECT policyid, policy_year, sum(b - a) / 31556952000000.0 AS years FROM pieces GROUP BY policyid, policy_year)
SELECT product, CAST(policy_year AS INTEGER) AS policy_year, count(*) AS policies, sum(years) AS exposure_years,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS claims, COALESCE(sum(n), 0) / sum(years) AS claim_rate
FROM exposed LEFT JOIN hits USING (policyid, policy_year) LEFT JOIN products USING (policyid) GROUP BY product, policy_year"""

LAPSE_SURVIVAL_CURVE_SQL = f"""WITH {TIMELINE_CTE},
exits AS (SELECT policyid, min(datime) AS left_at, arg_min(statcode, datime) AS statcode FROM timeline
          WHERE life = 1 AND coverage = 1 AND statcode <> 'IF' GROUP BY policyid),
watched AS (
  SELECT * FROM (
    SELECT product, year(issue_date) AS issue_year, greatest(0, datediff('month', issue_date, lo)) AS entry,
           datediff('month', issue_date, COALESCE(left_at, hi - INTERVAL 1 MONTH)) AS leaving, COALESCE(statcode = 'LA', false) AS lapse
    FROM products JOIN policies USING (policyid) LEFT JOIN exits USING (policyid), bounds WHERE issue_date IS NOT NULL) WHERE leaving >= 0
),
months AS (SELECT product, issue_year, leaving AS months, count(*) FILTER (WHERE lapse) AS lapses FROM watched GROUP BY ALL),
risks AS (SELECT m.*, (SELECT count(*) FROM watched w WHERE w.product IS NOT DISTINCT FROM m.product AND w.issue_year = m.issue_year
                       AND w.entry <= m.months AND m.months <= w.leaving) AS at_risk FROM months m)
SELECT product, CAST(issue_year AS INTEGER) AS issue_year, CAST(months AS INTEGER) AS months, at_risk, lapses,
       product(1 - lapses / at_risk) OVER (PARTITION BY product, issue_year ORDER BY months) AS survival FROM risks"""

STEADY_GROUP_RISK_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {FLAGS_CTE},
lives_ AS (
  SELECT 'agent' AS kind, CAST(agent_code AS VARCHAR) AS group_code, earlyclaim FROM base JOIN flags USING (proposal_number, life_seq) WHERE agent_code IS NOT NULL
  UNION ALL
  SELECT 'occupation', occupation, earlyclaim FROM ({OCCUPATION_RISK_SQL}) JOIN flags USING (proposal_number, life_seq)
),
g AS (SELECT kind, group_code, count(*) AS n, sum(earlyclaim) AS s, avg(earlyclaim) AS r FROM lives_ GROUP BY ALL),
averages AS (SELECT kind, sum(s) / sum(n) AS p FROM g GROUP BY kind),
sums AS (SELECT kind, p, sum(n) AS total, count(*) AS k, sum(n * r * (1 - r)) AS within, sum(n * (r - p) * (r - p)) AS between_, sum(n * n) AS squares
         FROM g JOIN averages USING (kind) GROUP BY kind, p),
parts AS (SELECT *, within / NULLIF(total - k, 0) AS w FROM sums),
spread AS (SELECT *, COALESCE(greatest((between_ - (k - 1) * w) / NULLIF(total - squares / total, 0), 0), 0) AS b FROM parts)
SELECT kind, group_code, n AS lives, CAST(s AS BIGINT) AS early_claimers, r AS raw_rate,
       p + COALESCE(n * b / NULLIF(n * b + w, 0), 0) * (r - p) AS steady_rate
FROM g JOIN spread USING (kind)"""

EARLY_CLAIM_REVIEW_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE},
lives_ AS (
  SELECT * FROM (
    SELECT b.*, CAST(p.policy_num AS BIGINT) AS polno,
           row_number() OVER (PARTITION BY b.client_code, CAST(p.policy_num AS BIGINT) ORDER BY b.proposal_id DESC, b.life_seq) AS rn
    FROM base b JOIN proposals p ON p.proposal_id = b.proposal_id WHERE regexp_full_match(p.policy_num, '[0-9]+')) WHERE rn = 1
)
SELECT DISTINCT c.polno, c.la_num, c.claimtype, c.eventdate, c.month_diff, l.proposal_number, l.life_seq, l.uw_decision,
       a.daily_alcohol_consumption, s.l12m_smoked, i.impairments_count, d.p3_decision,
       CASE WHEN l.proposal_number IS NOT NULL THEN CAST(EXISTS (
         SELECT 1 FROM medical_requests m WHERE m.la_info_id = l.la_info_id AND m.status IS DISTINCT FROM 'Inactive') AS INTEGER) END AS me_requested
FROM claim_labels c LEFT JOIN lives_ l ON l.client_code = c.la_num AND l.polno = c.polno
LEFT JOIN ({ALCOHOL_FEATURE_SQL}) a ON a.proposal_number = l.proposal_number AND a.life_seq = l.life_seq
LEFT JOIN ({TOBACCO_FEATURES_SQL}) s ON s.proposal_number = l.proposal_number AND s.life_seq = l.life_seq
LEFT JOIN ({IMPAIRMENT_COUNT_SQL}) i ON i.proposal_number = l.proposal_number AND i.life_seq = l.life_seq
LEFT JOIN ({ATTACH_LABELS_SQL}) d ON d.proposal_number = l.proposal_number AND d.life_seq = l.life_seq
WHERE c.claim24 = 1"""

EXPOSURE_SQL = {
    "claim_covers_held": CLAIM_COVERS_HELD_SQL,
    "policy_exposure_periods": POLICY_EXPOSURE_PERIODS_SQL,
    "claim_experience_study": CLAIM_EXPERIENCE_STUDY_SQL,
    "lapse_survival_curve": LAPSE_SURVIVAL_CURVE_SQL,
    "steady_group_risk": STEADY_GROUP_RISK_SQL,
    "early_claim_review": EARLY_CLAIM_REVIEW_SQL,
}
