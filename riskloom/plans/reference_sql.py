"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as views under
their table names. They are written independently of the Spark code (plain window
ranks instead of struct maxima, correlated subqueries instead of running windows)
and serve as test oracles: ``tests/`` runs them in DuckDB and compares results.
"""

from __future__ import annotations

CLAIMS_CTE = """
claim_rows AS (
  SELECT c.polno, c.la_num, c.agentnumber, c.claimtype, c.eventdate, p.issue_date,
         COALESCE(c.month_diff,
                  CAST(ceil((epoch_us(c.eventdate) - epoch_us(p.issue_date)) / 2629746000000.0) AS DOUBLE))
           AS month_diff
  FROM claims c LEFT JOIN policies p ON p.policyid = c.polno
  WHERE c.polno IS NOT NULL AND c.eventdate IS NOT NULL
),
claim_labels AS (
  SELECT polno, la_num, agentnumber, claimtype, eventdate, issue_date, month_diff,
    CAST(CASE WHEN month_diff >= 0 AND month_diff <= 12 THEN 1 ELSE 0 END AS INTEGER) AS claim12,
    CAST(CASE WHEN month_diff >= 0 AND month_diff <= 24 THEN 1 ELSE 0 END AS INTEGER) AS claim24,
    CASE WHEN COALESCE(strpos(claimtype, 'MED') > 0 OR strpos(claimtype, 'CIL') > 0, false)
         THEN 'medci' ELSE 'life' END AS ds_claimtype,
    CAST(CASE WHEN month_diff BETWEEN 0 AND 24
               AND COALESCE(strpos(claimtype, 'MED') > 0 OR strpos(claimtype, 'CIL') > 0, false)
         THEN 1 ELSE 0 END AS INTEGER) AS label1,
    CAST(CASE WHEN month_diff BETWEEN 0 AND 24
               AND COALESCE(strpos(claimtype, 'MED') > 0 OR strpos(claimtype, 'CIL') > 0, false)
               AND strpos(claimtype, 'TPD') = 0
         THEN 1 ELSE 0 END AS INTEGER) AS label2,
    CAST(CASE WHEN month_diff BETWEEN 0 AND 24 AND claimtype IS NOT DISTINCT FROM 'DTH '
         THEN 1 ELSE 0 END AS INTEGER) AS label3,
    CAST(CASE WHEN month_diff BETWEEN 0 AND 24 AND claimtype IS DISTINCT FROM 'DTH '
         THEN 1 ELSE 0 END AS INTEGER) AS label4
  FROM claim_rows WHERE month_diff IS NOT NULL
),
client_labels AS (
  SELECT la_num, CAST(max(label1) AS INTEGER) AS label1, CAST(max(label2) AS INTEGER) AS label2,
         CAST(max(label3) AS INTEGER) AS label3, CAST(max(label4) AS INTEGER) AS label4,
         count(*) AS claim_rows
  FROM claim_labels WHERE la_num IS NOT NULL GROUP BY la_num
)"""

BASE_CTE = """
versions AS (
  SELECT * FROM (
    SELECT p.*, CAST(proposal_num AS BIGINT) AS proposal_number,
           row_number() OVER (PARTITION BY CAST(proposal_num AS BIGINT) ORDER BY proposal_id DESC) AS rn
    FROM proposals p
    WHERE updated_date IS NOT NULL AND regexp_full_match(proposal_num, '[0-9]+')
  ) WHERE rn = 1
),
owners AS (SELECT DISTINCT po_id AS customer_id FROM proposals WHERE po_id IS NOT NULL),
customer_flags AS (
  SELECT a.*, CASE WHEN a.customer_id IN (SELECT customer_id FROM owners) THEN 1 ELSE 0 END AS in_owner
  FROM applicants a
),
profile AS (
  SELECT f.customer_id, f.client_code, f.dob, f.height, f.weight, f.gender, f.married_status,
         f.average_income,
         CAST(CASE WHEN f.in_owner = 1 OR EXISTS (
                 SELECT 1 FROM customer_flags g
                 WHERE g.client_code = f.client_code AND g.in_owner = 1) THEN 1 ELSE 0 END AS INTEGER) AS is_po
  FROM customer_flags f
),
version_lives AS (
  SELECT * FROM (
    SELECT v.proposal_number, l.life_seq, v.proposal_id, l.la_info_id, l.customer_id, l.uw_decision,
           v.proposal_date, v.agent_code, v.frequence, v.basic_component_id, v.total_premium, v.ape,
           row_number() OVER (PARTITION BY v.proposal_id, l.life_seq
                              ORDER BY l.la_info_id DESC, l.customer_id DESC, l.uw_decision DESC) AS rn
    FROM versions v JOIN lives l ON l.proposal_id = v.proposal_id
    WHERE l.life_seq IS NOT NULL
  ) WHERE rn = 1
),
base AS (
  SELECT vl.proposal_number, vl.life_seq, vl.proposal_id, vl.la_info_id, vl.customer_id,
         vl.uw_decision, pr.client_code, pr.dob, pr.height, pr.weight, pr.gender, pr.married_status,
         pr.average_income, vl.proposal_date, vl.agent_code, vl.frequence, vl.basic_component_id,
         vl.total_premium, vl.ape,
         CAST(year(vl.proposal_date) * 100 + month(vl.proposal_date) AS INTEGER) AS ym,
         CAST(COALESCE(pr.is_po, 0) AS INTEGER) AS is_po
  FROM version_lives vl LEFT JOIN profile pr ON pr.customer_id = vl.customer_id
)"""

ANSWERS_CTE = """
life_answers AS (
  SELECT a.* FROM answers a
  JOIN base b ON b.proposal_number = a.proposal_number AND b.life_seq = a.client_id
),
days AS (
  SELECT proposal_number, client_id, answer FROM (
    SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id
                                 ORDER BY created_date DESC NULLS LAST, answer DESC NULLS LAST) AS rn
    FROM life_answers WHERE strpos(question_locator, 'ConsumptionDaysPerWeek') > 0) WHERE rn = 1
),
amounts AS (
  SELECT proposal_number, client_id, answer FROM (
    SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id
                                 ORDER BY created_date DESC NULLS LAST, answer DESC NULLS LAST) AS rn
    FROM life_answers WHERE strpos(question_locator, 'ConsumptionAmount') > 0) WHERE rn = 1
),
tobacco AS (
  SELECT proposal_number, client_id, question_code FROM (
    SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id
                                 ORDER BY created_date DESC NULLS LAST, question_code DESC NULLS LAST,
                                          answer DESC NULLS LAST) AS rn
    FROM life_answers WHERE strpos(question_locator, 'TobaccoUse') > 0) WHERE rn = 1
),
cigarettes AS (
  SELECT proposal_number, client_id, answer FROM (
    SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id
                                 ORDER BY created_date DESC NULLS LAST, question_code DESC NULLS LAST,
                                          answer DESC NULLS LAST) AS rn
    FROM life_answers WHERE strpos(question_locator, 'CigarettesPerDay') > 0) WHERE rn = 1
),
locator_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id, question_locator
                                 ORDER BY created_date DESC NULLS LAST, answer DESC NULLS LAST) AS rn
    FROM life_answers) WHERE rn = 1
),
impairments AS (
  SELECT proposal_number, client_id, count(*) AS n FROM locator_latest
  WHERE regexp_matches(question_locator, '.type') AND answer IS NOT NULL
  GROUP BY proposal_number, client_id
),
group2 AS (
  SELECT DISTINCT proposal_number, client_id FROM life_answers
  WHERE strpos(question_locator, 'mpairmentsGroup2') > 0
)"""

PROPOSAL_LIFE_BASE_SQL = f"WITH {BASE_CTE}\nSELECT * FROM base"

CLAIM_LABELS_SQL = f"WITH {CLAIMS_CTE}\nSELECT * FROM claim_labels"

CLIENT_CLAIM_LABELS_SQL = f"WITH {CLAIMS_CTE}\nSELECT * FROM client_labels"

LATEST_PROPOSAL_VERSIONS_SQL = f"""WITH {BASE_CTE}
SELECT proposal_number, proposal_id,
       CASE WHEN length(proposal_num) < 9 THEN lpad(proposal_num, 9, '0') ELSE proposal_num END
         AS proposal_num_padded,
       proposal_date, updated_date, agent_code, frequence, basic_component_id, total_premium, ape,
       office_code
FROM versions"""

OWNER_FLAG_SQL = f"WITH {BASE_CTE}\nSELECT customer_id, client_code, is_po FROM profile"

TOTAL_SUM_ASSURED_SQL = f"""WITH {BASE_CTE},
riders AS (SELECT la_info_id, COALESCE(sum(sum_assured), 0) AS rider_sa
           FROM components WHERE la_info_id IS NOT NULL GROUP BY la_info_id)
SELECT b.proposal_number, b.life_seq,
  CASE WHEN b.basic_component_id IS NULL THEN NULL
       WHEN b.life_seq = 1 AND c.sum_assured IS NULL THEN NULL
       ELSE COALESCE(r.rider_sa, 0) + CASE WHEN b.life_seq = 1 THEN c.sum_assured ELSE 0 END
  END AS total_sa
FROM base b
LEFT JOIN riders r ON r.la_info_id = b.la_info_id
LEFT JOIN components c ON c.component_id = b.basic_component_id"""

ALCOHOL_FEATURE_SQL = f"""WITH {BASE_CTE}, {ANSWERS_CTE}
SELECT b.proposal_number, b.life_seq,
  CASE WHEN regexp_full_match(d.answer, '\\s*[+-]?[0-9]+\\s*')
       THEN TRY_CAST(trim(d.answer, ' \t\n\r') AS BIGINT) END
  * CASE m.answer WHEN '1-2' THEN 1.5 WHEN '3-4' THEN 3.5 WHEN '5-6' THEN 5.5
                  WHEN '7-10' THEN 8.5 WHEN '>10' THEN 20.0 END AS daily_alcohol_consumption
FROM base b
LEFT JOIN days d ON d.proposal_number = b.proposal_number AND d.client_id = b.life_seq
LEFT JOIN amounts m ON m.proposal_number = b.proposal_number AND m.client_id = b.life_seq"""

TOBACCO_FEATURES_SQL = f"""WITH {BASE_CTE}, {ANSWERS_CTE}
SELECT b.proposal_number, b.life_seq, t.question_code AS l12m_smoked,
       CASE WHEN t.question_code IS NOT NULL OR t.client_id IS NOT NULL THEN c.answer END AS avg_daily_cig
FROM base b
LEFT JOIN tobacco t ON t.proposal_number = b.proposal_number AND t.client_id = b.life_seq
LEFT JOIN cigarettes c ON c.proposal_number = b.proposal_number AND c.client_id = b.life_seq"""

IMPAIRMENT_COUNT_SQL = f"""WITH {BASE_CTE}, {ANSWERS_CTE}
SELECT b.proposal_number, b.life_seq,
  CAST(CASE WHEN g.client_id IS NOT NULL THEN 0 ELSE COALESCE(i.n, 0) END AS BIGINT) AS impairments_count
FROM base b
LEFT JOIN impairments i ON i.proposal_number = b.proposal_number AND i.client_id = b.life_seq
LEFT JOIN group2 g ON g.proposal_number = b.proposal_number AND g.client_id = b.life_seq"""

BODY_BUILD_SQL = f"""WITH {BASE_CTE},
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN TRY_CAST(try_strptime(dob, '%Y-%m-%d') AS TIMESTAMP) END AS birth
  FROM base
)
SELECT proposal_number, life_seq,
  CAST(floor(floor((epoch_us(proposal_date) - epoch_us(birth)) / 86400000000.0) / 365) AS BIGINT) AS attended_age,
  CASE WHEN height IS NULL OR weight IS NULL OR height = 0 THEN NULL
       ELSE weight / ((height / 100) * (height / 100)) END AS bmi
FROM parsed WHERE birth IS NOT NULL AND year(birth) > 1899"""

AGENT_QUALITY_CTE = """
agent_month_policy AS (
  SELECT agent_code, ym, agsale_pol_bad FROM (
    SELECT agentid_agsale AS agent_code, CAST(year(issue_date) * 100 + month(issue_date) AS INTEGER) AS ym,
           agsale_pol_bad,
           row_number() OVER (PARTITION BY agentid_agsale, year(issue_date) * 100 + month(issue_date)
                              ORDER BY issue_date DESC, policyid DESC) AS rn
    FROM policies WHERE agentid_agsale IS NOT NULL AND issue_date IS NOT NULL) WHERE rn = 1
)"""

AGENT_MONTH_QUALITY_SQL = f"""WITH {BASE_CTE}, {AGENT_QUALITY_CTE}
SELECT b.proposal_number, b.life_seq, q.agsale_pol_bad
FROM base b LEFT JOIN agent_month_policy q ON q.agent_code = b.agent_code AND q.ym = b.ym"""

AGENT_CLAIMS_CTE = """
agent_claims AS (
  SELECT agentnumber AS agent_code, CAST(year(eventdate) * 100 + month(eventdate) AS INTEGER) AS ym,
         count(la_num) AS claims
  FROM claim_labels
  WHERE agentnumber IS NOT NULL
    AND year(eventdate) * 100 + month(eventdate) IN (SELECT ym FROM base)
  GROUP BY 1, 2
)"""

AGENT_MONTH_CLAIMS_SQL = f"WITH {BASE_CTE}, {CLAIMS_CTE}, {AGENT_CLAIMS_CTE}\nSELECT * FROM agent_claims"

AGENT_RISK_SCORE_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {AGENT_CLAIMS_CTE}
SELECT b.proposal_number, b.life_seq, a.claims AS agsale_risk_score
FROM base b LEFT JOIN agent_claims a ON a.agent_code = b.agent_code AND a.ym = b.ym"""

COMPONENTS_CTE = """
raw_covers AS (
  SELECT b.proposal_number, b.life_seq, b.frequence, c.component_code, c.sum_assured, c.premium_term
  FROM base b JOIN components c ON c.la_info_id = b.la_info_id
  UNION ALL
  SELECT b.proposal_number, b.life_seq, b.frequence, c.component_code, c.sum_assured, c.premium_term
  FROM base b JOIN components c ON c.component_id = b.basic_component_id
),
covers AS (
  SELECT DISTINCT r.proposal_number, r.life_seq,
         COALESCE(pa.alias, r.component_code) AS component_code, r.sum_assured, r.premium_term,
         pt.component_type, r.frequence
  FROM raw_covers r
  LEFT JOIN product_codes pa ON pa.code = r.component_code
  LEFT JOIN product_codes pt ON pt.code = COALESCE(pa.alias, r.component_code)
  WHERE COALESCE(pa.alias, r.component_code) IS NOT NULL
)"""

COMPONENT_MASTER_SQL = f"""WITH {BASE_CTE}, {COMPONENTS_CTE}
SELECT proposal_number, life_seq, component_code, sum_assured, premium_term, component_type FROM covers"""

PRODUCT_MIX_CTE = """
life_types AS (
  SELECT proposal_number, life_seq, string_agg(DISTINCT component_type, ',' ORDER BY component_type) AS types,
         max(CASE WHEN strpos(component_type, 'CI') > 0 OR strpos(component_type, 'Health') > 0
             THEN 1 ELSE 0 END) AS medci
  FROM covers WHERE component_type IS NOT NULL GROUP BY proposal_number, life_seq
),
product_mix AS (
  SELECT b.proposal_number, b.life_seq, t.types AS component_types, CAST(t.medci AS INTEGER) AS ds_ps_ismedci
  FROM base b LEFT JOIN life_types t ON t.proposal_number = b.proposal_number AND t.life_seq = b.life_seq
)"""

PRODUCT_MIX_FLAG_SQL = f"WITH {BASE_CTE}, {COMPONENTS_CTE}, {PRODUCT_MIX_CTE}\nSELECT * FROM product_mix"

FACTOR_ALIAS_EXPANSION_SQL = """
WITH codes AS (SELECT code FROM product_codes UNION SELECT alias FROM product_codes WHERE alias IS NOT NULL),
pairs AS (SELECT code AS a, alias AS b FROM product_codes WHERE alias IS NOT NULL
          UNION ALL SELECT alias, code FROM product_codes WHERE alias IS NOT NULL),
borrowed AS (SELECT p.a AS code, max(o.flat_factor) AS f FROM pairs p
             JOIN product_codes o ON o.code = p.b AND o.flat_factor IS NOT NULL GROUP BY p.a)
SELECT c.code, COALESCE(o.flat_factor, b.f) AS flat_factor,
       CASE WHEN o.flat_factor IS NOT NULL THEN 'observed' ELSE 'alias' END AS source
FROM codes c
LEFT JOIN product_codes o ON o.code = c.code AND o.flat_factor IS NOT NULL
LEFT JOIN borrowed b ON b.code = c.code
WHERE COALESCE(o.flat_factor, b.f) IS NOT NULL"""

FLAGS_CTE = """
flags AS (
  SELECT b.proposal_number, b.life_seq,
    CAST(CASE WHEN b.client_code IN (SELECT la_num FROM claim_labels
                                     WHERE month_diff BETWEEN 0 AND 24 AND la_num IS NOT NULL)
         THEN 1 ELSE 0 END AS INTEGER) AS earlyclaim,
    CAST(CASE WHEN b.uw_decision IN ('CA', 'PP', 'PP1', 'PP2', 'PP3', 'DC', 'DC1', 'ME/IS')
         THEN 1 ELSE 0 END AS INTEGER) AS uwrisk
  FROM base b
)"""

UNDERWRITING_FLAGS_SQL = f"WITH {BASE_CTE}, {CLAIMS_CTE}, {FLAGS_CTE}\nSELECT * FROM flags"

DECISION_OUTCOME_FLAGS_SQL = """
SELECT proposal_number, client_id, created_date, final_decision,
  CAST(CASE WHEN supporting_code = 'No supporting code' AND requirement_code IS NULL AND me_code IS NULL
                 AND is_code IS NULL AND adjustment IS NULL THEN 1 ELSE 0 END AS INTEGER) AS no_code
FROM decision_outcomes"""

LATEST_DECISION_CTE = """
latest_decision AS (
  SELECT proposal_number, client_id, final_decision FROM (
    SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id
                                 ORDER BY created_date DESC NULLS LAST, final_decision DESC NULLS LAST) AS rn
    FROM decision_outcomes) WHERE rn = 1
)"""

ATTACH_LABELS_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {COMPONENTS_CTE}, {PRODUCT_MIX_CTE}, {FLAGS_CTE},
{LATEST_DECISION_CTE}
SELECT b.proposal_number, b.life_seq, cl.label1, cl.label2, cl.label3, cl.label4,
       d.final_decision AS p3_decision, f.earlyclaim, f.uwrisk, m.component_types, m.ds_ps_ismedci
FROM base b
LEFT JOIN client_labels cl ON cl.la_num = b.client_code
LEFT JOIN latest_decision d ON d.proposal_number = b.proposal_number AND d.client_id = b.life_seq
LEFT JOIN flags f ON f.proposal_number = b.proposal_number AND f.life_seq = b.life_seq
LEFT JOIN product_mix m ON m.proposal_number = b.proposal_number AND m.life_seq = b.life_seq"""

LATEST_ANSWERS_SQL = """
SELECT proposal_number, client_id, question_locator, question_code, answer, created_date, answer_rows
FROM (
  SELECT *, row_number() OVER (PARTITION BY proposal_number, client_id, question_locator
                               ORDER BY created_date DESC NULLS LAST, answer DESC NULLS LAST,
                                        question_code DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY proposal_number, client_id, question_locator) AS answer_rows
  FROM answers) WHERE rn = 1"""

OCCUPATION_CTE = """
jobs AS (
  SELECT CAST(clntnum AS BIGINT) AS client_number, max(cleaned_occpcode) AS occupation
  FROM client_jobs WHERE regexp_full_match(clntnum, '[0-9]+') GROUP BY 1
),
claim_jobs AS (
  SELECT c.*, j.occupation, CAST(year(c.eventdate) * 100 + month(c.eventdate) AS INTEGER) AS ym
  FROM claim_labels c JOIN jobs j ON j.client_number = c.la_num WHERE j.occupation IS NOT NULL
),
life_jobs AS (
  SELECT b.proposal_number, b.life_seq, b.ym, COALESCE(j.occupation, '0') AS occupation
  FROM base b LEFT JOIN jobs j ON j.client_number = b.client_code
),
occupation_scores AS (
  SELECT l.proposal_number, l.life_seq, l.occupation,
         (SELECT CAST(sum(c.label1) AS BIGINT) FROM claim_jobs c
           WHERE c.occupation = l.occupation AND c.ym < l.ym) AS job_historical_riskscore
  FROM life_jobs l
)"""

OCCUPATION_RISK_SQL = f"WITH {BASE_CTE}, {CLAIMS_CTE}, {OCCUPATION_CTE}\nSELECT * FROM occupation_scores"

OCCUPATION_CLAIM_HISTORY_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {OCCUPATION_CTE},
monthly AS (SELECT occupation, ym, count(*) AS claim_rows, CAST(sum(label1) AS BIGINT) AS label1_sum
            FROM claim_jobs GROUP BY occupation, ym)
SELECT m.occupation, m.ym, m.claim_rows, m.label1_sum,
       CAST(COALESCE((SELECT sum(label1) FROM claim_jobs c
                      WHERE c.occupation = m.occupation AND c.ym < m.ym), 0) AS BIGINT) AS prior_label1
FROM monthly m"""

RANKED_CTE = """
scored AS (
  SELECT s.proposal_number, s.life_seq, CAST(COALESCE(s.job_historical_riskscore, 0) AS BIGINT) AS score,
         COALESCE(cl.label1, 0) AS label
  FROM occupation_scores s
  JOIN base b ON b.proposal_number = s.proposal_number AND b.life_seq = s.life_seq
  LEFT JOIN client_labels cl ON cl.la_num = b.client_code
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score, proposal_number, life_seq) - 1 AS position,
         count(*) OVER () AS n
  FROM scored
),
deciles AS (
  SELECT *, CAST(greatest(1, ceil(10.0 * position / (n - 1))) AS INTEGER) AS decile FROM ranked
)"""

RANK_DECILES_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {OCCUPATION_CTE}, {RANKED_CTE}
SELECT proposal_number, life_seq, score, CAST(position AS BIGINT) AS position, decile FROM deciles"""

OCCUPATION_RISK_DECILE_REPORT_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {OCCUPATION_CTE}, {RANKED_CTE},
per AS (
  SELECT decile, count(*) FILTER (WHERE label = 0) AS n_neg, count(*) FILTER (WHERE label = 1) AS n_pos,
         count(*) AS total, CAST(min(score) AS DOUBLE) AS proba_min, CAST(max(score) AS DOUBLE) AS proba_max
  FROM deciles GROUP BY decile
)
SELECT p.decile, p.n_neg, p.n_pos, p.total,
  (SELECT sum(n_pos) FROM per q WHERE q.decile >= p.decile) * 1.0
    / (SELECT sum(total) FROM per q WHERE q.decile >= p.decile) AS cs_risk_rate,
  CAST(p.decile * 10 AS VARCHAR) || '%' AS target_xpress_rate,
  (SELECT sum(n_pos) FROM per q WHERE q.decile <= p.decile) * 1.0
    / (SELECT sum(total) FROM per q WHERE q.decile <= p.decile) AS risk_if_xpress,
  (SELECT sum(n_pos) FROM per q WHERE q.decile >= p.decile) * 1.0
    / NULLIF((SELECT sum(n_pos) FROM per), 0) AS pct_risk_covered,
  p.n_pos * 1.0 / p.total AS decile_riskrate, p.proba_min, p.proba_max
FROM per p ORDER BY p.decile DESC"""

SNAPSHOT_ALL_CTE = """
snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT policyid, life, coverage, crtable, statcode, validflag, sumins, rider_flag, lifcnum, datime,
           row_number() OVER (PARTITION BY policyid, life, coverage
                              ORDER BY datime DESC, (validflag = '1') DESC NULLS LAST,
                                       statcode DESC NULLS LAST, sumins DESC NULLS LAST,
                                       crtable DESC NULLS LAST, validflag DESC NULLS LAST,
                                       rider_flag DESC NULLS LAST, lifcnum DESC NULLS LAST) AS rn
    FROM coverages) WHERE rn = 1
),
baskets AS (
  SELECT lifcnum, string_agg(crtable, ',' ORDER BY crtable) AS basket, count(*) AS n_codes
  FROM snapshot WHERE lifcnum IS NOT NULL AND crtable IS NOT NULL GROUP BY lifcnum
)"""

CLIENT_COVERAGE_BASKETS_SQL = f"WITH {SNAPSHOT_ALL_CTE}\nSELECT * FROM baskets"

BASKET_CTE = """
life_baskets AS (
  SELECT b.proposal_number, b.life_seq, b.ym,
         (SELECT string_agg(c.component_code, ',' ORDER BY c.component_code) FROM covers c
           WHERE c.proposal_number = b.proposal_number AND c.life_seq = b.life_seq) AS basket
  FROM base b
),
claim_baskets AS (
  SELECT c.*, k.basket, CAST(year(c.eventdate) * 100 + month(c.eventdate) AS INTEGER) AS ym
  FROM claim_labels c JOIN baskets k ON k.lifcnum = c.la_num
)"""

PRODUCT_BASKET_RISK_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {COMPONENTS_CTE}, {SNAPSHOT_ALL_CTE}, {BASKET_CTE}
SELECT l.proposal_number, l.life_seq, l.basket,
       CAST(COALESCE((SELECT sum(c.label1) FROM claim_baskets c
                      WHERE c.basket = l.basket AND c.ym < l.ym), 0) AS BIGINT) AS productline_risk_score
FROM life_baskets l"""

BASKET_CLAIM_HISTORY_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {COMPONENTS_CTE}, {SNAPSHOT_ALL_CTE}, {BASKET_CTE},
monthly AS (SELECT basket, ym, count(*) AS claim_rows, CAST(sum(label1) AS BIGINT) AS label1_sum
            FROM claim_baskets GROUP BY basket, ym)
SELECT m.basket, m.ym, m.claim_rows, m.label1_sum,
       CAST(COALESCE((SELECT sum(label1) FROM claim_baskets c
                      WHERE c.basket = m.basket AND c.ym < m.ym), 0) AS BIGINT) AS prior_label1
FROM monthly m"""

OFFICE_MONTH_VOLUME_SQL = f"""WITH {BASE_CTE}
SELECT upper(trim(office_code)) AS office, CAST(year(proposal_date) * 100 + month(proposal_date) AS INTEGER) AS ym,
       count(*) AS proposals, sum(total_premium) AS total_premium, sum(ape) AS ape
FROM versions GROUP BY 1, 2"""

EARLY_CLAIM_CURVE_SQL = f"""WITH {CLAIMS_CTE},
curve AS (
  SELECT CAST(year(issue_date) * 100 + month(issue_date) AS INTEGER) AS issue_ym,
         CAST(month_diff AS INTEGER) AS month_diff, count(*) AS claim_rows,
         count(*) FILTER (WHERE ds_claimtype = 'medci') AS medci_rows
  FROM claim_labels
  WHERE issue_date IS NOT NULL AND month_diff = floor(month_diff) AND month_diff BETWEEN 0 AND 24
  GROUP BY 1, 2
),
issued AS (
  SELECT CAST(year(issue_date) * 100 + month(issue_date) AS INTEGER) AS issue_ym, count(*) AS n
  FROM policies WHERE issue_date IS NOT NULL GROUP BY 1
)
SELECT c.issue_ym, c.month_diff, c.claim_rows, c.medci_rows,
       CAST((SELECT sum(claim_rows) FROM curve d WHERE d.issue_ym = c.issue_ym AND d.month_diff <= c.month_diff)
            AS BIGINT) AS cum_claim_rows,
       COALESCE(i.n, 0) AS policies_issued
FROM curve c LEFT JOIN issued i ON i.issue_ym = c.issue_ym"""

CLAIM_MONTH_DIFF_AUDIT_SQL = """
SELECT c.polno, c.la_num, c.eventdate, p.issue_date, c.month_diff,
       CAST(ceil((epoch_us(c.eventdate) - epoch_us(p.issue_date)) / 2629746000000.0) AS BIGINT) AS computed,
       c.month_diff - ceil((epoch_us(c.eventdate) - epoch_us(p.issue_date)) / 2629746000000.0) AS difference
FROM claims c JOIN policies p ON p.policyid = c.polno
WHERE c.polno IS NOT NULL AND c.eventdate IS NOT NULL AND c.month_diff IS NOT NULL AND p.issue_date IS NOT NULL
  AND c.month_diff <> ceil((epoch_us(c.eventdate) - epoch_us(p.issue_date)) / 2629746000000.0)"""

TEXT_KEY_COLLISION_AUDIT_SQL = f"""WITH {BASE_CTE},
keyed AS (SELECT proposal_number, life_seq, CAST(proposal_number AS VARCHAR) || CAST(life_seq AS VARCHAR) AS text_key
          FROM base),
shared AS (SELECT text_key, count(*) AS n FROM keyed GROUP BY text_key HAVING count(*) > 1)
SELECT k.proposal_number, k.life_seq, k.text_key, s.n AS lives_sharing
FROM keyed k JOIN shared s ON s.text_key = k.text_key"""

DECISION_OUTCOME_CLAIM_RATES_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {LATEST_DECISION_CTE}
SELECT d.final_decision AS p3_decision, count(*) AS lives,
       count(*) FILTER (WHERE cl.label1 = 1) AS positives,
       count(*) FILTER (WHERE cl.label1 = 1) * 1.0 / count(*) AS positive_rate
FROM base b
LEFT JOIN latest_decision d ON d.proposal_number = b.proposal_number AND d.client_id = b.life_seq
LEFT JOIN client_labels cl ON cl.la_num = b.client_code
GROUP BY 1"""

AGENT_MONTH_PROFILE_SQL = f"""WITH {BASE_CTE}, {CLAIMS_CTE}, {AGENT_QUALITY_CTE}, {AGENT_CLAIMS_CTE}, {FLAGS_CTE}
SELECT b.agent_code, b.ym, count(DISTINCT b.proposal_number) AS proposals, count(*) AS lives,
       count(*) FILTER (WHERE f.earlyclaim = 1) AS early_claimers,
       max(q.agsale_pol_bad) AS agsale_pol_bad, max(a.claims) AS claims
FROM base b
JOIN flags f ON f.proposal_number = b.proposal_number AND f.life_seq = b.life_seq
LEFT JOIN agent_month_policy q ON q.agent_code = b.agent_code AND q.ym = b.ym
LEFT JOIN agent_claims a ON a.agent_code = b.agent_code AND a.ym = b.ym
WHERE b.agent_code IS NOT NULL
GROUP BY b.agent_code, b.ym"""


def coverage_snapshot_as_of_sql(month: int) -> str:
    """Reference SQL of the coverage state at the end of ``month`` (yyyyMM)."""
    y, m = divmod(month, 100)
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"""
SELECT * EXCLUDE (rn), CAST({month} AS INTEGER) AS snapshot_ym FROM (
  SELECT policyid, life, coverage, crtable, statcode, validflag, sumins, rider_flag, lifcnum, datime,
         row_number() OVER (PARTITION BY policyid, life, coverage
                            ORDER BY datime DESC, (validflag = '1') DESC NULLS LAST, statcode DESC NULLS LAST,
                                     sumins DESC NULLS LAST, crtable DESC NULLS LAST, validflag DESC NULLS LAST,
                                     rider_flag DESC NULLS LAST, lifcnum DESC NULLS LAST) AS rn
  FROM coverages WHERE datime < TIMESTAMP '{ny:04d}-{nm:02d}-01 00:00:00') WHERE rn = 1"""


def monthly_change_extract_sql(first: int, last: int) -> str:
    """Reference SQL of coverage changes in months ``first..last``."""
    return f"""
SELECT policyid, life, coverage, crtable, statcode, validflag, sumins, rider_flag, lifcnum, datime,
       CAST(year(datime) * 100 + month(datime) AS INTEGER) AS ym
FROM coverages WHERE year(datime) * 100 + month(datime) BETWEEN {first} AND {last}"""


def rider_history_monthly_sql(first: int, last: int) -> str:
    """Reference SQL of per-policy monthly rider counts in months ``first..last``."""
    return f"""
WITH x AS ({monthly_change_extract_sql(first, last)}),
t AS (SELECT *, CASE crtable WHEN 'ADD' THEN 'accident_r' WHEN 'CIR' THEN 'ci_r' WHEN 'HCR' THEN 'health_r'
                             WHEN 'HSR' THEN 'health_r' WHEN 'TLR' THEN 'term_r' ELSE crtable END AS rt FROM x),
g AS (
  SELECT ym, policyid,
         CAST(sum(rider_flag) FILTER (WHERE rt = 'accident_r') AS BIGINT) AS accident_r,
         CAST(sum(rider_flag) FILTER (WHERE rt = 'ci_r') AS BIGINT) AS ci_r,
         CAST(sum(rider_flag) FILTER (WHERE rt = 'health_r') AS BIGINT) AS health_r,
         CAST(sum(rider_flag) FILTER (WHERE rt = 'term_r') AS BIGINT) AS term_r,
         COALESCE(sum(sumins), 0) AS sumins
  FROM t GROUP BY ym, policyid
)
SELECT *, CAST(COALESCE(accident_r, 0) + COALESCE(ci_r, 0) + COALESCE(health_r, 0) + COALESCE(term_r, 0)
               AS BIGINT) AS rider_flag FROM g"""


REFERENCE_SQL: dict[str, str] = {
    "claim_labels": CLAIM_LABELS_SQL,
    "client_claim_labels": CLIENT_CLAIM_LABELS_SQL,
    "latest_proposal_versions": LATEST_PROPOSAL_VERSIONS_SQL,
    "owner_flag": OWNER_FLAG_SQL,
    "proposal_life_base": PROPOSAL_LIFE_BASE_SQL,
    "total_sum_assured": TOTAL_SUM_ASSURED_SQL,
    "alcohol_feature": ALCOHOL_FEATURE_SQL,
    "tobacco_features": TOBACCO_FEATURES_SQL,
    "impairment_count": IMPAIRMENT_COUNT_SQL,
    "body_build": BODY_BUILD_SQL,
    "agent_month_quality": AGENT_MONTH_QUALITY_SQL,
    "agent_month_claims": AGENT_MONTH_CLAIMS_SQL,
    "agent_risk_score": AGENT_RISK_SCORE_SQL,
    "component_master": COMPONENT_MASTER_SQL,
    "factor_alias_expansion": FACTOR_ALIAS_EXPANSION_SQL,
    "product_mix_flag": PRODUCT_MIX_FLAG_SQL,
    "underwriting_flags": UNDERWRITING_FLAGS_SQL,
    "decision_outcome_flags": DECISION_OUTCOME_FLAGS_SQL,
    "attach_labels": ATTACH_LABELS_SQL,
    "latest_answers": LATEST_ANSWERS_SQL,
    "occupation_risk": OCCUPATION_RISK_SQL,
    "occupation_claim_history": OCCUPATION_CLAIM_HISTORY_SQL,
    "client_coverage_baskets": CLIENT_COVERAGE_BASKETS_SQL,
    "product_basket_risk": PRODUCT_BASKET_RISK_SQL,
    "basket_claim_history": BASKET_CLAIM_HISTORY_SQL,
    "rank_deciles": RANK_DECILES_SQL,
    "occupation_risk_decile_report": OCCUPATION_RISK_DECILE_REPORT_SQL,
    "office_month_volume": OFFICE_MONTH_VOLUME_SQL,
    "early_claim_curve": EARLY_CLAIM_CURVE_SQL,
    "claim_month_diff_audit": CLAIM_MONTH_DIFF_AUDIT_SQL,
    "text_key_collision_audit": TEXT_KEY_COLLISION_AUDIT_SQL,
    "decision_outcome_claim_rates": DECISION_OUTCOME_CLAIM_RATES_SQL,
    "agent_month_profile": AGENT_MONTH_PROFILE_SQL,
}

# Default-parameter forms: the newest month of change times, and the whole span of months.
LATEST_MONTH_CTE = """
newest AS (SELECT max(year(datime) * 100 + month(datime)) AS m FROM coverages)"""

COVERAGE_SNAPSHOT_NEWEST_SQL = f"""WITH {LATEST_MONTH_CTE}, {SNAPSHOT_ALL_CTE}
SELECT s.*, CAST(n.m AS INTEGER) AS snapshot_ym FROM snapshot s, newest n"""

PRODUCT_INFO_NEWEST_SQL = f"""WITH {LATEST_MONTH_CTE}, {SNAPSHOT_ALL_CTE}
SELECT s.*, CAST(n.m AS INTEGER) AS snapshot_ym, p.alias AS product_code, p.component_type
FROM snapshot s CROSS JOIN newest n LEFT JOIN product_codes p ON p.code = s.crtable"""

MONTHLY_CHANGE_EXTRACT_ALL_SQL = monthly_change_extract_sql(0, 999999)

RIDER_HISTORY_MONTHLY_ALL_SQL = rider_history_monthly_sql(0, 999999)

REFERENCE_SQL.update({
    "coverage_snapshot_as_of": COVERAGE_SNAPSHOT_NEWEST_SQL,
    "product_info_monthly": PRODUCT_INFO_NEWEST_SQL,
    "monthly_change_extract": MONTHLY_CHANGE_EXTRACT_ALL_SQL,
    "rider_history_monthly": RIDER_HISTORY_MONTHLY_ALL_SQL,
    "lapse_month_backfill": RIDER_HISTORY_MONTHLY_ALL_SQL,
    "agent_month_claim_files": AGENT_MONTH_CLAIMS_SQL,
})

COVERAGE_SNAPSHOT_STREAM_SQL = f"WITH {SNAPSHOT_ALL_CTE}\nSELECT * FROM snapshot"
REFERENCE_SQL["coverage_snapshot_stream"] = COVERAGE_SNAPSHOT_STREAM_SQL
REFERENCE_SQL["client_label_stream"] = CLIENT_CLAIM_LABELS_SQL

ALL_ANSWERS_CTE = ANSWERS_CTE.replace(
    """life_answers AS (
  SELECT a.* FROM answers a
  JOIN base b ON b.proposal_number = a.proposal_number AND b.life_seq = a.client_id
)""", "life_answers AS (SELECT * FROM answers)")

ANSWER_FEATURES_STREAM_SQL = f"""WITH {ALL_ANSWERS_CTE},
answered AS (SELECT DISTINCT proposal_number, client_id FROM answers)
SELECT k.proposal_number, k.client_id,
  CASE WHEN regexp_full_match(d.answer, '\\s*[+-]?[0-9]+\\s*')
       THEN TRY_CAST(trim(d.answer, ' \t\n\r') AS BIGINT) END
  * CASE m.answer WHEN '1-2' THEN 1.5 WHEN '3-4' THEN 3.5 WHEN '5-6' THEN 5.5
                  WHEN '7-10' THEN 8.5 WHEN '>10' THEN 20.0 END AS daily_alcohol_consumption,
  t.question_code AS l12m_smoked,
  CASE WHEN t.client_id IS NOT NULL THEN c.answer END AS avg_daily_cig,
  CAST(CASE WHEN g.client_id IS NOT NULL THEN 0 ELSE COALESCE(i.n, 0) END AS BIGINT) AS impairments_count
FROM answered k
LEFT JOIN days d ON d.proposal_number = k.proposal_number AND d.client_id = k.client_id
LEFT JOIN amounts m ON m.proposal_number = k.proposal_number AND m.client_id = k.client_id
LEFT JOIN tobacco t ON t.proposal_number = k.proposal_number AND t.client_id = k.client_id
LEFT JOIN cigarettes c ON c.proposal_number = k.proposal_number AND c.client_id = k.client_id
LEFT JOIN impairments i ON i.proposal_number = k.proposal_number AND i.client_id = k.client_id
LEFT JOIN group2 g ON g.proposal_number = k.proposal_number AND g.client_id = k.client_id"""
REFERENCE_SQL["answer_features_stream"] = ANSWER_FEATURES_STREAM_SQL


def _input_null_profile_sql() -> str:
    from riskloom.sources.schemas import SCHEMAS
    parts = []
    for table, schema in SCHEMAS.items():
        for field in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                         f"count({field.name}) AS non_null FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Rows and non-null counts of every declared column of every input table.
INPUT_NULL_PROFILE_SQL = _input_null_profile_sql()
REFERENCE_SQL["input_null_profile"] = INPUT_NULL_PROFILE_SQL
