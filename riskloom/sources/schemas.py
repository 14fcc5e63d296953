"""Declared schemas of the input tables.

Every table is read with one of these schemas, never inferred. ``FILLED`` names
the columns a table promises never to hold a null; ingest validation checks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "proposals": _schema(
        ("proposal_id", L), ("proposal_num", S), ("policy_num", S), ("po_id", L),
        ("proposal_date", TS), ("updated_date", TS), ("agent_code", L), ("frequence", I),
        ("is_po_la", S), ("office_code", S), ("basic_component_id", L),
        ("total_premium", D), ("ape", D)),
    "lives": _schema(
        ("proposal_id", L), ("life_seq", L), ("customer_id", L), ("la_info_id", L),
        ("uw_decision", S)),
    "applicants": _schema(
        ("customer_id", L), ("client_code", L), ("dob", S), ("height", D), ("weight", D),
        ("gender", S), ("married_status", S), ("average_income", D)),
    "components": _schema(
        ("component_id", L), ("component_code", S), ("sum_assured", D), ("la_info_id", L),
        ("component_uw_decision", S), ("component_status", S), ("nb_component_status", S),
        ("policy_term", I), ("premium_term", I)),
    "answers": _schema(
        ("proposal_number", L), ("client_id", L), ("created_date", TS),
        ("question_locator", S), ("question_code", S), ("answer", S)),
    "claims": _schema(
        ("polno", L), ("agentnumber", L), ("la_num", L), ("po_num", L), ("claimstatus", S),
        ("claimtype", S), ("month_diff", D), ("accident", S), ("faceamount", D),
        ("totalamount", D), ("eventdate", TS)),
    "policies": _schema(
        ("policyid", L), ("issue_date", TS), ("agentid_agsale", L), ("agsale_pol_bad", D)),
    "coverages": _schema(
        ("policyid", L), ("life", I), ("coverage", I), ("crtable", S), ("statcode", S),
        ("validflag", S), ("sumins", D), ("rider_flag", I), ("lifcnum", L), ("datime", TS)),
    "client_jobs": _schema(("clntnum", S), ("cleaned_occpcode", S)),
    "decision_outcomes": _schema(
        ("proposal_number", L), ("client_id", L), ("created_date", TS), ("final_decision", S),
        ("supporting_code", S), ("requirement_code", S), ("me_code", S), ("is_code", S),
        ("adjustment", S)),
    "product_codes": _schema(
        ("code", S), ("alias", S), ("component_type", S), ("flat_factor", D)),
    "term_factors": _schema(
        ("benefit_term", I), ("factor_pow7", D), ("factor_others", D)),
}

# Columns each input table promises are never null.
FILLED: dict[str, tuple[str, ...]] = {
    "proposals": ("proposal_date", "proposal_id", "proposal_num"),
    "lives": ("la_info_id", "proposal_id"),
    "applicants": ("customer_id",),
    "components": ("component_id", "component_status"),
    "answers": ("client_id", "proposal_number", "question_code", "question_locator"),
    "claims": ("claimstatus", "faceamount"),
    "policies": ("policyid",),
    "coverages": ("coverage", "datime", "life", "policyid", "rider_flag", "statcode", "validflag"),
    "client_jobs": ("clntnum",),
    "decision_outcomes": ("client_id", "created_date", "proposal_number", "supporting_code"),
    "product_codes": ("code",),
    "term_factors": ("benefit_term", "factor_pow7"),
}

INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Extracts that only the decision jobs read; the other jobs run without them.
DECISION_SCHEMAS: dict[str, T.StructType] = {
    "legacy_decisions": _schema(
        ("proposal_num", L), ("underwriten_date", TS), ("decision_code", S), ("decision_data", S),
        *[(f"client_num{life}", S) for life in range(1, 6)]),
    "legacy_policy_decisions": _schema(("policyid", L), ("datime", TS), ("xpressdcs", S)),
    "medical_requests": _schema(("la_info_id", L), ("status", S), ("me_it_date", TS)),
}
