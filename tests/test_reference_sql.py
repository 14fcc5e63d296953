"""Every job with reference SQL returns exactly what the SQL states, on clean and on odd tables."""

from __future__ import annotations

import pytest

from riskloom import jobs
from riskloom.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same, duck

# Jobs whose registered name differs from the library function computing the rows.
JOB_FOR = {"underwriting_model_table": "stored_underwriting_model_table"}

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_tables, name):
    df = getattr(jobs, JOB_FOR.get(name, name))(spark, small_tables)
    assert_same(df, duck(small_tables), REFERENCE_SQL[name])


ODD_NAMES = [n for n in NAMES if n not in ("occupation_risk_decile_report",)]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    df = getattr(jobs, JOB_FOR.get(name, name))(spark, odd_tables)
    assert_same(df, duck(odd_tables), REFERENCE_SQL[name])


def test_decile_report_on_odd_rows(spark, odd_tables):
    df = jobs.occupation_risk_decile_report(spark, odd_tables)
    assert_same(df, duck(odd_tables), REFERENCE_SQL["occupation_risk_decile_report"])
