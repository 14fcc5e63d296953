"""Month-partitioned stores: reruns replace only their months, empty months are emptied, runs resume."""

from __future__ import annotations

import os

from riskloom import jobs
from riskloom.sources.delimited import read_delimited, write_delimited
from riskloom.sources.partitions import finished_parts, month_range, read_partitioned, run_by_parts

SCHEMA = "v bigint, ym int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _stored(spark, path):
    return sorted((r["ym"], r["v"]) for r in read_partitioned(spark, path, _rows(spark, []).select("v", "ym").schema)
                  .collect())


def test_month_range_crosses_years():
    assert month_range(201911, 202002) == [201911, 201912, 202001, 202002]


def test_rerun_replaces_only_processed_months(spark, scratch):
    path = os.path.join(scratch, "t")
    first = _rows(spark, [(1, 201901), (2, 201902), (3, 201903)])
    run_by_parts(spark, path, "ym", [201901, 201902, 201903], lambda chunk: first)
    second = _rows(spark, [(20, 201902)])
    run_by_parts(spark, path, "ym", [201902, 201903], lambda chunk: second)
    assert _stored(spark, path) == [(201901, 1), (201902, 20)]


def test_resume_skips_finished_months(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = _rows(spark, [(1, 201901), (2, 201902), (3, 201903)])
    run_by_parts(spark, path, "ym", [201901], lambda chunk: rows, run_id="r1", parts_per_job=1)
    assert finished_parts(spark, path, "r1") == {"201901"}
    calls = []

    def build(chunk):
        calls.append(list(chunk))
        return rows

    run_by_parts(spark, path, "ym", [201901, 201902, 201903], build, run_id="r1", parts_per_job=1)
    assert calls == [[201902], [201903]]
    assert _stored(spark, path) == [(201901, 1), (201902, 2), (201903, 3)]


def test_incremental_refresh_of_every_month_is_the_model_table(spark, small_tables, scratch):
    store = os.path.join(scratch, "model")
    whole = jobs.underwriting_model_table(spark, small_tables)
    months = sorted(r["ym"] for r in whole.select("ym").distinct().collect())
    half = months[: len(months) // 2]
    jobs.incremental_model_table_refresh(spark, small_tables, half, store)
    jobs.incremental_model_table_refresh(spark, small_tables, list(reversed(months)), store)
    again = jobs.incremental_model_table_refresh(spark, small_tables, months[:3], store)
    assert sorted(again.collect()) == sorted(whole.collect())


def test_agent_month_files_rerun_is_stable(spark, small_tables, scratch):
    store = os.path.join(scratch, "agents")
    a = sorted(jobs.agent_month_claim_files(spark, small_tables, out_dir=store).collect())
    b = sorted(jobs.agent_month_claim_files(spark, small_tables, out_dir=store).collect())
    assert a == b == sorted(jobs.agent_month_claims(spark, small_tables).collect())


def test_backfill_leaves_months_outside_its_range(spark, small_tables, scratch):
    out = os.path.join(scratch, "lapse")
    full = jobs.lapse_month_backfill(spark, small_tables, out_dir=out)
    columns, schema = full.columns, full.select(*[c for c in full.columns if c != "ym"], "ym").schema
    full_rows = sorted(full.collect())
    months = sorted({r["ym"] for r in full_rows})
    part = jobs.lapse_month_backfill(spark, small_tables, months[0], months[1], out_dir=out)
    assert sorted(r["ym"] for r in part.select("ym").distinct().collect()) == months[:2]
    stored = read_partitioned(spark, os.path.join(out, "rider_history"), schema)
    assert sorted(stored.select(*columns).collect()) == full_rows


def test_tab_separated_round_trip_keeps_blanks(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame([("DTH ", 1), (" x", 2), (None, 3)], schema)
    path = os.path.join(scratch, "tsv")
    write_delimited(df, path)
    back = read_delimited(spark, path, schema)
    assert sorted(back.collect(), key=lambda r: r["n"]) == sorted(df.collect(), key=lambda r: r["n"])


def test_stored_model_table_reports_dropped_rows(spark, small_tables, scratch):
    paths = jobs.store_model_table(spark, small_tables, scratch)
    before = jobs.feature_null_profile(spark, small_tables).first()["rows"]
    kept = spark.read.parquet(paths["parquet"]).count()
    assert paths["rows_dropped"] == before - kept
    tsv = spark.read.option("header", True).option("sep", "\t").csv(paths["tsv"])
    assert tsv.count() == kept and len(tsv.columns) == 28


def test_input_profile_fails_on_a_broken_promise(spark, scratch):
    import pytest

    from riskloom.plans.reports import input_null_profile
    from riskloom.sources.schemas import SCHEMAS

    from .tables import frame

    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    tables["claims"] = frame(spark, "claims", [{"polno": 1, "claimstatus": None, "faceamount": 1.0}])
    with pytest.raises(Exception):
        input_null_profile(tables).collect()
    tables["claims"] = frame(spark, "claims", [{"polno": 1, "claimstatus": "P", "faceamount": 1.0}])
    out = {(r["table_name"], r["column_name"]): r["non_null"] for r in input_null_profile(tables).collect()}
    assert out[("claims", "claimstatus")] == 1 and out[("claims", "claimtype")] == 0


def test_month_predicates_are_half_open():
    from riskloom.sources.jdbc import month_predicates
    preds = month_predicates(201912, 202001)
    assert preds == ["DATIME >= TIMESTAMP '2019-12-01 00:00:00' AND DATIME < TIMESTAMP '2020-01-01 00:00:00'",
                     "DATIME >= TIMESTAMP '2020-01-01 00:00:00' AND DATIME < TIMESTAMP '2020-02-01 00:00:00'"]


def test_latest_partition_and_month_reads(spark, scratch):
    from riskloom.sources.partitions import overwrite_partitions, read_latest_partition, read_months
    path = os.path.join(scratch, "snap")
    df = spark.createDataFrame([(1, 201901), (2, 201902), (3, 201903)], "v bigint, snapshot_ym int")
    overwrite_partitions(df, path, "snapshot_ym", [201901, 201902, 201903])
    schema = df.schema
    assert [r["v"] for r in read_latest_partition(spark, path, schema).collect()] == [3]
    got = sorted(r["v"] for r in read_months(spark, path, schema, 201902, 201903, "snapshot_ym").collect())
    assert got == [2, 3]


def test_text_export_gives_back_every_value(spark, scratch):
    import datetime as dt
    # Made-up values that text formats tend to lose.
    texts = [None, "", " ", "\\N", "\\", "\\\\n", "a\tb", "line\nbreak\r\n", '"quoted"', "'", "null", "Bắc Ninh ", "\0", "#x", ","]
    numbers = [None, 0.1 + 0.2, -0.0, 1e300, float("inf"), 5e-324]
    rows = [(i, t, numbers[i % len(numbers)], dt.datetime(2019, 1, 1, 0, 0, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, text string, x double, at timestamp_ntz")
    path = os.path.join(scratch, "tsv")
    write_delimited(df, path)
    assert sorted(read_delimited(spark, path, df.schema).collect()) == sorted(df.collect())


def test_exported_model_table_reads_back_unchanged(spark, small_tables, scratch):
    back = jobs.model_table_from_export(spark, small_tables, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "parquet"))
    assert back.drop("split").schema == stored.schema
    assert sorted(back.drop("split").collect()) == sorted(stored.collect())
    assert {r["split"] for r in back.select("split").distinct().collect()} <= {"train", "test", "other"}


def test_stopped_run_resumes_and_completed_run_starts_over(spark, scratch):
    import pytest
    path = os.path.join(scratch, "t")
    rows = _rows(spark, [(1, 201901), (2, 201902), (3, 201903)])
    months, calls = [201901, 201902, 201903], []

    def build(chunk):
        calls.append(chunk[0])
        if calls == [201901, 201902]:
            raise RuntimeError("stopped")
        return rows
    with pytest.raises(RuntimeError):
        run_by_parts(spark, path, "ym", months, build, parts_per_job=1, inputs="a")
    for _ in range(2):
        run_by_parts(spark, path, "ym", months, build, parts_per_job=1, inputs="a")
    assert calls == [201901, 201902, 201902, 201903, 201901, 201902, 201903]
    assert _stored(spark, path) == [(201901, 1), (201902, 2), (201903, 3)]


def test_lapse_panel_matches_snapshots(spark, small_tables, scratch):
    from riskloom.plans import lapse
    from riskloom.sources.tables import Tables
    t = Tables(spark, small_tables)
    panel = jobs.lapse_training_panel(spark, small_tables, out_dir=scratch).toPandas()
    assert not panel.duplicated(["ym", "policyid"]).any()
    issued = {r["policyid"]: r["issue_date"] for r in t.policies.collect()}
    months = sorted(panel["ym"].unique())
    for ym in (months[0], months[len(months) // 2], months[-1]):
        later = lapse.month_number(int(ym)) + 3
        now = lapse.coverage_snapshot_as_of(t.coverages, int(ym)).collect()
        then = {r["policyid"]: r["statcode"] for r in lapse.coverage_snapshot_as_of(t.coverages, later // 12 * 100 + later % 12 + 1).collect()
                if r["life"] == r["coverage"] == 1}
        want = {}
        for r in now:
            if r["life"] == r["coverage"] == 1 and r["statcode"] == "IF":
                date = issued.get(r["policyid"])
                age = None if date is None else (int(ym) // 100 - date.year) * 12 + int(ym) % 100 - date.month
                want[r["policyid"]] = [0, 0, 0, 0, 0.0, age, int(then.get(r["policyid"]) == "LA")]
        for r in now:
            if r["policyid"] in want:
                family = lapse.RIDER_FAMILIES.get(r["crtable"])
                if family:
                    want[r["policyid"]][lapse.RIDER_FAMILY_COLUMNS.index(family)] += r["rider_flag"]
                if r["statcode"] == "IF":
                    want[r["policyid"]][4] += r["sumins"] or 0.0
        got = {r.policyid: [r.accident_r, r.ci_r, r.health_r, r.term_r, r.sumins, None if r.policy_months != r.policy_months else r.policy_months, r.lapsed]
               for r in panel[panel["ym"] == ym].itertuples()}
        assert got == want


def test_unlisted_months_outlive_new_input_files(spark, small_tables, scratch):
    import shutil
    folder, stores = os.path.join(scratch, "tables"), [os.path.join(scratch, n) for n in ("agents", "model")]
    shutil.copytree(small_tables, folder, copy_function=shutil.copyfile)
    agents = jobs.agent_month_claim_files(spark, folder, out_dir=stores[0])
    model = jobs.incremental_model_table_refresh(spark, folder, store=stores[1])
    before = sorted(agents.collect()), sorted(model.collect())
    months = sorted({r["ym"] for r in before[0]})
    # Without any policy, no claim has a known age and no life a model-table row.
    spark.createDataFrame([], spark.read.parquet(f"{small_tables}/policies.parquet").schema).coalesce(1).write.parquet(f"{scratch}/none")
    part = next(n for n in os.listdir(f"{scratch}/none") if n.endswith(".parquet"))
    shutil.copyfile(f"{scratch}/none/{part}", f"{folder}/policies.parquet")
    fresh = sorted(jobs.agent_month_claims(spark, folder).collect())
    after = sorted(jobs.agent_month_claim_files(spark, folder, months[:1], stores[0]).collect())
    assert after == sorted([r for r in before[0] if r["ym"] != months[0]] + [r for r in fresh if r["ym"] == months[0]])
    ym = before[1][0]["ym"]
    rows = jobs.incremental_model_table_refresh(spark, folder, [ym], stores[1]).collect()
    assert sorted(r for r in rows if r["ym"] != ym) == [r for r in before[1] if r["ym"] != ym]
    # What was returned before the reruns still reads the same.
    assert (sorted(agents.collect()), sorted(model.collect())) == before


def test_earlier_snapshot_stays_readable(spark, small_tables, scratch):
    first = jobs.coverage_snapshot_as_of(spark, small_tables, out_dir=scratch)
    rows = sorted(first.collect())
    jobs.coverage_snapshot_as_of(spark, small_tables, out_dir=scratch)
    jobs.coverage_snapshot_as_of(spark, small_tables, 201801, scratch)
    assert sorted(first.collect()) == rows == sorted(jobs.newest_coverage_snapshot(spark, small_tables, scratch).collect())


def test_no_coverage_changes_give_empty_results(spark, small_tables, scratch):
    import shutil
    folder = os.path.join(scratch, "tables")
    shutil.copytree(small_tables, folder, copy_function=shutil.copyfile)
    spark.createDataFrame([], spark.read.parquet(f"{small_tables}/coverages.parquet").schema).coalesce(1).write.parquet(f"{scratch}/none")
    part = next(n for n in os.listdir(f"{scratch}/none") if n.endswith(".parquet"))
    shutil.copyfile(f"{scratch}/none/{part}", f"{folder}/coverages.parquet")
    for job in (jobs.coverage_snapshot_as_of, jobs.newest_coverage_snapshot, jobs.product_info_monthly, jobs.monthly_change_extract,
                jobs.rider_history_monthly, jobs.lapse_month_backfill, jobs.lapse_training_panel):
        result = job(spark, folder, out_dir=os.path.join(scratch, job.__name__))
        assert result.count() == 0 and result.schema.names == job(spark, small_tables, out_dir=os.path.join(scratch, job.__name__ + "-full")).schema.names


def test_runs_over_other_months_do_not_undo_each_other(spark, scratch):
    from riskloom.sources.partitions import overwrite_partitions
    path = os.path.join(scratch, "t")
    # The second run begins and ends while the first one is computed.
    rows = _rows(spark, [(1, 201901)])
    overwrite_partitions(rows, path, "ym", [201901])
    overwrite_partitions(_rows(spark, [(2, 201902)]), path, "ym", [201902, 201903])
    overwrite_partitions(_rows(spark, []), path, "ym", [201901])
    assert _stored(spark, path) == [(201902, 2)]
