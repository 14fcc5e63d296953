"""Streams give the batch result whatever the batch boundaries, and resume after a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans import lapse
from riskloom.plans import underwriting as uw
from riskloom.sources.tables import Tables
from riskloom.streaming.features import answer_features_stream, client_label_stream, coverage_state_stream


def _split(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files in arrival order, each its own file (one batch each)."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    for k in range(parts):
        (indexed.where(F.col("_i") % parts == k).drop("_i").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"part{k}")))


def _files(folder: str) -> str:
    # Gather every part's data files into one flat folder for the file stream.
    flat = os.path.join(folder, "flat")
    os.makedirs(flat, exist_ok=True)
    n = 0
    for part in sorted(os.listdir(folder)):
        if part == "flat":
            continue
        for name in sorted(os.listdir(os.path.join(folder, part))):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, part, name), os.path.join(flat, f"{n:04d}.parquet"))
                n += 1
    return flat


def test_coverage_stream_equals_latest_state(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    src = os.path.join(scratch, "src")
    _split(t.coverages, src, 4)
    out = coverage_state_stream(spark, _files(src), os.path.join(scratch, "state"), files_per_batch=1)
    want = lapse.latest_coverage_state(t.coverages)
    assert sorted(out.collect()) == sorted(want.collect())


def test_answer_stream_equals_batch_features(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    src = os.path.join(scratch, "src")
    _split(t.answers, src, 3)
    out = answer_features_stream(spark, _files(src), os.path.join(scratch, "state"), files_per_batch=1)
    batch = uw.answer_features(t.answers)
    keys = t.answers.select("proposal_number", "client_id").distinct()
    want = (keys.join(batch, ["proposal_number", "client_id"], "left")
            .withColumn("impairments_count", F.coalesce("impairments_count", F.lit(0)).cast("bigint")))
    assert sorted(out.collect()) == sorted(want.select(*out.columns).collect())


def test_client_label_stream_resumes_without_double_counting(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    claims = t.claims
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # First run sees the first part only; the restart sees the rest.
    indexed = claims.withColumn("_i", F.monotonically_increasing_id())
    indexed.where(F.col("_i") % 2 == 0).drop("_i").coalesce(1).write.parquet(os.path.join(src, "a"))
    indexed.where(F.col("_i") % 2 == 1).drop("_i").coalesce(1).write.parquet(os.path.join(src, "b"))
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    first = [n for n in os.listdir(os.path.join(src, "a")) if n.endswith(".parquet")][0]
    os.link(os.path.join(src, "a", first), os.path.join(flat, "0.parquet"))
    root = os.path.join(scratch, "state")
    client_label_stream(spark, flat, t.policies, root)
    second = [n for n in os.listdir(os.path.join(src, "b")) if n.endswith(".parquet")][0]
    os.link(os.path.join(src, "b", second), os.path.join(flat, "1.parquet"))
    out = client_label_stream(spark, flat, t.policies, root)
    again = client_label_stream(spark, flat, t.policies, root)
    want = jobs.client_claim_labels(spark, small_tables)
    assert sorted(out.collect()) == sorted(want.collect()) == sorted(again.collect())


def test_replaced_file_starts_the_state_anew(spark, small_tables, scratch):
    claims = Tables(spark, small_tables).claims
    source, root = os.path.join(scratch, "claims"), os.path.join(scratch, "state")
    policies = Tables(spark, small_tables).policies
    claims.where("polno % 2 = 0").coalesce(1).write.parquet(source)
    client_label_stream(spark, source, policies, root)
    claims.coalesce(1).write.mode("overwrite").parquet(source)
    out = client_label_stream(spark, source, policies, root)
    assert sorted(out.collect()) == sorted(jobs.client_claim_labels(spark, small_tables).collect())


def _write(spark, rows, schema, folder, name):
    """One Parquet file named ``name`` in ``folder``, as a source system would drop it there."""
    import shutil
    import tempfile
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
    shutil.copyfile(os.path.join(staged, part), os.path.join(folder, name))


def test_late_answers_equal_a_batch_join_however_records_arrive(spark, small_tables, scratch):
    import datetime as dt

    from riskloom.sources.schemas import SCHEMAS
    from riskloom.streaming.late_answers import answers_after_decision_stream
    answers = spark.read.schema(SCHEMAS["answers"]).parquet(f"{small_tables}/answers.parquet").collect()
    decisions = spark.read.schema(SCHEMAS["decision_outcomes"]).parquet(f"{small_tables}/decision_outcomes.parquet").collect()
    # Added for the test: answers a day after each decision, at the very end of the time limit, and beyond it.
    for d in decisions[:300]:
        for after in (dt.timedelta(0), dt.timedelta(days=1), dt.timedelta(hours=720), dt.timedelta(hours=720, microseconds=1)):
            answers += [(d.proposal_number, d.client_id, d.created_date + after, "Late.Answer", "Q", str(after))] * 2
    by_life: dict = {}
    for d in decisions:
        by_life.setdefault((d.proposal_number, d.client_id), []).append(d)
    want = {(a[0], a[1], d.created_date, d.final_decision, a[2], a[3], a[5]) for a in map(tuple, answers) if a[2] is not None
            for d in by_life.get((a[0], a[1]), ()) if dt.timedelta(0) < a[2] - d.created_date <= dt.timedelta(hours=720)}
    assert len(want) >= 600

    def result(folder, **options):
        return [tuple(r) for r in answers_after_decision_stream(spark, f"{folder}/answers", f"{folder}/decisions", f"{folder}/state", **options).collect()]
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    _write(spark, answers, SCHEMAS["answers"], f"{whole}/answers", "all.parquet")
    _write(spark, decisions, SCHEMAS["decision_outcomes"], f"{whole}/decisions", "all.parquet")
    found = result(whole)
    assert len(found) == len(want) and set(found) == want
    # In the order of their dates, in three parts each, with a restart before every part; all decisions of a part come first.
    answers.sort(key=lambda a: a[2] or dt.datetime.min)
    decisions.sort(key=lambda d: d.created_date)
    cuts = [dt.datetime.min, dt.datetime(2017, 6, 1), dt.datetime(2018, 9, 1), dt.datetime.max]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        _write(spark, [d for d in decisions if a <= d.created_date < b], SCHEMAS["decision_outcomes"], f"{parts}/decisions", f"{i}.parquet")
        _write(spark, [x for x in answers if a <= (x[2] or dt.datetime.min) < b], SCHEMAS["answers"], f"{parts}/answers", f"{i}.parquet")
        found = result(parts)
    assert len(found) == len(want) and set(found) == want


def test_late_answers_keep_only_records_that_can_still_match(spark, scratch):
    import datetime as dt

    from riskloom.sources.schemas import SCHEMAS
    from riskloom.streaming.late_answers import answers_after_decision_stream
    # Made up for the test: a life judged and asked again every day for 400 days, each record twice.
    days = [dt.datetime(2018, 1, 1) + dt.timedelta(days=d) for d in range(400)]
    _write(spark, [(1, 1, d + dt.timedelta(hours=1), "Late.Answer", "Q", "yes") for d in days] * 2, SCHEMAS["answers"], f"{scratch}/answers", "0.parquet")
    _write(spark, [(1, 1, d, "STD", code, None, None, None, None) for d in days for code in "AB"], SCHEMAS["decision_outcomes"], f"{scratch}/decisions", "0.parquet")

    def found():
        return answers_after_decision_stream(spark, f"{scratch}/answers", f"{scratch}/decisions", f"{scratch}/state").collect()
    first = found()
    assert len(first) == len(set(first)) == sum(min(30, 400 - d) for d in range(400))
    kept = [os.path.join(folder, name) for folder, _, names in os.walk(f"{scratch}/state") for name in names if "/recent/" in folder and name.endswith(".parquet")]
    assert 0 < spark.read.parquet(*kept).count() <= 4 * 61
    assert not any(name.endswith((".delta", ".snapshot")) for _, _, names in os.walk(f"{scratch}/state") for name in names)
    # An answer that is repeated later brings no row a second time.
    _write(spark, [(1, 1, days[-1] + dt.timedelta(hours=1), "Late.Answer", "Q", "yes")], SCHEMAS["answers"], f"{scratch}/answers", "1.parquet")
    assert sorted(found()) == sorted(first)


def test_replaced_policies_begin_a_new_label_state(spark, small_tables, scratch):
    import shutil
    folder = os.path.join(scratch, "tables")
    shutil.copytree(small_tables, folder, copy_function=shutil.copyfile)
    jobs.client_label_stream(spark, folder, scratch)
    shutil.copyfile(f"{small_tables}/policies.parquet", f"{scratch}/policies.parquet")
    spark.read.parquet(f"{scratch}/policies.parquet").where("policyid % 2 = 0").coalesce(1).write.parquet(f"{scratch}/half")
    part = next(n for n in os.listdir(f"{scratch}/half") if n.endswith(".parquet"))
    shutil.copyfile(f"{scratch}/half/{part}", f"{folder}/policies.parquet")
    assert sorted(jobs.client_label_stream(spark, folder, scratch).collect()) == sorted(
        jobs.client_claim_labels(spark, folder).select(*jobs.client_label_stream(spark, folder, scratch).columns).collect())
