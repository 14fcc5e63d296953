"""Streamed versions of three stateful jobs: coverage state, questionnaire features, client labels.

Each reads its records as a file stream, keeps a per-key aggregate whose merge is
order-independent (maxima of ordered structs, counts), so late and repeated records
and any split into batches give the same final state as the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import lapse
from riskloom.plans import underwriting as uw
from riskloom.sources.schemas import SCHEMAS
from riskloom.streaming.state import current_state, read_stream, run_keyed_aggregation, state_folders, state_schema


# ---------------------------------------------------------------- coverage state


def _coverage_aggs():
    # Latest change of a coverage: later time first, then current record, greater status
    # code, greater sum insured (nulls lowest), then the remaining columns.
    latest = F.max(F.struct(F.col("datime"), (F.col("validflag") == "1").alias("current"),
                            F.col("statcode"), F.col("sumins"), F.col("crtable"), F.col("validflag"),
                            F.col("rider_flag"), F.col("lifcnum")))
    return [latest.alias("latest")]


def coverage_state_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None
                          ) -> DataFrame:
    """Current state of every coverage from the stream of coverage changes."""
    store, checkpoint = state_folders(spark, [source], os.path.join(root, "coverage_state"))
    keys = lapse.COVERAGE_KEY
    stream = read_stream(spark, source, SCHEMAS["coverages"], files_per_batch)
    run_keyed_aggregation(stream, keys, _coverage_aggs(), store, checkpoint)
    schema = state_schema(spark, SCHEMAS["coverages"], keys, _coverage_aggs())
    state = current_state(spark, store, schema, keys)
    return state.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in
                                 ("crtable", "statcode", "validflag", "sumins", "rider_flag", "lifcnum",
                                  "datime")]).select(*lapse.COVERAGE_COLUMNS)


# ---------------------------------------------------------------- questionnaire features


def _answer_rows(stream: DataFrame) -> DataFrame:
    # Locators no feature reads share one null slot, so a key with only such answers
    # still has state and still appears in the result.
    loc = F.col("question_locator")
    return stream.withColumn("question_locator", F.when(uw.is_feature_locator(loc), loc))


def _answer_aggs():
    return [F.max(F.struct("created_date", "answer", "question_code")).alias("by_answer"),
            F.max(F.struct("created_date", "question_code", "answer")).alias("by_code"),
            F.count(F.lit(1)).alias("answer_rows")]


def answer_features_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None
                           ) -> DataFrame:
    """Questionnaire features per (proposal_number, client_id) from the stream of answers."""
    store, checkpoint = state_folders(spark, [source], os.path.join(root, "answer_state"))
    keys = ["proposal_number", "client_id", "question_locator"]
    stream = _answer_rows(read_stream(spark, source, SCHEMAS["answers"], files_per_batch))
    run_keyed_aggregation(stream, keys, _answer_aggs(), store, checkpoint)
    schema = state_schema(spark, SCHEMAS["answers"], keys, _answer_aggs())
    state = current_state(spark, store, schema, keys)
    return uw.answer_features_from_state(state)


# ---------------------------------------------------------------- client labels


def _label_aggs():
    return [*[F.max(f"label{i}").cast("int").alias(f"label{i}") for i in range(1, 5)],
            F.count(F.lit(1)).alias("claim_rows")]


def client_label_stream(spark: SparkSession, source: str, policies: DataFrame, root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Each client's early-claim labels from the stream of claims, joined to the static policies."""
    store, checkpoint = state_folders(spark, [source], os.path.join(root, "client_labels"), policies.inputFiles())
    stream = read_stream(spark, source, SCHEMAS["claims"], files_per_batch)
    labelled = uw.claim_labels(stream, policies).where(F.col("la_num").isNotNull())
    run_keyed_aggregation(labelled, ["la_num"], _label_aggs(), store, checkpoint)
    batch_schema = uw.claim_labels(spark.createDataFrame([], SCHEMAS["claims"]), policies).schema
    schema = state_schema(spark, batch_schema, ["la_num"], _label_aggs())
    return current_state(spark, store, schema, ["la_num"])
