"""Keyed state kept current from a stream of records.

A streaming aggregation holds one state row per key in Spark's state store, which is
checkpointed. In ``update`` mode each micro-batch emits the keys it changed; the sink
writes them to a partition named after the batch id, overwriting it, so a batch that
is replayed after a restart rewrites the same rows instead of adding them twice.
The current state of a key is its row from the newest batch that touched it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.latest import latest_per_key
from riskloom.sources.tables import file_list

BATCH_COLUMN = "batch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
                ) -> DataFrame:
    """A file stream of Parquet records under a declared schema (arrival order = file order).

    ``path`` is a folder of files, or a single local file, which is streamed from its
    folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(os.path.abspath(local))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def state_folders(spark: SparkSession, sources: Sequence[str], root: str, tables: Sequence[str] = ()) -> tuple[str, str]:
    """Folders for the stored result and the checkpoint of a stream from ``sources``.

    The files that a stream has read are remembered. New ones only add to it; if one was replaced
    or removed, its records can't be taken out of the state again, so a new state is begun. So it
    is if any file of the static ``tables`` changes, which earlier records were joined with.
    """
    log = os.path.join(root, "sources")
    streamed = reduce(DataFrame.union, [file_list(spark, path) for path in sources])
    present = reduce(DataFrame.union, [file_list(spark, path).withColumn("static", F.lit(True)) for path in tables], streamed.withColumn("static", F.lit(False)))
    known = spark.createDataFrame([], T.StructType([*present.schema.fields, T.StructField("generation", T.LongType())]))
    try:
        known = spark.read.schema(known.schema).parquet(log)
    except AnalysisException as exc:  # nothing was read before
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    generation = known.agg(F.max("generation")).first()[0] or 0
    known = known.where(F.col("generation") == generation).drop("generation")
    added = present.join(known, present.columns, "left_anti")
    gone = known.join(present, present.columns, "left_anti")
    if not gone.isEmpty() or not (known.isEmpty() or added.where("static").isEmpty()):
        generation += 1
        added = present
    added.withColumn("generation", F.lit(generation).cast("long")).write.mode("append").parquet(log)
    return os.path.join(root, f"state-{generation}"), os.path.join(root, f"checkpoint-{generation}")


def run_keyed_aggregation(updates: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                          store: str, checkpoint: str) -> None:
    """Run the stream to the end of the available input, keeping ``aggs`` per key.

    ``store`` receives the changed keys of every batch under ``batch=<id>``; the
    streaming checkpoint at ``checkpoint`` holds offsets and the state store, so a
    restart resumes after the last committed batch.
    """
    grouped = updates.groupBy(*keys).agg(*aggs)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(store, f"{BATCH_COLUMN}={batch_id}"))

    query = (grouped.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_before(spark: SparkSession, store: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The rows that batches before ``batch_id``, or all, have written to ``store``; none if there was no batch."""
    try:
        stored = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(store)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (stored if batch_id is None else stored.where(F.col(BATCH_COLUMN) < batch_id)).drop(BATCH_COLUMN)


def current_state(spark: SparkSession, store: str, state_schema: T.StructType, keys: Sequence[str]
                  ) -> DataFrame:
    """The newest stored row of every key."""
    schema = T.StructType(list(state_schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        stored = spark.read.schema(schema).parquet(store)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], state_schema)
    return latest_per_key(stored, keys, [F.col(BATCH_COLUMN).desc()], tiebreak_all=False).drop(BATCH_COLUMN)


def state_schema(spark: SparkSession, updates_schema: T.StructType, keys: Sequence[str],
                 aggs: Sequence[Column]) -> T.StructType:
    """Schema of the per-key state, derived by planning the aggregation over no rows."""
    empty = spark.createDataFrame([], updates_schema)
    return empty.groupBy(*keys).agg(*aggs).schema
