"""Month-partitioned Parquet tables that a job can rewrite one month at a time.

Every write puts its months into a folder of their own and then appends to the table's log, for
each month, which folder now holds its rows. A run replaces exactly the months it processes, also
those that are now empty; all others stay as stored. Nothing is overwritten, so results read
before a rerun stay readable, and a write that stops halfway changes nothing. Finished months are
recorded in a progress log, so a stopped run can resume where it stopped and a rerun converges to
the same table.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRESS_DIR = "_progress"
VERSIONS_DIR = "_versions"
VERSION_SCHEMA = "version long, part_column string, part string, run string"
PROGRESS_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()),
                                T.StructField("part", T.StringType())])


def month_range(first: int, last: int) -> list[int]:
    """All yyyyMM months from ``first`` to ``last`` inclusive."""
    if last < first:
        return []
    out, y, m = [], first // 100, first % 100
    while y * 100 + m <= last:
        out.append(y * 100 + m)
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def month_start_literal(ym: int):
    """First instant of month ``ym`` as a TIMESTAMP_NTZ literal."""
    return F.lit(f"{ym // 100:04d}-{ym % 100:02d}-01 00:00:00").cast("timestamp_ntz")


def next_month(ym: int) -> int:
    y, m = divmod(ym, 100)
    return (y + 1) * 100 + 1 if m == 12 else y * 100 + m + 1


def finished_parts(spark: SparkSession, path: str, run_id: str) -> set[str]:
    """Partition values recorded as finished for ``run_id``."""
    log = os.path.join(path, PROGRESS_DIR)
    try:
        rows = (spark.read.schema(PROGRESS_SCHEMA).parquet(log)
                .where(F.col("run_id") == run_id).select("part").distinct().collect())
    except Exception as exc:  # the log does not exist before the first finished month
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["part"] for r in rows}


def open_run(spark: SparkSession, path: str, job: str) -> str:
    """The run of ``job`` that was stopped, or else a new one."""
    runs = finished_parts(spark, path, job)
    return f"{job}/{len(runs)}"


def record_finished(spark: SparkSession, path: str, run_id: str, parts: Iterable[str]) -> None:
    rows = [(run_id, str(p)) for p in parts]
    if rows:
        spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append") \
             .parquet(os.path.join(path, PROGRESS_DIR))


def current_parts(spark: SparkSession, path: str) -> tuple[int, str | None, dict[str, str]]:
    """The table's newest version (0 before the first), its partition column, and the run that last wrote each part with rows."""
    try:
        log = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(path, VERSIONS_DIR)).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        log = []
    last = {r["part"]: r for r in sorted(log, key=lambda r: (r["version"], r["run"] or ""))}
    return (max((r["version"] for r in log), default=0), log[0]["part_column"] if log else None,
            {part: r["run"] for part, r in last.items() if r["run"] is not None})


def overwrite_partitions(df: DataFrame, path: str, part_col: str, parts: Sequence) -> list:
    """Replace partitions ``part_col`` in ``parts`` of the table at ``path`` with ``df``'s rows.

    Rows of ``df`` outside ``parts`` are not written. Returns the processed values that had no rows.
    Runs over different parts may work at the same time.
    """
    spark = df.sparkSession
    parts, run = list(parts), uuid.uuid4().hex
    folder = os.path.join(path, f"run={run}")
    # Each part is gathered into few files; Spark splits a part that is large.
    df.where(F.col(part_col).isin(parts)).hint("rebalance", F.col(part_col)).write.partitionBy(part_col).parquet(folder)
    # The values are in the folders' names, so no column is read here.
    written = {r[0] for r in spark.read.schema(T.StructType([df.schema[part_col]])).parquet(folder).distinct().collect()}
    version = current_parts(spark, path)[0] + 1
    rows = [(version, part_col, str(p), run if p in written else None) for p in parts]
    if rows:
        spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(path, VERSIONS_DIR))
    return [p for p in parts if p not in written]


def run_by_parts(spark: SparkSession, path: str, part_col: str, parts: Sequence,
                 build: Callable[[list], DataFrame], run_id: str | None = None,
                 parts_per_job: int = 60, inputs: str | None = None) -> None:
    """Write ``build(chunk)`` for ``parts`` in chunks, recording each finished chunk.

    With a ``run_id`` that already finished some chunks (a stopped run resumed), those
    are skipped. Without one, ``inputs`` may tell which state of the input tables is read:
    a stopped run over the same parts and inputs is then resumed, and after a completed one
    everything is written anew. Either way the table ends as one clean run would leave it.
    """
    job = None
    if run_id is None and inputs is not None:
        job = hashlib.sha256(repr((list(parts), inputs)).encode()).hexdigest()
        run_id = open_run(spark, path, job)
    done = finished_parts(spark, path, run_id) if run_id else set()
    todo = [p for p in parts if str(p) not in done]
    for i in range(0, len(todo), parts_per_job):
        chunk = todo[i:i + parts_per_job]
        overwrite_partitions(build(chunk), path, part_col, chunk)
        if run_id:
            record_finished(spark, path, run_id, chunk)
    if job:
        record_finished(spark, path, job, [run_id])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a table written by these helpers, with its full schema (partition column included).

    What is returned stays readable, and the same, when the table is rewritten.
    """
    _, part_col, held = current_parts(spark, path)
    if not held:
        return spark.createDataFrame([], schema)
    runs: dict[str, list[str]] = {}
    for part, run in held.items():
        runs.setdefault(run, []).append(part)
    # Only folders of the parts that a run still stands for are read.
    stands = reduce(Column.__or__, [(F.col("run") == run) & F.col(part_col).cast("string").isin(parts) for run, parts in runs.items()])
    folders = [os.path.join(path, f"run={run}") for run in runs]
    return (spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).option("basePath", path)
            .parquet(*folders).where(stands).select(*schema.names))


def read_months(spark: SparkSession, path: str, schema: T.StructType, first: int, last: int,
                part_col: str = "ym") -> DataFrame:
    """Rows of months ``first..last`` of a month-partitioned table; only those folders are listed."""
    return read_partitioned(spark, path, schema).where(F.col(part_col).between(first, last))


def read_latest_partition(spark: SparkSession, path: str, schema: T.StructType,
                          part_col: str = "snapshot_ym") -> DataFrame:
    """Rows of the newest partition (for example the latest monthly snapshot).

    The newest value is found from the partition column alone, which Spark answers
    from the folder names, then used as a literal filter so only that folder is read.
    """
    table = read_partitioned(spark, path, schema)
    newest = table.agg(F.max(part_col).alias("m")).first()["m"]
    if newest is None:
        return table
    return table.where(F.col(part_col) == F.lit(newest))
