"""Helpers that several corpus operations share: word rules, durable frames, running totals."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers then need no installation of it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def word_count(text: Column) -> Column:
    """Words of ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    The folder is the one the session names in ``spark.checkpoint.dir``; only a session
    that names none uses its warehouse folder instead.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        conf = df.sparkSession.conf
        context.setCheckpointDir(conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir"))
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run's files that does not exist yet, where :func:`durable` writes too."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared}/{name}-{uuid.uuid4().hex}"


#: Rows of a narrow table up to which it is sent to all executors (at most some hundred bytes each).
BROADCAST_ROWS = 1_000_000


def small_enough(rows: DataFrame) -> DataFrame:
    """``rows`` with a broadcast hint if they are few; else Spark joins them by a shuffle. They are counted first."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def cell_count(rows: int) -> int:
    """Cells for :func:`running_totals`: the square root of the row count, so that neither the
    rows of a cell nor the cells of a group grow faster than that."""
    return max(1, int(rows ** 0.5))


def running_totals(rows: DataFrame, group: str, value: str, order: Sequence[str], cells: int | str,
                   about_groups: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the earlier rows of the row's group, and ``total``.

    Rows of a group come in the order of a hash of ``order``, which is fixed but arbitrary.
    A group may hold any share of all rows: it is cut into ``cells``, each cell is summed
    where its rows are, and only the cells' sums are put in sequence by group. ``cells`` may
    instead name a column by which the rows lie in pieces; they then come by it and ``order``.
    ``about_groups`` may add columns to the table of cells, which holds ``group`` and ``total``.
    ``group`` must not be null.
    """
    dealt = rows.withColumn("_cell", F.col(cells) if isinstance(cells, str) else F.pmod(F.xxhash64(*order), F.lit(cells)))
    sums = dealt.groupBy(group, "_cell").agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
                         F.sum("_sum").over(whole).alias("total"))
    if about_groups:
        starts = about_groups(starts)
    within = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [group, "_cell"])
            .withColumn("before", F.col("_start") + F.col("_within"))
            .drop("_cell", "_start", "_within"))
