"""Exact global rank without sending all rows to one task, and position-based deciles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.reuse import reuse
from riskloom.session import ensure_checkpoint_dir, storage_root


def placed_in_ranges(df: DataFrame, order: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort the rows by ``order`` and keep them, with ``_range`` and their ``_id``, which
    counts up within the range.

    Ranges are cut anew whenever a plan runs, so the rows are checkpointed before they are counted.
    """
    ensure_checkpoint_dir(df.sparkSession, storage_root(df.sparkSession))
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # The id holds the partition in its upper bits and counts the partition's rows in the lower 33.
    return reuse(ranged.withColumn("_id", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_id", 33))


def exact_positions(df: DataFrame, order: Sequence[str], num_partitions: int | None = None,
                    position: str = "position", total: str = "n_rows", groups: Sequence[str] = ()) -> DataFrame:
    """Add the 0-based position of every row under ascending ``order`` (nulls first) and the row count.

    With ``groups``, both are those within the row's group; rows with a null group are dropped.

    Spark range-partitions and sorts the rows by the full ordering tuple, so one very common
    score is still split by the tiebreak columns. The sorted rows are checkpointed once, with
    their partition and place in it; the partitions' row counts then become offsets and are
    broadcast (one row per partition). ``order`` must be total (end with unique key columns)
    for positions to be exact.
    """
    placed = placed_in_ranges(df, [*groups, *order], num_partitions)
    # A group's rows in a range follow each other.
    counts = placed.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    everything = Window.partitionBy(*(groups or [F.lit(0)]))
    earlier = everything.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", *groups,
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_size").over(everything).alias(total))
    # One row per range is small whatever the data; how many groups there are is for Spark to check.
    return (placed.join(offsets if groups else F.broadcast(offsets), ["_range", *groups])
            .withColumn(position, F.col("_offset") + F.col("_id"))
            .drop("_range", "_id", "_offset"))


def position_decile(position: str | Column = "position", total: str | Column = "n_rows",
                    buckets: int = 10) -> Column:
    """Decile of a 0-based position: greatest(1, ceil(10 * i / (n - 1))).

    Upper edges sit at floor(k * (n - 1) / 10), inclusive, so sizes follow the edges
    (for 25 rows: 3,2,3,2,3,2,2,3,2,3), which is not what ``ntile`` gives. Fewer than
    ``buckets + 1`` rows would repeat edges, so that raises an error at run time.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    decile = F.greatest(F.lit(1), F.ceil(F.lit(buckets) * i / (n - 1))).cast("int")
    return F.when(n < buckets + 1,
                  F.raise_error(F.lit(f"rank deciles need at least {buckets + 1} rows")).cast("int")
                  ).otherwise(decile)


def rank_deciles(df: DataFrame, score: str, keys: Sequence[str], num_partitions: int | None = None
                 ) -> DataFrame:
    """Add ``position`` (ascending score, ties by ``keys``) and ``decile`` to every row."""
    ranked = exact_positions(df, [score, *keys], num_partitions)
    return ranked.withColumn("decile", position_decile()).drop("n_rows")
