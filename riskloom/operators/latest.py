"""Keep one row per key: the latest by an explicit, total ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   tiebreak_all: bool = True) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (give descending columns for latest).

    Rows with a null key are kept as their own group, as SQL grouping does; filter
    them first when they must not count. With ``tiebreak_all`` every remaining column
    is appended, descending, so the kept row never depends on input order.

    Planned as ``row_number() = 1``, which Spark turns into a window group limit that
    also runs before the shuffle, so a hot key is cut to one row per map task.
    """
    order = list(order)
    if tiebreak_all:
        used = set(keys)
        order += [F.col(c).desc_nulls_last() for c in df.columns if c not in used]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_latest_rank", F.row_number().over(w))
              .where(F.col("_latest_rank") == 1)
              .drop("_latest_rank"))
