"""Joins that keep null keys out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on one key column, sending rows with a null key around the shuffle.

    A null key matches nothing, but in a shuffled outer join every such row hashes to
    the same task; when many keys are missing that task holds them all. Here they are
    appended with nulls for the right side's columns instead.
    """
    extra = [f for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched)
