"""Materialising a frame that many branches of one plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def reuse(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder so later branches read it once.

    Spark reuses an exchange only when two branches are identical; a base table that
    every feature projects differently is otherwise recomputed per feature. The
    reliable checkpoint also cuts lineage, so a lost executor does not send recovery
    back through the whole chain. Without a checkpoint folder the frame is returned
    as is and simply recomputed.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
