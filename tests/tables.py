"""Small input frames for tests, built row by row under the declared schemas."""

from __future__ import annotations

import datetime as dt

from riskloom.sources.schemas import SCHEMAS


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name``; columns a row leaves out are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def empty(spark, name: str):
    return frame(spark, name, [])
