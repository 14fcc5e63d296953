"""Dropping lines that several documents share, such as menus, footers and licence notes.

Every line is reduced to a key without outer blanks and capitals, and only a hash of the key
travels: the documents of each hash are counted, and those that must drop it are told so. Each
document is then put together again from the lines that are left, in their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import durable, ship_package

#: A line found in more than this part of all (document, line) rows is common. So there are at most as many
#: common lines as the inverse says, and their table can be sent to all executors.
COMMON = 1 / 10_000
KEPT = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])


def line_hashes(lines: list[bytes], least: int) -> Iterator[bytes | None]:
    """128-bit hash of each line's key; None where the key has fewer than ``least`` characters."""
    for line in lines:
        key = line.strip().lower()  # on bytes, exactly the six ASCII blanks and A-Z
        long_enough = len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)
        yield hashlib.blake2b(key, digest_size=16).digest() if long_enough else None


def shared_lines(lines: DataFrame, documents: int) -> DataFrame:
    """``doc`` and ``line`` for the lines that a document must drop, from the distinct lines of each."""
    counted = lines.groupBy("line").agg(F.count_distinct("doc").alias("n"), F.min("doc").alias("keeper"))
    shared = durable(counted.where(F.col("n") >= documents))
    common = F.broadcast(shared.where(F.col("n") > lines.count() * COMMON))
    # The rows of a common line never meet in one task.
    rest = lines.join(common.select("line"), "line", "left_anti").join(shared, "line")
    return lines.join(common, "line").union(rest).where("doc != keeper").select("doc", "line")


def drop_shared_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", documents: int = 2, least: int = 10) -> DataFrame:
    """Add ``deduplicated``: the ``text`` without shared lines, ``n_lines`` before and ``n_dropped``.

    Lines end at a line feed. Two are the same if their keys are: the line without ASCII blanks at
    both ends, A-Z as a-z. A key of at least ``least`` characters that is in at least ``documents``
    documents is dropped, as often as it occurs, from all but the one with the smallest ``key``.
    Rows with equal keys count as one document, and so do all without a key, which come last.
    Null and empty texts are one empty line. Every row is returned; an input column named
    ``deduplicated`` is replaced.
    """
    ship_package(docs.sparkSession)
    doc = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"))

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({h for h in line_hashes((t.as_py() or "").encode().split(b"\n"), least) if h}) for t in texts], pa.list_(pa.binary()))

    @F.arrow_udf("struct<n_lines:bigint,n_dropped:bigint,text:string>")
    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        def rows() -> Iterator[dict]:
            for t, d in zip(texts, dropped):
                lines, gone = (t.as_py() or "").encode().split(b"\n"), set(d.as_py() or ())
                left = [line for line, h in zip(lines, line_hashes(lines, least)) if h not in gone] if gone else lines
                yield {"n_lines": len(lines), "n_dropped": len(lines) - len(left), "text": b"\n".join(left).decode()}
        return pa.array(rows(), KEPT)

    lines = durable(docs.select(doc.alias("doc"), F.explode(keys(F.col(text))).alias("line")))
    dropped = shared_lines(lines, documents).groupBy("doc").agg(F.collect_set("line").alias("dropped"))
    rows = docs.drop("deduplicated").select(F.struct("*").alias("row"), doc.alias("doc"))
    return rows.join(dropped, "doc", "left").select("row.*", kept(F.col("row")[text], F.col("dropped")).alias("deduplicated"))
