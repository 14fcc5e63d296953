"""Tables of counters of a fixed length, filled by tasks and summed over the cluster."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters of a block, the unit in which they are sent and summed.
BLOCK = 1 << 14
COUNTERS = "block int, counters binary"


def packed(block: np.ndarray, kind: np.dtype) -> bytes:
    return bytes([kind.itemsize]) + zlib.compress(block.astype(kind).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data[1:]), f"u{data[0]}")


def counter_rows(counts: np.ndarray) -> list[pa.Array]:
    """``block`` and ``counters`` of a table of counts: blocks of zeros are left out, the others
    are in the narrowest type that holds them, whose width is their first byte, and compressed."""
    blocks, data = [], []
    for i, block in enumerate(counts.reshape(-1, BLOCK)):
        if block.any():
            kind = np.min_scalar_type(int(block.max()))
            blocks.append(i)
            data.append(packed(block, kind))
    return [pa.array(blocks, pa.int32()), pa.array(data, pa.binary())]


def summed(rows: DataFrame, length: int) -> np.ndarray:
    """Sum of the tables in ``rows`` (block, counters), ``length`` counters whatever was counted.

    The sums reach the driver packed and are held in the narrowest type for all of them.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("counters")):
                sums[block] = sums.get(block, 0) + unpacked(data.as_py()).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([packed(x, np.min_scalar_type(int(x.max()))) for x in sums.values()], pa.binary())],
                                         names=["block", "counters"])
    found = rows.select("block", "counters").repartition("block").mapInArrow(add, COUNTERS).collect()
    total = np.zeros((length // BLOCK, BLOCK), f"u{max((row['counters'][0] for row in found), default=1)}")
    for row in found:
        total[row["block"]] = unpacked(row["counters"])
    return total.ravel()
