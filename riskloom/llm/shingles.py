"""Hashed word shingles of whole Arrow columns of texts, computed without a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on together up to so many bytes; a longer text is worked on alone.
CHUNK = 1 << 20
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * BASE
    x = (x ^ (x >> np.uint64(29))) * STEP
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in UTF-8 ``data``, and where each text's words begin among them.

    ``offsets`` are the texts' bounds in ``data``. Words are runs without ASCII blanks; A-Z count
    as a-z. A word's hash is a polynomial in its bytes, taken from running sums.
    """
    low = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    word = ~((low == 32) | ((low >= 9) & (low <= 13)))
    before, after = np.zeros(len(word) + 1, bool), np.zeros(len(word) + 1, bool)
    before[1:], after[:-1] = word, np.append(word[1:], False) if len(word) else word
    before[offsets] = False
    after[offsets[1:] - 1] = False
    starts, ends = np.flatnonzero(word & ~before[:-1]), np.flatnonzero(word & ~after[:-1]) + 1
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * powers(int(BASE), len(low)), out=sums[1:])
    inverse = powers(pow(int(BASE), -1, 1 << 64), len(low) + 1)
    return scramble((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of groups of texts; null texts are empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words.

    A text of fewer words is one shingle; a text without words, or null, has none.
    """
    for _, data, offsets in chunks(column):
        words, first = word_hashes(data, offsets)
        with np.errstate(over="ignore"):
            rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
            for k in range(width):
                rolled = rolled * STEP + words[k:k + len(rolled)]
            rolled = scramble(rolled)
            for a, b in zip(first[:-1], first[1:]):
                if b - a >= width:
                    yield np.unique(rolled[a:b - width + 1])
                elif b > a:
                    yield scramble(np.array([sum(int(w) * (2 * k + 3) for k, w in enumerate(words[a:b])) + int(b - a) & (1 << 64) - 1], np.uint64))
                else:
                    yield np.zeros(0, np.uint64)
