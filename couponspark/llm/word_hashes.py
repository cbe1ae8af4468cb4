"""Words as 64-bit hashes, made by Spark, and numpy helpers for sequences of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
_FACTOR = 0x9E3779B97F4A7C15


def words(text: Column) -> Column:
    """The words of a text between white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def list_slices(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each row's values as an unsigned view of the batch's memory."""
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    offsets = column.offsets.to_numpy()
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield values[start:end]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each value over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sequence_hashes(hashes: np.ndarray, n: int, factor: int = _FACTOR) -> np.ndarray:
    """The hash of every `n` consecutive words, in order; none where there are fewer.

    Built by doubling: the hash of 2k words comes from two hashes of k words.
    """
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    power, built, run = factor, 0, mix(hashes)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    width, left = 1, n
    while left:
        if left & 1:  # append a run of `width` words after the `built` words so far
            out = out * np.uint64(power) + run[built : built + len(out)]
            built += width
        left >>= 1
        if left:
            run = run[:-width] * np.uint64(power) + run[width:]
            power = power * power % (1 << 64)
            width *= 2
    return mix(out)
