"""Words and hashes of whole columns of text, computed on their UTF-8 bytes with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, which is what ``bytes.split()`` gives. Texts are taken in pieces of about a
megabyte, so memory stays small however many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.session import reliable_checkpoint

PIECE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: One random 64-bit value per byte; spaces count as nothing.
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[_SPACE] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of all rows that have an id; no result could name the others."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    )


def told_apart(texts: DataFrame) -> DataFrame:
    """Adds ``row_no`` to ``doc_id, text``: a number for each row, in the order of ``doc_id``.

    It is the id itself, unless some id stands in several rows. Then all rows are numbered, those with
    one id in the order of their texts.
    """
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts.withColumn("row_no", F.col("doc_id"))
    order = ("doc_id", F.xxhash64("text"), "text")
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = texts.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # Written, as a range shuffle that runs again may put its bounds elsewhere.
    return reliable_checkpoint(sorted_.withColumn("row_no", F.monotonically_increasing_id()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers_upto(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << exponent
    both = []
    for base in (_MULTIPLIER, _INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd multiplier modulo 2**64, and of its inverse."""
    return _powers_upto(max(20, int(n).bit_length()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the bounds of each; null is empty."""
    wide = isinstance(column, (pa.LargeStringArray, pa.LargeBinaryArray))
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    size = np.dtype(kind).itemsize
    bounds = np.frombuffer(offsets, kind, len(column) + 1, column.offset * size).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``size`` bytes: first row, their bytes, their bounds.

    A text is never cut; one longer than ``size`` is a piece of its own.
    """
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, ...]:
    """Hash and first byte of every word, and the bounds of each text among the words.

    With ``lower``, A-Z count as a-z and no other letter changes.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = ~space[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(bounds), np.int64)
    up, down = powers(len(data))
    values = (_LOWER_VALUES if lower else _VALUES)[data] * up[: len(data)]
    hashes = mix(np.add.reduceat(values, starts) * down[starts])
    return hashes, starts, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted 64-bit hashes; fewer words give one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    runs = np.full(n, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    return np.unique(mix(runs))
