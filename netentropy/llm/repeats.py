"""Finding where long runs of bytes or words stand more than once in a table of texts.

Comparing every run with every other would move each text many times over. Instead each run of
``window`` items picks an anchor: the position inside it whose next few items hash lowest. The
choice depends on nothing but the run itself, so equal runs pick equal anchors, and neighbouring
runs mostly share one. Only anchors that stand in several places can belong to a repeated run, and
only the text around those is brought together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.tokens import mix
from netentropy.session import reliable_checkpoint

#: Stretches of text that one task compares, about.
TASK_STRETCHES = 40_000
_PLACE_BITS = 28
_STEP = np.uint64(0xD6E8FEB86659FD93)


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each position on, by doubling."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, values, 1
    n = len(values) - size + 1
    while True:
        if size & width:
            part = power[done : done + n]
            out = part.copy() if out is None else (out ^ (out >> np.uint64(29))) * _STEP + part
            done += width
        width *= 2
        if width > size:
            return mix(out)
        half = width // 2
        power = (power[:-half] ^ (power[:-half] >> np.uint64(31))) * _STEP + power[half:]


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def anchors(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(anchor, text, first, n)``: the n windows from ``first`` on that pick one anchor.

    ``bounds`` cut the values into texts, and no window crosses them.
    """
    none = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    if len(values) < window:
        return none
    grams = run_hashes(values, gram)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    picked = (_sliding_min(ranked, window - gram + 1) & place).astype(np.int64)
    edge = np.zeros(len(values) + 1, np.int32)
    long = np.diff(bounds) >= window
    edge[bounds[:-1][long]] += 1
    edge[bounds[1:][long] - window + 1] -= 1
    starts = np.flatnonzero(np.cumsum(edge)[: len(picked)])
    if not len(starts):
        return none
    picked = picked[starts]
    text = np.searchsorted(bounds, starts, side="right") - 1
    new = np.flatnonzero(np.append(True, (np.diff(picked) != 0) | (np.diff(text) != 0)))
    return grams[picked[new]], text[new], starts[new], np.diff(np.append(new, len(starts)))


def stretches(
    texts: DataFrame, find: Callable[[pa.Array], Iterator[tuple]], cut: Callable[[str, np.ndarray, np.ndarray], list[bytes]],
    in_order: bool = False,
) -> DataFrame:
    """``part, split, doc_id, first, n, stretch`` for all windows whose anchor stands elsewhere too.

    ``find`` gives ``(row, anchor, first, n)`` arrays for a column of texts, and ``cut`` the bytes
    of the windows from ``first`` on. Rows with equal ``part`` are to be compared. An anchor that
    is in very many places is dealt over several parts; ``split`` marks its rows, as windows of
    different parts are yet to be compared. With ``in_order``, earlier windows of a part come first.
    """

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, anchor, first, n in find(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), batch.column(0).take(pa.array(rows)), pa.array(first), pa.array(n.astype(np.int32))],
                    ["anchor", "doc_id", "first", "n"],
                )

    found = texts.mapInArrow(anchor_rows, "anchor bigint, doc_id bigint, first bigint, n int")
    # Written first, so that both sides of the join are plain shuffles and a hot anchor can be split.
    common = reliable_checkpoint(found.groupBy("anchor").agg(F.count("doc_id").alias("places")).filter("places > 1"))
    total = common.agg(F.sum("places")).first()[0] or 0
    parts = max(1, math.ceil(total / TASK_STRETCHES))
    deals = F.ceil(F.col("places") / TASK_STRETCHES)
    per_text = reliable_checkpoint(
        found.join(common, "anchor")
        .select("doc_id", F.struct(
            F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), deals)), F.lit(parts)).cast("int").alias("part"),
            (deals > 1).alias("split"), "first", "n",
        ).alias("run"))
        .groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    )

    def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "split", "doc_id", "first", "n", "stretch"]
        for batch in batches:
            runs = batch.column(2)
            sizes = runs.value_lengths().to_numpy()
            flat = runs.flatten()
            columns = {name: flat.field(name) for name in ("part", "split", "first", "n")}
            first, n, at = columns["first"].to_numpy(), columns["n"].to_numpy(), 0
            doc = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            pending, begin = [], 0
            for text, size in zip(batch.column(1), sizes):
                pending += cut(text.as_py(), first[at : at + size], n[at : at + size])
                at += size
                if len(pending) >= 10_000 or at == len(first):
                    part = slice(begin, at)
                    yield pa.RecordBatch.from_arrays(
                        [columns["part"][part], columns["split"][part], doc[part], columns["first"][part],
                         columns["n"][part], pa.array(pending, pa.binary())], names,
                    )
                    pending, begin = [], at

    cuts = texts.hint("merge").join(per_text, "doc_id").mapInArrow(
        cut_rows, "part int, split boolean, doc_id bigint, first bigint, n int, stretch binary"
    )
    dealt = cuts.repartition(parts, "part")
    return dealt.sortWithinPartitions("doc_id", "first") if in_order else dealt


def ranges(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Consecutive window starts of one text as ``(doc, first start, number)``."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(doc) != 0))) if len(doc) else np.zeros(0, np.int64)
    return doc[new], start[new], np.diff(np.append(new, len(doc)))


FOUND = "doc_id bigint, first bigint, n int, kind bigint"


def found_batch(doc: np.ndarray, first: np.ndarray, n: np.ndarray, kind: np.ndarray | None = None) -> pa.RecordBatch:
    """Repeated windows, or with ``kind`` single windows that other parts may hold as well."""
    kinds = pa.nulls(len(doc), pa.int64()) if kind is None else pa.array(kind.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(first), pa.array(n.astype(np.int32)), kinds], ["doc_id", "first", "n", "kind"]
    )


def repeated_windows(found: DataFrame, keep_first: bool) -> DataFrame:
    """``doc_id, spans``: every text's repeated windows, once those of split anchors are settled.

    ``spans`` holds ``(first, n)``. With ``keep_first`` the earliest window of equals isn't one.
    """
    found = reliable_checkpoint(found)
    open_ = found.filter("kind IS NOT NULL")
    kinds = reliable_checkpoint(open_.groupBy("kind").agg(
        F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("kind").alias("times")
    ).filter("times > 1"))
    settled = open_.join(kinds, "kind")
    if keep_first:
        settled = settled.filter(F.struct("doc_id", "first") != F.col("earliest"))
    both = found.filter("kind IS NULL").select("doc_id", "first", "n").union(settled.select("doc_id", "first", "n"))
    return both.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def covered(spans: list | None, window: int, size: int) -> np.ndarray:
    """For each of ``size`` items, whether a window of the spans covers it."""
    edge = np.zeros(size + 1, np.int32)
    for span in spans or ():
        edge[min(span["first"], size)] += 1
        edge[min(span["first"] + span["n"] - 1 + window, size)] -= 1
    return np.cumsum(edge[:-1]) > 0
