"""Benchmark passages inside documents, found by the q-gram lemma and banded alignment.

An item of n bytes that stands in a document with at most e edits keeps at least
``n + 1 - q * (e + 1)`` of its q-grams there, all on diagonals at most e apart. So shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach the bound are aligned.
Short items are easily found by chance once edits are allowed, so they have to stand there as they
are, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.tokens import pieces

Q = 8
#: Items below the first length say too little to look for, and those below the second must match exactly.
LEAST_BYTES = 10
EXACT_BELOW = 40
#: Bytes of items that one scan looks for. Their index takes some 40 times as much in every task.
SCAN_BYTES = 4 << 20
_FILTER_BITS = 22

#: A-Z as a-z, and every space character as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    out = data.astype(np.uint64)
    for width in (1, 2, 4):
        out = out[:-width] | (out[width:] << np.uint64(8 * width))
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class Items:
    """Benchmark items with an index from q-gram to the places that have it."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        self.ids = np.array(ids, np.int64)
        self.bytes = [_PLAIN[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)
        self.edits = np.where(self.sizes < EXACT_BELOW, 0, (self.sizes * edit_share + 1e-9).astype(np.int64))
        self.least = np.maximum(1, self.sizes + 1 - Q * (self.edits + 1))
        grams = [_grams(b) for b in self.bytes]
        owner = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        every = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.owner, self.offset = owner[order], offset[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[_slot(self.grams)] = True

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, first diagonal, last diagonal)`` of bands that reach the bound."""
        grams = _grams(data)
        at = np.flatnonzero(self.seen[_slot(grams)])
        if not len(at) or not len(self.grams):
            return
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[place] == grams[at]
        at, place = at[real], place[real]
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + Q <= bounds[text + 1]
        at, place, text = at[inside], place[inside], text[inside]
        times = self.count[place]
        which = np.repeat(self.first[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.owner[which]
        width = self.edits[item] + 1
        # Shifted by the item's size, so that a diagonal is never negative.
        diagonal = np.repeat(at - bounds[text], times) - self.offset[which] + self.sizes[item]
        band = diagonal // width
        text = np.repeat(text, times)
        span = int(len(data) + self.sizes.max(initial=0)) + 2
        key = (text * len(self.ids) + item) * span + band
        # Each hit is in its own band and, as bands overlap, in the one before.
        inner = band > 0
        keys, offsets = (np.concatenate(x) for x in ((key[inner] - 1, key), (self.offset[which][inner], self.offset[which])))
        regions, region, counts = np.unique(keys, return_inverse=True, return_counts=True)
        least = self.least[regions // span % len(self.ids)]
        likely = (counts >= least)[region]
        # What the edits leave are different places of the item, so repeats in the text don't count.
        places = np.unique(region[likely] * int(self.sizes.max()) + offsets[likely]) // int(self.sizes.max())
        full = np.bincount(places, minlength=len(regions)) >= least
        pair, keys = regions // span, regions
        for text_item, k in zip(pair[full].tolist(), (keys % span)[full].tolist()):
            t, i = divmod(text_item, len(self.ids))
            low = k * (int(self.edits[i]) + 1) - int(self.sizes[i])
            yield t, i, low, low + 2 * int(self.edits[i]) + 1


def find_exact(item: bytes, text: bytes, whole_words: bool) -> int:
    """Where ``item`` first stands in ``text``, on request only between word boundaries; -1 if nowhere."""
    at = text.find(item)
    while whole_words and at >= 0:
        end = at + len(item)
        inside = at > 0 and _IN_WORD[text[at - 1]] and _IN_WORD[item[0]]
        if not inside and not (end < len(text) and _IN_WORD[text[end]] and _IN_WORD[item[-1]]):
            break
        at = text.find(item, at + 1)
    return at


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and a stretch of ``text``, with the stretch's bounds.

    Only cells on diagonals from ``low - slack`` to ``high + slack`` are filled, where the slack is
    the band's own width: an alignment with few edits doesn't leave it. Both ends are free.
    """
    slack = high - low + 1
    diagonals = np.arange(low - slack, high + slack + 1)
    steps = np.arange(len(diagonals))
    far = len(item) + len(text) + 1
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    start = diagonals.copy()
    for row in range(1, len(item) + 1):
        column = diagonals + row
        valid = (column >= 0) & (column <= len(text))
        letter = text[np.clip(column - 1, 0, max(len(text) - 1, 0))] if len(text) else np.zeros(len(column), np.uint8)
        paired = cost + np.where((column >= 1) & (letter == item[row - 1]), 0, 1)
        paired[column < 1] = far
        dropped = np.append(cost[1:] + 1, far)
        best = np.minimum(paired, dropped)
        begun = np.where(paired <= dropped, start, np.append(start[1:], 0))
        best[~valid] = far
        # Extra letters of the text: carry the best cost rightwards, one edit a step.
        carried = np.minimum.accumulate((best - steps) * (len(steps) + 1) + steps)
        source = carried % (len(steps) + 1)
        cost = np.where(valid, best[source] + steps - source, far)
        start = begun[source]
    last = int(np.argmin(cost))
    end = int(diagonals[last]) + len(item)
    return int(cost[last]), max(int(start[last]), 0), min(end, len(text))


def matches(items: Items, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """``(row, item_id, edits, first byte, end byte)`` for every item found in a column of texts."""
    rows = []
    for first, data, bounds in pieces(column):
        plain = _PLAIN[data]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, low, high in items.regions(plain, bounds):
            if best.get((t, i), (1,))[0] == 0:
                continue
            text, item = plain[bounds[t] : bounds[t + 1]], items.bytes[i]
            at = find_exact(item.tobytes(), text.tobytes(), len(item) < EXACT_BELOW)
            if at < 0 and len(item) < EXACT_BELOW:
                continue
            found = (0, at, at + len(item)) if at >= 0 else align(item, text, low, high)
            if found[0] <= items.edits[i]:
                best[t, i] = min(best.get((t, i), found), found)
        rows += [(first + t, int(items.ids[i]), *found) for (t, i), found in best.items()]
    return rows


def benchmark_items(benchmark: DataFrame, edit_share: float = 0.1) -> Iterator[Items]:
    """The items to look for, in groups of about ``SCAN_BYTES`` for a scan each."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter(
        F.col("item_id").isNotNull() & (F.octet_length("text") >= LEAST_BYTES)
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // SCAN_BYTES))
    for group in range(groups):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        yield Items([r[0] for r in rows], [r[1] for r in rows], edit_share)


def _find(items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := matches(items.value, batch.column(1)):
                row, *found = (pa.array(c) for c in zip(*rows))
                found[1] = found[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), *found], ["doc_id", "item_id", "edits", "start_byte", "end_byte"]
                )

    return find


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """``doc_id, item_id, edits, start_byte, end_byte`` for each benchmark item in a document.

    An item counts when some stretch of the document equals it after at most ``edit_share`` of
    its bytes are inserted, dropped or changed; case (A-Z) and the kind of space don't matter.
    An item below ``EXACT_BELOW`` bytes must be there without edits and not begin or end inside a
    word, and one that is null or below ``LEAST_BYTES`` is not looked for. The stretch with the
    fewest edits is returned, the first one of equals. Equal items are each reported. Null and empty
    documents have no matches. A document that stands twice is reported twice. Other columns are
    ignored.

    Items go to every task; documents are never shuffled, and read once per ``SCAN_BYTES`` of items.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    context = docs.sparkSession.sparkContext
    scans = (
        texts.mapInArrow(_find(context.broadcast(items)), "doc_id bigint, item_id bigint, edits int, start_byte bigint, end_byte bigint")
        for items in benchmark_items(benchmark, edit_share)
    )
    return reduce(DataFrame.union, scans)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The rows of ``docs`` in which ``contaminated`` finds no item, with all their columns."""
    text = docs.columns.index("text")

    def clean(items):
        def keep_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in matches(items.value, batch.column(text))]] = False
                yield batch.filter(pa.array(keep))

        return keep_clean

    for items in benchmark_items(benchmark, edit_share):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return docs
