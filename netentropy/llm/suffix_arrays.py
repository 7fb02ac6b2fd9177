"""Removing long repeated strings with a growing family of suffix arrays.

Each new batch of text gets a suffix array of its own. It is scanned against the arrays that are
there already, which finds every long match with earlier text, and then joins the family: arrays of
about equal size are merged, so there are never more than a few and each suffix is merged a few
times only. As nothing but matches of a fixed length counts, suffixes are kept in the order of a
64-bit hash of their first ``length`` bytes. That makes equal beginnings neighbours, as the order of
the bytes would, and merging compares single numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.repeats import FOUND, anchors, covered, found_batch, ranges, repeated_windows, run_hashes, stretches
from netentropy.llm.tokens import identified, pieces, text_bytes, told_apart

_VALUES = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)


class SuffixFamily:
    """Suffix arrays of geometrically growing size: ``(beginning, doc, start, matched)`` each.

    With ``keep_first``, what was added first of equal beginnings doesn't count as matched.
    """

    def __init__(self, keep_first: bool = False):
        self.levels: list[list[np.ndarray]] = []
        self.keep_first = keep_first

    def add(self, begins: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes in a batch of suffixes; returns doc and start of all that now have a match."""
        order = np.argsort(begins, kind="stable" if self.keep_first else None)
        begins, doc, start = begins[order], doc[order], start[order]
        head = np.flatnonzero(np.append(True, begins[1:] != begins[:-1]))
        times = np.diff(np.append(head, len(begins)))
        matched, known = times > 1, np.zeros(len(head), bool)
        found = []
        for level in self.levels:
            place = np.minimum(np.searchsorted(level[0], begins[head]), len(level[0]) - 1)
            hit = level[0][place] == begins[head]
            place = place[hit]
            if not self.keep_first:
                first = place[~level[3][place]]
                found.append((level[1][first], level[2][first]))
                level[3][first] = True
            matched |= hit
            known |= hit
        again = np.repeat(matched, times)
        if self.keep_first:
            again[head[~known]] = False
        found.append((doc[again], start[again]))
        new = head[~known]
        self._join([begins[new], doc[new], start[new], matched[~known]])
        return tuple(np.concatenate(x) for x in zip(*found))

    def _join(self, level: list[np.ndarray]) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            both = [np.concatenate(x) for x in zip(self.levels.pop(), level)]
            order = np.argsort(both[0], kind="stable")
            level = [x[order] for x in both]
        if len(level[0]):
            self.levels.append(level)


def _scan(length: int, keep_first: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, split = SuffixFamily(keep_first), SuffixFamily(keep_first)
        for batch in batches:
            data, bounds = text_bytes(batch.column(5))
            n = batch.column(4).to_numpy().astype(np.int64)
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begins = run_hashes(_VALUES[data], length)[np.repeat(bounds[:-1], n) + inside]
            doc = np.repeat(batch.column(2).to_numpy(), n)
            start = np.repeat(batch.column(3).to_numpy(), n) + inside
            dealt = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), n)
            for family, rows in ((whole, ~dealt), (split, dealt)):
                if rows.any():
                    yield found_batch(*ranges(*family.add(begins[rows], doc[rows], start[rows])))
        for begins, doc, start, _ in split.levels:
            yield found_batch(doc, start, np.ones(len(doc)), begins)

    return scan


def _finish(length: int):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                gone = covered(spans.as_py(), length, len(data)) if spans.is_valid else None
                if gone is None:
                    rows.append((len(data), 0, 0, data))
                else:
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    rows.append((len(data), len(data) - len(kept), runs, kept))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return finish


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    Texts count as UTF-8 bytes, a null text as none. A byte goes if it lies in any string of
    ``length`` bytes that also starts somewhere else, in the same or another document. Strings are
    judged on the texts as given, so all places of a repeated string go, and never across
    documents. ``kept`` is what stays, as bytes: a cut may fall inside a letter. ``n_spans``
    counts the longest runs removed. With ``keep_first``, a string stays where it stands first, in
    the order of ``doc_id`` and of the text.

    Each row is a document of its own, so a row that stands twice repeats all of its strings. Rows
    without an id are left out, and other columns are ignored.
    """
    gram = min(32, max(1, length // 2))

    def find(column: pa.Array) -> Iterator[tuple]:
        for row, data, bounds in pieces(column):
            anchor, text, first, n = anchors(_VALUES[data], bounds, length, gram)
            yield row + text, anchor, first - bounds[text], n

    def cut(text: str, first: np.ndarray, n: np.ndarray) -> list[bytes]:
        data = text.encode()
        return [data[a:b] for a, b in zip(first.tolist(), (first + n - 1 + length).tolist())]

    texts = told_apart(identified(docs))
    own = texts.select(F.col("row_no").alias("doc_id"), "text")
    found = stretches(own, find, cut, keep_first).mapInArrow(_scan(length, keep_first), FOUND)
    spans = repeated_windows(found, keep_first).withColumnRenamed("doc_id", "row_no")
    return texts.hint("merge").join(spans, "row_no", "left").select("doc_id", "text", "spans").mapInArrow(
        _finish(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )

