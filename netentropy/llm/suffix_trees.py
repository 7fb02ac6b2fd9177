"""Keeping the first of each repeated passage, found with suffix trees over words.

The suffixes of all texts are split by the words at their anchor into groups that fit a task, and
each group grows its own tree from the top: suffixes part where their next words differ, in steps
that get longer with depth, and a suffix that is alone is dropped at once. What is still together
at the depth of a whole passage are the tree's deep inner nodes, which are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.repeats import FOUND, anchors, covered, found_batch, ranges, repeated_windows, run_hashes, stretches
from netentropy.llm.tokens import identified, mix, pieces, told_apart, words


def deep_nodes(hashes: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffix, node)``: suffixes that share their first ``depth`` words with another one."""
    live, node, done, step = np.arange(len(starts)), np.zeros(len(starts), np.uint64), 0, 1
    while done < depth and len(live):
        step = min(step, depth - done)
        edge = run_hashes(hashes, step)[starts[live] + done]
        _, node, times = np.unique(mix(node * np.uint64(0x9E3779B97F4A7C15) + edge), return_inverse=True, return_counts=True)
        shared = times[node] > 1
        live, node = live[shared], node[shared].astype(np.uint64)
        done, step = done + step, 2 * step
    return live, node


def _scan(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            n = batch.column(4).to_numpy().astype(np.int64)
            for row, data, bounds in pieces(batch.column(5)):
                hashes, _, at = words(data, bounds)
                own = slice(row, row + len(bounds) - 1)
                inside = np.arange(n[own].sum()) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
                parts.append((
                    hashes, np.repeat(at[:-1], n[own]) + inside,
                    np.repeat(batch.column(2).to_numpy()[own], n[own]),
                    np.repeat(batch.column(3).to_numpy()[own], n[own]) + inside,
                    np.repeat(batch.column(1).to_numpy(zero_copy_only=False)[own], n[own]),
                ))
        if not parts:
            return
        before = np.cumsum([0, *(len(p[0]) for p in parts[:-1])])
        starts = np.concatenate([p[1] + b for p, b in zip(parts, before)])
        hashes, doc, start, dealt = (np.concatenate([p[k] for p in parts]) for k in (0, 2, 3, 4))
        live, node = deep_nodes(hashes, starts, length)
        order = np.lexsort((start[live], doc[live], node))
        live, node = live[order], node[order]
        later = live[1:][node[1:] == node[:-1]]
        yield found_batch(*ranges(doc[later], start[later]))
        # The first of each passage in this part, where other parts hold places of its anchor.
        dealt[later] = False
        if dealt.any():
            kind = run_hashes(hashes, length)[starts[dealt]]
            yield found_batch(doc[dealt], start[dealt], np.ones(len(kind)), kind)

    return scan


def _finish(length: int):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                own = (text.as_py() or "").encode().split()
                total.append(len(own))
                if spans.is_valid:
                    away = covered(spans.as_py(), length, len(own)).tolist()
                    own = [word for word, x in zip(own, away) if not x]
                gone.append(total[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return finish


def keep_first_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every document.

    A word goes if it lies in any ``length`` consecutive words of its document that also start
    earlier: in a document with a smaller ``doc_id``, or further up in the same one. Passages are
    judged on the texts as given, and words are compared as they are, case and marks included.
    ``kept`` is the other words joined by single spaces; a null text has none.

    Each row is a document of its own. Those with one id go in the order of their texts, so of a row
    that stands twice, one stays as if it stood alone and the other repeats it. Rows without an id
    are left out, and other columns are ignored.
    """
    gram = min(4, max(1, length // 2))

    def find(column: pa.Array) -> Iterator[tuple]:
        for row, data, bounds in pieces(column):
            hashes, _, at = words(data, bounds)
            anchor, text, first, n = anchors(hashes, at, length, gram)
            yield row + text, anchor, first - at[text], n

    def cut(text: str, first: np.ndarray, n: np.ndarray) -> list[bytes]:
        data = text.encode()
        _, starts, _ = words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        starts = np.append(starts, len(data))
        return [data[a:b] for a, b in zip(starts[first].tolist(), starts[first + n - 1 + length].tolist())]

    texts = told_apart(identified(docs))
    own = texts.select(F.col("row_no").alias("doc_id"), "text")
    found = stretches(own, find, cut).mapInArrow(_scan(length), FOUND)
    spans = repeated_windows(found, keep_first=True).withColumnRenamed("doc_id", "row_no")
    return texts.hint("merge").join(spans, "row_no", "left").select("doc_id", "text", "spans").mapInArrow(
        _finish(length), "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )
