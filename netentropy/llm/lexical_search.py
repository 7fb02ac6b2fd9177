"""Ranked search for the terms of many short items, read off the documents themselves.

All terms of all items form one Aho-Corasick automaton. Each term stands in it between two spaces,
and whatever isn't part of a term becomes a space in the text, so the automaton reports whole terms
only. It goes through every document once to learn how common the terms are and once to score, so
no index of the documents is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netentropy.llm.tokens import identified, pieces

#: Characters outside of terms; any other run of characters is a term.
BETWEEN_TERMS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Bytes of terms that one scan looks for; more items take more scans.
SCAN_BYTES = 4 << 20
#: Scores held at once, and first rankings per item before the last one.
CELLS = 1 << 21
SLICES = 64
_SPACE = 32

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = _SPACE


class Terms:
    """The terms of a group of items: which items have each, and the automaton that finds them."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.items = np.unique(np.array([item for item, _ in rows], np.int64))
        self.words, word = np.unique(np.array([term for _, term in rows], object), return_inverse=True)
        order = np.argsort(word, kind="stable")
        self.owner = np.searchsorted(self.items, np.array([item for item, _ in rows], np.int64))[order]
        self.times = np.bincount(word, minlength=len(self.words))
        self.first = np.cumsum(self.times) - self.times
        self._automaton = None

    def automaton(self) -> ahocorasick.Automaton:
        """Built where it is used; terms are written as their bytes, one character each."""
        if self._automaton is None:
            built = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for number, word in enumerate(self.words):
                built.add_word(f" {word.encode().decode('latin-1')} ", number)
            built.make_automaton()
            self._automaton = built
        return self._automaton

    def count(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(n, text, term, tf)``: each text's number of terms, and how often it has which."""
        n = len(bounds) - 1
        bounds = bounds + np.arange(n + 1)
        plain = np.full(bounds[-1] + 1, _SPACE, np.uint8)
        plain[np.arange(len(data)) + 1 + np.repeat(np.arange(n), np.diff(bounds) - 1)] = _PLAIN[data]
        starts = np.flatnonzero((plain[1:] != _SPACE) & (plain[:-1] == _SPACE))
        sizes = np.diff(np.searchsorted(starts, bounds))
        found = self.automaton().iter(plain.tobytes().decode("latin-1"))
        end, term = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        text = np.searchsorted(bounds, end - 1, side="right") - 1
        keys, tf = np.unique(text * len(self.words) + term, return_counts=True)
        return sizes, keys // max(len(self.words), 1), keys % max(len(self.words), 1), tf

    def scores(self, weight: np.ndarray, m: np.ndarray, text: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """A score for every text and item."""
        value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[text]))
        times = self.times[term]
        entry = np.arange(times.sum()) + np.repeat(self.first[term] - np.cumsum(times) + times, times)
        cell = np.repeat(text * len(self.items), times) + self.owner[entry]
        # Sums stay far below 2**53, so adding them up in floating point is exact.
        total = np.bincount(cell, np.repeat(value, times), len(m) * len(self.items))
        return total.astype(np.int64).reshape(len(m), len(self.items))


def _statistics(terms):
    """Documents with each term; under -1 those with any, and under -2 all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(terms.value.words), np.int64), 0, 0
        for batch in batches:
            for _, data, bounds in pieces(batch.column(0)):
                n, _, term, _ = terms.value.count(data, bounds)
                holding += np.bincount(term, minlength=len(holding))
                documents, length = documents + np.count_nonzero(n), length + int(n.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, [-1, -2])), pa.array(np.append(holding[seen], [documents, length]))], ["term", "n"]
        )

    return count


def _best(terms, weight: np.ndarray, documents: int, length: int, k: int):
    """The ``k`` best documents of a task for every item."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = terms.value.items
        kept, least = [np.zeros(0, np.int64)] * 3, np.ones(len(items), np.int64)
        step = max(1, CELLS // len(items))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, bounds in pieces(batch.column(1)):
                n, text, term, tf = terms.value.count(data, bounds)
                m = np.array([50 + 50 * x * documents // length for x in n.tolist()], np.int64)
                for at in range(0, len(n), step):
                    own = slice(*np.searchsorted(text, [at, at + step]))
                    score = terms.value.scores(weight, m[at : at + step], text[own] - at, term[own], tf[own])
                    doc, item = np.nonzero(score >= least)
                    if not len(doc):
                        continue
                    found = (item, score[doc, item], ids[row + at + doc])
                    item, score, doc = (np.concatenate(x) for x in zip(kept, found))
                    order = np.lexsort((doc, -score, item))
                    item, score, doc = item[order], score[order], doc[order]
                    place = np.arange(len(item)) - np.searchsorted(item, item)
                    least[item[place == k - 1]] = score[place == k - 1]
                    kept = [x[place < k] for x in (item, score, doc)]
        yield pa.RecordBatch.from_arrays([pa.array(items[kept[0]]), pa.array(kept[2]), pa.array(kept[1])], ["item_id", "doc_id", "score"])

    return rank


def _scan(texts: DataFrame, rows: list[tuple[int, str]], k: int) -> DataFrame:
    spark = texts.sparkSession
    terms = Terms(rows)
    shared = spark.sparkContext.broadcast(terms)
    counted = texts.select("text").mapInArrow(_statistics(shared), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    holding = {r["term"]: r["n"] for r in counted.collect()}
    documents, length = holding.get(-1, 0), holding.get(-2, 0)
    df = np.array([holding.get(term, 0) for term in range(len(terms.words))], float)
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    return texts.mapInArrow(_best(shared, weight, documents, max(length, 1), k), "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that fit each item's terms best.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Terms are runs of letters and
    digits, with A-Z as a-z; every character beyond ASCII belongs to a term. A term adds more the rarer
    it is, the oftener a document has it, and the shorter that document is; an item's terms count once
    each. Only scores above 0 are listed, and equal ones go by ``doc_id``.

    A null or empty text has no terms. Rows of ``items`` with one id are one item, and each row of
    ``docs`` is a document, so a repeated row is listed again. Rows without an id take no part.
    Other columns are ignored.

    Terms go to every task, ``SCAN_BYTES`` at most: more items are dealt over several scans. A task
    keeps its ``k`` best documents per item, and only these are shuffled.
    """
    texts = identified(docs)
    plain = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = items.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.explode(F.regexp_extract_all(plain, F.lit(f"[^{BETWEEN_TERMS}]+"), F.lit(0))).alias("term"),
    ).distinct()
    size = asked.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    scans = -(-size // SCAN_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for number in range(scans):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == number).collect()
        if rows:
            found = found.union(_scan(texts, [(r["item_id"], r["term"]) for r in rows], k))
    # Many tasks list an item, so slices of tasks are ranked before the whole.
    order = (F.desc("score"), F.asc("doc_id"))
    first = F.row_number().over(Window.partitionBy("item_id", "slice").orderBy(*order))
    last = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    best = found.withColumn("slice", F.spark_partition_id() % SLICES).withColumn("rank", first).filter(F.col("rank") <= k)
    return best.withColumn("rank", last).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
