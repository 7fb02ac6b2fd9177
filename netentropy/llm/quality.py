"""A quality classifier: ordinal regression of graded ratings on hashed text.

One weight per hashed feature gives a text its level, and ordered thresholds cut the levels into
grades: the chance of a grade above k is ``sigmoid(level - threshold[k])``. Grades share their
weights, so a few bad texts teach something about the middling ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.tokens import mix, pieces, words

BITS = 20
#: Rated texts used for fitting, at most; they are chosen by a hash of their id.
MAX_RATED = 20_000
RATE = 1.0
SPARSE = 30.0
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_MARK = np.zeros(256, np.int64)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


def _features(hashes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Slots of a text's distinct words, and of its shares of repeats, capitals and marks."""
    n = max(len(hashes), 1)
    distinct = np.unique(hashes)
    shares = (
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n,
        1 - len(distinct) / n,
        _UPPER[data].sum() / max(len(data), 1),
        _MARK[data].sum() / max(len(data), 1),
    )
    # Every step that a share reaches is a feature, so that larger shares weigh more.
    steps = [np.uint64(1000 * k + j) for k, share in enumerate(shares) for j in range(int(share * 20) + 1)]
    return (np.concatenate([distinct, mix(np.array(steps, np.uint64))]) >> np.uint64(64 - BITS)).astype(np.int32)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, bounds in pieces(column):
        hashes, _, at = words(data, bounds, lower=True)
        for i, j, a, b in zip(at[:-1], at[1:], bounds[:-1], bounds[1:]):
            yield _features(hashes[i:j], data[a:b])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold."""
        return _sigmoid(self.weights[features].sum() - self.thresholds)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 12) -> GradeModel:
    """Cumulative-link regression over small groups of texts, in a fixed order.

    Weights follow the regularised leader with an L1 term: a feature keeps weight 0 until its
    slopes agree by more than ``SPARSE``, so words that tell nothing about grades stay out.
    """
    weights, slopes, squares = (np.zeros(1 << BITS) for _ in range(3))
    thresholds, cut_squares = np.linspace(-1.0, 1.0, n_grades - 1) * (n_grades > 2), np.full(n_grades - 1, 1e-2)
    sizes = np.array([len(f) for f in features])
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        order = rng.permutation(len(features))
        for k in range(0, len(order), 64):
            rows = order[k : k + 64]
            slots, ends = np.concatenate([features[r] for r in rows]), np.cumsum(sizes[rows])
            level = np.add.reduceat(weights[slots], ends - sizes[rows])
            above = _sigmoid(level[:, None] - thresholds)
            upper = np.hstack([np.ones((len(rows), 1)), above])
            lower = np.hstack([above, np.zeros((len(rows), 1))])
            i, g = np.arange(len(rows)), grades[rows]
            # The slope of -log(P(above g-1) - P(above g)) by the level is P(above g-1) + P(above g) - 1.
            slope = upper[i, g] + lower[i, g] - 1
            used, where = np.unique(slots, return_inverse=True)
            step = np.bincount(where, np.repeat(slope, sizes[rows]))
            grown = np.sqrt(squares[used] + step * step)
            slopes[used] += step - (grown - np.sqrt(squares[used])) / RATE * weights[used]
            squares[used] += step * step
            pull = np.sign(slopes[used]) * np.maximum(np.abs(slopes[used]) - SPARSE, 0)
            weights[used] = -pull / ((1 + grown) / RATE)
            chance = np.maximum(upper[i, g] - lower[i, g], 1e-9)
            cut = np.zeros(n_grades - 1)
            for t in range(n_grades - 1):
                bend = above[:, t] * (1 - above[:, t]) / chance
                cut[t] = bend[g == t + 1].sum() - bend[g == t].sum()
            cut_squares += cut * cut
            thresholds = np.sort(thresholds - 0.05 * cut / np.sqrt(cut_squares))
    return GradeModel(weights.astype(np.float32), thresholds)


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int) -> GradeModel:
    """Fits on at most ``MAX_RATED`` rated documents; ``ratings`` has ``doc_id, grade``.

    Grades count from 0. Null grades and ratings without a document are left out. Only the
    features of the chosen documents come to the driver.
    """
    chosen = ratings.filter("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(MAX_RATED)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(_texts(batch.column(1))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["grade", "features"])

    # The broadcast has at most MAX_RATED short rows.
    rated = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    table = rated.select("grade", "text").mapInArrow(extract, "grade int, features array<int>").toArrow()
    features = [f.values.to_numpy() for f in table.column("features").combine_chunks()] if table.num_rows else []
    order = sorted(range(len(features)), key=lambda i: (len(features[i]), features[i].tobytes()))
    grades = table.column("grade").to_numpy()
    return fit_grades([features[i] for i in order], grades[order].astype(int), n_grades)


def grade_texts(docs: DataFrame, model: GradeModel, least_grade: int, least_chance: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, tail_chance, selected`` for every document, from its whole text.

    ``tail_chance`` is the chance of ``least_grade`` or better, and documents that reach
    ``least_chance`` are ``selected``. A null text counts as empty: a text without words that has
    the grade of its other features. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([shared.value.above(f) for f in _texts(batch.column(1))]).reshape(len(batch), -1)
            tail = above[:, least_grade - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= least_chance)],
                ["doc_id", "expected_grade", "tail_chance", "selected"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        grade, "doc_id bigint, expected_grade double, tail_chance double, selected boolean"
    )


def select_texts(docs: DataFrame, model: GradeModel, least_grade: int, least_chance: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``grade_texts`` selects, with all their columns."""
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tail = (shared.value.above(f)[least_grade - 1] for f in _texts(batch.column(text)))
            yield batch.filter(pa.array([bool(x >= least_chance) for x in tail], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
