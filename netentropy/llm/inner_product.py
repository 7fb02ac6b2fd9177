"""Exact search for the largest inner products, by length and rotated partial sums.

Vectors are laid out in blocks of descending length. A query first meets the longest vectors of
all, which gives it a score to beat. No block whose longest vector, times the query's own
length, stays below that score can hold a better one, so each query visits only the first few
blocks. There, the vectors are rotated so that the first few coordinates carry most of every
product; the rest of a product is at most the product of the remaining lengths (Cauchy-Schwarz),
and only pairs that could still reach the score are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.session import reliable_checkpoint

#: Vectors in a block, about, and vectors that every query meets first.
BLOCK = 16_384
HEAD = 2_048
#: Queries multiplied at once.
TILE = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return column.values.to_numpy()[column.offsets[0].as_py() : column.offsets[-1].as_py()].reshape(len(column), -1)


def rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """The directions of all vectors, the strongest first, from one summed ``dims`` x ``dims`` table."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            part = _matrix(batch.column(0)).astype(float)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(dims * dims)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("values").mapInArrow(products, "cell bigint, value double")
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    total = np.array([r["value"] for r in summed] or [0.0] * dims * dims).reshape(dims, dims)
    return np.linalg.eigh(total)[1][:, ::-1]


class Block:
    """Vectors in order of descending length, ready to be searched."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, turn: np.ndarray, k: int):
        order = np.argsort(-(values.astype(float) ** 2).sum(axis=1), kind="stable")
        self.ids, self.values, self.turn, self.k = ids[order], values[order], turn, k
        self.lead = max(1, values.shape[1] // 4)
        turned = self.values.astype(float) @ turn
        self.length = np.linalg.norm(turned, axis=1)
        self.first = turned[:, : self.lead]
        self.rest = np.linalg.norm(turned[:, self.lead :], axis=1)

    def search(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(query row, vec_id, score)`` of up to k best per query among scores of ``least`` or more.

        Bounds are in floating point, and scores are added up as whole numbers.
        """
        least = least.copy()
        turned = queries.astype(float) @ self.turn
        length = np.linalg.norm(turned, axis=1)
        rest = np.linalg.norm(turned[:, self.lead :], axis=1)
        kept = [np.zeros(0, np.int64)] * 3
        for k in range(0, len(self.ids), 1024):
            part = slice(k, k + 1024)
            bound = turned[:, : self.lead] @ self.first[part].T + rest[:, None] * self.rest[part]
            # The slack covers rounding in the rotated sums, whose terms can be far larger than the sum.
            slack = 1 + 1e-12 * length * self.length[part].max()
            q, v = np.nonzero((bound + slack[:, None] >= least[:, None]) & (self.ids[part] != own[:, None]))
            if not len(q):
                continue
            score = np.einsum("ij,ij->i", queries[q], self.values[part][v])
            good = score >= least[q]
            found = (q[good], self.ids[part][v[good]], score[good])
            q, ids, score = (np.concatenate(x) for x in zip(kept, found))
            order = np.lexsort((ids, -score, q))
            q, ids, score = q[order], ids[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            last = place == self.k - 1
            least[q[last]] = np.maximum(least[q[last]], score[last])
            kept = [x[place < self.k] for x in (q, ids, score)]
        return tuple(kept)


def _first_scores(head: tuple, turn: np.ndarray, k: int, tops: np.ndarray):
    """Gives each query the k-th best score among the longest vectors, and the blocks to visit."""
    longest = Block(*head, turn, k) if len(head[0]) else None

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own, values = batch.column(0).to_numpy(), _matrix(batch.column(1))
            least = np.full(len(own), np.iinfo(np.int64).min)
            for at in range(0, len(own), TILE):
                tile = slice(at, at + TILE)
                q, _, score = longest.search(own[tile], values[tile], least[tile])
                counts = np.bincount(q, minlength=len(own[tile]))
                full = np.flatnonzero(counts >= k)
                least[at + full] = score[(np.cumsum(counts) - 1)[full]]
            lengths = np.linalg.norm(values.astype(float), axis=1)
            reach = [int(np.count_nonzero(tops * n * (1 + 1e-9) + 1 >= s)) for n, s in zip(lengths, least)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(least), pa.array(reach, pa.int32())],
                ["vec_id", "values", "least", "reach"],
            )

    return look


def _visit(turn: np.ndarray, k: int):
    """Searches one block after another; of each, its vectors come first and then its queries."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            ids, values, least = batch.column(2).to_numpy(), _matrix(batch.column(3)), batch.column(4).to_numpy()
            edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks) != 0)) + 1
            for rows in np.split(np.arange(len(ids)), edges):
                if not len(rows):
                    continue
                if numbers[rows[0]] != number:
                    number, parts, block = numbers[rows[0]], [], None
                if not asks[rows[0]]:
                    parts.append((ids[rows], values[rows]))
                    continue
                if block is None:
                    block = Block(*(np.concatenate(x) for x in zip(*parts)), turn, k)
                for at in range(0, len(rows), TILE):
                    tile = rows[at : at + TILE]
                    q, found, score = block.search(ids[tile], values[tile], least[tile])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[tile][q]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"]
                    )

    return visit


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products.

    ``vectors`` has ``vec_id`` and ``values``, whole numbers of one length; rows for which
    ``queries`` holds are the queries, and every vector is a candidate but for the query's own.
    Ties go to the smaller ``vec_id``; with fewer candidates there are fewer rows. Null vectors and
    those with a null inside take no part; vectors of another length than the longest are padded
    with zeros. Of several rows with one id, the vector that comes first in order counts, once.
    An empty table gives no rows. Scores are exact as long as they fit 64 bits.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("values").cast("array<bigint>")).filter(
        "vec_id IS NOT NULL AND values IS NOT NULL AND NOT exists(values, x -> x IS NULL)"
    ).groupBy("vec_id").agg(F.min("values").alias("values"))
    n, dims = usable.agg(F.count("vec_id"), F.max(F.size("values"))).first()
    dims = max(dims or 1, 1)
    padded = F.concat("values", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("values")))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    ordered = usable.withColumn("values", padded).withColumn("length", length).repartitionByRange(
        max(1, -(-n // BLOCK)), F.desc("length"), "vec_id"
    )
    laid = reliable_checkpoint(ordered.withColumn("block", F.spark_partition_id()))
    turn = rotation(laid, dims)
    tops = np.array([r["top"] for r in laid.groupBy("block").agg(F.max("length").alias("top")).orderBy("block").collect()])
    longest = laid.orderBy(F.desc("length"), "vec_id").limit(HEAD).select("vec_id", "values").collect()
    head = (np.array([r[0] for r in longest], np.int64), np.array([r[1] for r in longest], np.int64).reshape(-1, dims))

    asked = laid.filter(queries).select("vec_id", "values").repartition(spark.sparkContext.defaultParallelism)
    asked = reliable_checkpoint(asked.mapInArrow(
        _first_scores(head, turn, k, tops), "vec_id bigint, values array<bigint>, least bigint, reach int"
    ))
    # Blocks are numbered by descending length, so a query visits the first ``reach`` of them.
    blocks = F.sequence(F.lit(0), F.col("reach") - 1)
    visits = asked.filter("reach > 0").select(
        F.explode(blocks).alias("block"), F.lit(True).alias("asks"), "vec_id", "values", "least"
    )
    rows = laid.select("block", F.lit(False).alias("asks"), "vec_id", "values", F.lit(0).cast("bigint").alias("least")).union(visits)
    found = (
        rows.repartition(max(1, len(tops)), "block").sortWithinPartitions("block", "asks")
        .mapInArrow(_visit(turn, k), "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
