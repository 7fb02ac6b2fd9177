"""Ordering buckets by score: a distributed full ranking and top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.session import reliable_checkpoint

# Scores are compared after rounding, so float noise never decides an order.
SCORE_DIGITS = 9


def _score_key(score: str) -> Column:
    return F.round(F.col(score), SCORE_DIGITS)


def global_rank(
    df: DataFrame, order: list[Column], out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Adds a gap-free 1..n rank in ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted on the order; each partition's row count gives its
    offset (a table with one row per partition, so its broadcast size is bounded by the
    partition count), and a row's rank is its partition offset plus its position inside the
    sorted partition. The partitioned rows are written once before they are counted, because a
    range shuffle that runs again may put its bounds elsewhere. The order should be total (end with a unique column) for a
    deterministic result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = reliable_checkpoint(ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    ranked = tagged.join(F.broadcast(offsets), on="_pid")
    return ranked.select(
        *[F.col(c) for c in df.columns], (F.col("_off") + position + 1).alias(out)
    )


def rank_by_score(df: DataFrame, score: str = "score", label: str = "bucket") -> DataFrame:
    """``rank`` 1..n by rounded score ascending, then label ascending (ties keep time order)."""
    return global_rank(df, [_score_key(score).asc(), F.col(label).asc()])


def top_anomalies(
    df: DataFrame,
    k: int = 5,
    score: str = "score",
    label: str = "bucket",
    by: list[str] | None = None,
) -> DataFrame:
    """The ``k`` highest scores with ``rank`` 1..k: rounded score descending, then label
    descending, so the later bucket wins a tie. Fewer rows give that many ranks.

    Without groups this plans as a single top-k (``TakeOrderedAndProject``); with groups the
    per-group limit is applied before the shuffle as well as after it.
    """
    keys = [_score_key(score).desc(), F.col(label).desc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*keys)
        return (
            df.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
        )
    top = df.orderBy(*keys).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
