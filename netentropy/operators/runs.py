"""Buckets as runs: a new bucket starts whenever the label changes in arrival order.

Within a group (a capture), rows are ordered by a sequence number, which may have gaps. A run is
a maximal stretch of rows with one label, so ``A A B A`` makes three runs. Windows run over fixed
blocks of the sequence, so a capture that holds most of all rows is still spread over many tasks.
A small table with one row per block joins the runs that go on from one block into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers per block; rows of one block are ordered by one task.
BLOCK = 65_536


def assign_runs(
    df: DataFrame,
    group: list[str] | None = None,
    seq: str = "seq",
    label: str = "bucket",
    then: list[str] | None = None,
    block: str | None = None,
) -> DataFrame:
    """Adds ``run_start`` to every row: the sequence number at which its run begins.

    ``then`` names columns that order rows with the same number; ``run_start`` is then a struct
    of the number and these columns, which tells apart runs that begin at one number. ``block``
    names a column for the number of each row's block; rows of one block are in one task, so
    grouping by ``group`` and ``block`` moves none of them.
    """
    group = list(group if group is not None else ["capture_id"])
    order = [seq, *(then or [])]
    within = Window.partitionBy(*group, "_block").orderBy(*order)
    before = F.lag(F.struct(F.col(label).alias("label"))).over(within)
    goes_on = before.isNotNull() & before["label"].eqNullSafe(F.col(label))
    rows = (
        df.withColumn("_block", F.floor(F.col(seq) / BLOCK))
        .withColumn("_at", F.struct(*order) if then else F.col(seq))
        .withColumn("_first", F.when(~goes_on, F.col("_at")))
        .withColumn("_start", F.last("_first", ignorenulls=True).over(within))
    )
    joined = rows.join(_continued_blocks(rows, group, label), on=[*group, "_block"], how="left")
    start = F.when(F.col("_start") == F.col("_block_start"), F.col("_carried"))
    tagged = joined.withColumn("run_start", F.coalesce(start, F.col("_start"))).drop(
        "_at", "_first", "_start", "_block_start", "_carried"
    )
    return tagged.withColumnRenamed("_block", block) if block else tagged.drop("_block")


def _continued_blocks(rows: DataFrame, group: list[str], label: str) -> DataFrame:
    """``*group, _block, _block_start, _carried`` of blocks that begin inside a run; that run
    began at ``_carried``."""
    edges = rows.groupBy(*group, "_block").agg(
        F.min("_start").alias("_block_start"),
        F.max("_start").alias("_last_start"),
        F.min_by(F.struct(F.col(label).alias("label")), "_at").alias("_head"),
        F.max_by(F.struct(F.col(label).alias("label")), "_at").alias("_tail"),
    )
    blocks = Window.partitionBy(*group).orderBy("_block")
    tail = F.lag("_tail").over(blocks)
    edges = edges.withColumn(
        "_continued", tail.isNotNull() & tail["label"].eqNullSafe(F.col("_head.label"))
    )
    begins = ~F.col("_continued") | (F.col("_block_start") != F.col("_last_start"))
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.when(begins, F.col("_last_start")), ignorenulls=True).over(earlier)
    return (
        edges.withColumn("_carried", carried)
        .filter("_continued")
        .select(*group, "_block", "_block_start", "_carried")
    )


def time_runs(
    df: DataFrame,
    group: list[str] | None = None,
    seq: str = "seq",
    label: str = "bucket",
) -> DataFrame:
    """Runs with their row count, repeats included.

    Columns: ``*group, run_start, run_end, label, packets``.
    """
    group = list(group if group is not None else ["capture_id"])
    tagged = assign_runs(df.select(*group, seq, label), group, seq, label)
    return tagged.groupBy(*group, "run_start", label).agg(
        F.max(seq).alias("run_end"), F.count(F.lit(1)).alias("packets")
    ).select(*group, "run_start", "run_end", label, "packets")
