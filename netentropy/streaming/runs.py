"""The profile by runs of a packet stream: a run's row comes as soon as its capture has moved on.

No clock closes a run, so the run that each capture is in has to be remembered. Its counts per value
are stored under the number of the batch that left it open. The next batch goes on from its label,
finds its own runs like a batch job does and keeps the last one of each capture open.

Packets are counted where their runs were found, block by block of the sequence. Only the first and
the last run of a block can go on in another block or batch, so only their counts are moved again. A
capture that sends most of all packets is thus spread over tasks as ever.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netentropy.operators.profile import PROFILE_FEATURES, profile_from_histograms, value_histograms
from netentropy.operators.runs import assign_runs
from netentropy.session import reliable_checkpoint
from netentropy.sources.versions import append_batch, read_batch_before

KEYS = ["capture_id", "run_start", "bucket"]


def _tagged(batch: DataFrame, open_: DataFrame | None) -> DataFrame:
    """The packets with their ``block`` and ``run_start``. An open run takes part as one row at its
    start, so packets that go on with its label get that start."""
    rows = batch.withColumn("_arrived", F.lit(True))
    if open_ is not None:
        starts = open_.groupBy("capture_id").agg(F.min("run_start").alias("seq"), F.first("bucket").alias("bucket"))
        rows = rows.unionByName(starts.withColumn("_arrived", F.lit(False)), allowMissingColumns=True)
    return assign_runs(rows, ["capture_id"], block="block").filter("_arrived").drop("_arrived")


def _whole_and_split(counts: DataFrame, open_: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The counts of runs that lie inside one block, and the summed counts of all others."""
    edges = counts.groupBy("capture_id", "block").agg(F.min("run_start").alias("_first"), F.max("run_start").alias("_last"))
    # One row per block is small enough for every task; the counts would be shuffled otherwise.
    marked = counts.join(F.broadcast(edges), ["capture_id", "block"])
    inside = (F.col("run_start") > F.col("_first")) & (F.col("run_start") < F.col("_last"))
    columns = [*KEYS, "feature", "value", "n", "bytes"]
    parts = marked.filter(~inside).select(columns)
    if open_ is not None:
        parts = parts.unionByName(open_.select(columns))
    split = parts.groupBy(*KEYS, "feature", "value").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return marked.filter(inside).select(columns), split


def run_batches(root: str, attach_host: Callable[[DataFrame], DataFrame], host: Column) -> Callable:
    """A ``foreachBatch`` function that adds every run closed by a batch to ``<root>/closed``, once.

    ``attach_host`` adds the column ``host`` to packets. A capture's packets must come in the order
    of ``seq`` from batch to batch, and may come in any order within one. A replayed batch starts
    from what the batch before it left open, so it gives the same rows and changes nothing.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        open_ = read_batch_before(batch.sparkSession, f"{root}/open", batch_id)
        packets = attach_host(_tagged(batch, open_))
        counts = reliable_checkpoint(value_histograms(packets, host, ["capture_id", "block", "run_start", "bucket"]))
        whole, split = _whole_and_split(counts, open_)
        split = reliable_checkpoint(split)
        last = split.groupBy("capture_id").agg(F.max("run_start").alias("last_start"))
        marked = split.join(F.broadcast(last), "capture_id")
        closed = whole.unionByName(marked.filter(F.col("run_start") < F.col("last_start")).drop("last_start"))
        profile = profile_from_histograms(closed, KEYS).select(*KEYS, "bytes", "packets", *PROFILE_FEATURES)
        append_batch(profile, f"{root}/closed", batch_id)
        append_batch(marked.filter(F.col("run_start") == F.col("last_start")).drop("last_start"), f"{root}/open", batch_id)

    return take
