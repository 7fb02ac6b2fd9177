"""What is behind an alert: the most frequent values of each feature in the unusual buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.operators.pca import PCA_FEATURES
from netentropy.operators.profile import named_histograms, value_histograms
from netentropy.session import reliable_checkpoint

#: Up to so many buckets, their labels go into the scan as a filter.
LISTED_BUCKETS = 1000


def frequent_values(
    packets: DataFrame,
    host: str | Column,
    top: DataFrame,
    places: int = 3,
    features: list[str] | None = None,
) -> DataFrame:
    """The ``places`` most frequent values of every feature in the buckets of ``top``, a ranking
    of a few buckets (``rank, bucket``). Their labels filter the scan of ``packets``, so a table
    that is stored in order of time is read around these buckets only.

    ``share`` is a value's part of the bucket's packets of that direction. Ties go to the smaller
    value, null last.
    """
    labels = [r["bucket"] for r in top.select("bucket").limit(LISTED_BUCKETS + 1).collect()]
    if len(labels) <= LISTED_BUCKETS:
        packets = packets.filter(F.col("bucket").isin(labels))
    chosen = packets.join(top.select("bucket", F.col("rank").alias("bucket_rank")), "bucket")
    key = ["bucket_rank", "bucket", "feature"]
    features = PCA_FEATURES if features is None else list(features)
    counts = reliable_checkpoint(
        named_histograms(value_histograms(chosen, host, ["bucket_rank", "bucket"], features))
    )
    totals = counts.groupBy(*key).agg(
        F.sum("n").alias("packets"), F.count(F.lit(1)).alias("distinct_values")
    )
    order = Window.partitionBy(*key).orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    listed = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= places)
    return listed.join(totals, key).select(
        *key, "place", "value", "n", (F.col("n") / F.col("packets")).alias("share"), "distinct_values"
    )
