"""Frequent addresses and ports from small stored summaries.

A summary counts the values of one feature in one minute in a sketch of bounded size. Rare values
of a flood push each other out of it, while a value above a fixed share always stays, with a known
error. Sketches merge, so hours are answered from the stored minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netentropy.functions.labels import bucket_start, time_label
from netentropy.operators.profile import INBOUND_FEATURES, OUTBOUND_FEATURES, SIZE, feature_name, feature_rows

#: Values that a sketch tracks; counts are then wrong by less than a thousandth of all packets.
TRACKED = 4_096
ADDRESSES_AND_PORTS = [name for name, source in (OUTBOUND_FEATURES | INBOUND_FEATURES).items() if source != SIZE]


def summarise_values(df: DataFrame, host: str | Column, seconds: int = 60, ts_col: str = "ts") -> DataFrame:
    """``start, feature, packets, sketch``: one row per stretch of ``seconds`` and feature."""
    rows = feature_rows(df.withColumn("start", bucket_start(ts_col, seconds)), host, ["start"], ADDRESSES_AND_PORTS)
    # A null is a value too, and a sketch would pass over it.
    marked = rows.withColumn("value", F.coalesce(F.concat(F.lit("="), "value"), F.lit("")))
    return marked.groupBy("start", "feature").agg(
        F.count("feature").alias("packets"), F.call_function("approx_top_k_accumulate", "value", F.lit(TRACKED)).alias("sketch")
    )


def frequent_values(summaries: DataFrame, seconds: int = 3_600, share: float = 0.0075) -> DataFrame:
    """``hour, feature, value, n, packets``: values with about ``share`` of the packets or more.

    ``hour`` is the start of a stretch of ``seconds``. ``packets`` is exact and counts the packets of
    the feature's direction; ``n`` is an estimate.
    """
    most = int(2 / share)
    merged = summaries.groupBy(bucket_start("start", seconds).alias("hour"), "feature").agg(
        F.sum("packets").alias("packets"), F.call_function("approx_top_k_combine", "sketch", F.lit(TRACKED)).alias("sketch")
    )
    listed = merged.select(
        "hour", "feature", "packets", F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(most)))
    )
    return listed.filter(F.col("count") >= share * F.col("packets")).select(
        time_label("hour").alias("hour"), feature_name(F.col("feature")).alias("feature"),
        F.when(F.col("item") != "", F.substring("item", 2, 1 << 30)).alias("value"), F.col("count").alias("n"), "packets",
    )
