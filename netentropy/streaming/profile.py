"""Per-window profiles over a packet stream.

Buckets are tumbling event-time windows on ``ts``; a window is emitted once, in append mode,
after the watermark (the greatest event time seen minus the allowed delay) passes its end.
Packets later than the watermark are dropped by Spark. The entropy profile chains two
stateful aggregations exactly as the batch profile does: ``(window, feature, value)`` counts,
then one row per window. State holds one row per open ``(window, feature, value)``, so a
short delay and the RocksDB state store keep floods of spoofed values in check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netentropy.functions.labels import time_label
from netentropy.operators.packets import is_outbound
from netentropy.operators.profile import (
    PROFILE_FEATURES,
    feature_rows,
    profile_from_histograms,
)


def _duration(seconds: int) -> str:
    return f"{seconds} seconds"


def stream_profile(
    stream: DataFrame,
    host: str | Column,
    seconds: int = 1,
    delay: str = "10 minutes",
    by: list[str] | None = None,
    features: list[str] | None = None,
    size_width: int = 100,
    ts_col: str = "ts",
) -> DataFrame:
    """``*by, bucket, bytes, packets`` and the entropies of every closed window."""
    by = list(by or [])
    features = PROFILE_FEATURES if features is None else list(features)
    dur = _duration(seconds)
    timed = stream.withWatermark(ts_col, delay).withColumn("_win", F.window(ts_col, dur))
    rows = feature_rows(timed, host, ["_win", *by], features, size_width)
    hist = rows.groupBy("_win", *by, "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")
    )
    windowed = hist.withColumn("_bucket", F.window("_win", dur))
    prof = profile_from_histograms(windowed.drop("_win"), ["_bucket", *by], features)
    return prof.select(
        *by,
        time_label(F.col("_bucket.start")).alias("bucket"),
        "bytes",
        "packets",
        *features,
    )


def stream_volume(
    stream: DataFrame, seconds: int = 1, delay: str = "10 minutes", ts_col: str = "ts"
) -> DataFrame:
    """``bucket, bytes, packets`` of every closed window."""
    agg = (
        stream.withWatermark(ts_col, delay)
        .groupBy(F.window(ts_col, _duration(seconds)).alias("_bucket"))
        .agg(
            F.coalesce(F.sum(F.col("bytes").cast("bigint")), F.lit(0)).alias("bytes"),
            F.count(F.lit(1)).alias("packets"),
        )
    )
    return agg.select(time_label(F.col("_bucket.start")).alias("bucket"), "bytes", "packets")


def stream_direction_counts(
    stream: DataFrame,
    host: str | Column,
    seconds: int = 1,
    delay: str = "10 minutes",
    ts_col: str = "ts",
) -> DataFrame:
    """``bucket, out_packets, in_packets`` of every closed window."""
    out = is_outbound(host)
    agg = (
        stream.withWatermark(ts_col, delay)
        .groupBy(F.window(ts_col, _duration(seconds)).alias("_bucket"))
        .agg(F.count_if(out).alias("out_packets"), F.count_if(~out).alias("in_packets"))
    )
    return agg.select(
        time_label(F.col("_bucket.start")).alias("bucket"), "out_packets", "in_packets"
    )
