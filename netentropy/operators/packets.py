"""Per-packet tagging and time bucketing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netentropy.functions.labels import bucket_start, time_label
from netentropy.functions.text import java_trim, size_class

TEXT_COLUMNS = ["bucket", "src_ip", "dst_ip", "src_port", "dst_port", "tcp_flag"]


def host_value(host: str | Column) -> Column:
    """A host given as an address literal or as a column holding each row's host address."""
    return F.lit(host) if isinstance(host, str) else host


def is_outbound(host: str | Column, src_col: str = "src_ip") -> Column:
    """True when the source equals the host exactly (no trimming); null sources are inbound."""
    return F.coalesce(F.col(src_col) == host_value(host), F.lit(False))


def with_direction(
    df: DataFrame, host: str | Column, src_col: str = "src_ip", out: str = "direction"
) -> DataFrame:
    """Tags each row ``out`` when sent by the host, else ``in`` (third-party traffic too)."""
    return df.withColumn(
        out, F.when(is_outbound(host, src_col), F.lit("out")).otherwise(F.lit("in"))
    )


def with_size_class(
    df: DataFrame, width: int = 100, bytes_col: str = "bytes", out: str = "size_class"
) -> DataFrame:
    """Adds the ``width``-byte size class of each packet."""
    return df.withColumn(out, size_class(bytes_col, width))


def trim_fields(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strips characters up to U+0020 from both ends of the text columns; others are copied."""
    cols = TEXT_COLUMNS if cols is None else cols
    return df.select(
        *[java_trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def with_time_bucket(
    df: DataFrame, seconds: int, ts_col: str = "ts", out: str = "bucket"
) -> DataFrame:
    """Replaces the label with the UTC event-time bucket of ``seconds`` width containing ts."""
    return df.withColumn(out, time_label(bucket_start(ts_col, seconds)))


def time_buckets(df: DataFrame, label: str = "bucket", ts_col: str = "ts") -> DataFrame:
    """One row per label with packets: count and the first and last event time."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("packets"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
    )


def drop_greatest(df: DataFrame, label: str = "bucket", by: list[str] | None = None) -> DataFrame:
    """Keeps every row whose label is below the greatest label of its group.

    A bucket is closed once a later label has been seen, so the greatest one is still open.
    Without groups the greatest label is a scalar subquery computed once; with groups it is
    a one-row-per-group aggregate joined back (AQE broadcasts it when it is small).
    """
    by = list(by or [])
    if not by:
        greatest = df.select(F.max(label)).scalar()
        return df.filter(F.col(label) < greatest)
    tops = df.groupBy(*by).agg(F.max(label).alias("_greatest"))
    return (
        df.join(tops, on=by, how="inner")
        .filter(F.col(label) < F.col("_greatest"))
        .drop("_greatest")
    )


def closed_buckets(df: DataFrame, label: str = "bucket") -> DataFrame:
    """Packets per label for every label except the greatest."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("packets"))
    return drop_greatest(counts, label)
