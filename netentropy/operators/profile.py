"""Per-bucket traffic profiles: volume, direction counts and direction-split entropies.

Each packet is tagged outbound when its source is the monitored host and inbound otherwise.
Its direction picks four features:

========  =================================================
outbound  out_dst_port, out_dst_ip, out_src_port, out_size
inbound   in_dst_port, in_src_ip, in_src_port, in_size
========  =================================================

The profile is one scan and two aggregations. Each packet first becomes one
``(feature, value)`` row per feature of its direction. Grouping by ``(bucket, feature, value)``
gives the histograms, and partial aggregation folds a hot value (one busy source, a flood)
before the shuffle. A flood of many distinct values spreads over partitions by hash. A second
grouping by bucket turns the histograms into entropies through the mergeable sums
``sum n`` and ``sum n ln n``. No join is needed. Values are compared as exact strings, so
case, padding and leading zeros count, and a null is one value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netentropy.functions.entropy import entropy_from_counts
from netentropy.functions.text import size_class
from netentropy.operators.packets import host_value, is_outbound

SIZE = "__size_class__"

# Feature name -> source column, per direction, in their natural order.
OUTBOUND_FEATURES = {
    "out_dst_port": "dst_port",
    "out_dst_ip": "dst_ip",
    "out_src_port": "src_port",
    "out_size": SIZE,
}
INBOUND_FEATURES = {
    "in_dst_port": "dst_port",
    "in_src_ip": "src_ip",
    "in_src_port": "src_port",
    "in_size": SIZE,
}

# Column order of a profile row after ``bytes`` and ``packets``.
PROFILE_FEATURES = [
    "out_size",
    "in_size",
    "in_src_ip",
    "in_src_port",
    "in_dst_port",
    "out_dst_port",
    "out_dst_ip",
    "out_src_port",
]

_OUT_MARKER = "~out"
_IN_MARKER = "~in"

# Small integer codes stand for the feature names inside the aggregations: hashing and
# comparing one byte is cheaper than a name, and names are restored only for output.
FEATURE_NAMES = [*OUTBOUND_FEATURES, *INBOUND_FEATURES, _OUT_MARKER, _IN_MARKER]
FEATURE_CODES = {name: code for code, name in enumerate(FEATURE_NAMES)}


def feature_code(name: str) -> Column:
    return F.lit(FEATURE_CODES[name]).cast("tinyint")


def feature_name(code: Column) -> Column:
    """The feature name of a code column."""
    return F.element_at(F.array(*[F.lit(n) for n in FEATURE_NAMES]), code.cast("int") + 1)


def _value(source: str, size_width: int) -> Column:
    if source == SIZE:
        return size_class("bytes", size_width).cast("string")
    return F.col(source).cast("string")


def _direction_structs(features: list[str], table: dict, marker: str, size_width: int):
    if not features:
        return [
            F.struct(
                feature_code(marker).alias("feature"),
                F.lit(None).cast("string").alias("value"),
                F.col("bytes").cast("bigint").alias("bytes"),
            )
        ]
    return [
        F.struct(
            feature_code(name).alias("feature"),
            _value(table[name], size_width).alias("value"),
            (F.col("bytes") if i == 0 else F.lit(None)).cast("bigint").alias("bytes"),
        )
        for i, name in enumerate(features)
    ]


def _split(features: list[str]) -> tuple[list[str], list[str]]:
    unknown = [f for f in features if f not in OUTBOUND_FEATURES and f not in INBOUND_FEATURES]
    if unknown:
        raise ValueError(f"unknown features: {unknown}")
    out = [f for f in OUTBOUND_FEATURES if f in features]
    inb = [f for f in INBOUND_FEATURES if f in features]
    return out, inb


def feature_rows(
    df: DataFrame,
    host: str | Column,
    by: list[str],
    features: list[str] | None = None,
    size_width: int = 100,
    src_col: str = "src_ip",
    keep: list[str] | None = None,
) -> DataFrame:
    """``*by, feature, value, bytes``: one row per packet and feature of its direction.

    ``feature`` holds the feature's code (see :func:`feature_name`).
    The first feature row of each packet carries its byte size, so the rows of the first
    feature of each direction count every packet once. A direction with no requested
    feature gets one marker row per packet, so one-sided buckets keep their row. ``keep`` names
    further columns to copy.
    """
    features = PROFILE_FEATURES if features is None else features
    out, inb = _split(features)
    outbound = F.array(*_direction_structs(out, OUTBOUND_FEATURES, _OUT_MARKER, size_width))
    inbound = F.array(*_direction_structs(inb, INBOUND_FEATURES, _IN_MARKER, size_width))
    pairs = F.when(is_outbound(host, src_col), outbound).otherwise(inbound)
    return df.select(*by, *(keep or []), F.inline(pairs))


def value_histograms(
    df: DataFrame,
    host: str | Column,
    by: list[str] | None = None,
    features: list[str] | None = None,
    size_width: int = 100,
    last: str | None = None,
) -> DataFrame:
    """``*by, feature, value, n, bytes``: packets per distinct value of each feature.

    ``feature`` holds codes; :func:`named_histograms` gives the names. ``last`` names a column
    whose greatest value is kept too.
    """
    by = ["bucket"] if by is None else list(by)
    last_value = [last] if last else []
    rows = feature_rows(df, host, by, features, size_width, keep=last_value)
    return rows.groupBy(*by, "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), *(F.max(c).alias(c) for c in last_value)
    )


def named_histograms(hist: DataFrame) -> DataFrame:
    """Histograms with feature names instead of codes, without the direction markers."""
    markers = [FEATURE_CODES[_OUT_MARKER], FEATURE_CODES[_IN_MARKER]]
    return hist.filter(~F.col("feature").isin(markers)).withColumn(
        "feature", feature_name(F.col("feature"))
    )


def profile_from_histograms(
    hist: DataFrame, by: list[str], features: list[str] | None = None, last: str | None = None
) -> DataFrame:
    """Folds histograms into ``*by, bytes, packets, out_packets, in_packets, <entropies>``."""
    features = PROFILE_FEATURES if features is None else features
    out, inb = _split(features)
    out_first = FEATURE_CODES[out[0] if out else _OUT_MARKER]
    in_first = FEATURE_CODES[inb[0] if inb else _IN_MARKER]
    feature = F.col("feature")
    n = F.col("n")
    aggs = [
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(feature == out_first, n)), F.lit(0)).alias("out_packets"),
        F.coalesce(F.sum(F.when(feature == in_first, n)), F.lit(0)).alias("in_packets"),
    ]
    for name in features:
        code = FEATURE_CODES[name]
        aggs.append(F.sum(F.when(feature == code, n * F.log(n))).alias(f"_s_{name}"))
        aggs.append(F.count(F.when(feature == code, F.lit(1))).alias(f"_d_{name}"))
    last_value = [last] if last else []
    folded = hist.groupBy(*by).agg(*aggs, *(F.max(c).alias(c) for c in last_value))
    cols = [
        *[F.col(c) for c in [*by, *last_value]],
        F.col("bytes"),
        (F.col("out_packets") + F.col("in_packets")).alias("packets"),
        F.col("out_packets"),
        F.col("in_packets"),
    ]
    for name in features:
        total = F.col("out_packets") if name in OUTBOUND_FEATURES else F.col("in_packets")
        s = F.coalesce(F.col(f"_s_{name}"), F.lit(0.0))
        cols.append(entropy_from_counts(total, s, F.col(f"_d_{name}")).alias(name))
    return folded.select(*cols)


def traffic_profile(
    df: DataFrame,
    host: str | Column,
    by: list[str] | None = None,
    features: list[str] | None = None,
    size_width: int = 100,
) -> DataFrame:
    """Volume, direction counts and entropies, one row per group (default: per bucket)."""
    by = ["bucket"] if by is None else list(by)
    features = PROFILE_FEATURES if features is None else features
    hist = value_histograms(df, host, by, features, size_width)
    return profile_from_histograms(hist, by, features)


def entropy_profile(
    df: DataFrame, host: str | Column, by: list[str] | None = None, size_width: int = 100,
    last: str | None = None,
) -> DataFrame:
    """``*by, bytes, packets`` and the eight entropies, in the standard column order.

    With ``last``, the greatest value of that column in each group follows the group's keys.
    """
    by = ["bucket"] if by is None else list(by)
    hist = value_histograms(df, host, by, PROFILE_FEATURES, size_width, last)
    prof = profile_from_histograms(hist, by, PROFILE_FEATURES, last)
    return prof.select(*by, *([last] if last else []), "bytes", "packets", *PROFILE_FEATURES)


def outbound_entropy(
    df: DataFrame, host: str | Column, by: list[str] | None = None, size_width: int = 100
) -> DataFrame:
    """``*by, out_packets`` and the four outbound entropies; buckets with no outbound are 0."""
    by = ["bucket"] if by is None else list(by)
    feats = list(OUTBOUND_FEATURES)
    prof = traffic_profile(df, host, by, feats, size_width)
    return prof.select(*by, "out_packets", *feats)


def inbound_entropy(
    df: DataFrame, host: str | Column, by: list[str] | None = None, size_width: int = 100
) -> DataFrame:
    """``*by, in_packets`` and the four inbound entropies; buckets with no inbound are 0."""
    by = ["bucket"] if by is None else list(by)
    feats = list(INBOUND_FEATURES)
    prof = traffic_profile(df, host, by, feats, size_width)
    return prof.select(*by, "in_packets", *feats)


def grouped_entropy(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """``*by, packets, distinct_values, entropy`` of one column's value distribution."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    folded = counts.groupBy(*by).agg(
        F.sum(n).alias("packets"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(n * F.log(n)).alias("_s"),
    )
    return folded.select(
        *by,
        "packets",
        "distinct_values",
        entropy_from_counts(F.col("packets"), F.col("_s"), F.col("distinct_values")).alias(
            "entropy"
        ),
    )


def traffic_volume(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``*by, bytes, packets``: 64-bit byte sum and row count, both directions together."""
    by = ["bucket"] if by is None else list(by)
    return df.groupBy(*by).agg(
        F.coalesce(F.sum(F.col("bytes").cast("bigint")), F.lit(0)).alias("bytes"),
        F.count(F.lit(1)).alias("packets"),
    )


def direction_counts(
    df: DataFrame, host: str | Column, by: list[str] | None = None
) -> DataFrame:
    """``*by, out_packets, in_packets``: the entropy denominators."""
    by = ["bucket"] if by is None else list(by)
    out = is_outbound(host)
    return df.groupBy(*by).agg(
        F.count_if(out).alias("out_packets"), F.count_if(~out).alias("in_packets")
    )


def size_class_histogram(df: DataFrame, host: str | Column, size_width: int = 100) -> DataFrame:
    """``direction, size_class, packets`` over the whole log."""
    direction = F.when(is_outbound(host), F.lit("out")).otherwise(F.lit("in"))
    return df.groupBy(
        direction.alias("direction"), size_class("bytes", size_width).alias("size_class")
    ).agg(F.count(F.lit(1)).alias("packets"))


__all__ = [
    "INBOUND_FEATURES",
    "OUTBOUND_FEATURES",
    "PROFILE_FEATURES",
    "direction_counts",
    "entropy_profile",
    "feature_name",
    "feature_rows",
    "named_histograms",
    "grouped_entropy",
    "host_value",
    "inbound_entropy",
    "outbound_entropy",
    "profile_from_histograms",
    "size_class_histogram",
    "traffic_profile",
    "traffic_volume",
    "value_histograms",
]
