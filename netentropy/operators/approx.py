"""Approximate per-bucket entropies for floods of distinct values.

The exact profile keeps one aggregation row per distinct value, which a flood of spoofed
addresses turns into as many rows as packets. Here the values of a ``(bucket, feature)`` are
dealt by hash into a fixed number of cells, and a cell is one row whatever it holds.

The entropy is ``ln N - S / N`` with ``S = sum n ln n`` over the values. Each cell contributes
to ``S`` as follows:

* **One or two values**: exact. The count, the least, greatest and summed hash of a cell's
  packets tell how many packets each of two values has.
* **More values** (only with many thousands of distinct values): one cell in ``SAMPLED`` also
  keeps the count of every value. What mixing the values adds to ``n ln n`` is known there, and
  its mean over cells of like size is taken off the other crowded cells.

All groups are treated alike. Small ones have no crowded cells, so they come out exact. A value
with a large share of the packets has its cell almost to itself, so it is never sampled away.
A null is one value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netentropy.operators.profile import (
    FEATURE_CODES,
    INBOUND_FEATURES,
    OUTBOUND_FEATURES,
    PROFILE_FEATURES,
    feature_rows,
)

CELLS = 1 << 16
SAMPLED = 32


def _n_ln_n(n: Column) -> Column:
    return F.when(n > 0, n * F.log(n)).otherwise(F.lit(0.0))


def value_cells(rows: DataFrame, by: list[str]) -> DataFrame:
    """``*by, feature, cell, n, bytes, s, crowded``: one row per cell that has packets.

    ``s`` is the cell's part of ``sum n ln n``; it is null in crowded cells outside the sample.
    """
    hashed = F.xxhash64("value")
    cell = hashed.bitwiseAND(F.lit(CELLS - 1))
    counted = (
        rows.select(
            *by,
            "feature",
            "bytes",
            cell.alias("cell"),
            F.when(cell % SAMPLED == 0, hashed).alias("kept_value"),
            F.shiftrightunsigned(hashed, 40).alias("mark"),
        )
        .groupBy(*by, "feature", "cell", "kept_value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("bytes").alias("bytes"),
            F.min("mark").alias("least"),
            F.max("mark").alias("greatest"),
            F.sum("mark").alias("marks"),
        )
    )
    cells = counted.groupBy(*by, "feature", "cell").agg(
        F.sum(_n_ln_n(F.col("n"))).alias("sampled_s"),
        F.sum("n").alias("n"),
        F.sum("bytes").alias("bytes"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.sum("marks").alias("marks"),
    )
    n, gap = F.col("n"), F.col("greatest") - F.col("least")
    above = F.col("marks") - n * F.col("least")
    second = F.when(gap > 0, (above / gap).cast("bigint")).otherwise(F.lit(0))
    crowded = F.when(gap > 0, above % gap != 0).otherwise(F.lit(False))
    s = F.when(F.col("cell") % SAMPLED == 0, F.col("sampled_s")).when(
        ~crowded, _n_ln_n(second) + _n_ln_n(n - second)
    )
    return cells.select(*by, "feature", "cell", "n", "bytes", s.alias("s"), crowded.alias("crowded"))


def approx_feature_entropy(rows: DataFrame, by: list[str]) -> DataFrame:
    """``*by, feature, n, bytes, entropy`` from feature rows, one row per group and feature."""
    n, s, crowded = F.col("n"), F.col("s"), F.col("crowded")
    by_size = (
        value_cells(rows, by)
        .groupBy(*by, "feature", F.when(crowded, F.floor(F.log2(n))).alias("magnitude"))
        .agg(
            F.sum(F.when(crowded, _n_ln_n(n)).otherwise(s)).alias("s"),
            F.count_if(crowded).alias("crowded"),
            F.avg(F.when(crowded, _n_ln_n(n) - s)).alias("mixed"),
            F.sum("n").alias("n"),
            F.sum("bytes").alias("bytes"),
        )
    )
    total = by_size.groupBy(*by, "feature").agg(
        F.sum(s - crowded * F.coalesce(F.col("mixed"), F.lit(0.0))).alias("s"),
        F.sum("n").alias("n"),
        F.sum("bytes").alias("bytes"),
    )
    most = F.log(n)
    entropy = F.least(F.greatest(most - s / n, F.lit(0.0)), most)
    return total.select(*by, "feature", "n", "bytes", entropy.alias("entropy"))


def approx_entropy_profile(
    df: DataFrame, host: str | Column, by: list[str] | None = None, size_width: int = 100
) -> DataFrame:
    """The profile columns with approximate entropies; ``bytes`` and ``packets`` are exact."""
    by = ["bucket"] if by is None else list(by)
    rows = feature_rows(df, host, by, PROFILE_FEATURES, size_width)
    out_first = FEATURE_CODES[next(iter(OUTBOUND_FEATURES))]
    in_first = FEATURE_CODES[next(iter(INBOUND_FEATURES))]
    feature = F.col("feature")
    folded = approx_feature_entropy(rows, by).groupBy(*by).agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(feature.isin(out_first, in_first), F.col("n"))), F.lit(0)).alias(
            "packets"
        ),
        *[
            F.coalesce(
                F.max(F.when(feature == FEATURE_CODES[name], F.col("entropy"))), F.lit(0.0)
            ).alias(name)
            for name in PROFILE_FEATURES
        ],
    )
    return folded.select(*by, "bytes", "packets", *PROFILE_FEATURES)
