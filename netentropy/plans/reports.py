"""The four result tables of a detection run, and writing them to a store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stored table names, in the order a run appends them.
REPORT_TABLES = ["topx", "pcaTime", "bytesNumTime", "entropyTime"]


def report_top(top: DataFrame, label: str = "bucket", by: Sequence[str] = ()) -> DataFrame:
    """``topx``: ``packet_time, pca_d1, pca_d2`` of the top buckets (no score or rank)."""
    return top.select(*by, F.col(label).alias("packet_time"), "pca_d1", "pca_d2")


def report_pca(scored: DataFrame, label: str = "bucket", by: Sequence[str] = ()) -> DataFrame:
    """``pcaTime``: ``pca_time, pca_d1, pca_d2`` for every closed bucket."""
    return scored.select(*by, F.col(label).alias("pca_time"), "pca_d1", "pca_d2")


def report_volume(closed: DataFrame, label: str = "bucket", by: Sequence[str] = ()) -> DataFrame:
    """``bytesNumTime``: ``bytes_time, packet_bytes, packet_number`` for every closed bucket."""
    return closed.select(
        *by,
        F.col(label).alias("bytes_time"),
        F.col("bytes").alias("packet_bytes"),
        F.col("packets").alias("packet_number"),
    )


def report_entropy(closed: DataFrame, label: str = "bucket", by: Sequence[str] = ()) -> DataFrame:
    """``entropyTime``: inbound source address, source port and destination port entropies."""
    return closed.select(
        *by,
        F.col(label).alias("entropy_time"),
        F.col("in_src_ip").alias("entropy_srcip"),
        F.col("in_src_port").alias("entropy_srcport"),
        F.col("in_dst_port").alias("entropy_dstport"),
    )


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, the layout of the stored tables.

    Doubles use the JVM's shortest round-trip form: plain notation from 0.001 up to 10^7
    (``0.6931471805599453``) and scientific notation with a capital E outside it
    (``1.0E-4``). Integers are plain decimals.
    """
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def report_tables(
    closed: DataFrame,
    scored: DataFrame,
    top: DataFrame,
    label: str = "bucket",
    as_strings: bool = False,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """The four tables in write order, typed or as text. ``by`` names columns to put first, such
    as the capture of every row."""
    tables = {
        "topx": report_top(top.orderBy("rank"), label, by),
        "pcaTime": report_pca(scored, label, by),
        "bytesNumTime": report_volume(closed, label, by),
        "entropyTime": report_entropy(closed, label, by),
    }
    if as_strings:
        tables = {name: as_text(df) for name, df in tables.items()}
    return tables


def write_reports(
    spark,
    tables: dict[str, DataFrame],
    store,
    mode: str = "append",
    rows: dict[str, int] | None = None,
) -> DataFrame:
    """Writes the tables in order and returns ``table_name, rows_written``.

    ``rows`` gives row counts already known (for example from the fit); tables missing from
    it are counted.
    """
    written = []
    for name in REPORT_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        store.append(name, df, mode=mode)
        count = (rows or {}).get(name)
        written.append((name, df.count() if count is None else count))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def stored_values(spark, store) -> DataFrame:
    """Every value of the four stored text tables: ``table_name, packet_time, column_name,
    stored, value``, with ``value`` the number that the text reads as."""
    parts = []
    for name in REPORT_TABLES:
        table = store.read(spark, name)
        label, *values = table.columns
        long = table.withColumnRenamed(label, "packet_time").unpivot("packet_time", values, "column_name", "stored")
        parts.append(long.select(F.lit(name).alias("table_name"), "*", F.col("stored").cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)
