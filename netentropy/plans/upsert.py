"""Keeping the stored per-bucket volume table free of duplicates.

The stored table is all text: ``bytes_time, packet_bytes, packet_number``. Labels may carry
padding, so keys are compared after trimming characters up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.functions.text import java_trim
from netentropy.plans.reports import as_text
from netentropy.sources.versions import read_version, write_version

VOLUME_COLUMNS = ["bytes_time", "packet_bytes", "packet_number"]


def trimmed_reports(existing: DataFrame) -> DataFrame:
    return existing.select(
        java_trim(F.col("bytes_time")).alias("bytes_time"),
        F.col("packet_bytes").cast("string").alias("packet_bytes"),
        F.col("packet_number").cast("string").alias("packet_number"),
    )


def dedup_volume_reports(existing: DataFrame) -> DataFrame:
    """One row per distinct trimmed ``(bytes_time, packet_bytes, packet_number)``."""
    return trimmed_reports(existing).distinct()


def merge_volume_reports(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The merged table: one row per trimmed key; keys in ``new_rows`` take the new row,
    other keys keep one of their stored rows (the least, so the choice is repeatable)."""
    new_text = as_text(new_rows.select(*VOLUME_COLUMNS))
    old = trimmed_reports(existing).join(new_text.select("bytes_time"), "bytes_time", "left_anti")
    kept = old.groupBy("bytes_time").agg(
        F.min(F.struct("packet_bytes", "packet_number")).alias("_row")
    ).select("bytes_time", "_row.packet_bytes", "_row.packet_number")
    return new_text.unionByName(kept)


def upsert_volume_table(
    spark, root: str, new_rows: DataFrame, fmt: str = "parquet"
) -> DataFrame:
    """Merges ``new_rows`` into the versioned volume table at ``root`` and returns the result.

    The merge becomes a new version, so a failed write leaves the stored rows as they were.
    Running it again with the same rows leaves the table's rows unchanged.
    """
    write_version(merge_volume_reports(read_version(spark, root, fmt), new_rows), root, fmt)
    return read_version(spark, root, fmt)
