"""Raw archive and quarantine of capture log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from netentropy.sources.logs import archive_rows, quarantine_lines

QUARANTINE_TABLE = "bad_lines"
ARCHIVE_TABLE = "rawData"
LINE_KEYS = ["line_id", "capture_id", "line_no"]


def quarantine_to(lines: DataFrame, store, keep: list[str] | None = None) -> None:
    """Appends every rejected line, with its reason, to the store's quarantine table."""
    keep = LINE_KEYS if keep is None else keep
    store.append(QUARANTINE_TABLE, quarantine_lines(lines, keep))


def archive_lines(spark, lines: DataFrame, store, quarantine=None) -> DataFrame:
    """Appends the good lines, trimmed and as text, to ``rawData``; returns the rows written.

    Each call appends again, so a rerun stores its rows twice, as an append-only archive does.
    """
    if quarantine is not None:
        quarantine_to(lines, quarantine)
    rows = archive_rows(lines)
    store.append(ARCHIVE_TABLE, rows)
    return rows
