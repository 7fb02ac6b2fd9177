"""Readers and writers: the stored tables, raw capture logs, report stores."""

from netentropy.sources.logs import (
    FIELD_NAMES,
    classify_lines,
    parse_log_lines,
    quarantine_lines,
    read_log_files,
    read_numbered_lines,
    read_packet_log,
)
from netentropy.sources.tables import read_table, stream_table

__all__ = [
    "FIELD_NAMES",
    "classify_lines",
    "parse_log_lines",
    "quarantine_lines",
    "read_log_files",
    "read_numbered_lines",
    "read_packet_log",
    "read_table",
    "stream_table",
]
