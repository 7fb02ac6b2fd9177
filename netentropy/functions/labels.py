"""Time bucket labels for event-time windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` width containing ``ts`` (a timestamp)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(t)
    width = F.lit(seconds).cast("bigint")
    return F.timestamp_seconds(secs - F.pmod(secs, width))


def time_label(ts: Column | str) -> Column:
    """Text label ``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    # Counted from the epoch without a zone, so clock changes of the session zone play no part.
    since = F.make_dt_interval(secs=F.unix_seconds(t).cast("decimal(18, 6)"))
    return (F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + since).cast("string")
