"""Which monitored host a packet belongs to, through its capture.

Captures and hosts are joined straight from their tables, so Spark knows their size in bytes: it
broadcasts them below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.functions.text import java_trim


def attach_host_ids(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Adds the ``host_id`` of each packet's capture."""
    return packets.join(captures.select("capture_id", "host_id"), "capture_id")


def attach_hosts(packets: DataFrame, captures: DataFrame, hosts: DataFrame) -> DataFrame:
    """Adds ``host_id`` and ``host_address`` (trimmed) to each packet from its capture."""
    addresses = hosts.select("host_id", java_trim(F.col("address")).alias("host_address"))
    return attach_host_ids(packets, captures).join(addresses, "host_id")
