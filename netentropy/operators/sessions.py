"""Who talked to a monitored host, and when: packets joined into sessions that end after a quiet gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.functions.text import java_trim
from netentropy.session import reliable_checkpoint


def client_packets(packets: DataFrame, host: Column) -> DataFrame:
    """``host_id, client, ts, outbound, port, bytes`` of the packets between a client and the host.

    Addresses are compared without padding. Packets that neither come from the host nor go to it
    are left out, as are those without a source. ``port`` is the one on the host's side.
    """
    source, target, own = java_trim("src_ip"), java_trim("dst_ip"), java_trim(host)
    return packets.filter("src_ip IS NOT NULL").withColumn("outbound", source == own).filter(F.col("outbound") | (target == own)).select(
        "host_id", F.when(F.col("outbound"), target).otherwise(source).alias("client"), "ts", "outbound",
        F.when(F.col("outbound"), F.col("src_port")).otherwise(F.col("dst_port")).alias("port"), "bytes",
    )


def client_sessions(packets: DataFrame, host: Column, gap_seconds: int = 60) -> DataFrame:
    """``host_id, client, started_at, ended_at``, packets and bytes per direction and ``host_ports``.

    A session goes on while the next packet comes within ``gap_seconds``. Packets in one stretch of
    that length can't be parted, so they are summed first; a client that sends most of all packets
    is then only a row per stretch and port.
    """
    out = F.col("outbound")
    stretch = F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000))
    client = ["host_id", "client"]
    summed = reliable_checkpoint(
        client_packets(packets, host).groupBy(*client, stretch.alias("stretch"), "port").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"),
            F.count_if(~out).alias("packets_in"), F.count_if(out).alias("packets_out"),
            F.coalesce(F.sum(F.when(~out, F.col("bytes"))), F.lit(0)).alias("bytes_in"),
            F.coalesce(F.sum(F.when(out, F.col("bytes"))), F.lit(0)).alias("bytes_out"),
        )
    )
    along = Window.partitionBy(*client).orderBy("stretch")
    stretches = summed.groupBy(*client, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(along))
    begins = F.when(quiet.isNull() | (quiet > gap_seconds * 1_000_000), F.col("first"))
    starts = stretches.withColumn("begins", begins).select(
        *client, "stretch", F.last("begins", ignorenulls=True).over(along).alias("started_at")
    )
    return summed.join(starts, [*client, "stretch"]).groupBy(*client, "started_at").agg(
        F.max("last").alias("ended_at"), *(F.sum(c).alias(c) for c in ("packets_in", "packets_out", "bytes_in", "bytes_out")),
        F.count_distinct("port").alias("host_ports"),
    )
