"""Ready-made streaming jobs over a folder of stored tables.

Each job reads its table as a file stream, runs to the end of the available input with its
state and progress in a checkpoint, runs once more on the same checkpoint (a restart, which
must add nothing), and returns what its sink holds. Sinks and checkpoints default to fresh
folders below ``spark.checkpoint.dir``; pass ``root`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netentropy.operators import hosts as H
from netentropy.operators.moments import fit_moments, merge_moments, moments
from netentropy.operators.pca import PcaError
from netentropy.operators.profile import PROFILE_FEATURES
from netentropy.plans.detect import detect_profile
from netentropy.plans.reports import REPORT_TABLES, report_top
from netentropy.plans.upsert import upsert_volume_table
from netentropy.session import reliable_checkpoint, scratch_path
from netentropy.sources.logs import archive_rows, parse_log_lines, quarantine_lines
from netentropy.sources.tables import read_table, stream_table
from netentropy.sources.versions import append_batch, read_batches, read_version
from netentropy.streaming.profile import (
    stream_direction_counts as _direction_counts,
)
from netentropy.streaming.profile import stream_profile, stream_volume
from netentropy.streaming.runner import run_available
from netentropy.streaming.runs import run_batches

PRIMARY_HOST = "10.20.0.5"
DELAY = "10 minutes"
LINE_KEYS = ["line_id", "capture_id", "line_no"]


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root.rstrip("/") if root else scratch_path(spark, name)


def _run_twice(spark, stream: DataFrame, root: str, name: str = "out") -> DataFrame:
    """Runs to the end, restarts on the same checkpoint, and reads the file sink."""
    for _ in range(2):
        run_available(stream, f"{root}/_checkpoint_{name}", f"{root}/{name}")
    return spark.read.schema(stream.schema).parquet(f"{root}/{name}")


def _packets_stream(spark, folder):
    return stream_table(spark, folder, "packets")


def profile_stream(packets: DataFrame, host=PRIMARY_HOST, seconds: int = 1, delay=DELAY):
    """The windowed profile of a packet stream."""
    return stream_profile(packets, host, seconds, delay)


def volume_stream(packets: DataFrame, delay=DELAY):
    """Bytes and packets of every closed one-second window of a packet stream."""
    return stream_volume(packets, 1, delay)


def direction_stream(packets: DataFrame, host=PRIMARY_HOST, delay=DELAY):
    """Outbound and inbound packets of every closed one-second window of a packet stream."""
    return _direction_counts(packets, host, 1, delay)


def host_profile_stream(spark, folder, packets: DataFrame, delay=DELAY):
    """The windowed profile of every monitored host; hosts come from the static captures
    and hosts tables in ``folder``."""
    hosted = H.attach_hosts(
        packets, read_table(spark, folder, "captures"), read_table(spark, folder, "monitored_hosts")
    )
    return stream_profile(hosted, F.col("host_address"), 1, delay, by=["host_id"])


def entropy_report_stream(packets: DataFrame, host=PRIMARY_HOST, delay=DELAY):
    """The entropyTime row of every closed one-second window of a packet stream."""
    feats = ["in_src_ip", "in_src_port", "in_dst_port"]
    prof = stream_profile(packets, host, 1, delay, features=feats)
    return prof.select(
        F.col("bucket").alias("entropy_time"),
        F.col("in_src_ip").alias("entropy_srcip"),
        F.col("in_src_port").alias("entropy_srcport"),
        F.col("in_dst_port").alias("entropy_dstport"),
    )


def stream_entropy_profile(spark, folder, host=PRIMARY_HOST, delay=DELAY, root=None):
    """Volume and eight entropies of every one-second window, emitted once it closes."""
    q = profile_stream(_packets_stream(spark, folder), host, 1, delay)
    return _run_twice(spark, q, _root(spark, "stream-profile", root))


def stream_entropy_by_minute(spark, folder, host=PRIMARY_HOST, delay=DELAY, root=None):
    """The profile of every one-minute window, emitted once it closes."""
    q = profile_stream(_packets_stream(spark, folder), host, 60, delay)
    return _run_twice(spark, q, _root(spark, "stream-profile-minute", root))


def stream_traffic_volume(spark, folder, delay=DELAY, root=None):
    """Bytes and packets of every one-second window, emitted once it closes."""
    q = volume_stream(_packets_stream(spark, folder), delay)
    return _run_twice(spark, q, _root(spark, "stream-volume", root))


def stream_direction_counts(spark, folder, host=PRIMARY_HOST, delay=DELAY, root=None):
    """Outbound and inbound packets of every one-second window, emitted once it closes."""
    q = direction_stream(_packets_stream(spark, folder), host, delay)
    return _run_twice(spark, q, _root(spark, "stream-directions", root))


def stream_profile_per_host(spark, folder, delay=DELAY, root=None):
    """The windowed profile of every monitored host; hosts come from the static captures."""
    q = host_profile_stream(spark, folder, _packets_stream(spark, folder), delay)
    return _run_twice(spark, q, _root(spark, "stream-profile-hosts", root))


def stream_entropy_report_sink(spark, folder, host=PRIMARY_HOST, delay=DELAY, root=None):
    """Appends the entropyTime row of every closed window to a sink table."""
    q = entropy_report_stream(_packets_stream(spark, folder), host, delay)
    return _run_twice(spark, q, _root(spark, "stream-entropy-report", root), "entropyTime")


def stream_late_packets(spark, folder, host=PRIMARY_HOST, root=None):
    """The windowed profile with no allowed delay: a packet whose window the watermark has
    passed by the time it arrives is dropped, so only in-order data counts."""
    q = stream_profile(_packets_stream(spark, folder), host, 1, "0 seconds")
    return _run_twice(spark, q, _root(spark, "stream-no-delay", root))


def _lines_stream(spark, folder):
    return stream_table(spark, folder, "packet_lines")


def stream_log_scan(spark, folder, root=None):
    """Parses raw log lines as they arrive into typed rows; bad lines go to a quarantine
    sink. Each sink is its own exactly-once file sink."""
    root = _root(spark, "stream-log-scan", root)
    lines = _lines_stream(spark, folder)
    _run_twice(spark, quarantine_lines(lines, LINE_KEYS), root, "bad_lines")
    return _run_twice(spark, parse_log_lines(lines, keep=LINE_KEYS), root, "packets")


def stream_raw_archive(spark, folder, root=None):
    """Appends good raw lines, trimmed and as text, to the archive exactly once; bad lines
    go to a quarantine sink."""
    root = _root(spark, "stream-archive", root)
    lines = _lines_stream(spark, folder)
    _run_twice(spark, quarantine_lines(lines, LINE_KEYS), root, "bad_lines")
    return _run_twice(spark, archive_rows(lines), root, "rawData")


def volume_upsert_batches(root: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function merging each batch of volume rows into the versioned table at
    ``root``. Merging is idempotent, so a replayed batch changes nothing."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_volume_table(batch.sparkSession, root, reliable_checkpoint(batch), fmt)

    return merge


def stream_volume_upsert_into(
    spark, packets: DataFrame, root: str, checkpoint: str, delay=DELAY
):
    """Upserts every closed window's volume row into the volume table, keyed by label."""
    q = stream_volume(packets, 1, delay).select(
        F.col("bucket").alias("bytes_time"),
        F.col("bytes").alias("packet_bytes"),
        F.col("packets").alias("packet_number"),
    )
    for _ in range(2):
        run_available(q, checkpoint, foreach_batch=volume_upsert_batches(root))
    return read_version(spark, root)


def _detection(closed: DataFrame, k: int, least: int):
    """The detection over windows closed so far; None below ``least`` windows or without variance,
    since later windows may still bring enough."""
    if closed.limit(least).count() < least:
        return None
    try:
        return detect_profile(closed, k)
    except PcaError:
        return None


def stored_detection(spark, root: str, k: int = 5):
    """The detection over all stored windows, fitted on the stored summaries of their batches alone.
    None while there are too few windows or all are alike, since later ones may still differ."""
    summary = merge_moments(read_batches(spark, f"{root}/moments"))
    try:
        fit = fit_moments(summary)
    except PcaError:
        return None
    return detect_profile(read_batches(spark, f"{root}/profile").drop("batch"), k, fit=fit)


def detection_batches(root: str, k: int = 5):
    """A ``foreachBatch`` function that stores each batch's closed windows with a one-row summary and
    refreshes the top buckets over every window stored so far. Each batch is added once under its own
    id, so a replay completes what a failed write left out and changes nothing else. What is stored
    grows with the windows: of a refresh, only the ``k`` top buckets are kept."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(batch, f"{root}/profile", batch_id)
        windows = read_batches(spark, f"{root}/profile").filter(F.col("batch") == batch_id)
        append_batch(moments(windows), f"{root}/moments", batch_id)
        result = stored_detection(spark, root, k)
        if result:
            append_batch(report_top(result.top), f"{root}/topx", batch_id)

    return refresh


def stream_detect_anomalies(spark, folder, host=PRIMARY_HOST, delay=DELAY, root=None, k=5):
    """Runs the detection on the packet stream: every batch of closed windows is added to
    the profile store and the PCA and top buckets are refreshed over all closed windows.
    Returns the latest top buckets with their rank and score."""
    root = _root(spark, "stream-detect", root)
    q = stream_profile(_packets_stream(spark, folder), host, 1, delay)
    for _ in range(2):
        run_available(q, f"{root}/_checkpoint", foreach_batch=detection_batches(root, k))
    result = stored_detection(spark, root, k)
    if result is None:
        raise PcaError("the stream has closed too few different windows to compare them")
    return result.top.select("rank", "bucket", "pca_d1", "pca_d2", "score")


def take_in_runs(spark, folder, packets, root) -> DataFrame:
    """Takes in the packets that have arrived and returns all runs closed so far with their profile.

    Hosts come from the static tables in ``folder``. Called again after a stop, it goes on from its
    checkpoint, even in the middle of a run."""
    captures, hosts = (read_table(spark, folder, name) for name in ("captures", "monitored_hosts"))
    take = run_batches(root, lambda rows: H.attach_hosts(rows, captures, hosts), F.col("host_address"))
    run_available(packets, f"{root}/_checkpoint", foreach_batch=take)
    return read_batches(spark, f"{root}/closed").drop("batch")


def stream_profile_by_runs(spark, folder, root=None):
    """The profile of every run of equal labels in a capture, once the capture has moved on."""
    root = _root(spark, "stream-runs", root)
    for _ in range(2):
        closed = take_in_runs(spark, folder, _packets_stream(spark, folder), root)
    return closed


TOP_SCHEMA = "batch_id bigint, rank int, bucket string, pca_d1 double, pca_d2 double, score double"


def refresh_top(spark, packets, root, batch, host=PRIMARY_HOST, delay=DELAY, k=5) -> None:
    """Takes in the packets that have arrived and stores the top buckets over all windows closed
    so far as refresh number ``batch``. Below three windows, or without variance, the refresh has
    no rows. Called again after a stop, it goes on from its checkpoint and changes no refresh."""
    windows = stream_profile(packets, host, 1, delay)
    run_available(windows, f"{root}/_checkpoint", f"{root}/windows")
    closed = spark.read.schema(windows.schema).parquet(f"{root}/windows")
    result = _detection(reliable_checkpoint(closed), k, least=3)
    if result:
        append_batch(result.top, f"{root}/top", batch)


def refreshed_tops(spark, root) -> DataFrame:
    """Every stored refresh: the top buckets with the number of their refresh."""
    tops = read_batches(spark, f"{root}/top")
    if tops is None:
        return spark.createDataFrame([], TOP_SCHEMA)
    return tops.select(
        F.col("batch").cast("bigint").alias("batch_id"), "rank", "bucket", "pca_d1", "pca_d2", "score"
    )


__all__ = [
    "REPORT_TABLES",
    "direction_stream",
    "entropy_report_stream",
    "host_profile_stream",
    "profile_stream",
    "refresh_top",
    "refreshed_tops",
    "take_in_runs",
    "volume_stream",
    "PROFILE_FEATURES",
    "detection_batches",
    "stream_detect_anomalies",
    "stream_direction_counts",
    "stream_entropy_by_minute",
    "stream_entropy_profile",
    "stream_entropy_report_sink",
    "stream_late_packets",
    "stream_log_scan",
    "stream_profile_by_runs",
    "stream_profile_per_host",
    "stream_raw_archive",
    "stream_traffic_volume",
    "stream_volume_upsert_into",
    "volume_upsert_batches",
]
