"""Streams that arrive in several files, with a stop and restart between arrivals."""

import os
import tempfile

from pyspark.sql import functions as F

from netentropy.operators.profile import entropy_profile
from netentropy.sources.logs import parse_log_lines, quarantine_lines
from netentropy.sources.tables import read_table, stream_table
from netentropy.streaming.profile import stream_profile, stream_volume
from netentropy.streaming.runner import run_available
from tests.frames import rows_of

HOST = "10.20.0.5"


def staged(spark, source_dir, name, parts, order):
    """Splits a stored table into ``parts`` files by ``order`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = read_table(spark, source_dir, name)
    if order == "ts_seconds":
        df = df.withColumn(order, F.unix_micros("ts"))
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        pieces.append(df.filter(cond).drop("ts_seconds"))
    return folder, pieces


def publish(piece, folder, name, i):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    piece.coalesce(1).write.mode("overwrite").parquet(tmp)
    data = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, data), os.path.join(folder, f"{name}-{i}.parquet"))


def test_profile_stream_survives_restart_and_equals_batch(spark, sf001):
    folder, pieces = staged(spark, sf001, "packets", 3, "ts_seconds")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(pieces[0], folder, "packets", 0)
    stream = stream_table(spark, folder, "packets")
    query = stream_profile(stream, HOST, 1, "10 minutes")
    for i in range(1, 3):
        run_available(query, f"{out}/cp", f"{out}/sink")
        publish(pieces[i], folder, "packets", i)
    run_available(query, f"{out}/cp", f"{out}/sink")
    run_available(query, f"{out}/cp", f"{out}/sink")
    got = spark.read.parquet(f"{out}/sink")
    assert got.count() == got.select("bucket").distinct().count()
    packets = read_table(spark, sf001, "packets")
    limit = packets.agg(F.max("ts")).collect()[0][0]
    emitted = {r["bucket"] for r in got.select("bucket").collect()}
    batch = entropy_profile(packets, HOST).filter(F.col("bucket").isin(list(emitted)))
    assert rows_of([r.asDict() for r in got.collect()], got.columns) == rows_of(
        [r.asDict() for r in batch.collect()], got.columns
    )
    closed_by_limit = packets.filter(F.col("ts") < F.lit(limit) - F.expr("INTERVAL 10 MINUTES 1 SECOND"))
    assert set(r["bucket"] for r in closed_by_limit.select("bucket").distinct().collect()) <= emitted


def test_volume_stream_emits_each_window_once(spark, sf001):
    folder, pieces = staged(spark, sf001, "packets", 2, "ts_seconds")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(pieces[0], folder, "packets", 0)
    query = stream_volume(stream_table(spark, folder, "packets"))
    run_available(query, f"{out}/cp", f"{out}/sink")
    first = spark.read.parquet(f"{out}/sink").count()
    publish(pieces[1], folder, "packets", 1)
    run_available(query, f"{out}/cp", f"{out}/sink")
    got = spark.read.parquet(f"{out}/sink")
    assert got.count() > first
    assert got.count() == got.select("bucket").distinct().count()


def test_log_stream_restart_keeps_every_line_once(spark, sf001):
    folder, pieces = staged(spark, sf001, "packet_lines", 2, "line_id")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys = ["line_id", "capture_id", "line_no"]
    for i, piece in enumerate(pieces):
        publish(piece, folder, "packet_lines", i)
        lines = stream_table(spark, folder, "packet_lines")
        run_available(parse_log_lines(lines, keep=keys), f"{out}/cp_good", f"{out}/good")
        run_available(quarantine_lines(lines, keys), f"{out}/cp_bad", f"{out}/bad")
    lines = read_table(spark, sf001, "packet_lines")
    good = spark.read.parquet(f"{out}/good")
    bad = spark.read.parquet(f"{out}/bad")
    assert good.count() == parse_log_lines(lines, keep=keys).count()
    assert bad.count() == quarantine_lines(lines, keys).count()
    assert good.count() + bad.count() == lines.count()
    assert good.select("line_id").distinct().count() == good.count()


def test_zero_delay_drops_packets_behind_the_watermark(spark, sf001):
    packets = read_table(spark, sf001, "packets")
    cut = packets.agg(F.expr("percentile_approx(unix_micros(ts), 0.5)")).collect()[0][0]
    early = packets.filter(F.unix_micros("ts") <= cut)
    late = packets.filter(F.unix_micros("ts") > cut)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(late, folder, "packets", 0)
    query = stream_profile(stream_table(spark, folder, "packets"), HOST, 1, "0 seconds")
    run_available(query, f"{out}/cp", f"{out}/sink")
    publish(early, folder, "packets", 1)  # arrives after later windows have closed
    run_available(query, f"{out}/cp", f"{out}/sink")
    got = spark.read.parquet(f"{out}/sink")
    early_buckets = {r[0] for r in early.select("bucket").distinct().collect()}
    emitted = {r[0] for r in got.select("bucket").collect()}
    assert emitted and not (emitted & early_buckets)
    assert got.count() == got.select("bucket").distinct().count()


def test_streaming_detection_refreshes_and_replays_nothing(spark, sf001):
    from netentropy.plans.detect import detect_profile
    from netentropy.session import reliable_checkpoint
    from netentropy.streaming.jobs import detection_batches

    folder, pieces = staged(spark, sf001, "packets", 2, "ts_seconds")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(pieces[0], folder, "packets", 0)
    query = stream_profile(stream_table(spark, folder, "packets"), HOST, 1, "10 minutes")
    run_available(query, f"{root}/_checkpoint", foreach_batch=detection_batches(root))
    publish(pieces[1], folder, "packets", 1)
    run_available(query, f"{root}/_checkpoint", foreach_batch=detection_batches(root))
    stored = spark.read.parquet(f"{root}/profile").drop("batch")
    count = stored.count()
    run_available(query, f"{root}/_checkpoint", foreach_batch=detection_batches(root))
    assert spark.read.parquet(f"{root}/profile").count() == count
    assert stored.select("bucket").distinct().count() == count
    latest = spark.read.parquet(f"{root}/topx")
    last_batch = latest.agg(F.max("batch")).collect()[0][0]
    refreshed = {r["packet_time"] for r in latest.filter(F.col("batch") == last_batch).collect()}
    want = detect_profile(reliable_checkpoint(stored)).top.collect()
    assert refreshed == {r["bucket"] for r in want}
