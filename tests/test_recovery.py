"""Results that must not depend on how a table is stored, a shuffle is planned or a zone is set."""

import datetime as dt
import os

from pyspark.sql import functions as F

from netentropy import jobs
from netentropy.functions.labels import time_label
from netentropy.operators.ranking import global_rank
from netentropy.session import scratch_path
from netentropy.sources.tables import stream_table
from netentropy.sources.versions import read_batches
from netentropy.streaming.jobs import detection_batches
from netentropy.streaming.runner import run_available


def test_streams_read_a_table_of_one_file_or_many(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "packet_lines.parquet"))
    many = scratch_path(spark, "many-files")
    lines.repartition(5).write.parquet(f"{many}/packet_lines.parquet")
    for folder in (sf0001, many):
        root = scratch_path(spark, "streamed")
        run_available(stream_table(spark, folder, "packet_lines"), f"{root}/checkpoint", f"{root}/out")
        assert spark.read.parquet(f"{root}/out").count() == lines.count()


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select("id", (F.xxhash64("id") % 1000).alias("score"), F.rand(1).alias("other"))
        ranked = global_rank(rows, [F.col("score"), F.col("id")])
        assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, 1_000_000, 1_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_labels_are_utc_on_days_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for text in ("2026-03-08 02:30:00", "2026-11-01 05:30:00", "2026-11-01 06:30:00"):
            seconds = int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC).timestamp())
            assert spark.range(1).select(time_label(F.timestamp_seconds(F.lit(seconds)))).first()[0] == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_replay_completes_a_batch_whose_write_failed(spark, sf0001):
    profile = jobs.entropy_profile(spark, sf0001)
    root = scratch_path(spark, "replayed")
    # What a failed write leaves behind: some rows in a folder that is not marked as complete.
    unmarked = profile.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(f"{root}/profile/batch=0/attempt=failed")
    for _ in range(2):
        detection_batches(root)(profile, 0)
        assert read_batches(spark, f"{root}/profile").count() == profile.count()
    flat = profile.limit(1).crossJoin(spark.range(3)).drop("id")
    detection_batches(scratch_path(spark, "flat"))(flat, 0)


def test_reports_stored_as_text_read_back_as_the_same_numbers(spark, sf0001):
    got = jobs.detect_anomalies_stored_text(spark, sf0001)
    n = jobs.report_volume(spark, sf0001).count()
    assert got.count() == 2 * min(5, n) + 7 * n
    assert got.filter("stored IS NULL OR value IS NULL").count() == 0
    volumes = {r["bytes_time"]: r["packet_bytes"] for r in jobs.report_volume(spark, sf0001).collect()}
    stored = got.filter("column_name = 'packet_bytes'").collect()
    assert {r["packet_time"]: int(r["stored"]) for r in stored} == volumes
