import tempfile

import pytest
from pyspark.sql import functions as F

from netentropy.plans.upsert import dedup_volume_reports, merge_volume_reports, upsert_volume_table
from netentropy.sources.versions import read_version, write_version

SCHEMA = "bytes_time string, packet_bytes string, packet_number string"


def test_merge_replaces_keys_and_keeps_one_old_row(spark):
    old = spark.createDataFrame(
        [(" a", "1", "1"), ("a", "1", "1"), ("b", "2", "2"), ("b", "3", "3"), ("c", None, "4")], SCHEMA
    )
    new = spark.createDataFrame([("a", 10, 5)], "bytes_time string, packet_bytes bigint, packet_number bigint")
    got = {r["bytes_time"]: (r["packet_bytes"], r["packet_number"]) for r in merge_volume_reports(old, new).collect()}
    assert got["a"] == ("10", "5") and got["c"] == (None, "4") and got["b"] in {("2", "2"), ("3", "3")}
    assert len(got) == 3


def test_upsert_rewrites_the_table_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/volume"
    write_version(spark.createDataFrame([("a", "1", "1"), ("a", "1", "1"), (" b", "2", "2")], SCHEMA), path)
    new = spark.createDataFrame([("b", 7, 7)], "bytes_time string, packet_bytes bigint, packet_number bigint")
    first = sorted(tuple(r) for r in upsert_volume_table(spark, path, new).collect())
    second = sorted(tuple(r) for r in upsert_volume_table(spark, path, new).collect())
    assert first == second == [("a", "1", "1"), ("b", "7", "7")]


def test_a_failed_merge_leaves_the_table_whole(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/volume"
    write_version(spark.createDataFrame([("a", "1", "1"), ("b", "2", "2")], SCHEMA), root)
    failing = spark.createDataFrame([("b", "7", "7")], SCHEMA).withColumn(
        "packet_bytes", F.raise_error(F.lit("made up for this test"))
    )
    with pytest.raises(Exception, match="made up for this test"):
        upsert_volume_table(spark, root, failing)
    assert sorted(tuple(r) for r in read_version(spark, root).collect()) == [("a", "1", "1"), ("b", "2", "2")]
    again = upsert_volume_table(spark, root, spark.createDataFrame([("b", "7", "7")], SCHEMA))
    assert sorted(tuple(r) for r in again.collect()) == [("a", "1", "1"), ("b", "7", "7")]


def test_dedup_trims_and_keeps_null_triples_once(spark):
    df = spark.createDataFrame([(" a", None, "1"), ("a", None, "1"), ("a", "2", "1")], SCHEMA)
    got = sorted((tuple(r) for r in dedup_volume_reports(df).collect()), key=str)
    assert got == sorted([("a", None, "1"), ("a", "2", "1")], key=str)
