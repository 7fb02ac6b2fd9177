"""Runs over gaps and block edges, and the detection per raw log in file order."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from netentropy import jobs
from netentropy.operators import runs
from netentropy.plans.detect import detect


def test_a_gap_does_not_split_a_run(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "a"), (1, 4, "b"), (1, 9, "a")], "capture_id long, seq long, bucket string")
    got = sorted(tuple(r) for r in runs.time_runs(df).collect())
    assert got == [(1, 1, 3, "a", 2), (1, 4, 4, "b", 1), (1, 9, 9, "a", 1)]


@pytest.mark.parametrize("block", [1, 3, 7])
def test_runs_go_on_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(runs, "BLOCK", block)
    labels = ["a"] * 11 + ["b", "a", None, None] + ["b"] * 9 + ["a", "a", "b"]
    rows = [(c, 2 * i, x) for c in (1, 2) for i, x in enumerate(labels)]
    df = spark.createDataFrame(rows, "capture_id long, seq long, bucket string")
    want = []
    for (capture, label), run in groupby(rows, key=lambda r: (r[0], r[2])):
        run = list(run)
        want.append((capture, run[0][1], run[-1][1], label, len(run)))
    assert sorted((tuple(r) for r in runs.time_runs(df).collect()), key=lambda r: r[:2]) == want


def test_detection_per_log_matches_one_log_at_a_time(spark, sf0001):
    got = {}
    for r in jobs.detect_anomalies_from_lines_by_runs(spark, sf0001).collect():
        got.setdefault(r["capture_id"], []).append(r)
    assert got
    hosts = {
        r["capture_id"]: r["host_address"]
        for r in jobs._host_packets(spark, sf0001).select("capture_id", "host_address").distinct().collect()
    }
    capture = min(got)
    lines = jobs.packet_log_scan(spark, sf0001).filter(F.col("capture_id") == capture)
    ordered = sorted(lines.collect(), key=lambda r: (r["line_no"], r["line_id"]))
    rows, starts = [], []
    for i, (_, run) in enumerate(groupby(ordered, key=lambda r: r["bucket"])):
        run = list(run)
        starts.append(run[0]["line_no"])
        rows += [(f"{i:09d}", *[r[c] for c in ("src_ip", "dst_ip", "src_port", "dst_port", "bytes")]) for r in run]
    frame = spark.createDataFrame(rows, "bucket string, src_ip string, dst_ip string, src_port string, dst_port string, bytes long")
    want = detect(frame, hosts[capture]).top.orderBy("rank").collect()
    top = sorted(got[capture], key=lambda r: r["rank"])
    assert [r["run_start"] for r in top] == [starts[int(r["bucket"])] for r in want]
    assert [r["score"] for r in top] == pytest.approx([r["score"] for r in want])
