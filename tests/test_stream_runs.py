import tempfile

from netentropy import jobs
from netentropy.operators.profile import value_histograms
from netentropy.operators.runs import assign_runs
from netentropy.streaming import jobs as stream_jobs
from tests.frames import spark_rows

SCHEMA = "capture_id bigint, seq bigint, bucket string, src_ip string, dst_ip string, src_port string, dst_port string, bytes bigint"


def test_a_run_goes_on_across_a_stop_and_closes_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 1), (2, 1)], "capture_id bigint, host_id bigint").write.parquet(f"{root}/captures.parquet")
    spark.createDataFrame([(1, "h")], "host_id bigint, address string").write.parquet(f"{root}/monitored_hosts.parquet")

    def arrive(number, labels, capture=1, first=1):
        rows = [(capture, first + i, label, f"c{i % 2}", "h", "1", "80", 10) for i, label in enumerate(labels)]
        spark.createDataFrame(rows[::-1], SCHEMA).write.parquet(f"{root}/arrivals/packets-{number}")

    def closed():
        found = stream_jobs.take_in_runs(spark, root, packets, f"{root}/state").collect()
        return sorted((r["capture_id"], r["run_start"], r["bucket"], r["packets"], r["bytes"]) for r in found)

    arrive(0, "AAB")
    packets = spark.readStream.schema(SCHEMA).parquet(f"{root}/arrivals/packets-*")
    assert closed() == [(1, 1, "A", 2, 20)]
    arrive(1, "BB", first=4)
    arrive(2, "X", capture=2)
    assert closed() == [(1, 1, "A", 2, 20)]
    arrive(3, "BA", first=6)
    assert closed() == [(1, 1, "A", 2, 20), (1, 3, "B", 4, 40)]
    arrive(4, "C", first=8)
    arrive(5, "Y", capture=2, first=2)
    want = [(1, 1, "A", 2, 20), (1, 3, "B", 4, 40), (1, 7, "A", 1, 10), (2, 1, "X", 1, 10)]
    assert closed() == want
    assert closed() == want


def test_all_packets_give_the_batch_profile_without_the_open_runs(spark, sf001):
    columns, got = spark_rows(stream_jobs.stream_profile_by_runs(spark, sf001))
    _, batch = spark_rows(jobs.entropy_profile_by_runs(spark, sf001).select(columns))
    last = {}
    for row in batch:
        last[row[0]] = max(last.get(row[0], 0), row[1])
    assert got == [row for row in batch if row[1] < last[row[0]]]


def test_counts_per_block_are_made_where_the_runs_were_found(spark):
    rows = [(1, i, "AB"[i // 3 % 2], "c", "h", "1", "80", 10) for i in range(12)]
    packets = assign_runs(spark.createDataFrame(rows, SCHEMA), ["capture_id"], block="block")
    keys = ["capture_id", "block", "run_start", "bucket"]
    counts = value_histograms(packets, "h", keys)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(capture_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "feature" in line]
    assert {(r["run_start"], r["n"]) for r in counts.collect()} == {(0, 3), (3, 3), (6, 3), (9, 3)}


def test_a_run_over_several_blocks_and_batches_is_counted_as_one(spark, monkeypatch):
    monkeypatch.setattr("netentropy.operators.runs.BLOCK", 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 1)], "capture_id bigint, host_id bigint").write.parquet(f"{root}/captures.parquet")
    spark.createDataFrame([(1, "h")], "host_id bigint, address string").write.parquet(f"{root}/monitored_hosts.parquet")
    labels = "AAABBBBBBBBBBBBCDDDDDDDDDDAAAAAAAAAE"
    rows = [(1, i, label, f"c{i % 3}", "h", str(i % 5), "80", 10) for i, label in enumerate(labels)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/packets.parquet")
    packets = spark.readStream.schema(SCHEMA).parquet(f"{root}/arrivals/packets-*")
    for number, (first, last) in enumerate([(0, 5), (5, 9), (9, 21), (21, 36)]):
        spark.createDataFrame(rows[first:last], SCHEMA).write.parquet(f"{root}/arrivals/packets-{number}")
        closed = stream_jobs.take_in_runs(spark, root, packets, f"{root}/state")
    columns, got = spark_rows(closed)
    _, batch = spark_rows(jobs.entropy_profile_by_runs(spark, root).select(columns))
    assert sorted(row[1] for row in got) == [0, 3, 15, 16, 26]
    assert got == [row for row in batch if row[1] < 35]
