import math

import pytest
from pyspark.sql import functions as F

from netentropy.functions.text import size_class
from netentropy.operators.packets import drop_greatest, trim_fields, with_direction
from netentropy.operators.pca import PcaError
from netentropy.operators.profile import entropy_profile, grouped_entropy, traffic_volume
from netentropy.operators.runs import time_runs
from netentropy.plans.detect import detect
from netentropy.plans.reports import as_text
from netentropy.sources.logs import parse_log_lines, quarantine_lines

HOST = "192.0.2.1"
COLS = "bucket string, src_ip string, dst_ip string, src_port string, dst_port string, tcp_flag string, bytes bigint"


def frame(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_identical_packets_have_exactly_zero_entropy(spark):
    rows = [("t1", "198.51.100.1", HOST, "40001", "80", "S", 60)] * 6
    row = entropy_profile(frame(spark, rows), HOST).collect()[0]
    assert row["in_src_ip"] == 0.0 and row["in_size"] == 0.0 and row["out_size"] == 0.0


def test_host_to_itself_is_outbound_and_padded_or_null_source_is_inbound(spark):
    rows = [
        ("t", HOST, HOST, "1", "2", "S", 1),
        ("t", " " + HOST, HOST, "1", "2", "S", 1),
        ("t", None, HOST, "1", "2", "S", 1),
    ]
    got = [r["direction"] for r in with_direction(frame(spark, rows), HOST).collect()]
    assert got == ["out", "in", "in"]


def test_runs_split_repeated_labels(spark):
    labels = ["A", "A", "B", "A", "C", "C"]
    rows = [(1, i + 1, lab) for i, lab in enumerate(labels)] + [(1, 2, "A")]  # seq 2 repeated
    df = spark.createDataFrame(rows, "capture_id bigint, seq bigint, bucket string")
    got = sorted((r["run_start"], r["run_end"], r["bucket"], r["packets"]) for r in time_runs(df).collect())
    assert got == [(1, 2, "A", 3), (3, 3, "B", 1), (4, 4, "A", 1), (5, 6, "C", 2)]


def test_runs_never_cross_captures(spark):
    rows = [(1, 1, "A"), (1, 2, "A"), (2, 1, "A"), (2, 2, "B")]
    df = spark.createDataFrame(rows, "capture_id bigint, seq bigint, bucket string")
    got = sorted((r["capture_id"], r["run_start"], r["bucket"]) for r in time_runs(df).collect())
    assert got == [(1, 1, "A"), (2, 1, "A"), (2, 2, "B")]


def test_size_classes_truncate_toward_zero(spark):
    sizes = [0, 99, 100, 1500, -1, -100, -150]
    df = spark.createDataFrame([(s,) for s in sizes], "bytes bigint")
    got = [r[0] for r in df.select(size_class("bytes")).collect()]
    assert got == [100, 100, 200, 1600, 100, 0, 0]


def test_ports_compare_as_exact_strings(spark):
    rows = [("t", "198.51.100.1", HOST, "40001", p, "S", 60) for p in ["80", "080", ""]]
    row = entropy_profile(frame(spark, rows), HOST).collect()[0]
    assert row["in_dst_port"] == pytest.approx(math.log(3), abs=1e-12)


def test_null_values_are_one_category(spark):
    rows = [("t", "198.51.100.1", HOST, None, "80", None, 60), ("t", "198.51.100.1", HOST, None, "80", None, 60),
            ("t", "198.51.100.1", HOST, "5", "80", None, 60), ("t", None, HOST, "5", "80", None, 60)]
    row = entropy_profile(frame(spark, rows), HOST).collect()[0]
    assert row["in_src_port"] == pytest.approx(math.log(2), abs=1e-12)
    g = grouped_entropy(frame(spark, rows).withColumn("capture_id", F.lit(1)), ["capture_id"], "src_ip").collect()[0]
    assert g["distinct_values"] == 2 and g["entropy"] == pytest.approx(-(0.75 * math.log(0.75) + 0.25 * math.log(0.25)))


def test_trim_keeps_no_break_space_and_inner_text(spark):
    df = spark.createDataFrame([("\t a b\r ", " x ", None)], "bucket string, src_ip string, dst_ip string")
    row = trim_fields(df, ["bucket", "src_ip", "dst_ip"]).collect()[0]
    assert row["bucket"] == "a b" and row["src_ip"] == " x" and row["dst_ip"] is None


# Lines below are made up for the test, including the deliberately broken ones.
LINES = [
    "packet_time\tpacket_srcip\tpacket_dstip\tpacket_srcport\tpacket_dstport\tpacket_tcpflag\tpacket_bytes",
    "",
    "t1\t1.1.1.1\t2.2.2.2",
    "t1\t1.1.1.1\t2.2.2.2\t1\t2\tS\tx",
    "t1\t1.1.1.1\t2.2.2.2\t1\t2\tS\t1,500",
    "t1\t1.1.1.1\t2.2.2.2\t1\t2\tS\t99999999999999999999",
    "t1\t\"1.1.1.1\"\t2.2.2.2\t\t\t\t +0042 \textra",
    "t2\t1.1.1.1\t2.2.2.2\t1\t2\tS\t60\r",
    "t2\t1.1.1.1\t2.2.2.2\t1\t2\tS\t-7",
]


def line_frame(spark):
    return spark.createDataFrame([(i, 1, i + 1, line) for i, line in enumerate(LINES)],
                                 "line_id bigint, capture_id bigint, line_no bigint, line string")


def test_log_lines_split_into_good_and_bad(spark):
    lines = line_frame(spark)
    good = parse_log_lines(lines, keep=["line_id"]).orderBy("line_id").collect()
    assert [(r["line_id"], r["bytes"]) for r in good] == [(6, 42), (7, 60), (8, -7)]
    assert good[0]["src_ip"] == '"1.1.1.1"' and good[0]["src_port"] == ""
    bad = {r["line_id"]: r["reason"] for r in quarantine_lines(lines, ["line_id"]).collect()}
    assert bad == {0: "bad_size", 1: "short", 2: "short", 3: "bad_size", 4: "bad_size", 5: "bad_size"}


def test_log_lines_fail_mode_raises_when_read(spark):
    packets = parse_log_lines(line_frame(spark), on_bad="fail")
    with pytest.raises(Exception, match="unparseable log line"):
        packets.count()


def test_byte_totals_do_not_wrap(spark):
    rows = [("t", "1.1.1.1", HOST, "1", "2", "S", 2_000_000_000)] * 2
    assert traffic_volume(frame(spark, rows)).collect()[0]["bytes"] == 4_000_000_000


def test_many_labels_are_fine(spark):
    rows = [(f"{i:06d}", "1.1.1.1", HOST, str(i % 7), "80", "S", 60 + i % 300) for i in range(10_002)]
    df = frame(spark, rows)
    assert drop_greatest(entropy_profile(df, HOST)).count() == 10_001


def test_identical_buckets_have_no_components(spark):
    rows = [(f"t{i}", "198.51.100.1", HOST, "1", "80", "S", 60) for i in range(4)]
    with pytest.raises(PcaError):
        detect(frame(spark, rows), HOST)


def test_too_few_closed_buckets_is_an_error(spark):
    rows = [("t1", "198.51.100.1", HOST, "1", "80", "S", 60), ("t2", "198.51.100.2", HOST, "2", "81", "S", 160)]
    with pytest.raises(PcaError):
        detect(frame(spark, rows), HOST)


def test_four_closed_buckets_give_four_top_rows(spark):
    rows = []
    for i in range(5):
        for j in range(i + 1):
            rows.append((f"t{i}", f"198.51.100.{j}", HOST, str(j * i), str(80 + j % 2), "S", 60 + 100 * j))
        rows.append((f"t{i}", HOST, "198.51.100.9", "80", str(i), "S", 60 * i))
    top = detect(frame(spark, rows), HOST).top.collect()
    assert sorted(r["rank"] for r in top) == [1, 2, 3, 4]


def test_text_layout_of_doubles(spark):
    df = spark.createDataFrame([(0.0001, 0.6931471805599453, 0.0, 12345678.0)], "a double, b double, c double, d double")
    assert tuple(as_text(df).collect()[0]) == ("1.0E-4", "0.6931471805599453", "0.0", "1.2345678E7")
