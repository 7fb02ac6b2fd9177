"""Laws of the profile: entropy bounds, direction totals, independence from row order and
partitioning, and correct results when one key holds a large share of all rows."""

import math

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from netentropy.operators.profile import PROFILE_FEATURES, direction_counts, entropy_profile
from netentropy.operators.runs import time_runs

HOST = "192.0.2.1"
COLS = "bucket string, src_ip string, dst_ip string, src_port string, dst_port string, tcp_flag string, bytes bigint"

packet = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from([HOST, "198.51.100.1", "198.51.100.2", " " + HOST, None]),
    st.sampled_from([HOST, "198.51.100.9"]),
    st.sampled_from(["80", "080", "", None, "443"]),
    st.sampled_from(["53", "22", "80"]),
    st.just("S"),
    st.integers(min_value=-200, max_value=3000),
)


def brute_entropy(values):
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    n = len(values)
    return 0.0 if len(counts) <= 1 else -sum(c / n * math.log(c / n) for c in counts.values())


def brute_profile(rows):
    out = {}
    for b in {r[0] for r in rows}:
        rs = [r for r in rows if r[0] == b]
        o = [r for r in rs if r[1] == HOST]
        i = [r for r in rs if r[1] != HOST]
        size = lambda r: str((int(r[6] / 100) + 1) * 100)
        out[b] = {
            "bytes": sum(r[6] for r in rs),
            "packets": len(rs),
            "out_size": brute_entropy([size(r) for r in o]),
            "in_size": brute_entropy([size(r) for r in i]),
            "in_src_ip": brute_entropy([r[1] for r in i]),
            "in_src_port": brute_entropy([r[3] for r in i]),
            "in_dst_port": brute_entropy([r[4] for r in i]),
            "out_dst_port": brute_entropy([r[4] for r in o]),
            "out_dst_ip": brute_entropy([r[2] for r in o]),
            "out_src_port": brute_entropy([r[3] for r in o]),
        }
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(packet, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_profile_equals_brute_force_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, COLS).repartition(parts)
    want = brute_profile(rows)
    got = {r["bucket"]: r for r in entropy_profile(df, HOST).collect()}
    assert set(got) == set(want)
    for b, w in want.items():
        for key, value in w.items():
            assert math.isclose(got[b][key], value, abs_tol=1e-9), (b, key)
        for f in PROFILE_FEATURES:
            assert got[b][f] >= 0.0
    counts = {r["bucket"]: r for r in direction_counts(df, HOST).collect()}
    for b, r in counts.items():
        assert r["out_packets"] + r["in_packets"] == want[b]["packets"]


def test_hot_source_holding_a_third_of_rows(spark):
    n = 30_000
    ids = spark.range(0, n, numPartitions=8)
    df = ids.select(
        (F.col("id") % 50).cast("string").alias("bucket"),
        F.when(F.col("id") % 3 == 0, F.lit("203.0.113.7"))
        .otherwise(F.concat(F.lit("10.1."), (F.col("id") % 251).cast("string"))).alias("src_ip"),
        F.lit(HOST).alias("dst_ip"),
        (F.col("id") % 7).cast("string").alias("src_port"),
        F.lit("80").alias("dst_port"),
        F.lit("S").alias("tcp_flag"),
        (F.col("id") % 1500).alias("bytes"),
    )
    rows = [tuple(r) for r in df.collect()]
    want = brute_profile(rows)
    got = {r["bucket"]: r for r in entropy_profile(df, HOST).collect()}
    for b, w in want.items():
        assert math.isclose(got[b]["in_src_ip"], w["in_src_ip"], abs_tol=1e-9)
        assert got[b]["packets"] == w["packets"]


def test_runs_of_a_capture_holding_most_rows(spark):
    # One capture holds nearly all rows; labels change every 100 rows, with a late block.
    n = 20_000
    ids = spark.range(1, n + 1, numPartitions=8)
    label = F.when((F.col("id") > 5000) & (F.col("id") <= 5050), F.lit(f"{10:05d}")).otherwise(
        F.lpad(((F.col("id") - 1) / 100).cast("int").cast("string"), 5, "0")
    )
    big = ids.select(F.lit(1).cast("bigint").alias("capture_id"), F.col("id").alias("seq"), label.alias("bucket"))
    small = spark.createDataFrame([(2, 1, "00000"), (2, 2, "00000")], "capture_id bigint, seq bigint, bucket string")
    df = big.unionByName(small)
    got = time_runs(df).filter("capture_id = 1").orderBy("run_start").collect()
    rows = sorted((r["seq"], r["bucket"]) for r in big.collect())
    want = []
    for s, b in rows:
        if want and want[-1][2] == b and want[-1][1] == s - 1:
            want[-1][1] = s
            want[-1][3] += 1
        else:
            want.append([s, s, b, 1])
    assert [(r["run_start"], r["run_end"], r["bucket"], r["packets"]) for r in got] == [tuple(w) for w in want]
