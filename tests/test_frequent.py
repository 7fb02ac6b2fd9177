from collections import Counter

import pytest
from pyspark.sql import functions as F

from netentropy.jobs import PRIMARY_HOST, frequent_values
from netentropy.operators import frequent
from netentropy.operators.profile import named_histograms, value_histograms
from netentropy.sources.tables import read_table


def check(got, exact):
    """``exact`` is (hour, feature) -> counts. Values above 1% are listed, and none below 0.5%."""
    listed = {(r["hour"], r["feature"], r["value"]): r for r in got}
    assert len(listed) == len(got)
    for (hour, feature), counts in exact.items():
        packets = sum(counts.values())
        for value, n in counts.items():
            row = listed.pop((hour, feature, value), None)
            assert row is not None or n < 0.01 * packets
            if row:
                assert n >= 0.005 * packets and row["packets"] == packets and abs(row["n"] - n) <= 0.002 * packets
    assert not listed


def test_stored_packets_keep_the_bounds(spark, sf001):
    packets = read_table(spark, sf001, "packets").withColumn("bucket", F.date_format("ts", "yyyy-MM-dd HH:00:00"))
    exact = {}
    for r in named_histograms(value_histograms(packets, PRIMARY_HOST)).collect():
        if not r["feature"].endswith("size"):
            exact.setdefault((r["bucket"], r["feature"]), Counter())[r["value"]] += r["n"]
    check(frequent_values(spark, sf001).collect(), exact)


@pytest.mark.parametrize("order", ["id", "id % 1013"])
def test_a_flood_of_spoofed_sources_hides_no_frequent_one(spark, order):
    n = 400_000
    source = F.expr("CASE WHEN id % 50 = 7 THEN 'busy' WHEN id % 90 = 8 THEN NULL ELSE concat('spoofed', id) END")
    packets = spark.range(n).orderBy(F.expr(order)).select(
        source.alias("src_ip"), F.lit("h").alias("dst_ip"), F.lit("1").alias("src_port"), F.lit("").alias("dst_port"),
        F.lit(60).alias("bytes"), F.timestamp_seconds(F.lit(7200) + F.col("id") % 600).alias("ts"),
    )
    got = frequent.frequent_values(frequent.summarise_values(packets, "h")).collect()
    exact = Counter("busy" if i % 50 == 7 else None if i % 90 == 8 else f"spoofed{i}" for i in range(n))
    want = {("1970-01-01 02:00:00", "in_src_ip"): exact, ("1970-01-01 02:00:00", "in_src_port"): Counter({"1": n}),
            ("1970-01-01 02:00:00", "in_dst_port"): Counter({"": n})}
    check(got, want)
