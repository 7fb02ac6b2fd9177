"""The approximate entropies against exact ones on made-up floods."""

import math

import pytest
from pyspark.sql import functions as F

from netentropy import jobs
from netentropy.operators.approx import approx_entropy_profile
from netentropy.operators.profile import PROFILE_FEATURES, entropy_profile

HOST = "192.0.2.1"


def power_law(column, values, salt):
    """Values 1 to ``values``, each with a probability falling as one over its number."""
    share = F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(1_000_003)) / 1_000_003
    return F.floor(F.pow(F.lit(float(values)), share)).cast("string")


def flood(spark, packets, addresses):
    """Made-up traffic: power-law ports, a hot source, and spoofed or power-law addresses."""
    i = F.col("id")
    source = (
        F.when(i % 10 < 2, F.lit("203.0.113.7"))
        .when(i % 10 < 6, power_law(i, addresses, 1))
        .otherwise(F.concat(F.lit("10."), (i % addresses).cast("string")))
    )
    return spark.range(0, packets, numPartitions=8).select(
        F.when(i % 7 < 6, F.lit("t1")).otherwise(F.lit("t2")).alias("bucket"),
        F.when(i % 17 == 0, F.lit(HOST)).otherwise(source).alias("src_ip"),
        power_law(i, addresses, 2).alias("dst_ip"),
        power_law(i, 65_535, 3).alias("src_port"),
        F.when(i % 3 > 0, power_law(i, 1_000, 4)).alias("dst_port"),
        (40 + i % 1400).alias("bytes"),
    )


def assert_close(exact, approx):
    exact = {r["bucket"]: r for r in exact.collect()}
    approx = {r["bucket"]: r for r in approx.collect()}
    assert set(exact) == set(approx)
    far = 0
    for bucket, row in approx.items():
        assert row["bytes"] == exact[bucket]["bytes"] and row["packets"] == exact[bucket]["packets"]
        error = max(abs(row[f] - exact[bucket][f]) for f in PROFILE_FEATURES)
        assert error <= 0.25, (bucket, row, exact[bucket])
        far += error > 0.05
        assert all(0.0 <= row[f] <= math.log(row["packets"]) + 1e-12 for f in PROFILE_FEATURES)
    assert far <= len(exact) / 100


@pytest.mark.parametrize("packets,addresses", [(700, 50), (400_000, 60_000), (2_000_000, 1_000_000)])
def test_floods_stay_close(spark, packets, addresses):
    df = flood(spark, packets, addresses)
    assert_close(entropy_profile(df, HOST), approx_entropy_profile(df, HOST))


def test_stored_packets_stay_close(spark, sf001):
    assert_close(jobs.entropy_profile(spark, sf001), jobs.approx_entropy_profile(spark, sf001))
