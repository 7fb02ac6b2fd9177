"""The distributed PCA and ranking against numpy over the same closed profiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from netentropy.operators.hosts import attach_hosts
from netentropy.operators.pca import PCA_FEATURES, fit_components_by
from netentropy.operators.ranking import global_rank
from netentropy.plans.detect import closed_profile, detect
from netentropy.sources.tables import read_table

HOST = "10.20.0.5"


def numpy_fit(matrix):
    cov = np.cov(matrix, rowvar=False, ddof=1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:2]
    comps = vectors[:, order].T
    for row in comps:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    return values[order], comps


def test_single_fit_projection_and_top5(spark, sf001):
    packets = read_table(spark, sf001, "packets")
    result = detect(packets, HOST)
    rows = result.scored.orderBy("bucket").collect()
    matrix = np.array([[r[f] for f in PCA_FEATURES] for r in rows])
    values, comps = numpy_fit(matrix)
    assert result.eigenvalues == pytest.approx(values, abs=1e-10)
    assert np.allclose(result.loadings, comps, atol=1e-9)
    proj = matrix @ comps.T
    assert np.allclose([[r["pca_d1"], r["pca_d2"]] for r in rows], proj, atol=1e-9)
    scores = np.round(np.sqrt((proj**2).sum(axis=1)), 9)
    order = sorted(range(len(rows)), key=lambda i: (scores[i], rows[i]["bucket"]), reverse=True)[:5]
    assert [r["bucket"] for r in result.top.orderBy("rank").collect()] == [rows[i]["bucket"] for i in order]


def test_per_host_fits_match_numpy(spark, sf001):
    packets = attach_hosts(read_table(spark, sf001, "packets"), read_table(spark, sf001, "captures"),
                           read_table(spark, sf001, "monitored_hosts"))
    closed = closed_profile(packets, F.col("host_address"), by=["host_id"])
    comps = {(r["host_id"], r["component"]): r for r in fit_components_by(closed, ["host_id"], min_rows=3).collect()}
    hosts = {r["host_id"] for r in closed.select("host_id").distinct().collect()}
    assert {h for h, _ in comps} == hosts
    for host in hosts:
        rows = closed.filter(F.col("host_id") == host).collect()
        values, want = numpy_fit(np.array([[r[f] for f in PCA_FEATURES] for r in rows]))
        for c in (1, 2):
            got = comps[(host, c)]
            assert got["eigenvalue"] == pytest.approx(values[c - 1], abs=1e-10)
            assert [got[f] for f in PCA_FEATURES] == pytest.approx(list(want[c - 1]), abs=1e-9)


def test_global_rank_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 1000).alias("score")
    )
    ranked = global_rank(df, [F.col("score").asc(), F.col("id").asc()], partitions=5).collect()
    want = sorted(((r["score"], r["id"]) for r in ranked))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [(r["score"], r["id"]) for r in got] == want
