"""Fits from stored summaries, and what lies outside of the components."""

import numpy as np
import pytest

from netentropy.operators.moments import component_turns, fit_moments, merge_moments, moments
from netentropy.operators.pca import PCA_FEATURES, PcaError, fit_components
from netentropy.plans.network import network_anomalies
from netentropy.plans.residual import residual_anomalies, residual_threshold


def frame(spark, table, labels, name="bucket"):
    rows = [(str(label), *map(float, row)) for label, row in zip(labels, table)]
    return spark.createDataFrame(rows, ", ".join([f"{name} string", *(f"{f} double" for f in PCA_FEATURES)]))


def related(rng, n, noise=0.05):
    """Five features that follow two hidden ones."""
    hidden = np.random.default_rng(1).normal(size=(2, 5))
    return 3 + rng.normal(size=(n, 2)) * [2, 1] @ hidden + noise * rng.normal(size=(n, 5))


def test_merged_summaries_fit_like_the_rows_themselves(spark):
    rng = np.random.default_rng(2)
    df = frame(spark, related(rng, 500), rng.integers(0, 7, 500), "hour")
    values, vectors, n = fit_moments(merge_moments(moments(df, by=["hour"])))
    want_values, want_vectors = fit_components(df)
    assert n == 500
    assert np.allclose(values, want_values, atol=1e-9) and np.allclose(vectors, want_vectors, atol=1e-9)
    for few in (df.limit(0), df.limit(1), frame(spark, np.ones((4, 5)), range(4))):
        with pytest.raises(PcaError):
            fit_moments(moments(few))


def test_turn_is_the_largest_angle_to_the_plane_of_all_earlier_hours(spark):
    rng = np.random.default_rng(3)
    hours = {"00": related(rng, 60), "01": related(rng, 50), "02": related(rng, 2), "03": rng.normal(size=(80, 5)), "04": np.ones((9, 5))}
    table, labels = np.vstack(list(hours.values())), [h for h, t in hours.items() for _ in t]
    got = {r["label"]: r for r in component_turns(moments(frame(spark, table, labels, "hour"), by=["hour"]), "hour").collect()}

    def plane(rows):
        values, vectors = np.linalg.eigh(np.cov(rows.T))
        return values[::-1][:2], vectors[:, ::-1][:, :2]

    assert got["00"]["turn"] is None and got["02"]["eigenvalue_1"] is None and got["02"]["turn"] is None
    assert got["04"]["turn"] is None and got["04"]["eigenvalue_2"] == pytest.approx(0, abs=1e-12)
    for hour, past in (("01", ["00"]), ("03", ["00", "01", "02"])):
        values, own = plane(hours[hour])
        _, other = plane(np.vstack([hours[h] for h in past]))
        angle = np.degrees(np.arccos(np.linalg.svd(own.T @ other, compute_uv=False).min()))
        assert got[hour]["turn"] == pytest.approx(angle, abs=1e-6)
        assert [got[hour]["eigenvalue_1"], got[hour]["eigenvalue_2"]] == pytest.approx(values.tolist())


def test_a_flood_that_scores_nothing_breaks_the_usual_relation(spark):
    rng = np.random.default_rng(4)
    table = related(rng, 400)
    table[17] = 0  # all traffic from one source: every entropy is 0, and so is the distance from the origin
    got = {r["bucket"]: r for r in residual_anomalies(frame(spark, table, range(400))).collect()}
    values, vectors = np.linalg.eigh(np.cov(table.T))
    away = (table - table.mean(axis=0)) @ vectors[:, :3] @ vectors[:, :3].T
    distance, limit = (away**2).sum(axis=1), residual_threshold(values[:3])
    assert "17" in got and set(got) == {str(i) for i in np.flatnonzero(distance > limit)}
    assert got["17"]["distance"] == pytest.approx(distance[17]) and got["17"]["threshold"] == pytest.approx(limit)
    assert [got["17"][f] for f in PCA_FEATURES] == pytest.approx(away[17].tolist())


def test_nothing_is_unusual_where_two_components_explain_everything(spark):
    table = related(np.random.default_rng(5), 50, noise=0)
    assert residual_anomalies(frame(spark, table, range(50))).collect() == []
    with pytest.raises(PcaError):
        residual_anomalies(frame(spark, np.ones((5, 5)), range(5)))


def test_network_rows_match_numpy_with_hosts_missing_at_times(spark):
    rng = np.random.default_rng(6)
    minutes, hosts = 60, [3, 5, 9]
    full = rng.normal(size=(minutes, 3, 5)) * 0.1 + rng.normal(size=(minutes, 1, 5))
    full[:, 2, 4] = 7  # never varies
    full[31] += rng.normal(size=(3, 5)) * 0.8
    there = rng.random((minutes, 3)) < 0.8
    there[:, 0] = True
    rows = [(hosts[h], f"{m:02}", *map(float, full[m, h])) for m in range(minutes) for h in range(3) if there[m, h]]
    profile = spark.createDataFrame(rows, "host_id bigint, bucket string, " + ", ".join(f"{f} double" for f in PCA_FEATURES))
    table = np.zeros((minutes, 3, 5))
    for h in range(3):
        own = full[there[:, h], h]
        deviation = own.std(axis=0, ddof=1)
        table[there[:, h], h] = np.where(deviation >= 1e-9, (own - own.mean(axis=0)) / np.maximum(deviation, 1e-9), 0)
    flat = table.reshape(minutes, 15)
    top = np.linalg.eigh(np.cov(flat.T))[1][:, -2:]
    parts = ((flat - flat @ top @ top.T) ** 2).reshape(minutes, 3, 5).sum(axis=2)
    order = np.argsort(-parts.sum(axis=1))[:5]
    got = sorted(network_anomalies(profile).collect(), key=lambda r: r["rank"])
    assert [r["bucket"] for r in got] == [f"{m:02}" for m in order]
    assert [r["distance"] for r in got] == pytest.approx(parts.sum(axis=1)[order].tolist())
    assert [r["hosts"] for r in got] == there.sum(axis=1)[order].tolist()
    assert [r["top_host_id"] for r in got] == [hosts[h] for h in parts[order].argmax(axis=1)]
    with pytest.raises(PcaError):
        network_anomalies(profile.filter("bucket < '02'"))
