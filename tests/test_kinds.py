"""Alerts grouped by the direction of their deviation."""

import numpy as np
import pytest

from netentropy.operators.pca import PCA_FEATURES
from netentropy.plans.kinds import alert_kinds, deviating_buckets

COLUMNS = "host_id bigint, bucket string, distance double, " + ", ".join(f"{f} double" for f in PCA_FEATURES)


def expected(rows):
    """Kind and size by comparing every pair of alerts."""
    table = np.array([r[3:] for r in rows])
    table /= np.linalg.norm(table, axis=1)[:, None]
    near, family = table @ table.T >= 0.8, np.arange(len(rows))
    while True:
        least = np.array([family[n].min() for n in near])
        if (least == family).all():
            break
        family = least
    groups = {}
    for f, r in zip(family, rows):
        groups.setdefault(f, []).append((r[1], r[0]))
    order = sorted(groups.values(), key=lambda g: (-len(g), min(g)))
    return {(host, bucket): (kind, len(g)) for kind, g in enumerate(order, 1) for bucket, host in g}


@pytest.mark.parametrize("n, seed", [(1, 0), (30, 1), (90, 2), (300, 3), (400, 4)])
def test_kinds_match_a_comparison_of_all_pairs(spark, n, seed):
    rng = np.random.default_rng(seed)
    # Loose bundles around a few directions, so that families nearly touch.
    centres = rng.normal(size=(12, 5))
    table = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 5)) * 0.3
    rows = [(i % 7, f"{i // 7:03}", float(np.linalg.norm(t)), *map(float, t)) for i, t in enumerate(table)]
    got = alert_kinds(spark.createDataFrame(rows, COLUMNS), ["host_id"]).collect()
    assert {(r["host_id"], r["bucket"]): (r["kind"], r["alerts"]) for r in got} == expected(rows)
    assert len(got) == n


def test_cells_of_two_families_are_joined_by_the_only_alerts_that_are_alike(spark):
    # In the plane of the first two features, a chain in steps just below the limit of 36.87 degrees.
    # Each cell also holds an alert further back, which is the one that stands for it.
    def at(degrees, lift=0.0):
        return [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees))), lift, 0.0, 0.0]

    angles = [0, 3, 39.5, 41, 77, 79, 130]
    rows = [(1, f"{i:02}", 1.0, *at(a)) for i, a in enumerate(angles)]
    got = alert_kinds(spark.createDataFrame(rows, COLUMNS), ["host_id"]).collect()
    assert {(r["host_id"], r["bucket"]): (r["kind"], r["alerts"]) for r in got} == expected(rows)
    assert {r["kind"] for r in got} == {1, 2}


def test_no_alerts_give_no_kinds(spark):
    assert alert_kinds(spark.createDataFrame([], COLUMNS), ["host_id"]).collect() == []


def test_only_buckets_far_from_the_medians_are_alerts(spark):
    rng = np.random.default_rng(7)
    table = 2 + rng.normal(size=(41, 5)) * 0.1
    table[[5, 20]] += [3, 0, 0, -2, 0]
    rows = [(1, f"{i:02}", *map(float, t)) for i, t in enumerate(table)] + [(2, "00", *[1.0] * 5)]
    closed = spark.createDataFrame(rows, "host_id bigint, bucket string, " + ", ".join(f"{f} double" for f in PCA_FEATURES))
    away = table - np.median(table, axis=0)
    distance = np.linalg.norm(away, axis=1)
    got = {r["bucket"]: r for r in deviating_buckets(closed, ["host_id"]).collect()}
    assert set(got) == {f"{i:02}" for i in np.flatnonzero(distance > 3 * np.median(distance))} >= {"05", "20"}
    assert [got["05"][f] for f in PCA_FEATURES] == pytest.approx(away[5].tolist())
