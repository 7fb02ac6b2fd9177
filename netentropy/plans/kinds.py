"""Alerts of all hosts grouped by kind, so that port scans and the various floods stand apart.

A kind of attack moves the features of a bucket in a direction of its own, however strong it is.
Alerts that point in nearly the same direction are alike, and chains of alike alerts are one kind.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netentropy.operators.pca import PCA_FEATURES
from netentropy.session import reliable_checkpoint


def deviating_buckets(
    closed: DataFrame, by: list[str], features: list[str] | None = None, times: float = 3, label: str = "bucket"
) -> DataFrame:
    """``by, label, distance`` and each feature's deviation from its median, for the unusual buckets.

    ``distance`` is the length of the deviation. A bucket is unusual if it lies more than ``times``
    as far from its group's medians as half of the group's buckets do.
    """
    features = PCA_FEATURES if features is None else list(features)
    medians = closed.groupBy(*by).agg(*(F.median(f).alias(f"usual_{f}") for f in features))
    away = closed.join(medians, by).select(*by, label, *((F.col(f) - F.col(f"usual_{f}")).alias(f) for f in features))
    away = reliable_checkpoint(away.withColumn("distance", F.sqrt(sum((F.col(f) * F.col(f) for f in features), F.lit(0.0)))))
    usual = away.groupBy(*by).agg(F.median("distance").alias("usual_distance"))
    return away.join(usual, by).filter(F.col("distance") > times * F.col("usual_distance")).select(*by, label, "distance", *features)


def _families(points: np.ndarray, alike: float) -> np.ndarray:
    """For each direction, the first one that it is connected with."""
    family = np.full(len(points), -1)
    for start in range(len(points)):
        waiting = [start] if family[start] < 0 else []
        family[waiting] = start
        while waiting:
            near = np.flatnonzero((family < 0) & (points @ points[waiting.pop()] >= alike))
            family[near] = start
            waiting.extend(near.tolist())
    return family


def _joined(family: np.ndarray, links: list[tuple[int, int]]) -> np.ndarray:
    """The families after joining each linked pair."""
    for one, other in links:
        a, b = family[one], family[other]
        family = np.where(family == max(a, b), min(a, b), family)
    return family


def alert_kinds(
    alerts: DataFrame, by: list[str], features: list[str] | None = None, alike: float = 0.8, label: str = "bucket"
) -> DataFrame:
    """Adds ``kind`` and ``alerts``, the number of alerts of that kind.

    Two alerts are alike if the cosine between their deviations is at least ``alike``; chains of
    alike alerts are one kind. Kinds are numbered from 1: most alerts first, then the one with the
    earliest label, then with the least ``by`` there. Every alert needs a deviation other than 0.

    Directions are cut into cells so small that all alerts of a cell are alike. Their number is
    bounded by geometry, not by the alerts: five features and 0.8 leave fewer than 35,000 cells. One
    alert of each cell settles most links; only between cells that could still join two families
    are the alerts themselves compared, and only those close enough to the other cell.
    """
    features = PCA_FEATURES if features is None else list(features)
    spark, p = alerts.sparkSession, len(features)
    reach = float(np.sqrt(2 * (1 - alike)))  # the distance between alike directions, at most
    side = 0.99 * reach / float(np.sqrt(p))
    directions = reliable_checkpoint(
        alerts.withColumn("direction", F.array(*(F.col(f) / F.col("distance") for f in features)))
        .withColumn("cell", F.transform("direction", lambda x: F.floor(x / side)))
    )
    cells = directions.groupBy("cell").agg(F.min("direction").alias("direction")).orderBy("cell").collect()
    places = np.array([c["cell"] for c in cells], dtype=np.int64).reshape(-1, p)
    family = _families(np.array([c["direction"] for c in cells]).reshape(-1, p), alike)
    open_pairs = []
    for i in range(len(cells)):
        gaps = np.maximum(np.abs(places - places[i]) - 1, 0) * side
        near = np.flatnonzero((family > family[i]) & ((gaps**2).sum(axis=1) <= reach**2 + 1e-9))
        open_pairs += [(i, int(j), places[i].tolist(), places[j].tolist()) for j in near]
    if open_pairs:
        pairs = spark.createDataFrame(open_pairs, "one int, other int, one_cell array<bigint>, other_cell array<bigint>")

        def close_to(cell: str):
            outside = F.zip_with("direction", cell, lambda x, c: F.greatest(c * side - x, x - (c + 1) * side, F.lit(0.0)))
            return F.aggregate(outside, F.lit(0.0), lambda total, d: total + d * d) <= reach**2 + 1e-9

        ones = directions.join(pairs, F.col("cell") == F.col("one_cell")).filter(close_to("other_cell")).select("one", "other", "direction")
        others = directions.join(pairs, F.col("cell") == F.col("other_cell")).filter(close_to("one_cell")).select(
            F.col("one").alias("one_"), F.col("other").alias("other_"), F.col("direction").alias("direction_")
        )
        cosine = sum((F.col("direction")[i] * F.col("direction_")[i] for i in range(p)), F.lit(0.0))
        linked = ones.join(others, (F.col("one") == F.col("one_")) & (F.col("other") == F.col("other_")) & (cosine >= alike), "left_semi")
        family = _joined(family, [(r["one"], r["other"]) for r in linked.select("one", "other").distinct().collect()])
    families = spark.createDataFrame(
        [(place, int(f)) for place, f in zip(places.tolist(), family)], "cell array<bigint>, family int"
    )
    member = reliable_checkpoint(directions.join(families, "cell").drop("cell", "direction"))
    # One row per family, of which there are no more than cells.
    kinds = (
        member.groupBy("family").agg(F.count(F.lit(1)).alias("alerts"), F.min(F.struct(label, *by)).alias("first"))
        .withColumn("kind", F.row_number().over(Window.orderBy(F.desc("alerts"), "first")))
        .select("family", "kind", "alerts")
    )
    return member.join(kinds, "family").drop("family")
