"""Buckets in which the usual relation between the features breaks.

The top components span what the features usually do together. The part of a bucket outside of them
is its residual, and its squared length has a known distribution if nothing unusual happens, which
gives a threshold for a stated confidence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.operators.moments import mean_and_covariance, moments
from netentropy.operators.pca import PCA_FEATURES, PcaError

#: The point that a standard normal value exceeds once in a thousand times.
CONFIDENCE = 3.0902


def residual_threshold(rest: np.ndarray, confidence: float = CONFIDENCE) -> float:
    """The squared residual length that usual buckets rarely exceed, from the eigenvalues left over."""
    f1, f2, f3 = (float((rest**power).sum()) for power in (1, 2, 3))
    h = 1 - 2 * f1 * f3 / (3 * f2**2)
    return f1 * (confidence * np.sqrt(2 * f2 * h**2) / f1 + 1 + f2 * h * (h - 1) / f1**2) ** (1 / h)


def residual_anomalies(
    closed: DataFrame, features: list[str] | None = None, k: int = 2, label: str = "bucket"
) -> DataFrame:
    """``label, distance, threshold`` and the residual of every unusual bucket, however many.

    ``closed`` is read twice: for one row of sums, and for the residuals. Raises :class:`PcaError`
    below two buckets or without variance. If ``k`` components explain everything, nothing is unusual.
    """
    features = PCA_FEATURES if features is None else list(features)
    n, means, cov = mean_and_covariance(moments(closed, features).first(), len(features))
    if n < 2 or not np.trace(cov) > 1e-12:
        raise PcaError(f"{n} buckets without variance have no principal components")
    values, vectors = np.linalg.eigh(cov)
    rest = np.maximum(values[: len(features) - k], 0)
    usual = rest.sum() <= 1e-9 * values.sum()
    outside = vectors[:, : len(features) - k] @ vectors[:, : len(features) - k].T
    away = [F.col(f) - float(m) for f, m in zip(features, means)]
    residual = [sum((a * float(w) for a, w in zip(away, row)), F.lit(0.0)).alias(f) for f, row in zip(features, outside)]
    found = closed.filter(F.lit(not usual)).select(label, *residual).withColumn(
        "distance", sum((F.col(f) * F.col(f) for f in features), F.lit(0.0))
    )
    threshold = 0.0 if usual else float(residual_threshold(rest))
    return found.filter(F.col("distance") > threshold).select(label, "distance", F.lit(threshold).alias("threshold"), *features)
