"""Summaries from which covariances and components are fitted without the rows themselves.

A summary holds the number of rows, the sum of each feature and the sum of each product of two
features. Summaries of separate rows add up, so one small row per hour or per stream batch is all
that has to be kept to fit any set of them again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netentropy.operators.pca import PCA_FEATURES, PcaError, eigen_solver


def _names(p: int) -> list[str]:
    return ["n", *(f"s_{i}" for i in range(p)), *(f"q_{i}_{j}" for i in range(p) for j in range(i, p))]


def moments(df: DataFrame, features: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """``*by, n, s_i, q_i_j`` of every group, or of all rows."""
    x = [F.col(f).cast("double") for f in (PCA_FEATURES if features is None else features)]
    return df.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(f"s_{i}") for i, c in enumerate(x)),
        *(F.coalesce(F.sum(x[i] * x[j]), F.lit(0.0)).alias(f"q_{i}_{j}") for i in range(len(x)) for j in range(i, len(x))),
    )


def merge_moments(summaries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The summary of all rows behind ``summaries``, per group of ``by``."""
    names = [c for c in summaries.columns if c == "n" or c.startswith(("s_", "q_"))]
    return summaries.groupBy(*(by or [])).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names))


def mean_and_covariance(values, p: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, means, sample covariance)`` from the numbers of one summary in their order."""
    n = int(values[0])
    sums, cov, at = np.array(values[1 : p + 1], float), np.zeros((p, p)), p + 1
    for i in range(p):
        cov[i, i:] = values[at : at + p - i]
        at += p - i
    cov = np.triu(cov) + np.triu(cov, 1).T
    return n, sums / max(n, 1), (cov - np.outer(sums, sums) / max(n, 1)) / max(n - 1, 1)


def fit_moments(summary: DataFrame, p: int = len(PCA_FEATURES), k: int = 2) -> tuple[np.ndarray, np.ndarray, int]:
    """``(eigenvalues, loadings, n)`` from a table with one summary; errors as for a fit on rows."""
    n, _, cov = mean_and_covariance(summary.select(*_names(p)).first(), p)
    if n < 2:
        raise PcaError(f"PCA needs at least 2 rows, got {n}")
    if not np.trace(cov) > 1e-12:
        raise PcaError("the features have no variance, so there are no principal components")
    return *eigen_solver(k)(cov), n


def _turns(p: int, least_rows: int):
    """Eigenvalues of each row's own summary, and the turn of its plane against that of the past."""

    def plane(values):
        n, _, cov = mean_and_covariance(values, p)
        return (n, *eigen_solver(2)(cov))

    def angle(a: np.ndarray, b: np.ndarray) -> float:
        """The largest angle between a direction of plane ``a`` and plane ``b``, in degrees."""
        inside = np.linalg.svd(a @ b.T, compute_uv=False)[-1]
        outside = np.linalg.norm(a - a @ b.T @ b, 2)
        return float(np.degrees(np.arctan2(outside, inside)))

    def turns(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for label, own, past in zip(pdf["label"], pdf["own"], pdf["past"]):
                n, values, vectors = plane(own)
                n_past, past_values, past_vectors = plane(past)
                known = n >= least_rows
                both = known and n_past >= least_rows and min(values[1], past_values[1]) > 1e-9
                first, second = values.tolist() if known else (None, None)
                rows.append((label, n, first, second, angle(vectors, past_vectors) if both else None))
            out = pd.DataFrame(rows, columns=["label", "n", "eigenvalue_1", "eigenvalue_2", "turn"])
            yield out.astype({"n": "int64", "eigenvalue_1": float, "eigenvalue_2": float, "turn": float}).astype(object).where(
                lambda x: x.notna(), None
            )

    return turns


def component_turns(summaries: DataFrame, label: str, p: int = len(PCA_FEATURES), least_rows: int = 3) -> DataFrame:
    """``label, n, eigenvalue_1, eigenvalue_2, turn`` for every summary, in the order of ``label``.

    ``turn`` is the largest angle, in degrees, between the plane of a summary's two components and
    the plane fitted on all earlier summaries. It is null if either has fewer than ``least_rows``
    rows or no second direction; eigenvalues are null for too few rows. There is one row per hour
    or the like, so all of them fit one window.
    """
    names, earlier = _names(p), Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    own = F.array(*(F.col(c).cast("double") for c in names)).alias("own")
    past = F.array(*(F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("double") for c in names)).alias("past")
    return summaries.select(F.col(label).alias("label"), own, past).mapInPandas(
        _turns(p, least_rows), "label string, n bigint, eigenvalue_1 double, eigenvalue_2 double, turn double"
    )
