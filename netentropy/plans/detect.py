"""The anomaly detection: profile, drop the open bucket, PCA, score, top-k.

``detect`` fits one PCA over all closed buckets of one monitored host. ``detect_by`` fits one
PCA per group (a host or a capture) in the same Spark jobs: the covariance of every group is
one aggregation, the eigenproblems are solved per group row, and loadings are joined back by
group key. Neither moves bucket rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from netentropy.operators.packets import drop_greatest
from netentropy.operators.pca import (
    PCA_FEATURES,
    PcaError,
    components_frame,
    fit_components,
    fit_components_by,
    project,
    project_by,
    with_score,
)
from netentropy.operators.profile import entropy_profile
from netentropy.operators.ranking import top_anomalies
from netentropy.plans.reports import report_tables
from netentropy.session import reliable_checkpoint


@dataclass
class Detection:
    """Results of one detection run; all frames are lazy except the checkpointed profile."""

    closed: DataFrame
    eigenvalues: np.ndarray
    loadings: np.ndarray
    scored: DataFrame
    top: DataFrame
    label: str = "bucket"
    features: tuple = tuple(PCA_FEATURES)
    buckets: int | None = None
    k: int = 5

    def components(self) -> DataFrame:
        return components_frame(
            self.closed.sparkSession, self.eigenvalues, self.loadings, list(self.features)
        )

    def reports(self, as_strings: bool = False) -> dict[str, DataFrame]:
        return report_tables(self.closed, self.scored, self.top, self.label, as_strings)

    def report_rows(self) -> dict[str, int] | None:
        """Row counts of the four reports, known from the fit without another job."""
        if self.buckets is None:
            return None
        n = self.buckets
        return {"topx": min(self.k, n), "pcaTime": n, "bytesNumTime": n, "entropyTime": n}


def closed_profile(
    packets: DataFrame,
    host: str | Column,
    label: str = "bucket",
    by: list[str] | None = None,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """The per-bucket profile without each group's greatest (still open) label.

    Without groups, the open bucket's packets are removed before profiling: the greatest label
    comes from a one-column pass over the packets. With groups, that would shuffle every packet
    on its group, so the profile is written first and the open buckets are dropped from it.
    """
    by = list(by or [])
    if by:
        profile = entropy_profile(packets, host, by=[*by, label, *(extra_keys or [])])
        return drop_greatest(reliable_checkpoint(profile), label, by)
    closed_packets = drop_greatest(packets, label, by)
    return entropy_profile(closed_packets, host, by=[*by, label, *(extra_keys or [])])


def detect(
    packets: DataFrame,
    host: str | Column,
    k: int = 5,
    label: str = "bucket",
    features: list[str] | None = None,
    drop_last: bool = True,
) -> Detection:
    """Runs the detection for one host over all of ``packets``.

    The profile is computed once and written below the checkpoint folder; the open bucket is
    then dropped from that small table. Raises :class:`PcaError` below two closed buckets or
    without variance.
    """
    profile = reliable_checkpoint(entropy_profile(packets, host, by=[label]))
    closed = drop_greatest(profile, label) if drop_last else profile
    return detect_profile(closed, k, label, features)


def detect_profile(
    closed: DataFrame, k: int = 5, label: str = "bucket", features: list[str] | None = None, fit: tuple | None = None
) -> Detection:
    """The detection over profile rows of closed buckets (for example, windows a stream has
    already closed). ``closed`` is read several times, so it should be materialised. ``fit`` is a
    fit ``(eigenvalues, loadings, n)`` made before, for example from stored summaries."""
    features = PCA_FEATURES if features is None else list(features)
    values, vectors, n = fit or fit_components(closed, features, with_count=True)
    scored = with_score(project(closed, vectors, features))
    top = top_anomalies(scored.select(label, "pca_d1", "pca_d2", "score"), k, label=label)
    return Detection(closed, values, vectors, scored, top, label, tuple(features), n, k)


def score_with(profile: DataFrame, components: DataFrame, features: list[str] | None = None) -> DataFrame:
    """``profile`` with coordinates and score from stored ``components``, without a new fit."""
    features = PCA_FEATURES if features is None else list(features)
    loadings = np.array([[row[f] for f in features] for row in components.orderBy("component").collect()])
    return with_score(project(profile, loadings, features))


@dataclass
class GroupDetection:
    closed: DataFrame
    components: DataFrame
    scored: DataFrame
    top: DataFrame


def detect_by(
    packets: DataFrame,
    by: list[str],
    host: str | Column,
    k: int = 5,
    label: str = "bucket",
    extra_keys: list[str] | None = None,
    features: list[str] | None = None,
    min_buckets: int = 3,
) -> GroupDetection:
    """Runs one detection per group of ``by`` (for example per host or per capture).

    ``label`` orders the buckets of a group (its greatest is dropped and it breaks score ties);
    ``extra_keys`` are bucket attributes carried along (such as the text label of a run).
    Groups with fewer than ``min_buckets`` closed buckets, or no variance, give no rows.
    """
    features = PCA_FEATURES if features is None else list(features)
    extra = list(extra_keys or [])
    profile = reliable_checkpoint(entropy_profile(packets, host, by=[*by, label, *extra]))
    closed = drop_greatest(profile, label, by)
    comps = fit_components_by(closed, by, features, min_rows=min_buckets)
    scored = with_score(project_by(closed, comps, by, features))
    top = top_anomalies(
        scored.select(*by, label, *extra, "pca_d1", "pca_d2", "score"), k, label=label, by=by
    )
    return GroupDetection(closed, comps, scored, top)


__all__ = [
    "Detection",
    "GroupDetection",
    "PcaError",
    "closed_profile",
    "detect",
    "detect_by",
    "detect_profile",
    "score_with",
]
