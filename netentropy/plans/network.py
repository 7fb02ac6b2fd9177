"""Times at which the monitored network as a whole behaves unusually.

Each point in time is one row over all hosts and features. What hosts usually do together lies in
the top components; many small deviations that don't add up there show in the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.operators.pca import PCA_FEATURES, PcaError
from netentropy.operators.ranking import top_anomalies
from netentropy.session import reliable_checkpoint

#: The covariance of all hosts' features is solved on the driver, which bounds their number.
MAX_HOSTS = 200


def _matrix(pdf: pd.DataFrame, places: dict, p: int) -> np.ndarray:
    """One row per time: each host's features at its place, 0 where it has no packets."""
    table = np.zeros((len(pdf), len(places) * p))
    for row, hosts in enumerate(pdf["hosts"]):
        for host in hosts:
            at = places[host["host_id"]] * p
            table[row, at : at + p] = host["values"]
    return table


def network_anomalies(
    profile: DataFrame, k: int = 5, components: int = 2, features: list[str] | None = None, label: str = "bucket"
) -> DataFrame:
    """``rank, label, distance, hosts, top_host_id, top_share`` of the ``k`` most unusual times.

    ``profile`` has a row per host (``host_id``) and time with its features, and is read several times.
    Each host's features are standardised over the times at which it has packets; a feature that
    hardly varies counts as 0, and so does a host without packets. ``distance`` is the squared length
    outside of the top ``components``, and ``top_host_id`` the host that adds most to it.
    """
    features = PCA_FEATURES if features is None else list(features)
    p = len(features)
    if profile.select(label).distinct().limit(3).count() < 3:
        raise PcaError("the network needs at least 3 points in time")
    stats = reliable_checkpoint(profile.groupBy("host_id").agg(
        *(F.avg(f).alias(f"mean_{f}") for f in features), *(F.stddev_samp(f).alias(f"sd_{f}") for f in features)
    ))
    hosts = [r["host_id"] for r in stats.select("host_id").orderBy("host_id").limit(MAX_HOSTS + 1).collect()]
    if len(hosts) > MAX_HOSTS:
        raise ValueError(f"more than {MAX_HOSTS} hosts; look at parts of the network")
    places = {host: i for i, host in enumerate(hosts)}
    values = [
        F.when(F.col(f"sd_{f}") >= 1e-9, (F.col(f) - F.col(f"mean_{f}")) / F.col(f"sd_{f}")).otherwise(0.0) for f in features
    ]
    # At most MAX_HOSTS short entries per point in time.
    rows = reliable_checkpoint(
        profile.join(stats, "host_id").groupBy(label)
        .agg(F.collect_list(F.struct("host_id", F.array(*values).alias("values"))).alias("hosts"))
    )
    size = len(hosts) * p

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for pdf in batches:
            table = _matrix(pdf, places, p)
            total += table.T @ table
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    cells = rows.mapInPandas(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.array([r["value"] for r in cells.orderBy("cell").collect()]).reshape(size, size)
    # Standardised columns have mean 0, so the products are the covariance but for a factor.
    top = np.linalg.eigh(total)[1][:, -components:]

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            table = _matrix(pdf, places, p)
            parts = ((table - table @ top @ top.T) ** 2).reshape(len(pdf), len(hosts), p).sum(axis=2)
            whole, first = parts.sum(axis=1), parts.argmax(axis=1)
            yield pd.DataFrame({
                label: pdf[label], "distance": whole, "hosts": [len(h) for h in pdf["hosts"]],
                "top_host_id": np.array(hosts)[first], "top_share": parts.max(axis=1) / np.maximum(whole, 1e-300),
            })

    found = rows.mapInPandas(distances, f"{label} string, distance double, hosts bigint, top_host_id bigint, top_share double")
    return top_anomalies(found, k, score="distance", label=label).select(
        "rank", label, "distance", "hosts", "top_host_id", "top_share"
    )
