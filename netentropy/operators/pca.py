"""Principal components of the entropy features, projection and anomaly score.

The covariance is a distributed aggregate (``covar_samp`` over every feature pair, with
partial aggregation), so only ``p (p + 1) / 2`` numbers per group leave the executors. The
``p x p`` eigenproblem is then solved per group in a vectorised pandas function over those
summary rows, or on the driver for a single fit, as MLlib does for its PCA. Projections are
uncentred dot products in plain column expressions; the score is the distance from the origin.

Signs are fixed so each component's largest-magnitude loading is positive (the earliest
feature on ties), which makes results repeatable; scores do not depend on signs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five entropies the detection reduces, in their fixed order.
PCA_FEATURES = ["out_size", "in_size", "in_src_ip", "in_src_port", "in_dst_port"]


class PcaError(ValueError):
    """The features cannot be reduced (too few rows or no variance)."""


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def covariance_summary(
    df: DataFrame, features: list[str], by: list[str] | None = None
) -> DataFrame:
    """``*by, n, c_i_j``: row count and sample covariance (divisor n-1) of each feature pair."""
    by = list(by or [])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, j in _pairs(len(features)):
        aggs.append(
            F.covar_samp(F.col(features[i]).cast("double"), F.col(features[j]).cast("double"))
            .alias(f"c_{i}_{j}")
        )
    return df.groupBy(*by).agg(*aggs)


def eigen_solver(k: int):
    """A function ``cov -> (values, vectors)``: the top ``k`` eigenvalues, descending, and
    their unit eigenvectors as rows, each signed so its largest-magnitude entry is positive
    (the earliest entry on ties).

    It is a closure over numpy only, so it ships to Python workers by value.
    """

    def solve(cov):
        import numpy

        values, vectors = numpy.linalg.eigh(cov)
        order = numpy.argsort(values)[::-1][:k]
        top = vectors[:, order].T.copy()
        for row in top:
            lead = int(numpy.argmax(numpy.abs(row)))
            if row[lead] < 0:
                row *= -1.0
        return values[order], top

    return solve


def covariance_reader(p: int):
    """A function ``summary row -> p x p`` covariance matrix from its ``c_i_j`` fields."""
    pairs = _pairs(p)

    def read(row):
        import math

        import numpy

        cov = numpy.zeros((p, p))
        for i, j in pairs:
            v = row[f"c_{i}_{j}"]
            missing = v is None or (isinstance(v, float) and math.isnan(v))
            cov[i, j] = cov[j, i] = 0.0 if missing else float(v)
        return cov

    return read


def components_schema(features: list[str], by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            *by_fields,
            T.StructField("component", T.IntegerType(), False),
            T.StructField("eigenvalue", T.DoubleType(), False),
            *[T.StructField(f, T.DoubleType(), False) for f in features],
        ]
    )


def fit_components_by(
    df: DataFrame,
    by: list[str],
    features: list[str] | None = None,
    k: int = 2,
    min_rows: int = 2,
) -> DataFrame:
    """Components of every group: ``*by, component, eigenvalue, <loadings>``.

    Groups with fewer than ``min_rows`` rows or no variance give no rows.
    """
    features = PCA_FEATURES if features is None else list(features)
    summary = covariance_summary(df, features, by).filter(F.col("n") >= min_rows)
    schema = components_schema(features, [summary.schema[c] for c in by])
    names = schema.fieldNames()
    read_cov = covariance_reader(len(features))
    eig = eigen_solver(k)
    keys = list(by)
    feats = list(features)

    def solve(batches):
        import pandas

        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                cov = read_cov(row)
                if not cov.trace() > 0:
                    continue
                values, vectors = eig(cov)
                for c in range(len(values)):
                    rec = {b: row[b] for b in keys}
                    rec["component"] = c + 1
                    rec["eigenvalue"] = float(values[c])
                    rec.update({f: float(vectors[c, i]) for i, f in enumerate(feats)})
                    out.append(rec)
            yield pandas.DataFrame(out, columns=names)

    return summary.mapInPandas(solve, schema)


def fit_components(
    df: DataFrame, features: list[str] | None = None, k: int = 2, with_count: bool = False
):
    """One fit over all rows: ``(eigenvalues, loadings)`` as small local arrays.

    Only the covariance summary (one row) reaches the driver. Raises :class:`PcaError` below
    two rows or when the total variance is zero. ``with_count`` adds the row count.
    """
    features = PCA_FEATURES if features is None else list(features)
    row = covariance_summary(df, features).collect()[0]
    if row["n"] < 2:
        raise PcaError(f"PCA needs at least 2 rows, got {row['n']}")
    cov = covariance_reader(len(features))(row.asDict())
    if not np.trace(cov) > 0:
        raise PcaError("the features have no variance, so there are no principal components")
    values, vectors = eigen_solver(k)(cov)
    return (values, vectors, int(row["n"])) if with_count else (values, vectors)


def components_frame(spark, values: np.ndarray, vectors: np.ndarray, features: list[str]):
    """The local fit as a DataFrame ``component, eigenvalue, <loadings>``."""
    rows = [
        (c + 1, float(values[c]), *[float(x) for x in vectors[c]]) for c in range(len(values))
    ]
    return spark.createDataFrame(rows, components_schema(features, []))


def _dot(features: list[str], weights) -> Column:
    expr = None
    for f, w in zip(features, weights):
        term = F.col(f).cast("double") * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr


def project(
    df: DataFrame, vectors: np.ndarray, features: list[str] | None = None
) -> DataFrame:
    """Adds ``pca_d1, pca_d2, ...``: uncentred dot products with the local loadings."""
    features = PCA_FEATURES if features is None else list(features)
    cols = [_dot(features, vectors[c]).alias(f"pca_d{c + 1}") for c in range(len(vectors))]
    return df.select("*", *cols)


def project_by(
    df: DataFrame,
    components: DataFrame,
    by: list[str],
    features: list[str] | None = None,
    k: int = 2,
) -> DataFrame:
    """Per-group projection: joins each group's loadings (one row per group) and adds
    ``pca_d1 .. pca_dk``. Groups without components are left out."""
    features = PCA_FEATURES if features is None else list(features)
    wide = components.groupBy(*by).agg(
        *[
            F.first(F.when(F.col("component") == c + 1, F.col(f)), ignorenulls=True).alias(
                f"_w{c + 1}_{f}"
            )
            for c in range(k)
            for f in features
        ]
    )
    joined = df.join(wide, on=by)
    cols = []
    for c in range(k):
        expr = None
        for f in features:
            term = F.col(f).cast("double") * F.col(f"_w{c + 1}_{f}")
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"pca_d{c + 1}"))
    return joined.select(*df.columns, *cols)


def with_score(df: DataFrame, d1: str = "pca_d1", d2: str = "pca_d2") -> DataFrame:
    """Adds ``score = sqrt(d1^2 + d2^2)``, the distance from the origin."""
    return df.withColumn(
        "score", F.sqrt(F.col(d1) * F.col(d1) + F.col(d2) * F.col(d2))
    )
