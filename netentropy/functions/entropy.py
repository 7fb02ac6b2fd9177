"""Shannon entropy from per-value counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entropy_from_counts(total: Column, sum_n_ln_n: Column, distinct: Column) -> Column:
    """Natural-log Shannon entropy ``-sum (n/N) ln(n/N)`` from three mergeable aggregates.

    ``total`` is ``N = sum n``, ``sum_n_ln_n`` is ``sum n ln n`` and ``distinct`` the number of
    distinct values. The closed form ``ln N - sum(n ln n) / N`` lets the sum be computed with
    partial aggregation instead of a second pass over the counts. The result is exactly 0.0
    when ``N = 0`` or there is one distinct value, and is clamped to ``[0, ln(distinct)]`` so
    rounding never leaves the mathematical range.
    """
    n = total.cast("double")
    raw = F.log(n) - sum_n_ln_n / n
    bounded = F.least(F.greatest(raw, F.lit(0.0)), F.log(distinct.cast("double")))
    return F.when((total <= 0) | (distinct <= 1), F.lit(0.0)).otherwise(bounded)
