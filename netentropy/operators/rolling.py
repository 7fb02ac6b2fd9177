"""The traffic profile of the last seconds, at every second, without copying packets into windows.

The entropy of a window follows from the sum of ``n ln n`` over its values. That sum changes only
where packets enter or leave, so each value's count is followed through time once, the changes of
all values are added up per second, and running totals give every window. Time is cut into
stretches that are worked on separately; the counts just before a stretch go to it as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.functions.entropy import entropy_from_counts
from netentropy.functions.labels import time_label
from netentropy.operators.profile import FEATURE_CODES, INBOUND_FEATURES, OUTBOUND_FEATURES, PROFILE_FEATURES, value_histograms

#: Seconds in a stretch of time.
STRETCH = 3_600


def rolling_profile(df: DataFrame, host: str | Column, seconds: int = 60, ts_col: str = "ts", stretch: int = STRETCH) -> DataFrame:
    """``bucket, bytes, packets`` and the eight entropies over the last ``seconds`` seconds.

    There is a row for every second with packets; it covers that second and those before it, with
    packets or without. The order of rows doesn't matter.
    """
    counts = value_histograms(df.withColumn("second", F.unix_seconds(ts_col)), host, ["second"])
    own, gone = F.floor(F.col("second") / stretch), F.col("second") + seconds
    size = F.coalesce("bytes", F.lit(0))

    def event(number: Column, at: Column, sign: int) -> Column:
        return F.struct(number.alias("stretch"), at.alias("at"), (sign * F.col("n")).alias("n"), (sign * size).alias("bytes"))

    # In its own stretch a count comes and goes; one that is still there at its end goes on in the next.
    events = F.array(*(event(number, at, sign) for number in (own, own + 1) for at, sign in ((F.col("second"), 1), (gone, -1))))
    inside = lambda e: (e["at"] < (e["stretch"] + 1) * stretch) & ((e["stretch"] == own) | (gone > (own + 1) * stretch))
    moves = counts.select("feature", "value", F.inline(F.filter(events, inside)))

    along = Window.partitionBy("stretch", "feature", "value").orderBy("at", "n")
    after = F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    term = lambda n: F.when(n > 1, n * F.log(n)).otherwise(0.0)
    changes = moves.withColumn("after", after).withColumns({
        "term": term(F.col("after")) - term(F.col("after") - F.col("n")),
        "values": (F.col("after") > 0).cast("int") - (F.col("after") - F.col("n") > 0).cast("int"),
    })
    first = [FEATURE_CODES[next(iter(names))] for names in (OUTBOUND_FEATURES, INBOUND_FEATURES)]
    feature = F.col("feature")
    sums = {"bytes": F.sum("bytes"), "out_packets": F.sum(F.when(feature == first[0], F.col("n"))),
            "in_packets": F.sum(F.when(feature == first[1], F.col("n")))}
    for name in PROFILE_FEATURES:
        sums |= {f"{c}_{name}": F.sum(F.when(feature == FEATURE_CODES[name], F.col(c))) for c in ("term", "values")}
    by_second = changes.groupBy("stretch", "at").agg(
        F.max(F.col("n") > 0).alias("arrived"), *(F.coalesce(c, F.lit(0)).alias(name) for name, c in sums.items())
    )
    upto = Window.partitionBy("stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = by_second.select("stretch", "at", "arrived", *(F.sum(name).over(upto).alias(name) for name in sums)).filter(
        F.col("arrived") & (F.col("at") >= F.col("stretch") * stretch)
    )
    return totals.select(
        time_label(F.timestamp_seconds("at")).alias("bucket"), F.col("bytes").cast("bigint").alias("bytes"),
        (F.col("out_packets") + F.col("in_packets")).alias("packets"),
        *(
            entropy_from_counts(
                F.col("out_packets" if name in OUTBOUND_FEATURES else "in_packets"), F.col(f"term_{name}"), F.col(f"values_{name}")
            ).alias(name)
            for name in PROFILE_FEATURES
        ),
    )
