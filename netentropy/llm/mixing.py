"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.session import reliable_checkpoint

#: Slices of the sampling order; only one slice of each source is ever sorted.
SLICES = 65_536
#: How far a document's worth can lie above or below the mean of its source.
SPREAD = 16.0


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources by name, null last, weigh ``weights`` in turn and share ``share`` times all words. A
    target stops at ``most`` times its source's size, and the rest is shared by weight among the
    others until none is above. With sources in order of size for their weight, those that stop
    come first, so running sums find the final share in one pass over this small table.
    """
    numbered = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    choices = F.array(*(F.lit(float(w)) for w in weights))
    weighed = numbered.withColumns({
        "weight": F.get(choices, F.col("place") % len(weights)),
        "top": F.col("source_size") * float(most),
    })
    order = Window.orderBy(F.col("top") / F.col("weight"), "place")
    everyone = Window.partitionBy()
    levels = weighed.withColumns({
        "before": F.coalesce(F.sum("top").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open_weight": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        "whole": F.sum("source_size").over(everyone) * float(share),
    }).withColumn("level", (F.col("whole") - F.col("before")) / F.col("open_weight"))
    ratio = F.col("top") / F.col("weight")
    first_open = F.min_by("level", F.when(ratio > F.col("level"), F.struct(ratio, "place")))
    return levels.withColumn("final", first_open.over(everyone)).select(
        "source", "source_size",
        F.coalesce(F.least("top", F.col("final") * F.col("weight")), "top").alias("target"),
    )


def _taken() -> Column:
    """Whether one of its source's rounds takes a document."""
    at = F.struct("slice", "place", "row_no")

    def takes(r: Column) -> Column:
        return (F.col("size") <= r["gap"]) & (r["after"].isNull() | (at > r["after"])) & (r["last"].isNull() | (at <= r["last"]))

    return F.coalesce(F.exists("rounds", takes), F.lit(False))


def _round(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """``source, gap, after, last, rest``: how far each source's order goes until a document doesn't fit.

    Only documents behind ``after`` that are no larger than the ``gap`` count. ``last`` is null
    where all of them fit, and ``rest`` is what then stays of the gap.
    """
    at = F.struct("slice", "place", "row_no")
    rows = ranked.join(gaps, F.col("name").eqNullSafe(F.col("source"))).filter(
        (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("after").isNull() | (at > F.col("after")))
    )
    # The slice in which a source's words pass the gap, then the place within it.
    slices = rows.groupBy("source", "gap", "after", "slice").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    passed = F.when(F.col("upto") > F.col("gap"), F.struct("slice", (F.col("upto") - F.col("words")).alias("before")))
    reached = reliable_checkpoint(
        slices.withColumn("upto", upto).groupBy("source", "gap", "after").agg(F.min(passed).alias("cut"), F.max("upto").alias("words"))
    )
    cuts = reached.filter("cut IS NOT NULL").select(F.col("source").alias("cut_source"), "cut.slice", "cut.before")
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place", "row_no"))
    inside = (
        rows.join(cuts.withColumnRenamed("slice", "cut_slice"), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("slice") == F.col("cut_slice")))
        .withColumn("running", running).filter("running <= gap")
        .groupBy(F.col("source").alias("inner_source")).agg(F.max(at).alias("inner_last"), F.max("running").alias("running"))
    )
    slice_start = F.struct(F.col("cut.slice").alias("slice"), F.lit(-1.0).alias("place"), F.lit(-1).cast("bigint").alias("row_no"))
    return reliable_checkpoint(
        reached.join(inside, F.col("source").eqNullSafe(F.col("inner_source")), "left").select(
            "source", "gap", "after",
            F.when(F.col("cut").isNotNull(), F.coalesce("inner_last", slice_start)).alias("last"),
            (F.col("gap") - F.when(F.col("cut").isNull(), F.col("words")).otherwise(F.coalesce("running", "cut.before"))).alias("rest"),
        )
    )


def mix_sources(
    docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2, seed: int = 11,
    drawn_by: str = "doc_id", worth: Column | None = None,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``.

    ``size`` is the number of words (a null text has none), ``target`` the words wanted from the
    document's source, and ``taken`` is ``copies * size``. The whole part of ``target / source_size``
    is certain: every document of the source gets so many copies. For the rest, documents come in
    order of ``u / (1 - u)`` over ``p / (1 - p)``, where ``u`` is a random number fixed by the
    document's ``drawn_by`` and ``p`` its chance of one more copy. Each is taken if it still fits
    the words wanted from its source and passed over if not; at the end, one more is taken if
    that comes closer. The same rows and ``seed`` always give the same mix. A document without
    words is in no source's way: its copies take nothing. A null source is a source of its own.

    The odds ``p / (1 - p)`` are in proportion to ``worth``, a number for each row of ``docs`` such as
    its quality, relative to the mean of its source. Without it, the number of words counts, as long
    texts are scarce. A worth far from the mean counts as ``SPREAD`` times as much or as little, and
    one that is missing or negative as the mean.

    The order of a source is cut into slices: a source with most of the documents is summed slice by
    slice, and only the slice that holds the cut is sorted. Every document that doesn't fit starts a
    new round on the later ones that do.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    u = (F.pmod(F.xxhash64(drawn_by, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    value = F.nanvl((words if worth is None else worth).cast("double"), F.lit(None).cast("double"))
    sized = reliable_checkpoint(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), words.cast("bigint").alias("size"),
        F.when(value >= 0, value).alias("worth"), u.alias("u"), F.monotonically_increasing_id().alias("row_no"),
    ))
    sources = reliable_checkpoint(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg("worth").alias("mean_worth")
    ))
    targets = source_targets(sources.drop("mean_worth"), share, weights, most).withColumnRenamed("source", "name")
    means = sources.select(F.col("source").alias("valued"), "mean_worth")
    targets = targets.join(means, F.col("name").eqNullSafe(F.col("valued"))).drop("valued")
    due = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    relative = F.coalesce(F.try_divide("worth", "mean_worth"), F.lit(1.0))
    drawn = F.col("u") / (1 - F.col("u")) / F.greatest(F.least(relative, F.lit(SPREAD)), F.lit(1 / SPREAD))
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.floor(due))
        .withColumn("place", drawn / (1 + drawn))
        .withColumn("slice", F.floor(F.col("place") * SLICES))
    )
    ranked = reliable_checkpoint(ranked.select(
        "doc_id", "row_no", "name", "size", "source_size", "target", "copies", "place", "slice",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("wanted"),
    ))
    at = F.struct("slice", "place", "row_no")
    gaps = ranked.groupBy(F.col("name").alias("source")).agg(
        F.max("wanted").cast("double").alias("gap"), F.max(F.when(F.lit(False), at)).alias("after")
    )
    rounds = _round(ranked, gaps)
    newest = rounds
    while not (blocked := newest.filter("last IS NOT NULL AND rest >= 1")).isEmpty():
        newest = _round(ranked, blocked.select("source", F.col("rest").alias("gap"), F.col("last").alias("after")))
        rounds = rounds.union(newest)
    plan = reliable_checkpoint(rounds.groupBy("source").agg(
        F.collect_list(F.struct("gap", "after", "last")).alias("rounds"), F.min("rest").alias("rest")
    ))
    # A source whose documents are all larger than what is wanted has no round.
    plan = reliable_checkpoint(
        gaps.select(F.col("source").alias("name"), "gap").join(plan, F.col("name").eqNullSafe(F.col("source")), "left")
        .select(F.col("name").alias("source"), "rounds", F.coalesce("rest", "gap").alias("rest"))
    )
    same = F.col("name").eqNullSafe(F.col("source"))
    fillers = (
        ranked.join(plan, same).filter(~_taken() & (F.col("size") > 0) & (F.col("size") < 2 * F.col("rest")))
        .groupBy(F.col("name").alias("filled"))
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("rest")), "place", "row_no")).alias("best"))
        .select("filled", F.col("best.row_no").alias("filler"))
    )
    plan = reliable_checkpoint(plan.join(fillers, F.col("source").eqNullSafe(F.col("filled")), "left").drop("filled"))
    extra = _taken() | F.coalesce(F.col("row_no") == F.col("filler"), F.lit(False))
    return ranked.join(plan, same, "left").withColumn("copies", F.col("copies") + extra.cast("bigint")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
