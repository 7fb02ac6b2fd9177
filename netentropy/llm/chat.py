r"""Conversations as training examples, one per assistant turn, with only its reply trainable.

A turn is written as ``<|role|>``, a line feed, the text, ``</s>`` and a line feed. Inside roles
and texts a backslash is put before every backslash and into every string that could pass for a
control string (``<|``, ``|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``), so nobody can write a
turn mark by typing it, and ``unescape`` gives back exactly what was there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>\n"
_CONTROL = r"\\|(?<=<)(?=\||/?s>)|(?<=\|)(?=>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """Every turn written out: ``conv_id, turn_no, segment, context_chars, loss_from, loss_chars``.

    A row with ``loss_chars`` is the training example of that assistant turn: its context is the
    segments of all earlier turns, ``context_chars`` characters in all, and of its own segment
    only ``loss_chars`` characters from position ``loss_from`` (the first is 1) count in the
    loss. Other turns have null there. Examples thus share their contexts, and a conversation of
    n turns takes n rows; ``with_context`` writes the contexts out.

    Turns are ordered by ``turn``, then role and text, nulls first, and numbered from 1; repeated
    rows are repeated turns. A null role or text is empty. Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit("<|"), escape("role"), F.lit("|>\n"))
    trained = F.col("role") == "assistant"
    return (
        turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
        .withColumns({"head": head, "body": escape("text")})
        .withColumn("segment", F.concat("head", "body", F.lit(END)))
        .select(
            "conv_id",
            F.row_number().over(order).alias("turn_no"),
            "segment",
            F.coalesce(F.sum(F.length("segment").cast("bigint")).over(earlier), F.lit(0)).alias("context_chars"),
            F.when(trained, F.length("head") + 1).alias("loss_from"),
            F.when(trained, F.length("body")).alias("loss_chars"),
        )
    )


def _written_out(segments: DataFrame) -> DataFrame:
    """``segments`` with the ``context`` and ``reply`` of each example; other turns have null there."""
    earlier = Window.partitionBy("conv_id").orderBy("turn_no").rowsBetween(Window.unboundedPreceding, -1)
    trained = F.col("loss_chars").isNotNull()
    return segments.withColumn("before", F.array_join(F.collect_list("segment").over(earlier), "")).select(
        "conv_id", "turn_no", "segment",
        F.when(trained, F.concat("before", F.expr("substring(segment, 1, loss_from - 1)"))).alias("context"),
        F.when(trained, F.expr("substring(segment, loss_from)")).alias("reply"),
    )


def with_context(segments: DataFrame) -> DataFrame:
    """``conv_id, turn_no, context, reply``: each example with its whole context written out."""
    return _written_out(segments).filter("reply IS NOT NULL").drop("segment")


def read_back(segments: DataFrame) -> DataFrame:
    """What the examples of formatted conversations hold, one row per conversation.

    Every example is written out with its whole context. ``turns_sha256`` covers role, line feed,
    text and line feed of all turns as parsed from the last example, which has all turns up to its
    reply, and from the segments of the turns after it. ``loss_sha256`` covers the replies of all
    examples, both unescaped. ``formatted_chars`` is the length of all examples together.
    """
    replied = F.col("reply").isNotNull()
    example = F.struct("turn_no", F.concat("context", "reply").alias("text"))
    whole = _written_out(segments).groupBy("conv_id").agg(
        F.max_by(example, F.when(replied, F.col("turn_no"))).alias("last"),
        F.sort_array(F.collect_list(F.when(replied, F.struct("turn_no", "reply")))).alias("replies"),
        F.sort_array(F.collect_list(F.when(~replied, F.struct("turn_no", "segment")))).alias("others"),
        F.coalesce(F.sum(F.length("context").cast("bigint") + F.length("reply")), F.lit(0)).alias("formatted_chars"),
    )
    after = F.filter("others", lambda t: t["turn_no"] > F.coalesce("last.turn_no", F.lit(0)))
    reply = lambda r: unescape(r["reply"].substr(F.lit(1), F.length(r["reply"]) - len(END)))
    turn = r"(?s)^<\|(.*?)\|>\n(.*)$"
    part = lambda t, k: unescape(F.regexp_extract(t, turn, k))
    return whole.select(
        "conv_id",
        F.concat(F.coalesce("last.text", F.lit("")), F.array_join(F.transform(after, lambda t: t["segment"]), "")).alias("transcript"),
        F.array_join(F.transform("replies", reply), "").alias("loss"),
        "formatted_chars",
    ).withColumn("turns", F.split("transcript", END, -1)).select(
        "conv_id",
        (F.size("turns") - 1).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(
            F.slice("turns", F.lit(1), F.size("turns") - 1),
            lambda t: F.concat(part(t, 1), F.lit("\n"), part(t, 2), F.lit("\n")),
        ), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
