"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id, the component being its smallest id.

    ``links`` has two id columns. Each round turns every neighbourhood into a star around its
    smallest member, first over larger neighbours, then over smaller ones, until nothing
    changes; the number of rounds grows with the logarithm of a component's width. A node with
    very many links is only ever aggregated or joined, never gathered, and each round is
    written to the shared checkpoint folder, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = reliable_checkpoint(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter("u <> v").distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        near = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.filter("v > u").join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = reliable_checkpoint(smaller.union(near).filter("u <> v").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
