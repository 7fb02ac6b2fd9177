"""A hash tree over a table, with which every row can be checked against one short root.

Each row is a leaf. The leaves of a part of the table (a language, say) are in order, and every
``FAN`` neighbours make a node, level by level, until one is left; the parts' last nodes make the
root in the same way. Leaves are cut into blocks that fill whole levels. The few nodes above the
blocks are made first, and each block then gets those that its leaves need. That way one task
finishes the lower levels of a block, puts the proofs of its rows together and follows them up.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netentropy.operators.ranking import global_rank
from netentropy.session import reliable_checkpoint

FAN = 8


def row_digest(*fields: Column) -> Column:
    """SHA-256 over all fields: ``-`` for null, else its UTF-8 length, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves: list[str], least: int) -> list[list[str]]:
    """All levels from the leaves up: ``least`` levels above them and more until one node is left."""
    levels = [leaves]
    while len(levels) <= least or len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds each row's ``place`` in its part, and ``size``, the number of rows of that part.

    Rows are dealt by ranges of part and order, so a part with most of the rows is spread out. What
    stands before a range follows from one count per range and part.
    """
    order = [F.col(c).asc_nulls_first() for c in ("part", "doc_id", "leaf", "found")]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written, as a range shuffle that runs again may put its bounds elsewhere.
    laid = reliable_checkpoint(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumns(
        {"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
    ))
    counts = laid.groupBy("part", "range").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    whole = Window.partitionBy("part")
    before = F.sum("n").over(whole.orderBy("range")) - F.col("n")
    offsets = counts.select("part", "range", (before - F.col("first")).alias("offset"), F.sum("n").over(whole).alias("size"))
    return laid.join(reliable_checkpoint(offsets), ["part", "range"]).select(
        "part", "doc_id", "leaf", "found", (F.col("at") + F.col("offset")).alias("place"), "size"
    )


def _above(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """From ``part, place, size, node`` to each part's top node, and the runs above each node.

    ``size`` is the number of nodes of the part, ``most`` at most. The first table is ``part, node``;
    the second has ``part, place, level, own, run``, where ``run`` holds the neighbours that are
    hashed together at that level and ``own`` says which of them is the node's ancestor.
    """
    starts, level, width, runs = nodes.select("part", "place", "size"), 0, 1, []
    while most > 1:
        grouped = reliable_checkpoint(
            nodes.filter("size > 1").groupBy("part", "size", F.floor(F.col("place") / FAN).alias("run_no"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "node"))).getField("node").alias("run"))
        )
        own = F.floor(F.col("place") / width)
        runs.append(
            starts.withColumns({"run_no": F.floor(F.col("place") / (width * FAN)), "own": F.pmod(own, F.lit(FAN)).cast("int")})
            .join(grouped.select("part", "run_no", "run"), ["part", "run_no"])
            .select("part", "place", F.lit(level).alias("level"), "own", "run")
        )
        made = grouped.select(
            "part", F.col("run_no").alias("place"), F.ceil(F.col("size") / FAN).alias("size"),
            F.sha2(F.array_join("run", ""), 256).alias("node"),
        )
        nodes = made.union(nodes.filter("size = 1").select("part", "place", "size", "node"))
        level, width, most = level + 1, width * FAN, -(-most // FAN)
    none = starts.limit(0).select(
        "part", "place", F.lit(0).alias("level"), F.lit(0).alias("own"), F.array(F.lit("")).alias("run")
    )
    return nodes.select("part", "node"), reduce(DataFrame.union, runs, none)


def _finish_block(block_levels: int):
    """Proofs and folded roots of a block's rows, from its leaves and the nodes above it."""

    def finish(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves, above = leaves.sort_values("place"), outer.iloc[0]
        levels = levels_of(leaves["leaf"].tolist(), block_levels if above["blocks"] > 1 else 0)[:-1]
        upper = [("".join(run[:own]), "".join(run[own + 1 :])) for own, run in zip(above["owns"], above["runs"])]
        shared = "".join(left + right for left, right in upper)
        proofs, folded = [], []
        for at, node in enumerate(leaves["found"]):
            siblings = []
            for level in levels:
                first = at // FAN * FAN
                siblings.append(("".join(level[first:at]), "".join(level[at + 1 : first + FAN])))
                at //= FAN
            proofs.append(_hash("".join(left + right for left, right in siblings) + shared))
            for left, right in siblings + upper:
                node = _hash(left + node + right)
            folded.append(node)
        return pd.DataFrame({
            "doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == above["root"] for f in folded],
        })

    return finish


def verify_rows(
    rows: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), part: str = "lang",
    found: dict[str, str] | None = None, block_levels: int = 4,
) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    The tree covers ``fields`` as recorded. ``found`` names, for fields that may have changed since,
    the column with the present value; a row is ``verified`` if its present fields lead to the
    ``root`` along the recorded neighbours. ``subroot`` is the top node of the row's ``part``, and
    ``proof_sha256`` the hash of all neighbours on the way from the leaf to the root.

    Leaves of a part stand in the order of ``doc_id``, null first, and rows with one id in that of
    their hashes. Parts stand in the order of their bytes, null first. Repeated rows are leaves of
    their own. An empty table has no root and gives no rows. Other columns are ignored.

    A block has ``block_levels`` levels of nodes, and up to ``FAN ** block_levels`` rows.
    """
    present = [F.col((found or {}).get(f, f)) for f in fields]
    leaves = reliable_checkpoint(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        row_digest(*(F.col(f) for f in fields)).alias("leaf"), row_digest(*present).alias("found"),
    ))
    width = FAN**block_levels
    placed = _numbered(leaves).withColumn("block", F.floor(F.col("place") / width))

    def top(block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        nodes = levels_of(block.sort_values("place")["leaf"].tolist(), block_levels if size > width else 0)
        return pd.DataFrame({
            "part": block["part"].iloc[:1], "place": block["block"].iloc[:1], "size": -(-size // width), "node": nodes[-1][0]
        })

    tops = reliable_checkpoint(placed.select("part", "block", "place", "size", "leaf").groupBy("part", "block").applyInPandas(
        top, "part string, place bigint, size bigint, node string"
    ))
    subroots, inner = _above(tops, tops.agg(F.max("size")).first()[0] or 0)
    subroots = reliable_checkpoint(subroots)
    n_parts = subroots.count()
    ranked = reliable_checkpoint(global_rank(subroots, [F.col("part").asc()]))
    parts = ranked.select(F.lit("").alias("part"), (F.col("rank") - 1).alias("place"), F.lit(n_parts).cast("bigint").alias("size"), "node")
    root, outer = _above(parts, n_parts)
    top_node = root.first()
    outer = outer.join(ranked.select((F.col("rank") - 1).alias("place"), F.col("part").alias("name")), "place")
    blocks = tops.select("part", F.col("place").alias("block"), F.col("size").alias("blocks"))
    ways = inner.select("part", F.col("place").alias("block"), F.lit(0).alias("tree"), "level", "own", "run").union(
        blocks.join(outer.select(F.col("name").alias("part"), "level", "own", "run"), "part")
        .select("part", "block", F.lit(1).alias("tree"), "level", "own", "run")
    )
    gathered = ways.groupBy("part", "block").agg(F.sort_array(F.collect_list(F.struct("tree", "level", "own", "run"))).alias("way"))
    above = (
        blocks.join(gathered, ["part", "block"], "left")
        .join(subroots.withColumnRenamed("node", "subroot"), "part")
        .select(
            "part", "block", "blocks", "subroot", F.lit(top_node["node"] if top_node else "").alias("root"), F.coalesce("way.own", F.array().cast("array<int>")).alias("owns"),
            F.coalesce("way.run", F.array().cast("array<array<string>>")).alias("runs"),
        )
    )
    # As text, because pandas would turn ids beside a null into floating point.
    texts = placed.select("part", "block", "place", F.col("doc_id").cast("string").alias("doc_id"), "leaf", "found")
    checked = texts.groupBy("part", "block").cogroup(above.groupBy("part", "block")).applyInPandas(
        _finish_block(block_levels),
        "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
    return checked.withColumn("doc_id", F.col("doc_id").cast("bigint"))
