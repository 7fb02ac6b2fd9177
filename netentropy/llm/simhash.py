"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A tree node holds a vantage point and a radius. Fingerprints no farther from the point than the
radius go to the near side, the others to the far side. By the triangle inequality, a fingerprint
within ``reach`` of something on the near side is at most ``reach`` beyond the radius, so only
those near the boundary go to both sides and every close pair meets in some leaf. The upper tree,
grown from a sample, deals all fingerprints over tasks; each task goes on with a tree of its own
down to leaves in which all are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.graph import connected_components
from netentropy.llm.tokens import identified, mix
from netentropy.session import reliable_checkpoint

#: Fingerprints that one task takes, about, and that are compared with each other in a leaf.
TASK_PRINTS = 8_192
LEAF = 1_024
#: Fingerprints from which the upper tree is grown, about, and the fewest of them in a node.
SAMPLE = 1 << 16
LEAST_SAMPLE = 32
#: Vantage points tried for a node; a side may keep at most this part of it.
TRIES = 6
MOST = 0.9
_SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bits that are set in over half of the hashes of all word shingles, repeats included."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[size - 1 :][at : at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], _SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def _distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point).astype(np.int16)


def choose_split(prints: np.ndarray, seed: int, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius whose larger side is smallest; None if none parts them well."""
    sample = prints[:: max(1, len(prints) // 4096)]
    best = (MOST * len(sample), None)
    for point in mix(np.arange(1, TRIES + 1, dtype=np.uint64) + np.uint64(seed * TRIES)):
        upto = np.cumsum(np.bincount(_distances(sample, point), minlength=65 + reach))
        larger = np.maximum(upto[reach:], len(sample) - upto[: len(upto) - reach])
        radius = int(np.argmin(larger))
        best = min(best, (larger[radius], (point, radius)), key=lambda x: x[0])
    return best[1]


def grow_tree(prints: np.ndarray, size: float, reach: int, node: int = 1) -> dict[int, tuple[np.uint64, int]]:
    """Splits by node number (the sides of node n are 2n and 2n + 1) until nodes have ``size`` prints."""
    if len(prints) <= size or node >= 1 << 40 or (split := choose_split(prints, node, reach)) is None:
        return {}
    away = _distances(prints, split[0]) - split[1]
    near, far = prints[away <= reach], prints[away > 0]
    return {node: split} | grow_tree(near, size, reach, 2 * node) | grow_tree(far, size, reach, 2 * node + 1)


def place(tree: dict, prints: np.ndarray, reach: int, top: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf below the node ``top`` that has prints, with their rows."""
    open_ = [(top, np.arange(len(prints)))]
    while open_:
        node, rows = open_.pop()
        if not len(rows):
            continue
        if node not in tree:
            yield node, rows
            continue
        point, radius = tree[node]
        away = _distances(prints[rows], point) - radius
        open_ += [(2 * node, rows[away <= reach]), (2 * node + 1, rows[away > 0])]


def _by_midpoints(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within two bits, for prints so close together that no vantage point parts them.

    Two prints differ in two bits at most exactly if some value is at most one bit from both.
    """
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    slices = -(-len(prints) // 50_000)
    for part in range(slices):
        keys, owners = [], []
        for flip in flips:
            key = prints ^ flip
            own = np.flatnonzero(mix(key) % np.uint64(slices) == part)
            keys.append(key[own])
            owners.append(own)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        same = np.flatnonzero(key[1:] == key[:-1])
        yield owner[same], owner[same + 1]


def _by_comparing(prints: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(prints), LEAF):
        one = prints[at : at + LEAF]
        for to in range(at, len(prints), LEAF):
            a, b = np.nonzero(np.bitwise_count(one[:, None] ^ prints[None, to : to + LEAF]) <= reach)
            ahead = a + at < b + to
            yield a[ahead] + at, b[ahead] + to


def _join(lowest: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of linked rows; every row points straight to the first of its group."""
    while len(a):
        x, y = lowest[a], lowest[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(lowest, np.maximum(x, y), np.minimum(x, y))
        while (lowest[lowest] != lowest).any():
            lowest[:] = lowest[lowest]


def close_links(prints: np.ndarray, reach: int, node: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs ``(a, b)`` that connect all prints within ``reach`` bits; no row is ``a`` twice.

    ``node`` is the node of the upper tree that holds the prints; their own tree starts there.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    for _, rows in place(grow_tree(prints, LEAF, reach, node), prints, reach, node):
        near, lowest = prints[rows], np.arange(len(rows))
        for a, b in _by_midpoints(near) if reach == 2 and len(rows) > 8 * LEAF else _by_comparing(near, reach):
            _join(lowest, a, b)
        linked = np.flatnonzero(lowest != np.arange(len(rows)))
        found.append((rows[linked], rows[lowest[linked]]))
    lowest = np.arange(len(prints))
    _join(lowest, *(np.concatenate(x) for x in zip(*found)))
    linked = np.flatnonzero(lowest != np.arange(len(prints)))
    return linked, lowest[linked]


def _fingerprints(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return sign


def _deal(tree, reach: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, rows in place(tree.value, batch.column(0).to_numpy().view(np.uint64), reach):
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), node)), *(c.take(rows) for c in batch.columns)], ["node", "print", "first_id"]
                )

    return deal


def _search(reach: int):
    """Links within each node; a task gets its nodes one after another."""

    def links(node: int, parts: list) -> pa.RecordBatch:
        prints, ids = (np.concatenate(x) for x in zip(*parts))
        a, b = close_links(prints.view(np.uint64), reach, node)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            nodes, prints, ids = (c.to_numpy() for c in batch.columns)
            for rows in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(nodes)) + 1):
                if not len(rows):
                    continue
                if nodes[rows[0]] != now and parts:
                    yield links(now, parts)
                    parts = []
                now = int(nodes[rows[0]])
                parts.append((prints[rows], ids[rows]))
        if parts:
            yield links(now, parts)

    return search


def similar_fingerprints(docs: DataFrame, shingle_words: int = 5, reach: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    A text is its words with A-Z as a-z, and its fingerprint (16 hex digits) has the bits that are
    set in over half of the XXH64 hashes of its word shingles. With fewer words than
    ``shingle_words``, all of them are one shingle; a null text and one without words has 0.
    Documents are linked when at most ``reach`` bits differ, those with 0 like any other, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.

    Rows without an id are left out. Rows with one id are documents of their own, so each comes
    back. Other columns are ignored.

    Documents with equal fingerprints count as one from the start. What no vantage point can part is
    a ball of a few bits: it is linked through the values between its members, not pair by pair.
    """
    spark = docs.sparkSession
    texts = identified(docs).withColumn("text", F.col("text").cast("binary"))
    signed = reliable_checkpoint(texts.mapInArrow(_fingerprints(shingle_words), "doc_id bigint, print bigint"))
    # Written first, so that the join below is a plain shuffle and a hot fingerprint can be split.
    prints = reliable_checkpoint(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    n = prints.count()
    share = min(1.0, SAMPLE / max(n, 1))
    chosen = prints.filter(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30))).select("print").toArrow()
    sample = np.sort(chosen.column("print").to_numpy().view(np.uint64))
    tree = spark.sparkContext.broadcast(grow_tree(sample, max(TASK_PRINTS * share, LEAST_SAMPLE), reach))
    dealt = prints.select("print", "first_id").mapInArrow(_deal(tree, reach), "node bigint, print bigint, first_id bigint")
    links = (
        dealt.repartition(len(tree.value) + 1, "node").sortWithinPartitions("node")
        .mapInArrow(_search(reach), "a bigint, b bigint")
    )
    groups = connected_components(links).toDF("first_id", "component_id")
    joined = reliable_checkpoint(prints.join(groups, "first_id", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id")
    ))
    return signed.join(joined, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
