"""Near-duplicate documents by circulant MinHash with exact confirmation.

A document is the set of its distinct word shingles, lower-cased over A-Z. Two fixed
permutations make its whole signature: the first scatters the shingles over the 32-bit ring,
the second ranks them, and coordinate k is the smallest rank after shifting the ring by k. Bands
of coordinates bring similar documents together, and every link is confirmed on full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.graph import connected_components
from netentropy.llm.tokens import identified, mix, pieces, shingles, words
from netentropy.session import reliable_checkpoint

#: Coordinates in a band.
ROWS = 6
#: Largest chance that no band brings together two documents just at the threshold.
MISS = 1e-5
#: Shingles that one comparing task holds at once, about.
BLOCK_SHINGLES = 1_000_000


def bands_for(percent: int, rows: int = ROWS, miss: float = MISS) -> int:
    """How many bands keep the chance of missing a pair at the threshold below ``miss``."""
    together = min((percent / 100) ** rows, 1 - 1e-9)
    return math.ceil(math.log(miss) / math.log(1 - together))


def _rank(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """The second permutation: a bijective scramble of 32-bit values, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=spare)
    return np.bitwise_xor(x, spare, out=x)


def signature(runs: np.ndarray, size: int) -> np.ndarray:
    """``size`` circulant MinHash coordinates of a set of 64-bit shingle hashes."""
    # The hashes are scrambled already, so cutting them to 32 bits applies the first permutation.
    ring = (runs >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(1, size + 1, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(ring), 2048):
        shifted = ring[None, k : k + 2048] - shifts
        np.minimum(least, _rank(shifted, np.empty_like(shifted)).min(axis=1), out=least)
    return least


def band_keys(coordinates: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates, different between bands."""
    table = coordinates.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(table) + 1, dtype=np.uint64)
    for column in table.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signatures(shingle_words: int, bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for _, data, bounds in pieces(batch.column(1)):
                hashes, _, at = words(data, bounds, lower=True)
                for i, j in zip(at[:-1], at[1:]):
                    runs = shingles(hashes[i:j], shingle_words)
                    sizes.append(len(runs))
                    digests.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None)
                    keys.append(band_keys(signature(runs, bands * ROWS)) if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return sign


def components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links of at least ``percent`` similarity lead to.

    Every set is compared once with all that are not reached yet, so no pairs are kept.
    """
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = np.split(flat, ends[:-1])
    marked = np.zeros(flat.max() + 1, bool)
    root = np.arange(len(sets))
    rest = np.arange(len(sets))
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        tokens = np.concatenate([own[i] for i in rest]) if len(rest) else flat[:0]
        while queue and len(rest):
            x = queue.pop()
            marked[own[x]] = True
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            shared = np.add.reduceat(marked[tokens], starts, dtype=np.int64)
            marked[own[x]] = False
            linked = 100 * shared >= percent * (sizes[x] + sizes[rest] - shared)
            if linked.any():
                root[rest[linked]] = first
                queue.extend(rest[linked])
                tokens = tokens[np.repeat(~linked, sizes[rest])]
                rest = rest[~linked]
    return root


def _confirmed(shingle_words: int, percent: int):
    def link(ids: list[int], texts: list) -> tuple[np.ndarray, np.ndarray]:
        sets = []
        for _, data, bounds in pieces(pa.array(texts, pa.large_string())):
            hashes, _, at = words(data, bounds, lower=True)
            sets += [shingles(hashes[i:j], shingle_words) for i, j in zip(at[:-1], at[1:])]
        ids = np.array(ids, np.int64)
        root = components(sets, percent)
        linked = root != np.arange(len(ids))
        return ids[linked], ids[root[linked]]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []
        for batch in batches:
            found = []
            for now, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    if len(ids) > 1:
                        found.append(link(ids, texts))
                    key, ids, texts = now, [], []
                ids.append(doc)
                texts.append(text)
            yield from _links(found)
        if len(ids) > 1:
            yield from _links([link(ids, texts)])

    return confirm


def _links(found: list) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle sets.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks the
    documents that are their own. A text with fewer than ``shingle_words`` words is one shingle.
    A null text, and one without words, has no shingles and is linked with nothing. Other
    columns of ``docs`` are ignored; ``doc_id`` must be unique and not null.

    Documents with equal sets are one from the start, so thousands of copies cost one
    signature. What bands bring together becomes a family; a family too large for one task is
    compared in pairs of blocks, which keeps memory bounded and all links found.
    """
    texts = identified(docs)
    signed = reliable_checkpoint(texts.mapInArrow(
        _signatures(shingle_words, bands_for(percent)),
        "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
    ))
    # Written first, so that both sides of the join are plain shuffles and a hot key can be split.
    sets = reliable_checkpoint(
        signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    alike = signed.select("doc_id", "n_shingles", "digest").join(sets, "digest", "left").drop("digest")
    alike = reliable_checkpoint(alike)

    firsts = alike.filter("doc_id = first_id").select("doc_id")
    rows = signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("key"))
    buckets = reliable_checkpoint(
        rows.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("doc_id").alias("n")).filter("n > 1")
    )
    families = connected_components(rows.join(buckets, "key").select("doc_id", "hub").filter("doc_id <> hub"))

    sized = reliable_checkpoint(
        families.toDF("doc_id", "family").join(alike.select("doc_id", "n_shingles"), "doc_id")
    )
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    placed = sized.join(blocks, "family").select(
        "doc_id", "family", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
    )
    group = F.concat_ws("-", "family", F.least("own", "other"), F.greatest("own", "other"))
    # A shuffle join at every size: the members of families grow with the documents.
    compared = (
        texts.hint("merge").join(placed, "doc_id").select(group.alias("group"), "doc_id", "text")
        .repartition("group").sortWithinPartitions("group", "doc_id")
    )
    links = compared.mapInArrow(_confirmed(shingle_words, percent), "a bigint, b bigint")
    found = connected_components(links).toDF("first_id", "component_id")
    return alike.join(found, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
