import random
import re

import numpy as np
import pytest
import xxhash

from netentropy.llm import simhash
from netentropy.llm.jobs import fingerprinted_documents
from netentropy.llm.simhash import close_links, similar_fingerprints
from netentropy.sources.tables import read_table


def print_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    n = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(prints))]


def brute_force(rows, size):
    rows = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    prints = [print_of(text, size) for _, text in rows]
    return sorted((doc, f"{p:016x}", rows[g][0]) for (doc, _), p, g in zip(rows, prints, groups(prints)))


def got(df):
    return sorted(tuple(r) for r in df.select("doc_id", "fingerprint", "component_id").collect())


def near_prints(rng, n):
    """Chains of prints one or two bits apart, among unrelated ones."""
    prints = [rng.getrandbits(64) for _ in range(n // 2)]
    while len(prints) < n:
        prints.append(rng.choice(prints[-20:]) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    return list(dict.fromkeys(prints))


@pytest.mark.parametrize("leaf", [4, 50, 1000])
def test_trees_link_what_comparing_all_pairs_links(monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    prints = near_prints(random.Random(leaf), 900)
    a, b = close_links(np.array(prints, np.uint64), 2)
    lowest = np.arange(len(prints))
    lowest[a] = b
    assert lowest.tolist() == groups(prints)


def test_a_ball_that_no_point_parts_is_linked_through_its_midpoints(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    monkeypatch.setattr(simhash, "MOST", 0)
    prints = near_prints(random.Random(5), 400)
    a, b = close_links(np.array(prints, np.uint64), 2)
    lowest = np.arange(len(prints))
    lowest[a] = b
    assert lowest.tolist() == groups(prints)


def test_odd_texts_and_edited_copies_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_PRINTS", 20)
    monkeypatch.setattr(simhash, "LEAST_SAMPLE", 5)
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "Éa b"), (7, "éa b"), (8, "x " * 30_000), (None, "one")]
    for i in range(10, 160):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(300)] = f"x{rng.randrange(9999)}"
        rows.append((i, " ".join(copy)))
    rows += [rows[20], (30, "another text under a number that is taken")]
    docs = spark.createDataFrame([(d, t, "a", 1) for d, t in rows], "doc_id bigint, text string, print string, node int")
    assert got(similar_fingerprints(docs.repartition(3), 3)) == brute_force(rows, 3)
    assert similar_fingerprints(docs.limit(0)).collect() == []


def test_stored_documents_match_comparing_all_pairs(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert got(fingerprinted_documents(spark, sf001)) == brute_force(rows, 3)
