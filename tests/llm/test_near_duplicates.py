import os
import random
import re

from netentropy.llm.jobs import near_duplicate_documents
from netentropy.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, n_shingles string, component_id int"


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        n = min(size, len(found))
        sets[doc] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if n else set()
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    full = sorted(d for d in sets if sets[d])
    for i, a in enumerate(full):
        for b in full[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


def got(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_matches_all_pairs_on_edited_copies_and_odd_texts(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"), (7, "Éa"), (8, "éa"), (9, "a b")]
    for i in range(20, 140):
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(200)] = f"x{rng.randrange(9999)}"
        rows.append((i, " ".join(copy)))
    rows += [(-i, t) for i, t in rows[40:60]] + [(500, "long " * 30000)]
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    assert got(near_duplicates(df, 3, 85)) == brute_force(rows, 3, 85)
    assert got(near_duplicates(df, 5, 80)) == brute_force(rows, 5, 80)


def test_blocks_of_a_large_family_find_the_same_groups(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(100)] = f"x{rng.randrange(9999)}"
        rows.append((i, " ".join(copy)))
    monkeypatch.setattr("netentropy.llm.near_duplicates.BLOCK_SHINGLES", 1000)
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert got(near_duplicates(df, 3, 85)) == brute_force(rows, 3, 85)


def test_empty_table(spark):
    assert got(near_duplicates(spark.createDataFrame([], SCHEMA))) == {}


def test_stored_documents_match_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    assert got(near_duplicate_documents(spark, sf001)) == brute_force(rows, 3, 85)
