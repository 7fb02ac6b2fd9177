import os
import random
import re

from netentropy.llm.contamination import contaminated
from netentropy.llm.jobs import contaminated_documents

SCHEMA = "doc_id bigint, text string, item_id string, edits string"


def least_edits(item, text):
    """Edit distance of the item to its best stretch of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row)


def edited(rng, text, n):
    out = list(text)
    for _ in range(n):
        k = rng.randrange(len(out))
        out[k] = rng.choice(["", "q", out[k] + "z"])
    return "".join(out)


def test_matches_full_alignment(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(rng.randrange(12, 40))) for i in range(6)] + [(6, "short"), (7, None)]
    docs = [(0, None), (1, ""), (2, "abc"), (3, prose(3000))]
    for k in range(60):
        text = items[k % 6][1]
        docs.append((10 + k, f"{prose(k % 9)} {edited(rng, text, rng.randrange(len(text) // 6))} {prose(k % 7)}"))
    docs.append((99, items[0][1].upper().replace(" ", "\n")))
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in contaminated(
        spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA),
        spark.createDataFrame(items, "item_id int, text string"),
    ).collect()}
    want = {}
    for d, text in docs:
        if d == 3 or not text:
            continue
        for i, item in items[:6]:
            edits = least_edits(item, text.lower().replace("\n", " "))
            if edits <= int(len(item) * 0.1):
                want[d, i] = edits
    assert got == want and len(want) > 20


def test_every_exact_passage_is_found_and_empty_tables_give_none(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()
    got = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(spark, sf001).collect()}
    assert got >= {(d["doc_id"], i["item_id"]) for d in docs for i in items if i["text"] in (d["text"] or "")}
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a" * 100)], "item_id int, text string")
    assert contaminated(none, some).count() == 0
    assert contaminated(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def stands_alone(item, text):
    """Whether the item is in the text, neither beginning nor ending inside a word."""
    return re.search(r"(?<![a-z0-9])" * item[0].isalnum() + re.escape(item) + r"(?![a-z0-9])" * item[-1].isalnum(), text) is not None


def test_items_of_every_length_match_full_alignment(spark, monkeypatch):
    monkeypatch.setattr("netentropy.llm.contamination.SCAN_BYTES", 2000)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdefghijkl   ") for _ in range(n - 2))
    items = [(n, "k" + letters(n) + rng.choice("k?")) for n in range(8, 101)]
    docs = []
    for n, item in items:
        changed = list(item)
        for k in rng.sample(range(n), n // 10 + rng.randrange(2)):
            changed[k] = "z"
        docs += [(n, f"{letters(30)} {''.join(changed)} {letters(20)}"), (1000 + n, f"{letters(9)}. {item}, {letters(9)}"), (2000 + n, f"x{item}x")]
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in contaminated(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string")
    ).collect()}
    want = {}
    for d, text in docs:
        for n, item in items:
            edits = least_edits(item, text) if n >= 40 else 0 if n >= 10 and stands_alone(item, text) else n
            if edits <= n // 10 and (n >= 40 or edits == 0) and n >= 10:
                want[d, n] = edits
    assert got == want and len(want) > 150
