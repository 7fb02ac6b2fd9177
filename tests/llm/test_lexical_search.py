import math
import re
from collections import Counter

from netentropy.llm import lexical_search
from netentropy.llm.jobs import ranked_documents
from netentropy.llm.lexical_search import rank_documents
from netentropy.sources.tables import read_table

DOCS = "doc_id bigint, text string, score string, rank int"


def terms_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k):
    counts = [(doc, Counter(terms_of(text))) for doc, text in docs if doc is not None]
    counts = [(doc, c) for doc, c in counts if c]
    whole, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * whole // length
            score = sum(
                math.floor(1000 * math.log((2 * whole + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def got(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


ODD = [
    (1, "Alpha beta, ALPHA-beta alphabeta"), (2, None), (3, ""), (4, " .,;\n"), (5, "Éclair éclair ÉCLAIR"),
    (6, "alpha\x00beta\x7fgamma"), (7, "alpha beta"), (8, "alpha beta"), (8, "alpha beta"), (9, "x " * 5000 + "gamma"),
    (10, "日本語 テキスト alpha1 1alpha"), (None, "alpha"), (-3, "beta"),
]
ITEMS = [(1, "ALPHA beta?"), (2, None), (3, "missing"), (4, "éclair Éclair gamma"), (4, "alpha1"), (5, "日本語"), (6, " "), (None, "alpha")]


def test_matches_scoring_every_pair_on_odd_rows(spark):
    docs = spark.createDataFrame([(d, t, "a", 1) for d, t in ODD], DOCS)
    items = spark.createDataFrame([(i, t, "b") for i, t in ITEMS], "item_id bigint, text string, doc_id string")
    for k in (2, 50):
        assert got(rank_documents(docs, items, k)) == brute_force(ODD, ITEMS, k)


def test_items_beyond_one_scan_and_few_scores_at_once_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCAN_BYTES", 20)
    monkeypatch.setattr(lexical_search, "CELLS", 3)
    docs = spark.createDataFrame([(d, t, "a", 1) for d, t in ODD], DOCS).repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert got(rank_documents(docs, items, 3)) == brute_force(ODD, ITEMS, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert rank_documents(docs, items).collect() == []
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []


def test_stored_documents_match_scoring_every_pair(spark, sf0001):
    docs, items = (
        [tuple(r) for r in read_table(spark, sf0001, name).select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert got(ranked_documents(spark, sf0001)) == brute_force(docs, items, 50)
