import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from netentropy.llm.jobs import mixed_documents
from netentropy.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size string, target int, name string"


def targets(rows, share=1.5, weights=(3, 1, 2), most=2):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        each = rest / sum(weight[s] for s in open_)
        above = {s for s in open_ if each * weight[s] > most * sizes[s]}
        if not above:
            out |= {s: each * weight[s] for s in open_}
            break
        for s in above:
            out[s] = most * sizes[s]
            rest -= out[s]
        open_ -= above
    return sizes, out


def check(rows, df, near):
    got = {r["doc_id"]: r for r in df.collect()}
    assert len(got) == len(rows)
    sizes, wanted = targets(rows)
    taken = defaultdict(int)
    for doc, text, source in rows:
        r = got[doc]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r["source_size"] == sizes[source]
        assert abs(r["target"] - wanted[source]) <= 1e-6 * max(1, wanted[source])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
    for source, want in wanted.items():
        assert abs(taken[source] - want) <= near * want + 1, (source, taken[source], want)
    return {k: r["taken"] for k, r in got.items()}


def test_stored_documents_reach_their_targets_and_reruns_agree(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "source").collect()]
    first = check(rows, mixed_documents(spark, sf001), 0.02)
    assert check(rows, mixed_documents(spark, sf001), 0.02) == first


def test_small_sources_null_sources_and_texts_without_words(spark):
    rows = [(i, "w " * (i % 7), "big") for i in range(300)]
    rows += [(1000 + i, "w " * 5, None) for i in range(20)] + [(2000, None, "none"), (2001, "one", "small"), (2002, "", "")]
    df = spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA)
    check(rows, mix_sources(df), 0.02)


def test_a_very_long_text_does_not_end_the_sampling(spark):
    """Each source wants 200 of its 1,000 words, and one text has half of them."""
    rows = [(1000 * s + i, "w " * (500 if i == 0 else 1), f"s{s}") for s in range(12) for i in range(501)]
    df = spark.createDataFrame([(*r, "", 1, "") for r in rows], SCHEMA)
    taken = defaultdict(int)
    for r in mix_sources(df, share=0.2, weights=(1,)).collect():
        taken[r["doc_id"] // 1000] += r["taken"]
    assert taken == {s: 200 for s in range(12)}


def drawn(rows, wanted):
    """Documents that Pareto order sampling takes: ``rows`` are ``(doc, size, worth, u)`` of one source."""
    mean = sum(w for _, _, w, _ in rows) / len(rows)
    order = sorted(rows, key=lambda r: r[3] / (1 - r[3]) / min(max(r[2] / mean, 1 / 16), 16))
    taken = set()
    for doc, size, _, _ in order:
        if 0 < size <= wanted:
            taken.add(doc)
            wanted -= size
    fits = [(abs(size - wanted), i, doc) for i, (doc, size, _, _) in enumerate(order) if doc not in taken and 0 < size < 2 * wanted]
    return taken | ({min(fits)[2]} if fits else set())


def test_documents_are_drawn_in_the_order_of_their_odds(spark):
    sizes = [1 + i * i % 37 + 400 * (i % 97 == 0) for i in range(1500)]
    df = spark.createDataFrame([(i, "w " * n, float(i % 5)) for i, n in enumerate(sizes)], "doc_id bigint, text string, grade double")
    df = df.withColumn("source", F.lit("one")).repartition(3)
    u = (F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    numbers = {r[0]: r[1] for r in df.select("doc_id", u).collect()}
    for worth, values in ((None, sizes), (F.col("grade"), [i % 5 for i in range(1500)])):
        rows = [(i, n, v, numbers[i]) for i, (n, v) in enumerate(zip(sizes, values))]
        got = {r["doc_id"] for r in mix_sources(df, share=0.3, worth=worth).collect() if r["copies"]}
        assert got == drawn(rows, 0.3 * sum(sizes))


def test_odds_of_documents_follow_their_worth(spark):
    """With a tenth of the words wanted, worth four times as much gives nearly four times the chance."""
    df = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    worth = F.when(F.col("doc_id") % 4 == 0, 4.0).when(F.col("doc_id") % 4 == 1, 1.0).when(F.col("doc_id") % 4 == 2, float("nan"))
    taken = defaultdict(int)
    for r in mix_sources(df, share=0.1, worth=worth).collect():
        taken[r["doc_id"] % 4] += r["copies"]
    assert sum(taken.values()) == 800
    assert 3 < taken[0] / taken[1] < 4.5
    assert taken[1] < taken[2] < taken[0] and taken[1] < taken[3] < taken[0]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
