import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_does_its_part(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    items = [r["text"] for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        docs = docs.checkpoint()
        now = docs.count()
        assert 0.5 * before < now <= before, name
        before = now
    texts = [r["text"] for r in docs.collect()]
    assert not any(item in (text or "") for item in items for text in texts)
    assert not any("disgusting" in (text or "") for text in texts)
    assert docs.filter("n_chars <> length(text)").count() == 0


def test_run_handles_nulls_and_odd_rows(spark, odd):
    mixed = corpus_pipeline.run(spark, odd)
    assert mixed.count() > 500 and mixed.filter(F.col("copies") < 1).count() == 0


def test_repeated_rows_and_rows_without_id(spark, sf001):
    """Repeated rows become one and are never multiplied; rows without an id stay in."""
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(100))
    rows = [(k, text(k), "a", 0) for k in (1, 1, 2, 3)] + [(None, text(k), "a", 0) for k in (3, 4, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars int")
    stages = dict(corpus_pipeline.STAGES)
    key = lambda r: (r[0] or 9, r[1])
    one_each = [(1, text(1)), (2, text(2)), (3, text(3)), (None, text(4)), (None, text(5))]
    kept = stages["near-duplicate removal"](spark, docs, sf001).checkpoint()
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=key) == one_each
    cut = stages["repeated passage removal"](spark, kept, sf001)
    assert sorted((tuple(r)[:2] for r in cut.collect()), key=key) == one_each
    assert stages["repeated passage removal"](spark, docs, sf001).count() == len(rows)
    mixed = stages["source mixing"](spark, docs, sf001).collect()
    assert len(mixed) == len(rows) and sum(r["copies"] for r in mixed) == 1.5 * len(rows)


def test_empty_documents_pass_through(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
    assert docs.count() == 0


def test_columns_of_any_name_come_back_unchanged_and_the_first_of_each_passage_stays(spark, sf001):
    names = ["row_no", "was_null", "kept", "cut", "doc", "copies", "component_id", "taken", "first", "name", "grade", "spans", "order"]
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(80))
    shared = text("shared")
    rows = [(k, f"{text(k)} {shared} {text(-k)}", "a", 0, *(f"{name}{k}" for name in names)) for k in range(1, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars int, " + ", ".join(f"`{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns[: 4 + len(names)] == ["doc_id", "text", "source", "n_chars", *names]
        assert sorted(tuple(r)[4 : 4 + len(names)] for r in docs.collect()) == [r[4:] for r in rows]
        if name == "repeated passage removal":
            assert sum(shared in r["text"] for r in docs.collect()) == 1
            assert all(text(r["doc_id"])[:400] in r["text"] for r in docs.collect())
    assert docs.columns[-1] == "copies_" and all(r["copies_"] >= 1 for r in docs.collect())
