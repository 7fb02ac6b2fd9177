import os
import zlib

from pyspark.sql import functions as F

from netentropy.llm.jobs import document_languages
from netentropy.llm.language import identify_language, language_samples


def test_held_out_documents_are_recognised(spark, sf001):
    docs = {r["doc_id"]: r for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    got = document_languages(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in got)
    known = [r for r in got if r["held_out"] and docs[r["doc_id"]]["lang"]]
    right = sum(r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in known)
    assert right >= 0.97 * len(known), (right, len(known))


def test_texts_without_letters_and_empty_tables(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "12 .. _ ½ ² Ⅷ", 5), (4, "the cat and the dog " * 50, 5), (5, "der Hund und die Katze", 5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    samples = {"de": b"der hund und die katze und das haus", "en": b"the cat and the dog and the house"}
    assert [r["lang_pred"] for r in identify_language(df, samples).orderBy("doc_id").collect()] == ["und"] * 3 + ["en", "de"]
    assert identify_language(df.limit(0), samples).count() == 0
    assert {r["lang_pred"] for r in identify_language(df, {}).collect()} == {"und"}


def test_copies_and_shared_beginnings_do_not_fill_a_sample(spark):
    names = ["".join(chr(97 + int(d)) for d in f"{k:03}") * 3 for k in range(20)]
    rows = [("xx", "same header " * 100 + f"{name} ends") for name in names for _ in range(300)]
    sample = language_samples(spark.createDataFrame(rows, "lang string, text string"), F.lit(True))["xx"].decode()
    assert all(sample.count(name) == 1 for name in names) and sample.count("same header") < 1000
