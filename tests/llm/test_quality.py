import os

import numpy as np

from netentropy.llm.jobs import GRADES, graded_documents
from netentropy.llm.quality import GradeModel, grade_texts, train_grades


def test_held_out_ratings_are_predicted(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    grades = labels.selectExpr("doc_id", "CASE WHEN toxic = 1 THEN 0 ELSE quality + 1 END AS grade")
    model = train_grades(docs, grades.filter("doc_id % 4 <> 1"), GRADES)
    held = grade_texts(docs, model, 2).join(grades.filter("doc_id % 4 = 1"), "doc_id").collect()
    for grade, least in ((0, 0.9), (1, 0.95), (2, 0.98)):
        own = [r["selected"] == (grade == 2) for r in held if r["grade"] == grade]
        assert np.mean(own) >= least, (grade, np.mean(own), len(own))


def test_every_row_gets_a_grade_and_odd_texts_too(spark, odd):
    got = graded_documents(spark, odd)
    assert got.count() == spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a " * 100000, "x")], "doc_id bigint, text string, selected string")
    model = GradeModel(np.zeros(1 << 20, np.float32), np.array([-1.0, 1.0]))
    rows = grade_texts(df, model, 1).collect()
    assert len(rows) == 3 and all(abs(r["tail_chance"] - 0.731) < 0.001 for r in rows)
    assert grade_texts(df.limit(0), model, 1).count() == 0


def test_no_ratings_still_give_a_model(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    model = train_grades(docs, spark.createDataFrame([(1, None)], "doc_id bigint, grade int"), GRADES)
    assert grade_texts(docs, model, 1).count() == 1
