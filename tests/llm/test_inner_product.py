import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from netentropy.llm.inner_product import top_inner_products
from netentropy.llm.jobs import nearest_embeddings


def brute_force(ids, values, asked, k):
    out = []
    for i in np.flatnonzero(asked):
        score = values @ values[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out += [(int(ids[i]), rank, int(ids[j]), int(score[j])) for rank, j in enumerate(order, 1)]
    return sorted(out)


def test_stored_embeddings_match_all_products(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
        rows = [r for r in rows if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
        ids = np.array([r["vec_id"] for r in rows])
        values = np.array([[int(np.floor(float(x) * 1024)) for x in r["embedding"]] for r in rows])
        # Of several rows with one id, the first vector in order counts.
        order = sorted(range(len(ids)), key=lambda i: (ids[i], values[i].tolist()))
        once = [i for k, i in enumerate(order) if k == 0 or ids[order[k - 1]] != ids[i]]
        ids, values = ids[once], values[once]
        got = sorted(map(tuple, nearest_embeddings(spark, folder).collect()))
        assert got == brute_force(ids, values, ids % 100 == 0, 10) and len(got) > 0


@pytest.mark.parametrize("blocks", [False, True])
def test_ties_copies_and_few_candidates(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr("netentropy.llm.inner_product.BLOCK", 40)
        monkeypatch.setattr("netentropy.llm.inner_product.HEAD", 12)
    rng = np.random.default_rng(8)
    values = rng.integers(-9, 9, (300, 6)) * rng.integers(1, 30, (300, 1))
    values[100:180], values[180:190] = values[7], 0
    ids = np.arange(300)
    rows = [(int(i), v.tolist(), "clash") for i, v in zip(ids, values)] + [(900, None, ""), (901, [1, None, 2, 3, 4, 5], "")]
    df = spark.createDataFrame(rows, "vec_id int, values array<int>, score string")
    got = sorted(map(tuple, top_inner_products(df, F.col("vec_id") % 9 == 0, 10).collect()))
    assert got == brute_force(ids, values, ids % 9 == 0, 10)
    few = top_inner_products(df.filter("vec_id < 3"), F.col("vec_id") == 0, 10)
    assert sorted(map(tuple, few.collect())) == brute_force(ids[:3], values[:3], ids[:3] == 0, 10)
    assert top_inner_products(df.limit(0), F.lit(True), 10).count() == 0


def test_large_components_and_repeated_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(9)
    vectors = [(i, [float(x) for x in rng.normal(size=3)]) for i in range(40)]
    vectors += [(100, [3_000_000.0, 0.5, 1.0]), (101, [-3_000_000.0, 2.0, 1.0]), (7, vectors[7][1]), (8, vectors[8][1]), (200, [1.0, 1.0, 1.0])]
    vectors += [(300, [float("inf"), 0.0, 0.0]), (301, [float("nan"), 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    exact = {i: [math.floor(x * 1024) for x in v] for i, v in vectors if all(map(math.isfinite, v))}
    want = []
    for query in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(exact[query], v)), i) for i, v in exact.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == want
