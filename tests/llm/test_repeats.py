import hashlib
import os
import random

import pytest

from netentropy.llm.jobs import documents_with_first_passages, documents_without_repeats
from netentropy.llm.suffix_arrays import remove_repeats
from netentropy.llm.suffix_trees import keep_first_passages

SCHEMA = "doc_id bigint, text string, first string, n string"


def without_repeats(rows, length):
    seen = {}
    data = {doc: (text or "").encode() for doc, text in rows}
    for doc, text in data.items():
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i : i + length], []).append((doc, i))
    gone = {doc: bytearray(len(text)) for doc, text in data.items()}
    for places in seen.values():
        for doc, i in places if len(places) > 1 else ():
            gone[doc][i : i + length] = b"\1" * length
    return {
        doc: (len(text), sum(gone[doc]), len(bytes(gone[doc]).replace(b"\0", b" ").split()),
              bytes(b for b, x in zip(text, gone[doc]) if not x))
        for doc, text in data.items()
    }


def first_passages(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out[doc] = (len(words), sum(gone), b" ".join(w for w, x in zip(words, gone) if not x))
    return out


def patchwork(seed):
    """Texts pieced together from shared passages, so that matches begin and end anywhere."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "cde", "the", "of", f"w{rng.randrange(99)}"])
    shared = [" ".join(word() for _ in range(rng.randrange(3, 40))) for _ in range(12)]
    rows = [(i - 5, "\n".join(rng.choice(shared) if rng.random() < 0.5 else word() for _ in range(rng.randrange(12)))) for i in range(90)]
    return [*rows, (500, None), (501, ""), (502, " \t "), (503, "ab" * 300), (504, "x y " * 200), (505, rows[3][1])]


@pytest.mark.parametrize("split", [False, True])
def test_patchwork_texts_match_a_plain_scan(spark, monkeypatch, split):
    if split:
        monkeypatch.setattr("netentropy.llm.repeats.TASK_STRETCHES", 10)
    rows = patchwork(6)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows[::-1]], SCHEMA)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(df, 30).collect()}
    assert got == without_repeats(rows, 30)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"].encode()) for r in keep_first_passages(df, 7).collect()}
    assert got == first_passages(rows, 7)


def without_later(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        out[doc] = bytes(b for b, x in zip(data, gone) if not x)
    return out


@pytest.mark.parametrize("split", [False, True])
def test_the_first_of_equal_strings_can_stay(spark, monkeypatch, split):
    if split:
        monkeypatch.setattr("netentropy.llm.repeats.TASK_STRETCHES", 10)
    rows = patchwork(7)
    df = spark.createDataFrame(rows[::-1], "doc_id bigint, text string").repartition(5)
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(df, 30, keep_first=True).collect()}
    assert got == without_later(rows, 30)


def test_each_row_is_a_document_even_under_one_id(spark):
    rows = patchwork(8)[:40]
    rows = [(doc // 3, text) for doc, text in rows] + rows[:5] + rows[:1] + [(None, "x" * 90)]
    named = [r for r in rows if r[0] is not None]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    apart = dict(enumerate(named))
    want = without_repeats([(i, text) for i, (_, text) in enumerate(named)], 30)
    got = sorted((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in remove_repeats(df, 30).collect())
    assert got == sorted((apart[i][0], x[1], x[3]) for i, x in want.items())
    # With one id several times, only the order of their texts is open, so totals are compared.
    same = spark.createDataFrame([(1, "a b c d e f g h"), (1, "a b c d e f g h"), (2, "x a b c d e f g")], "doc_id bigint, text string")
    kept = sorted((r["doc_id"], r["kept"]) for r in keep_first_passages(same, 4).collect())
    assert kept == [(1, ""), (1, "a b c d e f g h"), (2, "x")]


def test_stored_documents_match_a_plain_scan(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    sha = lambda x: hashlib.sha256(x).hexdigest()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in documents_without_repeats(spark, sf001).collect()}
    assert got == {d: (*x[:3], sha(x[3])) for d, x in without_repeats(rows, 200).items()}
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in documents_with_first_passages(spark, sf001).collect()}
    assert got == {d: (*x[:2], sha(x[2])) for d, x in first_passages(rows, 20).items()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == 0 and keep_first_passages(empty).count() == 0
