import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from netentropy.llm import context_mixing
from netentropy.llm.context_mixing import MixingModel, log_odds, score_texts
from netentropy.llm.jobs import scored_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_stored_documents(spark, sf001, monkeypatch, frequent):
    monkeypatch.setattr(context_mixing, "FREQUENT", frequent)
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in docs}
    counts = Counter(t for d, text in docs.items() if not held[d] for t in tokens(text))
    total = sum(counts.values())
    whole = total + 0.1 * (len(counts) + 1)
    got = scored_documents(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(docs)
    for r in got:
        own = tokens(docs[r["doc_id"]])
        assert r["held_out"] == held[r["doc_id"]] and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in counts for t in own))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / whole) for t in own))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_texts_are_likelier_than_by_single_tokens(spark, sf001, size):
    new = [r for r in scored_documents(spark, os.path.join(os.path.dirname(sf001), size)).collect() if r["held_out"]]
    assert sum(r["score"] for r in new) > sum(r["base_score"] for r in new)


def log_chance(model, text, counts):
    """The same chance, byte by byte and step by step."""
    lower = text.translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))) + b"\0"
    costs, weights, pending, turn, left = [], np.full((8, 3), context_mixing.START_WEIGHT), np.zeros((8, 3)), 0, context_mixing.BLOCKS[0]
    _, _, slots = context_mixing._steps(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    for i, byte in enumerate(lower):
        cost, node = 0.0, 1
        for step in range(8):
            odds = np.array([model.tables[k][slots[k][i] * 256 + node] / 256 for k in range(3)])
            bit = byte >> (7 - step) & 1
            one = 1 / (1 + math.exp(-min(max(float(odds @ weights[step]), -10), 10)))
            cost -= math.log(one if bit else 1 - one)
            pending[step] += (one - bit) * odds
            node = 2 * node + bit
        costs.append(cost)
        left -= 1
        if not left:
            weights -= context_mixing.RATE * pending / context_mixing.BLOCKS[min(turn, 4)]
            pending[:] = 0
            turn += 1
            left = context_mixing.BLOCKS[min(turn, 4)]
    roots, share, total, at = sum(math.sqrt(c) for c in counts.values()), context_mixing.WORD_SHARE, 0.0, 0
    for match in re.finditer(rb"([^\x20\x09-\x0D]*)(.)", lower[:-1] + b" ", re.S):
        word, end = match[1], match.end()
        by_bytes = (1 - share) * math.exp(-sum(costs[at:end]))
        known = counts.get(word.decode(), 0) if word else 0
        total += math.log(by_bytes + share * math.sqrt(known) / roots * model.breaks[lower[end - 1]])
        at = end
    return total


@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_scores_match_a_slow_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_mixing, "FREQUENT", frequent)
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["The", "cat", "sat", "on", "é", "mat\n", "", "Hat."], rng.integers(0, 90))) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    learn, model = df.filter("doc_id < 20"), context_mixing.train_mixing(df.filter("doc_id < 20").select("text"))
    counts = Counter(t if t else "\0end" for text in texts[:20] for t in tokens(text))
    for r in score_texts(df, learn).collect():
        want = log_chance(model, texts[r["doc_id"]].encode(), counts) / math.log(10)
        assert r["score"] == pytest.approx(want, rel=1e-4)


def test_chances_add_up_to_one_and_do_not_depend_on_other_texts():
    rng = np.random.default_rng(9)
    counts = rng.integers(0, 9, (1 << context_mixing.SLOT_BITS, 256))
    model = MixingModel(np.stack([log_odds(counts).ravel()] * 3), np.full(256, 1 / 256))
    first = sum(np.exp(-model.costs(np.array([b], np.uint8), np.array([0, 1]))[0][0]) for b in range(256) if not 65 <= b < 91)
    slots = context_mixing._steps(np.zeros(0, np.uint8), np.array([0, 0]))[2]
    steps = np.exp(np.clip(sum(model.tables[k][slots[k][0] * 256 :][:256].astype(float) for k in range(3)) / 256 * context_mixing.START_WEIGHT, -10, 10))
    capitals = sum(
        np.prod([(steps[(b | 256) >> s + 1] if b >> s & 1 else 1) / (1 + steps[(b | 256) >> s + 1]) for s in range(8)]) for b in range(65, 91)
    )
    assert first + capitals == pytest.approx(1, rel=1e-5)
    long = b"one two three " * 100
    joined = np.frombuffer(b"zz" + long + b"y", np.uint8)
    alone = model.costs(np.frombuffer(long, np.uint8), np.array([0, len(long)]))[0]
    assert model.costs(joined, np.array([0, 2, 2 + len(long), len(joined)]))[0][3:-2] == pytest.approx(alone, rel=1e-4)


def test_repeated_rows_are_documents_of_their_own(spark):
    rows = [(1, "one two"), (1, "one two"), (1, "three"), (2, "one two"), (None, "one two")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r["doc_id"], r["n_tokens"], round(r["score"], 6)) for r in score_texts(df, df).collect())
    assert [r[:2] for r in got] == [(1, 2), (1, 3), (1, 3), (2, 3)] and got[1][2] == got[2][2] == got[3][2]


def test_odd_texts_and_empty_tables(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a " * 60000, "x"), (4, "a", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    got = {r["doc_id"]: r for r in score_texts(df, df).collect()}
    assert [got[i]["n_tokens"] for i in (1, 2, 3, 4)] == [1, 1, 60001, 2]
    assert got[1]["score"] == got[2]["score"] < 0 and got[3]["bits_per_byte"] < 0.2
    assert score_texts(df.limit(0), df).count() == 0 and score_texts(df, df.limit(0)).count() == 4
