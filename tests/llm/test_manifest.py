import hashlib

import pytest

from netentropy.llm.manifest import verify_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, now string, part int, place string"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(fields):
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The top node, and for every first node its neighbours on the way up."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            ways[i].append((nodes[first:place], nodes[place + 1 : first + 8]))
            at[i] = place // 8
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def brute_force(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append((row[0], leaf(row[:5]), leaf((*row[:4], row[5]))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    tops, ways = {}, {}
    for name in names:
        parts[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        tops[name], ways[name] = climb([r[1] for r in parts[name]])
    root, upper = climb([tops[name] for name in names])
    out = []
    for name, above in zip(names, upper):
        for (doc, own, node), way in zip(parts[name], ways[name]):
            proof = h("".join("".join(left + right) for left, right in way + above))
            for left, right in way + above:
                node = h("".join([*left, node, *right]))
            out.append((doc, own, tops[name], root, proof, node, node == root))
    return sorted(out, key=str)


def frame(spark, rows):
    # The last two columns carry names that the operator uses itself.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def rows_for(n, langs):
    rows = []
    for i in range(n):
        text = None if i % 11 == 0 else f"Text {i} É" * (i % 4)
        now = text.lower() if text and i % 3 == 0 else text
        rows.append((i * 7 % n, None if i % 5 == 0 else f"s{i}", langs[i * i % len(langs)], i, text, now))
    return rows


@pytest.mark.parametrize("block_levels", [1, 4])
def test_matches_a_plain_tree(spark, block_levels):
    many = [None, "", "en", "EN", "é", "zz", *(f"l{k}" for k in range(9))]
    for rows in (rows_for(700, ["en", "en", "de", None]), rows_for(90, many), rows_for(1, ["en"]), rows_for(9, [None])):
        got = verify_rows(frame(spark, rows).repartition(3), FIELDS, found={"text": "now"}, block_levels=block_levels)
        assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows)


def test_repeated_rows_rows_without_an_id_and_an_empty_table(spark):
    rows = [(1, "a", "en", 1, "A", "A")] * 3 + [(None, "a", "en", 1, "B", "b"), (2**60 + 1, None, None, None, None, None)]
    rows += [(1, "a", "en", 1, "Other", "Other"), (None, None, None, None, "", "")]
    got = verify_rows(frame(spark, rows), FIELDS, found={"text": "now"})
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows)
    assert verify_rows(frame(spark, rows).limit(0)).collect() == []


def test_unchanged_rows_are_verified(spark):
    assert all(r["verified"] for r in verify_rows(frame(spark, rows_for(100, ["en", "fr"]))).collect())
