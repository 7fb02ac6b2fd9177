"""Scoring texts with a language model that mixes hashed-context bit predictors.

A text is its UTF-8 bytes with A-Z as a-z, then a zero byte as its end. Each byte is eight yes-no
steps. For every order, a table keyed by a hash of the last few bytes holds how often each step was
a one in the corpus. The tables' log-odds are added with weights that depend on the step
(a gate), and each text adapts its own weights as it goes on, so a score depends on the text and
the corpus only, not on what is scored beside it.

These tables know spelling, and many contexts share their slots once the corpus is large. Whole words
are known better the more text there is: every word of the corpus is counted in a table, and how
likely a word is by its count is mixed with how likely it is by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netentropy.llm.tokens import identified, pieces, words
from netentropy.session import reliable_checkpoint

#: How many bytes each predictor looks back (0: the word so far, up to eight), and how many
#: contexts it can tell apart.
ORDERS = (0, 3, 5)
SLOT_BITS = 16
#: Bytes after which a text's weights are adapted, the last number again and again, and how strongly.
BLOCKS = (32, 32, 64, 128, 256)
RATE = 0.5
START_WEIGHT = 0.35
#: Added to both counts of a step.
PRIOR = 0.02
_SCALE = 256
#: How far a word's own count is trusted beside its spelling.
WORD_SHARE = 0.07
#: Words looked up in memory; all others are joined.
FREQUENT = 1 << 20
_END = np.uint64(0x5851F42D4C957F2D)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: For every byte the steps that lead to it, and -1 where the step is a one.
_NODES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.int32)
_SIGNS = (1 - 2 * ((np.arange(256, 512)[:, None] >> np.arange(7, -1, -1)) & 1)).astype(np.float32)


def _last_bytes(before: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The last ``n`` of eight bytes, with at most all eight."""
    n = np.minimum(n, 8)
    return np.where(n > 0, before >> (64 - 8 * np.maximum(n, 1)).astype(np.uint64), 0)


def _steps(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All texts as lower-cased bytes, each with a zero as its end, and their bounds.

    Also, for each order, the slot of the bytes before each position; before a text are zeros.
    """
    sizes = np.diff(bounds) + 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # Eight zeros stand before every text, so the last eight bytes never reach into another one.
    place = np.arange(ends[-1]) + np.repeat(np.arange(8, 8 * len(sizes) + 1, 8), sizes)
    spaced = np.zeros(ends[-1] + 8 * len(sizes), np.uint8)
    is_text = np.ones(ends[-1], bool)
    is_text[ends[1:] - 1] = False
    spaced[place[is_text]] = _LOWER[data]
    before = np.ndarray(len(spaced) - 7, "<u8", spaced, strides=(1,))[place - 8]
    spots = np.arange(len(spaced))
    in_word = place - 1 - np.maximum.accumulate(np.where(spaced <= 32, spots, 0))[place - 1]
    slots = []
    for k in ORDERS:
        own = before >> np.uint64(64 - 8 * k) if k else _last_bytes(before, in_word)
        scattered = (own + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        slots.append(((scattered ^ (scattered >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
    return spaced[place], ends, slots


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context, once for all texts of a task."""
    counts = np.zeros((len(ORDERS), 1 << SLOT_BITS + 8), np.int32)
    for batch in batches:
        for _, data, bounds in pieces(batch.column(0)):
            text, _, slots = _steps(data, bounds)
            for k, slot in enumerate(slots):
                np.add.at(counts[k], slot * 256 + text, np.int32(1))
    counts = counts.ravel()
    cells = np.flatnonzero(counts)
    for k in range(0, len(cells), 1 << 18):
        part = cells[k : k + (1 << 18)]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part].astype(np.int64))], ["cell", "n"])


def log_odds(counts: np.ndarray) -> np.ndarray:
    """From byte counts per context to the log-odds of a one at each of the 255 steps."""
    out = np.zeros((len(counts), 256), np.int16)
    for depth in range(8):
        halves = counts.reshape(len(counts), 1 << depth, 2, -1).sum(axis=3)
        odds = np.log((halves[:, :, 1] + PRIOR) / (halves[:, :, 0] + PRIOR))
        out[:, 1 << depth : 2 << depth] = np.rint(np.clip(odds, -12, 12) * _SCALE)
    return out


@dataclass
class MixingModel:
    """The predictors' tables, and how often a word is followed by which byte (0: the text's end)."""

    tables: np.ndarray
    breaks: np.ndarray

    def costs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(cost, byte, ends)``: minus the logarithm of each byte's chance, ends of texts included."""
        text, ends, slots = _steps(data, bounds)
        weights = np.full((len(ends) - 1, 8, len(slots)), START_WEIGHT / _SCALE, np.float32)
        cost = np.zeros(len(text))
        sizes = np.diff(ends)
        live, at, turn = np.arange(len(sizes)), 0, 0
        while at < sizes.max(initial=0):
            block = BLOCKS[min(turn, len(BLOCKS) - 1)]
            live = live[sizes[live] > at]
            n = np.minimum(sizes[live] - at, block)
            first = np.cumsum(n) - n
            rows = np.arange(n.sum()) + np.repeat(ends[live] + at - first, n)
            byte = text[rows]
            now, nodes, parts, mixed = weights[live], _NODES.take(byte, axis=0), [], 0
            for k, (table, slot) in enumerate(zip(self.tables, slots)):
                parts.append(table.take((slot[rows] * 256)[:, None] + nodes).astype(np.float32))
                mixed = mixed + parts[k] * np.repeat(now[:, :, k], n, axis=0)
            # The odds of the step not taken; their product over a byte stays within range.
            sign = _SIGNS.take(byte, axis=0)
            wrong = np.exp(np.clip(mixed, -10, 10) * sign)
            right = 1 + wrong
            product = right[:, :4] * right[:, 4:]
            product = product[:, :2] * product[:, 2:]
            cost[rows] = np.log(product[:, 0] * product[:, 1])
            error = wrong / right * sign
            slope = np.stack([np.add.reduceat(error * x, first, axis=0) for x in parts], axis=2)
            weights[live] = now - RATE / _SCALE / _SCALE * slope / n[:, None, None]
            at, turn = at + block, turn + 1
        return cost, text, ends

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(spelled, follows, rest)``: for every word the logarithm of its chance by its bytes and
        that of the byte behind it, and for every text that of all its other bytes."""
        cost, text, ends = self.costs(data, bounds)
        space = _SPACE[text]
        space[ends[1:] - 1] = True
        before = np.append(True, space[:-1])
        starts, stops = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
        upto = np.append(0, np.cumsum(cost))
        spelled = upto[starts] - upto[stops + 1]
        # What follows a break and isn't a word can only come from the bytes.
        other = np.where(space & before, np.log1p(-WORD_SHARE) - cost, 0)
        return spelled, np.log(self.breaks[text[stops]]), np.add.reduceat(other, ends[:-1]) if len(ends) > 1 else other


def _slot_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log-odds of all slots of a task, from their byte counts."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not parts:
        return
    cell, n = (np.concatenate(x) for x in zip(*parts))
    slots, row = np.unique(cell >> 8, return_inverse=True)
    for at in range(0, len(slots), 4096):
        own = (row >= at) & (row < at + 4096)
        counts = np.zeros((len(slots[at : at + 4096]), 256), np.int64)
        counts[row[own] - at, cell[own] & 255] = n[own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots[at : at + 4096]), pa.array([odds.tobytes() for odds in log_odds(counts)], pa.binary())], ["slot", "odds"]
        )


def train_mixing(texts: DataFrame) -> MixingModel:
    """Counts all ``texts`` (one column) into the predictors' tables, which have a fixed size."""
    cells = reliable_checkpoint(texts.mapInArrow(_count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")))
    slot = F.shiftright("cell", 8)
    # Only finished tables come to the driver, a row per slot.
    made = cells.repartition(slot).mapInArrow(_slot_odds, "slot int, odds binary").toArrow()
    tables = np.zeros((len(ORDERS) << SLOT_BITS, 256), np.int16)
    for chunk in made.to_batches():
        if len(chunk):
            tables[chunk.column(0).to_numpy()] = np.frombuffer(b"".join(chunk.column(1).to_pylist()), np.int16).reshape(-1, 256)
    breaks = np.ones(256)
    byte = F.col("cell").bitwiseAND(255)
    for row in cells.filter(slot < 1 << SLOT_BITS).groupBy(byte.alias("byte")).agg(F.sum("n").alias("n")).collect():
        breaks[row["byte"]] += row["n"]
    breaks[~_SPACE & (np.arange(256) > 0)] = 0
    return MixingModel(tables.reshape(len(ORDERS), -1), breaks / breaks.sum())


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a batch has each word, and its text ends."""
    for batch in batches:
        found = [words(data, bounds, lower=True)[0] for _, data, bounds in pieces(batch.column(0))]
        ends = np.full(len(batch), _END)
        token, n = np.unique(np.concatenate([*found, ends]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])


def _score(model, frequent: tuple[np.ndarray, np.ndarray], whole: float, roots: float):
    """Per text a row with its score and the sum over frequent tokens, and a row per rare word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = frequent.value
        logs = np.log10((counts + 0.1) / whole)
        by_count = np.log(counts) / 2 + np.log(WORD_SHARE / roots)
        for batch in batches:
            for row, data, bounds in pieces(batch.column(2), 1 << 18):
                hashes, _, at = words(data, bounds, lower=True)
                spelled, follows, rest = model.value.words(data, bounds)
                spelled = spelled + np.log1p(-WORD_SHARE)
                n = len(bounds) - 1
                owner = np.append(np.repeat(np.arange(n), np.diff(at)), np.arange(n))
                token = np.append(hashes, np.full(n, _END))
                place = np.minimum(np.searchsorted(tokens, token), len(tokens) - 1)
                known = tokens[place] == token if len(tokens) else np.zeros(len(token), bool)
                base = np.bincount(owner[known], logs[place[known]], n)
                word = known[: len(hashes)]
                chance = np.logaddexp(spelled[word], follows[word] + by_count[place[: len(hashes)][word]])
                rest = rest + np.bincount(owner[: len(hashes)][word], chance, n)
                rare = np.flatnonzero(~known)
                # The end is a token, but has no spelling of its own.
                real, none = rare < len(hashes), np.zeros(len(rare))
                of = np.append(np.arange(n), owner[rare])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).take(pa.array(row + of)) for c in (0, 1)),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(token[rare].view(np.int64))]),
                    pa.array(np.append(np.bincount(owner, minlength=n), none.astype(int))),
                    pa.array(np.append(np.bincount(owner[known], minlength=n), none.astype(int))),
                    pa.array(np.append(base, none)), pa.array(np.append(rest, none)),
                    pa.array(np.append(np.diff(bounds), none.astype(int))),
                    pa.concat_arrays([pa.nulls(n, pa.float64()), pa.array(spelled[rare[real]]), pa.nulls(int((~real).sum()), pa.float64())]),
                    pa.concat_arrays([pa.nulls(n, pa.float64()), pa.array(follows[rare[real]]), pa.nulls(int((~real).sum()), pa.float64())]),
                ], ["row_no", "doc_id", "token", "n_tokens", "n_known", "base", "chance", "n_bytes", "spelled", "follows"])

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` per document.

    ``score`` is the log10 probability of the whole text under the mixing model, and
    ``bits_per_byte`` the same in bits over the text's bytes and its end. ``base_score`` is that of
    single tokens (words with A-Z as a-z, then one end) with 0.1 added to each count, and ``n_known``
    says how many of them the ``training`` documents have. A null text is an empty one: just its
    end. Each row is a document, so a repeated one comes back as often; rows without an id are left
    out. Other columns are ignored.

    All training texts are counted. The tables of byte contexts have a fixed size however many they
    are. Word counts grow with the corpus: the ``FREQUENT`` commonest go to every task, and each
    document's other words are joined with their counts.
    """
    spark = docs.sparkSession
    learn = training.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    model = spark.sparkContext.broadcast(train_mixing(learn))
    counts = reliable_checkpoint(
        learn.mapInArrow(_tokens, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("c"))
    )
    # One row per count that occurs, the commonest tokens first.
    common, least, total, distinct, roots = 0, None, 0, 0, 0.0
    for row in counts.groupBy("c").agg(F.count("token").alias("tokens")).orderBy(F.desc("c")).toLocalIterator():
        total, distinct = total + row["c"] * row["tokens"], distinct + row["tokens"]
        roots += row["c"] ** 0.5 * row["tokens"]
        common += row["tokens"]
        least = row["c"] if common <= FREQUENT else least
    whole, roots = total + 0.1 * (distinct + 1), max(roots, 1.0)
    often = counts.filter(F.col("c") >= least) if least else counts.limit(0)
    table = often.toArrow()
    order = np.argsort(table.column("token").to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((
        table.column("token").to_numpy().view(np.uint64)[order], table.column("c").to_numpy()[order]
    ))
    texts = identified(docs).select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text")
    rows = reliable_checkpoint(texts.mapInArrow(
        _score(model, frequent, whole, roots),
        "row_no bigint, doc_id bigint, token bigint, n_tokens bigint, n_known bigint, base double, chance double, "
        "n_bytes bigint, spelled double, follows double",
    ))
    by_count = F.log("c") / 2 + F.col("follows") + float(np.log(WORD_SHARE / roots))
    both = F.greatest("spelled", by_count) + F.log1p(F.exp(-F.abs(F.col("spelled") - by_count)))
    none = F.lit(0).cast("bigint")
    rare = rows.filter("token IS NOT NULL").select("row_no", "doc_id", "token", "spelled", "follows").join(counts, "token", "left").select(
        "row_no", "doc_id", none.alias("n_tokens"), F.col("c").isNotNull().cast("bigint").alias("n_known"),
        F.log10((F.coalesce("c", F.lit(0)) + 0.1) / whole).alias("base"),
        F.coalesce(both, "spelled", F.lit(0.0)).alias("chance"), none.alias("n_bytes"),
    )
    whole_texts = rows.filter("token IS NULL").select(rare.columns)
    summed = whole_texts.union(rare).groupBy("row_no", "doc_id").agg(*(F.sum(c).alias(c) for c in rare.columns[2:]))
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"), (F.col("chance") / float(np.log(10))).alias("score"),
        (-F.col("chance") / float(np.log(2)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
