"""Language identification by compression.

Each language has a raw-content zstandard dictionary of text known to be in it. A text is written
in the language whose dictionary compresses it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Learned from so many bytes of a language, in pieces of so many characters.
DICTIONARY_BYTES = 64 << 10
PIECE_CHARS = 256
_NO_LETTERS = regex.compile(r"\P{L}+")


def _plain(text: str) -> str:
    """Lower-case words of letters only: marks and digits tell nothing about the language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def language_samples(docs: DataFrame, known: Column) -> dict[str, bytes]:
    """Sample text of every language among the ``known`` rows that have one and a text.

    All texts are cut into pieces, and equal pieces count once, so neither copies nor a shared
    beginning fill a sample. Pieces are taken in the order of their hashes, whatever the order of
    rows, until they have ``DICTIONARY_BYTES`` or none is left.
    """
    letters = F.trim(F.regexp_replace(F.lower("text"), r"\P{L}+", " "))
    pieces = (
        docs.filter(known & F.col("lang").isNotNull())
        .select("lang", F.explode(F.regexp_extract_all(letters, F.lit(f".{{1,{PIECE_CHARS}}}"), F.lit(0))).alias("piece"))
        .withColumn("mark", F.pmod(F.xxhash64("piece"), F.lit(1 << 52)))
        # Few steps on a log scale, so a language's cut is found without sorting its pieces.
        .withColumn("step", F.ceil(8 * F.log2(F.col("mark") + 1)))
    )
    steps = (
        pieces.select("lang", "step", "mark", F.octet_length("piece").alias("size")).distinct()
        .groupBy("lang", "step").agg(F.sum("size").alias("size"))
    )
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("step")) - F.col("size")
    needed = steps.withColumn("before", before).filter(F.col("before") < DICTIONARY_BYTES).select("lang", "step")
    rows = pieces.join(F.broadcast(needed), ["lang", "step"]).select("lang", "mark", "piece").distinct()
    texts = defaultdict(list)
    for row in rows.orderBy("lang", "mark", "piece").collect():
        texts[row["lang"]].append(_plain(row["piece"]))
    return {lang: " ".join(t).encode()[:DICTIONARY_BYTES] for lang, t in texts.items()}


def _predict(samples: dict[str, bytes], least_margin: float):
    packers: dict[str, zstandard.ZstdCompressor] = {}

    def guess(text: str | None) -> tuple[str, float, bool]:
        data = _plain(text or "").encode()
        if not packers or not data:
            return UNKNOWN, 0.0, False
        sizes = sorted((len(packer.compress(data)), lang) for lang, packer in packers.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        (best, lang), (second, _) = sizes[:2]
        return lang, second / (best + second), second - best >= least_margin * second

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not packers:
            for lang, sample in samples.items():
                words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=7)
                packers[lang] = zstandard.ZstdCompressor(
                    dict_data=words, write_content_size=False, write_dict_id=False
                )
        for batch in batches:
            found = [guess(text.as_py()) for text in batch.column(1)]
            langs, scores, sure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return predict


def identify_language(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every document, from its whole text alone.

    ``lang_pred`` is the language with the smallest compressed size, the first by name of equals.
    ``score`` is the second smallest size over the sum of both: 0.5 for a draw, near 1 for a
    clear case. ``accepted`` is false where the smallest is within ``least_margin`` of the
    second, so a caller can reject narrow cases. A text that is null or has no letter gets
    ``und``, 0 and false, and so does every text if ``samples`` is empty.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _predict(samples, least_margin), "doc_id bigint, lang_pred string, score double, accepted boolean"
    )
