"""Tab-separated capture logs: split lines into the fixed seven-field packet schema.

A line is good when it has at least seven tab-separated fields and its seventh field, trimmed
of characters up to U+0020, is a signed decimal integer that fits in 64 bits. Extra fields are
ignored and quote characters are ordinary text. Empty fields stay empty strings. Every other
line is rejected with a reason: ``short`` below seven fields, else ``bad_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netentropy.functions.text import is_long_text, java_trim
from netentropy.session import reliable_checkpoint

# The seven positional fields of a log line, in order.
FIELD_NAMES = ["bucket", "src_ip", "dst_ip", "src_port", "dst_port", "tcp_flag", "bytes"]

# Column names of the stored raw archive, in the same positional order.
ARCHIVE_NAMES = [
    "packet_time",
    "packet_srcip",
    "packet_dstip",
    "packet_srcport",
    "packet_dstport",
    "packet_tcpflag",
    "packet_bytes",
]

GOOD = "good"
SHORT = "short"
BAD_SIZE = "bad_size"


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_fields`` (array of fields) and ``_status`` (good, short or bad_size)."""
    fields = _fields(F.col(line_col))
    with_fields = lines.withColumn("_fields", fields)
    n = F.size(F.col("_fields"))
    size_text = F.get(F.col("_fields"), 6)
    status = (
        F.when(n < 7, F.lit(SHORT))
        .when(is_long_text(size_text), F.lit(GOOD))
        .otherwise(F.lit(BAD_SIZE))
    )
    return with_fields.withColumn("_status", status)


def _typed(classified: DataFrame, keep: list[str]) -> DataFrame:
    fields = F.col("_fields")
    cols = [F.col(c) for c in keep]
    cols += [F.get(fields, i).alias(name) for i, name in enumerate(FIELD_NAMES[:6])]
    cols.append(java_trim(F.get(fields, 6)).try_cast("bigint").alias("bytes"))
    return classified.filter(F.col("_status") == GOOD).select(*cols)


def parse_log_lines(
    lines: DataFrame,
    keep: list[str] | None = None,
    line_col: str = "line",
    on_bad: str = "drop",
) -> DataFrame:
    """Typed packet rows of the good lines, with the ``keep`` columns copied in front.

    ``on_bad='drop'`` leaves bad lines out; with ``on_bad='fail'`` the job that reads the rows
    fails at the first bad line, so a clean log is read only once.
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError("on_bad must be 'drop' or 'fail'")
    keep = list(keep or [])
    classified = classify_lines(lines, line_col)
    if on_bad == "fail":
        problem = F.concat(F.lit("unparseable log line ("), "_status", F.lit("): "), F.col(line_col))
        good = F.when(F.col("_status") == GOOD, F.lit(True)).otherwise(F.raise_error(problem).cast("boolean"))
        classified = classified.filter(good)
    return _typed(classified, keep)


def quarantine_lines(
    lines: DataFrame, keep: list[str] | None = None, line_col: str = "line"
) -> DataFrame:
    """The rejected lines with their reason and full original text."""
    keep = list(keep or [])
    classified = classify_lines(lines, line_col)
    return classified.filter(F.col("_status") != GOOD).select(
        *[F.col(c) for c in keep], F.col("_status").alias("reason"), F.col(line_col)
    )


def archive_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Good lines as the text-only raw archive: seven trimmed fields under the stored names.

    The size keeps its text (a ``+`` or leading zeros stay); only the padding goes.
    """
    classified = classify_lines(lines, line_col)
    fields = F.col("_fields")
    return classified.filter(F.col("_status") == GOOD).select(
        *[java_trim(F.get(fields, i)).alias(name) for i, name in enumerate(ARCHIVE_NAMES)]
    )


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of tab-separated log files, one row per line, with the file path.

    Text is read as-is: no header handling, quoting or schema inference, so every line can be
    classified. :func:`read_numbered_lines` also says where in its file a line stands.
    """
    df = spark.read.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of log files with their place: ``file_name, line_no, line`` and, in front, the
    columns that folder names such as ``capture_id=7`` give.

    A line ends at a line feed only, and lines count from 1 in each file. Large files are read in
    several pieces at once. A piece doesn't know how many lines stand before it, so all lines are
    written below the checkpoint folder with their place inside their piece, and the pieces' sizes,
    one row for each, tell the rest.
    """
    files = spark.read.option("lineSep", "\n").text(paths)
    extra = [c for c in files.columns if c != "value"]
    lines = reliable_checkpoint(files.select(
        *extra,
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    ))
    pieces = lines.groupBy("file_name", "_piece").agg(F.min("_at").alias("_first"), F.count("_at").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_piece")) - F.col("_lines")
    offsets = pieces.select("file_name", "_piece", (before - F.col("_first") + 1).alias("_offset"))
    return lines.join(reliable_checkpoint(offsets), ["file_name", "_piece"]).select(
        *extra, "file_name", (F.col("_at") + F.col("_offset")).alias("line_no"), "line"
    )


def read_packet_log(spark: SparkSession, paths: str | list[str], on_bad: str = "fail") -> DataFrame:
    """Typed packets of tab-separated log files: ``file_name`` and the seven fields.

    ``on_bad='fail'`` (the default) raises on the first bad line, ``'drop'`` leaves bad lines
    out; :func:`quarantine_lines` over :func:`read_log_files` lists them instead.
    """
    return parse_log_lines(read_log_files(spark, paths), keep=["file_name"], on_bad=on_bad)
