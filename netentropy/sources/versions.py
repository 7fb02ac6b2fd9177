"""Tables that are replaced as a whole without a moment in which no complete copy exists.

Each write makes a new folder ``<root>/version-<number>``. Readers take the newest folder that
Spark marked as complete, so a failed write leaves the table as it was. Earlier versions stay
until the owner of the table removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str, mark: str = "") -> list[int]:
    """Numbers of the version folders below ``root`` that hold ``mark``, in order."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version-*")
    files = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in files.globStatus(pattern) or []]
    if mark:
        folders = [f for f in folders if files.exists(sc._jvm.org.apache.hadoop.fs.Path(f, mark))]
    return sorted(int(f.getName().removeprefix("version-")) for f in folders)


def read_version(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of the table."""
    complete = _versions(spark, root, "_SUCCESS")
    if not complete:
        raise FileNotFoundError(f"{root} holds no complete version of a table")
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/version-{complete[-1]}")


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Writes ``df``, which may read the present version, as the next one."""
    number = max(_versions(df.sparkSession, root), default=0) + 1
    df.write.format(fmt).save(f"{root.rstrip('/')}/version-{number}")


def _batch_attempts(spark: SparkSession, root: str, batch: int | str = "*") -> list[str]:
    """Folders of the complete writes of a batch, or of all batches."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch={batch}/attempt=*/_SUCCESS")
    files = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    return [str(status.getPath().getParent()) for status in files.globStatus(pattern) or []]


def append_batch(df: DataFrame, root: str, batch: int) -> None:
    """Adds ``df`` to the table below ``root`` as batch number ``batch``, once: nothing changes if
    that batch is already complete, and what a failed write left behind is never read."""
    if not _batch_attempts(df.sparkSession, root, batch):
        df.write.parquet(f"{root.rstrip('/')}/batch={batch}/attempt={uuid.uuid4().hex}")


def read_batch_before(spark: SparkSession, root: str, batch: int) -> DataFrame | None:
    """The newest complete batch with a number below ``batch``; None if there is none."""
    numbers = {int(f.split("/batch=")[-1].split("/")[0]): f for f in _batch_attempts(spark, root)}
    earlier = [n for n in numbers if n < batch]
    return spark.read.parquet(numbers[max(earlier)]) if earlier else None


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All complete batches with their number in ``batch``; None before the first."""
    folders = _batch_attempts(spark, root)
    if not folders:
        return None
    return spark.read.option("basePath", root).parquet(*folders).drop("attempt")
