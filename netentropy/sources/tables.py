"""Access to the stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<folder>/<name>.parquet``.

    Filters and column selections on the result reach the Parquet scan.
    """
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema=None,
) -> DataFrame:
    """Streaming read of table ``name``: ``<name>.parquet`` or ``<name>-*.parquet`` in
    ``folder``, each a file or a folder of part files, are picked up as they arrive.

    File streams need a fixed schema; by default it is taken from the files already there.
    """
    paths = f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    if schema is None:
        schema = spark.read.parquet(paths).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(paths)
