"""Parquet tables of a data folder: ``<name>.parquet`` is a file or a folder of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import accept_repeated_keys


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for streaming reads, which take a single file only as a pattern."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table. Column pruning and filters reach the Parquet scan."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the Parquet files in ``folder``, or with ``name`` of that table in it.

    Files that land later are picked up as well. The schema is taken from those present.
    """
    accept_repeated_keys(spark)
    now, stream = (folder, folder) if name is None else (table_path(folder, name), stream_path(folder, name))
    reader = spark.readStream.schema(spark.read.parquet(now).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream)
