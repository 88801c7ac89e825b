"""Read the landing workload's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Files that a stream takes at once have about so many bytes, however many they are.
BYTES_PER_BATCH = 128 << 20


def file_stream(spark: SparkSession, files: str, schema, max_files: int, max_bytes: int | None = None) -> DataFrame:
    """``files`` as a stream whose micro-batches hold ``max_files`` files, or with ``max_bytes`` files of about that size.

    A micro-batch has a cost of its own, so a table of many small files is read
    in batches by size: their number then follows the bytes and not the files.
    A file is never split, so a larger one is a batch by itself.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_bytes is None else ("maxBytesPerTrigger", max_bytes)
    return spark.readStream.schema(schema).option(*limit).parquet(files)


def table_files(folder: str, pattern: str | None = None) -> str:
    """The path of a table for a stream: all of a folder, or what ``pattern`` names in it.

    The pattern is part of the path, so it finds a single file as well as a
    folder of part files; Spark's own name filter would look at the part files' names.
    """
    return f"{folder.rstrip('/')}/{pattern}" if pattern else folder
