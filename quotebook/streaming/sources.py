"""Streaming readers for landing folders of Parquet files and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files landing in ``folder`` as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_csv_files_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, glob: str = "*.csv"
) -> DataFrame:
    """The paths of ``<ticker>.csv`` files landing in ``folder``.

    The file source hands every file to exactly one micro-batch and records it in the
    checkpoint. A file's path may come several times within its batch.
    """
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return reader.schema(schema).load(folder).select("path")
