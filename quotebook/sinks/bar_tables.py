"""Bar tables partitioned by symbol, replaced or merged one symbol at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def replace_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` under ``path`` partitioned by ``columns``, replacing only the partitions present.

    Uses dynamic partition overwrite: each partition present in ``df`` gets
    its whole folder replaced, other partitions are untouched. Rewriting the
    same input gives the same table, so a rerun after a failure is safe. The
    ``rebalance`` hint lets adaptive execution split a large partition over
    several files and merge small ones.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def replace_symbol_partitions(bars: DataFrame, path: str) -> None:
    """Write ``bars`` under ``path`` partitioned by symbol, replacing only those symbols."""
    replace_partitions(bars, path, ["stock_name"])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write exists at ``path``."""
    try:
        spark.read.format("binaryFile").load(f"{path.rstrip('/')}/_SUCCESS").limit(1).count()
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` when nothing is there yet.

    Partitioned tables written by dynamic partition overwrite carry no
    ``_SUCCESS`` marker, so presence of the folder is what counts here.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.inputFiles()
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)
