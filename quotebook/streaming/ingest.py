"""Streaming ingestion: download logs, download responses and CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebook.plans import pipelines
from quotebook.schema import BAR_COLUMNS
from quotebook.sinks.bar_tables import read_or_empty
from quotebook.sources import payloads as P
from quotebook.sources.symbol_files import bars_from_lines, read_lines, rejected_files

INGESTED_FILES_SCHEMA = "file_name STRING, part STRING"


def _part(batch: DataFrame, batch_id: int) -> str:
    """A name for the batch that only its own replay has.

    Batch numbers start again under a new checkpoint; the query's id tells them apart.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


# Download log -> current bars -----------------------------------------------


def start_upsert_latest_bars(
    loads_stream: DataFrame, checkpoint: str, target: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of downloads into the bars table at ``target``.

    The newest download wins per (symbol, day) whatever the arrival order. A replayed
    batch replaces its own merge, and a new checkpoint adds merges of its own.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        pipelines.upsert_latest_bars(batch, target, _part(batch, batch_id))

    writer = loads_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


# Download responses -> bars and quarantine ------------------------------------


def start_payload_ingest(
    payload_stream: DataFrame, checkpoint: str, target_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest responses into per-symbol bars with a quarantine, surviving restarts.

    Each batch writes a part of its own: rejected responses to ``quarantine``, the bars
    of each symbol's latest accepted response to ``bars``, and, once these are complete,
    every response's status to ``status``. Readers pick the current responses.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        part = f"part={_part(batch, batch_id)}"
        P.rejected_payload_rows(batch).write.mode("overwrite").parquet(f"{target_dir}/quarantine/{part}")
        P.latest_payload_bars(batch).write.mode("overwrite").parquet(f"{target_dir}/bars/{part}")
        P.classify_payloads(batch).write.mode("overwrite").parquet(f"{target_dir}/status/{part}")

    writer = payload_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


def read_ingested_bars(spark: SparkSession, target_dir: str) -> DataFrame:
    """Bars of each symbol's latest accepted response over all batches.

    A response that several batches brought counts once, from the first of their parts.
    """
    status = spark.read.parquet(f"{target_dir}/status")
    parts = status.groupBy("payload_id").agg(F.min("part").alias("part"))
    current = P.latest_accepted_payloads(status).join(parts, "payload_id").select("stock_name", "payload_id", "part")
    bars = spark.read.parquet(f"{target_dir}/bars")
    return bars.join(current, on=["stock_name", "payload_id", "part"], how="left_semi").select(*BAR_COLUMNS, "payload_id")


def read_ingest_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rejected responses seen so far, one row per payload_id."""
    return spark.read.parquet(f"{target_dir}/quarantine").drop("part").dropDuplicates(["payload_id"])


def compact_payload_ingest(spark: SparkSession, target_dir: str, compacted: str) -> None:
    """Write the ingested responses to the new folder ``compacted`` as a single part.

    Bars of responses that newer ones replaced are left out. Run it while no batch is
    running, then go on ingesting into ``compacted`` with the same checkpoint.
    """
    part = f"part=compacted-{uuid.uuid4().hex}"
    read_ingest_quarantine(spark, target_dir).write.parquet(f"{compacted}/quarantine/{part}")
    read_ingested_bars(spark, target_dir).write.parquet(f"{compacted}/bars/{part}")
    status = spark.read.parquet(f"{target_dir}/status").drop("part").dropDuplicates(["payload_id"])
    status.write.parquet(f"{compacted}/status/{part}")


# CSV files -> bars -----------------------------------------------------------


def start_symbol_file_ingest(
    files_stream: DataFrame, checkpoint: str, target_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append the bars of newly arrived CSV files; list files rejected for their header.

    ``files_stream`` has the path of each new file. Each batch writes a part of its own
    and then lists its files, so that a file counts once, also when a new checkpoint
    delivers it again or a batch is replayed.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, _part(batch, batch_id)
        known = read_or_empty(spark, f"{target_dir}/files", INGESTED_FILES_SCHEMA).where(F.col("part") != part)
        new = batch.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name")).distinct()
        paths = [row["path"] for row in new.join(known, "file_name", "left_anti").collect()]
        if paths:
            lines = read_lines(spark, paths).persist()  # not read again for each output
            bars_from_lines(lines).write.mode("overwrite").parquet(f"{target_dir}/bars/part={part}")
            rejected_files(lines).write.mode("overwrite").parquet(f"{target_dir}/rejected/part={part}")
            names = lines.select("file_name").distinct()
            names.write.mode("overwrite").parquet(f"{target_dir}/files/part={part}")
            lines.unpersist()

    writer = files_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


def read_file_ingest(spark: SparkSession, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """All bars and all rejected files of completed batches."""
    done = spark.read.schema(INGESTED_FILES_SCHEMA).parquet(f"{target_dir}/files").select("part").distinct()
    bars, rejected = (spark.read.parquet(f"{target_dir}/{x}").join(done, "part", "left_semi") for x in ("bars", "rejected"))
    return bars.select(*BAR_COLUMNS), rejected.drop("part")
