"""Streams cut into sessions: bursts of download attempts, and silences between downloads.

A session goes on while the next event follows within a fixed gap. The state store keeps
sessions, not events, and merges two of them when a late event closes the gap between
them. There is no watermark, so an event counts however late it comes; every micro-batch
publishes the whole table of sessions anew.

Where one symbol brings a large share of the events, set
``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition`` to true: tasks
then merge its events before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebook.sources.payloads import with_records

RETRY_GAP = "10 minutes"
STALE_AFTER_DAYS = 30


def download_sessions(payloads: DataFrame, gap: str = RETRY_GAP) -> DataFrame:
    """Per symbol, its bursts of responses: how many there were, how many of use, and when the first of those came.

    Copies of a response count once. ``accepted_at`` is NULL if no response of the session
    could be used.
    """
    responses = (
        with_records(payloads)
        .select("payload_id", "stock_name", "fetched_at", F.col("records").isNotNull().alias("accepted"))
        .dropDuplicates(["payload_id"])
    )
    return (
        responses.groupBy("stock_name", F.session_window("fetched_at", gap).alias("session"))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            F.count("*").alias("n_responses"),
            F.count_if("accepted").alias("n_accepted"),
            F.min(F.when(F.col("accepted"), F.col("fetched_at"))).alias("accepted_at"),
        )
        .drop("session")
    )


def supplied_periods(loads: DataFrame, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per symbol, the periods in which no download came more than ``days`` days after the one before."""
    return (
        loads.groupBy("stock_name", F.session_window("loaded_at", f"{days} days").alias("session"))
        .agg(F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at"))
        .drop("session")
    )


def silences(periods: DataFrame, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """One alert for each download that was followed by more than ``days`` days without one.

    ``resumed_at`` is the next download, NULL if there is none; then the newest download of
    all symbols must be more than ``days`` days later.
    """
    newest = periods.agg(F.max("last_at")).first()[0]
    stale_at = F.col("last_at") + F.expr(f"INTERVAL '{days}' DAY")
    following = F.lead("first_at").over(Window.partitionBy("stock_name").orderBy("first_at"))
    return (
        periods.withColumn("resumed_at", following)
        .where(F.col("resumed_at").isNotNull() | (stale_at < F.lit(newest).cast("timestamp_ntz")))
        .select("stock_name", F.col("last_at").alias("last_loaded_at"), stale_at.alias("stale_at"), "resumed_at")
    )


def _start(
    sessions: DataFrame, checkpoint: str, output: str, available_now: bool, finish: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    def publish(result: DataFrame, batch_id: int) -> None:
        result.persist()  # the state is updated once, however often the result is read
        finish(result).write.mode("overwrite").parquet(output)
        result.unpersist()

    writer = sessions.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_download_sessions(
    payload_stream: DataFrame, checkpoint: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the table of download sessions at ``output`` current from a stream of responses."""
    return _start(download_sessions(payload_stream), checkpoint, output, available_now, lambda sessions: sessions)


def start_stale_symbols(loads_stream: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of alerts for symbols without downloads current from a stream of downloads.

    Time is that of the downloads, never the clock. An alert that a late download disproves
    is withdrawn.
    """
    return _start(supplied_periods(loads_stream), checkpoint, output, available_now, silences)
