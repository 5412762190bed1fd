"""Each day's top rows kept current over a stream of bars, late bars included.

The state is the candidate rows only: for each day, the rows at the day's
largest (and, for movers, smallest) value, copies included. A new batch can
only replace a day's candidates by rows at a better value or add ties, so
``top(state + batch)`` is the top of everything seen.

The state lives in two alternating slots: batch ``k`` reads slot
``(k - 1) % 2`` and writes slot ``k % 2``. A batch runs only after the one
before it has committed, and a replayed batch never touches the slot it
reads, so a replay recomputes exactly what it wrote before, while storage
stays at two copies of a few rows per day however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebook.functions.columns import move_pct
from quotebook.operators.ranking import rows_at_top
from quotebook.sinks.bar_tables import table_exists

MOVER_STATE_SCHEMA = "trade_date DATE, stock_name STRING, value DOUBLE, side STRING"
TRADED_STATE_SCHEMA = "trade_date DATE, stock_name STRING, value BIGINT, side STRING"


def state_slot(state_dir: str, batch_id: int) -> str:
    """The slot batch ``batch_id`` writes its state to."""
    return f"{state_dir}/slot={batch_id % 2}"


def _previous_state(spark: SparkSession, state_dir: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    path = state_slot(state_dir, batch_id - 1)
    if not table_exists(spark, path):
        raise RuntimeError(f"missing state of batch {batch_id - 1} under {state_dir}")
    return spark.read.schema(schema).parquet(path)


def _top_sides(pool: DataFrame, state: DataFrame, sides: dict[str, bool]) -> DataFrame:
    """New candidate state: per day and side, the top rows of the old state plus ``pool``.

    Every new row joins each side once; the key is the value, negated on a
    side that keeps the smallest, so one tie-keeping top-1 per (day, side)
    serves all sides in a single pass.
    """
    names = list(sides)
    arriving = pool.select("trade_date", "stock_name", "value", F.explode(F.array(*[F.lit(n) for n in names])).alias("side"))
    candidates = state.select("trade_date", "stock_name", "value", "side").unionByName(arriving)
    key = F.col("value")
    for name, largest in sides.items():
        if not largest:
            key = F.when(F.col("side") == name, -F.col("value")).otherwise(key)
    top = rows_at_top(candidates.withColumn("__key", key), ["trade_date", "side"], "__key")
    return top.drop("__key")


def movers_from_state(state: DataFrame) -> DataFrame:
    """Pairs of each day's gainer and loser candidates."""
    gain = state.where(F.col("side") == "max").select(
        "trade_date", F.col("stock_name").alias("max_stock"), F.col("value").alias("positive")
    )
    lose = state.where(F.col("side") == "min").select(
        "trade_date", F.col("stock_name").alias("min_stock"), F.col("value").alias("negative")
    )
    return gain.join(lose, on="trade_date", how="inner").select(
        "trade_date", "max_stock", "positive", "min_stock", "negative"
    )


def most_traded_from_state(state: DataFrame) -> DataFrame:
    return state.select("trade_date", "stock_name", F.col("value").alias("volume")).orderBy("trade_date")


def _start(
    rows: DataFrame,
    sides: dict[str, bool],
    schema: str,
    result: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    state_dir: str,
    output: str,
    available_now: bool,
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _previous_state(spark, state_dir, batch_id, schema)
        new_state = _top_sides(batch, previous, sides)
        path = state_slot(state_dir, batch_id)
        new_state.write.mode("overwrite").parquet(path)
        result(spark.read.schema(schema).parquet(path)).write.mode("overwrite").parquet(output)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_top_movers(
    bars_stream: DataFrame, checkpoint: str, state_dir: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each day's gainer/loser pairs current in ``output``."""
    rows = bars_stream.select(
        "trade_date", "stock_name", move_pct("open", "close").alias("value")
    ).where(F.col("trade_date").isNotNull() & F.col("value").isNotNull())
    return _start(
        rows, {"max": True, "min": False}, MOVER_STATE_SCHEMA, movers_from_state,
        checkpoint, state_dir, output, available_now,
    )


def start_daily_most_traded(
    bars_stream: DataFrame, checkpoint: str, state_dir: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each day's highest-volume rows current in ``output``."""
    rows = bars_stream.select("trade_date", "stock_name", F.col("volume").alias("value")).where(
        F.col("trade_date").isNotNull() & F.col("value").isNotNull()
    )
    return _start(
        rows, {"max": True}, TRADED_STATE_SCHEMA, most_traded_from_state,
        checkpoint, state_dir, output, available_now,
    )
