"""Running per-symbol aggregates over a stream of bars.

The batch operators are plain ``groupBy().agg()`` calls, so applied to a
streaming DataFrame they become stateful streaming aggregations: the state
store keeps one partial aggregate per symbol (sum and count, moments, a
fixed-size quantile summary), never the rows. Each micro-batch publishes the
full result table, which is small (one row per symbol), by overwriting it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotebook.operators.prices import price_extremes
from quotebook.operators.volume import average_volume, volume_mean_median, volume_stddev

# Accuracy of the running median. Each symbol's state is a quantile summary
# whose size grows with the accuracy; 1000 keeps the rank error within n/1000
# while holding the state of many thousands of symbols in memory.
RUNNING_MEDIAN_ACCURACY = 1000


def running_volume_mean_median(bars: DataFrame) -> DataFrame:
    """Mean and approximate median of volume per symbol, with streaming-sized state."""
    return volume_mean_median(bars, accuracy=RUNNING_MEDIAN_ACCURACY)


RUNNING_AGGREGATES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "average_volume": average_volume,
    "volume_stddev": volume_stddev,
    "volume_mean_median": running_volume_mean_median,
    "price_extremes": price_extremes,
}


def start_running_aggregate(
    bars_stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    output: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``aggregate`` over ``bars_stream``, publishing the result to ``output``."""

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(output)

    writer = (
        aggregate(bars_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
