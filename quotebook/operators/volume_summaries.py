"""Volume quantiles of any span of months from small stored summaries.

A month's volumes are kept as one quantile sketch of a few kilobytes. Sketches of several
months merge into that of their span, so a question about years of bars reads only a row
per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch: the rank error is about 0.4 % of the volumes, also after merging.
SKETCH_SIZE = 800
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def monthly_volume_summaries(bars: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per calendar month, the sketch of all its volumes; rows without a date or volume don't count."""
    return (
        bars.where("trade_date IS NOT NULL AND volume IS NOT NULL")
        .groupBy(F.trunc("trade_date", "month").alias("month"))
        .agg(F.kll_sketch_agg_bigint("volume", sketch_size).alias("volumes"))
    )


def volume_quantiles_of_spans(summaries: DataFrame) -> DataFrame:
    """Number and approximate quartiles of the volumes in every span of months.

    There is a row for each first and last month among those of ``summaries``. The
    quartiles are volumes that occur in the span.
    """
    # the calendar bounds how many months there are
    months = [row["month"] for row in summaries.select("month").orderBy("month").collect()]
    if not months:
        return summaries.selectExpr(
            "month AS first_month", "month AS last_month", "0L AS n_volumes", *[f"0L AS {name}" for name in QUARTILES]
        )
    starts = F.filter(F.array(*map(F.lit, months)), lambda month: month <= F.col("last_month"))
    spans = summaries.withColumnRenamed("month", "last_month").withColumn("first_month", F.explode(starts))
    # each span's sketch is that of the span one month shorter with one more month
    growing = Window.partitionBy("first_month").orderBy("last_month")
    merged = spans.withColumn("volumes", F.kll_merge_agg_bigint("volumes").over(growing))
    return merged.select(
        "first_month",
        "last_month",
        F.kll_sketch_get_n_bigint("volumes").alias("n_volumes"),
        *[F.kll_sketch_get_quantile_bigint("volumes", F.lit(rank)).alias(name) for name, rank in QUARTILES.items()],
    )
