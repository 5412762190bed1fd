"""Traded-volume statistics per symbol, day, month and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.operators.bars import trailing_history
from quotebook.operators.ranking import rows_at_top

# Accuracy of percentile_approx. Its rank error can exceed n / accuracy by a fraction of
# a rank, so this is twice what an error of n / 10000 asks for.
MEDIAN_ACCURACY = 20000


def volume_stddev(bars: DataFrame) -> DataFrame:
    """Sample standard deviation of volume per symbol (NULL below two values)."""
    return bars.groupBy("stock_name").agg(F.stddev_samp("volume").alias("stddev_volume"))


VOLUME_STDDEV_SQL = "SELECT stock_name, stddev_samp(volume) AS stddev_volume FROM daily_bars GROUP BY 1"


def volume_mean_median(bars: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Mean and approximate lower median of volume per symbol.

    The median is an actual volume whose rank is within ``n / accuracy`` of
    ``ceil(n/2)``. ``percentile_approx`` merges fixed-size summaries, so a
    symbol with very many rows costs no more memory than any other.
    """
    return bars.groupBy("stock_name").agg(
        F.avg("volume").alias("mean"),
        F.percentile_approx("volume", 0.5, accuracy).alias("median"),
    )


VOLUME_MEAN_MEDIAN_SQL = """
SELECT stock_name, avg(volume) AS mean, quantile_disc(volume, 0.5) AS median
FROM daily_bars GROUP BY 1
"""


def average_volume(bars: DataFrame) -> DataFrame:
    """Mean volume per symbol over its whole history."""
    return bars.groupBy("stock_name").agg(F.avg("volume").alias("avg_volume"))


AVERAGE_VOLUME_SQL = "SELECT stock_name, avg(volume) AS avg_volume FROM daily_bars GROUP BY 1"


def highest_average_volume(bars: DataFrame) -> DataFrame:
    """The symbols whose mean volume equals the largest one, ties kept."""
    return rows_at_top(average_volume(bars), [], "avg_volume").select("stock_name")


HIGHEST_AVERAGE_VOLUME_SQL = """
WITH a AS (SELECT stock_name, avg(volume) AS v FROM daily_bars GROUP BY 1)
SELECT stock_name FROM a WHERE v = (SELECT max(v) FROM a)
"""


def daily_most_traded(bars: DataFrame) -> DataFrame:
    """Each day's rows at the day's largest volume, ordered by day.

    Ties are kept and repeated rows repeat; NULL dates and volumes never
    qualify, so a day with no volume has no rows.
    """
    dated = bars.select("trade_date", "stock_name", "volume").where(F.col("trade_date").isNotNull())
    return rows_at_top(dated, ["trade_date"], "volume").orderBy("trade_date")


DAILY_MOST_TRADED_SQL = """
SELECT trade_date, stock_name, volume FROM daily_bars b
WHERE trade_date IS NOT NULL
  AND volume = (SELECT max(volume) FROM daily_bars x WHERE x.trade_date = b.trade_date)
ORDER BY trade_date
"""


def most_traded_day_counts(bars: DataFrame) -> DataFrame:
    """Per symbol, the number of distinct days it had the day's largest volume."""
    return (
        daily_most_traded(bars)
        .groupBy("stock_name")
        .agg(F.countDistinct("trade_date").alias("days_led"))
    )


MOST_TRADED_DAY_COUNTS_SQL = """
WITH d AS (SELECT trade_date, max(volume) AS v FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY 1)
SELECT b.stock_name, count(DISTINCT b.trade_date) AS days_led
FROM daily_bars b JOIN d ON b.trade_date = d.trade_date AND b.volume = d.v
GROUP BY 1
"""


def lower_median(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = MEDIAN_ACCURACY, margin: int = 10
) -> DataFrame:
    """Exact lower median of ``value`` per group: the value at rank ``ceil(n/2)``.

    Returns ``keys, n_values, median`` for groups with at least one non-NULL
    value. Two passes, both partial (map-side) aggregations, so no group is
    ever gathered in one task and repeated values move as one count:

    1. per group, ``percentile_approx`` returns two values that bracket the
       median. They are asked for ``margin`` times the summary's rank error
       away from it, so the median always lies between them; where the
       summary is exact the band is exact too;
    2. per group, one aggregation counts the rows below the band and the rows
       of each distinct value inside it.

    A running sum over the band then finds the value at rank ``ceil(n/2)``.
    The band holds about ``2 * margin / accuracy`` of a group's values, so
    even a group with a large share of all rows gives a small window.
    """
    delta = margin / accuracy
    p_lo, p_hi = max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [p_lo, p_hi], accuracy).alias("__q"),
    ).select(*keys, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
    v = F.col(value)
    counted = (
        vals.groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__c"))
        .join(bounds, on=list(keys), how="inner")
        .where(v <= F.col("__hi"))
        .groupBy(*keys, "__n", F.when(v >= F.col("__lo"), v).alias("__v"))
        .agg(F.sum("__c").alias("__c"))
    )
    running = Window.partitionBy(*keys).orderBy(F.col("__v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        counted.withColumn("__cum", F.sum("__c").over(running))
        .where(F.col("__v").isNotNull() & (F.col("__cum") >= F.ceil(F.col("__n") / 2)))
        .groupBy(*keys)
        .agg(F.first("__n").alias("n_values"), F.min("__v").alias("median"))
    )


def exact_volume_median(bars: DataFrame) -> DataFrame:
    """Exact lower median of volume per symbol, with the count of volumes."""
    symbols = bars.select("stock_name").distinct()
    med = lower_median(bars, ["stock_name"], "volume")
    return symbols.join(med, on="stock_name", how="left").select(
        "stock_name",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_volumes"),
        F.col("median").alias("median_volume"),
    )


EXACT_VOLUME_MEDIAN_SQL = """
SELECT stock_name, count(volume) AS n_volumes, quantile_disc(volume, 0.5) AS median_volume
FROM daily_bars GROUP BY 1
"""


def approx_volume_quartiles(bars: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate first quartile, median and third quartile of volume per symbol."""
    q = F.percentile_approx("volume", [0.25, 0.5, 0.75], accuracy)
    return bars.groupBy("stock_name").agg(q.alias("q")).select(
        "stock_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")
    )


def approx_daily_volume_median(bars: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median volume across the day's rows, per trading day."""
    return (
        bars.where(F.col("trade_date").isNotNull() & F.col("volume").isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.percentile_approx("volume", 0.5, accuracy).alias("median_volume"),
        )
    )


def yearly_average_volume(bars: DataFrame) -> DataFrame:
    """Rows and mean volume per symbol and calendar year."""
    return (
        bars.where(F.col("trade_date").isNotNull())
        .groupBy("stock_name", F.year("trade_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("volume").alias("avg_volume"))
    )


YEARLY_AVERAGE_VOLUME_SQL = """
SELECT stock_name, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_rows, avg(volume) AS avg_volume
FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_most_traded(bars: DataFrame) -> DataFrame:
    """Per calendar month, the symbols with the largest total volume, ties kept."""
    totals = (
        bars.where(F.col("trade_date").isNotNull())
        .groupBy(F.trunc("trade_date", "month").alias("month"), "stock_name")
        .agg(F.sum("volume").alias("total_volume"))
    )
    return rows_at_top(totals, ["month"], "total_volume")


MONTHLY_MOST_TRADED_SQL = """
WITH t AS (SELECT date_trunc('month', trade_date)::DATE AS month, stock_name,
                  CAST(sum(volume) AS BIGINT) AS total_volume
           FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM t WHERE total_volume = (SELECT max(total_volume) FROM t x WHERE x.month = t.month)
"""


def volume_profile(bars: DataFrame) -> DataFrame:
    """Per symbol count, mean, sample deviation and exact lower median of volume."""
    stats = bars.groupBy("stock_name").agg(
        F.count("volume").alias("n_volumes"),
        F.avg("volume").alias("avg_volume"),
        F.stddev_samp("volume").alias("stddev_volume"),
    )
    med = lower_median(bars, ["stock_name"], "volume").select("stock_name", F.col("median").alias("median_volume"))
    return stats.join(med, on="stock_name", how="left")


def trailing_volume_profile(bars: DataFrame, years: int = 5) -> DataFrame:
    """Volume profile over the ``years`` before the latest trade date."""
    return volume_profile(trailing_history(bars, years=years))


TRAILING_VOLUME_PROFILE_SQL = """
SELECT stock_name, count(volume) AS n_volumes, avg(volume) AS avg_volume,
       stddev_samp(volume) AS stddev_volume, quantile_disc(volume, 0.5) AS median_volume
FROM daily_bars
WHERE trade_date > (SELECT max(trade_date) FROM daily_bars) - INTERVAL 60 MONTH
GROUP BY 1
"""
