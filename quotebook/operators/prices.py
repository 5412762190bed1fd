"""Price extremes, first opens and the rise from first open to peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebook.functions.columns import finite
from quotebook.operators.bars import trailing_history
from quotebook.operators.ranking import rows_at_top


def price_extremes(bars: DataFrame) -> DataFrame:
    """All-time highest high and lowest low per symbol, each from its own column."""
    return bars.groupBy("stock_name").agg(
        F.max(finite("high")).alias("highest_price"),
        F.min(finite("low")).alias("lowest_price"),
    )


PRICE_EXTREMES_SQL = """
SELECT stock_name, max(high) AS highest_price, min(low) AS lowest_price FROM daily_bars GROUP BY 1
"""


def _first_open_key() -> Column:
    """Ordering key whose minimum is the first open.

    Earliest non-NULL date first, then a non-NULL open before a NULL one, then
    the smallest open. Rows without a date give NULL and are skipped by min.
    """
    o = finite("open")
    return F.when(F.col("trade_date").isNotNull(), F.struct(F.col("trade_date").alias("d"), o.isNull().alias("z"), o.alias("o")))


def first_open(bars: DataFrame) -> DataFrame:
    """Each symbol's earliest trade date and its open on that day.

    One aggregation per symbol; when the earliest day has several rows the
    smallest non-NULL open is taken.
    """
    return (
        bars.groupBy("stock_name")
        .agg(F.min(_first_open_key()).alias("f"))
        .where(F.col("f").isNotNull())
        .select(F.col("f.d").alias("trade_date"), F.col("f.o").alias("open"), "stock_name")
    )


FIRST_OPEN_SQL = """
WITH d AS (SELECT stock_name, min(trade_date) AS trade_date FROM daily_bars GROUP BY 1)
SELECT d.trade_date, min(b.open) AS open, d.stock_name
FROM d JOIN daily_bars b ON b.stock_name = d.stock_name AND b.trade_date = d.trade_date
WHERE d.trade_date IS NOT NULL
GROUP BY d.trade_date, d.stock_name
"""


def peak_high_days(bars: DataFrame) -> DataFrame:
    """Every row whose high equals its symbol's all-time high."""
    rows = bars.select("trade_date", finite("high").alias("high"), "stock_name")
    return rows_at_top(rows, ["stock_name"], "high")


PEAK_HIGH_DAYS_SQL = """
SELECT trade_date, high, stock_name FROM daily_bars b
WHERE high = (SELECT max(high) FROM daily_bars x WHERE x.stock_name = b.stock_name)
"""


def rise_from_first_open(bars: DataFrame) -> DataFrame:
    """Per symbol, peak high minus first open, in price units, in one aggregation."""
    return bars.groupBy("stock_name").agg(
        (F.max(finite("high")) - F.min(_first_open_key())["o"]).alias("maximum_moved")
    )


_RISE_SQL = """
WITH src AS ({source}),
d AS (SELECT stock_name, min(trade_date) AS fd FROM src GROUP BY 1),
f AS (SELECT d.stock_name, min(s.open) AS fo FROM d JOIN src s
      ON s.stock_name = d.stock_name AND s.trade_date = d.fd GROUP BY 1),
p AS (SELECT stock_name, max(high) AS peak FROM src GROUP BY 1),
r AS (SELECT p.stock_name, p.peak - f.fo AS maximum_moved FROM p LEFT JOIN f ON p.stock_name = f.stock_name)
"""

RISE_FROM_FIRST_OPEN_SQL = _RISE_SQL.format(source="SELECT * FROM daily_bars") + "SELECT * FROM r"


def largest_rise(bars: DataFrame) -> DataFrame:
    """The symbols whose rise from first open to peak is the largest, ties kept."""
    return rows_at_top(rise_from_first_open(bars), [], "maximum_moved")


LARGEST_RISE_SQL = _RISE_SQL.format(source="SELECT * FROM daily_bars") + (
    "SELECT * FROM r WHERE maximum_moved = (SELECT max(maximum_moved) FROM r)"
)


def trailing_largest_rise(bars: DataFrame, years: int = 5) -> DataFrame:
    """Largest rise, measured only over the ``years`` before the latest trade date."""
    return largest_rise(trailing_history(bars, years=years))


TRAILING_LARGEST_RISE_SQL = _RISE_SQL.format(
    source="SELECT * FROM daily_bars WHERE trade_date > (SELECT max(trade_date) FROM daily_bars)"
    " - INTERVAL 60 MONTH"
) + "SELECT * FROM r WHERE maximum_moved = (SELECT max(maximum_moved) FROM r)"


def yearly_price_extremes(bars: DataFrame) -> DataFrame:
    """Highest high and lowest low per symbol and calendar year."""
    return (
        bars.where(F.col("trade_date").isNotNull())
        .groupBy("stock_name", F.year("trade_date").alias("year"))
        .agg(F.max(finite("high")).alias("highest_price"), F.min(finite("low")).alias("lowest_price"))
    )


YEARLY_PRICE_EXTREMES_SQL = """
SELECT stock_name, CAST(year(trade_date) AS INTEGER) AS year, max(high) AS highest_price, min(low) AS lowest_price
FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY 1, 2
"""


def index_price_extremes(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Highest high and lowest low over the member symbols of each index.

    Bars are reduced to one row per symbol before meeting the symbol master,
    so the join and the per-index step only see one row per symbol.
    """
    per_symbol = price_extremes(bars)
    members = tickers.where(F.col("index_name").isNotNull()).select(
        F.col("ticker").alias("stock_name"), "index_name"
    )
    return (
        per_symbol.join(members, on="stock_name", how="inner")
        .groupBy("index_name")
        .agg(
            F.count(F.lit(1)).alias("n_symbols"),
            F.max("highest_price").alias("highest_price"),
            F.min("lowest_price").alias("lowest_price"),
        )
    )


INDEX_PRICE_EXTREMES_SQL = """
SELECT t.index_name, count(DISTINCT b.stock_name) AS n_symbols,
       max(b.high) AS highest_price, min(b.low) AS lowest_price
FROM daily_bars b JOIN tickers t ON b.stock_name = t.ticker
WHERE t.index_name IS NOT NULL GROUP BY 1
"""


def symbol_summary(bars: DataFrame) -> DataFrame:
    """One profile row per symbol from a single aggregation over its bars."""
    agg = bars.groupBy("stock_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min(_first_open_key())["o"].alias("first_open"),
        F.max(finite("high")).alias("highest_price"),
        F.min(finite("low")).alias("lowest_price"),
        F.avg("volume").alias("avg_volume"),
        F.stddev_samp("volume").alias("stddev_volume"),
    )
    return agg.withColumn("maximum_moved", F.col("highest_price") - F.col("first_open"))


SYMBOL_SUMMARY_SQL = _RISE_SQL.format(source="SELECT * FROM daily_bars") + """
SELECT b.stock_name, count(*) AS n_rows, min(b.trade_date) AS first_date, max(b.trade_date) AS last_date,
       any_value(f.fo) AS first_open, max(b.high) AS highest_price, min(b.low) AS lowest_price,
       avg(b.volume) AS avg_volume, stddev_samp(b.volume) AS stddev_volume,
       any_value(r.maximum_moved) AS maximum_moved
FROM daily_bars b LEFT JOIN f ON b.stock_name = f.stock_name LEFT JOIN r ON b.stock_name = r.stock_name
GROUP BY b.stock_name
"""
