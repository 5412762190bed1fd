"""The download log: current bars, latest downloads, revisions and staleness.

Every download re-delivers a trailing window of days, so one (symbol, day)
appears in many downloads. The current bar is the row of the download with
the latest ``loaded_at``, ties going to the larger ``load_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.operators.ranking import rows_at_top
from quotebook.schema import BAR_COLUMNS

_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def _newest_first_key() -> Column:
    """A struct whose maximum is the newest row: (loaded_at, load_id, values)."""
    return F.struct("loaded_at", "load_id", *_VALUE_COLUMNS)


def latest_bars(loads: DataFrame) -> DataFrame:
    """One row per (symbol, day): the bar of the newest download, taken whole.

    A plain ``max`` over a struct led by (loaded_at, load_id) picks the winner.
    Partial aggregation keeps one candidate per key and map task, so a day
    delivered by thousands of downloads still shuffles one row per task.
    Copies of a row and re-applied downloads cannot change the result.
    """
    return (
        loads.groupBy("stock_name", "trade_date")
        .agg(F.max(_newest_first_key()).alias("w"))
        .select("stock_name", "trade_date", *[F.col("w." + c).alias(c) for c in _VALUE_COLUMNS],
                F.col("w.load_id").alias("load_id"), F.col("w.loaded_at").alias("loaded_at"))
    )


LATEST_BARS_SQL = """
SELECT stock_name, trade_date, open, high, low, close, volume, load_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_name, trade_date
                               ORDER BY loaded_at DESC, load_id DESC) AS rn
  FROM bar_loads) WHERE rn = 1
"""


def current_bars(loads: DataFrame) -> DataFrame:
    """The current bars in the plain bars layout (no load columns)."""
    return latest_bars(loads).select(*BAR_COLUMNS)


def replace_symbol_history(loads: DataFrame) -> DataFrame:
    """Each symbol's rows from its newest download only, one per trade date.

    Days that only older downloads delivered are dropped. Every map task first cuts
    its rows to the newest download it saw per symbol, so little reaches the shuffle.
    """
    rows = rows_at_top(loads, ["stock_name"], F.struct("loaded_at", "load_id"))
    return rows.dropDuplicates(["stock_name", "trade_date"]).select(*BAR_COLUMNS, "load_id", "loaded_at")


REPLACE_SYMBOL_HISTORY_SQL = """
WITH w AS (SELECT stock_name, arg_max(load_id, (loaded_at, load_id)) AS load_id FROM bar_loads GROUP BY 1)
SELECT DISTINCT b.stock_name, b.trade_date, b.open, b.high, b.low, b.close, b.volume, b.load_id, b.loaded_at
FROM bar_loads b JOIN w ON b.stock_name = w.stock_name AND b.load_id = w.load_id
"""


def load_revisions(loads: DataFrame) -> DataFrame:
    """(symbol, day) pairs delivered with two or more distinct (close, volume) pairs.

    Two two-level aggregations, one over distinct downloads and one over
    distinct versions, both keyed by (symbol, day), so their join needs no
    further shuffle. Dealing the rows out by that key beforehand serves both.
    """
    key = ["stock_name", "trade_date"]
    loads = loads.select(*key, "load_id", "close", "volume").repartition(*key)
    n_loads = loads.select(*key, "load_id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_loads"))
    versions = (
        loads.select(*key, "close", "volume")
        .distinct()
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("n_versions") >= 2)
    )
    return versions.join(n_loads, on=key, how="inner").select(
        *key, "n_loads", "n_versions", "min_close", "max_close"
    )


LOAD_REVISIONS_SQL = """
WITH v AS (SELECT stock_name, trade_date, count(*) AS n_versions, min(close) AS min_close, max(close) AS max_close
           FROM (SELECT DISTINCT stock_name, trade_date, close, volume FROM bar_loads) GROUP BY 1, 2),
l AS (SELECT stock_name, trade_date, count(DISTINCT load_id) AS n_loads FROM bar_loads GROUP BY 1, 2)
SELECT v.stock_name, v.trade_date, l.n_loads, v.n_versions, v.min_close, v.max_close
FROM v JOIN l USING (stock_name, trade_date) WHERE v.n_versions >= 2
"""


def load_summary(loads: DataFrame) -> DataFrame:
    """One row per download: symbol, landing time, days delivered and staleness."""
    per_day = loads.select("load_id", "stock_name", "loaded_at", "trade_date").distinct()
    return (
        per_day.groupBy("load_id")
        .agg(
            F.max("stock_name").alias("stock_name"),
            F.max("loaded_at").alias("loaded_at"),
            F.count("trade_date").alias("n_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        .withColumn("lag_days", F.datediff(F.to_date("loaded_at"), F.col("last_date")))
    )


LOAD_SUMMARY_SQL = """
SELECT load_id, any_value(stock_name) AS stock_name, any_value(loaded_at) AS loaded_at,
       count(DISTINCT trade_date) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(datediff('day', max(trade_date), CAST(any_value(loaded_at) AS DATE)) AS INTEGER) AS lag_days
FROM bar_loads GROUP BY load_id
"""


def bar_version_history(loads: DataFrame) -> DataFrame:
    """Every bar's versions, as downloads revised it, and when each was the known one.

    A download that changes a value of the bar before it starts a version; values that
    return after a change are a new version. ``valid_to`` is NULL for the last one.
    """
    key = ["stock_name", "trade_date"]
    deliveries = Window.partitionBy(*key).orderBy("loaded_at", "load_id")
    values = F.struct(*_VALUE_COLUMNS)
    numbered = (
        # dealt out by bar first: dropping copies and both windows then need no further shuffle
        loads.select(*key, "loaded_at", "load_id", *_VALUE_COLUMNS)
        .repartition(*key)
        .distinct()
        .withColumn("n", F.row_number().over(deliveries))
        .withColumn("n_all", F.count("*").over(Window.partitionBy(*key)))
        .withColumn("before", F.lag(values).over(deliveries))
    )
    following = lambda c: F.lead(c).over(deliveries)
    return numbered.where(~values.eqNullSafe(F.col("before"))).select(
        *key,
        F.row_number().over(deliveries).cast("bigint").alias("version"),
        *_VALUE_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        following("loaded_at").alias("valid_to"),
        (F.coalesce(following("n"), F.col("n_all") + 1) - F.col("n")).alias("n_loads"),
    )


BAR_VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM bar_loads),
marked AS (
  SELECT *, coalesce(row(open, high, low, close, volume) IS DISTINCT FROM lag(row(open, high, low, close, volume)) OVER w, true)
            AS changed
  FROM d WINDOW w AS (PARTITION BY stock_name, trade_date ORDER BY loaded_at, load_id)),
numbered AS (
  SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY stock_name, trade_date ORDER BY loaded_at, load_id) AS version
  FROM marked),
versions AS (
  SELECT stock_name, trade_date, CAST(version AS BIGINT) AS version, any_value(open) AS open, any_value(high) AS high,
         any_value(low) AS low, any_value(close) AS close, any_value(volume) AS volume,
         min(loaded_at) AS valid_from, count(*) AS n_loads
  FROM numbered GROUP BY 1, 2, 3)
SELECT stock_name, trade_date, version, open, high, low, close, volume, valid_from,
       lead(valid_from) OVER (PARTITION BY stock_name, trade_date ORDER BY version) AS valid_to, n_loads
FROM versions
"""


_CURRENT_BARS_CTE = """
WITH current_bars AS (
  SELECT stock_name, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_name, trade_date
                                 ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM bar_loads) WHERE rn = 1
)
"""

LATEST_BARS_DAILY_TOP_MOVERS_SQL = _CURRENT_BARS_CTE + """
, moves AS (SELECT trade_date, stock_name, (close - open) / nullif(open, 0) * 100 AS m FROM current_bars),
valid AS (SELECT * FROM moves WHERE m IS NOT NULL),
ext AS (SELECT trade_date, max(m) AS hi, min(m) AS lo FROM valid GROUP BY 1)
SELECT g.trade_date, g.stock_name AS max_stock, g.m AS positive, l.stock_name AS min_stock, l.m AS negative
FROM valid g JOIN ext e ON g.trade_date = e.trade_date AND g.m = e.hi
JOIN valid l ON l.trade_date = e.trade_date AND l.m = e.lo
"""

LATEST_BARS_VOLUME_STATS_SQL = _CURRENT_BARS_CTE + """
SELECT stock_name, count(volume) AS n_volumes, avg(volume) AS avg_volume,
       stddev_samp(volume) AS stddev_volume, quantile_disc(volume, 0.5) AS median_volume
FROM current_bars GROUP BY 1
"""

LATEST_BARS_PRICE_EXTREMES_SQL = _CURRENT_BARS_CTE + """
SELECT stock_name, max(high) AS highest_price, min(low) AS lowest_price FROM current_bars GROUP BY 1
"""
