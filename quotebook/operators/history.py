"""Analyses along a symbol's history: volatility, months, drawdowns, crossovers, missing days.

Each first reduces a symbol's rows to one per day, so a window over a symbol holds its
trading days and no repeats, however often its bars were stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotebook.functions.columns import finite, move_pct
from quotebook.operators.quality import smallest_bars


def _by_day() -> WindowSpec:
    return Window.partitionBy("stock_name").orderBy("trade_date")


def symbol_rolling_volatility(bars: DataFrame, n_bars: int = 20) -> DataFrame:
    """Per symbol and day, the sample deviation of the moves of the last ``n_bars`` bars.

    A day's bar has the smallest of its rows' moves. Bars without a move take up a place
    but add no value.
    """
    days = (
        bars.where("trade_date IS NOT NULL")
        .groupBy("stock_name", "trade_date")
        .agg(F.min(move_pct()).alias("move"))
    )
    last = _by_day().rowsBetween(1 - n_bars, 0)
    return days.select(
        "stock_name",
        "trade_date",
        F.count("move").over(last).alias("n_moves"),
        F.stddev_samp("move").over(last).alias("volatility"),
    )


SYMBOL_ROLLING_VOLATILITY_SQL = """
WITH days AS (
  SELECT stock_name, trade_date,
         min(CASE WHEN NOT isnan(open) AND NOT isnan(close) THEN (close - open) / nullif(open, 0) * 100 END) AS move
  FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY 1, 2)
SELECT stock_name, trade_date, count(move) OVER w AS n_moves, stddev_samp(move) OVER w AS volatility
FROM days WINDOW w AS (PARTITION BY stock_name ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One open, high, low, close and volume bar per symbol and calendar month.

    Of several rows on one day the smallest counts, compared column by column with
    missing values last.
    """
    days = smallest_bars(bars.where("trade_date IS NOT NULL"))
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct("trade_date", c))
    return days.groupBy("stock_name", F.trunc("trade_date", "month").alias("month")).agg(
        F.count("*").alias("n_days"),
        F.min(dated("open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(dated("close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
    )


MONTHLY_BARS_SQL = """
WITH clean AS (
  SELECT stock_name, trade_date, volume, CASE WHEN NOT isnan(open) THEN open END AS open,
         CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
         CASE WHEN NOT isnan(close) THEN close END AS close
  FROM daily_bars WHERE trade_date IS NOT NULL),
days AS (
  SELECT * FROM clean QUALIFY row_number() OVER (
    PARTITION BY stock_name, trade_date
    ORDER BY open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, volume NULLS LAST) = 1)
SELECT stock_name, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS n_days,
       arg_min(open, trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM days GROUP BY 1, 2
"""


def daily_closes(bars: DataFrame) -> DataFrame:
    """The smallest finite close above 0 of each symbol and day."""
    return (
        bars.where(F.col("trade_date").isNotNull() & (finite("close") > 0) & (F.col("close") < float("inf")))
        .groupBy("stock_name", "trade_date")
        .agg(F.min("close").alias("close"))
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per symbol, the deepest fall of the close from an earlier peak, and the recovery.

    A day counts with its smallest close above 0. Of equal falls the earliest counts.
    """
    days = daily_closes(bars).withColumn("peak", F.max("close").over(_by_day()))
    drop = (F.col("close") - F.col("peak")) / F.col("peak") * 100
    deepest = days.groupBy("stock_name").agg(F.min(F.struct(drop.alias("drop"), "trade_date", "peak")).alias("d"))
    date_if = lambda condition: F.min(F.when(condition, F.col("trade_date")))
    return (
        days.join(deepest, "stock_name")
        .groupBy("stock_name", "d")
        .agg(
            date_if(F.col("close") == F.col("d.peak")).alias("peak_date"),
            date_if((F.col("trade_date") > F.col("d.trade_date")) & (F.col("close") >= F.col("d.peak"))).alias("recovery_date"),
        )
        .select(
            "stock_name",
            F.col("d.drop").alias("max_drawdown"),
            "peak_date",
            F.col("d.peak").alias("peak_close"),
            F.col("d.trade_date").alias("trough_date"),
            "recovery_date",
        )
    )


MAX_DRAWDOWN_SQL = """
WITH days AS (
  SELECT stock_name, trade_date, min(close) AS close FROM daily_bars
  WHERE trade_date IS NOT NULL AND NOT isnan(close) AND close > 0 GROUP BY 1, 2),
peaks AS (SELECT *, max(close) OVER (PARTITION BY stock_name ORDER BY trade_date) AS peak FROM days),
drops AS (SELECT *, (close - peak) / peak * 100 AS fall FROM peaks),
deepest AS (SELECT * FROM drops QUALIFY row_number() OVER (PARTITION BY stock_name ORDER BY fall, trade_date) = 1)
SELECT d.stock_name, d.fall AS max_drawdown,
       (SELECT min(trade_date) FROM days x WHERE x.stock_name = d.stock_name AND x.close = d.peak) AS peak_date,
       d.peak AS peak_close, d.trade_date AS trough_date,
       (SELECT min(trade_date) FROM days x WHERE x.stock_name = d.stock_name AND x.trade_date > d.trade_date
          AND x.close >= d.peak) AS recovery_date
FROM deepest d
"""


def longest_rising_runs(bars: DataFrame) -> DataFrame:
    """Per symbol, its longest unbroken run of rising closes, the earliest of equally long ones.

    A day counts with its smallest close above 0 and rises if that is above the close of the
    symbol's previous day, however long ago. ``start_date`` is the day before the first rise.
    Symbols that never rise have no row.
    """
    days = daily_closes(bars)
    rises = F.coalesce(F.col("close") > F.lag("close").over(_by_day()), F.lit(False))
    # a day that doesn't rise starts a run, which goes on until the next such day
    runs = days.withColumn("starts", F.when(rises, 0).otherwise(1)).withColumn("run", F.sum("starts").over(_by_day()))
    day = F.struct("trade_date", "close")
    longest = (
        runs.groupBy("stock_name", "run")
        .agg((F.count("*") - 1).alias("n_rises"), F.min(day).alias("first"), F.max(day).alias("last"))
        .where("n_rises > 0")
        .groupBy("stock_name")
        .agg(F.min(F.struct((-F.col("n_rises")).alias("k"), "first", "last")).alias("r"))
    )
    return longest.select(
        "stock_name",
        (-F.col("r.k")).alias("n_rises"),
        F.col("r.first.trade_date").alias("start_date"),
        F.col("r.last.trade_date").alias("end_date"),
        ((F.col("r.last.close") - F.col("r.first.close")) / F.col("r.first.close") * 100).alias("gain"),
    )


LONGEST_RISING_RUNS_SQL = """
WITH days AS (
  SELECT stock_name, trade_date, min(close) AS close FROM daily_bars
  WHERE trade_date IS NOT NULL AND isfinite(close) AND close > 0 GROUP BY 1, 2),
marked AS (
  SELECT *, coalesce(close > lag(close) OVER w, false) AS rises FROM days
  WINDOW w AS (PARTITION BY stock_name ORDER BY trade_date)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT rises) OVER (PARTITION BY stock_name ORDER BY trade_date) AS run FROM marked),
runs AS (
  SELECT stock_name, count(*) - 1 AS n_rises, min(trade_date) AS start_date, max(trade_date) AS end_date,
         (arg_max(close, trade_date) - arg_min(close, trade_date)) / arg_min(close, trade_date) * 100 AS gain
  FROM numbered GROUP BY stock_name, run HAVING count(*) > 1)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY stock_name ORDER BY n_rises DESC, start_date) = 1
"""


def backtest_average_crossover(bars: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Per symbol, what holding the stock only above its long-run average would have earned.

    The stock is held from the close of each bar whose last ``short`` closes have a
    higher mean than its last ``long`` ones, until the next bar's close. Growth is a
    factor, without costs or dividends; ``hold_growth`` is that of holding the stock
    from the first bar with a full long average on. Symbols without one are left out.
    """
    # rounded, so that equal means compare equal whatever the order of their sums
    mean = lambda n: F.round(F.avg("close").over(_by_day().rowsBetween(1 - n, 0)), 8)
    held = (
        daily_closes(bars)
        .withColumn("n", F.row_number().over(_by_day()))
        .withColumn("following", F.lead("close").over(_by_day()))
        .withColumn("held", (F.col("n") >= long) & (mean(short) > mean(long)))
        .withColumn("held_before", F.lag("held", 1, False).over(_by_day()))
    )
    invested = F.col("held") & F.col("following").isNotNull()
    return (
        held.groupBy("stock_name")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(invested & ~F.col("held_before")).alias("n_entries"),
            F.coalesce(F.product(F.when(invested, F.col("following") / F.col("close"))), F.lit(1.0)).alias("strategy_growth"),
            (F.max_by("close", "n") / F.max(F.when(F.col("n") == long, F.col("close")))).alias("hold_growth"),
        )
        .where(F.col("n_bars") >= long)
    )


BACKTEST_AVERAGE_CROSSOVER_SQL = """
WITH days AS (
  SELECT stock_name, trade_date, min(close) AS close FROM daily_bars
  WHERE trade_date IS NOT NULL AND NOT isnan(close) AND close > 0 GROUP BY 1, 2),
means AS (
  SELECT stock_name, trade_date, close, row_number() OVER w AS n, lead(close) OVER w AS following,
         round(avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW), 8) AS short,
         round(avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW), 8) AS long
  FROM days WINDOW w AS (PARTITION BY stock_name ORDER BY trade_date)),
held AS (SELECT *, n >= 200 AND short > long AS held FROM means),
entries AS (SELECT *, lag(held, 1, false) OVER (PARTITION BY stock_name ORDER BY trade_date) AS held_before FROM held)
SELECT stock_name, count(*) AS n_bars,
       count(*) FILTER (held AND following IS NOT NULL AND NOT held_before) AS n_entries,
       coalesce(product(following / close) FILTER (held AND following IS NOT NULL), 1) AS strategy_growth,
       arg_max(close, n) / max(close) FILTER (n = 200) AS hold_growth
FROM entries GROUP BY 1 HAVING count(*) >= 200
"""


def symbol_index_beta(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per index member, beta and correlation of its daily moves with those of its index.

    An index's move is the plain mean over its members. A symbol's day counts with the
    smallest of its rows' moves. Both figures are NULL below two days or where a
    variance they divide by is 0.
    """
    members = tickers.where("index_name IS NOT NULL").select(F.col("ticker").alias("stock_name"), "index_name")
    moves = (
        bars.select("stock_name", "trade_date", move_pct().alias("move"))
        .where("trade_date IS NOT NULL AND move IS NOT NULL")
        .groupBy("stock_name", "trade_date")
        .agg(F.min("move").alias("move"))
        .join(members, "stock_name")
    )
    index_moves = moves.groupBy("index_name", "trade_date").agg(F.avg("move").alias("index_move"))
    beta = F.try_divide(F.covar_pop("move", "index_move"), F.var_pop("index_move"))
    correlation = F.try_divide(F.covar_pop("move", "index_move"), F.stddev_pop("move") * F.stddev_pop("index_move"))
    return (
        moves.join(index_moves, ["index_name", "trade_date"])
        .groupBy("stock_name", "index_name")
        .agg(F.count("*").alias("n_days"), beta.alias("beta"), correlation.alias("correlation"))
    )


SYMBOL_INDEX_BETA_SQL = """
WITH moves AS (
  SELECT stock_name, index_name, trade_date, min((close - open) / open * 100) AS move
  FROM daily_bars JOIN tickers ON ticker = stock_name
  WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND open <> 0 AND NOT isnan(open) AND NOT isnan(close)
  GROUP BY 1, 2, 3),
indexes AS (SELECT index_name, trade_date, avg(move) AS index_move FROM moves GROUP BY 1, 2)
SELECT stock_name, index_name, count(*) AS n_days,
       covar_pop(move, index_move) / nullif(var_pop(index_move), 0) AS beta,
       covar_pop(move, index_move) / nullif(stddev_pop(move) * stddev_pop(index_move), 0) AS correlation
FROM moves JOIN indexes USING (index_name, trade_date) GROUP BY 1, 2
"""


def load_coverage_gaps(loads: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol, the trading days between its first and last download that none delivered.

    Every day on which any symbol has a bar or a download is a trading day. Trading days
    are numbered, so a gap is a jump in a symbol's numbers, and only gaps are unfolded.
    """
    every = loads.select("trade_date").union(bars.select("trade_date")).where("trade_date IS NOT NULL").distinct()
    # one row per calendar day at most, so a single window is enough
    numbered = every.withColumn("day", F.row_number().over(Window.orderBy("trade_date")))
    delivered = loads.select("stock_name", "trade_date").distinct().join(numbered, "trade_date")
    following = F.lead("day").over(Window.partitionBy("stock_name").orderBy("day"))
    return (
        delivered.withColumn("following", following)
        .where("following > day + 1")
        .select("stock_name", F.explode(F.sequence(F.col("day") + 1, F.col("following") - 1)).alias("day"))
        .join(numbered, "day")
        .select("stock_name", "trade_date")
    )


LOAD_COVERAGE_GAPS_SQL = """
WITH days AS (SELECT trade_date FROM bar_loads UNION SELECT trade_date FROM daily_bars),
spans AS (SELECT stock_name, min(trade_date) AS lo, max(trade_date) AS hi FROM bar_loads GROUP BY 1)
SELECT s.stock_name, d.trade_date FROM spans s JOIN days d ON d.trade_date > s.lo AND d.trade_date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM bar_loads b WHERE b.stock_name = s.stock_name AND b.trade_date = d.trade_date)
"""
