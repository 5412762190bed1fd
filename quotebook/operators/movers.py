"""Each day's best and worst open-to-close movers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.functions.columns import move_pct
from quotebook.operators.bars import index_members, select_symbols, trailing_history
from quotebook.operators.ranking import rows_at_top


def _dated_moves(bars: DataFrame) -> DataFrame:
    return (
        bars.select("trade_date", "stock_name", move_pct("open", "close").alias("stock_moved"))
        .where(F.col("trade_date").isNotNull() & F.col("stock_moved").isNotNull())
    )


def daily_top_gainers(bars: DataFrame) -> DataFrame:
    """Rows at each day's largest move: ``trade_date, max_stock, positive``.

    Ties are kept and repeated rows repeat; the largest move may be negative.
    """
    top = rows_at_top(_dated_moves(bars), ["trade_date"], "stock_moved", largest=True)
    return top.select("trade_date", F.col("stock_name").alias("max_stock"), F.col("stock_moved").alias("positive"))


def daily_top_losers(bars: DataFrame) -> DataFrame:
    """Rows at each day's smallest move: ``trade_date, min_stock, negative``."""
    low = rows_at_top(_dated_moves(bars), ["trade_date"], "stock_moved", largest=False)
    return low.select("trade_date", F.col("stock_name").alias("min_stock"), F.col("stock_moved").alias("negative"))


def _top_and_bottom(bars: DataFrame) -> DataFrame:
    """Rows at each day's largest move (``side`` 1) and smallest move (``side`` -1).

    Each row appears once per side with a signed key, so one tie-keeping
    top-1 per (day, side) over a single scan finds both. Select a side by
    ``side``: a filter on the grouping column ``sign`` would move below the
    shuffle and split the plan into two scans.
    """
    both = F.array(*[F.struct(F.lit(float(x)).alias("sign"), F.lit(x).alias("side")) for x in (1, -1)])
    sides = _dated_moves(bars).select("*", F.inline(both))
    return rows_at_top(sides.withColumn("key", F.col("stock_moved") * F.col("sign")), ["trade_date", "sign"], "key")


def daily_top_movers(bars: DataFrame) -> DataFrame:
    """Every pairing of a day's top gainer row with its top loser row.

    ``g`` tied gainers and ``l`` tied losers give ``g*l`` rows; a symbol alone
    on a day fills both sides. One scan serves both sides: each row appears
    once per side with a signed key (the move, or its negation), and one
    tie-keeping top-1 per (day, side) cuts both to their winners before the
    shuffle. The two sides then come from the same shuffled result, so the
    final join only moves the winners.
    """
    top = _top_and_bottom(bars)
    gain = top.where(F.col("side") > 0).select(
        "trade_date", F.col("stock_name").alias("max_stock"), F.col("stock_moved").alias("positive")
    )
    lose = top.where(F.col("side") < 0).select(
        "trade_date", F.col("stock_name").alias("min_stock"), F.col("stock_moved").alias("negative")
    )
    return gain.join(lose, on="trade_date", how="inner").select(
        "trade_date", "max_stock", "positive", "min_stock", "negative"
    )


_MOVES_SQL = """
WITH moves AS (
  SELECT trade_date, stock_name, (close - open) / nullif(open, 0) * 100 AS m
  FROM {source} WHERE trade_date IS NOT NULL
), valid AS (SELECT * FROM moves WHERE m IS NOT NULL AND NOT isnan(m)),
ext AS (SELECT trade_date, max(m) AS hi, min(m) AS lo FROM valid GROUP BY trade_date)
"""

DAILY_TOP_GAINERS_SQL = _MOVES_SQL.format(source="daily_bars") + """
SELECT v.trade_date, v.stock_name AS max_stock, v.m AS positive
FROM valid v JOIN ext e ON v.trade_date = e.trade_date AND v.m = e.hi
"""

DAILY_TOP_LOSERS_SQL = _MOVES_SQL.format(source="daily_bars") + """
SELECT v.trade_date, v.stock_name AS min_stock, v.m AS negative
FROM valid v JOIN ext e ON v.trade_date = e.trade_date AND v.m = e.lo
"""

_PAIRS_SQL = """
SELECT g.trade_date, g.stock_name AS max_stock, g.m AS positive,
       l.stock_name AS min_stock, l.m AS negative
FROM valid g JOIN ext e ON g.trade_date = e.trade_date AND g.m = e.hi
JOIN valid l ON l.trade_date = e.trade_date AND l.m = e.lo
"""

DAILY_TOP_MOVERS_SQL = _MOVES_SQL.format(source="daily_bars") + _PAIRS_SQL


def daily_move_range(bars: DataFrame) -> DataFrame:
    """Each day's largest and smallest move; a NULL date forms its own group."""
    return (
        bars.select("trade_date", move_pct("open", "close").alias("m"))
        .groupBy("trade_date")
        .agg(F.max("m").alias("positive"), F.min("m").alias("negative"))
    )


DAILY_MOVE_RANGE_SQL = """
SELECT trade_date, max(m) AS positive, min(m) AS negative
FROM (SELECT trade_date, (close - open) / nullif(open, 0) * 100 AS m FROM daily_bars)
GROUP BY trade_date
"""


def top_gainer_day_counts(bars: DataFrame) -> DataFrame:
    """Per symbol, the number of distinct days it was top gainer and top loser.

    Both sides come from one scan; distinct (symbol, side, day) triples are
    counted per symbol, so repeated rows never add days.
    """
    led = _top_and_bottom(bars).select("stock_name", "sign", "trade_date").distinct()
    return led.groupBy("stock_name").agg(
        F.count(F.when(F.col("sign") > 0, F.lit(1))).alias("gainer_days"),
        F.count(F.when(F.col("sign") < 0, F.lit(1))).alias("loser_days"),
    )


TOP_GAINER_DAY_COUNTS_SQL = _MOVES_SQL.format(source="daily_bars") + """
, g AS (SELECT v.stock_name, count(DISTINCT v.trade_date) AS n FROM valid v
        JOIN ext e ON v.trade_date = e.trade_date AND v.m = e.hi GROUP BY 1),
  l AS (SELECT v.stock_name, count(DISTINCT v.trade_date) AS n FROM valid v
        JOIN ext e ON v.trade_date = e.trade_date AND v.m = e.lo GROUP BY 1)
SELECT coalesce(g.stock_name, l.stock_name) AS stock_name,
       coalesce(g.n, 0) AS gainer_days, coalesce(l.n, 0) AS loser_days
FROM g FULL JOIN l ON g.stock_name = l.stock_name
"""


def daily_market_summary(bars: DataFrame) -> DataFrame:
    """One row per trading day: symbols, rows, best and worst move, volumes.

    Aggregates first per (day, symbol), which collapses repeated rows on the
    map side, then per day; this avoids the row expansion a distinct count
    next to other aggregates would need.
    """
    per_symbol = (
        bars.where(F.col("trade_date").isNotNull())
        .select("trade_date", "stock_name", "volume", move_pct("open", "close").alias("m"))
        .groupBy("trade_date", "stock_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("m").alias("hi"),
            F.min("m").alias("lo"),
            F.max("volume").alias("vmax"),
            F.sum("volume").alias("vsum"),
        )
    )
    return per_symbol.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.sum("n").alias("n_rows"),
        F.max("hi").alias("positive"),
        F.min("lo").alias("negative"),
        F.max("vmax").alias("max_volume"),
        F.sum("vsum").alias("total_volume"),
    )


DAILY_MARKET_SUMMARY_SQL = """
SELECT trade_date, count(DISTINCT stock_name) AS n_symbols, count(*) AS n_rows,
       max((close - open) / nullif(open, 0) * 100) AS positive,
       min((close - open) / nullif(open, 0) * 100) AS negative,
       max(volume) AS max_volume, CAST(sum(volume) AS BIGINT) AS total_volume
FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY trade_date
"""


def trailing_daily_top_movers(bars: DataFrame, years: int = 5) -> DataFrame:
    """Daily top movers over the ``years`` before the latest trade date."""
    return daily_top_movers(trailing_history(bars, years=years))


TRAILING_DAILY_TOP_MOVERS_SQL = _MOVES_SQL.format(
    source="(SELECT * FROM daily_bars WHERE trade_date > (SELECT max(trade_date) FROM daily_bars)"
    " - INTERVAL 60 MONTH)"
) + _PAIRS_SQL


def universe_daily_top_movers(bars: DataFrame, tickers: DataFrame, index_name: str) -> DataFrame:
    """Daily top movers among the members of one index of the symbol master."""
    return daily_top_movers(select_symbols(bars, index_members(tickers, index_name)))


UNIVERSE_DAILY_TOP_MOVERS_SQL = _MOVES_SQL.format(
    source="(SELECT * FROM daily_bars WHERE stock_name IN "
    "(SELECT ticker FROM tickers WHERE index_name = 'small 400'))"
) + _PAIRS_SQL
