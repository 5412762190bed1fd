"""Basic transformations of the bars table: move, symbols, history window, union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebook.functions.columns import move_pct, strip_csv_suffix
from quotebook.schema import BAR_COLUMNS


def daily_move_pct(bars: DataFrame) -> DataFrame:
    """Every bar plus ``stock_moved``, its open-to-close move in percent."""
    return bars.withColumn("stock_moved", move_pct("open", "close"))


DAILY_MOVE_PCT_SQL = """
SELECT stock_name, trade_date, open, high, low, close, volume,
       (close - open) / nullif(open, 0) * 100 AS stock_moved
FROM daily_bars
"""


def tag_symbol(files: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per distinct file name with the ticker taken from it."""
    return (
        files.select(file_col)
        .distinct()
        .select(F.col(file_col).alias("file_name"), strip_csv_suffix(file_col).alias("stock_name"))
    )


TAG_SYMBOL_SQL = """
SELECT DISTINCT file_name,
       CASE WHEN file_name LIKE '%.csv' THEN left(file_name, length(file_name) - 4)
            ELSE file_name END AS stock_name
FROM symbol_file_lines
"""


def select_symbols(bars: DataFrame, symbols: DataFrame | Sequence[str]) -> DataFrame:
    """Bars of the given symbols only, rows kept as they are.

    ``symbols`` is a list of tickers or a DataFrame with a ``ticker`` column.
    A DataFrame becomes a left semi join, which Spark turns into a broadcast
    join at run time when the symbol side turns out small.
    """
    if isinstance(symbols, DataFrame):
        universe = symbols.select(F.col("ticker").alias("stock_name")).where(F.col("stock_name").isNotNull())
        return bars.join(universe, on="stock_name", how="left_semi")
    return bars.where(F.col("stock_name").isin(list(symbols)))


def index_members(tickers: DataFrame, index_name: str) -> DataFrame:
    """The tickers of one index of the symbol master, as a ``ticker`` column."""
    return tickers.where(F.col("index_name") == F.lit(index_name)).select("ticker")


SELECT_SYMBOLS_SQL = """
SELECT b.* FROM daily_bars b
WHERE b.stock_name IN (SELECT ticker FROM tickers WHERE index_name = 'small 400')
"""


def latest_trade_date(bars: DataFrame):
    """The latest non-NULL trade date of ``bars`` (one-row aggregate, run now)."""
    return bars.agg(F.max("trade_date").alias("d")).first()["d"]


def trailing_history(bars: DataFrame, as_of: Column | str | None = None, years: int = 5) -> DataFrame:
    """Bars of the ``years`` before ``as_of``: ``as_of - 12*years months < trade_date <= as_of``.

    Month subtraction clamps to the month's last day. Without ``as_of`` the
    latest trade date in ``bars`` is used. It is computed up front by a
    one-row aggregate that reads only the date column, so both bounds are
    literals: they reach the Parquet scan as pushed filters and prune
    partitions and row groups of a table laid out by date.
    """
    if as_of is None:
        as_of = latest_trade_date(bars)
        if as_of is None:
            return bars.where(F.lit(False))
    end = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    start = F.add_months(end, -12 * years)
    return bars.where((F.col("trade_date") > start) & (F.col("trade_date") <= end))


TRAILING_HISTORY_SQL = """
SELECT * FROM daily_bars
WHERE trade_date > (SELECT max(trade_date) FROM daily_bars) - INTERVAL 60 MONTH
  AND trade_date <= (SELECT max(trade_date) FROM daily_bars)
"""


def union_bars(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack bar tables by column name, keeping every row (``UNION ALL``)."""
    frames = [f.select(*BAR_COLUMNS) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), frames)


def label_symbol_rows(rows: DataFrame, symbol: str | None = None) -> DataFrame:
    """Every row with its ticker as ``stock_name``: ``symbol`` if given, else from ``file_name``."""
    return rows.withColumn("stock_name", strip_csv_suffix("file_name") if symbol is None else F.lit(symbol))


LABEL_SYMBOL_ROWS_SQL = """
SELECT file_name, line_no, line, regexp_replace(file_name, '\\.csv$', '') AS stock_name FROM symbol_file_lines
"""
