"""Defects of the bars table: repeated keys, NULLs, zero opens, unknown symbols, invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebook.functions.columns import finite
from quotebook.schema import BAR_COLUMNS, PRICE_COLUMNS


def _copies(bars: DataFrame) -> DataFrame:
    """Distinct whole rows with their number of copies; NULLs group together."""
    return bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Dated (symbol, day) pairs with two or more rows, and how many versions differ."""
    return (
        _copies(bars.where(F.col("trade_date").isNotNull()))
        .groupBy("stock_name", "trade_date")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


DUPLICATE_BAR_KEYS_SQL = """
SELECT stock_name, trade_date, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT stock_name, trade_date, open, high, low, close, volume, count(*) AS n
      FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) >= 2
"""


def bars_quality_report(bars: DataFrame) -> DataFrame:
    """Per symbol counts of repeats, NULL fields, zero opens and inverted ranges.

    Whole rows are collapsed with their copy counts first (map-side), so each
    count is a weighted sum over distinct rows.
    """
    c = _copies(bars)
    n = F.col("n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).alias

    return c.groupBy("stock_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(n - 1).alias("n_repeats"),
        weighted(F.col("trade_date").isNull())("n_null_date"),
        weighted(F.col("open").isNull())("n_null_open"),
        weighted(F.col("close").isNull())("n_null_close"),
        weighted(F.col("volume").isNull())("n_null_volume"),
        weighted(F.col("open") == 0)("n_zero_open"),
        weighted(F.col("high") < F.col("low"))("n_high_below_low"),
    ).select(
        "stock_name",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in [
                "n_rows", "n_repeats", "n_null_date", "n_null_open", "n_null_close",
                "n_null_volume", "n_zero_open", "n_high_below_low",
            ]
        ],
    )


BARS_QUALITY_REPORT_SQL = """
WITH c AS (SELECT stock_name, trade_date, open, high, low, close, volume, count(*) AS n
           FROM daily_bars GROUP BY ALL)
SELECT stock_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n - 1) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN trade_date IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_null_date,
       CAST(sum(CASE WHEN open IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_null_open,
       CAST(sum(CASE WHEN close IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_null_close,
       CAST(sum(CASE WHEN volume IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_null_volume,
       CAST(sum(CASE WHEN open = 0 THEN n ELSE 0 END) AS BIGINT) AS n_zero_open,
       CAST(sum(CASE WHEN high < low THEN n ELSE 0 END) AS BIGINT) AS n_high_below_low
FROM c GROUP BY stock_name
"""


def unlisted_bar_symbols(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Symbols of the bars table with no row in the symbol master.

    Bars are reduced to one row per symbol before the anti join.
    """
    per_symbol = bars.groupBy("stock_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    known = tickers.select(F.col("ticker").alias("stock_name")).where(F.col("stock_name").isNotNull())
    return per_symbol.join(known, on="stock_name", how="left_anti")


UNLISTED_BAR_SYMBOLS_SQL = """
SELECT stock_name, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_bars WHERE stock_name NOT IN (SELECT ticker FROM tickers WHERE ticker IS NOT NULL)
GROUP BY 1
"""


def smallest_bars(bars: DataFrame) -> DataFrame:
    """One row per symbol and day: the smallest by (open, high, low, close, volume).

    The columns are compared in that order, with missing values last. NaN prices are
    missing values and come out as NULL.
    """
    columns = [*PRICE_COLUMNS, "volume"]
    value = {c: F.col(c) if c == "volume" else finite(c) for c in columns}
    # false sorts before true, so a missing value comes after all others
    ranked = F.struct(*[x for c in columns for x in (value[c].isNull().alias(f"no_{c}"), value[c].alias(c))])
    return (
        bars.groupBy("stock_name", "trade_date")
        .agg(F.min(ranked).alias("bar"))
        .select("stock_name", "trade_date", *[F.col(f"bar.{c}").alias(c) for c in columns])
    )


def _broken_rule() -> Column:
    """The first rule that a row breaks, or NULL; missing prices and volumes break none."""
    return (
        F.when(F.col("trade_date").isNull(), "no trade date")
        .when(F.least(*map(finite, PRICE_COLUMNS)) <= 0, "price not above 0")
        .when(F.col("volume") < 0, "negative volume")
        .when(finite("high") < finite("low"), "high below low")
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """One valid bar per symbol and day, the smallest where several differ."""
    return smallest_bars(bars.where(_broken_rule().isNull()))


CLEAN_BARS_SQL = """
WITH plain AS (
  SELECT stock_name, trade_date, CASE WHEN NOT isnan(open) THEN open END AS open,
         CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
         CASE WHEN NOT isnan(close) THEN close END AS close, volume
  FROM daily_bars)
SELECT * FROM plain
WHERE trade_date IS NOT NULL AND coalesce(least(open, high, low, close), 1) > 0
  AND coalesce(volume, 0) >= 0 AND coalesce(high >= low, true)
QUALIFY row_number() OVER (
  PARTITION BY stock_name, trade_date
  ORDER BY open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, volume NULLS LAST) = 1
"""


def rejected_bars(bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Every distinct row that is not in ``clean``, with the reason.

    Valid rows are conflicting if another one was kept for their symbol and day.
    """
    plain = bars.select(*[finite(c).alias(c) if c in PRICE_COLUMNS else F.col(c) for c in BAR_COLUMNS])
    rows = plain.distinct().withColumn("reason", _broken_rule())
    values = F.struct(*PRICE_COLUMNS, "volume")
    kept = clean.select("stock_name", "trade_date", values.alias("kept"))
    conflicting = (
        rows.where("reason IS NULL")
        .join(kept, ["stock_name", "trade_date"])
        .where(~values.eqNullSafe(F.col("kept")))
        .select(*BAR_COLUMNS, F.lit("conflicting").alias("reason"))
    )
    return rows.where("reason IS NOT NULL").union(conflicting)
