"""Stock splits: prices and volumes that stay comparable, and a backtest on them.

A symbol has few splits, so each symbol's are gathered in one small array that its bars
meet in a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.schema import PRICE_COLUMNS


def _positive(c: str) -> Column:
    """Whether a column holds a finite number above 0 (NaN is above infinity)."""
    return F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))


def usable_splits(splits: DataFrame) -> DataFrame:
    """One row per split whose ratio is a finite number above 0."""
    return splits.where(_positive("ratio")).dropDuplicates(["stock_name", "ex_date"])


def unusable_splits(splits: DataFrame) -> DataFrame:
    """The splits that have no effect because of their ratio, each once."""
    return splits.where(~_positive("ratio")).distinct()


def split_adjusted_bars(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """One bar per symbol and day, in terms of the shares after the symbol's last split.

    ``factor`` is the product of the ratios of all later splits: prices are divided by it,
    volumes multiplied. A split on the bar's own day is in its prices already. NULL and NaN
    stay as they are. Rows with equal symbol and day are taken for copies.
    """
    of_symbol = usable_splits(splits).groupBy("stock_name").agg(F.sort_array(F.collect_list(F.struct("ex_date", "ratio"))).alias("splits"))
    later = F.filter("splits", lambda s: s["ex_date"] > F.col("trade_date"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    return (
        bars.dropDuplicates(["stock_name", "trade_date"])
        .join(of_symbol, "stock_name", "left")
        .withColumn("factor", factor)
        .select(
            "stock_name",
            "trade_date",
            *[(F.col(c) / F.col("factor")).alias(c) for c in PRICE_COLUMNS],
            (F.col("volume") * F.col("factor")).alias("volume"),
            "factor",
        )
    )


SPLIT_ADJUSTED_BARS_SQL = """
WITH b AS (SELECT DISTINCT ON (stock_name, trade_date) * FROM market_bars),
s AS (SELECT DISTINCT * FROM splits WHERE isfinite(ratio) AND ratio > 0),
f AS (SELECT b.stock_name, b.trade_date, coalesce(product(s.ratio), 1) AS factor
      FROM b LEFT JOIN s ON s.stock_name = b.stock_name AND s.ex_date > b.trade_date GROUP BY 1, 2)
SELECT stock_name, trade_date, open / factor AS open, high / factor AS high, low / factor AS low,
       close / factor AS close, volume * factor AS volume, factor
FROM b JOIN f USING (stock_name, trade_date)
"""


def backtest_momentum_portfolio(bars: DataFrame, splits: DataFrame, months: int = 12, held_percent: int = 10) -> DataFrame:
    """Per month, how the symbols that rose most over the past year did next, against all of them.

    A symbol's price in a month is its last split-adjusted close. Its score is that price
    over the one ``months`` earlier. The ``held_percent`` highest scores are held, rounded up,
    ties going to the first symbols in byte order. A symbol without a price in the next month
    moves by 0. The market's last month, which has no next one, gives no row.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    closes = split_adjusted_bars(bars.where(_positive("close")), splits)
    prices = (
        closes.groupBy("stock_name", month("trade_date").alias("m"))
        .agg(F.max(F.struct("trade_date", "close"))["close"].alias("price"))
        .checkpoint()
    )
    shifted = lambda by, name: prices.select("stock_name", (F.col("m") + by).alias("m"), F.col("price").alias(name))
    scored = (
        prices.join(shifted(months, "before"), ["stock_name", "m"])
        .join(shifted(-1, "after"), ["stock_name", "m"], "left")
        .withColumn("score", F.round(F.col("price") / F.col("before"), 8))
        .withColumn("move", F.coalesce((F.col("after") - F.col("price")) / F.col("price") * 100, F.lit(0.0)))
    )
    best_first = Window.partitionBy("m").orderBy(F.desc("score"), "stock_name")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).withColumn(
        "n_scored", F.count("*").over(Window.partitionBy("m"))
    )
    held = F.col("rank") <= F.ceil(F.col("n_scored") * held_percent / 100)
    followed = prices.select((F.col("m") - 1).alias("m")).distinct()
    return (
        ranked.join(followed, "m", "left_semi")
        .groupBy("m")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(held).alias("n_held"),
            F.avg(F.when(held, F.col("move"))).alias("held_move"),
            F.avg("move").alias("all_move"),
        )
        .select(
            F.make_date(F.floor((F.col("m") - 1) / 12).cast("int"), ((F.col("m") - 1) % 12 + 1).cast("int"), F.lit(1)).alias("month"),
            "n_scored", "n_held", "held_move", "all_move",
        )
    )


MOMENTUM_PORTFOLIO_SQL = f"""
WITH adjusted AS (SELECT * FROM ({SPLIT_ADJUSTED_BARS_SQL}) WHERE isfinite(close) AND close > 0),
p AS (SELECT stock_name, date_trunc('month', trade_date)::DATE AS month, arg_max(close, trade_date) AS price
      FROM adjusted GROUP BY 1, 2),
s AS (SELECT p.stock_name, p.month, round(p.price / b.price, 8) AS score,
             coalesce((n.price - p.price) / p.price * 100, 0) AS move
      FROM p JOIN p b ON b.stock_name = p.stock_name AND b.month = p.month - INTERVAL 12 MONTH
      LEFT JOIN p n ON n.stock_name = p.stock_name AND n.month = p.month + INTERVAL 1 MONTH
      WHERE EXISTS (SELECT 1 FROM p x WHERE x.month = p.month + INTERVAL 1 MONTH)),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, stock_name) AS place,
             CAST(ceil(count(*) OVER (PARTITION BY month) / 10) AS BIGINT) AS held FROM s)
SELECT month, count(*) AS n_scored, count(*) FILTER (WHERE place <= held) AS n_held,
       avg(move) FILTER (WHERE place <= held) AS held_move, avg(move) AS all_move
FROM r GROUP BY month
"""
