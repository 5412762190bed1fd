"""Opening gaps: a bar's open against the close of the symbol's previous bar.

Within a symbol, rows are ordered by trade date, and rows sharing a day by
(open, close) ascending with NULLs first; "previous" means the previous row,
however many days earlier.

Plan: identical (symbol, day, open, close) rows are first collapsed into one
version with a count. Map-side aggregation does that before any shuffle, so
repeated rows never pile up in one task. Each symbol's history is then cut
into calendar-year segments: ``lag`` runs within (symbol, year), and the first
row of a segment takes the last close of the symbol's previous segment, found
by a small per-(symbol, year) aggregate. No window ever holds more than one
year of one symbol, however long the history or large the symbol. Inside a
group of ``n`` copies, copy 2..n has the group's own close as previous close;
rows are expanded back only where the output lists rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.columns import finite
from quotebook.operators.ranking import rows_at_top


def _versions(bars: DataFrame, first_previous: float | None) -> DataFrame:
    """Distinct (symbol, day, open, close) with copy count and previous close.

    ``prev_close`` is the close of the previous version, or ``first_previous``
    for a symbol's first version (NULL when None).
    """
    base = bars.where(F.year("trade_date").isNotNull()).select(
        "stock_name", "trade_date", finite("open").alias("open"), finite("close").alias("close")
    )
    groups = (
        base.groupBy("stock_name", "trade_date", "open", "close")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("segment", F.year("trade_date"))
    )
    in_segment = Window.partitionBy("stock_name", "segment").orderBy("trade_date", "open", "close")
    local = groups.select(
        "*",
        F.lag("close", 1).over(in_segment).alias("local_prev"),
        (F.row_number().over(in_segment) == 1).alias("segment_first"),
    )
    # The last version of each segment: ascending order puts NULLs first, as struct ordering does.
    # With n in the struct, and years filtered above, both uses of groups are alike, so Spark computes them once.
    last = groups.groupBy("stock_name", "segment").agg(
        F.max(F.struct("trade_date", "open", "close", "n"))["close"].alias("last_close")
    )
    across = Window.partitionBy("stock_name").orderBy("segment")
    edges = last.select(
        "stock_name",
        "segment",
        F.lag("last_close", 1).over(across).alias("segment_prev"),
        (F.row_number().over(across) == 1).alias("first_segment"),
    )
    joined = local.join(edges, on=["stock_name", "segment"], how="inner")
    is_first = F.col("segment_first") & F.col("first_segment")
    default = F.lit(None).cast("double") if first_previous is None else F.lit(float(first_previous))
    prev = (
        F.when(is_first, default)
        .when(F.col("segment_first"), F.col("segment_prev"))
        .otherwise(F.col("local_prev"))
    )
    return joined.select(
        "stock_name", "trade_date", "open", "close", "n", prev.alias("prev_close"), is_first.alias("is_first")
    )


def _expanded(bars: DataFrame, first_previous: float | None) -> DataFrame:
    """One row per input row (with a date) and the close of its previous row."""
    v = _versions(bars, first_previous)
    rows = v.select("*", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    return rows.select(
        "stock_name",
        "trade_date",
        "open",
        "close",
        F.when(F.col("copy") == 1, F.col("prev_close")).otherwise(F.col("close")).alias("previous_close"),
        (~(F.col("is_first") & (F.col("copy") == 1))).alias("has_previous"),
    )


def previous_close(bars: DataFrame, default: float = 0.0) -> DataFrame:
    """Every dated bar with the previous bar's close; ``default`` for the first bar.

    A NaN price is a missing one: NaN opens and closes come back as NULL, also as the
    previous close of the bar after them.
    """
    return _expanded(bars, default).select("stock_name", "trade_date", "open", "close", "previous_close")


def opening_gaps(bars: DataFrame) -> DataFrame:
    """Every bar that has a previous bar, with its signed and absolute gap."""
    rows = _expanded(bars, None).where("has_previous")
    gap = F.col("open") - F.col("previous_close")
    return rows.select(
        "stock_name", "trade_date", "previous_close", "open", gap.alias("gap"), F.abs(gap).alias("abs_gap")
    )


def _largest_gap_per_version(bars: DataFrame, first_previous: float | None) -> DataFrame:
    """The largest absolute gap among the rows of each version group."""
    v = _versions(bars, first_previous)
    to_previous = F.abs(F.col("open") - F.col("prev_close"))
    among_copies = F.when(F.col("n") > 1, F.abs(F.col("open") - F.col("close")))
    return v.select("stock_name", "trade_date", F.greatest(to_previous, among_copies).alias("max_swing"))


def largest_opening_gap(bars: DataFrame, skip_first: bool = False) -> DataFrame:
    """The single largest absolute opening gap over all symbols.

    By default a symbol's first bar is measured from a previous close of 0, so
    its gap is its whole open; ``skip_first=True`` counts only bars with a
    previous bar. Ties go to the smallest symbol. The sort next to the limit
    plans as a distributed top-1.
    """
    gaps = _largest_gap_per_version(bars, None if skip_first else 0.0)
    return (
        gaps.where(F.col("max_swing").isNotNull())
        .orderBy(F.desc("max_swing"), F.asc("stock_name"))
        .limit(1)
        .select("stock_name", "max_swing")
    )


_GAPS_SQL = """
WITH b AS (SELECT * FROM daily_bars WHERE trade_date IS NOT NULL),
g AS (
  SELECT stock_name, trade_date, open, close,
         lag(close, 1, {default}) OVER (PARTITION BY stock_name
             ORDER BY trade_date, open NULLS FIRST, close NULLS FIRST) AS previous_close,
         row_number() OVER (PARTITION BY stock_name
             ORDER BY trade_date, open NULLS FIRST, close NULLS FIRST) AS rn
  FROM b)
"""

LARGEST_OPENING_GAP_SQL = _GAPS_SQL.format(default="0") + """
SELECT stock_name, abs(open - previous_close) AS max_swing FROM g
WHERE abs(open - previous_close) IS NOT NULL
ORDER BY max_swing DESC, stock_name LIMIT 1
"""

LARGEST_REAL_OPENING_GAP_SQL = _GAPS_SQL.format(default="NULL") + """
SELECT stock_name, abs(open - previous_close) AS max_swing FROM g
WHERE rn > 1 AND abs(open - previous_close) IS NOT NULL
ORDER BY max_swing DESC, stock_name LIMIT 1
"""

PREVIOUS_CLOSE_SQL = _GAPS_SQL.format(default="0") + """
SELECT stock_name, trade_date, open, close, previous_close FROM g
"""

OPENING_GAPS_SQL = _GAPS_SQL.format(default="NULL") + """
SELECT stock_name, trade_date, previous_close, open, open - previous_close AS gap,
       abs(open - previous_close) AS abs_gap
FROM g WHERE rn > 1
"""

TOP_OPENING_GAPS_SQL = _GAPS_SQL.format(default="NULL") + """
, x AS (SELECT stock_name, trade_date, open - previous_close AS gap, abs(open - previous_close) AS abs_gap
        FROM g WHERE rn > 1 AND open - previous_close IS NOT NULL)
SELECT stock_name, trade_date, gap, abs_gap FROM x
WHERE (SELECT count(*) FROM x y WHERE y.abs_gap > x.abs_gap) < 10
"""

LARGEST_OPENING_GAP_PER_SYMBOL_SQL = _GAPS_SQL.format(default="NULL") + """
, x AS (SELECT stock_name, trade_date, abs(open - previous_close) AS a FROM g
        WHERE rn > 1 AND open - previous_close IS NOT NULL)
SELECT stock_name, min(trade_date) AS trade_date, any_value(a) AS max_swing FROM x
WHERE a = (SELECT max(a) FROM x y WHERE y.stock_name = x.stock_name)
GROUP BY stock_name
"""


def largest_real_opening_gap(bars: DataFrame) -> DataFrame:
    """The largest absolute gap among bars that have a previous bar."""
    return largest_opening_gap(bars, skip_first=True)


def largest_opening_gap_per_symbol(bars: DataFrame) -> DataFrame:
    """Per symbol, its largest absolute opening gap and the earliest day reaching it."""
    gaps = _largest_gap_per_version(bars, None).where(F.col("max_swing").isNotNull())
    best = gaps.groupBy("stock_name").agg(
        F.min(F.struct((-F.col("max_swing")).alias("k"), F.col("trade_date").alias("d"))).alias("b")
    )
    return best.select("stock_name", F.col("b.d").alias("trade_date"), (-F.col("b.k")).alias("max_swing"))


def top_opening_gaps(bars: DataFrame, k: int = 10) -> DataFrame:
    """Gap rows with fewer than ``k`` rows of strictly larger absolute gap.

    Ties with the k-th are kept. Each map task keeps only its own top rows
    before the single-partition step, so only a handful of rows move.
    """
    gaps = opening_gaps(bars).where(F.col("gap").isNotNull())
    return rows_at_top(gaps, [], "abs_gap", k=k).select("stock_name", "trade_date", "gap", "abs_gap")
