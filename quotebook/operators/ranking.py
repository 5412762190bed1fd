"""Tie-keeping "rows at the top" selection.

Several analyses return every row that reaches a group's maximum (or
minimum), ties included. A ``rank() <= k`` filter over a window expresses
that, and Spark plans it as a partial ``WindowGroupLimit`` before the shuffle:
each map task keeps only its own top rows per group, so a group holding a
large share of the data never moves to one task in full.

Without grouping keys the same plan gives a distributed global top-k with
ties: the partial limit runs in every map task, so the single final
partition receives at most k rows plus ties from each task, never the table.
A scalar-threshold variant (k-th best value from ``orderBy().limit(k)``, then
a filter) avoids that final partition but evaluates the input twice; it
measured 15-30 % slower, so the window stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spark filters ranks before the shuffle up to this one (spark.sql.optimizer.windowGroupLimitThreshold).
PARTIAL_RANKS = 1000
SHARES = 200


def rows_at_top(
    df: DataFrame,
    by: Sequence[str],
    value: str | Column,
    *,
    largest: bool = True,
    k: int = 1,
) -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` of their ``by`` group.

    Rows with a NULL ``value`` never qualify. Ties are all kept: a row is kept
    when fewer than ``k`` rows of its group have a strictly better value.
    Beyond ``PARTIAL_RANKS`` each group is first cut down in ``SHARES`` shares, so
    that no task gets a whole group; ``df`` may then have no map columns.
    """
    v = F.col(value) if isinstance(value, str) else value
    order = v.desc() if largest else v.asc()
    rank_col, share_col = "__rank", "__share"

    def top(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
        return rows.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k).drop(rank_col)

    rows = df.where(v.isNotNull())
    if k > PARTIAL_RANKS:
        share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES))
        rows = top(rows.withColumn(share_col, share), [*by, share_col]).drop(share_col)
    return top(rows, by)
