"""Which stocks move together.

Symbols are dealt to groups of bounded size, and each group's moves are packed into one
row: a matrix with a line per symbol and a column per day, eight bytes a bar. Every two
groups then meet in one task, which gets all correlations between them from six matrix
products. It passes on only each symbol's best partner. A packed group is sent once for
each group it meets, so the bars themselves are shuffled only to form the groups. The
arithmetic grows with the square of the number of symbols: two groups of 2,000 symbols
over ten years take seconds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.functions.columns import move_pct

GROUP_SYMBOLS = 2000
PACKED = "own int, symbols array<string>, days array<int>, moves binary"


def _moves(bars: DataFrame) -> DataFrame:
    """Each symbol's finite move on each day; repeated rows count once."""
    move = move_pct()
    return (
        bars.withColumn("move", F.when(F.abs(move) < float("inf"), move))
        .where("move IS NOT NULL AND trade_date IS NOT NULL")
        .groupBy("stock_name", F.unix_date("trade_date").alias("day"))
        .agg(F.min("move").alias("move"))
    )


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """A group of symbols as one row; its moves are NaN on days without one."""
    symbols, row = np.unique(rows["stock_name"].to_numpy(str), return_inverse=True)
    days, column = np.unique(rows["day"].to_numpy(), return_inverse=True)
    moves = np.full((len(symbols), len(days)), np.nan)
    moves[row, column] = rows["move"].to_numpy()
    return pd.DataFrame({"own": [rows["own"].iat[0]], "symbols": [symbols.tolist()], "days": [days], "moves": [moves.tobytes()]})


def _matrices(symbols: np.ndarray, moves: bytes, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A packed group's moves on the chosen days (0 where there is none) and whether there is one."""
    chosen = np.frombuffer(moves).reshape(len(symbols), -1)[:, columns]
    present = ~np.isnan(chosen)
    return np.where(present, chosen, 0), present.astype(float)


def _correlations(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of each row of a with each of b; NaN where one side doesn't vary."""
    n = in_a @ in_b.T
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    squares_a, squares_b = n * ((a * a) @ in_b.T), n * (in_a @ (b * b).T)
    spread_a, spread_b = squares_a - sum_a**2, squares_b - sum_b**2
    # differences this small are rounding errors of a side that stays the same
    spread_a[spread_a <= 1e-12 * squares_a] = np.nan
    spread_b[spread_b <= 1e-12 * squares_b] = np.nan
    return n, (n * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)


def most_correlated_partner(
    bars: DataFrame, least_days: int = 250, least_correlation: float = 0.7, group_symbols: int = GROUP_SYMBOLS
) -> DataFrame:
    """Per symbol, the other symbol whose open-to-close moves follow its own most closely.

    Correlations run over the days on which both symbols have a move, of which there must be
    ``least_days``. All pairs are compared exactly. Symbols whose best correlation is below
    ``least_correlation`` have no row. Ties go to the smaller symbol.
    """
    n_groups = max(1, -(-bars.select("stock_name").distinct().count() // group_symbols))
    own = F.pmod(F.xxhash64("stock_name"), F.lit(n_groups)).cast("int")
    groups = _moves(bars).withColumn("own", own).groupBy("own").applyInPandas(_pack, PACKED)
    # a group meets every other one: as the first of the two if its number is the smaller one
    met = groups.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))).select(
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "symbols", "days", "moves"
    )

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        # with an empty group, the other one meets itself again
        (names_a, days_a, moves_a), (names_b, days_b, moves_b) = (rows[["symbols", "days", "moves"]].iloc[at] for at in (0, -1))
        names_a, names_b = np.array(names_a, str), np.array(names_b, str)
        _days, columns_a, columns_b = np.intersect1d(days_a, days_b, return_indices=True)
        n, correlation = _correlations(*_matrices(names_a, moves_a, columns_a), *_matrices(names_b, moves_b, columns_b))
        correlation[~(n >= least_days) | (names_a[:, None] == names_b[None, :])] = np.nan
        correlation[~(correlation >= least_correlation)] = -2.0
        found = []
        for symbols, partners, days_shared, c in ((names_a, names_b, n, correlation), (names_b, names_a, n.T, correlation.T)):
            at = c.argmax(axis=1)
            row = np.arange(len(at))
            table = {"stock_name": symbols, "partner": partners[at], "n_days": days_shared[row, at], "correlation": c[row, at]}
            found.append(pd.DataFrame(table))
        out = pd.concat(found)
        return out[out["correlation"] > -2].astype({"n_days": "int64"})

    pairs = met.groupBy("i", "j").applyInPandas(best, "stock_name string, partner string, n_days long, correlation double")
    return (
        pairs.groupBy("stock_name")
        .agg(F.min(F.struct((-F.col("correlation")).alias("c"), "partner", "n_days")).alias("b"))
        .select("stock_name", "b.partner", "b.n_days", F.least(-F.col("b.c"), F.lit(1.0)).alias("correlation"))
    )
