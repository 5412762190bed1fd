"""Shapes in price histories: similar stretches under time warping, and shifts of volume.

Both reduce a symbol's rows to one per day and then work on one symbol's series at a time,
which holds a few hundred days a year however many rows there were.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.operators.history import daily_closes

WINDOW_BARS = 20
#: Windows whose exact distance is computed together.
BLOCK_WINDOWS = 256


def warped_distances(windows: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Each window's smallest sum of absolute differences to the pattern over all alignments."""
    before = None
    for value in pattern:
        costs = np.abs(windows - value)
        now = np.empty_like(costs)
        for j in range(windows.shape[1]):
            ways = [] if before is None else [before[:, j]] + [before[:, j - 1]] * (j > 0)
            if j:
                ways.append(now[:, j - 1])
            now[:, j] = costs[:, j] + (np.minimum.reduce(ways) if ways else 0)
        before = now
    return before[:, -1]


def least_distances(windows: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Bounds below the warped distance: every day lies at least this far from the pattern's range, and so back."""
    outside = np.maximum(windows - pattern.max(), 0) + np.maximum(pattern.min() - windows, 0)
    low, high = windows.min(axis=1, keepdims=True), windows.max(axis=1, keepdims=True)
    uncovered = np.maximum(pattern - high, 0) + np.maximum(low - pattern, 0)
    # the last days always meet, so the bound holds at least their difference
    return np.maximum.reduce([outside.sum(axis=1), uncovered.sum(axis=1), np.abs(windows[:, -1] - pattern[-1])])


def closest_window(closes: np.ndarray, pattern: np.ndarray) -> tuple[int, float]:
    """The first of the windows closest to the pattern, and its distance.

    Windows are taken by their lower bound, and those whose bound exceeds the best distance
    found so far are never compared.
    """
    n = len(pattern)
    windows = np.lib.stride_tricks.sliding_window_view(closes, n) / closes[: len(closes) - n + 1, None]
    bounds = least_distances(windows, pattern)
    order = np.argsort(bounds, kind="stable")
    best = (np.inf, -1)
    for start in range(0, len(order), BLOCK_WINDOWS):
        # rounding may lift a bound slightly above the distance that it equals
        block = order[start : start + BLOCK_WINDOWS]
        block = block[bounds[block] <= best[0] * (1 + 1e-9) + 1e-12]
        if not len(block):
            break
        distances = warped_distances(windows[block], pattern)
        least = distances.min()
        best = min(best, (float(least), int(block[distances == least].min())))
    return best[1], best[0]


def similar_price_patterns(bars: DataFrame, symbol: str | None = None, k: int = 10, n_bars: int = WINDOW_BARS) -> DataFrame:
    """The k symbols whose price once moved most like a given symbol's last ``n_bars`` bars.

    By default the symbol with the most bars is given. Prices count relative to a window's
    first close. ``distance`` allows for time warping: days may be matched with several
    neighbours in order. ``next_move`` is the percentage change over the ``n_bars`` bars after
    the window, NULL if there aren't as many. Of equally close windows of one symbol the
    earliest counts. Without a symbol of at least ``n_bars`` bars the result is empty.
    """
    closes = daily_closes(bars)
    series = (
        closes.groupBy("stock_name")
        .agg(F.sort_array(F.collect_list(F.struct("trade_date", "close"))).alias("days"))
        .where(F.size("days") >= n_bars)
        .select("stock_name", F.col("days.trade_date").alias("dates"), F.col("days.close").alias("closes"))
        .checkpoint()
    )
    given = series if symbol is None else series.where(F.col("stock_name") == symbol)
    last = given.orderBy(F.desc(F.size("closes")), "stock_name").select("stock_name", F.slice("closes", -n_bars, n_bars)).first()
    own, recent = last or (None, [1.0])
    pattern = np.array(recent) / recent[0]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, dates, closes in zip(*batch.columns):
                prices = closes.values.to_numpy()
                at, distance = closest_window(prices, pattern)
                end = at + n_bars - 1
                after = (prices[end + n_bars] - prices[end]) / prices[end] * 100 if end + n_bars < len(prices) else None
                rows.append((name.as_py(), dates[at].as_py(), dates[end].as_py(), distance, after))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.string(), pa.date32(), pa.date32(), pa.float64(), pa.float64()]
            names = ["stock_name", "start_date", "end_date", "distance", "next_move"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "stock_name string, start_date date, end_date date, distance double, next_move double"
    others = series.where(F.col("stock_name") != F.lit(own))
    return others.mapInArrow(search, schema).orderBy("distance", "stock_name").limit(k)


def best_segments(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared differences to segment means plus a penalty per segment are least.

    Returns each segment's first place. Ties go to fewer segments, then to earlier cuts.
    Starts of a last segment that can't be part of any best solution again are dropped on the
    way, which keeps the work near-linear for series that do shift.
    """
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    tolerance = 1e-9 * (1 + squares[-1])
    best, count, previous = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64), [0] * (len(values) + 1)
    starts = np.zeros(1, np.int64)

    def cuts(end: int) -> list[int]:
        found = []
        while end:
            end = previous[end]
            found.append(end)
        return found[::-1]

    for t in range(1, len(values) + 1):
        within = squares[t] - squares[starts] - (sums[t] - sums[starts]) ** 2 / (t - starts)
        costs = best[starts] + within + penalty
        ties = starts[costs <= costs.min() + tolerance]
        if len(ties) > 1:
            ties = ties[count[ties] == count[ties].min()]
        previous[t] = int(ties[0] if len(ties) == 1 else min(ties.tolist(), key=lambda s: [*cuts(s), s]))
        best[t], count[t] = costs.min(), count[previous[t]] + 1
        starts = np.append(starts[costs - penalty <= best[t] + tolerance], t)
    return cuts(len(values))


def volume_change_points(bars: DataFrame) -> DataFrame:
    """The days on which a symbol's usual trading volume shifted to another level.

    Volumes count by their logarithm, so a doubling weighs as much as a halving. A symbol's
    history of n days is cut into the segments with the least squared differences to their
    means plus 2 ln(n) per segment. One row per segment but the first, with the geometric
    mean volume before and after. Days without a volume above 0 are left out, and rows with
    equal symbol and day are taken for copies.
    """
    days = bars.where("volume > 0 AND trade_date IS NOT NULL").groupBy("stock_name", "trade_date").agg(F.min("volume").alias("volume"))

    def shifts(symbol: pd.DataFrame) -> pd.DataFrame:
        symbol = symbol.sort_values("trade_date")
        logs = np.log(symbol["volume"].to_numpy(float))
        starts = best_segments(logs, 2 * np.log(len(logs)))
        levels = [np.exp(part.mean()) for part in np.split(logs, starts[1:])]
        return pd.DataFrame(
            {
                "stock_name": symbol["stock_name"].iloc[0],
                "change_date": symbol["trade_date"].to_numpy()[starts[1:]],
                "volume_before": levels[:-1],
                "volume_after": levels[1:],
            }
        )

    schema = "stock_name string, change_date date, volume_before double, volume_after double"
    return days.groupBy("stock_name").applyInPandas(shifts, schema)
