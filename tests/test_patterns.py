"""Similar patterns, volume shifts and correlated partners against plain versions of their definitions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotebook.operators.correlation import most_correlated_partner
from quotebook.operators.patterns import (
    best_segments,
    closest_window,
    similar_price_patterns,
    volume_change_points,
    warped_distances,
)
from quotebook.schema import BARS_SCHEMA
from tests.conftest import tables_folder
from tests.test_plans import plan


def warped(a: list[float], b: list[float]) -> float:
    table = {(-1, -1): 0.0}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        ways = [table.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1))]
        table[i, j] = abs(a[i] - b[j]) + min(ways)
    return table[len(a) - 1, len(b) - 1]


prices = st.lists(st.integers(1, 60).map(lambda n: n / 8), min_size=6, max_size=40)


@given(prices, st.lists(st.integers(1, 60).map(lambda n: n / 8), min_size=6, max_size=6))
@settings(max_examples=150, deadline=None)
def test_closest_window_is_never_ruled_out(closes, pattern):
    pattern = np.array(pattern) / pattern[0]
    windows = [np.array(closes[i : i + 6]) / closes[i] for i in range(len(closes) - 5)]
    distances = [warped(w.tolist(), pattern.tolist()) for w in windows]
    assert warped_distances(np.array(windows), pattern).tolist() == pytest.approx(distances)
    at, distance = closest_window(np.array(closes), pattern)
    assert distance == pytest.approx(min(distances)) == pytest.approx(distances[at])


def cost(values, cuts, penalty):
    parts = np.split(np.array(values, float), cuts)
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in parts)


@given(st.lists(st.integers(0, 6), min_size=1, max_size=9), st.sampled_from([0.3, 1.0, 4.0]))
@settings(max_examples=150, deadline=None)
def test_best_segments_are_the_best_of_all(values, penalty):
    every = [cuts for k in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), k)]
    costs = [cost(values, cuts, penalty) for cuts in every]
    best = min(costs)
    expected = min((len(cuts), cuts) for cuts, c in zip(every, costs) if c <= best + 1e-9)[1]
    assert best_segments(np.array(values, float), penalty) == [0, *expected]


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def test_similar_price_patterns(spark):
    tables = tables_folder("sf0.001")
    bars = spark.read.parquet(f"{tables}/daily_bars.parquet")
    rows = bars.where("trade_date IS NOT NULL AND NOT isnan(close) AND close > 0").toPandas()
    days = rows.groupby(["stock_name", "trade_date"])["close"].min().reset_index()
    series = {name: part.sort_values("trade_date") for name, part in days.groupby("stock_name")}
    own = min(series, key=lambda name: (-len(series[name]), name))
    pattern = series[own]["close"].to_numpy()[-20:]
    pattern = pattern / pattern[0]
    expected = []
    for name, part in series.items():
        closes, dates = part["close"].to_numpy(), part["trade_date"].tolist()
        if name != own and len(closes) >= 20:
            windows = np.array([closes[i : i + 20] / closes[i] for i in range(len(closes) - 19)])
            distances = warped_distances(windows, pattern)
            at = int(distances.argmin())
            after = at + 39
            move = (closes[after] - closes[at + 19]) / closes[at + 19] * 100 if after < len(closes) else None
            expected.append((distances[at], name, dates[at], dates[at + 19], move))
    got = similar_price_patterns(bars).collect()
    assert [(r.distance, r.stock_name, r.start_date, r.end_date, r.next_move) for r in got] == sorted(expected)[:10]
    assert similar_price_patterns(bars.where("false")).collect() == []
    assert len(similar_price_patterns(bars, min(series), k=3).collect()) == min(3, len(series) - 1)


def test_volume_shifts_do_not_depend_on_the_scale(spark):
    """Made-up volumes around three levels, with repeated rows and days without trade."""
    noise = np.random.default_rng(3).normal(0, 0.2, 300)
    levels = np.repeat([8.0, 9.5, 7.0], 100)
    volumes = np.exp(levels + noise).astype(int) + 1
    rows = [("A", day(i), 1.0, 1.0, 1.0, 1.0, int(v)) for i, v in enumerate(volumes)]
    rows += rows[:50] + [("A", day(400), 1.0, 1.0, 1.0, 1.0, 0), ("A", day(401), 1.0, 1.0, 1.0, 1.0, None)]
    rows += [("B", d, *prices, None if v is None else v * 1000) for _, d, *prices, v in rows]
    rows += [("C", day(i), 1.0, 1.0, 1.0, 1.0, 5) for i in range(9)]
    got = volume_change_points(spark.createDataFrame(rows, BARS_SCHEMA)).collect()
    assert sorted((r.stock_name, r.change_date) for r in got) == [(s, day(n)) for s in "AB" for n in (100, 200)]
    first = min(got, key=lambda r: (r.stock_name, r.change_date))
    assert first.volume_before == pytest.approx(np.exp(np.log(volumes[:100]).mean()))
    assert first.volume_after == pytest.approx(np.exp(np.log(volumes[100:200]).mean()))


@pytest.mark.parametrize("folder, group_symbols", [("sf0.01", 500), ("sf0.01", 5), ("odd", 1)])
def test_most_correlated_partner(spark, folder, group_symbols):
    tables = tables_folder(folder)
    bars = spark.read.parquet(f"{tables}/market_bars.parquet")
    rows = bars.toPandas().drop_duplicates(["stock_name", "trade_date"])
    rows = rows[rows["open"] != 0].assign(move=lambda r: (r["close"] - r["open"]) / r["open"] * 100)
    every = rows.dropna(subset=["move"]).pivot(index="trade_date", columns="stock_name", values="move").corr(min_periods=250)
    every = every.where(~np.eye(len(every), dtype=bool))
    got = {r.stock_name: r for r in most_correlated_partner(bars, group_symbols=group_symbols).collect()}
    best = every.max()
    assert set(got) == set(best[best >= 0.7].index) and got
    for name, r in got.items():
        assert r.partner != name and r.correlation == pytest.approx(best[name]) == pytest.approx(every[name][r.partner])
        both = rows[rows["stock_name"].isin([name, r.partner])].dropna(subset=["move"])["trade_date"].value_counts()
        assert r.n_days == (both == 2).sum()


def test_symbols_that_never_vary_have_no_partner(spark):
    rows = [(s, day(i), 2.0, 3.0, 1.0, 2.0 + (i % 5) * (s != "C") / 10, 1) for s in "ABC" for i in range(300)]
    got = most_correlated_partner(spark.createDataFrame(rows, BARS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 300, pytest.approx(1.0)), ("B", "A", 300, pytest.approx(1.0))]
    assert most_correlated_partner(spark.createDataFrame(rows[:249], BARS_SCHEMA)).collect() == []
    assert most_correlated_partner(spark.createDataFrame([], BARS_SCHEMA)).collect() == []


def test_groups_meet_packed(spark):
    """Symbols that meet many groups send each a packed matrix, not their bars."""
    rows = [(f"S{s}", day(i), 2.0, 3.0, 1.0, 2.0 + (i * s % 7) / 10, 1) for s in range(1, 9) for i in range(300)]
    partners = most_correlated_partner(spark.createDataFrame(rows, BARS_SCHEMA), group_symbols=1)
    steps = [line.strip(" :+-").split(" ")[0] for line in plan(partners).splitlines() if "- " in line]
    assert steps.count("FlatMapGroupsInPandas") == 2
    assert steps.index("Generate") < len(steps) - 1 - steps[::-1].index("FlatMapGroupsInPandas")
