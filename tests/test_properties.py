"""Random small bar tables against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotebook.operators import gaps as G
from quotebook.operators import movers as M
from quotebook.operators import volume as V
from quotebook.schema import BARS_SCHEMA
from tests.compare import assert_same_rows

prices = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 2.5, 4.0, 10.0]))
bar = st.tuples(
    st.sampled_from(["A", "B", "C", "c "]),
    st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, d) for d in (2, 3, 4)])),
    prices, prices, prices, prices,
    st.one_of(st.none(), st.sampled_from([0, 5, 7, 9])),
)
tables = st.lists(bar, min_size=0, max_size=14).map(lambda rows: rows + rows[:2])

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def move(o, c):
    if o is None or c is None or o == 0:
        return None
    return (c - o) / o * 100


def brute_movers(rows):
    by_day = defaultdict(list)
    for s, d, o, _h, _l, c, _v in rows:
        m = move(o, c)
        if d is not None and m is not None:
            by_day[d].append((s, m))
    out = []
    for d, items in by_day.items():
        hi = max(m for _, m in items)
        lo = min(m for _, m in items)
        for gs, gm in items:
            for ls, lm in items:
                if gm == hi and lm == lo:
                    out.append((d, gs, gm, ls, lm))
    return out


def brute_most_traded(rows):
    by_day = defaultdict(list)
    for s, d, *_p, v in rows:
        if d is not None and v is not None:
            by_day[d].append((s, v))
    return [(d, s, v) for d, items in by_day.items() for s, v in items if v == max(x for _, x in items)]


def brute_highest_average(rows):
    vols = defaultdict(list)
    for s, *_r, v in rows:
        vols[s]
        if v is not None:
            vols[s].append(v)
    avgs = {s: sum(v) / len(v) for s, v in vols.items() if v}
    if not avgs:
        return []
    top = max(avgs.values())
    return [(s,) for s, a in avgs.items() if math.isclose(a, top)]


def brute_largest_gap(rows, first_default):
    by_symbol = defaultdict(list)
    for s, d, o, _h, _l, c, _v in rows:
        if d is not None:
            by_symbol[s].append((d, o, c))
    best = None
    for s, items in by_symbol.items():
        items.sort(key=lambda t: (t[0], (t[1] is not None, t[1] or 0), (t[2] is not None, t[2] or 0)))
        prev = first_default
        for i, (_d, o, c) in enumerate(items):
            p = prev if i else first_default
            if o is not None and p is not None and (i or first_default is not None):
                gap = abs(o - p)
                if best is None or gap > best[1] or (gap == best[1] and s < best[0]):
                    best = (s, gap)
            prev = c
    return [best] if best else []


@SETTINGS
@given(tables)
def test_daily_top_movers(spark, rows):
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    got = M.daily_top_movers(df).collect()
    assert_same_rows(got, brute_movers(rows), "movers")
    assert all(r["positive"] >= r["negative"] for r in got)
    assert_same_rows(M.daily_top_movers(df.repartition(3)).collect(), got, "repartitioned")


@SETTINGS
@given(tables)
def test_most_traded_and_highest_average(spark, rows):
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    assert_same_rows(V.daily_most_traded(df).collect(), brute_most_traded(rows), "most traded")
    assert_same_rows(V.highest_average_volume(df).collect(), brute_highest_average(rows), "highest avg")
    mean = {r["stock_name"]: r["mean"] for r in V.volume_mean_median(df).collect()}
    avg = {r["stock_name"]: r["avg_volume"] for r in V.average_volume(df).collect()}
    assert mean == avg


@SETTINGS
@given(tables)
def test_largest_opening_gap(spark, rows):
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    assert_same_rows(G.largest_opening_gap(df).collect(), brute_largest_gap(rows, 0.0), "gap")
    assert_same_rows(
        G.largest_opening_gap(df, skip_first=True).collect(), brute_largest_gap(rows, None), "real gap"
    )


@SETTINGS
@given(tables)
def test_exact_volume_median(spark, rows):
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    vols = defaultdict(list)
    for s, *_r, v in rows:
        vols[s]
        if v is not None:
            vols[s].append(v)
    expected = []
    for s, v in vols.items():
        v.sort()
        expected.append((s, len(v), v[math.ceil(len(v) / 2) - 1] if v else None))
    assert_same_rows(V.exact_volume_median(df).collect(), expected, "median")


year_dates = st.sampled_from(
    [dt.date(2019, 12, 31), dt.date(2020, 1, 2), dt.date(2020, 6, 30), dt.date(2021, 12, 31), dt.date(2022, 1, 3)]
)
multi_year_bar = st.tuples(
    st.sampled_from(["A", "B"]), st.one_of(st.none(), year_dates), prices, prices, prices, prices, st.just(1)
)
multi_year_tables = st.lists(multi_year_bar, min_size=0, max_size=16).map(lambda rows: rows + rows[:2])


def brute_previous_close(rows):
    """Per dated row: (symbol, date, open, close, previous close, has a previous row)."""
    by_symbol = defaultdict(list)
    for s, d, o, _h, _l, c, _v in rows:
        if d is not None:
            by_symbol[s].append((d, o, c))
    out = []
    for s, items in by_symbol.items():
        items.sort(key=lambda t: (t[0], (t[1] is not None, t[1] or 0), (t[2] is not None, t[2] or 0)))
        for i, (d, o, c) in enumerate(items):
            out.append((s, d, o, c, 0.0 if i == 0 else items[i - 1][2], i > 0))
    return out


@SETTINGS
@given(multi_year_tables)
def test_previous_close_and_gaps_across_years(spark, rows):
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    expected = brute_previous_close(rows)
    assert_same_rows(G.previous_close(df).collect(), [r[:5] for r in expected], "previous close")
    gaps = []
    for s, d, o, _c, p, has_previous in expected:
        if has_previous:
            gap = None if o is None or p is None else o - p
            gaps.append((s, d, p, o, gap, None if gap is None else abs(gap)))
    assert_same_rows(G.opening_gaps(df).collect(), gaps, "opening gaps")
    real = [g for g in gaps if g[4] is not None]
    per_symbol = {}
    for s, d, _p, _o, _g, a in real:
        best = per_symbol.get(s)
        if best is None or a > best[1] or (a == best[1] and d < best[0]):
            per_symbol[s] = (d, a)
    assert_same_rows(
        G.largest_opening_gap_per_symbol(df).collect(),
        [(s, d, a) for s, (d, a) in per_symbol.items()],
        "per symbol",
    )
    top = [(s, d, g, a) for s, d, _p, _o, g, a in real if sum(1 for x in real if x[5] > a) < 3]
    assert_same_rows(G.top_opening_gaps(df, k=3).collect(), top, "top gaps")


load_row = st.tuples(
    st.sampled_from([1, 2, 3, 4]),
    st.sampled_from([dt.date(2024, 1, 2), dt.date(2024, 1, 3)]),
    prices,
    st.one_of(st.none(), st.sampled_from([5, 6])),
)
load_tables = st.lists(load_row, min_size=0, max_size=12)


def _loads(rows):
    """Rows of a download log: each load_id is one symbol and one landing time (two loads share one)."""
    landed = {1: dt.datetime(2024, 1, 5), 2: dt.datetime(2024, 1, 6), 3: dt.datetime(2024, 1, 6), 4: dt.datetime(2024, 1, 4)}
    seen = {}
    for load_id, day, price, volume in rows:
        seen.setdefault((load_id, day), (load_id, "S", day, price, price, price, price, volume, landed[load_id]))
    out = list(seen.values())
    return out + out[:2]


@SETTINGS
@given(load_tables)
def test_latest_bars_and_replace_history(spark, rows):
    from quotebook.operators.loads import latest_bars, replace_symbol_history
    from quotebook.schema import BAR_LOADS_SCHEMA

    data = _loads(rows)
    df = spark.createDataFrame(data, BAR_LOADS_SCHEMA)
    best = {}
    for r in data:
        key = (r[1], r[2])
        if key not in best or (r[8], r[0]) > (best[key][8], best[key][0]):
            best[key] = r
    expected = [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[0], r[8]) for r in best.values()]
    assert_same_rows(latest_bars(df).collect(), expected, "latest")
    if data:
        newest = max((r[8], r[0]) for r in data)[1]
        kept = {(r[1], r[2]): r for r in data if r[0] == newest}
        history = [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[0], r[8]) for r in kept.values()]
    else:
        history = []
    assert_same_rows(replace_symbol_history(df).collect(), history, "history")
