"""A nine-row table with known answers: ties, NULLs, a zero open, a calendar gap, a repeated peak."""

from __future__ import annotations

import datetime as dt

import pytest

from quotebook.operators import gaps as G
from quotebook.operators import movers as M
from quotebook.operators import prices as PR
from quotebook.operators import volume as V
from quotebook.schema import BARS_SCHEMA

ROWS = [
    ("AAA", "2024-01-02", 10, 12, 9, 11, 100),
    ("AAA", "2024-01-03", 12, 30, 8, 9, 400),
    ("AAA", "2024-01-04", 8, 30, 7, 10, 200),
    ("AAA", "2024-01-08", 16, 21, 15, 20, 500),
    ("BBB", "2024-01-02", 100, 112, 99, 110, 300),
    ("BBB", "2024-01-03", 110, 115, 98, 99, 400),
    ("BBB", "2024-01-04", 100, 101, 94, None, 200),
    ("CCC", "2024-01-02", 20, 21, 14, 15, 50),
    ("CCC", "2024-01-03", 0, 16, 0, 16, None),
]


def d(s):
    return dt.date.fromisoformat("2024-" + s)


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        (s, dt.date.fromisoformat(t), *(None if v is None else float(v) for v in (o, h, lo, c)), v)
        for s, t, o, h, lo, c, v in ROWS
    ]
    return spark.createDataFrame(rows, BARS_SCHEMA)


def rows(df, digits=6):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_daily_top_movers(bars):
    assert rows(M.daily_top_movers(bars)) == sorted([
        (d("01-02"), "AAA", 10.0, "CCC", -25.0), (d("01-02"), "BBB", 10.0, "CCC", -25.0),
        (d("01-03"), "BBB", -10.0, "AAA", -25.0), (d("01-04"), "AAA", 25.0, "AAA", 25.0),
        (d("01-08"), "AAA", 25.0, "AAA", 25.0),
    ])


def test_daily_most_traded(bars):
    got = [tuple(r) for r in V.daily_most_traded(bars).collect()]
    assert [g[0] for g in got] == sorted(g[0] for g in got)
    assert sorted(got) == sorted([
        (d("01-02"), "BBB", 300), (d("01-03"), "AAA", 400), (d("01-03"), "BBB", 400),
        (d("01-04"), "AAA", 200), (d("01-04"), "BBB", 200), (d("01-08"), "AAA", 500),
    ])


def test_largest_opening_gap(bars):
    assert rows(G.largest_opening_gap(bars)) == [("BBB", 100.0)]
    assert rows(G.largest_opening_gap(bars, skip_first=True)) == [("CCC", 15.0)]


def test_largest_rise_and_parts(bars):
    assert rows(PR.largest_rise(bars)) == [("AAA", 20.0)]
    assert rows(PR.rise_from_first_open(bars)) == [("AAA", 20.0), ("BBB", 15.0), ("CCC", 1.0)]
    assert rows(PR.first_open(bars)) == [(d("01-02"), 10.0, "AAA"), (d("01-02"), 20.0, "CCC"), (d("01-02"), 100.0, "BBB")]
    assert rows(PR.peak_high_days(bars)) == sorted([
        (d("01-03"), 30.0, "AAA"), (d("01-04"), 30.0, "AAA"), (d("01-03"), 115.0, "BBB"), (d("01-02"), 21.0, "CCC"),
    ])


def test_volume_statistics(bars):
    assert rows(V.volume_stddev(bars)) == [("AAA", 182.574186), ("BBB", 100.0), ("CCC", None)]
    assert rows(V.volume_mean_median(bars)) == [("AAA", 300.0, 200), ("BBB", 300.0, 300), ("CCC", 50.0, 50)]
    assert rows(V.average_volume(bars)) == [("AAA", 300.0), ("BBB", 300.0), ("CCC", 50.0)]
    assert rows(V.highest_average_volume(bars)) == [("AAA",), ("BBB",)]
    assert rows(V.exact_volume_median(bars)) == [("AAA", 4, 200), ("BBB", 3, 300), ("CCC", 1, 50)]


def test_price_extremes(bars):
    assert rows(PR.price_extremes(bars)) == [("AAA", 30.0, 7.0), ("BBB", 115.0, 94.0), ("CCC", 21.0, 0.0)]


def test_daily_move_range(bars):
    assert rows(M.daily_move_range(bars)) == [
        (d("01-02"), 10.0, -25.0), (d("01-03"), -10.0, -25.0), (d("01-04"), 25.0, 25.0), (d("01-08"), 25.0, 25.0),
    ]


def test_previous_close_and_gaps(bars):
    prev = {(r["stock_name"], r["trade_date"]): r["previous_close"] for r in G.previous_close(bars).collect()}
    assert prev[("AAA", d("01-02"))] == 0.0
    assert prev[("AAA", d("01-08"))] == 10.0
    assert prev[("CCC", d("01-03"))] == 15.0
    gaps = rows(G.opening_gaps(bars))
    assert len(gaps) == 6
    assert ("CCC", d("01-03"), 15.0, 0.0, -15.0, 15.0) in gaps


def test_previous_close_takes_nan_for_missing(spark):
    nan = float("nan")
    data = [("X", dt.date(2024, 1, day), o, 1.0, 1.0, c, 1) for day, o, c in [(2, nan, 5.0), (3, 6.0, nan), (4, 7.0, 8.0)]]
    got = G.previous_close(spark.createDataFrame(data, BARS_SCHEMA)).orderBy("trade_date").collect()
    assert [tuple(r)[2:] for r in got] == [(None, 5.0, 0.0), (6.0, None, 5.0), (7.0, 8.0, None)]


def test_repeated_rows_and_same_day_order(spark):
    # Two copies of one bar and a second bar on the same day: copies follow
    # each other, ordered by (open, close) with NULLs first.
    data = [
        ("X", dt.date(2024, 1, 2), 5.0, 6.0, 4.0, 5.0, 1),
        ("X", dt.date(2024, 1, 3), 7.0, 8.0, 6.0, 9.0, 1),
        ("X", dt.date(2024, 1, 3), 7.0, 8.0, 6.0, 9.0, 1),
        ("X", dt.date(2024, 1, 3), None, 8.0, 6.0, 3.0, 1),
        ("X", None, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    df = spark.createDataFrame(data, BARS_SCHEMA)
    prev = rows(G.previous_close(df))
    assert prev == sorted([
        ("X", dt.date(2024, 1, 2), 5.0, 5.0, 0.0),
        ("X", dt.date(2024, 1, 3), None, 3.0, 5.0),
        ("X", dt.date(2024, 1, 3), 7.0, 9.0, 3.0),
        ("X", dt.date(2024, 1, 3), 7.0, 9.0, 9.0),
    ], key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))
    top = rows(G.top_opening_gaps(df, k=1))
    assert top == [("X", dt.date(2024, 1, 3), 4.0, 4.0)]
    per_symbol = rows(G.largest_opening_gap_per_symbol(df))
    assert per_symbol == [("X", dt.date(2024, 1, 3), 4.0)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], BARS_SCHEMA)
    for f in (M.daily_top_movers, V.daily_most_traded, G.largest_opening_gap, PR.largest_rise,
              V.highest_average_volume, PR.price_extremes, V.exact_volume_median):
        assert f(empty).count() == 0


def test_previous_close_across_years(spark):
    # Year ends with a NULL close, a whole year without bars, copies on a new year's first day.
    data = [
        ("Y", dt.date(2019, 12, 30), 5.0, 5.0, 5.0, 6.0, 1),
        ("Y", dt.date(2019, 12, 31), 6.0, 6.0, 6.0, None, 1),
        ("Y", dt.date(2021, 1, 4), 7.0, 7.0, 7.0, 8.0, 1),
        ("Y", dt.date(2021, 1, 4), 7.0, 7.0, 7.0, 8.0, 1),
        ("Y", dt.date(2022, 1, 3), 9.0, 9.0, 9.0, 9.5, 1),
        ("Z", dt.date(2020, 6, 1), 1.0, 1.0, 1.0, 2.0, 1),
    ]
    df = spark.createDataFrame(data, BARS_SCHEMA)
    assert rows(G.previous_close(df)) == sorted([
        ("Y", dt.date(2019, 12, 30), 5.0, 6.0, 0.0),
        ("Y", dt.date(2019, 12, 31), 6.0, None, 6.0),
        ("Y", dt.date(2021, 1, 4), 7.0, 8.0, None),
        ("Y", dt.date(2021, 1, 4), 7.0, 8.0, 8.0),
        ("Y", dt.date(2022, 1, 3), 9.0, 9.5, 8.0),
        ("Z", dt.date(2020, 6, 1), 1.0, 2.0, 0.0),
    ], key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))
    assert rows(G.largest_opening_gap(df, skip_first=True)) == [("Y", 1.0)]
