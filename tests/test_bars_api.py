"""Argument variants of the basic bar operators."""

from __future__ import annotations

import datetime as dt

from quotebook.operators.bars import select_symbols, trailing_history, union_bars
from quotebook.schema import BARS_SCHEMA
from tests.compare import assert_same_rows

ROWS = [
    ("AAA", dt.date(2019, 2, 28), 1.0, 1.0, 1.0, 1.0, 1),
    ("AAA", dt.date(2019, 3, 1), 1.0, 1.0, 1.0, 1.0, 2),
    ("BBB", dt.date(2024, 2, 29), 2.0, 2.0, 2.0, 2.0, 3),
    ("BBB", None, 2.0, 2.0, 2.0, 2.0, 4),
    ("ccc", dt.date(2024, 2, 1), 3.0, 3.0, 3.0, 3.0, 5),
]


def test_select_symbols_with_a_list(spark):
    df = spark.createDataFrame(ROWS, BARS_SCHEMA)
    got = select_symbols(df, ["AAA", "CCC"]).collect()
    assert_same_rows(got, [r for r in ROWS if r[0] == "AAA"], "list")


def test_trailing_history_clamps_month_end(spark):
    df = spark.createDataFrame(ROWS, BARS_SCHEMA)
    # 2024-02-29 minus 60 months is 2019-02-28: that day is excluded, the next one kept.
    got = trailing_history(df, as_of="2024-02-29", years=5).collect()
    assert_same_rows(got, [r for r in ROWS if r[1] is not None and r[1] > dt.date(2019, 2, 28)], "window")
    latest = trailing_history(df).collect()
    assert_same_rows(latest, got, "latest date as the end")
    empty = spark.createDataFrame([r for r in ROWS if r[1] is None], BARS_SCHEMA)
    assert trailing_history(empty).count() == 0


def test_union_matches_columns_by_name(spark):
    df = spark.createDataFrame(ROWS, BARS_SCHEMA)
    shuffled = df.select("volume", "close", "stock_name", "low", "trade_date", "high", "open")
    assert_same_rows(union_bars([df, shuffled]).collect(), ROWS + ROWS, "union")
