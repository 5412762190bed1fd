"""The clean bars table and its quarantine share out every distinct row."""

from __future__ import annotations

import datetime as dt

from quotebook.plans.pipelines import build_clean_bars, build_split_adjusted_bars
from quotebook.schema import BARS_SCHEMA
from tests.compare import assert_same_rows

DAY = dt.date(2024, 1, 2)
NAN = float("nan")

#: Made up for the test: each row with the reason it is rejected for, or None.
ROWS = [
    (("A", DAY, 1.0, 2.0, 1.0, 2.0, 10), None),
    (("A", DAY, 1.0, 2.0, 1.0, 2.0, 10), None),
    (("A", DAY, 1.0, 2.0, 1.0, 2.0, 11), "conflicting"),
    (("A", DAY, NAN, 2.0, 1.0, 2.0, 10), "conflicting"),
    (("A", DAY, None, 2.0, 1.0, 2.0, 10), "conflicting"),
    (("A", None, 1.0, 2.0, 1.0, 2.0, 10), "no trade date"),
    (("B", DAY, 0.0, 2.0, 1.0, 2.0, 10), "price not above 0"),
    (("B", DAY, 1.0, 2.0, 1.0, 2.0, -1), "negative volume"),
    (("B", DAY, 1.0, 1.0, 2.0, 2.0, 1), "high below low"),
    (("C", DAY, None, None, NAN, None, None), None),
]


def test_every_row_is_kept_or_rejected_with_a_reason(spark, scratch):
    clean = build_clean_bars(spark.createDataFrame([r for r, _ in ROWS], BARS_SCHEMA), scratch)
    plain = {(tuple(None if x != x else x for x in row), reason) for row, reason in ROWS}
    assert_same_rows(clean.collect(), [row for row, reason in plain if not reason])
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert_same_rows(rejected, [(*row, reason) for row, reason in plain if reason])
    again = build_clean_bars(clean, f"{scratch}/again")
    assert_same_rows(again.collect(), clean.collect())
    assert spark.read.parquet(f"{scratch}/again/quarantine").isEmpty()


def test_no_bars(spark, scratch):
    assert build_clean_bars(spark.createDataFrame([], BARS_SCHEMA), scratch).isEmpty()


def test_splits_without_usable_ratio_are_set_aside(spark, scratch):
    bars = [("A", dt.date(2024, 1, day), 8.0, None, NAN, 8.0, 10) for day in (2, 3, 4)]
    splits = [("A", dt.date(2024, 1, 3), 2.0)] * 2 + [("A", dt.date(2024, 1, 7), r) for r in (0.0, NAN, float("inf"))]
    splits += [("A", dt.date(2024, 1, 8), None), ("B", dt.date(2024, 1, 1), 4.0)]
    table = spark.createDataFrame(splits, "stock_name string, ex_date date, ratio double")
    got = build_split_adjusted_bars(spark.createDataFrame(bars, BARS_SCHEMA), table, scratch).orderBy("trade_date").collect()
    assert [(r.open, r.high, r.volume, r.factor) for r in got] == [(4.0, None, 20.0, 2.0)] + [(8.0, None, 10.0, 1.0)] * 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4
