"""Writers: CSV export, JSON records, SQL view and the merged bars table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotebook.operators.loads import latest_bars
from quotebook.plans import pipelines
from quotebook.schema import BAR_LOADS_SCHEMA, BARS_SCHEMA
from quotebook.sinks.csv_export import read_exported_csv, write_symbol_csv
from quotebook.sinks.json_results import read_json_table, write_json_table
from quotebook.sinks.views import register_bars_view
from tests.compare import assert_same_rows

BARS = [
    ("AAA", dt.date(2024, 1, 2), 10.123456789012, 12.0, 9.0, 11.0, 100),
    ("AAA", dt.date(2024, 1, 2), 10.123456789012, 12.0, 9.0, 11.0, 100),
    ("abc.B", dt.date(2024, 1, 3), 0.1 + 0.2, None, 8.0, None, None),
    ("ZZZ", None, 1.0, 2.0, 0.5, 1.5, 0),
]


def test_csv_export_round_trip_and_partial_replace(spark, scratch):
    bars = spark.createDataFrame(BARS, BARS_SCHEMA)
    path = f"{scratch}/csv"
    write_symbol_csv(bars, path)
    assert_same_rows(read_exported_csv(spark, path).collect(), BARS, "round trip")
    update = spark.createDataFrame([("AAA", dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 5)], BARS_SCHEMA)
    write_symbol_csv(update, path)
    expected = [r for r in BARS if r[0] != "AAA"] + [("AAA", dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 5)]
    assert_same_rows(read_exported_csv(spark, path).collect(), expected, "partial replace")
    text = spark.read.text(f"{path}/stock_name=AAA").collect()
    assert text[0]["value"] == "Date,Open,High,Low,Close,Volume"
    from quotebook.sources.symbol_files import read_symbol_csv

    bars_back, rejected = read_symbol_csv(spark, path)
    assert_same_rows(bars_back.collect(), expected, "read as price files")
    assert rejected.count() == 0


def test_json_round_trip(spark, scratch):
    bars = spark.createDataFrame(BARS, BARS_SCHEMA)
    write_json_table(bars, f"{scratch}/j")
    back = read_json_table(spark, f"{scratch}/j")
    assert back.schema == bars.schema
    assert_same_rows(back.collect(), BARS, "json")
    raw = spark.read.text(f"{scratch}/j/records").collect()
    assert any('"high":null' in r["value"] for r in raw)
    assert any('"trade_date":"2024-01-03"' in r["value"] for r in raw)


def test_view_can_be_registered_twice(spark):
    bars = spark.createDataFrame(BARS, BARS_SCHEMA)
    first = register_bars_view(bars, "data").count()
    second = register_bars_view(bars, "data").count()
    assert first == second == len(BARS)
    assert "stock_moved" in spark.table("data").columns


LOADS = [
    (1, "AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 1, 3)),
    (2, "AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, None, 11, dt.datetime(2024, 1, 5)),
    (2, "AAA", dt.date(2024, 1, 3), 2.0, 2.0, 2.0, 2.0, 12, dt.datetime(2024, 1, 5)),
    (3, "AAA", dt.date(2024, 1, 3), 3.0, 3.0, 3.0, 3.0, 13, dt.datetime(2024, 1, 5)),
    (4, "BBB", dt.date(2024, 1, 2), 4.0, 4.0, 4.0, 4.0, 14, dt.datetime(2023, 12, 1)),
]


def test_latest_bars_rules(spark):
    loads = spark.createDataFrame(LOADS, BAR_LOADS_SCHEMA)
    got = {(r["stock_name"], r["trade_date"]): (r["load_id"], r["close"]) for r in latest_bars(loads).collect()}
    assert got[("AAA", dt.date(2024, 1, 2))] == (2, None)
    assert got[("AAA", dt.date(2024, 1, 3))] == (3, 3.0)
    assert got[("BBB", dt.date(2024, 1, 2))] == (4, 4.0)


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    loads = spark.createDataFrame(LOADS, BAR_LOADS_SCHEMA)
    newer = loads.where(F.col("load_id") >= 2)
    older = loads.where(F.col("load_id") < 2)
    target = f"{scratch}/bars"
    pipelines.upsert_latest_bars(newer, target)
    pipelines.upsert_latest_bars(older, target)
    pipelines.upsert_latest_bars(loads, target)
    expected = latest_bars(loads).collect()
    assert_same_rows(pipelines.read_latest_bars(spark, target).collect(), expected, "upsert")
    pipelines.compact_latest_bars(spark, target, f"{scratch}/compacted")
    assert_same_rows(pipelines.read_latest_bars(spark, f"{scratch}/compacted").collect(), expected, "compacted")
