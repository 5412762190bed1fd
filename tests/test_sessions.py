"""Session streams: late events, exact gaps, copies and restarts."""

from __future__ import annotations

import datetime as dt

from quotebook.schema import BAR_LOADS_SCHEMA, PRICE_PAYLOADS_SCHEMA
from quotebook.streaming.sessions import start_download_sessions, start_stale_symbols
from quotebook.streaming.sources import read_parquet_stream

GOOD = '{"historical prices": []}'  # made up for the test, like all responses here
START = dt.datetime(2024, 1, 1)


def run_in_waves(spark, scratch, waves, schema, start):
    """Land each wave and run the stream to its end; the last run finds nothing new."""
    for rows in [*waves, None]:
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = read_parquet_stream(spark, f"{scratch}/landing", schema, max_files_per_trigger=1)
        start(stream, f"{scratch}/checkpoint", f"{scratch}/out").awaitTermination()
    return sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()), key=str)


def test_late_response_joins_two_sessions(spark, scratch):
    def response(number, minutes, body=None, stock="A"):
        return number, stock, 1, START + dt.timedelta(minutes=minutes), 200, body

    waves = [
        [response(1, 0), response(2, 20, GOOD), response(2, 20, GOOD), response(3, 45)],
        [response(4, 10, GOOD), response(1, 0), response(5, 0, "error", stock="B")],
    ]
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert run_in_waves(spark, scratch, waves, PRICE_PAYLOADS_SCHEMA, start_download_sessions) == [
        ("A", at(0), at(20), 3, 2, at(10)),
        ("A", at(45), at(45), 1, 0, None),
        ("B", at(0), at(0), 1, 0, None),
    ]


def test_late_download_withdraws_an_alert(spark, scratch):
    def load(stock, days):
        return 1, stock, dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, START + dt.timedelta(days=days)

    waves = [
        [load("A", 0), load("A", 40), load("B", 0), load("B", 0)],
        [load("A", 20), load("B", 30), load("C", 61), load("A", 100)],
    ]
    at = lambda days: START + dt.timedelta(days=days)
    assert run_in_waves(spark, scratch, waves, BAR_LOADS_SCHEMA, start_stale_symbols) == [
        ("A", at(40), at(70), at(100)),
        ("B", at(30), at(60), None),
        ("C", at(61), at(91), None),
    ]
