"""Bars of responses against what earlier downloads had delivered, compared one by one."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from quotebook.operators.asof import as_of
from quotebook.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import tables_folder
from tests.test_plans import plan

VALUES = ["open", "high", "low", "close", "volume"]


def number(value):
    return None if value is None or value != value else float(value)


def fetched_bars(body: str | None) -> list[tuple] | None:
    """Day and values of a response's bars; None if the response can't be used."""
    try:
        records = json.loads(body)["historical prices"]
    except (TypeError, ValueError, KeyError):
        return None
    bars = []
    for record in records:
        values = [number(record.get(name.title())) for name in VALUES]
        bars.append((dt.date.fromisoformat(record["Date"][:10]), values))
    return bars


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bars_known_at_fetch(spark, folder):
    tables = tables_folder(folder)
    downloads = {}
    for r in spark.read.parquet(f"{tables}/bar_loads.parquet").collect():
        downloads.setdefault((r.stock_name, r.trade_date), []).append(
            ((r.loaded_at, r.load_id), [number(r[c]) for c in VALUES])
        )
    responses = {r.payload_id: r for r in spark.read.parquet(f"{tables}/payload_archive.parquet").collect()}
    expected = []
    for r in responses.values():
        states = []
        for day, values in fetched_bars(r.body) or []:
            known = [d for d in downloads.get((r.stock_name, day), []) if d[0][0] <= r.fetched_at]
            states.append((day, max(known)[1] != values if known else None))
        if states:
            newest = max(day for day, _ in states)
            last = [state for day, state in states if day == newest]
            counts = [sum(state is kind for _, state in states) for kind in (None, True)]
            expected.append(
                (r.payload_id, r.stock_name, r.fetched_at, len(states), *counts, newest, None if None in last else any(last))
            )
    assert_same_rows(jobs.bars_known_at_fetch(spark, tables).collect(), expected, "known at fetch")


def test_as_of_across_months_and_ties(spark):
    own = random.Random(5)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=own.randrange(200))
    versions = [(own.choice("ab"), moment(), i) for i in range(60)]
    rows = [(own.choice("abc"), moment(), i) for i in range(200)] + [("a", versions[0][1], -1)] * 2
    got = as_of(
        spark.createDataFrame(rows, "k string, t timestamp_ntz, row int"),
        spark.createDataFrame(versions, "k string, t timestamp_ntz, n int"),
        ["k"], "t", ["n"],
    ).collect()
    newest = lambda key, t: max(((vt, n) for vk, vt, n in versions if vk == key and vt <= t), default=None)
    expected = [(key, t, row, newest(key, t)) for key, t, row in rows]
    assert sorted(((r.k, r.t, r.row, r.version and tuple(r.version)) for r in got), key=str) == sorted(expected, key=str)


def test_as_of_without_keys_or_times(spark):
    """Rows without a key or time go; a version without a time is known from the start."""
    day = lambda n: dt.datetime(2024, n, 1)
    rows = [("a", day(3), 1), ("a", day(5), 2), ("a", None, 3), (None, day(5), 4), ("b", day(5), 5), ("a", day(5), 2)]
    versions = [("a", None, 1), ("a", day(4), 2), (None, day(1), 3), ("a", day(4), 2)]
    got = as_of(
        spark.createDataFrame(rows, "k string, t timestamp_ntz, row int"),
        spark.createDataFrame(versions, "k string, t timestamp_ntz, n int"),
        ["k"], "t", ["n"],
    ).collect()
    assert sorted((r.row, r.version and r.version.n) for r in got) == [(1, 1), (2, 2), (2, 2), (5, None)]


def test_responses_and_downloads_are_read_and_brought_together_once(spark, tables_dir):
    text = plan(jobs.bars_known_at_fetch(spark, tables_dir), "simple")
    assert text.count("FileScan") == 2 and "Join" not in text
    assert text.count(" Exchange ") == 3  # copies of responses, bars with their versions, results by response
