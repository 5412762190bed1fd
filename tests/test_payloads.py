"""Download-response jobs against a plain-Python parse of the same table."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal, InvalidOperation

import duckdb
import pyarrow as pa
import pytest

from quotebook.operators.movers import DAILY_TOP_MOVERS_SQL
from quotebook.plans import jobs
from quotebook.schema import PRICE_PAYLOADS_SCHEMA
from quotebook.sources import payloads as P
from tests.conftest import tables_folder
from tests.compare import assert_same_rows


def _num(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def _vol(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return int(d)


def _date(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.date.fromisoformat(v.strip()[:10])
    except ValueError:
        return None


def brute_force(tables_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT payload_id, stock_name, fetched_at, http_status, body "
        f"FROM '{tables_dir}/price_payloads.parquet'"
    ).fetchall()
    out = []
    for pid, sym, fetched, status, body in rows:
        records = None
        if body is not None:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            if isinstance(doc, dict) and isinstance(doc.get("historical prices"), list):
                records = doc["historical prices"]
        out.append((pid, sym, fetched, status, records))
    return out


def _bar(sym, rec, pid):
    rec = rec if isinstance(rec, dict) else {}
    return (
        sym, _date(rec.get("Date")), _num(rec.get("Open")), _num(rec.get("High")),
        _num(rec.get("Low")), _num(rec.get("Close")), _vol(rec.get("Volume")), pid,
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def folder(request):
    return tables_folder(request.param)


def test_parse_price_payloads(spark, folder):
    expected = [
        (pid, *_bar(sym, r, pid)[:-1])
        for pid, sym, _f, _s, recs in brute_force(folder) if recs for r in recs
    ]
    assert_same_rows(jobs.parse_price_payloads(spark, folder).collect(), expected, "parse")


def test_rejected_payloads(spark, folder):
    expected = [(pid, sym, f, s) for pid, sym, f, s, recs in brute_force(folder) if recs is None]
    assert_same_rows(jobs.quarantine_rejected_payloads(spark, folder).collect(), expected, "rejected")


def test_quality_report_laws(spark, folder):
    report = jobs.payload_quality_report(spark, folder).collect()
    bf = brute_force(folder)
    assert sum(r["n_payloads"] for r in report) == len(bf)
    for r in report:
        assert r["n_accepted"] + r["n_rejected"] == r["n_payloads"]
        mine = [x for x in bf if x[1] == r["stock_name"]]
        assert r["n_empty"] == sum(1 for x in mine if x[4] == [])
        assert r["n_records"] == sum(len(x[4]) for x in mine if x[4] is not None)
        acc = [x[2] for x in mine if x[4] is not None]
        assert r["last_fetched_at"] == (max(acc) if acc else None)


def _latest_expected(folder):
    winners = {}
    for pid, sym, fetched, _s, recs in brute_force(folder):
        if recs is None:
            continue
        key = (fetched, pid)
        if sym not in winners or key > winners[sym][0]:
            winners[sym] = (key, recs)
    return [_bar(sym, r, key[1]) for sym, (key, recs) in winners.items() for r in recs]


def test_import_price_payloads(spark, folder):
    assert_same_rows(jobs.import_price_payloads(spark, folder).collect(), _latest_expected(folder), "import")


def test_top_movers_of_responses(spark, folder):
    con = duckdb.connect()
    names = ["stock_name", "trade_date", "open", "high", "low", "close"]
    con.register("daily_bars", pa.table(dict(zip(names, map(list, zip(*_latest_expected(folder)))))))
    assert_same_rows(jobs.payloads_to_daily_top_movers(spark, folder).collect(), con.execute(DAILY_TOP_MOVERS_SQL).fetchall())


def test_import_twice_gives_same_table(spark, folder, scratch):
    payloads = spark.read.parquet(f"{folder}/price_payloads.parquet")
    from quotebook.plans import pipelines

    pipelines.import_price_payloads(payloads, scratch)
    first = pipelines.read_imported_bars(spark, scratch).collect()
    pipelines.import_price_payloads(payloads, scratch)
    assert_same_rows(pipelines.read_imported_bars(spark, scratch).collect(), first, "rerun")
    assert pipelines.read_quarantine(spark, scratch).count() == sum(1 for x in brute_force(folder) if x[4] is None)


def test_odd_bodies(spark):
    # Made-up responses for the test: NaN tokens, 100.0 volumes, extra fields,
    # an error object, an HTML page, a cut-off body, an empty array, NULL.
    bodies = [
        (1, "AAA", '{"historical prices": [{"Date": "2024-01-02T00:00:00", "Open": NaN, "High": 2.5,'
                   ' "Low": 1.0, "Close": 2.0, "Volume": 100.0, "Adj Close": 2.0}]}'),
        (2, "AAA", '{"message": "quota"}'),
        (3, "BBB", "<html><body>bad gateway</body></html>"),
        (4, "BBB", '{"historical prices": [{"Date": "2024-01-02T00:00:00", "Open": 1.0'),
        (5, "CCC", '{"historical prices": []}'),
        (6, "CCC", None),
        (7, "DDD", '{"historical prices": [{"Date": "bad", "Volume": "12"}, {"Date": "2024-01-03"}]}'),
    ]
    df = spark.createDataFrame(
        [(i, s, dt.datetime(2024, 1, 1, 0, 0, i), 200, b) for i, s, b in bodies],
        "payload_id long, stock_name string, fetched_at timestamp_ntz, http_status int, body string",
    )
    parsed = P.parse_price_payloads(df).collect()
    assert_same_rows(
        parsed,
        [
            (1, "AAA", dt.date(2024, 1, 2), None, 2.5, 1.0, 2.0, 100),
            (7, "DDD", None, None, None, None, None, 12),
            (7, "DDD", dt.date(2024, 1, 3), None, None, None, None, None),
        ],
        "odd",
    )
    rejected = sorted(r["payload_id"] for r in P.rejected_payloads(df).collect())
    assert rejected == [2, 3, 4, 6]


def test_payload_status(spark, folder):
    expected = [
        (pid, sym, f, s, "rejected" if recs is None else ("empty" if not recs else "accepted"), len(recs or []))
        for pid, sym, f, s, recs in brute_force(folder)
    ]
    assert_same_rows(jobs.payload_status(spark, folder).collect(), expected, "status")


def test_accepts_exactly_one_object_with_an_array(spark):
    # Made-up responses for the test.
    good = '{"historical prices": [{"Date": "2024-01-02", "Open": NaN, "Close": 2.0}]}'
    bodies = {
        good: 1, f" {good}\n": 1, '{"historical prices": [5, {"Close": 1}, null]}': 3, '{"historical prices": []}': 0,
        good + " trailing": None, good + '{"x": 1}': None, f"{good},{good}": None, good + "<html>": None,
        good.replace('"', "'"): None, good[:-3]: None, '{"historical prices": {}}': None, "[]": None, "": None,
    }
    rows = [(i, "AAA", 5, dt.datetime(2024, 1, 1), 200, body) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, PRICE_PAYLOADS_SCHEMA)
    found = {r["payload_id"]: None if r["status"] == "rejected" else r["n_records"] for r in P.classify_payloads(payloads).collect()}
    assert found == dict(enumerate(bodies.values()))
    assert P.parse_price_payloads(payloads).count() == 5
    assert {r["payload_id"] for r in P.rejected_payload_rows(payloads).collect()} == {i for i, n in found.items() if n is None}
