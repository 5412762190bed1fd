"""Approximate quantiles stay within their stated rank error of the exact answer."""

from __future__ import annotations

import math

import duckdb
import pytest

from quotebook.operators import volume as V
from quotebook.plans import jobs
from tests.conftest import tables_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_folder(request.param)


def _sorted_values(folder, key, where=""):
    rows = duckdb.sql(
        f"SELECT {key}, list(volume ORDER BY volume) FROM '{folder}/daily_bars.parquet' "
        f"WHERE volume IS NOT NULL {where} GROUP BY 1"
    ).fetchall()
    return {k: v for k, v in rows}


def _within(values, got, q, slack):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} is not one of the values"
    assert min(abs(r - target) for r in ranks) <= slack(n), (got, target, n)


def test_volume_median(spark, folder):
    values = _sorted_values(folder, "stock_name")
    for r in jobs.volume_mean_median(spark, folder).collect():
        vals = values.get(r["stock_name"])
        if not vals:
            assert r["median"] is None
            continue
        _within(vals, r["median"], 0.5, lambda n: n / 10000)


def test_volume_quartiles(spark, folder):
    values = _sorted_values(folder, "stock_name")
    for r in jobs.approx_volume_quartiles(spark, folder).collect():
        vals = values.get(r["stock_name"])
        if not vals:
            assert r["q1"] is None and r["q2"] is None and r["q3"] is None
            continue
        assert r["q1"] <= r["q2"] <= r["q3"]
        for q, col in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
            _within(vals, r[col], q, lambda n: n / 1000 + 1)


def test_daily_volume_median(spark, folder):
    values = _sorted_values(folder, "trade_date", "AND trade_date IS NOT NULL")
    got = jobs.approx_daily_volume_median(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[r["trade_date"]]
        assert r["n_rows"] == len(vals)
        _within(vals, r["median_volume"], 0.5, lambda n: n / 1000 + 1)


def test_median_rank_of_medium_histories(spark):
    for n in (5001, 7001, 9999):
        bars = spark.range(n).selectExpr("'AAA' AS stock_name", "(id * 7919) % 1000003 AS volume")
        values = sorted(r["volume"] for r in bars.collect())
        rank = values.index(V.volume_mean_median(bars).first()["median"]) + 1
        assert abs(rank - -(-n // 2)) <= n / 10000
