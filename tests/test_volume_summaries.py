"""Quartiles from stored summaries: exact counts, and ranks within the promised error."""

from __future__ import annotations

import bisect
import math

import pytest

from quotebook.operators.volume_summaries import monthly_volume_summaries, volume_quantiles_of_spans
from quotebook.plans import jobs
from quotebook.schema import BARS_SCHEMA
from tests.conftest import tables_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_every_span(spark, folder):
    tables = tables_folder(folder)
    rows = spark.read.parquet(f"{tables}/daily_bars.parquet").where("trade_date IS NOT NULL AND volume IS NOT NULL").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.trade_date.replace(day=1), []).append(r.volume)
    months = sorted(by_month)
    got = {(r.first_month, r.last_month): r for r in jobs.volume_quantiles_of_any_span(spark, tables).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for first in months[::5]:
        volumes = []
        for last in months[months.index(first) :]:
            volumes = sorted(volumes + by_month[last])
            r, n = got[first, last], len(volumes)
            assert r.n_volumes == n and r.q1 <= r.q2 <= r.q3
            for value, share in ((r.q1, 4), (r.q2, 2), (r.q3, 4 / 3)):
                ranks = bisect.bisect_left(volumes, value) + 1, bisect.bisect_right(volumes, value)
                wanted = math.ceil(n / share)
                assert ranks[0] <= ranks[1], "the value occurs in the span"
                assert max(ranks[0] - wanted, wanted - ranks[1]) <= n / 50 + 1


def test_no_bars(spark):
    none = volume_quantiles_of_spans(monthly_volume_summaries(spark.createDataFrame([], BARS_SCHEMA)))
    assert none.columns == ["first_month", "last_month", "n_volumes", "q1", "q2", "q3"] and none.collect() == []
