"""Rows at the top of their group, also for ranks that Spark doesn't filter before the shuffle."""

from __future__ import annotations

import pytest

from quotebook.operators.ranking import PARTIAL_RANKS, rows_at_top


@pytest.mark.parametrize("k", [1, 3, PARTIAL_RANKS, PARTIAL_RANKS + 1, 10_000])
@pytest.mark.parametrize("by", [[], ["side"]])
@pytest.mark.parametrize("largest", [True, False])
def test_keeps_ties_at_any_rank(spark, k, by, largest):
    rows = [(i % 2, None if i % 50 == 0 else (i * 7919) % 1200, i // 2) for i in range(4000)]
    rows += rows[:100]
    got = rows_at_top(spark.createDataFrame(rows, "side int, value int, id int"), by, "value", largest=largest, k=k)
    sign = -1 if largest else 1
    expected = []
    for side in (0, 1):
        ordered = sorted(sign * r[1] for r in rows if r[1] is not None and (not by or r[0] == side))
        limit = ordered[min(k, len(ordered)) - 1]
        expected += [r for r in rows if r[0] == side and r[1] is not None and sign * r[1] <= limit]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
