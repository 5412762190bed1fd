"""Exposing bars to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotebook.operators.bars import daily_move_pct


def register_bars_view(bars: DataFrame, name: str = "data") -> DataFrame:
    """Register bars plus ``stock_moved`` as the session view ``name``.

    The view is replaced on every call, so calling it again in one session is
    safe. Returns ``SELECT * FROM <name>``.
    """
    daily_move_pct(bars).createOrReplaceTempView(name)
    return bars.sparkSession.table(name)
