"""Built-in column expressions used across the jobs.

All of them stay inside the JVM so whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NaN: prices treat NaN as missing.

    Spark orders NaN above every double, so a stray NaN would otherwise win
    every maximum.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def move_pct(open_: Column | str = "open", close: Column | str = "close") -> Column:
    """Open-to-close move in percent: ``(close - open) / open * 100``.

    The operations run in that order so equal moves compare exactly equal. A
    NULL or NaN price, or an open of 0, gives NULL instead of an error.
    """
    o = finite(open_)
    c = finite(close)
    return F.try_divide(c - o, o) * F.lit(100.0)


def strip_csv_suffix(file_name: Column | str) -> Column:
    """The ticker of a ``<ticker>.csv`` file: one final ``.csv`` removed.

    Inner dots and case are kept (``ABC.B.csv`` gives ``ABC.B``); a name
    without the suffix is kept whole.
    """
    return F.regexp_replace(_col(file_name), r"\.csv$", "")


def text_to_double(text: Column | str) -> Column:
    """A price written as text: empty, unreadable and NaN text give NULL."""
    return finite(F.trim(_col(text)).try_cast("double"))


def text_to_long(text: Column | str) -> Column:
    """A share count written as text; ``100.0`` reads as 100.

    Read through a decimal so large counts stay exact; empty, unreadable and
    NaN text give NULL.
    """
    as_decimal = F.trim(_col(text)).try_cast("decimal(38,6)")
    return as_decimal.try_cast("bigint")
