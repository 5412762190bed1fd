"""Column helpers shared by the operators that run inside Spark SQL alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    """The sum of an array's numbers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def words_of(text: Column) -> Column:
    """A text's words, which are runs without white space."""
    return F.array_remove(F.split(text, BLANK_RUN), "")
