"""Column expressions shared by the analyses."""

from quotebook.functions.columns import (
    finite,
    move_pct,
    strip_csv_suffix,
    text_to_double,
    text_to_long,
)

__all__ = ["finite", "move_pct", "strip_csv_suffix", "text_to_double", "text_to_long"]
