"""quotebook: daily stock-price analytics as Spark DataFrame jobs.

Every analysis is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so Catalyst plans it and the cluster runs it. The
input is a table of daily price bars (``stock_name, trade_date, open, high,
low, close, volume``) together with the raw material it is made from:
download responses, per-symbol CSV files and a log of every download.

Subpackages:

* ``functions`` - column expressions shared by the jobs (move, NaN handling).
* ``operators`` - analyses over bars and download logs.
* ``sources`` - parsing of download responses and per-symbol CSV files.
* ``sinks`` - CSV, JSON and table writers, and the SQL view.
* ``plans`` - end-to-end jobs that read tables from a folder.
* ``streaming`` - Structured Streaming versions that survive restarts.
"""

from quotebook.schema import BAR_COLUMNS, BARS_SCHEMA

__all__ = ["BAR_COLUMNS", "BARS_SCHEMA"]
