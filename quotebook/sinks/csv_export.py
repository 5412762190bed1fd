"""Per-symbol CSV folders with a header line and no row index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from quotebook.schema import BAR_COLUMNS

# Header names of a price file, in order, for the bar columns they hold.
FILE_HEADER = {"trade_date": "Date", "open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}

EXPORT_FILE_SCHEMA = "Date DATE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume BIGINT, stock_name STRING"


# The exported rows read back equal the table they came from.
EXPORT_ROUND_TRIP_SQL = "SELECT stock_name, trade_date, open, high, low, close, volume FROM daily_bars"


def write_symbol_csv(bars: DataFrame, path: str) -> None:
    """Write bars as UTF-8 CSV with a header, one ``stock_name=<ticker>`` folder per symbol.

    Files carry the usual price-file header ``Date,Open,High,Low,Close,Volume``
    and no row index, so they read back through the per-symbol file reader
    as well. Only the symbols present in ``bars`` are replaced (dynamic partition
    overwrite); other symbols already under ``path`` stay as they were. The
    ``rebalance`` hint lets adaptive execution split a symbol with very many
    rows over several files and merge small symbols, instead of sending each
    symbol to a single task.
    """
    renamed = bars.select("stock_name", *[F.col(c).alias(h) for c, h in FILE_HEADER.items()])
    (
        renamed.hint("rebalance", "stock_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("encoding", "UTF-8")
        .partitionBy("stock_name")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back what ``write_symbol_csv`` wrote, with the bar types.

    The header is checked against the expected column names, so a file laid
    out differently fails instead of being misread.
    """
    files = (
        spark.read.schema(EXPORT_FILE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .csv(path)
    )
    return files.select("stock_name", *[F.col(h).alias(c) for c, h in FILE_HEADER.items()]).select(*BAR_COLUMNS)
