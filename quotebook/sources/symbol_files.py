"""Per-symbol CSV price files: ``<ticker>.csv`` with a header line.

Files are read line by line, so Spark splits large files and reads many
files in parallel; nothing reads a whole file in one piece. A file's first
line is its header, whatever it holds, and all others are data. Data lines
bind their fields by the header's column names, so a file
whose columns come in another order is still read correctly. The unnamed
index column and any extra column are dropped. A file whose header lacks a
required column is rejected whole and listed, never dropped silently.

The per-file header table has one row per file; adaptive execution
broadcasts it or, for a file holding a large share of all lines, splits the
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.functions.columns import strip_csv_suffix, text_to_double, text_to_long

# Header names that must be present, in the usual order, and the bar column each becomes.
REQUIRED_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume"]
BAR_NAMES = ["trade_date", "open", "high", "low", "close", "volume"]


def read_lines(spark: SparkSession, path: str | list[str], glob: str = "*.csv") -> DataFrame:
    """The lines of every matching file under ``path``: ``file_name, line, is_header``.

    Two layouts are read: a flat folder of ``<ticker>.csv`` files, and
    ``stock_name=<ticker>/`` folders as written by the CSV export. In the
    second, the folder names the symbol (a further column, kept as text, never
    re-typed) and the file is identified by folder and part name.
    """
    files = spark.read.option("pathGlobFilter", glob)
    found = files.text(path)
    by_symbol = "stock_name" in found.columns
    name = F.col("_metadata.file_name")
    columns = {"file_name": F.concat_ws("/", "stock_name", name) if by_symbol else name}
    if by_symbol:
        columns["symbol"] = F.col("stock_name")
        found = spark.read.option("pathGlobFilter", glob).schema("value STRING, stock_name STRING").text(path)
    # Row numbers grow along a file, so the least one of its first block is its first line.
    lines = found.select(
        *(c.alias(k) for k, c in columns.items()),
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        F.monotonically_increasing_id().alias("row"),
    )
    first = lines.groupBy("file_name").agg(F.min(F.when(F.col("in_first_block"), F.col("row"))).alias("first_row"))
    return lines.join(first, "file_name").select(*columns, "line", (F.col("row") == F.col("first_row")).alias("is_header"))


def _fields(line):
    """The trimmed fields of a line; quotes around a field go, and commas within them don't split."""
    parts = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(
        parts, lambda f: F.replace(F.regexp_replace(F.trim(f), r'^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the header, whether it is usable and whether it is reordered."""
    headers = lines.where("is_header").select("file_name", F.transform(_fields(F.col("line")), F.trim).alias("header"))
    positions = [F.array_position("header", name) for name in REQUIRED_COLUMNS]
    ok = F.lit(True)
    for p in positions:
        ok = ok & (p > 0)
    in_order = F.lit(True)
    for a, b in zip(positions, positions[1:]):
        in_order = in_order & (a < b)
    return headers.select(
        "file_name",
        "header",
        ok.alias("header_ok"),
        (ok & ~in_order).alias("columns_reordered"),
        *[p.cast("int").alias("pos_" + name) for name, p in zip(BAR_NAMES, positions)],
    )


def _field(name: str):
    """The text of bar column ``name`` on a data line; NULL when the header or line lacks it."""
    pos = F.col("pos_" + name)
    return F.when(pos > 0, F.try_element_at("fields", pos))


def _symbol(lines: DataFrame):
    """The symbol of each line: its folder's when given, else the file name without ``.csv``."""
    return F.col("symbol") if "symbol" in lines.columns else strip_csv_suffix("file_name")


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where("not is_header").select(
        "file_name", _symbol(lines).alias("symbol"), _fields(F.col("line")).alias("fields")
    )


def _bound(lines: DataFrame) -> DataFrame:
    """Data lines of usable files with the six required fields as text."""
    headers = file_headers(lines).where("header_ok")
    joined = _data_lines(lines).join(headers, on="file_name", how="inner")
    return joined.select(
        "file_name",
        "symbol",
        *[_field(name).alias(name) for name in BAR_NAMES],
    )


def bars_from_lines(lines: DataFrame) -> DataFrame:
    """Typed bars from CSV lines (``file_name, line, is_header``), columns bound by header name."""
    b = _bound(lines)
    return b.select(
        F.col("symbol").alias("stock_name"),
        F.trim("trade_date").try_cast("date").alias("trade_date"),
        text_to_double("open").alias("open"),
        text_to_double("high").alias("high"),
        text_to_double("low").alias("low"),
        text_to_double("close").alias("close"),
        text_to_long("volume").alias("volume"),
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files that give no bars because of their header, with the reason."""
    return (
        file_headers(lines)
        .where("not header_ok")
        .select("file_name", F.lit("header lacks a required column").alias("reason"), "header")
    )


def _missing(text):
    t = F.trim(text)
    return t.isNull() | (t == F.lit("")) | (F.upper(t) == F.lit("NAN"))


def symbol_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: header usable, columns reordered, data lines and incomplete lines."""
    headers = file_headers(lines)
    data = _data_lines(lines).join(headers, on="file_name", how="left")
    incomplete = F.lit(False)
    for name in BAR_NAMES:
        incomplete = incomplete | _missing(_field(name))
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("header_ok") & incomplete, F.lit(1))).alias("n_incomplete"),
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(headers.select("file_name", "header_ok", "columns_reordered"), on="file_name", how="left")
        .join(per_file, on="file_name", how="left")
        .select(
            "file_name",
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            F.coalesce("columns_reordered", F.lit(False)).alias("columns_reordered"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_incomplete", F.lit(0)).cast("bigint").alias("n_incomplete"),
        )
    )


def read_symbol_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Bars and rejected files of a folder of ``<ticker>.csv`` files."""
    lines = read_lines(spark, path)
    return bars_from_lines(lines), rejected_files(lines)
