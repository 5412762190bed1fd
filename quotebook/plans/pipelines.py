"""Ingest and export pipelines: download responses, download logs, CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.operators import splits as S
from quotebook.operators.gaps import LARGEST_OPENING_GAP_PER_SYMBOL_SQL, largest_opening_gap_per_symbol
from quotebook.operators.loads import latest_bars, replace_symbol_history
from quotebook.operators.prices import SYMBOL_SUMMARY_SQL, symbol_summary
from quotebook.operators.quality import clean_bars, rejected_bars
from quotebook.operators.volume import EXACT_VOLUME_MEDIAN_SQL, exact_volume_median
from quotebook.operators.volume_summaries import monthly_volume_summaries
from quotebook.schema import BAR_COLUMNS
from quotebook.sinks.bar_tables import replace_symbol_partitions
from quotebook.sinks.csv_export import read_exported_csv, write_symbol_csv
from quotebook.sinks.views import register_bars_view
from quotebook.sources import payloads as P
from quotebook.sources.symbol_files import read_lines, bars_from_lines, rejected_files

IMPORTED_BARS_SCHEMA = (
    "trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT,"
    " payload_id BIGINT, stock_name STRING"
)
CURRENT_PAYLOADS_SCHEMA = "stock_name STRING, payload_id BIGINT, fetched_at TIMESTAMP_NTZ"


# Download responses -------------------------------------------------------


def import_price_payloads(payloads: DataFrame, target_dir: str) -> None:
    """Turn stored responses into per-symbol bars and quarantine the rejected ones.

    Writes under ``target_dir``:

    * ``status`` - every response's status and record count, one per id, with
      the body of rejected ones;
    * ``quarantine`` - rejected responses (metadata and body), one per id;
    * ``current`` - each symbol's latest accepted response;
    * ``bars`` - bars of those responses, partitioned by symbol, each written
      symbol's folder replaced as a whole.

    All bodies are parsed once, for their status; only those of the latest
    responses are parsed again, for their bars. A symbol whose latest response
    is an empty array gets no bars: readers take only bars of the current
    response (see ``read_imported_bars``). Every step overwrites deterministic
    output, so a rerun or a restart after a stop gives the same tables.
    """
    spark = payloads.sparkSession
    P.judge_payloads(payloads).write.mode("overwrite").parquet(f"{target_dir}/status")
    judged = spark.read.parquet(f"{target_dir}/status")
    rejected = judged.where(F.col("status") == P.STATUS_REJECTED).select(payloads.columns)
    rejected.write.mode("overwrite").parquet(f"{target_dir}/quarantine")
    P.latest_accepted_payloads(judged).write.mode("overwrite").parquet(f"{target_dir}/current")
    # one row a symbol: read from its file, its size is known and the responses stay in place
    current = spark.read.schema(CURRENT_PAYLOADS_SCHEMA).parquet(f"{target_dir}/current")
    latest = payloads.join(current.select("payload_id"), "payload_id", "left_semi")
    replace_symbol_partitions(P.parse_price_payloads(latest), f"{target_dir}/bars")


def read_imported_bars(spark: SparkSession, target_dir: str) -> DataFrame:
    """The imported bars of each symbol's current response."""
    bars = spark.read.schema(IMPORTED_BARS_SCHEMA).parquet(f"{target_dir}/bars")
    current = spark.read.schema(CURRENT_PAYLOADS_SCHEMA).parquet(f"{target_dir}/current")
    return bars.join(current.select("stock_name", "payload_id"), on=["stock_name", "payload_id"], how="left_semi").select(
        *BAR_COLUMNS, "payload_id"
    )


def read_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(f"{target_dir}/quarantine")


# Download log ----------------------------------------------------------------

LATEST_BARS_SCHEMA = (
    "trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT,"
    " load_id BIGINT, loaded_at TIMESTAMP_NTZ, stock_name STRING"
)
LATEST_BAR_COLUMNS = BAR_COLUMNS + ["load_id", "loaded_at"]


def upsert_latest_bars(loads: DataFrame, target: str, merge_id: str | None = None) -> None:
    """Merge downloads into the bars table at ``target``.

    A merge adds a folder with the newest bar per (symbol, day) of its own downloads and
    leaves all others alone, so it writes in proportion to what it merges, and stopping
    it at any point harms nothing. Readers take the newest bar over all merges. Repeating
    a ``merge_id`` replaces that merge's folder.
    """
    latest_bars(loads).write.mode("overwrite").parquet(f"{target}/merge={merge_id or uuid.uuid4().hex}")


def read_latest_bars(spark: SparkSession, target: str) -> DataFrame:
    """The merged bars table: the newest bar per (symbol, day)."""
    merges = spark.read.schema(LATEST_BARS_SCHEMA).parquet(target)
    return latest_bars(merges).select(*LATEST_BAR_COLUMNS)


def compact_latest_bars(spark: SparkSession, target: str, compacted: str) -> None:
    """Write the merged table to the new folder ``compacted`` as a single merge.

    Run it now and then to keep reads short, then go on merging into ``compacted``.
    """
    upsert_latest_bars(read_latest_bars(spark, target), compacted)


def read_symbol_history(spark: SparkSession, target: str) -> DataFrame:
    """A table written by ``replace_symbol_history_table``."""
    return spark.read.schema(LATEST_BARS_SCHEMA).parquet(target).select(*LATEST_BAR_COLUMNS)


def replace_symbol_history_table(loads: DataFrame, target: str) -> None:
    """Replace each symbol's folder under ``target`` with its newest download's rows."""
    replace_symbol_partitions(replace_symbol_history(loads), target)


# Clean bars --------------------------------------------------------------------


def build_clean_bars(bars: DataFrame, target_dir: str) -> DataFrame:
    """Write one valid bar per symbol and day to ``bars``, and the rest to ``quarantine``.

    Both are folders under ``target_dir``. Every distinct input row ends up in one of
    them; those in quarantine carry the reason. Returns the clean bars, read back.
    """
    clean_bars(bars).write.mode("overwrite").parquet(f"{target_dir}/bars")
    clean = bars.sparkSession.read.parquet(f"{target_dir}/bars")
    rejected_bars(bars, clean).write.mode("overwrite").parquet(f"{target_dir}/quarantine")
    return clean


# Split-adjusted bars -------------------------------------------------------------


def build_split_adjusted_bars(bars: DataFrame, splits: DataFrame, target_dir: str) -> DataFrame:
    """Write split-adjusted bars to ``bars``, and splits without a usable ratio to ``quarantine``.

    Both are folders under ``target_dir``. Returns the adjusted bars, read back.
    """
    S.split_adjusted_bars(bars, splits).write.mode("overwrite").parquet(f"{target_dir}/bars")
    S.unusable_splits(splits).write.mode("overwrite").parquet(f"{target_dir}/quarantine")
    return bars.sparkSession.read.parquet(f"{target_dir}/bars")


# Volume summaries ------------------------------------------------------------------


def write_volume_summaries(bars: DataFrame, target: str) -> DataFrame:
    """Write one quantile sketch of all volumes per month; returns them, read back."""
    monthly_volume_summaries(bars).write.mode("overwrite").parquet(target)
    return bars.sparkSession.read.parquet(target)


# Per-symbol CSV files -------------------------------------------------------


def load_symbol_files(spark: SparkSession, folder: str, view: str = "data") -> tuple[DataFrame, DataFrame]:
    """Read a folder of ``<ticker>.csv`` files into bars with the daily move, exposed as a view.

    Returns ``(SELECT * FROM view, rejected files)``.
    """
    lines = read_lines(spark, folder)
    bars = bars_from_lines(lines)
    return register_bars_view(bars, view), rejected_files(lines)


def export_symbol_csv(bars: DataFrame, path: str) -> DataFrame:
    """Write bars as per-symbol CSV folders and return the rows read back."""
    write_symbol_csv(bars, path)
    return read_exported_csv(bars.sparkSession, path)


def symbol_profile(bars: DataFrame) -> DataFrame:
    """The summary of each symbol with its exact volume median and largest opening gap."""
    median = exact_volume_median(bars).select("stock_name", "median_volume")
    gap = largest_opening_gap_per_symbol(bars).select("stock_name", "max_swing")
    return symbol_summary(bars).join(median, "stock_name", "left").join(gap, "stock_name", "left")


SYMBOL_PROFILE_SQL = f"""
SELECT s.*, m.median_volume, g.max_swing FROM ({SYMBOL_SUMMARY_SQL}) s
LEFT JOIN ({EXACT_VOLUME_MEDIAN_SQL}) m USING (stock_name)
LEFT JOIN ({LARGEST_OPENING_GAP_PER_SYMBOL_SQL}) g USING (stock_name)
"""
