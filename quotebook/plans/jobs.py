"""Jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``daily_bars``, ``bar_loads``, ``price_payloads``, ``symbol_file_lines``,
``tickers``, ``payload_archive``, ``market_bars``, ``splits``, one ``<name>.parquet`` each) and returns a lazy DataFrame. Jobs
that write keep their output in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotebook.operators import asof
from quotebook.operators import bars as B
from quotebook.operators import correlation, patterns
from quotebook.operators import gaps as G
from quotebook.operators import history as H
from quotebook.operators import loads as L
from quotebook.operators import movers as M
from quotebook.operators import prices as PR
from quotebook.operators import quality as Q
from quotebook.operators import splits as S
from quotebook.operators import volume as V
from quotebook.operators.volume_summaries import volume_quantiles_of_spans
from quotebook.plans import pipelines
from quotebook.plans.core_analyses import publish_query_results
from quotebook.plans.workspace import run_folder
from quotebook.sinks.json_results import read_json_table, write_json_table
from quotebook.sinks.views import register_bars_view
from quotebook.sources import payloads as P
from quotebook.sources.tables import read_table

# The index used by the index-restricted jobs.
DEFAULT_INDEX = "small 400"


def _bars(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_bars")


def _loads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bar_loads")


def _payloads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "price_payloads")


def _tickers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "tickers")


# The nine analyses --------------------------------------------------------


def daily_top_movers(spark, tables):
    """Each day's best and worst open-to-close movers, every gainer paired with every loser."""
    return M.daily_top_movers(_bars(spark, tables))


def daily_most_traded(spark, tables):
    """Each day's rows at the day's largest volume, in date order, ties kept."""
    return V.daily_most_traded(_bars(spark, tables))


def largest_opening_gap(spark, tables):
    """The largest open-to-previous-close gap, a symbol's first bar measured from 0."""
    return G.largest_opening_gap(_bars(spark, tables))


def largest_real_opening_gap(spark, tables):
    """The largest open-to-previous-close gap among bars that have a previous bar."""
    return G.largest_real_opening_gap(_bars(spark, tables))


def largest_rise(spark, tables):
    """Symbols with the largest rise from first open to all-time high, ties kept."""
    return PR.largest_rise(_bars(spark, tables))


def volume_stddev(spark, tables):
    """Sample standard deviation of daily volume per symbol."""
    return V.volume_stddev(_bars(spark, tables))


def volume_mean_median(spark, tables):
    """Mean and approximate lower median of daily volume per symbol."""
    return V.volume_mean_median(_bars(spark, tables))


def average_volume(spark, tables):
    """Mean daily volume per symbol."""
    return V.average_volume(_bars(spark, tables))


def highest_average_volume(spark, tables):
    """Symbols whose mean daily volume is the largest, ties kept."""
    return V.highest_average_volume(_bars(spark, tables))


def price_extremes(spark, tables):
    """All-time highest high and lowest low per symbol."""
    return PR.price_extremes(_bars(spark, tables))


# Building blocks of the analyses ---------------------------------------------


def daily_move_pct(spark, tables):
    """Every bar with its open-to-close move in percent."""
    return B.daily_move_pct(_bars(spark, tables))


def daily_move_range(spark, tables):
    """Largest and smallest move of each day."""
    return M.daily_move_range(_bars(spark, tables))


def daily_top_gainers(spark, tables):
    """Rows at each day's largest move."""
    return M.daily_top_gainers(_bars(spark, tables))


def daily_top_losers(spark, tables):
    """Rows at each day's smallest move."""
    return M.daily_top_losers(_bars(spark, tables))


def first_open(spark, tables):
    """Each symbol's earliest trade date and its open on that day."""
    return PR.first_open(_bars(spark, tables))


def peak_high_days(spark, tables):
    """Every bar on which a symbol reached its all-time high."""
    return PR.peak_high_days(_bars(spark, tables))


def rise_from_first_open(spark, tables):
    """Per symbol, all-time high minus first open."""
    return PR.rise_from_first_open(_bars(spark, tables))


def previous_close(spark, tables):
    """Every dated bar with the previous bar's close, 0 for the first bar."""
    return G.previous_close(_bars(spark, tables))


def select_symbols(spark, tables):
    """Bars of the members of one index of the symbol master."""
    return B.select_symbols(_bars(spark, tables), B.index_members(_tickers(spark, tables), DEFAULT_INDEX))


def trailing_history(spark, tables):
    """Bars of the five years up to the latest trade date."""
    return B.trailing_history(_bars(spark, tables), years=5)


def tag_symbol(spark, tables):
    """Each CSV file name with the ticker taken from it."""
    return B.tag_symbol(read_table(spark, tables, "symbol_file_lines"))


# Further analyses of the bars -----------------------------------------------


def top_gainer_day_counts(spark, tables):
    """Per symbol, days as top gainer and days as top loser."""
    return M.top_gainer_day_counts(_bars(spark, tables))


def trailing_daily_top_movers(spark, tables):
    """Daily top movers over the last five years."""
    return M.trailing_daily_top_movers(_bars(spark, tables), years=5)


def universe_daily_top_movers(spark, tables):
    """Daily top movers among the members of one index."""
    return M.universe_daily_top_movers(_bars(spark, tables), _tickers(spark, tables), DEFAULT_INDEX)


def daily_market_summary(spark, tables):
    """One row per day: symbols, rows, best and worst move, largest and total volume."""
    return M.daily_market_summary(_bars(spark, tables))


def trailing_volume_profile(spark, tables):
    """Per symbol volume count, mean, deviation and exact median over five years."""
    return V.trailing_volume_profile(_bars(spark, tables), years=5)


def exact_volume_median(spark, tables):
    """Exact lower median of daily volume per symbol."""
    return V.exact_volume_median(_bars(spark, tables))


def approx_volume_quartiles(spark, tables):
    """Approximate volume quartiles per symbol."""
    return V.approx_volume_quartiles(_bars(spark, tables))


def approx_daily_volume_median(spark, tables):
    """Approximate median volume across the day's rows, per day."""
    return V.approx_daily_volume_median(_bars(spark, tables))


def yearly_average_volume(spark, tables):
    """Rows and mean volume per symbol and calendar year."""
    return V.yearly_average_volume(_bars(spark, tables))


def monthly_most_traded(spark, tables):
    """Each month's symbols with the largest total volume, ties kept."""
    return V.monthly_most_traded(_bars(spark, tables))


def most_traded_day_counts(spark, tables):
    """Per symbol, the number of days it had the day's largest volume."""
    return V.most_traded_day_counts(_bars(spark, tables))


def index_price_extremes(spark, tables):
    """Highest high and lowest low over the members of each index."""
    return PR.index_price_extremes(_bars(spark, tables), _tickers(spark, tables))


def yearly_price_extremes(spark, tables):
    """Highest high and lowest low per symbol and calendar year."""
    return PR.yearly_price_extremes(_bars(spark, tables))


def trailing_largest_rise(spark, tables):
    """Symbols with the largest rise from first open to peak over five years."""
    return PR.trailing_largest_rise(_bars(spark, tables), years=5)


def symbol_summary(spark, tables):
    """One profile row per symbol: span, first open, extremes, volume statistics, rise."""
    return PR.symbol_summary(_bars(spark, tables))


def opening_gaps(spark, tables):
    """Every bar that has a previous bar, with its signed and absolute opening gap."""
    return G.opening_gaps(_bars(spark, tables))


def top_opening_gaps(spark, tables):
    """The ten largest opening gaps, ties with the tenth kept."""
    return G.top_opening_gaps(_bars(spark, tables))


def largest_opening_gap_per_symbol(spark, tables):
    """Per symbol, its largest opening gap and the first day it happened."""
    return G.largest_opening_gap_per_symbol(_bars(spark, tables))


def duplicate_bar_keys(spark, tables):
    """Symbol and day pairs with more than one row, and how many versions differ."""
    return Q.duplicate_bar_keys(_bars(spark, tables))


def bars_quality_report(spark, tables):
    """Per symbol counts of repeats, NULL fields, zero opens and inverted ranges."""
    return Q.bars_quality_report(_bars(spark, tables))


def unlisted_bar_symbols(spark, tables):
    """Symbols in the bars missing from the symbol master."""
    return Q.unlisted_bar_symbols(_bars(spark, tables), _tickers(spark, tables))


# Download log ---------------------------------------------------------------


def load_revisions(spark, tables):
    """Symbol and day pairs whose close or volume differs between downloads."""
    return L.load_revisions(_loads(spark, tables))


def load_summary(spark, tables):
    """One row per download: symbol, landing time, days delivered, staleness."""
    return L.load_summary(_loads(spark, tables))


def latest_bars_daily_top_movers(spark, tables):
    """Daily top movers over the current bars merged from all downloads."""
    return M.daily_top_movers(L.current_bars(_loads(spark, tables)))


def latest_bars_volume_stats(spark, tables):
    """Volume count, mean, deviation and exact median over the current bars."""
    return V.volume_profile(L.current_bars(_loads(spark, tables)))


def latest_bars_price_extremes(spark, tables):
    """Highest high and lowest low per symbol over the current bars."""
    return PR.price_extremes(L.current_bars(_loads(spark, tables)))


def upsert_latest_bars(spark, tables):
    """Merge every download into a fresh bars table and read it back."""
    run = run_folder(spark, "upsert_latest_bars")
    pipelines.upsert_latest_bars(_loads(spark, tables), f"{run}/bars")
    return pipelines.read_latest_bars(spark, f"{run}/bars")


def replace_symbol_history(spark, tables):
    """Replace each symbol's history with its newest download and read it back."""
    run = run_folder(spark, "replace_symbol_history")
    pipelines.replace_symbol_history_table(_loads(spark, tables), f"{run}/bars")
    return pipelines.read_symbol_history(spark, f"{run}/bars")


# Download responses ---------------------------------------------------------


def parse_price_payloads(spark, tables):
    """Bars of every accepted download response, tagged with payload and symbol."""
    return P.parse_price_payloads(_payloads(spark, tables))


def quarantine_rejected_payloads(spark, tables):
    """Stored responses that cannot yield bars."""
    return P.rejected_payloads(_payloads(spark, tables))


def payload_quality_report(spark, tables):
    """Per symbol counts of usable, empty and rejected responses and their records."""
    return P.payload_quality_report(_payloads(spark, tables))


def import_price_payloads(spark, tables):
    """Import responses into a fresh folder and read back the current bars."""
    run = run_folder(spark, "import_price_payloads")
    pipelines.import_price_payloads(_payloads(spark, tables), run)
    return pipelines.read_imported_bars(spark, run)


def payloads_to_daily_top_movers(spark, tables):
    """Responses to each symbol's current bars, then each day's top movers."""
    bars = P.latest_payload_bars(_payloads(spark, tables))
    return M.daily_top_movers(bars)


# Sinks ------------------------------------------------------------------------


def register_bars_view_job(spark, tables):
    """Bars with their move registered as the SQL view data."""
    return register_bars_view(_bars(spark, tables), "data")


def export_symbol_csv(spark, tables):
    """Bars written as per-symbol CSV folders and read back."""
    run = run_folder(spark, "export_symbol_csv")
    return pipelines.export_symbol_csv(_bars(spark, tables), f"{run}/csv")


def write_json_results(spark, tables):
    """Bars written as JSON records with a field list and read back."""
    run = run_folder(spark, "write_json_results")
    write_json_table(_bars(spark, tables), f"{run}/daily_bars")
    return read_json_table(spark, f"{run}/daily_bars")


def publish_query_results_job(spark, tables):
    """The nine core analyses published as JSON records with field lists."""
    run = run_folder(spark, "publish_query_results")
    return publish_query_results(_bars(spark, tables), run)


def payload_status(spark, tables):
    """Per stored response: accepted, empty or rejected, and its record count."""
    return P.classify_payloads(_payloads(spark, tables))


# Along each symbol's history ---------------------------------------------------


def symbol_rolling_volatility(spark, tables):
    """Deviation of daily moves over each symbol's trailing 20 bars."""
    return H.symbol_rolling_volatility(_bars(spark, tables))


def monthly_bars(spark, tables):
    """One open, high, low, close and volume bar per symbol and month."""
    return H.monthly_bars(_bars(spark, tables))


def max_drawdown(spark, tables):
    """Each symbol's deepest fall from an earlier peak, and when it recovered."""
    return H.max_drawdown(_bars(spark, tables))


def load_coverage_gaps(spark, tables):
    """Trading days within a symbol's downloaded span that no download delivered."""
    return H.load_coverage_gaps(_loads(spark, tables), _bars(spark, tables))


def label_symbol_rows(spark, tables):
    """Rows of per-symbol files with their file's ticker."""
    return B.label_symbol_rows(read_table(spark, tables, "symbol_file_lines"))


def backtest_average_crossover(spark, tables):
    """The 50/200-day average crossover on every symbol, against holding the stock."""
    return H.backtest_average_crossover(_bars(spark, tables))


def symbol_index_beta(spark, tables):
    """Beta and correlation of each index member with its index."""
    return H.symbol_index_beta(_bars(spark, tables), _tickers(spark, tables))


def bar_version_history(spark, tables):
    """Every bar's versions over all downloads, with the time each was the known one."""
    return L.bar_version_history(_loads(spark, tables))


def build_clean_bars(spark, tables):
    """One valid bar per symbol and day; rejected rows go to a quarantine with their reason."""
    return pipelines.build_clean_bars(_bars(spark, tables), run_folder(spark, "build_clean_bars"))


def longest_rising_runs(spark, tables):
    """Each symbol's longest unbroken run of rising closes."""
    return H.longest_rising_runs(_bars(spark, tables))


def similar_price_patterns(spark, tables):
    """The symbols whose price once moved most like the last 20 bars of the symbol with the longest history."""
    return patterns.similar_price_patterns(_bars(spark, tables))


def volume_quantiles_of_any_span(spark, tables):
    """Volume quartiles of every span of months, from stored monthly summaries."""
    target = f"{run_folder(spark, 'volume_summaries')}/months"
    return volume_quantiles_of_spans(pipelines.write_volume_summaries(_bars(spark, tables), target))


# Stocks that move together, and their splits -------------------------------------


def _market(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "market_bars"), read_table(spark, tables, "splits")


def build_split_adjusted_bars(spark, tables):
    """Bars whose prices and volumes stay comparable across splits; unusable splits go to a quarantine."""
    return pipelines.build_split_adjusted_bars(*_market(spark, tables), run_folder(spark, "build_split_adjusted_bars"))


def backtest_momentum_portfolio(spark, tables):
    """Each month's strongest tenth of all stocks over the past year, against holding all."""
    return S.backtest_momentum_portfolio(*_market(spark, tables))


def most_correlated_partner(spark, tables):
    """For each stock, the other stock whose daily moves follow it most closely."""
    return correlation.most_correlated_partner(_market(spark, tables)[0])


def volume_change_points(spark, tables):
    """The days on which a stock's usual volume shifted to another level."""
    return patterns.volume_change_points(_market(spark, tables)[0])


def bars_known_at_fetch(spark, tables):
    """How many of each response's bars were new or revised, compared with the downloads before it."""
    fetched = P.parse_price_payloads(read_table(spark, tables, "payload_archive"), ["fetched_at"])
    return asof.bars_known_at_fetch(fetched, _loads(spark, tables))
