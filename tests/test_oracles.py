"""Every job with a SQL statement of its result, checked against DuckDB."""

from __future__ import annotations


import pytest

from quotebook.operators import bars as B
from quotebook.operators import gaps as G
from quotebook.operators import history as H
from quotebook.operators import loads as L
from quotebook.operators import movers as M
from quotebook.operators import prices as PR
from quotebook.operators import quality as Q
from quotebook.operators import splits as S
from quotebook.operators import volume as V
from quotebook.plans import jobs, pipelines
from quotebook.sinks.csv_export import EXPORT_ROUND_TRIP_SQL
from quotebook.sinks.json_results import JSON_ROUND_TRIP_SQL
from tests.conftest import tables_folder
from tests.compare import assert_same_rows, duck

ORACLES = {
    "daily_top_movers": (jobs.daily_top_movers, M.DAILY_TOP_MOVERS_SQL),
    "daily_most_traded": (jobs.daily_most_traded, V.DAILY_MOST_TRADED_SQL),
    "largest_opening_gap": (jobs.largest_opening_gap, G.LARGEST_OPENING_GAP_SQL),
    "largest_real_opening_gap": (jobs.largest_real_opening_gap, G.LARGEST_REAL_OPENING_GAP_SQL),
    "largest_rise": (jobs.largest_rise, PR.LARGEST_RISE_SQL),
    "volume_stddev": (jobs.volume_stddev, V.VOLUME_STDDEV_SQL),
    "volume_mean_median": (jobs.volume_mean_median, V.VOLUME_MEAN_MEDIAN_SQL),
    "average_volume": (jobs.average_volume, V.AVERAGE_VOLUME_SQL),
    "highest_average_volume": (jobs.highest_average_volume, V.HIGHEST_AVERAGE_VOLUME_SQL),
    "price_extremes": (jobs.price_extremes, PR.PRICE_EXTREMES_SQL),
    "daily_move_pct": (jobs.daily_move_pct, B.DAILY_MOVE_PCT_SQL),
    "daily_move_range": (jobs.daily_move_range, M.DAILY_MOVE_RANGE_SQL),
    "daily_top_gainers": (jobs.daily_top_gainers, M.DAILY_TOP_GAINERS_SQL),
    "daily_top_losers": (jobs.daily_top_losers, M.DAILY_TOP_LOSERS_SQL),
    "first_open": (jobs.first_open, PR.FIRST_OPEN_SQL),
    "peak_high_days": (jobs.peak_high_days, PR.PEAK_HIGH_DAYS_SQL),
    "rise_from_first_open": (jobs.rise_from_first_open, PR.RISE_FROM_FIRST_OPEN_SQL),
    "previous_close": (jobs.previous_close, G.PREVIOUS_CLOSE_SQL),
    "select_symbols": (jobs.select_symbols, B.SELECT_SYMBOLS_SQL),
    "trailing_history": (jobs.trailing_history, B.TRAILING_HISTORY_SQL),
    "tag_symbol": (jobs.tag_symbol, B.TAG_SYMBOL_SQL),
    "top_gainer_day_counts": (jobs.top_gainer_day_counts, M.TOP_GAINER_DAY_COUNTS_SQL),
    "trailing_daily_top_movers": (jobs.trailing_daily_top_movers, M.TRAILING_DAILY_TOP_MOVERS_SQL),
    "universe_daily_top_movers": (jobs.universe_daily_top_movers, M.UNIVERSE_DAILY_TOP_MOVERS_SQL),
    "daily_market_summary": (jobs.daily_market_summary, M.DAILY_MARKET_SUMMARY_SQL),
    "trailing_volume_profile": (jobs.trailing_volume_profile, V.TRAILING_VOLUME_PROFILE_SQL),
    "exact_volume_median": (jobs.exact_volume_median, V.EXACT_VOLUME_MEDIAN_SQL),
    "yearly_average_volume": (jobs.yearly_average_volume, V.YEARLY_AVERAGE_VOLUME_SQL),
    "monthly_most_traded": (jobs.monthly_most_traded, V.MONTHLY_MOST_TRADED_SQL),
    "most_traded_day_counts": (jobs.most_traded_day_counts, V.MOST_TRADED_DAY_COUNTS_SQL),
    "index_price_extremes": (jobs.index_price_extremes, PR.INDEX_PRICE_EXTREMES_SQL),
    "yearly_price_extremes": (jobs.yearly_price_extremes, PR.YEARLY_PRICE_EXTREMES_SQL),
    "trailing_largest_rise": (jobs.trailing_largest_rise, PR.TRAILING_LARGEST_RISE_SQL),
    "symbol_summary": (jobs.symbol_summary, PR.SYMBOL_SUMMARY_SQL),
    "opening_gaps": (jobs.opening_gaps, G.OPENING_GAPS_SQL),
    "top_opening_gaps": (jobs.top_opening_gaps, G.TOP_OPENING_GAPS_SQL),
    "largest_opening_gap_per_symbol": (jobs.largest_opening_gap_per_symbol, G.LARGEST_OPENING_GAP_PER_SYMBOL_SQL),
    "duplicate_bar_keys": (jobs.duplicate_bar_keys, Q.DUPLICATE_BAR_KEYS_SQL),
    "bars_quality_report": (jobs.bars_quality_report, Q.BARS_QUALITY_REPORT_SQL),
    "unlisted_bar_symbols": (jobs.unlisted_bar_symbols, Q.UNLISTED_BAR_SYMBOLS_SQL),
    "load_revisions": (jobs.load_revisions, L.LOAD_REVISIONS_SQL),
    "load_summary": (jobs.load_summary, L.LOAD_SUMMARY_SQL),
    "upsert_latest_bars": (jobs.upsert_latest_bars, L.LATEST_BARS_SQL),
    "replace_symbol_history": (jobs.replace_symbol_history, L.REPLACE_SYMBOL_HISTORY_SQL),
    "latest_bars_daily_top_movers": (jobs.latest_bars_daily_top_movers, L.LATEST_BARS_DAILY_TOP_MOVERS_SQL),
    "latest_bars_volume_stats": (jobs.latest_bars_volume_stats, L.LATEST_BARS_VOLUME_STATS_SQL),
    "latest_bars_price_extremes": (jobs.latest_bars_price_extremes, L.LATEST_BARS_PRICE_EXTREMES_SQL),
    "register_bars_view": (jobs.register_bars_view_job, B.DAILY_MOVE_PCT_SQL),
    "export_symbol_csv": (jobs.export_symbol_csv, EXPORT_ROUND_TRIP_SQL),
    "write_json_results": (jobs.write_json_results, JSON_ROUND_TRIP_SQL),
    "symbol_rolling_volatility": (jobs.symbol_rolling_volatility, H.SYMBOL_ROLLING_VOLATILITY_SQL),
    "monthly_bars": (jobs.monthly_bars, H.MONTHLY_BARS_SQL),
    "max_drawdown": (jobs.max_drawdown, H.MAX_DRAWDOWN_SQL),
    "load_coverage_gaps": (jobs.load_coverage_gaps, H.LOAD_COVERAGE_GAPS_SQL),
    "backtest_average_crossover": (jobs.backtest_average_crossover, H.BACKTEST_AVERAGE_CROSSOVER_SQL),
    "symbol_index_beta": (jobs.symbol_index_beta, H.SYMBOL_INDEX_BETA_SQL),
    "bar_version_history": (jobs.bar_version_history, L.BAR_VERSION_HISTORY_SQL),
    "build_clean_bars": (jobs.build_clean_bars, Q.CLEAN_BARS_SQL),
    "symbol_profile": (
        lambda spark, tables: pipelines.symbol_profile(spark.read.parquet(f"{tables}/daily_bars.parquet")),
        pipelines.SYMBOL_PROFILE_SQL,
    ),
    "longest_rising_runs": (jobs.longest_rising_runs, H.LONGEST_RISING_RUNS_SQL),
    "build_split_adjusted_bars": (jobs.build_split_adjusted_bars, S.SPLIT_ADJUSTED_BARS_SQL),
    "backtest_momentum_portfolio": (jobs.backtest_momentum_portfolio, S.MOMENTUM_PORTFOLIO_SQL),
    "label_symbol_rows": (jobs.label_symbol_rows, B.LABEL_SYMBOL_ROWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, name, folder):
    """sf0.01 and the small tables with NULLs, repeated rows and repeated keys."""
    tables_dir = tables_folder(folder)
    job, sql = ORACLES[name]
    actual = job(spark, tables_dir)
    expected_con = duck(tables_dir)
    expected = expected_con.execute(sql)
    cols = [d[0] for d in expected.description]
    assert actual.columns == cols, f"{name}: columns {actual.columns} != {cols}"
    assert_same_rows(actual.collect(), expected.fetchall(), name)
