"""Plan checks: no Python evaluation, no Cartesian products, pruned scans, partial top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from quotebook.__main__ import available_jobs
from quotebook.plans import jobs
from quotebook.sources.payloads import judge_payloads, rejected_payload_rows

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

# Jobs that write output run their writes eagerly; plans are checked for the rest.
WRITING = {
    "upsert_latest_bars", "replace_symbol_history", "import_price_payloads", "export_symbol_csv",
    "write_json_results", "publish_query_results_job", "register_bars_view_job",
}
JOBS = sorted(name for name in available_jobs() if name not in WRITING)


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, tables_dir, name):
    text = plan(getattr(jobs, name)(spark, tables_dir))
    for banned in BANNED:
        assert banned not in text, f"{name} plans {banned}"


def test_top_rows_use_partial_group_limit(spark, tables_dir):
    for name in [
        "daily_top_movers", "daily_most_traded", "top_opening_gaps", "highest_average_volume",
        "peak_high_days", "monthly_most_traded", "largest_rise",
    ]:
        text = plan(getattr(jobs, name)(spark, tables_dir))
        assert "WindowGroupLimit" in text and "Partial" in text, name


def test_scans_read_only_needed_columns(spark, tables_dir):
    text = plan(jobs.price_extremes(spark, tables_dir))
    assert "ReadSchema: struct<stock_name:string,high:double,low:double>" in text


def test_trailing_window_reaches_the_scan(spark, tables_dir):
    text = plan(jobs.trailing_history(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThan(trade_date," in text
    assert "LessThanOrEqual(trade_date," in text


def test_median_moves_counts_instead_of_rows(spark, tables_dir):
    steps = [line.strip(" :+-").split(" ")[0] for line in plan(jobs.exact_volume_median(spark, tables_dir)).splitlines() if "- " in line]
    below = [after for step, after in zip(steps, steps[1:]) if step == "Exchange"]
    assert below and all(step.endswith("Aggregate") for step in below)


@pytest.mark.parametrize("name", ["daily_top_movers", "opening_gaps", "largest_opening_gap", "previous_close"])
def test_bars_are_scanned_and_shuffled_once(spark, tables_dir, name):
    """Both branches of the join share one scan and the exchange above it."""
    df = getattr(jobs, name)(spark, tables_dir)
    df.collect()
    final = plan(df, "simple").split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_status_keeps_only_rejected_bodies(spark, tables_dir):
    """Only rejected responses keep their body, and all of them do."""
    payloads = spark.read.parquet(f"{tables_dir}/price_payloads.parquet")
    judged = judge_payloads(payloads)
    assert judged.where("status <> 'rejected' and body is not null").isEmpty()
    assert judged.where("status = 'rejected'").count() == rejected_payload_rows(payloads).count()
