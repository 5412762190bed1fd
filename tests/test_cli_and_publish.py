"""The command-line job list and the published JSON results of the nine core analyses."""

from __future__ import annotations

from quotebook.__main__ import available_jobs, main
from quotebook.plans.core_analyses import ANALYSES, publish_query_results
from quotebook.sinks.json_results import read_json_table
from tests.compare import assert_same_rows


def test_every_job_is_listed_with_a_description():
    jobs = available_jobs()
    assert "daily_top_movers" in jobs and "import_price_payloads" in jobs
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_cli_writes_json(spark, tables_dir, scratch):
    main(["average_volume", tables_dir, f"{scratch}/out", "--format", "json"])
    back = read_json_table(spark, f"{scratch}/out")
    assert back.columns == ["stock_name", "avg_volume"]
    assert back.count() == spark.read.parquet(f"{tables_dir}/daily_bars.parquet").select("stock_name").distinct().count()


def test_published_results_equal_the_analyses(spark, small_tables_dir, scratch):
    bars = spark.read.parquet(f"{small_tables_dir}/daily_bars.parquet")
    summary = {r["analysis"]: r["n_records"] for r in publish_query_results(bars, scratch).collect()}
    assert set(summary) == set(ANALYSES)
    for name, analysis in ANALYSES.items():
        back = read_json_table(spark, f"{scratch}/{name}")
        expected = analysis(bars)
        assert back.schema == expected.schema, name
        assert_same_rows(back.collect(), expected.collect(), name)
        assert summary[name] == len(expected.collect())
