"""The nine analyses of the daily bars, and publishing them as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.operators.gaps import largest_opening_gap
from quotebook.operators.movers import daily_top_movers
from quotebook.operators.prices import largest_rise, price_extremes
from quotebook.operators.volume import (
    average_volume,
    daily_most_traded,
    highest_average_volume,
    volume_mean_median,
    volume_stddev,
)
from quotebook.sinks.json_results import read_json_table, write_json_table

# The nine analyses, by the name each result is published under.
ANALYSES = {
    "daily_top_movers": daily_top_movers,
    "daily_most_traded": daily_most_traded,
    "largest_opening_gap": largest_opening_gap,
    "largest_rise": largest_rise,
    "volume_stddev": volume_stddev,
    "volume_mean_median": volume_mean_median,
    "average_volume": average_volume,
    "highest_average_volume": highest_average_volume,
    "price_extremes": price_extremes,
}


def publish_query_results(bars: DataFrame, out_dir: str) -> DataFrame:
    """Compute the nine analyses and write each as JSON records with a field list.

    Each result lands in ``<out_dir>/<name>``. Returns one row per analysis
    with the number of records read back from what was written.
    """
    spark = bars.sparkSession
    summaries = []
    for name, analysis in ANALYSES.items():
        path = f"{out_dir}/{name}"
        write_json_table(analysis(bars), path)
        summaries.append(
            read_json_table(spark, path)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(name).alias("analysis"), F.lit(path).alias("path"), "n_records")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
