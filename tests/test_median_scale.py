"""The exact median stays exact when a group is far larger than the summary's exact range."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quotebook.operators.volume import lower_median


def test_hot_group_median_is_exact(spark):
    # One key holds most rows, with repeated values and a long tail; small keys beside it.
    hot = spark.range(300_000).select(
        F.lit("HOT").alias("k"),
        (F.abs(F.hash("id")) % 50_000 + F.when(F.col("id") % 7 == 0, 10_000_000).otherwise(0)).alias("v"),
    )
    small = spark.range(40).select(
        F.concat(F.lit("S"), (F.col("id") % 4).cast("string")).alias("k"), (F.col("id") * 3).alias("v")
    )
    df = hot.unionByName(small)
    got = {r["k"]: (r["n_values"], r["median"]) for r in lower_median(df, ["k"], "v").collect()}
    pdf = df.toPandas()
    for key, group in pdf.groupby("k"):
        values = np.sort(group["v"].to_numpy())
        n = len(values)
        assert got[key] == (n, values[(n + 1) // 2 - 1]), key
