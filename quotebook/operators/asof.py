"""What was known at a moment: rows matched with the newest version before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.functions.columns import finite
from quotebook.schema import PRICE_COLUMNS


def as_of(rows: DataFrame, versions: DataFrame, keys: list[str], at: str, order: list[str]) -> DataFrame:
    """Every row with ``version``, the newest of its keys' versions at or before its time ``at``.

    ``versions`` has the keys, ``at``, and the columns of ``order``, which decide between
    versions of one moment; ``version`` is a struct of all its other columns, too. It is
    NULL if there was none yet. Rows with a NULL key or time are left out; a version
    without a time counts as the oldest.

    Both sides are stacked, so one shuffle brings them together. A window holds the rows
    and versions of one key: choose keys that no large part of a table shares.
    """
    for column in (*keys, at):
        rows = rows.where(F.col(column).isNotNull())
    delivered = F.struct(at, *order, *[c for c in versions.columns if c not in (at, *order, *keys)])
    both = rows.unionByName(versions.select(*keys, at, delivered.alias("delivered")), allowMissingColumns=True)
    # versions come before the rows of the same moment
    in_time = Window.partitionBy(*keys).orderBy(at, F.desc_nulls_last("delivered"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("version", F.max("delivered").over(so_far))
        .where("delivered IS NULL")
        .select(*rows.columns, "version")
    )


def bars_known_at_fetch(fetched: DataFrame, loads: DataFrame) -> DataFrame:
    """Per response, how many of its bars were new or differed from what was known when it was fetched.

    ``fetched`` has the bars of responses with ``payload_id`` and ``fetched_at``. A bar's known
    version is the one that the newest download at or before ``fetched_at`` delivered. Missing
    and NaN values are equal. ``newest_revised`` tells whether a bar of the response's last
    day differs from its known version, and is NULL if that day had none.
    """
    values = [*PRICE_COLUMNS, "volume"]
    plain = lambda c: finite(c).alias(c) if c in PRICE_COLUMNS else F.col(c)
    rows = fetched.where("trade_date IS NOT NULL").withColumnRenamed("fetched_at", "loaded_at")
    versions = loads.select("stock_name", "trade_date", "loaded_at", "load_id", *map(plain, values))
    known = F.struct(*[F.col(f"version.{c}") for c in values])
    revised = F.when(F.col("version").isNotNull(), ~F.struct(*map(plain, values)).eqNullSafe(known))
    return (
        as_of(rows, versions, ["stock_name", "trade_date"], "loaded_at", ["load_id"])
        .withColumn("revised", revised)
        .groupBy("payload_id", "stock_name", F.col("loaded_at").alias("fetched_at"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(F.col("revised").isNull()).alias("n_new"),
            F.count_if("revised").alias("n_revised"),
            F.max(F.struct("trade_date", "revised")).alias("newest"),
        )
        .select(
            "payload_id", "stock_name", "fetched_at", "n_bars", "n_new", "n_revised",
            F.col("newest.trade_date").alias("newest_date"), F.col("newest.revised").alias("newest_revised"),
        )
    )
