"""Column names and Spark types of the tables the library works on."""

from pyspark.sql import types as T

# The bar columns in their canonical order.
BAR_COLUMNS = ["stock_name", "trade_date", "open", "high", "low", "close", "volume"]

PRICE_COLUMNS = ["open", "high", "low", "close"]

BARS_SCHEMA = T.StructType(
    [
        T.StructField("stock_name", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# One row per bar of one download; a download shares load_id and loaded_at.
BAR_LOADS_SCHEMA = T.StructType(
    [T.StructField("load_id", T.LongType())]
    + list(BARS_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

# One stored download response.
PRICE_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("stock_name", T.StringType()),
        T.StructField("requested_years", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TICKERS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)
