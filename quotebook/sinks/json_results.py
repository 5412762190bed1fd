"""Result tables as JSON records plus a field list.

Records go to ``<path>/records`` (one JSON object per row, every field present,
NULL written as null, dates as yyyy-MM-dd, doubles at full precision) and the
field list to ``<path>/fields`` (name, type and position of each column).
Both are written by Spark's distributed writers; only the schema, which is
metadata, is built on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS_SCHEMA = "position INT, name STRING, type STRING"

# Records read back with their field list equal the table that was written.
JSON_ROUND_TRIP_SQL = "SELECT stock_name, trade_date, open, high, low, close, volume FROM daily_bars"


def write_json_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON records and its field list under ``path``."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .json(f"{path}/records")
    )
    spark = df.sparkSession
    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    spark.createDataFrame(fields, FIELDS_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{path}/fields")


def read_field_list(spark: SparkSession, path: str) -> T.StructType:
    """The schema recorded next to the records."""
    rows = spark.read.schema(FIELDS_SCHEMA).json(f"{path}/fields").orderBy("position").collect()
    ddl = ", ".join(f"`{r['name']}` {r['type']}" for r in rows)
    return T.StructType.fromDDL(ddl) if ddl else T.StructType([])


def read_json_table(spark: SparkSession, path: str) -> DataFrame:
    """Read records back with the recorded field list, types unchanged."""
    schema = read_field_list(spark, path)
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(f"{path}/records")


def field_list(spark: SparkSession, path: str) -> DataFrame:
    """The field list as a DataFrame."""
    return spark.read.schema(FIELDS_SCHEMA).json(f"{path}/fields").select(F.col("position"), "name", "type")
