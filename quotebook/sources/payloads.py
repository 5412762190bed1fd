"""Stored download responses: validation, parsing into bars, quarantine.

A response is accepted when its body parses as a JSON object whose
``"historical prices"`` member is an array, possibly empty; bare ``NaN``
tokens are allowed. Anything else (NULL body, HTML error page, cut-off text,
an error object) is rejected.

Every record field is parsed as text and typed afterwards, so one odd value
(``100.0`` for a share count, a quoted number, ``NaN``) can never invalidate
the whole response the way a failed typed conversion would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.functions.columns import text_to_double, text_to_long
from quotebook.operators.ranking import rows_at_top

PRICES_FIELD = "historical prices"

# Record fields read from a response and the bar column each one becomes.
RECORD_FIELDS = {"Date": "trade_date", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}

RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RECORD_FIELDS])
RESPONSE_SCHEMA = T.ArrayType(T.StructType([T.StructField(PRICES_FIELD, T.ArrayType(T.StringType()))]))
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

STATUS_ACCEPTED = "accepted"
STATUS_EMPTY = "empty"
STATUS_REJECTED = "rejected"

_META = ["payload_id", "stock_name", "fetched_at", "http_status"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id: responses stored twice are identical copies."""
    return payloads.dropDuplicates(["payload_id"])


def with_records(payloads: DataFrame) -> DataFrame:
    """Adds ``records``: the array's elements as text, NULL when the response is rejected.

    The body is read as the only element of an array, so text after the object or a
    second object makes it invalid. Elements are typed later, one by one, and an odd
    one cannot invalidate the others.
    """
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), RESPONSE_SCHEMA, JSON_OPTIONS)
    return payloads.withColumn("parsed", parsed).withColumn(
        "records", F.when(F.size("parsed") == 1, F.get("parsed", F.lit(0))[PRICES_FIELD])
    ).drop("parsed")


def _judged(payloads: DataFrame) -> DataFrame:
    """The stored rows with ``status`` and ``n_records``."""
    status = (
        F.when(F.col("records").isNull(), F.lit(STATUS_REJECTED))
        .when(F.size("records") == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_ACCEPTED))
    )
    n_records = F.when(F.col("records").isNotNull(), F.size("records")).otherwise(0)
    return with_records(payloads).select(*payloads.columns, status.alias("status"), n_records.alias("n_records"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: its metadata, ``status`` and ``n_records``.

    Every stored row is parsed where it lies; copies are removed afterwards on
    this narrow projection, so no response body is shuffled.
    """
    return _judged(payloads).select(*_META, "status", "n_records").dropDuplicates(["payload_id"])


def judge_payloads(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: all its columns, ``status`` and ``n_records``.

    Only rejected responses keep their body, so no accepted one is shuffled.
    """
    kept = F.when(F.col("status") == STATUS_REJECTED, F.col("body"))
    return _judged(payloads).withColumn("body", kept).dropDuplicates(["payload_id"])


def _is_accepted(status):
    return status != F.lit(STATUS_REJECTED)


def records_to_bars(parsed: DataFrame, keep_position: bool = False, further: Sequence[str] = ()) -> DataFrame:
    """One bar per array element of ``records``, keeping repeated records and ``further`` columns."""
    rec = parsed.select("payload_id", "stock_name", *further, F.posexplode("records").alias("position", "text"))
    rec = rec.withColumn("r", F.from_json("text", RECORD_SCHEMA, JSON_OPTIONS))
    date_text = F.substring(F.trim(F.col("r.Date")), 1, 10)
    extra = ["position"] if keep_position else []
    return rec.select(
        "payload_id",
        "stock_name",
        date_text.try_cast("date").alias("trade_date"),
        text_to_double("r.Open").alias("open"),
        text_to_double("r.High").alias("high"),
        text_to_double("r.Low").alias("low"),
        text_to_double("r.Close").alias("close"),
        text_to_long("r.Volume").alias("volume"),
        *further,
        *extra,
    )


def parse_price_payloads(payloads: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Bars from every accepted response (not only the latest per symbol).

    ``payload_id, stock_name``, the bar columns and ``further`` ones of the response; rejected responses and
    empty arrays give no rows. Bodies are parsed where they lie; copies of a
    stored response are removed on the typed records, keyed by (payload_id,
    position in the array), which shuffles typed rows instead of JSON text.
    """
    records = records_to_bars(with_records(payloads).where(F.col("records").isNotNull()), True, further)
    return records.dropDuplicates(["payload_id", "position"]).drop("position")


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """The stored responses that cannot yield bars, one row per payload_id."""
    return classify_payloads(payloads).where(F.col("status") == STATUS_REJECTED).select(*_META)


def rejected_payload_rows(payloads: DataFrame) -> DataFrame:
    """Whole stored rows (body included) of rejected responses, one per payload_id.

    Rows are judged where they lie; only rejected ones reach the de-duplicating shuffle.
    """
    return with_records(payloads).where(F.col("records").isNull()).select(payloads.columns).dropDuplicates(["payload_id"])


def latest_accepted_payloads(classified: DataFrame) -> DataFrame:
    """Per symbol, the accepted response with the latest fetched_at (ties: larger id)."""
    return (
        classified.where(_is_accepted(F.col("status")))
        .groupBy("stock_name")
        .agg(F.max(F.struct("fetched_at", "payload_id")).alias("w"))
        .select("stock_name", F.col("w.payload_id").alias("payload_id"), F.col("w.fetched_at").alias("fetched_at"))
    )


def latest_payload_bars(payloads: DataFrame) -> DataFrame:
    """Each symbol's bars from its latest accepted response only.

    Every map task first cuts its responses to the latest accepted one per symbol, so
    no other body is shuffled.
    """
    accepted = with_records(payloads).where(F.col("records").isNotNull())
    latest = rows_at_top(
        accepted.select("payload_id", "stock_name", "fetched_at", "records"), ["stock_name"], F.struct("fetched_at", "payload_id")
    )
    bars = records_to_bars(latest.dropDuplicates(["payload_id"]))
    return bars.select("stock_name", "trade_date", "open", "high", "low", "close", "volume", "payload_id")


def payload_quality_report(payloads: DataFrame) -> DataFrame:
    """Per requested symbol: responses usable, empty or rejected, and records held."""
    c = classify_payloads(payloads)
    accepted = _is_accepted(F.col("status"))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return c.groupBy("stock_name").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        count_if(accepted).alias("n_accepted"),
        count_if(F.col("status") == STATUS_EMPTY).alias("n_empty"),
        count_if(~accepted).alias("n_rejected"),
        F.sum(F.when(accepted, F.col("n_records")).otherwise(F.lit(0))).cast("bigint").alias("n_records"),
        F.max(F.when(accepted, F.col("fetched_at"))).alias("last_fetched_at"),
    )
