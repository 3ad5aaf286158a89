"""Strictly parse a marketplace's JSON lines into typed orders, without raising on bad input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.faults import has_null
from tillwork.schemas import ORDERS

# Spark accepts these non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parse fields as variants first to distinguish between 2, 2.0 and "2".
_LINE_SCHEMA = ", ".join(f"{name} variant" for name in [*ORDERS.raw_fields, "_end"])

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_order_lines(feed_df: DataFrame) -> DataFrame:
    """Parse ``payload``, adding ``status`` and the five order fields to a batch or stream.

    A line that is not exactly one JSON object is ``malformed``. IDs must be strings or integers,
    ``order_date`` must be ``YYYY-MM-DD HH:MM:SS`` and ``quantity`` must be a 32-bit integer. A
    missing or invalid field becomes null and marks the line ``incomplete``. All other lines are
    ``ok``. Extra fields are ignored.
    """
    fields = {
        "source_order_id": _parse_identifier("source_order_id"),
        "source_user_id": _parse_identifier("source_user_id"),
        "source_product_id": _parse_identifier("source_product_id"),
        "order_date": _parse_timestamp("order_date"),
        "quantity": _parse_integer("quantity"),
    }
    status = (
        F.when(F.col("_object").isNull(), "malformed")
        .when(has_null(ORDERS), "incomplete")
        .otherwise("ok")
    )
    parsed_df = _with_parsed_json(feed_df).withColumns(fields)
    return parsed_df.select(*feed_df.columns, status.alias("status"), *fields)


def extract_user_ids(feed_df: DataFrame) -> DataFrame:
    """Extract each line's ``source_user_id``, recovering intact IDs from malformed lines."""
    matches = F.regexp_extract_all(
        "payload", F.lit(r'"source_user_id"\s*:\s*"([^"\\]*)"')
    )
    fallback_id = F.when(F.col("status") == "malformed", F.get(matches, 0))
    return (
        parse_order_lines(feed_df)
        .select(F.coalesce(fallback_id, "source_user_id"))
        .toDF("source_user_id")
    )


def _with_parsed_json(feed_df: DataFrame) -> DataFrame:
    """Add ``_object`` with the parsed fields, or null if the line is not a single JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped
    in a two-element array with a sentinel containing its hash. The line is valid only if the
    sentinel is parsed immediately after it.
    """
    sentinel = F.xxhash64("payload")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    values = F.from_json(
        wrapped_json, f"array<struct<{_LINE_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    is_valid = (F.size("_values") == 2) & (
        F.get("_values", 1)["_end"].try_cast("bigint") == sentinel
    )
    parsed_df = feed_df.withColumn("_values", values)
    return parsed_df.withColumn("_object", F.when(is_valid, F.get("_values", 0)))


def _parse_identifier(name: str) -> Column:
    value = F.col("_object")[name]
    dtype = F.schema_of_variant(value)
    # Variants cannot distinguish integers wider than 64 bits from fractions, so check the raw text.
    raw_text = F.from_json("payload", f"{name} string", _STRICT_JSON_OPTIONS)[name]
    return F.when(dtype.isin("STRING", "BIGINT"), value.try_cast("string")).when(
        dtype.rlike("^(DECIMAL|DOUBLE)") & raw_text.rlike(_INTEGER_PATTERN), raw_text
    )


def _parse_timestamp(name: str) -> Column:
    text = F.col("_object")[name].try_cast("string")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _parse_integer(name: str) -> Column:
    value = F.col("_object")[name]
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
