"""Decoding raw topic messages into Bronze rows.

A message lands when its value is valid UTF-8 holding exactly one standard
JSON object.  Everything else is skipped with a status: ``null`` (no value),
``empty`` (zero bytes), ``not_object`` (valid JSON array, scalar or null) or
``malformed`` (bad UTF-8, invalid or truncated JSON, single quotes).  The
value is parsed once into a VARIANT; the fifteen raw fields are read from it
as text, so a JSON number keeps its numeric text and escapes are decoded.
Works unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import RAW_FIELDS

OK = "ok"
NULL = "null"
EMPTY = "empty"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"

# JSON's own white space: space, tab, line feed, carriage return.
_JSON_SPACE = "[ \\t\\n\\r]*"


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add ``_text`` (value as UTF-8 text, when valid) and ``_json`` (VARIANT)."""
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    # parsed as the first of two array elements, so that text after the value shows
    whole = F.concat(F.lit("["), F.col("_text"), F.lit(',"#end"]'))
    return messages.withColumn("_text", text).withColumn("_json", F.try_parse_json(whole))


def status() -> Column:
    """Decode status of a message prepared by :func:`with_parsed`."""
    value, text, parsed = F.col("value"), F.col("_text"), F.col("_json")
    whole = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == "#end", F.lit(False))
    return (F.when(value.isNull(), F.lit(NULL))
             .when(F.octet_length(value) == 0, F.lit(EMPTY))
             .when(text.isNull() | ~whole, F.lit(MALFORMED))
             .when(text.rlike(f"^{_JSON_SPACE}\\{{"), F.lit(OK))
             .otherwise(F.lit(NOT_OBJECT)))


def with_status(messages: DataFrame) -> DataFrame:
    return with_parsed(messages).withColumn("status", status())


def raw_field(name: str) -> Column:
    return F.try_variant_get(F.col("_json"), f"$[0].{name}", "string").alias(name)


def raw_fields() -> Column:
    """All raw fields as one struct; where all are needed, this is faster than :func:`raw_field` for each."""
    return F.try_variant_get(F.col("_json"), "$[0]", f"struct<{','.join(f'{c}:string' for c in RAW_FIELDS)}>")


def landed_rows(messages: DataFrame) -> DataFrame:
    """Bronze rows of the messages that decode to a JSON object."""
    decoded = with_status(messages).where(F.col("status") == OK)
    return decoded.select(*[raw_field(c) for c in RAW_FIELDS],
                          F.col("_text").alias("raw_value"),
                          "partition", "offset", "timestamp")


def key_text(key: Column) -> Column:
    """The message key as UTF-8 text; null stays null and empty stays ''."""
    return key.cast("string")


def decode_audit(messages: DataFrame) -> DataFrame:
    """Every message with its key as text and its decode status."""
    return with_status(messages).select("partition", "offset",
                                        key_text(F.col("key")).alias("key_text"), "status")
