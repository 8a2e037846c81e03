"""Declared schemas of every layer.

Bronze keeps every value as sent (all strings); Silver types two of them;
the warehouse tables have fixed keyed layouts.  Writers always use these
schemas so that files of one table never drift apart.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The fifteen raw fields a sender puts in a transaction message, in order.
RAW_FIELDS = [
    "user_id", "name", "email", "phone", "street_address", "city", "country",
    "transaction_id", "transaction_date", "amount", "currency", "merchant",
    "description", "transaction_type", "payment_method",
]

# Optional fields some senders add; kept in Bronze, dropped by Silver.
EXTRA_FIELDS = ["channel", "device_id"]

RAW_MESSAGE_BODY = StructType([StructField(c, StringType()) for c in RAW_FIELDS])

BRONZE_TXN = StructType(
    [StructField("arrival_seq", LongType(), False),
     StructField("file_path", StringType(), False)]
    + [StructField(c, StringType()) for c in RAW_FIELDS + EXTRA_FIELDS]
)

# Topic envelope as a stream source delivers it.
TOPIC_MESSAGE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Bronze rows landed from the topic: parsed fields, the raw text, the envelope.
LANDED_MESSAGE = StructType(
    [StructField(c, StringType()) for c in RAW_FIELDS]
    + [StructField("raw_value", StringType()),
       StructField("partition", IntegerType()),
       StructField("offset", LongType()),
       StructField("timestamp", TimestampType())]
)

SILVER_COLUMNS = ["arrival_seq", "file_path"] + RAW_FIELDS

SILVER_TXN = StructType([
    StructField("arrival_seq", LongType()),
    StructField("file_path", StringType()),
    StructField("user_id", StringType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("street_address", StringType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("transaction_id", StringType()),
    StructField("transaction_date", TimestampNTZType()),
    StructField("amount", DoubleType()),
    StructField("currency", StringType()),
    StructField("merchant", StringType()),
    StructField("description", StringType()),
    StructField("transaction_type", StringType()),
    StructField("payment_method", StringType()),
])

# Silver rows with the keyword categories of their text.
LABELED_SILVER = StructType([*SILVER_TXN.fields, StructField("labels", ArrayType(StringType()))])

# Every landed row, typed and labelled, with the rule it fails.
CHECKED_TXN = StructType([
    *LABELED_SILVER.fields,
    StructField("reason", StringType()),
    StructField("raw_amount", StringType()),
    StructField("raw_date", StringType()),
])

SILVER_REJECT = StructType([
    StructField("arrival_seq", LongType()),
    StructField("file_path", StringType()),
    StructField("transaction_id", StringType()),
    StructField("email", StringType()),
    StructField("amount", StringType()),
    StructField("transaction_date", StringType()),
    StructField("reason", StringType()),
])

DIM_USER = StructType([
    StructField("user_id", StringType(), False),
    StructField("name", StringType()),
    StructField("address", StringType()),
    StructField("phone_number", StringType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("email", StringType()),
])

DIM_DATE = StructType([
    StructField("date_id", LongType(), False),
    StructField("year", IntegerType()),
    StructField("quarter", IntegerType()),
    StructField("month", IntegerType()),
    StructField("weekday", StringType()),
    StructField("day", IntegerType()),
    StructField("hour", IntegerType()),
    StructField("minute", IntegerType()),
])

DIM_PAYMENT = StructType([
    StructField("payment_id", LongType(), False),
    StructField("payment_type", StringType()),
    StructField("payment_currency", StringType()),
    StructField("payment_method", StringType()),
])

DIM_CATEGORY = StructType([
    StructField("category_id", LongType(), False),
    StructField("category_type", StringType()),
    StructField("merchant", StringType()),
])

TRANSACTION_FACT = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("date_id", LongType(), False),
    StructField("user_id", StringType(), False),
    StructField("payment_id", LongType(), False),
    StructField("transaction_amount", DecimalType(18, 2), False),
])

CATEGORY_BRIDGE = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("category_id", LongType(), False),
])

FACT_REJECT = StructType([
    StructField("arrival_seq", LongType()),
    StructField("file_path", StringType()),
    StructField("transaction_id", StringType()),
    StructField("user_id", StringType()),
    StructField("amount", DoubleType()),
    StructField("reason", StringType()),
])

FILE_LEDGER = StructType([
    StructField("file_path", StringType(), False),
    StructField("stage", StringType(), False),
    StructField("processed_at", TimestampType(), False),
])

SPEND_TAXONOMY = StructType([
    StructField("ordinal", IntegerType(), False),
    StructField("category", StringType(), False),
    StructField("keywords", ArrayType(StringType()), False),
])

CATEGORY_VECTORS = StructType([
    StructField("ordinal", IntegerType(), False),
    StructField("category", StringType(), False),
    StructField("vector", ArrayType(FloatType()), False),
])

TEXT_VECTORS = StructType([
    StructField("text", StringType(), False),
    StructField("vector", ArrayType(FloatType())),
])

# Warehouse table name -> declared schema, in load order.
WAREHOUSE_TABLES = {
    "dim_user": DIM_USER,
    "dim_date": DIM_DATE,
    "dim_payment": DIM_PAYMENT,
    "dim_category": DIM_CATEGORY,
    "transaction_fact": TRANSACTION_FACT,
    "transaction_category_bridge": CATEGORY_BRIDGE,
}

# Spend per period, currency and payer country.
SPEND_AGGREGATE = StructType([
    StructField("level", StringType()), StructField("period", StringType()),
    StructField("payment_currency", StringType()), StructField("all_countries", BooleanType()),
    StructField("country", StringType()), StructField("n_transactions", LongType()),
    StructField("n_payers", LongType()), StructField("total_amount", DecimalType(38, 2)),
])
