"""Jobs over the raw message topic and the raw export format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import parse_transaction_date
from ledgerflow.operators import messages as msg
from ledgerflow.operators.clean import BAD_AMOUNT, BAD_DATE, BAD_EMAIL, tag_rejects
from ledgerflow.plans import common
from ledgerflow.schemas import RAW_FIELDS
from ledgerflow.sources.tables import read_table


def topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_messages")


def message_decode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message as landed ('ok') or skipped, with the reason."""
    return msg.decode_audit(topic(spark, root))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per partition: message count, offset range and gaps, time range, landed count."""
    tagged = msg.with_status(messages)
    agg = tagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("status") == msg.OK, 1)).alias("n_landed"))
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")
    return agg.select("partition", "n_messages", "min_offset", "max_offset",
                      gaps.alias("n_gaps"), "first_time", "last_time", "n_landed")


def partition_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offsets, gaps and time range of each topic partition, as a completeness check."""
    return offset_ranges(topic(spark, root))


def reject_rates(messages: DataFrame) -> DataFrame:
    """Share of landed rows that fail each Silver rule, per UTC day of the broker's timestamp."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    reasons = [BAD_EMAIL, BAD_AMOUNT, BAD_DATE]
    per_day = tag_rejects(msg.landed_rows(messages)).groupBy(day.cast("string").alias("day")).agg(
        F.count(F.lit(1)).alias("n_landed"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    each = F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_rejected")) for r in reasons]))
    return per_day.select("day", "n_landed", each).select(
        "day", "reason", "n_landed", "n_rejected", (F.col("n_rejected") / F.col("n_landed")).alias("reject_share"))


def reject_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily reject share by rule, to spot senders getting worse."""
    return reject_rates(topic(spark, root))


def as_utc_instant(wall_clock, session_tz: str):
    """A naive wall-clock time read as UTC, as a TIMESTAMP instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(session_tz), wall_clock).cast("timestamp")


def late_rows(landed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Landed rows that reached the topic more than ``max_delay_seconds`` after they happened.

    The delay is the broker time minus the transaction time, both read as
    UTC, in whole seconds rounded down.
    """
    tz = landed.sparkSession.conf.get("spark.sql.session.timeZone")
    with_date = landed.withColumn("_date", parse_transaction_date(F.col("transaction_date")))
    micros = F.unix_micros(F.col("timestamp")) - F.unix_micros(as_utc_instant(F.col("_date"), tz))
    delay = F.floor(micros / F.lit(1000000)).cast("bigint")
    return (with_date.where(F.col("_date").isNotNull())
                     .select("partition", "offset", "transaction_id",
                             F.col("_date").alias("transaction_date"), "timestamp",
                             delay.alias("delay_seconds"))
                     .where(F.col("delay_seconds") > max_delay_seconds))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions that reached the topic more than an hour after they happened."""
    return late_rows(msg.landed_rows(topic(spark, root)))


def to_messages(rows: DataFrame) -> DataFrame:
    """(seq, key, value) messages: key is the transaction id's UTF-8 bytes
    (empty when null), value a JSON object of the 15 raw fields with nulls
    written as JSON null."""
    body = F.to_json(F.struct(*[F.col(c) for c in RAW_FIELDS]), {"ignoreNullFields": "false"})
    return rows.select(F.col("arrival_seq").alias("seq"),
                       F.encode(F.coalesce(F.col("transaction_id"), F.lit("")), "UTF-8").alias("key"),
                       F.encode(body, "UTF-8").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic_name: str) -> None:
    """Write messages to a topic, acknowledged by all in-sync replicas.

    Needs the Spark Kafka connector on the classpath.
    """
    (messages.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap_servers)
             .option("kafka.acks", "all")
             .option("kafka.retries", "3")
             .option("kafka.compression.type", "snappy")
             .option("topic", topic_name)
             .save())


def publish_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every landed raw row as a topic message keyed by transaction id."""
    return to_messages(common.bronze(spark, root))
