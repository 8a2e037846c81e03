"""Streaming jobs over the message topic and landed Bronze files.

Exactly-once outputs come from two mechanisms only:

* the checkpointed Parquet file sink (landing, Silver, watermarked minutes),
  whose commit log makes a restarted query resume after the last committed
  batch without repeating or losing a file;
* ``foreachBatch`` writers that are idempotent per batch id: stateful
  aggregates run in update mode and each batch overwrites its own folder of
  changed keys (an update log), and warehouse loads are keyed inserts into a
  per-batch part.  A replayed batch rewrites the same folder with the same
  rows.  The final table of an update log is the latest row per key.

No memory sink and no driver-side collection is used.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.functions.keys import minute_key, minute_of_key
from ledgerflow.operators import messages as msg
from ledgerflow.operators.clean import checked_rows, clean_bronze, valid_rows
from ledgerflow.operators.sessions import payer_sessions
from ledgerflow.operators.star import build_category_bridge
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.plans import common
from ledgerflow.plans.incremental import IncrementalWarehouse
from ledgerflow.plans.topic import as_utc_instant
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import VERIFIED, no_side_files, table_path
from ledgerflow.streaming.sources import parquet_stream

BRONZE_FILE_ROWS = 100
BATCH_BYTES = 4 << 30  # of landed files


def _run(writer, available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Start a query: on what is there now, or continuously, with a batch each ``every`` ("30 seconds")."""
    if every:
        writer = writer.trigger(processingTime=every)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- update logs --------------------------------------------------------------

def update_log_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: overwrite ``out_dir/batch_id=<id>`` with the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    return write


def start_update_log(agg: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an update log."""
    writer = (agg.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(update_log_writer(out_dir)))
    return _run(writer, available_now)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current table of an update log: each key's row from its latest batch."""
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[v].alias(v) for v in values])


def read_update_log(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(spark.read.parquet(out_dir), keys)


# -- landing ------------------------------------------------------------------

def land_topic(messages: DataFrame, out_dir: str, checkpoint: str,
               available_now: bool = True, every: str | None = None, keep: Sequence[str] = (),
               keep_skipped: bool = False) -> StreamingQuery:
    """Land decodable messages as Bronze Parquet (at most 100 rows per file).

    With ``every``, the query keeps running and writes what has arrived after
    each such time, however little.  With ``keep_skipped``, the other messages
    are stored too; each decode status has a folder of its own.

    Per batch, landed and skipped counts are published as observed metrics
    (``query.recentProgress[i]['observedMetrics']['decode']``).
    """
    tagged = msg.with_status(messages).observe(
        "decode",
        F.count(F.when(F.col("status") == msg.OK, 1)).alias("landed"),
        F.count(F.when(F.col("status") != msg.OK, 1)).alias("skipped"))
    taken, by = (tagged, ["status"]) if keep_skipped else (tagged.where(F.col("status") == msg.OK), [])
    landed = taken.withColumn("_fields", msg.raw_fields()).select(
        "_fields.*", F.col("_text").alias("raw_value"), "partition", "offset", "timestamp", *keep, *by)
    writer = (landed.writeStream.format("parquet")
                    .option("checkpointLocation", checkpoint)
                    .option("maxRecordsPerFile", BRONZE_FILE_ROWS)
                    .option("path", out_dir))
    with no_side_files(messages.sparkSession):
        return _run(writer.partitionBy(*by) if by else writer, available_now, every)


def messages_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(root, "txn_messages"), schemas.TOPIC_MESSAGE, max_files)


def land_stream_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic as Bronze rows, skipping undecodable messages; restartable."""
    run = new_run_dir(spark, "landing")
    q = land_topic(messages_stream(spark, root), os.path.join(run, "bronze"),
                   os.path.join(run, "_checkpoint"))
    q.awaitTermination()
    return spark.read.schema(schemas.LANDED_MESSAGE).options(**VERIFIED).parquet(os.path.join(run, "bronze"))


# -- Silver -------------------------------------------------------------------

def landed_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows in batches of some GB, as every batch has a fixed cost however little it holds."""
    return parquet_stream(spark, table_path(root, "bronze_txn"), schemas.BRONZE_TXN, max_bytes_per_trigger=BATCH_BYTES)


def check_stream(bronze_stream: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Type landed rows into Silver Parquet; those that fail validation are kept with the rule they fail."""
    writer = (checked_rows(bronze_stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _run(writer, available_now, every)


def clean_stream(bronze_stream: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate landed rows into Silver Parquet through a checkpointed sink."""
    writer = (clean_bronze(bronze_stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _run(writer, available_now)


def stream_silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed Bronze files into Silver as they arrive, restartable."""
    run = new_run_dir(spark, "silver-stream")
    clean_stream(landed_files_stream(spark, root), os.path.join(run, "silver"),
                 os.path.join(run, "_checkpoint")).awaitTermination()
    return spark.read.schema(schemas.SILVER_TXN).parquet(os.path.join(run, "silver"))


# -- Gold ---------------------------------------------------------------------

def gold_upsert_stream(rows: DataFrame, taxonomy: Taxonomy, warehouse: IncrementalWarehouse, checkpoint: str,
                       available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Per micro-batch of landed or already checked rows: insert new keys into every warehouse table, all at once."""
    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.load(batch if "reason" in batch.columns else clean_bronze(batch), taxonomy, f"batch-{batch_id}")
    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load), available_now, every)


def _upserted(spark: SparkSession, root: str) -> IncrementalWarehouse:
    """The stored warehouse after all landed rows have passed as a stream."""
    run = new_run_dir(spark, "gold-stream")
    warehouse = IncrementalWarehouse(spark, os.path.join(run, "warehouse"),
                                     {"transaction_fact": table_path(root, "fact_prior"),
                                      "dim_user": table_path(root, "user_prior")})
    gold_upsert_stream(landed_files_stream(spark, root), common.taxonomy(spark, root), warehouse,
                       os.path.join(run, "_checkpoint")).awaitTermination()
    return warehouse


def stream_gold_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load each micro-batch of landed rows into the stored fact table."""
    return _upserted(spark, root).read("transaction_fact")


def bridge_completeness(warehouse: IncrementalWarehouse, expected: DataFrame) -> DataFrame:
    """For each fact with ``expected`` category links: how many there are, and how many the stored bridge holds."""
    key = ["transaction_id", "category_id"]
    stored = warehouse.read("transaction_category_bridge").select(*key, F.lit(1).alias("stored"))
    found = (expected.join(warehouse.read("transaction_fact").select("transaction_id"), "transaction_id", "left_semi")
             .join(stored, key, "left").groupBy("transaction_id")
             .agg(F.count(F.lit(1)).alias("n_expected"), F.count("stored").alias("n_stored")))
    return found.withColumn("missing", F.col("n_stored") == 0)


def stream_bridge_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed rows as a stream, then compare the stored bridge with the links that the raw rows give."""
    return bridge_completeness(_upserted(spark, root), build_category_bridge(common.silver(spark, root), common.taxonomy(spark, root)))


# -- running aggregates over the topic ----------------------------------------

FIRST_ORDER = ["timestamp", "partition", "offset"]


def first_seen(landed: DataFrame, values: Sequence[str]) -> DataFrame:
    """Streaming aggregate: per transaction id, the message lowest in
    (timestamp, partition, offset).  State is kept with no time limit, so a
    resend is recognised however late it comes."""
    rows = landed.where(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    pick = F.min_by(F.struct(*[F.col(v) for v in values]),
                    F.struct(*[F.col(o) for o in FIRST_ORDER])).alias("_first")
    return rows.groupBy("transaction_id").agg(pick).select(
        "transaction_id", *[F.col("_first")[v].alias(v) for v in values])


def landed_stream(spark: SparkSession, root: str) -> DataFrame:
    return msg.landed_rows(messages_stream(spark, root))


def _update_log_job(spark: SparkSession, label: str, agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    run = new_run_dir(spark, label)
    start_update_log(agg, os.path.join(run, "updates"), os.path.join(run, "_checkpoint")).awaitTermination()
    return read_update_log(spark, os.path.join(run, "updates"), keys)


def stream_first_seen_transactions(spark: SparkSession, root: str) -> DataFrame:
    """First message of each transaction id from the topic, repeats dropped with no time limit."""
    agg = first_seen(landed_stream(spark, root),
                     ["partition", "offset", "timestamp", "amount", "transaction_date"])
    return _update_log_job(spark, "first-seen", agg, ["transaction_id"])


def stream_payer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per payer, count and total of first-seen valid transactions from the topic."""
    valid = valid_rows(landed_stream(spark, root)).withColumn("amount_value", F.col("_amount"))
    agg = first_seen(valid, ["partition", "offset", "timestamp", "user_id", "amount_value"])
    firsts = _update_log_job(spark, "payer-totals", agg, ["transaction_id"])
    return (firsts.where(F.col("user_id").isNotNull()).groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("n_transactions"),
                       F.sum("amount_value").alias("total_amount")))


def payments_log(landed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first valid message of each transaction id, as :func:`stream_payer_totals` counts them, for sessions."""
    valid = valid_rows(landed).withColumn("paid_at", F.col("_date"))
    return start_update_log(first_seen(valid, ["user_id", "paid_at", "merchant"]), out_dir, checkpoint, available_now)


def stream_payer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each payer's payments from the topic.

    The log of payments can be read while the stream runs, so sessions are
    known after each batch.
    """
    run = new_run_dir(spark, "payer-sessions")
    log = os.path.join(run, "updates")
    payments_log(landed_stream(spark, root), log, os.path.join(run, "_checkpoint")).awaitTermination()
    return payer_sessions(read_update_log(spark, log, ["transaction_id"]))


def stream_spend_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows and amount per minute of transaction time; late rows accepted."""
    valid = valid_rows(landed_stream(spark, root))
    agg = (valid.groupBy(minute_of_key(minute_key(F.col("_date"))).alias("minute_start"))
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_amount").alias("total_amount")))
    return _update_log_job(spark, "spend-per-minute", agg, ["minute_start"])


def stream_decode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of messages per partition and decode status."""
    agg = (msg.with_status(messages_stream(spark, root))
              .groupBy("partition", "status").agg(F.count(F.lit(1)).alias("n_messages")))
    return _update_log_job(spark, "decode-counts", agg, ["partition", "status"])


def watermarked_minutes(valid: DataFrame, out_dir: str, checkpoint: str, delay: str = "1 hour",
                        available_now: bool = True) -> StreamingQuery:
    """Per-minute spend with an event-time watermark; rows later than ``delay``
    behind the latest event time seen are dropped, and each minute is written
    once, when the watermark passes it."""
    tz = valid.sparkSession.conf.get("spark.sql.session.timeZone")
    events = valid.withColumn("_event", as_utc_instant(F.col("_date"), tz))
    agg = (events.withWatermark("_event", delay)
                 .groupBy(F.window("_event", "1 minute").alias("w"))
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_amount").alias("total_amount")))
    out = agg.select(F.convert_timezone(F.lit(tz), F.lit("UTC"),
                                        F.col("w.start").cast("timestamp_ntz")).alias("minute_start"),
                     "n_rows", "total_amount")
    writer = (out.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _run(writer, available_now)


def stream_watermarked_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute spend from the topic with a one-hour event-time watermark."""
    run = new_run_dir(spark, "watermarked")
    valid = valid_rows(landed_stream(spark, root))
    watermarked_minutes(valid, os.path.join(run, "minutes"),
                        os.path.join(run, "_checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(run, "minutes"))
