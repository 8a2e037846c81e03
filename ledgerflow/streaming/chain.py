"""The whole chain as three streams: topic to Bronze, Bronze to Silver, Silver to the warehouse.

Each stage has its own checkpoint and reads what the one before has committed,
so any of them can stop at any time and go on later.  Arrival order is that of
(timestamp, topic, partition, offset), however messages fall into batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow import schemas
from ledgerflow.operators import messages as msg
from ledgerflow.operators.clean import kept_of
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.plans import common
from ledgerflow.plans.incremental import IncrementalWarehouse
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import VERIFIED, file_system, grouped_listing
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sources import parquet_stream

BRONZE = StructType([*schemas.LANDED_MESSAGE.fields, StructField("topic", StringType()), StructField("status", StringType())])
SILVER = StructType([f for f in schemas.CHECKED_TXN.fields if f.name != "labels"])


def message_place(topic: Column, partition: Column, offset: Column) -> Column:
    """A text that sorts as (topic, partition, offset) does; it stands for the landed file of a row."""
    return F.concat_ws("\u0001", topic, F.lpad(partition.cast("string"), 10, "0"), F.lpad(offset.cast("string"), 19, "0"))


def place_parts(place: Column) -> tuple[Column, Column, Column]:
    """Topic, partition and offset of a :func:`message_place`."""
    return (F.substring(place, F.lit(1), F.length(place) - 31), F.substring(place, -30, 10).cast("int"),
            F.substring(place, -19, 19).cast("bigint"))


class TopicToWarehouse:
    """The stages of one chain, with all their folders under ``out_dir``."""

    def __init__(self, spark: SparkSession, taxonomy: Taxonomy, out_dir: str):
        self.spark = spark
        self.taxonomy = taxonomy
        self.out_dir = out_dir
        self.warehouse = IncrementalWarehouse(spark, self._at("warehouse"))

    def _at(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def land(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return jobs.land_topic(messages, self._at("bronze"), self._at("_checkpoints/bronze"), every=every, keep=["topic"],
                               keep_skipped=True)

    def check(self, every: str | None = None) -> StreamingQuery:
        rows = parquet_stream(self.spark, self._at("bronze"), BRONZE).where(F.col("status") == msg.OK).select(
            *schemas.RAW_FIELDS, F.unix_micros("timestamp").alias("arrival_seq"),
            message_place(F.col("topic"), F.col("partition"), F.col("offset")).alias("file_path"))
        return jobs.check_stream(rows, self._at("silver"), self._at("_checkpoints/silver"), every=every)

    def load(self, every: str | None = None) -> StreamingQuery:
        return jobs.gold_upsert_stream(parquet_stream(self.spark, self._at("silver"), SILVER), self.taxonomy, self.warehouse,
                                       self._at("_checkpoints/gold"), every=every)

    def run(self, messages: DataFrame) -> None:
        """Take everything that is there through all stages."""
        with grouped_listing(self.spark):  # landed files are many and small
            self.land(messages).awaitTermination()
            for stage in (self.check, self.load):
                stage().awaitTermination()

    def taken(self) -> DataFrame:
        """Every message taken from the topic so far, with its decode status."""
        return self.spark.read.schema(BRONZE).options(**VERIFIED).parquet(self._at("bronze"))

    def start(self, messages: DataFrame, every: str = "30 seconds") -> list[StreamingQuery]:
        """Keep all stages running; each writes what has arrived after every such time, however little."""
        landing = self.land(messages, every)
        stages: list[Callable[[str], StreamingQuery]] = [self.check, self.load]
        for name in ("bronze", "silver"):  # the next stage can start before anything has arrived
            files, folder = file_system(self.spark, self._at(name))
            files.mkdirs(folder)
        return [landing, *(stage(every) for stage in stages)]

    def report(self) -> DataFrame:
        """Skipped messages, and rows of every layer and table."""
        silver = self.spark.read.schema(SILVER).parquet(self._at("silver"))
        landed = F.col("status") == msg.OK
        layers = {"skipped": self.taken().where(~landed), "bronze": self.taken().where(landed), "silver": kept_of(silver),
                  "silver_rejects": silver.where("reason is not null"), **dict(self.warehouse.tables().items())}
        counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in layers.items()]
        return reduce(DataFrame.unionByName, counts)

    def trace(self) -> DataFrame:
        """Every message taken from the topic: the last layer it reached, and why it got no further.

        All of it is read from what the stages have stored.  ``stored_*`` is the
        place of the message behind the fact of this transaction id.  A landed
        message that the warehouse hasn't taken yet is ``pending``.
        """
        landed = F.col("status") == msg.OK
        messages = self.taken().select(
            "topic", "partition", "offset", "status", F.when(landed, F.col("transaction_id")).alias("transaction_id"),
            message_place(F.col("topic"), F.col("partition"), F.col("offset")).alias("file_path"))
        checked = self.warehouse.checked().select("file_path", F.coalesce("reason", F.lit("")).alias("invalid"))
        unfit = self.warehouse.fact_rejects().select("file_path", F.col("reason").alias("unfit"))
        facts = self.warehouse.fact_origins().select("transaction_id", F.col("first_seen.file_path").alias("origin"))
        invalid = F.nullif(F.coalesce("invalid", F.lit("pending")), F.lit(""))
        repeat = F.when(F.col("origin") != F.col("file_path"), F.lit("repeat"))
        known = (messages.join(checked, "file_path", "left").join(unfit, "file_path", "left").join(facts, "transaction_id", "left")
                 .withColumn("layer", F.when(~landed, F.lit("topic")).when(invalid.isNotNull(), F.lit("bronze"))
                             .when(F.coalesce("unfit", repeat).isNotNull(), F.lit("silver")).otherwise(F.lit("gold")))
                 .withColumn("reason", F.when(~landed, F.col("status")).otherwise(F.coalesce(invalid, "unfit", repeat)))
                 .withColumn("origin", F.when((F.col("layer") == "gold") | (F.col("reason") == "repeat"), F.col("origin"))))
        stored = [part.alias(f"stored_{name}") for name, part in zip(("topic", "partition", "offset"), place_parts(F.col("origin")))]
        return known.select("topic", "partition", "offset", "transaction_id", "layer", "reason", *stored)

    def transactions(self) -> DataFrame:
        """Every fact with its payment, its payer's country and its categories."""
        t = self.warehouse.tables()
        categories = (t.transaction_category_bridge.join(t.dim_category, "category_id").groupBy("transaction_id")
                      .agg(F.array_sort(F.collect_set("category_type")).alias("categories")))
        return (t.transaction_fact.join(t.dim_payment, "payment_id").join(t.dim_user.select("user_id", "country"), "user_id")
                .join(categories, "transaction_id", "left")
                .select(*t.transaction_fact.columns, "payment_type", "payment_currency", "payment_method", "country",
                        F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))


def stream_topic_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Take the message topic through Bronze and Silver into the warehouse; every transaction with what describes it."""
    chain = TopicToWarehouse(spark, common.taxonomy(spark, root), new_run_dir(spark, "chain"))
    chain.run(jobs.messages_stream(spark, root))
    chain.report().write.parquet(os.path.join(chain.out_dir, "report"))
    return chain.transactions()


def trace_messages_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Take the message topic into the warehouse, without categories, and tell what became of each message."""
    chain = TopicToWarehouse(spark, Taxonomy(()), new_run_dir(spark, "trace"))
    chain.run(jobs.messages_stream(spark, root))
    return chain.trace()
