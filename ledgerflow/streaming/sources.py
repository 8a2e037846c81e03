"""Streaming sources: the message topic and landed Bronze files.

In production the topic is read with the Kafka source; the envelope it
delivers (key, value, topic, partition, offset, timestamp) is the same one
the file form below reads from Parquet, so every job works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.sources.tables import VERIFIED, is_folder


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*schemas.TOPIC_MESSAGE.fieldNames())


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``.

    ``path`` may name a folder or a single file (``<root>/<table>.parquet``);
    a file is streamed by watching its folder with a filter on its name.
    Batches can be limited by their files or by their size, not by both.
    """
    reader = spark.readStream.schema(schema).options(**VERIFIED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
