"""Reading the lake's stored tables.

Every table lives as Parquet under one folder, ``<root>/<name>.parquet``; the
root is always an argument (an object-store URI on a cluster).  Reads declare
nothing beyond the path, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, which may be any URI Spark can read, and the path in it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = file_system(spark, path)
    return files.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, at = file_system(spark, path)
    return files.exists(at) and files.getFileStatus(at).isDirectory()


# Parquet keeps a checksum for each page; readers only compare it when told to.
VERIFIED = {"parquet.page.verify-checksum.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use other session settings for what is planned or started here."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Let a few tasks for each core list the paths of what is read here.

    Otherwise Spark starts a task for every folder or file, up to 10,000, each
    of which takes far longer than the listing.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with settings(spark, {key: str(min(int(spark.conf.get(key)), 4 * spark.sparkContext.defaultParallelism))}):
        yield


def no_side_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Let streams started here write each file to a local disk without a ``.crc`` file beside it.

    For files of a few rows that second file costs as much as the first.  Read
    them with the options :data:`VERIFIED`, so that damage is still noticed.
    """
    return settings(spark, {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"})
