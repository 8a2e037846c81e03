"""Loaders shared by the job plans: the lake's Silver rows and taxonomy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.clean import clean_bronze
from ledgerflow.operators.star import GoldTables, build_star_schema, label_rows, star_schema_of
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.schemas import LABELED_SILVER
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every landed Bronze row under ``root``."""
    return read_table(spark, root, "bronze_txn")


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows computed from every landed Bronze row under ``root``."""
    return clean_bronze(bronze(spark, root))


def taxonomy(spark: SparkSession, root: str) -> Taxonomy:
    return Taxonomy.from_frame(read_table(spark, root, "spend_taxonomy"))


def gold(spark: SparkSession, root: str) -> GoldTables:
    """The six warehouse tables as plans over all landed rows."""
    return build_star_schema(silver(spark, root), taxonomy(spark, root))


def labeled_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with their keyword labels, stored so that several plans can read them."""
    path = os.path.join(new_run_dir(spark, "labeled"), "silver")
    rows = label_rows(silver(spark, root), taxonomy(spark, root))
    rows.select(*LABELED_SILVER.fieldNames()).write.parquet(path)
    return spark.read.schema(LABELED_SILVER).parquet(path)


def labeled_gold(spark: SparkSession, root: str) -> GoldTables:
    """The six warehouse tables over rows validated and classified once.

    For reports that join several of the tables by category.
    """
    return star_schema_of(labeled_silver(spark, root))
