"""Bronze and Silver layer jobs: validation, deduplication and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import fold_name
from ledgerflow.operators import clean as clean_ops
from ledgerflow.operators.dedup import distinct_rows, first_by_key
from ledgerflow.operators.versions import run_versions
from ledgerflow.plans import common
from ledgerflow.schemas import SILVER_COLUMNS

ARRIVAL_ORDER = ["arrival_seq", "file_path"]


def clean_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows: landed rows with a valid email, amount and date, typed."""
    return common.silver(spark, root)


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows Silver drops, tagged with the first failing rule."""
    return clean_ops.silver_rejects(common.bronze(spark, root))


def file_quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows kept and rows lost to each validation rule."""
    return clean_ops.file_quality_rates(common.bronze(spark, root))


def bronze_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with batches landed twice under other file names counted once."""
    return distinct_rows(common.bronze(spark, root), ignore=["file_path"])


def first_rows(silver: DataFrame) -> DataFrame:
    """Earliest valid row per transaction id, with how many sends it had."""
    rows = silver.where(F.col("transaction_id").isNotNull())
    values = [c for c in SILVER_COLUMNS if c not in ("file_path", "transaction_id")]
    first = first_by_key(rows, ["transaction_id"], ARRIVAL_ORDER, values,
                         [F.count_distinct("arrival_seq").alias("n_seen")])
    return first.select(*[c for c in SILVER_COLUMNS if c != "file_path"], "n_seen")


def first_row_per_transaction(spark: SparkSession, root: str) -> DataFrame:
    """The earliest-arriving valid row of each transaction id and its send count."""
    return first_rows(common.silver(spark, root))


def once_per_arrival(silver: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per (key, arrival_seq): copies landed in two files collapse."""
    return first_by_key(silver.where(F.col(key).isNotNull()), [key, "arrival_seq"],
                        ["file_path"], values)


def resend_profile(silver: DataFrame) -> DataFrame:
    """Per transaction id sent two or more times: spacing and amount drift."""
    sends = once_per_arrival(silver, "transaction_id", ["amount", "transaction_date", "description"])
    prof = sends.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_sends"),
        F.min("arrival_seq").alias("first_seq"), F.max("arrival_seq").alias("last_seq"),
        F.min_by("amount", "arrival_seq").alias("first_amount"),
        F.max_by("amount", "arrival_seq").alias("last_amount"),
        F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"),
        F.count_distinct("description").alias("n_descriptions"))
    return prof.where(F.col("n_sends") >= 2)


def transaction_resends(spark: SparkSession, root: str) -> DataFrame:
    """Profile of transaction ids sent more than once."""
    return resend_profile(common.silver(spark, root))


def payer_activity(silver: DataFrame) -> DataFrame:
    sends = once_per_arrival(silver, "user_id", ["transaction_date"])
    return sends.groupBy("user_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"))


def payer_first_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """First and latest valid transaction time and row count of every payer."""
    return payer_activity(common.silver(spark, root))


def address_history(silver: DataFrame) -> DataFrame:
    """Versions of each payer's (city, street_address) in arrival order."""
    rows = once_per_arrival(silver, "user_id", ["city", "street_address"])
    return run_versions(rows, "user_id", "arrival_seq", ["city", "street_address"])


def user_address_history(spark: SparkSession, root: str) -> DataFrame:
    """History of payer moves: one version per unchanged city and address period."""
    return address_history(common.silver(spark, root))


def name_variants(bronze: DataFrame) -> DataFrame:
    """Raw merchant names that differ only in case or edge white space."""
    names = bronze.where(F.col("merchant").isNotNull()).select("merchant").distinct()
    grouped = names.groupBy(fold_name(F.col("merchant")).alias("merchant_key")).agg(
        F.array_sort(F.collect_list("merchant")).alias("variants"))
    return (grouped.select("merchant_key", F.size("variants").cast("int").alias("n_variants"),
                           "variants")
                   .where(F.col("n_variants") >= 2))


def merchant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Groups of raw merchant names equal up to case and edge white space."""
    return name_variants(common.bronze(spark, root))


def preview(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` Silver rows in arrival order, ranked."""
    top = silver.orderBy(*ARRIVAL_ORDER).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)).cast("int"))


def layer_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five valid rows in arrival order, for a quick quality look."""
    return preview(common.silver(spark, root))
