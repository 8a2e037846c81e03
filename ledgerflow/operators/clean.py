"""Bronze -> Silver: type and validate raw transaction rows.

A row is kept when its email contains '@', its amount is a number above zero
(NaN counts) and its date parses; nothing is trimmed, case-folded or
deduplicated.  Every dropped row is kept apart with the first rule it fails,
so kept plus rejected rows always equal the input.  The whole stage is one
scan-filter-project with no shuffle, and works on streaming frames as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (
    amount_ok,
    email_ok,
    parse_amount,
    parse_transaction_date,
)
from ledgerflow.schemas import RAW_FIELDS, SILVER_COLUMNS

BAD_EMAIL = "bad_email"
BAD_AMOUNT = "bad_amount"
BAD_DATE = "bad_date"


def _typed(bronze: DataFrame) -> DataFrame:
    return (bronze
            .withColumn("_amount", parse_amount(F.col("amount")))
            .withColumn("_date", parse_transaction_date(F.col("transaction_date"))))


def _reason(typed: DataFrame) -> Column:
    return (F.when(~email_ok(F.col("email")), F.lit(BAD_EMAIL))
             .when(~amount_ok(F.col("_amount")), F.lit(BAD_AMOUNT))
             .when(F.col("_date").isNull(), F.lit(BAD_DATE)))


def silver_select(typed: DataFrame, *more: Column) -> DataFrame:
    cols = []
    for c in SILVER_COLUMNS:
        if c == "amount":
            cols.append(F.col("_amount").alias("amount"))
        elif c == "transaction_date":
            cols.append(F.col("_date").alias("transaction_date"))
        else:
            cols.append(F.col(c))
    return typed.select(*cols, *more)


def valid_rows(rows: DataFrame) -> DataFrame:
    """Rows passing the Silver rules, with ``_amount`` and ``_date`` typed.

    Works on any frame holding the raw fields (landed Bronze rows or rows
    decoded from the topic), batch or streaming.
    """
    typed = _typed(rows)
    keep = (email_ok(F.col("email")) & amount_ok(F.col("_amount"))
            & F.col("_date").isNotNull())
    return typed.where(keep)


def clean_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows: the valid Bronze rows with date and amount typed.

    Columns: arrival_seq, file_path and the 15 raw fields; channel and
    device_id are dropped.  Missing raw columns fail early with one error.
    """
    missing = [c for c in ["arrival_seq", "file_path"] + RAW_FIELDS if c not in bronze.columns]
    if missing:
        raise ValueError(f"Bronze input lacks columns: {missing}")
    return silver_select(valid_rows(bronze))


def tag_rejects(bronze: DataFrame) -> DataFrame:
    """Every Bronze row with ``reason``: the first failing rule, or null if kept."""
    typed = _typed(bronze)
    return typed.withColumn("reason", _reason(typed))


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows that Silver drops, with the first rule each fails."""
    tagged = tag_rejects(bronze)
    return (tagged.where(F.col("reason").isNotNull())
            .select("arrival_seq", "file_path", "transaction_id", "email",
                    "amount", "transaction_date", "reason"))


def checked_rows(bronze: DataFrame) -> DataFrame:
    """Every Bronze row typed as in Silver, with ``reason``: the first failing rule, or null if kept.

    ``raw_amount`` and ``raw_date`` hold what a rejected row had there.
    """
    rejected = F.col("reason").isNotNull()
    return silver_select(tag_rejects(bronze), F.col("reason"),
                         F.when(rejected, F.col("amount")).alias("raw_amount"),
                         F.when(rejected, F.col("transaction_date")).alias("raw_date"))


def kept_of(checked: DataFrame) -> DataFrame:
    """The Silver rows among :func:`checked_rows`, with any further columns."""
    return checked.where(F.col("reason").isNull()).drop("reason", "raw_amount", "raw_date")


def rejects_of(checked: DataFrame) -> DataFrame:
    """The same rows as :func:`silver_rejects`, from :func:`checked_rows`."""
    return checked.where(F.col("reason").isNotNull()).select(
        "arrival_seq", "file_path", "transaction_id", "email", F.col("raw_amount").alias("amount"),
        F.col("raw_date").alias("transaction_date"), "reason")


def file_quality_rates(bronze: DataFrame) -> DataFrame:
    """Per landed file: rows, rows kept and rows lost to each rule."""
    tagged = tag_rejects(bronze).select("file_path", "reason")
    counts = tagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_kept"),
        F.count(F.when(F.col("reason") == BAD_EMAIL, 1)).alias("n_bad_email"),
        F.count(F.when(F.col("reason") == BAD_AMOUNT, 1)).alias("n_bad_amount"),
        F.count(F.when(F.col("reason") == BAD_DATE, 1)).alias("n_bad_date"),
    )
    return counts.withColumn("kept_share", F.col("n_kept") / F.col("n_rows"))
