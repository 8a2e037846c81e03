"""Silver -> star schema: the four dimensions, the fact table and the bridge.

Every builder is a pure function of Silver rows (plus the taxonomy for the
category tables).  Keys are recomputed from row values (see
``ledgerflow.functions.keys``), so no builder joins another table and the six
plans can run independently or be loaded incrementally.

Rules shared by all builders:

* the first row for a key wins, "first" meaning lowest (arrival_seq,
  file_path); see :func:`ledgerflow.operators.dedup.first_by_key`.  Payment and
  category keys are hashes of their values, so only collisions need that order;
* dimensions take every Silver row with a non-null key;
* the fact table and the bridge take only fact-eligible rows: non-null
  transaction and user ids and a finite amount below 10^16.  The rest are
  reported by :func:`fact_rejects` with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import (
    category_key, minute_key, minute_of_key, money, payment_key,
)
from ledgerflow.functions.parsing import finite_below
from ledgerflow.functions.text import classifier_text
from ledgerflow.operators.dedup import first_by_key, first_values_by_key
from ledgerflow.operators.taxonomy import Taxonomy

ARRIVAL_ORDER = ["arrival_seq", "file_path"]
AMOUNT_LIMIT = 1e16


# -- dimensions ---------------------------------------------------------------

def build_dim_user(silver: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per user_id with the attributes of its first Silver row."""
    users = silver.where(F.col("user_id").isNotNull()).select(
        "user_id", *ARRIVAL_ORDER, "name", F.col("street_address").alias("address"),
        F.col("phone").alias("phone_number"), "city", "country", "email")
    return first_by_key(users, ["user_id"], ARRIVAL_ORDER,
                        ["name", "address", "phone_number", "city", "country", "email"], extra_aggs)


def date_parts(date_id: Column) -> list[Column]:
    """Calendar parts of a minute key; hour and minute are its last digits."""
    day = minute_of_key(date_id).cast("date")
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "EEEE").alias("weekday"),
        F.dayofmonth(day).alias("day"),
        F.floor(date_id % 10000 / 100).cast("int").alias("hour"),
        (date_id % 100).cast("int").alias("minute"),
    ]


def build_dim_date(silver: DataFrame) -> DataFrame:
    """One row per minute in which a Silver transaction happened."""
    minutes = silver.select(minute_key(F.col("transaction_date")).alias("date_id")).distinct()
    return minutes.select("date_id", *date_parts(F.col("date_id")))


def build_dim_payment(silver: DataFrame) -> DataFrame:
    """Distinct (type, currency, method) triples keyed by their hash.

    Colliding triples resolve to the one seen first.
    """
    keyed = silver.select(
        payment_key(F.col("transaction_type"), F.col("currency"),
                    F.col("payment_method")).alias("payment_id"),
        "arrival_seq",
        F.col("transaction_type").alias("payment_type"),
        F.col("currency").alias("payment_currency"),
        "payment_method")
    return first_values_by_key(keyed, "payment_id", ["payment_type", "payment_currency", "payment_method"],
                               "arrival_seq")


def label_rows(df: DataFrame, taxonomy: Taxonomy, out: str = "labels") -> DataFrame:
    """Add keyword labels of each row's classifier text (description, merchant)."""
    return taxonomy.with_labels(df, classifier_text(F.col("description"), F.col("merchant")), out)


def category_links(labeled: DataFrame, *keep: str) -> DataFrame:
    """Explode labels into (category, merchant, category_id) rows."""
    exploded = labeled.select(*keep, "merchant", F.explode("labels").alias("category"))
    return exploded.withColumn("category_id", category_key(F.col("category"), F.col("merchant")))


def dim_category_of(labeled: DataFrame) -> DataFrame:
    """One row per (keyword category, raw merchant) seen among labelled Silver rows.

    Labels are exploded and reduced per pair with a map-side combine; a
    colliding key keeps the pair seen first.
    """
    links = category_links(labeled, "arrival_seq")
    dim = first_values_by_key(links, "category_id", ["category", "merchant"], "arrival_seq")
    return dim.select("category_id", F.col("category").alias("category_type"), "merchant")


def build_dim_category(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return dim_category_of(label_rows(silver, taxonomy))


# -- fact and bridge ----------------------------------------------------------

def fact_reason() -> Column:
    return (F.when(F.col("transaction_id").isNull(), F.lit("null_transaction_id"))
             .when(F.col("user_id").isNull(), F.lit("null_user_id"))
             .when(~finite_below(F.col("amount"), AMOUNT_LIMIT), F.lit("bad_amount")))


def fact_eligible(silver: DataFrame) -> DataFrame:
    """Silver rows that may enter the fact table and the bridge."""
    return silver.where(F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()
                        & finite_below(F.col("amount"), AMOUNT_LIMIT))


def fact_rejects(silver: DataFrame) -> DataFrame:
    """Silver rows that cannot enter the fact table, with the first reason."""
    return (silver.withColumn("reason", fact_reason())
                  .where(F.col("reason").isNotNull())
                  .select("arrival_seq", "file_path", "transaction_id", "user_id",
                          "amount", "reason"))


def fact_columns(df: DataFrame, *more: str) -> DataFrame:
    """Fact columns computed from one eligible row per transaction."""
    return df.select(
        "transaction_id",
        minute_key(F.col("transaction_date")).alias("date_id"),
        "user_id",
        payment_key(F.col("transaction_type"), F.col("currency"),
                    F.col("payment_method")).alias("payment_id"),
        money(F.col("amount")).alias("transaction_amount"), *more)


FACT_SOURCE_VALUES = ["transaction_date", "user_id", "transaction_type", "currency",
                      "payment_method", "amount"]


def first_eligible_rows(eligible: DataFrame, values=None, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    values = list(values or FACT_SOURCE_VALUES)
    return first_by_key(eligible, ["transaction_id"], ARRIVAL_ORDER, values, extra_aggs)


def build_transaction_fact(silver: DataFrame) -> DataFrame:
    """One fact per transaction id, from its first eligible Silver row."""
    return fact_columns(first_eligible_rows(fact_eligible(silver)))


def with_first_seen(name: str, silver: DataFrame, table: DataFrame) -> DataFrame:
    """Warehouse table ``name`` with ``first_seen``, the arrival order of the row it took its values from.

    Payers and facts change between rows of one key; rows of the other tables
    follow from their key, so they need no order.
    """
    order = F.min(F.struct(*ARRIVAL_ORDER)).alias("first_seen")
    if name == "dim_user":
        return build_dim_user(silver, [order])
    if name == "transaction_fact":
        return fact_columns(first_eligible_rows(fact_eligible(silver), extra_aggs=[order]), "first_seen")
    return table.withColumn("first_seen", F.lit(None))


def category_bridge_of(labeled: DataFrame) -> DataFrame:
    """Distinct (transaction, category key) links from every eligible labelled row.

    Resends that the fact table ignores still add their labels here.
    """
    links = category_links(fact_eligible(labeled), "transaction_id")
    return links.select("transaction_id", "category_id").distinct()


def build_category_bridge(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return category_bridge_of(label_rows(silver, taxonomy))


@dataclass
class GoldTables:
    """The six warehouse tables (as DataFrames, stored or computed)."""

    dim_user: DataFrame
    dim_date: DataFrame
    dim_payment: DataFrame
    dim_category: DataFrame
    transaction_fact: DataFrame
    transaction_category_bridge: DataFrame

    def items(self):
        return [
            ("dim_user", self.dim_user),
            ("dim_date", self.dim_date),
            ("dim_payment", self.dim_payment),
            ("dim_category", self.dim_category),
            ("transaction_fact", self.transaction_fact),
            ("transaction_category_bridge", self.transaction_category_bridge),
        ]


def build_star_schema(silver: DataFrame, taxonomy: Taxonomy) -> GoldTables:
    """All six tables as plans over the same Silver rows."""
    return star_schema_of(label_rows(silver, taxonomy))


def star_schema_of(silver: DataFrame) -> GoldTables:
    """All six tables as plans over Silver rows that have their ``labels``."""
    return GoldTables(
        dim_user=build_dim_user(silver),
        dim_date=build_dim_date(silver),
        dim_payment=build_dim_payment(silver),
        dim_category=dim_category_of(silver),
        transaction_fact=build_transaction_fact(silver),
        transaction_category_bridge=category_bridge_of(silver),
    )
