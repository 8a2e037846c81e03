"""Analytic reports over the star schema.

Each report has a pure form taking :class:`GoldTables` (stored or computed)
and a job form taking ``(spark, root)`` that builds the tables from every
landed row.  Facts are pre-aggregated to the grain a report needs before any
join with a dimension, so a payer holding a large share of all transactions
reaches the join as a handful of rows, and small dimensions are left to
adaptive execution to broadcast by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import star
from ledgerflow.operators.star import GoldTables
from ledgerflow.plans import common

UNCLASSIFIED = "unclassified"


def month_of(date_id: Column) -> Column:
    """'yyyy-MM' of a minute key."""
    return F.format_string("%04d-%02d", (date_id / 100000000).cast("int"),
                           ((date_id / 1000000) % 100).cast("int"))


def day_of(date_id: Column) -> Column:
    """'yyyy-MM-dd' of a minute key."""
    return F.format_string("%04d-%02d-%02d", (date_id / 100000000).cast("int"),
                           ((date_id / 1000000) % 100).cast("int"),
                           ((date_id / 10000) % 100).cast("int"))


def total(amount: Column) -> Column:
    """Sum of decimal(18,2) amounts as decimal(38,2)."""
    return F.sum(amount).cast("decimal(38,2)")


def category_links(gold: GoldTables) -> DataFrame:
    """Distinct (transaction_id, category_type) through the bridge."""
    dims = gold.dim_category.select("category_id", "category_type")
    return (gold.transaction_category_bridge.join(dims, "category_id")
                .select("transaction_id", "category_type").distinct())


def fact_categories(gold: GoldTables) -> DataFrame:
    """Every fact with each of its category types; 'unclassified' when none."""
    fact = gold.transaction_fact.select("transaction_id", "user_id", "date_id", "transaction_amount")
    return (fact.join(category_links(gold), "transaction_id", "left")
                .withColumn("category_type", F.coalesce("category_type", F.lit(UNCLASSIFIED))))


# -- pure reports -------------------------------------------------------------

def spend_by_category_month_of(gold: GoldTables) -> DataFrame:
    fc = fact_categories(gold).withColumn("month", month_of(F.col("date_id")))
    return fc.groupBy("month", "category_type").agg(
        F.count(F.lit(1)).alias("n_transactions"), total(F.col("transaction_amount")).alias("total_amount"))


def spend_by_payer_of(gold: GoldTables) -> DataFrame:
    agg = gold.transaction_fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        total(F.col("transaction_amount")).alias("total_amount"),
        F.min("date_id").alias("first_date_id"), F.max("date_id").alias("last_date_id"))
    return agg.select("user_id", "n_transactions", "total_amount",
                      (F.col("total_amount").cast("double") / F.col("n_transactions")).alias("avg_amount"),
                      "first_date_id", "last_date_id")


def per_payment(fact: DataFrame, *keys: str) -> DataFrame:
    """Facts pre-aggregated per payment key (and ``keys``) before a dimension join."""
    return fact.groupBy("payment_id", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amount").alias("_amt"))


def daily_spend_by_currency_of(gold: GoldTables) -> DataFrame:
    pre = per_payment(gold.transaction_fact.withColumn("day", day_of(F.col("date_id"))), "day")
    joined = pre.join(gold.dim_payment.select("payment_id", "payment_currency"), "payment_id")
    return joined.groupBy("day", "payment_currency").agg(
        F.sum("_n").alias("n_transactions"), F.sum("_amt").cast("decimal(38,2)").alias("total_amount"))


def weekday_hour_volume_of(gold: GoldTables) -> DataFrame:
    pre = gold.transaction_fact.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amount").alias("_amt"))
    joined = pre.join(gold.dim_date.select("date_id", "weekday", "hour"), "date_id")
    return joined.groupBy("weekday", "hour").agg(
        F.sum("_n").alias("n_transactions"), F.sum("_amt").cast("decimal(38,2)").alias("total_amount"))


def payment_mix_by_country_of(gold: GoldTables) -> DataFrame:
    pre = gold.transaction_fact.groupBy("user_id", "payment_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = (pre.join(gold.dim_user.select("user_id", "country"), "user_id")
                 .join(gold.dim_payment.select("payment_id", "payment_method"), "payment_id"))
    counts = joined.groupBy("country", "payment_method").agg(F.sum("_n").alias("n_transactions"))
    per_country = Window.partitionBy("country")
    return counts.withColumn(
        "share", F.col("n_transactions") / F.sum("n_transactions").over(per_country))


def facts_with_merchant(silver: DataFrame) -> DataFrame:
    """Fact rows plus the raw merchant of the Silver row each was built from."""
    first = star.first_eligible_rows(star.fact_eligible(silver),
                                     star.FACT_SOURCE_VALUES + ["merchant"])
    return star.fact_columns(first, "merchant")


def top_merchants_by_spend_of(facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the highest total fact amount, ranked."""
    totals = (facts.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        total(F.col("transaction_amount")).alias("total_amount")))
    top = totals.orderBy(F.desc("total_amount"), F.asc("merchant")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_amount"), F.asc("merchant")))
    return top.withColumn("rank", rank.cast("int"))


def merchant_category_matrix_of(gold: GoldTables) -> DataFrame:
    per_key = gold.transaction_category_bridge.groupBy("category_id").agg(
        F.count_distinct("transaction_id").alias("n_transactions"))
    return per_key.join(gold.dim_category, "category_id").select(
        "category_id", "category_type", "merchant", "n_transactions")


def spend_by_category_merchant_month_of(gold: GoldTables) -> DataFrame:
    """Linked facts summed per month and category row; the merchant is looked up afterwards."""
    fact = gold.transaction_fact.select("transaction_id", "date_id", "transaction_amount")
    per_key = (gold.transaction_category_bridge.join(fact, "transaction_id")
               .groupBy(month_of(F.col("date_id")).alias("month"), "category_id")
               .agg(F.count(F.lit(1)).alias("n_transactions"), total(F.col("transaction_amount")).alias("total_amount")))
    return per_key.join(gold.dim_category, "category_id").select(
        "month", "category_id", "category_type", "merchant", "n_transactions", "total_amount")


def spend_aggregates_of(gold: GoldTables) -> DataFrame:
    """Spend per year, quarter, month and day, by currency and payer country, with all-country rows.

    Facts are first summed per payer and day.  A payer has one country, so the
    payers of all countries are the sum of each country's.
    """
    def sums(**more: Column) -> list[Column]:
        return [*(c.alias(n) for n, c in more.items()), F.sum("n_transactions").alias("n_transactions"),
                total(F.col("total_amount")).alias("total_amount")]

    day = day_of(F.col("date_id"))
    currency = gold.dim_payment.select("payment_id", "payment_currency")
    daily = (gold.transaction_fact.groupBy(day.alias("day"), "payment_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n_transactions"), total(F.col("transaction_amount")).alias("total_amount"))
             .join(currency, "payment_id", "left").groupBy("day", "payment_currency", "user_id").agg(*sums())
             .join(gold.dim_user.select("user_id", "country"), "user_id", "left"))
    year, month = F.substring("day", 1, 4), F.substring("day", 6, 2).cast("int")
    periods = {"year": year, "quarter": F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string")),
               "month": F.substring("day", 1, 7), "day": F.col("day")}
    level = F.inline(F.array(*[F.struct(F.lit(n).alias("level"), p.alias("period")) for n, p in periods.items()]))
    key = ["level", "period", "payment_currency"]
    by_country = (daily.select("*", level).groupBy(*key, "country", "user_id").agg(*sums())
                  .groupBy(*key, "country").agg(*sums(n_payers=F.count(F.lit(1)))))
    overall = by_country.groupBy(*key).agg(*sums(n_payers=F.sum("n_payers")))
    columns = [*key, "all_countries", "country", "n_transactions", "n_payers", "total_amount"]
    return (by_country.withColumn("all_countries", F.lit(False)).select(columns).unionByName(
        overall.withColumn("all_countries", F.lit(True)).withColumn("country", F.lit(None).cast("string")).select(columns)))


def labels_per_transaction_of(gold: GoldTables) -> DataFrame:
    per_txn = category_links(gold).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_k"))
    n = (gold.transaction_fact.select("transaction_id").join(per_txn, "transaction_id", "left")
         .select(F.coalesce("_k", F.lit(0)).cast("int").alias("n_labels")))
    return n.groupBy("n_labels").agg(F.count(F.lit(1)).alias("n_transactions"))


def category_cooccurrence_of(gold: GoldTables) -> DataFrame:
    """Pairs of categories on one transaction.

    A transaction carries at most one label per taxonomy category, so its
    sorted category set (bounded by the taxonomy size) yields its pairs
    without a self-join.
    """
    sets = (category_links(gold).groupBy("transaction_id")
            .agg(F.array_sort(F.collect_set("category_type")).alias("cats")))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "cats", lambda a, i: F.transform(
            F.slice("cats", i + 2, F.greatest(F.size("cats") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))))
        .alias("p"))
    return (pairs.groupBy(F.col("p.category_a").alias("category_a"),
                          F.col("p.category_b").alias("category_b"))
                 .agg(F.count(F.lit(1)).alias("n_transactions")))


def payer_category_share_of(gold: GoldTables) -> DataFrame:
    fc = fact_categories(gold)
    per_cat = fc.groupBy("user_id", "category_type").agg(
        total(F.col("transaction_amount")).alias("amount"))
    payer_total = gold.transaction_fact.groupBy("user_id").agg(
        F.sum("transaction_amount").alias("_payer_total"))
    return (per_cat.join(payer_total, "user_id")
                   .select("user_id", "category_type", "amount",
                           (F.col("amount").cast("double")
                            / F.col("_payer_total").cast("double")).alias("share")))


def amount_outliers_by_category_of(gold: GoldTables, threshold: float = 3.0) -> DataFrame:
    links = category_links(gold).join(
        gold.transaction_fact.select("transaction_id", "transaction_amount"), "transaction_id")
    amount = F.col("transaction_amount").cast("double")
    # One row per category: bounded by the taxonomy size, so broadcast is safe.
    stats = links.groupBy("category_type").agg(F.avg(amount).alias("_mean"),
                                               F.stddev_pop(amount).alias("_sd"))
    z = (amount - F.col("_mean")) / F.col("_sd")
    return (links.join(F.broadcast(stats), "category_type")
                 .where(F.col("_sd") > 0)
                 .select("transaction_id", "category_type", "transaction_amount", z.alias("z"))
                 .where(F.col("z") > threshold))


def approx_amount_percentiles_of(gold: GoldTables, accuracy: int = 10000) -> DataFrame:
    fact = gold.transaction_fact.join(
        gold.dim_payment.select("payment_id", "payment_currency"), "payment_id")
    q = F.percentile_approx(F.col("transaction_amount").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("payment_currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("payment_currency", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def monthly_active_payers_of(gold: GoldTables) -> DataFrame:
    active = (gold.transaction_fact.select("user_id", month_of(F.col("date_id")).alias("month"))
              .distinct())
    first = active.groupBy("user_id").agg(F.min("month").alias("_first"))
    tagged = active.join(first, "user_id")
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_payers"),
        F.count(F.when(F.col("month") == F.col("_first"), 1)).alias("n_new_payers"))


def refund_ratio_by_payer_of(gold: GoldTables) -> DataFrame:
    pre = gold.transaction_fact.groupBy("user_id", "payment_id").agg(
        F.sum("transaction_amount").alias("_amt"))
    joined = pre.join(gold.dim_payment.select("payment_id", "payment_type"), "payment_id")
    kind = F.lower(F.col("payment_type"))
    agg = joined.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(kind == "purchase", F.col("_amt"))), F.lit(0))
         .cast("decimal(38,2)").alias("purchase_amount"),
        F.coalesce(F.sum(F.when(kind == "refund", F.col("_amt"))), F.lit(0))
         .cast("decimal(38,2)").alias("refund_amount"))
    ratio = F.when(F.col("purchase_amount") != 0,
                   F.col("refund_amount").cast("double") / F.col("purchase_amount").cast("double"))
    return agg.withColumn("refund_ratio", ratio)


# -- jobs ---------------------------------------------------------------------

def spend_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend and transaction count per spending category."""
    return spend_by_category_month_of(common.labeled_gold(spark, root))


def spend_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Total spend, count, average ticket and activity range per payer."""
    return spend_by_payer_of(common.gold(spark, root))


def daily_spend_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Daily transaction count and amount per payment currency."""
    return daily_spend_by_currency_of(common.gold(spark, root))


def weekday_hour_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count and amount per weekday and hour of day."""
    return weekday_hour_volume_of(common.gold(spark, root))


def payment_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of each payment method among each payer country's transactions."""
    return payment_mix_by_country_of(common.gold(spark, root))


def top_merchants_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The twenty raw merchant names with the highest total fact amount."""
    return top_merchants_by_spend_of(facts_with_merchant(common.silver(spark, root)))


def merchant_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per category dimension row (category and merchant)."""
    return merchant_category_matrix_of(common.labeled_gold(spark, root))


def spend_by_category_merchant_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per category and raw merchant; a fact counts in full in each of its categories."""
    return spend_by_category_merchant_month_of(common.labeled_gold(spark, root))


def labels_per_transaction(spark: SparkSession, root: str) -> DataFrame:
    """How many facts carry 0, 1, 2, ... spending categories."""
    return labels_per_transaction_of(common.labeled_gold(spark, root))


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two categories are assigned to the same transaction."""
    return category_cooccurrence_of(common.labeled_gold(spark, root))


def payer_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each payer's spend per category as a share of the payer's total."""
    return payer_category_share_of(common.labeled_gold(spark, root))


def amount_outliers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Transactions more than three standard deviations above their category mean."""
    return amount_outliers_by_category_of(common.labeled_gold(spark, root))


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of fact amounts per currency."""
    return approx_amount_percentiles_of(common.gold(spark, root))


def monthly_active_payers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and newly active payers per month."""
    return monthly_active_payers_of(common.gold(spark, root))


def refund_ratio_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Per payer, purchase total against refund total."""
    return refund_ratio_by_payer_of(common.gold(spark, root))


def approx_daily_payers_of(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = silver.where(F.col("user_id").isNotNull())
    return rows.groupBy(F.date_format("transaction_date", "yyyy-MM-dd").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_payers"))


def approx_daily_payers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct payers per day among valid transactions (HyperLogLog++)."""
    return approx_daily_payers_of(common.silver(spark, root))


def heavy_merchants_of(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of the rows with a merchant.

    Counts are combined map-side per merchant before the shuffle, so the
    exchange carries one row per merchant per task however skewed the data;
    the result is exact, which satisfies any approximation bound.
    """
    rows = silver.where(F.col("merchant").isNotNull()).select("merchant")
    n = rows.count()  # one scalar, the threshold's base
    counts = rows.groupBy("merchant").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(n * share))


def approx_heavy_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants holding at least one percent of valid rows."""
    return heavy_merchants_of(common.silver(spark, root))

