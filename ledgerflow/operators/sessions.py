"""Sessions: runs of one payer's payments with short breaks between them.

Payments of one payer in one half hour always share a session, so they are
combined before any shuffle.  What is left to put in order is one row per payer
and half hour, however many payments a payer makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BREAK_MINUTES = 30  # a payment this long after the one before starts a new session


def payer_sessions(payments: DataFrame) -> DataFrame:
    """One row per session of ``payments`` (user_id, paid_at as wall time, merchant).

    Rows without a payer are left out.  Merchants are compared exactly; a null
    one isn't counted.
    """
    at = F.col("paid_at")
    slot = F.unix_date(at.cast("date")).cast("bigint") * 48 + F.hour(at) * 2 + F.floor(F.minute(at) / BREAK_MINUTES)
    per_merchant = (payments.where(F.col("user_id").isNotNull()).groupBy("user_id", slot.alias("slot"), "merchant")
                    .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n")))
    slots = per_merchant.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(F.coalesce(pause >= F.make_dt_interval(mins=F.lit(BREAK_MINUTES)), F.lit(True)), F.col("first")))
    sessions = starts.select("user_id", "slot", F.max("start").over(in_order).alias("session_start"))
    return (per_merchant.join(sessions, ["user_id", "slot"]).groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("n_transactions"),
                 F.count_distinct("merchant").alias("n_merchants")))
