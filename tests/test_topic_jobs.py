"""Jobs over the topic, and approximate reports, against plain Python over the same valid rows."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow import streaming
from ledgerflow.functions.text import classifier_text
from ledgerflow.operators import messages as msg
from ledgerflow.operators.clean import valid_rows
from ledgerflow.plans import common, embeddings, reports, topic, warehouse

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def valid(spark, root):
    """Valid landed messages in the order in which the broker took them."""
    rows = valid_rows(msg.landed_rows(topic.topic(spark, root))).withColumn("micros", F.unix_micros("timestamp"))
    return sorted(rows.select("micros", "partition", "offset", "transaction_id", "user_id", "_date", "_amount").collect())


def near(want):
    return {key: pytest.approx(value, rel=1e-9, nan_ok=True) for key, value in want.items()}


def per_minute(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["_date"].replace(second=0, microsecond=0)].append(r["_amount"])
    return {minute: (len(amounts), sum(amounts)) for minute, amounts in out.items()}


def test_payer_totals(spark, root, valid):
    firsts, want = {}, defaultdict(list)
    for r in valid:
        if r["transaction_id"]:
            firsts.setdefault(r["transaction_id"], r)
    for r in firsts.values():
        if r["user_id"] is not None:
            want[r["user_id"]].append(r["_amount"])
    got = {r[0]: tuple(r[1:]) for r in streaming.stream_payer_totals(spark, root).collect()}
    assert got == near({user: (len(amounts), sum(amounts)) for user, amounts in want.items()})


def test_first_seen_transactions(spark, root):
    landed = msg.landed_rows(topic.topic(spark, root)).select(F.unix_micros("timestamp"), "partition", "offset", "transaction_id")
    want = {}
    for _, partition, offset, name in sorted(map(tuple, landed.collect()), key=lambda r: r[:3]):
        if name:
            want.setdefault(name, (partition, offset))
    got = streaming.stream_first_seen_transactions(spark, root).collect()
    assert len(got) == len(want) and {r["transaction_id"]: (r["partition"], r["offset"]) for r in got} == want


def test_spend_per_minute(spark, root, valid):
    got = {r[0]: tuple(r[1:]) for r in streaming.stream_spend_per_minute(spark, root).collect()}
    assert got == near(per_minute(valid))


def test_watermarked_minutes_end_an_hour_before_the_last_event(spark, root, valid):
    last = max(r["_date"] for r in valid) - dt.timedelta(hours=1)
    got = {r[0]: tuple(r[1:]) for r in streaming.stream_watermarked_minutes(spark, root).collect()}
    assert got == near({minute: row for minute, row in per_minute(valid).items() if minute + MINUTE <= last})


def test_decode_counts_and_offset_ranges(spark, root):
    audit = topic.message_decode_audit(spark, root).collect()
    got = {(r[0], r[1]): r[2] for r in streaming.stream_decode_counts(spark, root).collect()}
    assert got == Counter((r["partition"], r["status"]) for r in audit)
    times = defaultdict(list)
    for r in topic.topic(spark, root).select("partition", "timestamp").collect():
        times[r[0]].append(r[1])
    for r in topic.partition_offset_ranges(spark, root).collect():
        own = [a for a in audit if a["partition"] == r["partition"]]
        offsets = {a["offset"] for a in own}
        assert (r["min_offset"], r["max_offset"], r["n_messages"]) == (min(offsets), max(offsets), len(own))
        assert r["n_gaps"] == max(offsets) - min(offsets) + 1 - len(own)
        assert r["n_landed"] == sum(a["status"] == "ok" for a in own)
        assert (r["first_time"], r["last_time"]) == (min(times[r["partition"]]), max(times[r["partition"]]))
    assert len(times) == topic.partition_offset_ranges(spark, root).count()


def test_late_arrivals(spark):
    """Made-up messages one second around the limit; one has an offset, which is dropped, and one no date."""
    rows = [(i, at, "2024-05-01 11:00:00") for i, at in enumerate(["2024-05-01 10:59:59", "2024-05-01 12:00:00.999999", "2024-05-01 12:00:01"])]
    rows += [(3, "2024-05-01 13:00:00", "2024-05-01T11:00:00+05:00"), (4, "2024-05-01 13:00:00", None)]
    landed = spark.createDataFrame(rows, "offset long, at string, transaction_date string").select(
        F.lit(0).alias("partition"), "offset", F.lit("t").alias("transaction_id"), "transaction_date",
        F.to_timestamp(F.concat("at", F.lit("Z"))).alias("timestamp"))
    assert {r["offset"]: r["delay_seconds"] for r in topic.late_rows(landed).collect()} == {2: 3601, 3: 7200}


def test_approximate_reports_keep_their_bounds(spark, root):
    silver = common.silver(spark, root).select("user_id", "merchant", "transaction_date").collect()
    payers = defaultdict(set)
    for r in silver:
        if r["user_id"] is not None:
            payers[f"{r['transaction_date']:%Y-%m-%d}"].add(r["user_id"])
    got = dict(reports.approx_daily_payers(spark, root).collect())
    assert got.keys() == payers.keys() and all(abs(got[day] - len(users)) <= 0.05 * len(users) for day, users in payers.items())

    shops = Counter(r["merchant"] for r in silver if r["merchant"] is not None)
    whole, told = shops.total(), dict(reports.approx_heavy_merchants(spark, root).collect())
    assert {m for m, n in shops.items() if n >= 0.01 * whole} <= told.keys()
    assert all(shops[m] >= 0.009 * whole and abs(n - shops[m]) <= 0.001 * whole for m, n in told.items())

    amounts = defaultdict(list)
    facts = warehouse.build_transaction_fact(spark, root).join(warehouse.build_dim_payment(spark, root), "payment_id")
    for currency, amount in facts.select("payment_currency", "transaction_amount").collect():
        amounts[currency].append(float(amount))
    got = {r[0]: r[1:] for r in reports.approx_amount_percentiles(spark, root).collect()}
    assert got.keys() == amounts.keys()
    for currency, (n, *values) in got.items():
        assert n == len(amounts[currency])
        for q, value in zip((0.5, 0.9, 0.99), values):
            ranks = [i for i, a in enumerate(sorted(amounts[currency]), 1) if a == value]
            assert min(abs(i - math.ceil(q * n)) for i in ranks) <= 0.01 * n


def test_rows_get_the_labels_of_their_text(spark, root):
    labels = {r["text"]: r["labels"] for r in embeddings.embedding_labels(spark, root).collect()}
    texts = common.silver(spark, root).select("arrival_seq", "file_path", classifier_text(F.col("description"), F.col("merchant")))
    want = Counter((seq, path, str(labels.get(text))) for seq, path, text in texts.collect())
    got = embeddings.transaction_embedding_labels(spark, root).select("arrival_seq", "file_path", "labels").collect()
    assert Counter((seq, path, str(found)) for seq, path, found in got) == want
    assert len({found for *_, found in want}) > 2
