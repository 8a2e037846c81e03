"""Unit cases for validation, keys and the keyword classifier, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.keys import category_key, hash_key, minute_key, payment_key
from ledgerflow.functions.text import classifier_text
from ledgerflow.operators.clean import clean_bronze, silver_rejects
from ledgerflow.operators.keywords import keyword_labels, keyword_scores, single_label
from ledgerflow.operators.star import build_dim_date, build_transaction_fact
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.schemas import BRONZE_TXN, RAW_FIELDS

# A made-up payer and transaction; each case changes one field of it.
VALID = {"user_id": "U1", "name": "Ana", "email": "a@x.org", "phone": "1", "street_address": "1 St",
         "city": "C", "country": "N", "transaction_id": "T1",
         "transaction_date": "2025-03-14T09:21:33.123456", "amount": "12.31", "currency": "USD",
         "merchant": "Corner Cafe", "description": "Pizza dinner", "transaction_type": "purchase",
         "payment_method": "card", "channel": None, "device_id": None}


def bronze(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        r = dict(VALID, **change)
        rows.append(tuple([i, f"f{i}"] + [r[c] for c in RAW_FIELDS + ["channel", "device_id"]]))
    return spark.createDataFrame(rows, BRONZE_TXN)


def kept(spark, field, values):
    silver = clean_bronze(bronze(spark, [{field: v} for v in values]))
    return {r["arrival_seq"]: r for r in silver.collect()}


def test_email_rule(spark):
    got = kept(spark, "email", ["@", None, "ax.org", "A@X.ORG"])
    assert sorted(got) == [0, 3]


def test_amount_rule(spark):
    values = [None, "", "n/a", "1,000", "0", "-5", "1e3", "0.004", "NaN", "Infinity", "1e16",
              " 24.51 ", " 12.5\t", "EUR 12.00", "12d", "+3.5", ".5", "-Infinity"]
    got = kept(spark, "amount", values)
    assert sorted(got) == [6, 7, 8, 9, 10, 11, 12, 15, 16]
    assert got[6]["amount"] == 1000.0
    assert got[11]["amount"] == 24.51
    assert got[12]["amount"] == 12.5


def test_date_rule(spark):
    values = ["2025-03-14", "2025-03-14 09:21", "2025-03-14T09:21:33", "2025-03-14T09:21:33+02:00",
              "2025-02-30", "", None, "not-a-date", "14/03/2025 10:22", "2025-03-14T24:00:00",
              "2025", " 2025-03-14", "2025-03-14T09:21:33.1234567", "2025-01-32T09:32:55"]
    got = kept(spark, "transaction_date", values)
    assert sorted(got) == [0, 1, 2, 3]
    assert got[0]["transaction_date"] == dt.datetime(2025, 3, 14)
    assert got[3]["transaction_date"] == dt.datetime(2025, 3, 14, 9, 21, 33)


def test_rejects_partition_the_input(spark):
    df = bronze(spark, [{"email": None, "amount": "x"}, {"amount": "-1"}, {"transaction_date": ""}, {}])
    reasons = {r["arrival_seq"]: r["reason"] for r in silver_rejects(df).collect()}
    assert reasons == {0: "bad_email", 1: "bad_amount", 2: "bad_date"}
    assert clean_bronze(df).count() + len(reasons) == df.count()


def test_keys(spark):
    df = spark.createDataFrame(
        [("", "groceries", "Costco", "travel", "Café", "entertainment", None)],
        "e string, c1 string, m1 string, c2 string, m2 string, c3 string, m3 string")
    r = df.select(hash_key(F.col("e")).alias("h"),
                  category_key(F.col("c1"), F.col("m1")).alias("k1"),
                  category_key(F.col("c2"), F.col("m2")).alias("k2"),
                  category_key(F.col("c3"), F.col("m3")).alias("k3"),
                  payment_key(F.lit("purchase"), F.lit("USD"), F.lit("card")).alias("p")).first()
    assert r["h"] == 233223382208256
    assert r["k1"] == 28964862871417
    assert r["k2"] == 172581967968315
    assert r["k3"] == 104549849617045
    assert r["p"] == 103398959916739


def test_minute_key_and_dim_date(spark):
    silver = spark.createDataFrame(
        [(dt.datetime(2024, 12, 31, 23, 59, 59, 999999),), (dt.datetime(2024, 12, 31, 23, 59, 1),),
         (dt.datetime(2024, 2, 29, 0, 5),)], "transaction_date timestamp_ntz")
    rows = {r["date_id"]: r for r in build_dim_date(silver).collect()}
    assert set(rows) == {202412312359, 202402290005}
    assert rows[202412312359]["weekday"] == "Tuesday" and rows[202412312359]["quarter"] == 4
    assert rows[202402290005]["weekday"] == "Thursday" and rows[202402290005]["quarter"] == 1
    assert silver.select(minute_key(F.col("transaction_date"))).count() == 3


def taxonomy(spark):
    """A small taxonomy made up for the classifier cases."""
    df = spark.createDataFrame([
        (0, "dining", ["cafe", "coffee", "pizza", "bar"]),
        (1, "fuel", ["gas", "station"]),
        (2, "utilities", ["gas", "phone"]),
        (3, "financial", ["fee", "bank"]),
        (4, "automotive", ["car", "service"]),
        (5, "travel", ["car rental", "hotel"]),
    ], "ordinal int, category string, keywords array<string>")
    return Taxonomy.from_frame(df)


def labels_of(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r["text"]: list(r["labels"]) for r in keyword_labels(df, taxonomy(spark)).collect()}


def test_keyword_labels_ties_and_substrings(spark):
    got = labels_of(spark, ["coffee", "gas acme", "gift card", "misc", "", "car rental acme",
                            "pizza bar gas"])
    assert got["coffee"] == ["dining", "financial"]
    assert got["gas acme"] == ["fuel", "utilities"]
    assert got["gift card"] == ["automotive"]
    assert got["misc"] == [] and got[""] == []
    assert got["car rental acme"] == ["automotive", "travel"]
    assert got["pizza bar gas"] == ["dining"]


def test_keyword_scores_and_single_label(spark):
    df = spark.createDataFrame([("coffee bar",), ("nothing",)], "text string")
    tax = taxonomy(spark)
    scores = {(r["text"], r["ordinal"]): r["score"] for r in keyword_scores(df, tax).collect()}
    assert len(scores) == 12
    assert scores[("coffee bar", 0)] == 2 and scores[("coffee bar", 3)] == 1
    single = {r["text"]: r["category"] for r in single_label(df, tax).collect()}
    assert single == {"coffee bar": "dining", "nothing": "other"}


def test_classifier_text(spark):
    df = spark.createDataFrame([(" Gym membership\t", "ACME "), (None, "Costco"), ("Cinema", None)],
                               "d string, m string")
    got = [r[0] for r in df.select(classifier_text(F.col("d"), F.col("m"))).collect()]
    assert got == ["gym membership\t acme", "costco", "cinema"]


def test_fact_first_row_and_amount_rounding(spark):
    df = bronze(spark, [{"amount": "1.005"}, {"amount": "99.00"}, {"transaction_id": "T2", "amount": "0.004"},
                        {"transaction_id": "T3", "amount": "NaN"}, {"transaction_id": None}])
    facts = {r["transaction_id"]: r for r in build_transaction_fact(clean_bronze(df)).collect()}
    assert set(facts) == {"T1", "T2"}
    assert str(facts["T1"]["transaction_amount"]) == "1.01"
    assert str(facts["T2"]["transaction_amount"]) == "0.00"
    assert facts["T1"]["date_id"] == 202503140921
