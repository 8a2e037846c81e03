"""Reports worked out by hand on made-up warehouse rows, and tables queried by name."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators.keywords import keyword_labels
from ledgerflow.operators.star import GoldTables
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.plans import reports, topic, warehouse
from ledgerflow.streaming import jobs


@pytest.fixture(scope="module")
def gold(spark):
    make = spark.createDataFrame
    fact = [("t1", "u1", 202501311200, 1, Decimal("1.50")), ("t2", "u1", 202502011200, 1, Decimal("2.00")),
            ("t3", "u2", 202504011200, 1, Decimal("4.00")), ("t4", "u3", 202504011200, 2, Decimal("8.00"))]
    return GoldTables(
        dim_user=make([("u1", "RS"), ("u2", None), ("u3", "RS")], "user_id string, country string"),
        dim_date=make([], "date_id long"),
        dim_payment=make([(1, "EUR"), (2, None)], "payment_id long, payment_currency string"),
        dim_category=make([(7, "food", "Acme"), (8, "food", None)], "category_id long, category_type string, merchant string"),
        transaction_fact=make(fact, "transaction_id string, user_id string, date_id long, payment_id long, "
                                    "transaction_amount decimal(18,2)"),
        transaction_category_bridge=make([("t1", 7), ("t2", 7), ("t3", 7), ("t3", 8), ("t4", 7)],
                                         "transaction_id string, category_id long"))


def test_spend_aggregates(gold):
    got = {tuple(r)[:5]: (r.n_transactions, r.n_payers, float(r.total_amount))
           for r in reports.spend_aggregates_of(gold).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == "year"} == {
        ("2025", "EUR", False, "RS"): (2, 1, 3.5), ("2025", "EUR", False, None): (1, 1, 4.0),
        ("2025", "EUR", True, None): (3, 2, 7.5), ("2025", None, False, "RS"): (1, 1, 8.0),
        ("2025", None, True, None): (1, 1, 8.0)}
    assert got["quarter", "2025-Q1", "EUR", True, None] == (2, 1, 3.5)
    assert got["quarter", "2025-Q2", "EUR", True, None] == (1, 1, 4.0)
    assert {k[1] for k in got if k[0] == "month"} == {"2025-01", "2025-02", "2025-04"}
    assert {k[1] for k in got if k[0] == "day"} == {"2025-01-31", "2025-02-01", "2025-04-01"}


def test_spend_by_category_row_and_month(gold):
    got = {(r.month, r.category_id, r.merchant): (r.n_transactions, float(r.total_amount))
           for r in reports.spend_by_category_merchant_month_of(gold).collect()}
    assert got == {("2025-01", 7, "Acme"): (1, 1.5), ("2025-02", 7, "Acme"): (1, 2.0),
                   ("2025-04", 7, "Acme"): (2, 12.0), ("2025-04", 8, None): (1, 4.0)}


def message(at, **fields):
    row = {"email": "a@b", "amount": "1", "transaction_date": "2025-01-01", **fields}
    return None, json.dumps(row).encode(), "topic", 0, int(at.timestamp()), at


def test_reject_rates_by_utc_day(spark):
    late = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [message(late), message(late, email="none", amount="x"), message(late, amount="-1"), message(late, amount="0"),
            message(late + dt.timedelta(hours=1)), (None, b"{bad", "topic", 0, 1, late)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {tuple(r) for r in topic.reject_rates(spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {("2025-01-01", "bad_email", 4, 1, 0.25), ("2025-01-01", "bad_amount", 4, 2, 0.5), ("2025-01-01", "bad_date", 4, 0, 0.0),
                   ("2025-01-02", "bad_email", 1, 0, 0.0), ("2025-01-02", "bad_amount", 1, 0, 0.0), ("2025-01-02", "bad_date", 1, 0, 0.0)}


def test_tables_by_name_past_an_unreadable_one(spark, tmp_path):
    good, bad = str(tmp_path / "good"), tmp_path / "bad"
    spark.createDataFrame([(i, None) for i in range(7)], "id long, note string").write.parquet(good)
    bad.mkdir()
    (bad / "part-0.parquet").write_bytes(b"deliberately not a Parquet file")
    got = warehouse.describe_tables(spark, {"payers_b": good, "payers_a": str(bad), "payers_c": str(tmp_path / "none")}).collect()
    assert [(r.position, r.table_name, r.n_rows, r.status == "ok") for r in got] == [
        (1, "payers_a", None, False), (2, "payers_b", 7, True), (3, "payers_c", None, False)]
    shown = [json.loads(x) for x in got[1].preview]
    assert len({x["id"] for x in shown}) == 5 and all(x["note"] is None for x in shown)
    assert spark.sql("select sum(id) from payers_b").first()[0] == 21


def test_landing_writes_a_small_batch_after_its_time(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([message(at)], schemas.TOPIC_MESSAGE).write.parquet(source)
    stream = spark.readStream.schema(schemas.TOPIC_MESSAGE).parquet(source)
    query = jobs.land_topic(stream, out, str(tmp_path / "c"), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(out).count() == 1
    finally:
        query.stop()


def test_large_taxonomy(spark):
    rows = [(i, f"c'{i}\\", [f"word{i:04d}x{j}" for j in range(10)] + [None]) for i in range(700)]
    taxonomy = Taxonomy.from_frame(spark.createDataFrame(rows, "ordinal int, category string, keywords array<string>"))
    texts = spark.createDataFrame([("word0699x3 word0002x1 word0699x4",), ("word0001x1 word0650x9",), ("",)], "text string")
    assert {r.text: r.labels for r in keyword_labels(texts, taxonomy).collect()} == {
        "word0699x3 word0002x1 word0699x4": ["c'699\\"], "word0001x1 word0650x9": ["c'1\\", "c'650\\"], "": []}
