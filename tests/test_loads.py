"""Loads give the same tables for every order, replay and kind of path; made-up rows throughout."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.keys import minute_key
from ledgerflow.functions.parsing import parse_transaction_date
from ledgerflow.operators import messages as msg
from ledgerflow.operators.clean import clean_bronze, kept_of, silver_rejects
from ledgerflow.operators.dedup import first_values_by_key
from ledgerflow.operators.encoders import hashed_vector
from ledgerflow.plans import embeddings, incremental, warehouse
from ledgerflow.plans.common import taxonomy
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.sources import parquet_stream


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", [True, False])
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_stream_reads_files_and_folders_under_any_uri(spark, data_dir, tmp_path, folder, scheme):
    source = read_table(spark, os.path.join(data_dir, "odd"), "txn_messages")
    path = os.path.join(data_dir, "odd", "txn_messages.parquet")
    if folder:
        path = str(tmp_path / "txn_messages.parquet")
        source.repartition(3).write.parquet(path)
    out = str(tmp_path / "out")
    (parquet_stream(spark, scheme + path, schemas.TOPIC_MESSAGE).writeStream.format("parquet")
     .option("checkpointLocation", str(tmp_path / "c")).option("path", out).trigger(availableNow=True).start()
     .awaitTermination())
    assert spark.read.parquet(out).count() == source.count()


def test_gold_loads_do_not_depend_on_their_order(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    silver = clean_bronze(read_table(spark, root, "bronze_txn"))
    tax = taxonomy(spark, root)
    half = F.xxhash64("file_path") % 2 == 0
    bases = {"transaction_fact": os.path.join(root, "fact_prior.parquet")}
    tables = []
    for name, parts in {"a": [half, ~half], "b": [~half, half, half], "c": [F.lit(True)]}.items():
        house = incremental.IncrementalWarehouse(spark, str(tmp_path / name), bases)
        for part in parts:
            # ids of digits alone must stay text
            house.load(silver.where(part), tax, "0012345678901234" if part is half else "12345678901234e5")
        tables.append([rows(house.read(t)) for t in ("transaction_fact", "dim_user", "transaction_category_bridge")])
    assert tables[0] == tables[1] == tables[2]


def test_silver_rerun_loads_nothing_and_unmarked_parts_are_not_read(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "odd"), str(tmp_path / "silver")
    bronze, ledger = read_table(spark, root, "bronze_txn"), read_table(spark, root, "file_ledger")
    first = incremental.incremental_silver_load(bronze, ledger, out)
    want = rows(first)
    assert want and incremental.incremental_silver_load(bronze, ledger, out).count() == 0
    first.limit(3).write.parquet(f"{out}/silver/load_id=broken-off")
    assert rows(incremental.loaded_silver(spark, out).select(first.columns)) == want


def test_text_after_a_message_and_repeated_keys(spark):
    texts = {'{"a":1}{"b":2}': "malformed", "[1,2] x": "malformed", '{"amount":1,"amount":2}': "ok", " [1] ": "not_object",
             "null": "not_object", '{"a":1},{"b":2}': "malformed", "  ": "malformed", '{"a":"}"} ': "ok"}
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    got = {bytes(r[0]).decode(): r[1] for r in msg.with_status(df).select("value", "status").collect()}
    assert got == texts


def test_dates_keep_their_digits_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2025-03-30 02:30:59",), ("2025-03-14\n",)], "d string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Belgrade")
        assert [r[0] for r in df.select(minute_key(parse_transaction_date(F.col("d")))).collect()] == [202503300230, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_export_goes_on_after_an_unreadable_table(spark, tmp_path):
    good, bad = str(tmp_path / "good"), tmp_path / "bad.parquet"
    spark.range(3).write.parquet(good)
    bad.write_bytes(b"not parquet")
    out = {r[0]: r[1:] for r in warehouse.export_tables(spark, {"bad": str(bad), "good": good}, str(tmp_path / "out")).collect()}
    assert out["good"] == (3, "ok") and out["bad"][0] is None and out["bad"][1].startswith("failed")


def test_auto_classify_labels_every_row_without_an_encoder(spark, data_dir):
    got = embeddings.auto_classify(spark, os.path.join(data_dir, "odd"))
    assert got.where("labels is null or mode <> 'keyword'").count() == 0 < got.count()


def test_whole_texts_are_encoded(spark, data_dir):
    long = "word " * 2000
    df = spark.createDataFrame([("a", "blue gym fee"), ("b", "blue gym fees"), ("c", "red car"), ("d", ""), ("e", None), ("f", long), ("g", long + "x" * 900)],
                               "k string, text string")
    v = {r[0]: r[1] for r in df.select("k", hashed_vector(df.text)).collect()}
    dot = lambda a, b: sum(x * y for x, y in zip(v[a], v[b]))
    assert dot("a", "a") == pytest.approx(1) and dot("a", "b") > .7 > dot("a", "c") and not any(v["d"]) and not any(v["e"])
    assert dot("f", "g") < .99 and {len(x) for x in v.values()} == {48}
    got = embeddings.auto_classify(spark, os.path.join(data_dir, "odd"), hashed_vector)
    assert got.where("labels is null or mode <> 'embedding'").isEmpty() and not got.isEmpty()


def test_payment_and_category_dimensions_need_no_sort(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for build in (warehouse.build_dim_payment, warehouse.build_dim_category):
        assert "Sort" not in build(spark, root)._jdf.queryExecution().executedPlan().toString()


def test_colliding_values_resolve_to_the_first_seen(spark):
    df = spark.createDataFrame([(1, "ab", "c", 7), (1, "a", "bc", 5), (1, "ab", "c", 9), (2, None, "x", 8)],
                               "k int, a string, b string, seq long")
    assert sorted(map(tuple, first_values_by_key(df, "k", ["a", "b"], "seq").collect())) == [(1, "a", "bc"), (2, None, "x")]


def test_warehouse_build_checks_each_row_once(spark, data_dir, tmp_path):
    bronze = read_table(spark, os.path.join(data_dir, "odd"), "bronze_txn")
    paths = warehouse.build_warehouse(bronze, taxonomy(spark, os.path.join(data_dir, "odd")), str(tmp_path / "w"))
    checked = spark.read.parquet(paths["checked"])
    assert checked.count() == bronze.count()
    kept = kept_of(checked).drop("labels")
    assert rows(kept) == rows(clean_bronze(bronze).select(kept.columns))
    assert rows(spark.read.parquet(paths["silver_rejects"])) == rows(silver_rejects(bronze))
