"""The chained streams give the tables of one batch build, however often they stop."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import messages as msg
from ledgerflow.operators import star
from ledgerflow.operators.clean import clean_bronze
from ledgerflow.plans import incremental
from ledgerflow.plans.common import silver, taxonomy
from ledgerflow.sources.tables import read_table, table_path
from ledgerflow.streaming import chain, jobs
from ledgerflow.streaming.sources import parquet_stream


def rows(df):
    return sorted(map(str, df.collect()))


def test_stops_at_any_stage_change_nothing(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "odd")
    tax, topic = taxonomy(spark, root), read_table(spark, root, "txn_messages")
    source = str(tmp_path / "topic")
    late = F.col("offset") % 3 == 0
    topic.where(~late).repartition(3).write.parquet(source)
    messages = lambda files: parquet_stream(spark, source, schemas.TOPIC_MESSAGE, files)
    flow = chain.TopicToWarehouse(spark, tax, str(tmp_path / "run"))
    landing = flow.land(messages(1), every="1 second")
    landing.processAllAvailable()
    landing.stop()
    flow.check().awaitTermination()
    topic.where(late).write.mode("append").parquet(source)

    with monkeypatch.context() as m:  # the load stops before it has written the bridge
        write = incremental.write_parquet
        m.setattr(incremental, "write_parquet", lambda df, path, *rest: 1 / 0 if "bridge" in path else write(df, path, *rest))
        with pytest.raises(Exception):
            flow.load().awaitTermination()
    assert flow.warehouse.read("transaction_fact").isEmpty()
    flow.load().awaitTermination()
    chain.TopicToWarehouse(spark, tax, str(tmp_path / "run")).run(messages(2))

    landed = msg.with_status(topic).where("status = 'ok'").select(
        *[msg.raw_field(c) for c in schemas.RAW_FIELDS], F.unix_micros("timestamp").alias("arrival_seq"),
        chain.message_place(F.col("topic"), F.col("partition"), F.col("offset")).alias("file_path"))
    want = star.build_star_schema(clean_bronze(landed), tax)
    for name, df in want.items():
        got = flow.warehouse.read(name)
        assert rows(got) == rows(df.select(got.columns)), name
    counts = dict(flow.report().collect())
    assert counts["bronze"] == landed.count() == counts["silver"] + counts["silver_rejects"]
    assert counts["transaction_fact"] == flow.transactions().count() == want.transaction_fact.count()


def test_every_message_is_landed_or_skipped(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    flow = chain.TopicToWarehouse(spark, taxonomy(spark, root), jobs.new_run_dir(spark, "chain"))
    flow.run(jobs.messages_stream(spark, root))
    counts = dict(flow.report().collect())
    assert counts["bronze"] + counts["skipped"] == read_table(spark, root, "txn_messages").count() and counts["skipped"] > 0
    got = flow.transactions()
    assert got.columns[5:] == ["payment_type", "payment_currency", "payment_method", "country", "categories"]
    assert got.where("categories is null").isEmpty() and not got.where("size(categories) > 1").isEmpty()


def test_the_streamed_bridge_is_complete(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = jobs.stream_bridge_completeness(spark, root).collect()
    facts = read_table(spark, root, "fact_prior").select("transaction_id").unionByName(
        star.build_transaction_fact(silver(spark, root)).select("transaction_id")).distinct()
    links = star.build_category_bridge(silver(spark, root), taxonomy(spark, root)).join(facts, "transaction_id", "left_semi")
    assert {r[0]: r[1] for r in got} == dict(links.groupBy("transaction_id").count().collect())
    assert all(r["n_expected"] == r["n_stored"] and not r["missing"] for r in got)


def test_missing_links_are_told(spark, data_dir, tmp_path):
    """A warehouse whose bridge lacks some made-up links."""
    house = incremental.IncrementalWarehouse(spark, str(tmp_path / "w"), {"transaction_fact": table_path(os.path.join(data_dir, "odd"), "fact_prior")})
    ids = [r[0] for r in house.read("transaction_fact").select("transaction_id").limit(2).collect()]
    bridge = house.store.new_part("transaction_category_bridge", "x")
    spark.createDataFrame([(ids[0], 1)], "transaction_id string, category_id long").write.parquet(bridge)
    house.store.put({"transaction_category_bridge": bridge}, "x")
    expected = spark.createDataFrame([(ids[0], 1), (ids[0], 2), (ids[1], 3), ("none", 1)], "transaction_id string, category_id long")
    got = {r[0]: r[1:] for r in jobs.bridge_completeness(house, expected).collect()}
    assert got == {ids[0]: (2, 1, False), ids[1]: (1, 0, True)}


def test_small_landed_files_share_a_batch(spark, data_dir, tmp_path, monkeypatch):
    odd, root = os.path.join(data_dir, "odd"), str(tmp_path / "lake")
    for name in ("bronze_txn", "fact_prior", "user_prior", "spend_taxonomy"):
        read_table(spark, odd, name).repartition(5).write.parquet(table_path(root, name))
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, label: str(tmp_path / label))
    assert len(jobs._upserted(spark, root).store.parts("checked")) == 1
    assert rows(jobs.stream_silver_clean(spark, root)) == rows(silver(spark, root).select(*schemas.SILVER_TXN.fieldNames()))
    for run in ("gold-stream", "silver-stream"):
        assert [p.name for p in (tmp_path / run / "_checkpoint" / "commits").glob("[0-9]*")] == ["0"], run
