"""Payers' sessions and segments, and the way of each message, against plain Python."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow import streaming
from ledgerflow.operators import messages as msg
from ledgerflow.operators import segments, star
from ledgerflow.operators.clean import clean_bronze, silver_rejects
from ledgerflow.operators.sessions import payer_sessions
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.plans import warehouse
from ledgerflow.schemas import RAW_FIELDS, TOPIC_MESSAGE
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import chain, jobs
from ledgerflow.streaming.sources import parquet_stream


def sessions_of(payments):
    """Sessions by going through each payer's payments in order."""
    out = []
    for user in {p[0] for p in payments if p[0] is not None}:
        run = []
        for _, at, shop in sorted((p for p in payments if p[0] == user), key=lambda p: p[1]) + [(user, dt.datetime.max, None)]:
            if run and at - run[-1][0] >= dt.timedelta(minutes=30):
                out.append((user, run[0][0], run[-1][0], len(run), len({s for _, s in run} - {None})))
                run = []
            run.append((at, shop))
    return sorted(out)


def test_sessions(spark):
    """Made-up payments around the break of 30 minutes, one payer with most of them, and a night when clocks change."""
    rng, start = random.Random(5), dt.datetime(2024, 3, 31, 0, 0)
    payments = [(rng.choice(["hot", "hot", "a", "b", None]), start + dt.timedelta(minutes=rng.randrange(9000), microseconds=rng.choice([0, 1])),
                 rng.choice(["x", "X", None, "y"])) for _ in range(900)]
    payments += [("c", start, "x"), ("c", start + dt.timedelta(minutes=30), "x"), ("c", start + dt.timedelta(minutes=59, seconds=59), "x")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = payer_sessions(spark.createDataFrame(payments, "user_id string, paid_at timestamp_ntz, merchant string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, got)) == sessions_of(payments)


def test_streamed_sessions_hold_every_payment(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = streaming.stream_payer_sessions(spark, root)
    totals = {r["user_id"]: r["n_transactions"] for r in streaming.stream_payer_totals(spark, root).collect()}
    assert dict(got.groupBy("user_id").agg(F.sum("n_transactions")).collect()) == totals


def cost(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(2)


def test_segments(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = dict(warehouse.segment_payers(spark, root).collect())
    facts = warehouse.build_transaction_fact(spark, root)
    assert set(got) == {r[0] for r in facts.select("user_id").distinct().collect()}
    assert set(got.values()) == set(range(8))


def test_segments_are_near_the_best_split(spark):
    rng = np.random.default_rng(3)
    points = np.round(rng.dirichlet(np.full(5, 0.4), 400), 2)
    points[:130] = points[0]  # a third of all payers spend alike
    profiles = spark.createDataFrame([(str(i), p.tolist()) for i, p in enumerate(points)], "user_id string, profile array<double>")
    told = segments.with_segment(profiles, segments.find_centres(profiles))
    label = np.array([s for _, s in sorted((int(r["user_id"]), r["segment"]) for r in told.collect())])
    centres = np.array([points[label == s].mean(0) for s in range(8)])
    distances = cost(points, centres)
    assert (distances.argmin(1) != label).sum() <= 4
    best = np.inf
    for _ in range(100):
        c = points[rng.choice(400, 8, replace=False)]
        for _ in range(50):
            near = cost(points, c).argmin(1)
            c = np.array([points[near == s].mean(0) if (near == s).any() else c[s] for s in range(8)])
        best = min(best, cost(points, c).min(1).sum())
    assert distances[np.arange(400), label].sum() <= 1.25 * best


@pytest.mark.parametrize("different", [0, 1, 3, 8, 9])
def test_few_profiles(spark, different):
    rows = [(f"{i}-{j}", [float(i), 0.5]) for i in range(different) for j in range(3)]
    profiles = spark.createDataFrame(rows, "user_id string, profile array<double>")
    told = segments.with_segment(profiles, segments.find_centres(profiles)).collect()
    assert len({r["segment"] for r in told}) == min(different, 8)
    if different <= 8:
        assert len({(r["segment"], tuple(r["profile"])) for r in told}) == different


def test_every_message_is_traced(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    topic = read_table(spark, root, "txn_messages")
    place = chain.message_place(F.col("topic"), F.col("partition"), F.col("offset"))
    tagged = msg.with_status(topic).select("*", place.alias("file_path"))
    landed = tagged.where("status = 'ok'").select(*[msg.raw_field(c) for c in RAW_FIELDS], F.unix_micros("timestamp").alias("arrival_seq"), "file_path")
    silver = clean_bronze(landed)
    want = {r[0]: ("topic", r[1]) for r in tagged.where("status <> 'ok'").select("file_path", "status").collect()}
    want |= {r["file_path"]: ("bronze", r["reason"]) for r in silver_rejects(landed).collect()}
    want |= {r["file_path"]: ("silver", r["reason"]) for r in star.fact_rejects(silver).collect()}
    first, repeats = {}, {}
    for r in sorted(star.fact_eligible(silver).collect(), key=lambda r: (r["arrival_seq"], r["file_path"])):
        repeats[r["file_path"]] = first.setdefault(r["transaction_id"], r["file_path"])
    want |= {at: ("gold", None) if at == origin else ("silver", "repeat") for at, origin in repeats.items()}

    got = streaming.trace_messages_to_warehouse(spark, root).withColumn("file_path", place).withColumn(
        "origin", chain.message_place(F.col("stored_topic"), F.col("stored_partition"), F.col("stored_offset"))).collect()
    assert len(got) == topic.count() and {r["file_path"]: (r["layer"], r["reason"]) for r in got} == want
    assert {r["file_path"]: r["origin"] for r in got if r["stored_topic"] is not None} == repeats
    assert {layer for layer, _ in want.values()} == {"topic", "bronze", "silver", "gold"}


def test_landed_messages_are_listed_in_few_tasks(spark, tmp_path, monkeypatch):
    value = F.format_string('{"transaction_id": "t%d"}', "id").cast("binary")  # messages made up for the test
    made = spark.range(7000).select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit("t").alias("topic"),
                                    F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    made.write.parquet(str(tmp_path / "topic"))
    started, check = [], jobs.check_stream
    monkeypatch.setattr(jobs, "check_stream", lambda *given, **named: started.append(check(*given, **named)) or started[-1])
    all_stages = chain.TopicToWarehouse(spark, Taxonomy(()), str(tmp_path / "w"))
    all_stages.run(parquet_stream(spark, str(tmp_path / "topic"), TOPIC_MESSAGE))
    assert all_stages.taken().count() == all_stages.warehouse.checked().count() == 7000
    assert len([*(tmp_path / "w" / "bronze").rglob("*.parquet")]) >= 70
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(j).stageIds]
    assert 1 < max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism


def test_landed_files_keep_their_checksums_inside(spark, tmp_path):
    """Landing writes one file for each 100 messages, with nothing beside it, and damage to one is noticed."""
    value = F.format_string('{"transaction_id": "t%d"}', "id").cast("binary")  # messages made up for the test
    made = spark.range(700).select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit("t").alias("topic"),
                                   F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    made.coalesce(1).write.parquet(str(tmp_path / "topic"))
    flow = chain.TopicToWarehouse(spark, Taxonomy(()), str(tmp_path / "w"))
    flow.land(parquet_stream(spark, str(tmp_path / "topic"), TOPIC_MESSAGE)).awaitTermination()
    folder = tmp_path / "w" / "bronze" / "status=ok"
    files = sorted(folder.iterdir())
    assert len(files) == 7 and all(f.suffix == ".parquet" for f in files)
    ids = flow.taken().select("transaction_id")
    assert sorted(r[0] for r in ids.collect()) == sorted(f"t{i}" for i in range(700))
    content = bytearray(files[0].read_bytes())
    at = content.index(b'{"transaction_id"')
    content[at + 5] ^= 1  # damaged on purpose
    files[0].write_bytes(content)
    with pytest.raises(Exception, match="(?i)crc|checksum"):
        flow.taken().select("raw_value").collect()
