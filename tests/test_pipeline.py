"""Decoding, embedding selection, versioning, streaming restarts and replays."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import embedding as emb
from ledgerflow.operators import messages as msg
from ledgerflow.operators.versions import run_versions
from ledgerflow.plans import incremental, topic
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def envelope(spark, values, partition=0):
    rows = [(None if v is None else b"k", v, "raw-data", partition, i, T0 + dt.timedelta(seconds=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)


def test_message_status(spark):
    good = json.dumps({"user_id": "U1", "amount": 13.11, "description": " Gym\t",
                       "transaction_id": "tx_1", "channel": "pos"}).encode()
    values = [good, None, b"", b"{bad", b"[1,2]", b"null", b"{'user_id': 'U1'}",
              b'{"a": 1', b"\xff\xfe{}", b' {"merchant": "\\u041a"} ', b'{"a":1} x', b"42"]
    df = envelope(spark, values)
    got = [r["status"] for r in msg.decode_audit(df).orderBy("offset").collect()]
    assert got == ["ok", "null", "empty", "malformed", "not_object", "not_object", "malformed",
                   "malformed", "malformed", "ok", "malformed", "not_object"]
    landed = {r["offset"]: r for r in msg.landed_rows(df).collect()}
    assert set(landed) == {0, 9}
    assert landed[0]["amount"] == "13.11" and landed[0]["description"] == " Gym\t"
    assert landed[0]["merchant"] is None and "channel" in landed[0]["raw_value"]
    assert landed[9]["merchant"] == "К"


def test_publish_round_trip(spark):
    # Made-up raw rows with Unicode, white space and nulls.
    row = {c: f" {c}é\t" for c in schemas.RAW_FIELDS}
    row["email"] = None
    df = spark.createDataFrame([tuple([1, "f"] + [row[c] for c in schemas.RAW_FIELDS] + [None, None])],
                               schemas.BRONZE_TXN)
    out = topic.to_messages(df).first()
    assert json.loads(out["value"].decode("utf-8")) == row
    assert out["key"] == row["transaction_id"].encode("utf-8")


def test_embedding_selection_rule(spark):
    cases = {"a": [0.4, 0.9, 0.5, 0.6], "b": [0.3, 0.31, 0.1, 0.0], "c": [0.1, 0.2, -0.5, 0.0],
             "d": [0.0, 0.0, 0.0, 0.0]}
    rows = [(k, [(i, f"c{i}", float(s)) for i, s in enumerate(v)]) for k, v in cases.items()]
    df = spark.createDataFrame(
        rows, "text string, sims array<struct<ordinal:int,category:string,similarity:double>>")
    labels, n = emb.label_expr(emb.ranked(F.col("sims")), 0.3, 3)
    got = {r["text"]: (list(r["labels"]), r["n"])
           for r in df.select("text", labels.alias("labels"), n.alias("n")).collect()}
    assert got == {"a": (["c1", "c3", "c2"], 4), "b": (["c1"], 1), "c": (["c1"], 0),
                   "d": (["c0"], 0)}


def test_cosine_of_zero_vector_is_zero(spark):
    protos = emb.Prototypes.from_frame(spark.createDataFrame(
        [(0, "c0", [1.0, 0.0]), (1, "c1", [0.0, 2.0])], "ordinal int, category string, vector array<float>"))
    texts = spark.createDataFrame([("z", [0.0, 0.0]), ("v", [3.0, 4.0])], "text string, vector array<float>")
    got = {(r["text"], r["ordinal"]): r["similarity"] for r in emb.cosine_scores(texts, protos).collect()}
    assert got[("z", 0)] == 0.0 and got[("z", 1)] == 0.0
    assert abs(got[("v", 0)] - 0.6) < 1e-12 and abs(got[("v", 1)] - 0.8) < 1e-12


def test_versions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for user in ["hot", "u1", "u2"]:
        n = 300 if user == "hot" else 12
        for seq in rng.sample(range(1, 5000), n):
            rows.append((user, seq, rng.choice(["A", "B", None]), rng.choice(["x", None])))
    df = spark.createDataFrame(rows, "user_id string, arrival_seq long, city string, street_address string")
    got = sorted(tuple(r) for r in run_versions(df, "user_id", "arrival_seq",
                                                ["city", "street_address"], chunk_width=97).collect())
    want = []
    for user in ["hot", "u1", "u2"]:
        seq_rows = sorted((r for r in rows if r[0] == user), key=lambda r: r[1])
        starts = [r for i, r in enumerate(seq_rows)
                  if i == 0 or (r[2], r[3]) != (seq_rows[i - 1][2], seq_rows[i - 1][3])]
        for v, r in enumerate(starts):
            nxt = starts[v + 1][1] if v + 1 < len(starts) else None
            want.append((user, v + 1, r[2], r[3], r[1], nxt))
    assert got == sorted(want)


def test_landing_survives_restart(spark, data_dir, tmp_path):
    # Split the messages into several files so the stream runs in several batches.
    src = str(tmp_path / "topic")
    read_table(spark, os.path.join(data_dir, "odd"), "txn_messages").repartition(6).write.parquet(src)
    out, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    first = spark.readStream.schema(schemas.TOPIC_MESSAGE).option("maxFilesPerTrigger", 2).parquet(src)
    q = jobs.land_topic(first, out, ckpt, available_now=False)
    q.processAllAvailable()
    q.stop()
    again = spark.readStream.schema(schemas.TOPIC_MESSAGE).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.land_topic(again, out, ckpt).awaitTermination()
    landed = spark.read.schema(schemas.LANDED_MESSAGE).parquet(out)
    batch = msg.landed_rows(spark.read.parquet(src))
    assert landed.count() == batch.count()
    assert landed.select("partition", "offset").distinct().count() == landed.count()
    skipped = msg.with_status(spark.read.parquet(src)).where(F.col("status") != "ok").count()
    assert landed.count() + skipped == spark.read.parquet(src).count()


def test_incremental_gold_replay_is_harmless(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    bronze = read_table(spark, root, "bronze_txn")
    ledger = read_table(spark, root, "file_ledger")
    from ledgerflow.plans.common import taxonomy
    tax = taxonomy(spark, root)
    bases = {"transaction_fact": os.path.join(root, "fact_prior.parquet"),
             "dim_user": os.path.join(root, "user_prior.parquet")}
    wh = incremental.IncrementalWarehouse(spark, str(tmp_path / "wh"), bases)
    once = incremental.incremental_gold(bronze, ledger, tax, wh)
    rows_once = sorted(tuple(r) for r in once.collect())
    twice = incremental.incremental_gold(bronze, ledger, tax, wh)
    assert sorted(tuple(r) for r in twice.collect()) == rows_once
    assert twice.select("transaction_id").distinct().count() == len(rows_once)
    stored = read_table(spark, root, "fact_prior")
    assert stored.join(twice, list(stored.columns), "left_anti").count() == 0
