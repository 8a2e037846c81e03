"""New shards of equal row counts at the least cost, against trying every choice; all rows are made up."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.resharding import Block, cheapest_move, reshard, transfers


def least_bytes(old, shards):
    """Bytes that must move, whichever shards get the rows left over."""
    total = sum(map(sum, old))
    least, more = divmod(sum(map(len, old)), shards)
    return min(total - sum(sum(sorted(old[i], reverse=True)[:least + (i in longer)]) for i in range(min(shards, len(old))))
               for longer in itertools.combinations(range(shards), more))


def blocks_of(old, shards):
    least = sum(map(len, old)) // shards
    for i, rows in enumerate(old):
        rows = sorted(rows, reverse=True)
        for part in (rows[:least], rows[least:least + 1], rows[least + 1:]):
            if part:
                yield Block(i, len(part), sum(part) / len(part))


def test_the_flow_moves_the_fewest_bytes():
    rng = random.Random(2)
    for _ in range(300):
        shards = rng.randint(1, 5)
        old = [[rng.randint(0, 9) for _ in range(rng.randint(0, 7))] for _ in range(rng.randint(1, 6))]
        kept, rows = cheapest_move([*blocks_of(old, shards)], shards)
        moved = sum(map(sum, old)) - sum(sum(sorted(o, reverse=True)[:k]) for o, k in zip(old, kept))
        assert moved == least_bytes(old, shards)
        assert sum(rows) == sum(map(len, old)) and max(rows) - min(rows) <= 1
        moves = transfers({i: len(o) for i, o in enumerate(old) if o}, kept, rows)
        slots = [(m.shard, m.slot + k) for m in moves for k in range(m.rows)]
        assert sorted(slots) == [(s, k) for s in range(shards) for k in range(rows[s])]


@pytest.mark.parametrize("shards", [3, 4, 7])
def test_rows_move_whole_and_unaffected_shards_keep_their_files(spark, tmp_path, shards):
    rng = random.Random(shards)
    rows = [(i % 50 if i % 9 else None, "x" * rng.choice([1, 5, 5, 400]) if i % 7 else None, [0, 0, 0, 1, 2, 3, 5, -1, None][i % 9], "s")
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_by int, size string")
    got = reshard(docs, F.col("held_by"), F.length("text"), shards, str(tmp_path)).collect()
    assert sorted(map(str, (r[:4] for r in got))) == sorted(map(str, rows))
    by = [[r["slot"] for r in got if r["shard"] == s] for s in range(shards)]
    assert all(sorted(x) == [*range(len(x))] for x in by) and max(map(len, by)) - min(map(len, by)) <= 1
    size = lambda r: len(r[1] or "")
    old = [[size(r) for r in rows if r[2] == s] for s in range(shards)] + [[size(r) for r in rows if r[2] is None or not 0 <= r[2] < shards]]
    moved = sum(size(r) for r in got if r["shard"] != r["held_by"])
    assert moved == least_bytes(old, shards)


def test_even_shards_stay_where_they_are(spark, tmp_path):
    docs = spark.range(40).withColumn("old", (F.col("id") % 4).cast("int"))
    got = reshard(docs, F.col("old"), F.lit(8), 4, str(tmp_path))
    assert got.where("shard <> old").count() == 0 == len([f for f in os.listdir(tmp_path / "shards") if f.startswith("shard=")])
    assert got.select("shard", "slot").distinct().count() == 40


def test_an_empty_table_has_empty_shards(spark, tmp_path):
    got = reshard(spark.createDataFrame([], "doc_id long, text string, shard int"), F.col("shard"), F.length("text"), 3, str(tmp_path))
    assert got.columns == ["doc_id", "text", "shard", "slot"] and got.count() == 0
