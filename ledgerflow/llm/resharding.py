"""Moving a sharded corpus to new shards of equal row counts with the fewest bytes moved.

How many rows leave each old shard, and where there is room for them, is a
minimum-cost flow.  Each old shard offers blocks of rows by falling size; a
block may stay where it is for nothing or move for its bytes.  New shards take
as many rows as their capacity.  The cheapest flow keeps large rows in place
and moves small ones.

Only the flow, whose size depends on the number of shards, is solved in one
place.  Ranks of rows within their shard come from one distributed sort, and
only shards that gain or lose rows are written again.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 16  # of the moving rows, by size, of which each new shard gets its share
PLACE = "shard int, slot long"


@dataclass(frozen=True)
class Block:
    """Rows of one old shard, and the bytes that it costs to move one of them."""

    shard: int
    rows: int
    bytes_a_row: float


@dataclass(frozen=True)
class Transfer:
    """Rows from number ``first`` on that go to the slots of ``shard`` from ``slot`` on."""

    first: int
    rows: int
    shard: int
    slot: int


class _Flow:
    """Successive shortest paths with potentials on a small graph."""

    def __init__(self):
        self.out: dict[object, list[int]] = defaultdict(list)
        self.edges: list[list] = []  # head, capacity left, cost; the reverse edge is next to it

    def edge(self, a: object, b: object, capacity: int, cost: float) -> int:
        self.out[a].append(len(self.edges))
        self.edges.append([b, capacity, cost])
        self.out[b].append(len(self.edges))
        self.edges.append([a, 0, -cost])
        return len(self.edges) - 2

    def run(self, source: object, sink: object) -> None:
        height: dict[object, float] = defaultdict(float)
        while True:
            far, by, heap, count, done = {source: 0.0}, {}, [(0.0, 0, source)], 0, set()
            while heap and sink not in done:
                d, _, a = heapq.heappop(heap)
                if a in done:
                    continue
                done.add(a)
                for e in self.out[a]:
                    b, left, cost = self.edges[e]
                    to = d + max(0.0, cost + height[a] - height[b])  # rounding may leave it slightly negative
                    if left and to < far.get(b, float("inf")):
                        far[b], by[b], count = to, e, count + 1
                        heapq.heappush(heap, (to, count, b))
            if sink not in done:
                return
            for node in self.out:
                height[node] += min(far.get(node, far[sink]), far[sink])
            path, at = [], sink
            while at != source:
                path.append(by[at])
                at = self.edges[by[at] ^ 1][0]
            amount = min(self.edges[e][1] for e in path)
            for e in path:
                self.edges[e][1] -= amount
                self.edges[e ^ 1][1] += amount


def cheapest_move(blocks: list[Block], shards: int) -> tuple[list[int], list[int]]:
    """How many rows stay in each new shard that is an old one too, and how many it has in the end.

    All get the same number of rows or one more, and the fewest bytes move.
    """
    least, more = divmod(sum(b.rows for b in blocks), shards)
    flow, stay = _Flow(), defaultdict(list)
    for i, block in enumerate(blocks):
        flow.edge("source", i, block.rows, 0)
        flow.edge(i, "moving", block.rows, block.bytes_a_row)
        if block.shard < shards:
            stay[block.shard].append(flow.edge(i, ("shard", block.shard), block.rows, 0))
    ends = []
    for s in range(shards):
        flow.edge("moving", ("shard", s), least + 1, 0)
        ends.append((flow.edge(("shard", s), "sink", least, 0), flow.edge(("shard", s), "one more", 1, 0)))
    flow.edge("one more", "sink", more, 0)
    flow.run("source", "sink")
    sent = lambda edges: sum(flow.edges[e ^ 1][1] for e in edges)
    return [sent(stay[s]) for s in range(shards)], [sent(e) for e in ends]


def transfers(counts: dict[int, int], kept: list[int], rows: list[int]) -> list[Transfer]:
    """Where each row goes; rows are numbered by old shard and falling size.

    The first rows of a shard stay.  The others are cut into some parts, and
    every shard with room gets a stretch of each, so that it receives large and
    small rows.
    """
    out, moving, at = [], [], 0
    for old in sorted(counts):
        stay = kept[old] if old < len(kept) else 0
        if stay:
            out.append(Transfer(at, stay, old, 0))
        if counts[old] > stay:
            moving.append([at + stay, counts[old] - stay])
        at += counts[old]
    slots, moving = list(kept), moving[::-1]
    for part in range(_PARTS):
        for shard, (have, want) in enumerate(zip(kept, rows)):
            need = (want - have) * (part + 1) // _PARTS - (want - have) * part // _PARTS
            while need:
                n = min(need, moving[-1][1])
                out.append(Transfer(moving[-1][0], n, shard, slots[shard]))
                moving[-1][0] += n
                moving[-1][1] -= n
                slots[shard] += n
                need -= n
                if not moving[-1][1]:
                    moving.pop()
    return sorted(out, key=lambda t: t.first)


def reshard(docs: DataFrame, old: Column, size: Column, shards: int, out_dir: str) -> DataFrame:
    """``docs`` in ``shards`` new shards, with columns ``shard`` and ``slot`` (from 0, without gaps).

    ``old`` is the number of the shard (from 0) that holds a row now; rows
    without one, or with a negative one, are new and belong to none.  Old shard
    i goes on as new shard i if there is one.  Shards get equally many rows, or
    one more, and the sum of ``size`` over the rows that change their shard is
    the smallest possible; null sizes count as 0.

    Shards that gain or lose rows are written to ``out_dir/shard=<number>``;
    those that don't keep their files.  Repeated rows are rows of their own, and
    an empty table gives an empty one.  Columns of ``docs`` may have any names
    except ``shard`` and ``slot``, which are replaced.

    Numbers of rows are read to the driver for each old shard and each task,
    never rows.
    """
    if shards < 1:
        raise ValueError("there must be a shard at least")
    spark, values = docs.sparkSession, [c for c in docs.columns if c not in ("shard", "slot")]
    home = F.when(old >= 0, old.cast("int")).otherwise(2**31 - 1)
    rows = docs.select(F.struct(*values).alias("row"), F.coalesce(home, F.lit(2**31 - 1)).alias("old"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    spread = F.xxhash64("row")  # so that many rows of one size are dealt to many tasks
    ranked = os.path.join(out_dir, "by-size")
    (rows.withColumn("spread", spread).repartitionByRange("old", F.desc("size"), "spread")
     .sortWithinPartitions("old", F.desc("size"), "spread").drop("spread")
     .withColumn("place", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(ranked))
    task, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    stored = spark.read.parquet(ranked).withColumn("task", task)

    before, starts = 0, []
    for r in stored.groupBy("task").count().orderBy("task").toLocalIterator():
        starts.append((r["task"], before))
        before += r["count"]
    starts = spark.createDataFrame(starts, "task long, before long")
    numbered = stored.join(F.broadcast(starts), "task").withColumn("number", F.col("before") + within)  # a row for each task

    counts = {r["old"]: r["count"] for r in stored.groupBy("old").count().collect()}
    first, at = [], 0
    for shard in sorted(counts):
        first.append((shard, at))
        at += counts[shard]
    least = at // shards
    rank = F.col("number") - F.col("first")
    block = F.when(rank < least, 0).when(rank == least, 1).otherwise(2)  # rows that surely stay, may stay, can't
    costs = (numbered.join(F.broadcast(spark.createDataFrame(first, "old int, first long")), "old")
             .groupBy("old", block.alias("block")).agg(F.count("*").alias("n"), F.avg("size").alias("mean")).collect())
    kept, filled = cheapest_move([Block(r["old"], r["n"], r["mean"]) for r in sorted(costs)], shards)
    moves = transfers(counts, kept, filled)
    changed = sorted({s for s in range(shards) if kept[s] != filled[s] or counts.get(s, 0) != kept[s]})

    begins, to, slot = (np.array([getattr(t, name) for t in moves], np.int64) for name in ("first", "shard", "slot"))

    @F.pandas_udf(PLACE)
    def placed(number: pd.Series) -> pd.DataFrame:
        i = np.searchsorted(begins, number, "right") - 1
        return pd.DataFrame({"shard": to[i].astype(np.int32), "slot": slot[i] + number - begins[i]})

    result = numbered.select("row.*", placed("number").alias("to")).select(*values, "to.*")
    affected = F.col("shard").isin(changed)
    path = os.path.join(out_dir, "shards")
    result.where(affected).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    written = spark.read.schema(result.schema).parquet(path).select(result.columns)
    return written if len(changed) == shards else written.unionByName(result.where(~affected))
