"""Asking about hashes across the whole corpus without moving rows per hash.

Documents are dealt into *homes* by their id.  A home sends each distinct hash
of its documents once, packed as bytes, to the *bucket* that the hash belongs
to; the bucket answers with the hashes for which the question holds.  A
passage in a third of all documents is therefore one entry per home, and no
task gets a row per occurrence.

Homes and buckets follow ``spark.sql.shuffle.partitions``, so a task's memory
is the data divided by that setting.  Hashes travel sorted, as compressed
differences.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir

REQUEST = "home int, bucket int, hashes binary, firsts binary"
ANSWER = "home int, hashes binary"


def home_count(spark: SparkSession) -> int:
    return 4 * bucket_count(spark)


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(values: np.ndarray) -> bytes:
    """Compress sorted 64-bit integers: differences, first all high bytes, then the lower ones."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def coarse(hashes: np.ndarray) -> np.ndarray:
    """Hashes cut to 48 bits, for questions where a rare wrong yes does no harm."""
    return hashes >> np.uint64(16) << np.uint64(16)


def homes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``home``, ``doc`` and ``text`` of every row; a null id sorts first."""
    doc = F.col(id_col).cast("long")
    return docs.select(F.pmod(F.xxhash64(doc), F.lit(home_count(docs.sparkSession))).cast("int").alias("home"),
                       doc.alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def doc_order(table: pa.Table) -> np.ndarray:
    """Document ids as sortable integers."""
    return table["doc"].fill_null(-2**63).to_numpy().astype(np.int64)


def requests(home: int, hashes: np.ndarray, firsts: np.ndarray | None, buckets: int) -> pa.Table:
    """One row per bucket for sorted distinct ``hashes``; ``firsts``: their smallest document."""
    bucket = (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32
    cut = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = [*cut[1:], len(hashes)]
    part = lambda a, form: pa.array([form(a[s:e]) for s, e in zip(cut, ends)], pa.binary())
    return pa.table({"home": pa.array(np.full(len(cut), home, np.int32)),
                     "bucket": pa.array(bucket[cut].astype(np.int32)), "hashes": part(hashes, pack),
                     "firsts": part(firsts, np.ndarray.tobytes) if firsts is not None else pa.nulls(len(cut), pa.binary())})


def hashes_of(table: pa.Table) -> np.ndarray:
    """The hashes of all rows, one row after another."""
    return np.concatenate([*map(unpack, table["hashes"].to_pylist()), np.zeros(0, np.uint64)])


def numbers_of(table: pa.Table, column: str, kind=np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _asked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes and the bounds of each row's."""
    parts = [unpack(x) for x in table["hashes"].to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _answers(table: pa.Table, hold: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> pa.Table:
    parts = [hashes[a:b][hold[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
    some = [i for i, part in enumerate(parts) if len(part)]
    return pa.table({"home": table["home"].take(pa.array(some, pa.int64())),
                     "hashes": pa.array([pack(parts[i]) for i in some], pa.binary())})


def _sorted_groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    begin = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    return order, begin, np.diff([*begin, len(hashes)])


def in_two_homes(table: pa.Table) -> pa.Table:
    """Hashes that more than one home has sent."""
    hashes, bounds = _asked(table)
    order, _, counts = _sorted_groups(hashes)
    hold = np.empty(len(hashes), bool)
    hold[order] = np.repeat(counts > 1, counts)
    return _answers(table, hold, hashes, bounds)


def earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Hashes that a document of another home, smaller than the home's own first one, has too."""
    (hashes, bounds), firsts = _asked(table), numbers_of(table, "firsts")
    order, begin, counts = _sorted_groups(hashes)
    hold = np.empty(len(hashes), bool)
    hold[order] = firsts[order] > np.repeat(np.minimum.reduceat(firsts[order], begin), counts)
    return _answers(table, hold, hashes, bounds)


def isin(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    among = np.sort(among)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/{uuid.uuid4().hex[:8]}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
