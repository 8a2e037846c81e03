"""Near-duplicates by SimHash fingerprints, linked by meet-in-the-middle balls.

Two fingerprints that differ in at most ``2 r`` bits have a value in common
that differs from each in at most ``r`` bits.  Every distinct fingerprint is
therefore sent to all values within ``r`` bits of it, and those that meet are
neighbours.  A ball holds a bounded number of fingerprints (65 for ``r`` = 1),
whatever the data, and copies share one fingerprint, so no group grows with
the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.exchange import stored
from ledgerflow.llm.textarrays import LOWER, SPACE, runs, slices, text_bytes, word_spans

_LANES = np.uint64(0x0101010101010101)
HASH_SEED = 42


def _shingle_hashes(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of ``length`` words joined by a space, and the shingles per text."""
    starts, ends, words = word_spans(data, bounds)
    solid = ~SPACE[data]
    sizes = ends - starts
    begin = np.cumsum(sizes + 1) - sizes - 1  # where each word starts once single spaces separate them
    joined = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    joined[runs(begin, sizes)] = data[solid]
    per_text = np.diff(words)
    count = np.where(per_text > 0, np.maximum(per_text - length + 1, 1), 0)
    first = runs(words[:-1], count)
    last = np.minimum(first + length, np.repeat(words[1:], count)) - 1
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    spans = zip(begin[first].tolist(), (begin[last] + sizes[last]).tolist())
    return np.fromiter((digest(view[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first)), count


def _majority(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half its hashes; 0 for texts without any.

    Eight bits at a time are counted in the bytes of one integer, in blocks of
    at most 255 hashes.
    """
    out = np.zeros(len(count), np.uint64)
    some = np.flatnonzero(count)
    if not len(some):
        return out
    count = count[some]
    begin = np.cumsum(count) - count
    blocks = -(-count // 255)
    block = np.repeat(begin - 255 * (np.cumsum(blocks) - blocks), blocks) + 255 * np.arange(blocks.sum())
    first = np.cumsum(blocks) - blocks
    for shift in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(shift) & _LANES, block)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for lane in range(8):
            out[some] |= (2 * ones[:, lane] > count).astype(np.uint64) << np.uint64(8 * lane + shift)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``doc`` and its 64-bit ``fingerprint`` (as a signed long) for every row.

    Words are lower-cased in A-Z.  A text with fewer than ``words`` words is
    one shingle; one without words, or a null text, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):  # the spans of all shingles take many times the text
                data, bounds = text_bytes(part.column(1))
                prints = _majority(*_shingle_hashes(LOWER[data], bounds, words))
                yield pa.record_batch([part.column(0), pa.array(prints.view(np.int64))], names=["doc", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc long, fingerprint long"))


def ball(value: Column, radius: int) -> Column:
    """Array of all 64-bit values within ``radius`` bits of ``value``, itself included."""
    out = F.array(value)
    for _ in range(radius):
        flips = F.transform(out, lambda v: F.transform(
            F.sequence(F.lit(0), F.lit(64)),
            lambda i: F.when(i == 64, v).otherwise(v.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))))
        out = F.array_distinct(F.flatten(flips))
    return out


def linked(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    Within a ball each fingerprint is linked to the next one, which joins the
    same groups as all pairs would.  ``distance`` must be even: only then are
    all members of a ball neighbours.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    meet = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(ball(F.col("fingerprint"), distance // 2)).alias("middle"))
    before = F.lag("fingerprint").over(Window.partitionBy("middle").orderBy("fingerprint"))
    return (meet.select(before.alias("a"), F.col("fingerprint").alias("b")).where("a is not null")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    distance: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``distance`` bits apart; null ids are never chosen
    unless a component has no other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    roots = components(linked(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = stored(least.join(roots, "fingerprint", "left")
                    .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "doc"), "roots")
    named = (rooted.join(rooted.groupBy("root").agg(F.min("doc").alias("component_id")), "root")
             .select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(F.col("doc").alias(id_col), "fingerprint", "component_id")
