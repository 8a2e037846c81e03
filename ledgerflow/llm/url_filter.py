"""URL rules looked up in a cascade of Bloom filters.

A rule is a host and a path prefix with a verdict.  It fits a URL if it equals
one of the URL's *keys*: a host suffix at a label boundary, followed by a path
prefix of a length that some rule has.

The cascade gives exact answers without a join.  Its first filter holds the
listed keys; the second the keys of the corpus that pass the first but aren't
listed; the third the listed keys that pass the second, and so on, until
nothing passes wrongly.  Because the corpus's complete set of keys takes part
in the building, no URL of that corpus is ever misjudged.  Filters grow with
the list, at about 15 bits a key, and not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import stored
from ledgerflow.llm.textarrays import mix

ALLOW, BLOCK = "allow", "block"
MOST_FILTER_BYTES = 512 << 20  # what a task may be sent; enough for 250 million listed keys
_FIRST_BITS, _FIRST_HASHES = 15, 10  # one key of 1,000 passes the first filter wrongly
_NEXT_BITS, _NEXT_HASHES = 4, 3


class Bloom(NamedTuple):
    level: int
    bits: int
    hashes: int
    words: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for at in _places(keys, self.level, self.bits, self.hashes):
            out &= (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
        return out


def _places(keys: np.ndarray, level: int, bits: int, hashes: int) -> Iterator[np.ndarray]:
    """Bit positions of 64-bit keys; independent from level to level."""
    for i in range(hashes):
        seed = np.uint64((level * 64 + i + 1) * 0x9E3779B97F4A7C15 % 2**64)
        yield (mix(keys.astype(np.uint64) + seed) % np.uint64(bits)).astype(np.int64)


def _bloom(keys: DataFrame, level: int, count: int) -> Bloom:
    """A filter of the column ``key``, put together from bits that tasks have set."""
    per_key, hashes = (_FIRST_BITS, _FIRST_HASHES) if level == 1 else (_NEXT_BITS, _NEXT_HASHES)
    bits = max(64, per_key * count)
    if bits // 8 > MOST_FILTER_BYTES:
        raise ValueError(f"a filter for {count} keys is too large to send to every task")

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.concatenate([*_places(batch["key"].to_numpy(), level, bits, hashes), np.zeros(0, np.int64)])
            yield pd.DataFrame({"word": at >> 6, "bit": at & 63})

    rows = (keys.mapInPandas(places, "word long, bit int")
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("value")).toPandas())
    words = np.zeros(bits // 64 + 1, np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["value"].to_numpy(np.int64).view(np.uint64)
    return Bloom(level, bits, hashes, words)


def holds(cascade: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Which keys of the corpus are listed."""
    listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for bloom in cascade:
        passed = bloom.holds(keys[open_])
        # who fails an odd level isn't listed, who fails an even one is
        listed[open_[~passed]] = bloom.level % 2 == 0
        open_ = open_[passed]
    listed[open_] = len(cascade) % 2 == 1
    return listed


def _tested(keys: DataFrame, blooms: list[Bloom]) -> DataFrame:
    """Keys that pass all ``blooms``."""
    shared = keys.sparkSession.sparkContext.broadcast(blooms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["key"].to_numpy()
            yield batch[np.logical_and.reduce([b.holds(values) for b in shared.value])]

    return keys.mapInPandas(run, "key long")


def build_cascade(listed: DataFrame, corpus: DataFrame) -> list[Bloom]:
    """A cascade that tells exactly which of ``corpus``'s keys are ``listed``.

    Both have a column ``key`` (64-bit hash); repeated keys are fine.  Only
    keys that pass the first filter are kept for the later levels.
    """
    listed = stored(listed.select("key").distinct(), "listed-keys")
    inside, count = listed, listed.count()
    cascade = [_bloom(inside, 1, count)]
    outside = stored(_tested(corpus.select("key"), cascade).distinct()
                     .join(listed, "key", "left_anti"), "false-positives")
    while count := outside.count():
        cascade.append(_bloom(outside, len(cascade) + 1, count))
        inside, outside = outside, stored(_tested(inside, cascade[-1:]), "false-positives")
    return cascade


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key_texts(host: Column, path: Column, lengths: list[int]) -> Column:
    """The URL's keys, longest host suffix and longest path prefix first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths, reverse=True)]), lambda n: F.length(path) >= n)
    return F.flatten(F.transform(suffixes, lambda s: F.transform(
        fitting, lambda n: F.concat(s, path.substr(F.lit(1), n)))))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
          otherwise: str = ALLOW) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's; the longest wins, and ``block`` wins between equal ones.
    URLs that fit no rule get a null ``rule`` and the verdict ``otherwise``.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("size"), "verdict")
    lengths = [r["size"] for r in rules.select("size").distinct().collect()]  # at most as many as a path has characters
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("rules", _key_texts(F.col("host"), F.col("path"), lengths or [0]))
    corpus = keyed.select(F.explode("rules").alias("rule")).select(F.xxhash64("rule").alias("key"))
    shared = pages.sparkSession.sparkContext.broadcast(
        {v: build_cascade(rules.where(F.col("verdict") == v).select(F.xxhash64("rule").alias("key")), corpus)
         for v in (BLOCK, ALLOW)})

    @F.pandas_udf("struct<place int, verdict string>")
    def look_up(keys: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        count = np.array([len(k) for k in keys])
        flat = np.concatenate([*keys, np.zeros(0, np.int64)]).astype(np.int64)
        size = np.concatenate([*sizes, np.zeros(0, np.int32)]).astype(np.int64)
        row = np.repeat(np.arange(len(keys)), count)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(count) - count, count)
        best, verdict = np.full((2, len(keys)), -1), np.full(len(keys), otherwise, object)
        for name, cascade in shared.value.items():
            hit = np.flatnonzero(holds(cascade, flat))
            hit = hit[np.argsort(size[hit], kind="stable")]
            hit = hit[size[hit] > best[1, row[hit]]]
            best[0, row[hit]], best[1, row[hit]], verdict[row[hit]] = place[hit], size[hit], name
        return pd.DataFrame({"place": best[0], "verdict": verdict})

    found = look_up(F.transform("rules", lambda r: F.xxhash64(r)), F.transform("rules", lambda r: F.length(r)))
    return (keyed.withColumn("found", found)
            .select(F.col("page").alias(id_col), "host", "path",
                    F.when(F.col("found.place") >= 0, F.get("rules", F.col("found.place"))).alias("rule"),
                    F.col("found.verdict").alias("verdict")))
