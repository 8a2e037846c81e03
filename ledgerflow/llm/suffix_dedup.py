"""Removal of repeated byte strings by longest-previous-factor arrays.

A suffix array lists all positions of some texts in the order of the text that
follows them; positions that share their next ``length`` bytes are neighbours
there.  The previous and the next position of a smaller document in that order
tell the longest match with an earlier document, and where it has ``length``
bytes or more, the later copy goes.

To build such arrays in parallel, texts are cut into overlapping stretches.
Every window of ``length`` bytes belongs to the stretch around its *minimiser*,
the ``SEED``-byte string in it with the smallest hash.  Equal windows have
equal minimisers, so stretches that are grouped by minimiser hold every match.
Minimisers are first compared as hashes; only stretches whose minimiser occurs
in more than one document are sent, and equal ones only once per home.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm import exchange
from ledgerflow.llm.textarrays import byte_values, covered, distinct, mix, release_memory, runs, span_hash, text_bytes

SEED = 24
STRETCH = "home int, bucket int, hashes binary, wholes binary, docs binary, sizes binary, text binary"
_SLICE = 1 << 20  # bytes of text that are hashed at a time
_ARRAY_BYTES = 1 << 20  # of text that one suffix array covers, unless a single minimiser has more
_TEXT_BYTES = 16 << 20  # of text that is unpacked at a time


class _Home:
    """The bytes of one home's documents, ordered by document, and their stretches."""

    def __init__(self, table: pa.Table, length: int):
        release_memory()
        docs = exchange.doc_order(table)
        order = np.argsort(docs, kind="stable")
        self.table, self.docs = table.take(pa.array(order)), docs[order]
        self.data, self.bounds = text_bytes(self.table["text"])
        slices = [_slice_stretches(self.data, self.bounds, length, a) for a in range(0, max(1, len(self.data)), _SLICE)]
        self.start, self.end, self.seed, self.whole = map(np.concatenate, zip(*slices))
        self.row = np.searchsorted(self.bounds, self.start, "right") - 1


def _slice_stretches(data: np.ndarray, bounds: np.ndarray, length: int, a: int) -> tuple[np.ndarray, ...]:
    """Start, end, minimiser and hash of the stretches whose windows start in the slice at ``a``.

    A stretch that crosses into the next slice goes on there as another one.
    Minimisers have small hashes, so they are mixed again to spread over all buckets.
    """
    low, high = np.maximum(bounds[:-1], a), np.minimum(bounds[1:] - length + 1, a + _SLICE)
    at = runs(low, np.maximum(high - low, 0)) - a
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    values = byte_values(data[a:a + _SLICE + length])
    seeds = np.arange(len(values) - SEED + 1)
    hashes = span_hash(values, seeds, seeds + SEED)
    # the smallest hash in each window, and of equal ones the leftmost, whose place fills the low bits
    bits = np.uint64((_SLICE + length).bit_length())
    least = (hashes >> bits << bits) | seeds.astype(np.uint64)
    width, have = length - SEED + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    place = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    start, end = at[new], at[np.append(new[1:], len(at)) - 1] + length
    return start + a, end + a, exchange.coarse(mix(hashes[place[new]])), span_hash(values, start, end)


def remove_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) for every row.

    A byte of the UTF-8 text goes if it is covered by a string of ``length``
    bytes (over 24) that a document with a smaller id holds too.  Strings
    never cross documents, and rows with the same id don't affect each other.
    """
    if length <= SEED:
        raise ValueError(f"length must be over {SEED}")
    buckets = exchange.bucket_count(docs.sparkSession)
    parts = exchange.homes(docs, id_col, text_col).groupBy("home")

    def ask_seeds(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return exchange.requests(key[0].as_py(), distinct(_Home(table, length).seed), None, buckets)

    def send(key: tuple[pa.Scalar, ...], table: pa.Table, repeated: pa.Table) -> pa.Table:
        home = _Home(table, length)
        among = exchange.isin(home.seed, exchange.hashes_of(repeated)) | _in_two_documents(home)
        pick = np.flatnonzero(among)
        _, first = np.unique(home.whole[pick], return_index=True)  # the smallest document of each
        return _stretches(key[0].as_py(), home, pick[first], buckets)

    def search(table: pa.Table) -> pa.Table:
        return _search(table, length)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
        home = _Home(table, length)
        return _kept(home, _removed(home, found, length))

    seeds = parts.applyInArrow(ask_seeds, exchange.REQUEST)
    repeated = seeds.groupBy("bucket").applyInArrow(exchange.in_two_homes, exchange.ANSWER)
    sent = parts.cogroup(repeated.groupBy("home")).applyInArrow(send, STRETCH)
    found = sent.groupBy("bucket").applyInArrow(search, "home int, wholes binary, sizes binary, places binary")
    return (parts.cogroup(found.groupBy("home"))
            .applyInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("doc", id_col))


def _in_two_documents(home: _Home) -> np.ndarray:
    """Stretches whose minimiser another document of the home has too."""
    order = np.argsort(home.seed, kind="stable")
    out = np.zeros(len(order), bool)
    if len(order):
        begin = np.flatnonzero(np.diff(home.seed[order], prepend=~home.seed[order[:1]]))
        docs = home.docs[home.row[order]]
        out[order] = np.repeat(np.minimum.reduceat(docs, begin) < np.maximum.reduceat(docs, begin),
                               np.diff([*begin, len(order)]))
    return out


def _stretches(key: int, home: _Home, pick: np.ndarray, buckets: int) -> pa.Table:
    """The picked stretches, packed into one row per bucket of their minimisers."""
    pick = pick[np.argsort(home.seed[pick], kind="stable")]
    bucket = (home.seed[pick] >> np.uint64(32)).astype(np.int64) * buckets >> 32
    cut = np.flatnonzero(np.diff(bucket, prepend=-1))
    sizes = home.end[pick] - home.start[pick]
    text = home.data[runs(home.start[pick], sizes)]
    ends, stops = np.append(cut[1:], len(pick)), np.append(0, np.cumsum(sizes))
    part = lambda a: pa.array([a[s:e].tobytes() for s, e in zip(cut, ends)], pa.binary())
    return pa.table({"home": pa.array(np.full(len(cut), key, np.int32)), "bucket": pa.array(bucket[cut].astype(np.int32)),
                     "hashes": pa.array([exchange.pack(home.seed[pick[s:e]]) for s, e in zip(cut, ends)], pa.binary()),
                     "wholes": part(home.whole[pick]), "docs": part(home.docs[home.row[pick]]),
                     "sizes": part(sizes.astype(np.int32)),
                     "text": pa.array([zstandard.compress(text[stops[s]:stops[e]].tobytes(), 1)
                                       for s, e in zip(cut, ends)], pa.binary())})


def _rank(keys: np.ndarray) -> np.ndarray:
    """Place of each key among the distinct ones."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(new)
    return out


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, the rank of the ``length`` bytes from there, by prefix doubling."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for i in range(min(8, length)):
        keys = keys << np.uint64(8) | padded[i:i + len(text)]
    rank, have = _rank(keys), min(8, length)
    while have < length:
        step = min(have, length - have)
        after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[:len(rank)]
        rank, have = _rank(rank << 32 | after), have + step
    return rank


def earlier_match(rank: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Positions whose next bytes, of equal ``rank``, a smaller document has too.

    In suffix order, the previous and the next smaller document within a run of
    equal rank are found as running minima from either side.
    """
    order = np.argsort(rank, kind="stable")
    values = np.unique(docs, return_inverse=True)[1][order]
    group, spread = np.cumsum(np.diff(rank[order], prepend=rank[order[:1]]) != 0), len(docs) + 1
    before = np.minimum.accumulate(values - group * spread) + group * spread
    after = np.minimum.accumulate((values + group * spread)[::-1])[::-1] - group * spread
    out = np.empty(len(docs), bool)
    out[order] = (before < values) | (after < values)
    return out


def _search(table: pa.Table, length: int) -> pa.Table:
    """For each home's stretches: the window starts in them that an earlier document has.

    Stretches are taken in order of their minimisers, some MB at a time.
    """
    release_memory()
    seeds = exchange.hashes_of(table)
    wholes, docs = exchange.numbers_of(table, "wholes", np.uint64), exchange.numbers_of(table, "docs")
    sizes = exchange.numbers_of(table, "sizes", np.int32).astype(np.int64)
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["wholes"]])
    order = np.argsort(seeds, kind="stable")
    new = np.flatnonzero(np.diff(seeds[order], prepend=~seeds[order[:1]]))
    before = (np.cumsum(sizes[order]) - sizes[order])[new]
    first = np.diff(before // _ARRAY_BYTES, prepend=-1) != 0
    cut, load = new[first], np.diff(before[first] // _TEXT_BYTES, prepend=-1) != 0
    loads = [*seeds[order[cut[load]]], None]
    told, offset, places, done = np.zeros(len(seeds), np.int64), np.zeros(len(seeds), np.int64), [], 0
    for a, b, next_text in zip(cut, [*cut[1:], len(order)], load):
        if next_text:
            text = begin = None  # the last one can go before the next is read
            text, begin = _text_between(table, seeds, sizes, ends, loads.pop(0), loads[0])
        own = order[a:b]
        told[own], at, found = _earlier_parts(seeds[own], wholes[own], docs[own], sizes[own],
                                              lambda i: text[runs(begin[own[i]], sizes[own[i]])], length)
        offset[own] = at + done
        places.append(found.astype(np.int32))
        done += len(found)
    found, rows = np.concatenate(places), []
    for home, a, b in zip(table["home"].to_pylist(), [0, *ends[:-1]], ends):
        hit = a + np.flatnonzero(told[a:b])
        if len(hit):
            rows.append((home, wholes[hit].tobytes(), told[hit].astype(np.int32).tobytes(),
                         found[runs(offset[hit], np.maximum(told[hit], 0))].tobytes()))
    names = ("home", "wholes", "sizes", "places")
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})


def _text_between(table: pa.Table, seeds: np.ndarray, sizes: np.ndarray, ends: np.ndarray, low: np.uint64,
                  high: np.uint64 | None) -> tuple[np.ndarray, np.ndarray]:
    """The text of the stretches with minimisers from ``low`` up to ``high``, and where each begins in it.

    Every row of the table has its stretches in the order of their minimisers.
    """
    before, begin, parts, done = np.append(0, np.cumsum(sizes)), np.zeros(len(seeds), np.int64), [], 0
    for packed, a, b in zip(table["text"], [0, *ends[:-1]], ends):
        i = a + np.searchsorted(seeds[a:b], low)
        j = b if high is None else a + np.searchsorted(seeds[a:b], high)
        if i < j:
            text = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
            parts.append(text[before[i] - before[a]:before[j] - before[a]].copy())
            begin[i:j] = before[i:j] - before[i] + done
            done += len(parts[-1])
    return np.concatenate(parts), begin


def _earlier_parts(seeds: np.ndarray, wholes: np.ndarray, docs: np.ndarray, sizes: np.ndarray, text_of,
                   length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per stretch: how many of its windows an earlier document has (-1: all), and where their places begin.

    Equal stretches are compared once, with their smallest document; the whole
    stretch goes from the others.  Only minimisers with different stretches
    need a suffix array.
    """
    order = np.lexsort((docs, wholes))
    lead = np.flatnonzero(np.diff(wholes[order], prepend=~wholes[order[:1]]))
    copies = np.diff([*lead, len(order)])
    one = order[lead]  # one stretch of each kind, of the smallest document
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(one)), copies)
    _, at, kinds = np.unique(seeds[one], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(kinds[at] > 1)
    per_kind, place = np.zeros(len(one), np.int64), np.zeros(0, np.int64)
    if len(mixed):
        size = sizes[one[mixed]]
        starts, count = np.cumsum(size) - size, size - length + 1
        windows_ = runs(starts, count)
        found = earlier_match(suffix_ranks(text_of(one[mixed]), length)[windows_], np.repeat(docs[one[mixed]], count))
        per_kind = np.bincount(np.repeat(mixed, count)[found], minlength=len(one))
        place = (windows_ - np.repeat(starts, count))[found]
    told = np.where(docs > docs[one][kind], -1, per_kind[kind])
    return told, (np.cumsum(per_kind) - per_kind)[kind], place


def _removed(home: _Home, found: pa.Table, length: int) -> np.ndarray:
    """Bytes that go: whole later stretches, and found windows in the first ones."""
    size = len(home.data)
    if not len(home.start):
        return np.zeros(size, bool)
    kinds, first, kind = np.unique(home.whole, return_index=True, return_inverse=True)
    later = home.docs[home.row] > home.docs[home.row[first]][kind]
    hashes = exchange.numbers_of(found, "wholes", np.uint64)
    told = exchange.numbers_of(found, "sizes", np.int32).astype(np.int64)
    places = exchange.numbers_of(found, "places", np.int32).astype(np.int64)
    mine = np.searchsorted(kinds, hashes)
    count, offset = np.zeros(len(kinds), np.int64), np.zeros(len(kinds), np.int64)
    count[mine] = told
    offset[mine] = np.cumsum(np.maximum(told, 0)) - np.maximum(told, 0)
    whole = later | (count[kind] < 0)
    some = np.flatnonzero(~whole & (count[kind] > 0))
    n = count[kind[some]]
    at = np.repeat(home.start[some], n) + places[runs(offset[kind[some]], n)]
    return covered(size, np.append(home.start[whole], at), np.append(home.end[whole], at + length))


def _kept(home: _Home, gone: np.ndarray) -> pa.Table:
    begin = gone.copy()
    begin[1:] &= ~gone[:-1]
    inner = home.bounds[:-1][np.diff(home.bounds) > 0]
    begin[inner] = gone[inner]
    per_text = lambda mask: np.diff(np.append(0, np.cumsum(mask))[home.bounds]).astype(np.int64)
    kept = home.data[~gone]
    removed, sizes = per_text(gone), np.diff(home.bounds)
    ends = np.append(0, np.cumsum(sizes - removed))
    texts = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.table({"doc": home.table["doc"], "n_bytes": pa.array(sizes.astype(np.int64)), "n_removed": pa.array(removed),
                     "n_spans": pa.array(per_text(begin)), "kept": pa.array(texts, pa.binary())})
