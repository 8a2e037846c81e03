"""Removal of repeated word passages, found through difference-cover anchors.

Of every ``PERIOD`` word positions only those at the offsets ``COVER`` are
anchors.  Any two positions can be shifted together, by less than a period, so
that both become anchors; two equal windows of ``length`` words therefore have
an equal anchor window of ``length - PERIOD + 1`` words at the same place.
Only 4 of 13 positions are hashed and exchanged at first.  Where an anchor
window repeats, the full windows around it are compared.

Documents are cut in the input's terms: whether a window repeats doesn't
depend on what is removed elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm import exchange
from ledgerflow.llm.textarrays import byte_values, covered, distinct, span_hash, text_bytes, windows, word_spans

# Every difference modulo 13 occurs between two of these offsets.
PERIOD, COVER = 13, (0, 1, 3, 9)
_AT_COVER = np.isin(np.arange(PERIOD), COVER)


class _Home:
    """The words of one home's documents, ordered by document."""

    def __init__(self, table: pa.Table):
        docs = exchange.doc_order(table)
        order = np.argsort(docs, kind="stable")
        self.table, self.docs = table.take(pa.array(order)), docs[order]
        self.data, bounds = text_bytes(self.table["text"])
        self.starts, self.ends, self.words = word_spans(self.data, bounds)
        self.hashes = span_hash(byte_values(self.data), self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        at = windows(self.words, length)
        return at, span_hash(self.hashes, at, at + length)

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        short = length - PERIOD + 1
        at = windows(self.words, short)
        offset = at - self.words[np.searchsorted(self.words, at, "right") - 1]
        at = at[_AT_COVER[offset % PERIOD]]
        return at, exchange.coarse(span_hash(self.hashes, at, at + short))

    def document(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words, at, "right") - 1


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` for every row.

    A word goes if it is covered by a window of ``length`` words (20 at least
    the period of 13) that also starts earlier: in a document with a smaller id
    or earlier in the same one.  Kept words are joined by one space.  Rows with
    the same id are compared by position, and equal positions both stay.
    """
    if length < PERIOD:
        raise ValueError(f"length must be {PERIOD} at least")
    buckets = exchange.bucket_count(docs.sparkSession)
    parts = exchange.homes(docs, id_col, text_col).groupBy("home")

    def ask_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, hashes = _Home(table).anchors(length)
        return exchange.requests(key[0].as_py(), distinct(hashes), None, buckets)

    def ask_windows(key: tuple[pa.Scalar, ...], table: pa.Table, repeated: pa.Table) -> pa.Table:
        home = _Home(table)
        at, hashes = home.anchors(length)
        hit = at[exchange.isin(hashes, exchange.hashes_of(repeated))]
        near = covered(len(home.starts) + 1, np.maximum(hit - PERIOD + 1, 0), hit + 1)
        at, hashes = home.windows(length)
        at, hashes = at[near[at]], hashes[near[at]]
        hashes, first = np.unique(hashes, return_index=True)
        return exchange.requests(key[0].as_py(), hashes, home.docs[home.document(at[first])], buckets)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, earlier: pa.Table) -> pa.Table:
        home = _Home(table)
        at, hashes = home.windows(length)
        gone = exchange.isin(hashes, exchange.hashes_of(earlier)) | _later(home, at, hashes)
        gone = covered(len(home.starts), at[gone], at[gone] + length)
        return _kept(home, gone)

    anchors = parts.applyInArrow(ask_anchors, exchange.REQUEST)
    repeated = anchors.groupBy("bucket").applyInArrow(exchange.in_two_homes, exchange.ANSWER)
    asked = parts.cogroup(repeated.groupBy("home")).applyInArrow(ask_windows, exchange.REQUEST)
    earlier = asked.groupBy("bucket").applyInArrow(exchange.earlier_elsewhere, exchange.ANSWER)
    return (parts.cogroup(earlier.groupBy("home"))
            .applyInArrow(cut, "doc long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("doc", id_col))


def _later(home: _Home, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Windows that also start earlier within the home."""
    out = np.zeros(len(at), bool)
    if not len(at):
        return out
    row = home.document(at)
    place = at - home.words[row]
    order = np.argsort(hashes, kind="stable")  # so equal windows stay in the order of documents and positions
    if (np.diff(home.docs) == 0).any():
        order = np.lexsort((place, home.docs[row], hashes))
    begin = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    first = np.repeat(order[begin], np.diff([*begin, len(order)]))
    out[order] = (home.docs[row[order]] > home.docs[row[first]]) | (place[order] > place[first])
    return out


def _kept(home: _Home, gone: np.ndarray) -> pa.Table:
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[home.words])
    data, texts = home.data.tobytes(), []
    starts, ends, stay = home.starts.tolist(), home.ends.tolist(), ~gone
    for begin, end in zip(home.words[:-1].tolist(), home.words[1:].tolist()):
        texts.append(b" ".join([data[starts[i]:ends[i]] for i in (begin + np.flatnonzero(stay[begin:end])).tolist()]))
    return pa.table({"doc": home.table["doc"], "n_words": pa.array(np.diff(home.words).astype(np.int64)),
                     "n_removed": pa.array(removed.astype(np.int64)),
                     "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})
