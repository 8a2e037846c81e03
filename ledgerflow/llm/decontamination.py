"""Benchmark passages in documents, found by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's words.  A distributed
randomised SVD of all passages, the benchmark's and the corpus's, gives a
latent space; every passage of every document is placed in it and compared
with all benchmark items by cosine.  Close pairs are then checked word by word:
enough of the item must occur in the passage in the same order (longest common
subsequence), and so must its *answer*, the item's rarest words.

An item is a test question or a text of the benchmark.  The benchmark is a
given query set: it is sent to every task, so it must fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import stored
from ledgerflow.llm.textarrays import LOWER, byte_values, distinct, span_hash, text_bytes, word_spans

STEP = 16  # words; a passage is two steps long and the next one starts a step later
MOST_ITEM_BYTES = 256 << 20
_COMPARED = 4096  # passages, and items, compared at a time
_DENSE_ROWS = 256  # passages multiplied at a time, over the terms that they hold
_BLOCK_VALUES = 16_384  # of a sum over terms, sent as one row
_SUM_GROUPS = 256  # of tasks, each summed first
_PART = "at int, tasks int, value binary"


class Items(NamedTuple):
    ids: np.ndarray
    words: list[np.ndarray]  # each item's words as places in ``terms``
    terms: np.ndarray  # sorted hashes of all words of the benchmark
    slots: np.ndarray  # by the top bits of a hash: whether a term may have them
    answers: list[frozenset[int]]  # each item's rarest words
    idf: np.ndarray
    rare: np.ndarray  # whether a term is in some answer
    basis: np.ndarray  # latent coordinates of each term
    latent: np.ndarray  # of each item, as unit vectors


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased and without marks around them, and the word bounds of the texts."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends, words = word_spans(data, bounds)
    for _ in range(2):  # up to two marks on either side
        starts = starts + (_MARK[data[np.minimum(starts, len(data) - 1)]] & (ends - starts > 1))
        ends = ends - (_MARK[data[ends - 1]] & (ends - starts > 1))
    return span_hash(byte_values(data), starts, ends), words


_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ".,;:!?\"'()[]{}*_-|<>"]] = True
_SLOT_BITS = np.uint64(64 - 20)


def _terms(hashes: np.ndarray, terms: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are terms, and these terms."""
    maybe = np.flatnonzero(slots[hashes >> _SLOT_BITS])
    at = np.minimum(np.searchsorted(terms, hashes[maybe]), len(terms) - 1)
    hit = terms[at] == hashes[maybe]
    return maybe[hit], at[hit]


def _steps(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps before each text, and their total, when each text is cut into steps of words."""
    count = -(-np.diff(words) // STEP)
    return np.cumsum(count) - count, count


def _step_of(place: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The step that each word lies in."""
    shift = np.repeat(first * STEP - words[:-1], np.diff(words))
    return (place + shift[place]) // STEP


def _parts(total: np.ndarray) -> pa.RecordBatch:
    """A task's share of a sum, in blocks of values; blocks of zeros are left out."""
    blocks = [total.ravel()[i:i + _BLOCK_VALUES] for i in range(0, total.size, _BLOCK_VALUES)]
    some = [i for i, block in enumerate(blocks) if block.any()]
    tasks = np.full(len(some), TaskContext.get().partitionId() % _SUM_GROUPS, np.int32)
    return pa.record_batch([pa.array(some, pa.int32()), pa.array(tasks), pa.array([blocks[i].tobytes() for i in some], pa.binary())],
                           names=["at", "tasks", "value"])


def _summed(rows: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Add up the :func:`_parts` of all tasks, first per group of tasks, so that no task reads a part of every other one."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.float64) for v in table["value"])
        return table.slice(0, 1).set_column(2, "value", pa.array([total.tobytes()], pa.binary()))

    found = rows.groupBy("at", "tasks").applyInArrow(add, _PART).groupBy("at").applyInArrow(add, _PART).toArrow()
    out = np.zeros(int(np.prod(shape)))
    for at, value in zip(found["at"].to_pylist(), found["value"].to_pylist()):
        out[at * _BLOCK_VALUES:(at + 1) * _BLOCK_VALUES] = np.frombuffer(value, np.float64)
    return out.reshape(shape)


def _passages(texts: DataFrame, terms: np.ndarray, slots: np.ndarray) -> DataFrame:
    """The terms of all passages (one per two steps) that hold any, a few hundred texts to a row.

    ``count`` is the number of all passages, ``sizes`` that of terms in each.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                hashes, words = _word_hashes(batch.slice(at, 500).column(0))
                place, term = _terms(hashes, terms, slots)
                first, steps = _steps(words)
                begin = np.flatnonzero(np.diff(_step_of(place, words, first) // 2, prepend=-1))
                sizes = np.diff(begin, append=len(term))
                yield pa.record_batch([pa.array([steps.sum() / 2]), pa.array([sizes.astype(np.int32).tobytes()], pa.binary()),
                                       pa.array([term.astype(np.int32).tobytes()], pa.binary())], names=["count", "sizes", "terms"])

    return texts.mapInArrow(read, "count double, sizes binary, terms binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Of each row of :func:`_passages` the count, and each term with its passage."""
    for batch in batches:
        for count, sizes, terms in zip(*batch.columns):
            sizes = np.frombuffer(sizes.as_py(), np.int32)
            yield count.as_py(), np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(terms.as_py(), np.int32)


def _document_frequencies(passages: DataFrame, n_terms: int) -> tuple[float, np.ndarray]:
    """The number of passages, and how many hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 1)
        for number, passage, term in _unpacked(batches):
            total[:-1] += np.bincount(distinct(passage * n_terms + term) % n_terms, minlength=n_terms)
            total[-1] += number
        yield _parts(total)

    total = _summed(passages.mapInArrow(count, _PART), (n_terms + 1,))
    return total[-1], total[:-1]


def _gram_product(passages: DataFrame, idf: np.ndarray, x: np.ndarray) -> np.ndarray:
    """(A' A) x for the passages-by-terms matrix A, whose rows have unit length."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, factor = np.zeros_like(x), x.astype(np.float32)
        for _, passage, term in _unpacked(batches):
            for begin in range(0, int(passage[-1]) + 1 if len(passage) else 0, _DENSE_ROWS):
                a, b = np.searchsorted(passage, [begin, begin + _DENSE_ROWS])
                own, column = np.unique(term[a:b], return_inverse=True)
                dense = np.bincount((passage[a:b] - begin) * len(own) + column, idf[term[a:b]],
                                    _DENSE_ROWS * len(own)).astype(np.float32).reshape(_DENSE_ROWS, -1)
                dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
                out[own] += dense.T @ (dense @ factor[own])
        yield _parts(out)

    return _summed(passages.mapInArrow(multiply, _PART), x.shape)


def latent_basis(passages: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Right singular vectors of the passages by randomised SVD, with one power step."""
    x = np.random.default_rng(7).standard_normal((len(idf), min(rank + 8, len(idf))))
    for _ in range(2):
        x = np.linalg.qr(_gram_product(passages, idf, x))[0]
    _, vectors = np.linalg.eigh(x.T @ _gram_product(passages, idf, x))
    return x @ vectors[:, ::-1][:, :rank]


def prepare(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
            item_text_col: str = "text", answer_words: int = 6, rank: int = 64) -> Items | None:
    """Read the benchmark and fit the latent space; None if no item has a word.

    Term frequencies are counted over the whole corpus, and the space is
    fitted on all of it and the benchmark.
    """
    rows = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of at most {MOST_ITEM_BYTES}")
    table = rows.distinct().orderBy("item", "text").toArrow()
    hashes, words = _word_hashes(table["text"])
    if not len(hashes):
        return None
    terms, term = np.unique(hashes, return_inverse=True)
    slots = np.zeros(1 << 20, bool)
    slots[terms >> _SLOT_BITS] = True
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    passages = stored(_passages(texts, terms, slots), "benchmark-terms")
    count, frequency = _document_frequencies(passages, len(terms))
    idf = np.log((count + 1) / (frequency + 1)) + 0.1
    some = np.flatnonzero(np.diff(words))
    own = [term[words[i]:words[i + 1]] for i in some]
    answers = [(u := np.unique(w))[np.argsort(-idf[u], kind="stable")[:answer_words]] for w in own]
    rare = np.zeros(len(terms), bool)
    rare[np.concatenate(answers)] = True
    basis = latent_basis(passages.unionByName(_passages(rows.select("text"), terms, slots)), idf, rank)
    latent = np.stack([(basis[w] * idf[w][:, None]).sum(0) for w in own])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return Items(table["item"].to_numpy()[some], own, terms, slots, [frozenset(a.tolist()) for a in answers], idf, rare,
                 (basis * idf[:, None]).astype(np.float32), latent.astype(np.float32))


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a word of ``text`` at a time over the bits of one integer."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def _matches(items: Items, column: pa.Array, cosine: float, order_share: float, answer_share: float) -> Iterator[tuple]:
    """(text's place, item's place, share of the item in order, cosine) for every match."""
    hashes, words = _word_hashes(column)
    place, term = _terms(hashes, items.terms, items.slots)
    if not len(place):
        return
    first, steps = _steps(words)
    step = _step_of(place, words, first)
    # passages with fewer than two answer words can't pass the answer check
    rare = np.bincount(step, items.rare[term], int(steps.sum()) + 1)
    rare[:-1] += rare[1:]
    near = np.flatnonzero(rare[:-1] >= 2)
    used = np.zeros(len(rare) + 1, bool)
    used[near] = used[near + 1] = True
    pick = used[step]
    steps_used, row = np.unique(step[pick], return_inverse=True)
    if not len(near):
        return
    begin = np.flatnonzero(np.diff(row, prepend=-1))
    vectors = np.zeros((len(rare) + 1, items.basis.shape[1]), np.float32)
    vectors[steps_used] = np.add.reduceat(items.basis[term[pick]], begin)
    last = np.repeat(first + steps, steps)[near] - 1  # a text's last step has none after it
    passage = vectors[near] + vectors[near + 1] * (near < last)[:, None]
    passage /= np.maximum(np.linalg.norm(passage, axis=1, keepdims=True), 1e-9)
    owner = np.repeat(np.arange(len(steps)), steps)[near]
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for at, low in product(range(0, len(near), _COMPARED), range(0, len(items.latent), _COMPARED)):
        close = passage[at:at + _COMPARED] @ items.latent[low:low + _COMPARED].T
        for p, i in zip(*map(np.ndarray.tolist, np.nonzero(close >= cosine))):
            row_text, item, answer = int(owner[at + p]), items.words[low + i], items.answers[low + i]
            middle = words[row_text] + (near[at + p] - first[row_text]) * STEP + STEP
            a = np.searchsorted(place, max(middle - STEP - len(item), words[row_text]))
            b = np.searchsorted(place, min(middle + STEP + len(item), words[row_text + 1]))
            around = term[a:b]
            if len(answer.intersection(around.tolist())) < answer_share * len(answer):
                continue
            share = common_subsequence(item, around) / len(item)
            if share >= order_share and (share, float(close[p, i])) > best.get((row_text, low + i), (0.0, 0.0)):
                best[row_text, low + i] = share, float(close[p, i])
    for (row_text, i), (share, near_) in best.items():
        yield row_text, i, share, near_


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               cosine: float = 0.5, order_share: float = 0.7, answer_share: float = 0.5, **options) -> DataFrame:
    """``id_col``, ``item_id``, ``order_share`` and ``cosine`` for every document and item that it holds.

    A document holds an item if ``order_share`` of the item's words occur in
    one place in their order, with ``answer_share`` of its rarest words.
    Null and empty texts hold nothing.  Takes the options of :func:`prepare`.
    """
    schema = "doc long, item_id long, order_share double, cosine double"
    items = prepare(docs, benchmark, text_col, **options)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if shared.value else 0, 500):
                part = batch.slice(at, 500)
                found = list(_matches(shared.value, part.column(1), cosine, order_share, answer_share))
                if found:
                    rows, item, share, close = zip(*found)
                    yield pa.record_batch([part.column(0).take(pa.array(rows)), pa.array(shared.value.ids[list(item)]),
                                           pa.array(share), pa.array(close)], names=["doc", "item_id", "order_share", "cosine"])

    return (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(search, schema).withColumnRenamed("doc", id_col))
