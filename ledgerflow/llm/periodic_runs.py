"""Periodic runs in word sequences, found through string synchronising sets.

A run is a stretch of words that repeats itself with a smallest period and
that no neighbouring word continues.  Periods are proposed at dyadic scales.
At scale ``t`` a position is selected if the window of ``t`` words at either
end of the next ``t`` positions has the smallest hash among theirs, so whether
it is selected depends only on the ``2 t`` words from there, its context.
Within a run of period p, a selected position comes back p words later with
the same context: two equal contexts at that distance propose p.

Windows that are highly periodic themselves (period up to t / 3) are left out
of a scale, which keeps contexts sparse.  They lie in runs of smaller periods,
which smaller scales have found already; the smallest periods are found by
comparing each word with the ones next to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import (SpanHashes, byte_values, covered, mix, slices, span_hash, stretches, text_bytes,
                                       word_spans)

_DIRECT = 5  # periods up to this are found by comparing neighbours
_NONE = np.uint64(2**64 - 1)
RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 3,
              min_words: int = 24) -> DataFrame:
    """``id_col``, ``n_words``, ``runs`` and ``collapsed_text`` for every row.

    ``runs`` lists start, length and smallest period of each stretch that has
    its period at least ``repeats`` times (3 or more) and ``min_words`` words,
    by start and period; runs may overlap.  ``collapsed_text`` joins by one
    space the words that no run repeats: those outside runs and in the first
    period of every run that they belong to.

    A null or empty text has no words, no runs and an empty collapsed text.
    Each row is searched by itself, so repeated rows and ids don't matter.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 at least")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield _searched(part, repeats, min_words)

    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc {kind}, {RESULT}").withColumnRenamed("doc", id_col)


def _searched(batch: pa.RecordBatch, repeats: int, min_words: int) -> pa.RecordBatch:
    data, bounds = text_bytes(batch["text"])
    starts, ends, words = word_spans(data, bounds)
    values = span_hash(byte_values(data), starts, ends)
    start, end, period = runs_of(values, words, repeats, min_words)
    gone = covered(len(values), start + period, end)
    text, stay, texts = data.tobytes(), np.flatnonzero(~gone), []
    first, last, kept = starts[stay].tolist(), ends[stay].tolist(), np.searchsorted(stay, words).tolist()
    for a, b in zip(kept[:-1], kept[1:]):
        texts.append(b" ".join([text[i:j] for i, j in zip(first[a:b], last[a:b])]))
    row = np.searchsorted(words, start, "right") - 1
    found = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - words[row], end - start, period)],
                                       ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [batch["doc"], pa.array(np.diff(words).astype(np.int64)),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)), found),
         pa.array(texts, pa.binary()).cast(pa.string())], ["doc", "n_words", "runs", "collapsed_text"])


def runs_of(values: np.ndarray, words: np.ndarray, repeats: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs of many texts, by start and period.

    ``values`` are numbers for words; text i has those from ``words[i]`` to ``words[i + 1]``.
    """
    sizes = np.diff(words)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = [_with_period(values, text, p) for p in range(1, _DIRECT + 1)]
    scale, hashes = 4, SpanHashes(values)
    while 9 * scale <= 2 * sizes.max(initial=0):
        found.append(_at_scale(hashes, words, text, np.concatenate(found, axis=1), scale))
        scale *= 2
    start, end, period = _distinct(np.concatenate(found, axis=1))
    fits = end - start >= np.maximum(min_words, repeats * period)
    start, end, period = start[fits], end[fits], period[fits]
    wrong = [i for i, (a, b, p) in enumerate(zip(start, end, period)) if not np.array_equal(values[a:b - p], values[a + p:b])]
    if wrong:  # different words with one hash; compare the words of those texts one by one
        more = [[start, end, period]] + [_with_period(values, text, p) for p in np.unique(period[wrong])]
        start, end, period = _distinct(np.delete(np.concatenate(more, axis=1), wrong, axis=1))
        fits = end - start >= np.maximum(min_words, repeats * period)
        start, end, period = start[fits], end[fits], period[fits]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _with_period(values: np.ndarray, text: np.ndarray, period: int) -> np.ndarray:
    """Stretches in which words ``period`` apart are equal and that hold three periods."""
    same = (values[:-period] == values[period:]) & (text[:-period] == text[period:])
    start, end = stretches(same)
    long = end - start >= 2 * period
    return np.stack([start[long], end[long] + period, np.full(long.sum(), period)])


def _distinct(found: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.any(np.diff(found[:2], prepend=-1) != 0, axis=0)]


def _at_scale(hashes: SpanHashes, words: np.ndarray, text: np.ndarray, found: np.ndarray, scale: int) -> np.ndarray:
    """Runs with periods from 1.5 to 3 times ``scale``."""
    at = _selected(hashes, words, found, scale)
    context = hashes(at, at + 2 * scale) ^ mix(text[at].astype(np.uint64))
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    first, period, step = [], [], 1
    while True:  # a context that isn't highly periodic comes back some times at most within 3 scales
        apart = at[step:] - at[:-step]
        near = (context[step:] == context[:-step]) & (apart < 3 * scale)
        if not near.any():
            break
        near &= 2 * apart >= 3 * scale
        first.append(at[:-step][near])
        period.append(apart[near])
        step += 1
    if not first:
        return np.zeros((3, 0), np.int64)
    first, period = np.concatenate(first), np.concatenate(period)
    begin, stop = words[text[first]], words[text[first] + 1]
    after = _agreement(lambda n: hashes(first, first + n) == hashes(first + period, first + period + n), stop - first - period)
    before = _agreement(lambda n: hashes(first - n, first) == hashes(first + period - n, first + period), first - begin)
    out = np.stack([first - before, first + period + after, period])
    return _distinct(out[:, out[1] - out[0] >= 3 * period])


def _selected(hashes: SpanHashes, words: np.ndarray, found: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set: positions whose window, or the one ``scale`` later, has the smallest hash between them."""
    size = len(hashes.total) - 1
    if size < 2 * scale:
        return np.zeros(0, np.int64)
    at = np.arange(size - scale + 1)
    window = hashes(at, at + scale)
    start, end, period = found
    dull = (3 * period <= scale) & (end - start >= scale)
    window[covered(size, start[dull], end[dull] - scale + 1)[:len(window)]] = _NONE
    least, have = window, 1
    while have < scale + 1:
        step = min(have, scale + 1 - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    chosen = (least != _NONE) & ((least == window[:len(least)]) | (least == window[scale:]))
    at = np.flatnonzero(chosen)
    return at[at + 2 * scale <= words[np.searchsorted(words, at, "right")]]


def _agreement(equal, limit: np.ndarray) -> np.ndarray:
    """The largest number up to ``limit`` for which ``equal`` still holds."""
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = equal(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low
