"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs over every labelled row given: tasks sum their n-grams into a
sparse table of (language, bucket) counts, which is added up by Spark.  The
matrix of log-probabilities has one row per bucket and one column per
language; its size depends on these two numbers alone, and it is broadcast.
Texts are scored in batches as a sparse count matrix times the dense one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import slices

UNDETERMINED = "und"
SIZES = (1, 2, 3, 4)  # characters per n-gram
BITS = 16  # buckets: 2**16
_PIECE = 1 << 18  # characters worked on at a time


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray  # log-probability of each language
    table: np.ndarray  # log-probability of each bucket (row) in each language (column)


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of several texts, with the text's number and the n-gram starts for each piece.

    Long texts are cut; the pieces overlap so that no n-gram is lost.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), _PIECE):
            rows.append(row)
            parts.append((text[at:at + _PIECE + max(SIZES) - 1], min(_PIECE, len(text) - at)))
            size += parts[-1][1]
            if size >= _PIECE:
                yield _joined(rows, parts)
                rows, parts, size = [], [], 0
    if parts:
        yield _joined(rows, parts)


def _joined(rows: list[int], parts: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(p for p, _ in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(p) for p, _ in parts])
    starts = np.array([n for _, n in parts])
    return codes, lengths, np.stack([np.array(rows), starts])


def _grams(codes: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the buckets, and how many of them each part has."""
    begin = np.cumsum(lengths) - lengths
    hashed = np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            return
        hashed = (hashed[:size] * np.uint64(0x100000001B3) + codes[n - 1:].astype(np.uint64) + np.uint64(n))
        if n in SIZES:
            count = np.clip(lengths - n + 1, 0, starts)
            inside = np.zeros(size + 1, np.int8)
            some = count > 0
            np.add.at(inside, begin[some], 1)
            np.add.at(inside, (begin + count)[some], -1)
            buckets = (hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)
            yield buckets[np.cumsum(inside[:-1]) > 0], count


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit on every row whose text and language are not null.

    Without such rows the model knows no language and scores all texts as
    undetermined.  ``lang_col`` must hold language names: the model's size is
    their number times 65,536.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for part in (part for batch in batches for part in slices(batch, 0)):
            langs = np.array(part.column(1).to_pylist(), object)
            column = part.column(0)
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                texts[lang] = texts.get(lang, 0) + len(own)
                sums = total.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for codes, lengths, (_, starts) in _pieces(column.take(pa.array(own)).to_pylist()):
                    for buckets, _ in _grams(codes, lengths, starts):
                        sums += np.bincount(buckets, minlength=1 << BITS)
        for lang, sums in total.items():
            at = np.flatnonzero(sums)
            yield pa.record_batch([pa.array([lang] * (len(at) + 1)), pa.array(np.append(at, -1)),
                                   pa.array(np.append(sums[at], texts[lang]))], names=["lang", "bucket", "n"])

    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    column = rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    bucket, n = rows["bucket"].to_numpy(int), rows["n"].to_numpy(float)
    counts, texts = np.full((1 << BITS, len(languages)), smoothing), np.zeros(len(languages))
    gram = bucket >= 0
    counts[bucket[gram], column[gram]] += n[gram]
    texts[column[~gram]] = n[~gram]
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)),
                         np.log(counts / counts.sum(0)).astype(np.float32))


def score(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Log-probability of each text (row) together with each language (column)."""
    out = np.tile(model.prior, (len(texts), 1))
    for codes, lengths, (rows, starts) in _pieces(texts):
        for buckets, count in _grams(codes, lengths, starts):
            some = np.flatnonzero(count)
            if len(some):
                first = (np.cumsum(count) - count)[some]
                for lang in range(len(model.languages)):
                    np.add.at(out[:, lang], rows[some],
                              np.add.reduceat(model.table[:, lang][buckets], first, dtype=np.float64))
    return out


def prediction(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a column of texts; see :func:`identify`."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def told(texts: pa.Array, letters: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        best, posterior = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        known = letters.to_numpy(zero_copy_only=False).astype(bool)
        at = 0
        for part in slices(pa.record_batch([texts], names=["text"]), 0) if len(model.languages) else ():
            own = np.flatnonzero(known[at:at + len(part)])
            if len(own):
                logs = score(model, part.column(0).take(pa.array(own)).to_pylist())
                best[at + own] = logs.argmax(1)
                posterior[at + own] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            at += len(part)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(posterior)], ["lang_pred", "score"])

    return told(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row.

    ``score`` is the posterior probability of the predicted language.  A text
    that is null or has no letter is ``und`` with score 0; of equally likely
    languages the alphabetically first is taken.
    """
    said = prediction(docs.sparkSession, model, F.col(text_col))
    return docs.select(F.col(id_col), said.alias("said")).select(id_col, "said.*")
