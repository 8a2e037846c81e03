"""Exact BM25 top-k search over sharded inverted indexes with block-max pruning.

A shard's index lists, for each term, the documents that hold it and their
impact, in blocks of neighbouring documents, and the largest impact of each
block.  Terms that many documents have are added to all scores first, for many
queries at once.  A query then reads its other terms from the one that can add
most to a score down to a pivot, from where the rest together can't lift a new
document to the k-th best score so far.  The rest is read only in blocks whose
maxima let a document found before get there.

Inverse document frequencies and the average length are counted over the whole
corpus, so scores of different shards compare.  A task keeps some queries and
indexes one group of documents, shard by shard; what one shard has given is the
threshold for the next.  Queries are thus sent once per group, and there are no
more groups for a larger corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm import exchange
from ledgerflow.llm.textarrays import LOWER, byte_values, distinct, release_memory, runs, span_hash, text_bytes, word_spans

BLOCK = 64  # documents per block
K1, B = 1.2, 0.75
_HASHED_ROWS = 500
_TEXT_BITS = 9  # for the numbers below _HASHED_ROWS
_QUERIES = 256  # that are multiplied with a shard's common terms at once


def _terms(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct lower-cased word of each text, and the words per text.

    Texts are hashed some at a time, as hashing takes many times their size.
    """
    parts = [_terms_of(column.slice(at, _HASHED_ROWS)) for at in range(0, max(len(column), 1), _HASHED_ROWS)]
    text = np.concatenate([part[0] + i * _HASHED_ROWS for i, part in enumerate(parts)])
    return text, *(np.concatenate([part[i] for part in parts]) for i in (1, 2, 3))


def _terms_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(column)
    starts, ends, words = word_spans(data, bounds)
    hashes = span_hash(byte_values(LOWER[data]), starts, ends)
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    # one sort by the text's number and the hash's upper bits
    order = np.argsort(text.astype(np.uint64) << np.uint64(64 - _TEXT_BITS) | hashes >> np.uint64(_TEXT_BITS))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero((np.diff(hashes, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    return text[new].astype(np.int32), hashes[new], np.diff(np.append(new, len(order))).astype(np.int32), np.diff(words)


def _counts(texts: DataFrame, buckets: int) -> tuple[DataFrame, int, float]:
    """Documents per term, packed by bucket; the number of documents and their average length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = length = 0
        for batch in batches:
            _, hashes, _, lengths = _terms(batch.column(0))
            rows, length = rows + len(lengths), length + int(lengths.sum())
            hashes, n = np.unique(hashes, return_counts=True)
            table = exchange.requests(0, hashes, n, buckets).combine_chunks()
            yield from table.to_batches()
        yield from pa.table({"home": pa.array([0], pa.int32()), "bucket": pa.array([-1], pa.int32()),
                             "hashes": pa.array([exchange.pack(np.array([rows], np.uint64))]),
                             "firsts": pa.array([np.array([length]).tobytes()])}).to_batches()

    def total(table: pa.Table) -> pa.Table:
        key, n = exchange.hashes_of(table), exchange.numbers_of(table, "firsts")
        if table["bucket"][0].as_py() < 0:
            key, n = key.sum(keepdims=True), n.sum(keepdims=True)
        else:
            order = np.argsort(key)
            begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
            key, n = key[order[begin]], np.add.reduceat(n[order], begin)
        return pa.table({"home": pa.array([0], pa.int32()), "bucket": table["bucket"].slice(0, 1),
                         "hashes": pa.array([exchange.pack(key)]), "firsts": pa.array([n.tobytes()])})

    counts = exchange.stored(texts.mapInArrow(count, exchange.REQUEST).groupBy("bucket")
                             .applyInArrow(total, exchange.REQUEST), "term-counts")
    whole = counts.where("bucket < 0").first()
    rows = int(exchange.unpack(whole["hashes"])[0]) if whole else 0
    length = int(np.frombuffer(whole["firsts"], np.int64)[0]) if whole else 0
    return counts.where("bucket >= 0"), rows, length / max(rows, 1)


def _weighted(queries: DataFrame, counts: DataFrame, rows: int, buckets: int) -> DataFrame:
    """``query``, its terms' hashes and their weights: count in the query times idf.

    Terms that no document has are left out.
    """
    parts = exchange.homes(queries, "query", "text").groupBy("home")

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return exchange.requests(key[0].as_py(), distinct(_terms(table["text"])[1]), None, buckets)

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, n = exchange.hashes_of(counted), exchange.numbers_of(counted, "firsts")
        out = []
        for home, hashes in zip(asked["home"].to_pylist(), asked["hashes"].to_pylist()):
            hashes = exchange.unpack(hashes)
            hashes = hashes[exchange.isin(hashes, known)]
            out.append((home, exchange.pack(hashes), n[np.searchsorted(known, hashes)].tobytes()))
        return pa.table({"home": pa.array([r[0] for r in out], pa.int32()),
                         "hashes": pa.array([r[1] for r in out], pa.binary()),
                         "firsts": pa.array([r[2] for r in out], pa.binary())})

    def weigh(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, n = exchange.hashes_of(answers), exchange.numbers_of(answers, "firsts")
        order = np.argsort(known)
        known, n = np.append(known[order], ~np.uint64(0)), np.append(n[order], 0)
        text, hashes, count, lengths = _terms(table["text"])
        at = np.searchsorted(known, hashes)
        hit = known[at] == hashes
        text, hashes, found = text[hit], hashes[hit], n[at[hit]]
        weight = count[hit] * np.log(1 + (rows - found + 0.5) / (found + 0.5))
        cut = np.searchsorted(text, np.arange(len(lengths) + 1))
        pack = lambda a: pa.array([a[s:e].tobytes() for s, e in zip(cut[:-1], cut[1:])], pa.binary())
        return pa.table({"query": table["doc"], "terms": pack(hashes), "weights": pack(weight)})

    answers = (parts.applyInArrow(ask, exchange.REQUEST).groupBy("bucket").cogroup(counts.groupBy("bucket"))
               .applyInArrow(answer, "home int, hashes binary, firsts binary"))
    return parts.cogroup(answers.groupBy("home")).applyInArrow(weigh, "query long, terms binary, weights binary")


class Shard:
    """The inverted index of some documents."""

    def __init__(self, docs: np.ndarray, texts: pa.Array, average: float):
        self.docs = docs
        text, hashes, count, lengths = _terms(texts)
        by_term = np.argsort(hashes, kind="stable")
        self.row, hashes, count = text[by_term], hashes[by_term], count[by_term]
        del text, by_term
        self.impact = count * (K1 + 1) / (count + (K1 * (1 - B + B * lengths / max(average, 1e-9)))[self.row])
        del count
        block = self.row // BLOCK
        new_term = np.diff(hashes, prepend=~hashes[:1]) != 0
        self.begin = np.flatnonzero(new_term | (np.diff(block, prepend=-1) != 0))  # of each term's part of a block
        self.size = np.diff(np.append(self.begin, len(hashes)))
        self.most = np.maximum.reduceat(self.impact, self.begin) if len(hashes) else self.impact
        self.terms = hashes[new_term]
        self.start = np.append(np.flatnonzero(new_term), len(hashes))  # of each term's documents
        self.top = np.maximum.reduceat(self.impact, self.start[:-1]) if len(hashes) else self.impact
        self.blocks = -(-len(docs) // BLOCK)
        self.part_key = (np.cumsum(new_term)[self.begin] - 1) * self.blocks + block[self.begin]  # ascending
        # impacts on all documents, of terms that a sixteenth of them have
        common = np.flatnonzero(np.diff(self.start) * 16 >= len(docs)) if len(hashes) else np.zeros(0, np.int64)
        self.common_row = np.full(len(self.terms), -1)
        self.common_row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(docs)))
        own = runs(self.start[common], np.diff(self.start)[common])
        self.common[np.repeat(np.arange(len(common)), np.diff(self.start)[common]), self.row[own]] = self.impact[own]

    def search(self, scores: np.ndarray, term: np.ndarray, weight: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all documents that score ``least`` or more, above 0, and their scores.

        ``scores`` holds what the common terms add to each document; ``term``
        are the places of the others in ``terms``.
        """
        gain = self.top[term] * weight
        order = np.argsort(-gain)
        term, weight = term[order], weight[order]
        rest = np.append(np.cumsum(gain[order][::-1])[::-1], 0.0)  # what the terms from here on can add
        # the pivot: documents without any term before it are out
        read, done = min(int(np.searchsorted(-rest, scores.max() - least, side="right")), len(term)), 0
        while True:
            size = self.start[term[done:read] + 1] - self.start[term[done:read]]
            posting = runs(self.start[term[done:read]], size)
            scores += np.bincount(self.row[posting], self.impact[posting] * np.repeat(weight[done:read], size), len(scores))
            able = np.flatnonzero(scores + rest[read] >= max(least, 1e-300))
            if read == len(term) or not len(able):
                return able, scores[able]
            if len(able) * 8 < self.blocks:
                able = self._finish(scores, able, least, term[read:], weight[read:])
                return able, scores[able]
            done, read = read, min(len(term), read + max(16, (len(term) - read) // 2))

    def _finish(self, scores: np.ndarray, able: np.ndarray, least: float, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Add the remaining terms to the documents that can still reach ``least``; returns these.

        Only their blocks are looked up, and only those opened whose maxima
        let one of their documents get there.
        """
        blocks, own = np.unique(able // BLOCK, return_inverse=True)
        key = (term[:, None] * self.blocks + blocks).ravel()
        part = np.minimum(np.searchsorted(self.part_key, key), len(self.part_key) - 1)
        found = np.flatnonzero(self.part_key[part] == key)
        part, block, w = part[found], found % len(blocks), weight[found // len(blocks)]
        bound = np.bincount(block, self.most[part] * w, len(blocks))
        reach = scores[able] + bound[own] >= least
        open_ = np.zeros(len(blocks), bool)
        open_[own[reach]] = True
        part, w = part[open_[block]], w[open_[block]]
        posting = runs(self.begin[part], self.size[part])
        np.add.at(scores, self.row[posting], self.impact[posting] * np.repeat(w, self.size[part]))
        return able[reach]


class Wanted:
    """Some queries, and the ``k`` best documents found for each so far.

    What is found in one shard is the threshold for the next, so the more
    documents have passed, the less of each query has to be read.
    """

    def __init__(self, queries: pa.Table, k: int):
        self.ids = queries["id"].to_numpy()
        hashes = np.frombuffer(b"".join(queries["terms"].to_pylist()), np.uint64)
        self.weight = np.frombuffer(b"".join(queries["weights"].to_pylist()), np.float64)
        self.bounds = np.cumsum([0, *(pc.binary_length(queries["terms"]).to_numpy() // 8)])
        self.terms = distinct(hashes)
        self.term = np.searchsorted(self.terms, hashes).astype(np.int32)
        self.docs = np.full((len(self.ids), k), np.iinfo(np.int64).max)
        self.scores = np.zeros((len(self.ids), k))

    def compare(self, shard: Shard) -> None:
        """Keep the best of the documents found so far and those of ``shard``; ties go to smaller ids."""
        if not len(shard.terms) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(shard.terms, self.terms), len(shard.terms) - 1)
        at[shard.terms[at] != self.terms] = -1
        for first in range(0, len(self.ids), _QUERIES):
            bounds = self.bounds[first:first + _QUERIES + 1]
            term, weight = at[self.term[bounds[0]:bounds[-1]]], self.weight[bounds[0]:bounds[-1]]
            common = np.where(term >= 0, shard.common_row[term], -1)
            dense, query = np.flatnonzero(common >= 0), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            weights = np.zeros((len(bounds) - 1, len(shard.common)))
            weights[query[dense], common[dense]] = weight[dense]
            scores = weights @ shard.common
            rare = np.flatnonzero((term >= 0) & (common < 0))
            cut = np.searchsorted(rare, bounds - bounds[0]).tolist()
            term, weight = term[rare], weight[rare]
            for i, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
                least = max(self.scores[first + i, -1] * (1 - 1e-9) - 1e-9, 0.0)
                self._keep(first + i, shard.docs, *shard.search(scores[i], term[a:b], weight[a:b], least))

    def _keep(self, query: int, docs: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        k = self.docs.shape[1]
        if len(rows) > 8 * k:
            some = scores >= np.partition(scores, -k)[-k] * (1 - 1e-9) - 1e-9
            rows, scores = rows[some], scores[some]
        if len(rows):
            docs, scores = np.append(self.docs[query], docs[rows]), np.append(self.scores[query], scores)
            best = np.lexsort((docs, -np.round(scores, 9)))[:k]
            self.docs[query], self.scores[query] = docs[best], scores[best]

    def found(self) -> pa.RecordBatch:
        """All that was found; a null id stays null."""
        query, rank = np.nonzero(self.scores)
        docs = self.docs[query, rank]
        return pa.record_batch([pa.array(self.ids[query]), pa.array(docs, mask=docs == -2**63), pa.array(self.scores[query, rank])],
                               names=["query_id", "doc", "score"])


def _shards(parts: Iterator[pa.Table], words: int) -> Iterator[pa.Table]:
    """The same documents in tables of about ``words`` words."""
    own, seen, shard = [], 0, 0
    for part in parts:
        ends = seen + np.cumsum(np.diff(word_spans(*text_bytes(part["text"]))[2]))
        number = np.concatenate([[seen], ends[:-1]]) // words
        seen = int(ends[-1])
        cut = np.flatnonzero(np.diff(number, prepend=shard))
        for a, b in zip([0, *cut], [*cut, len(part)]):
            if number[min(a, len(part) - 1)] != shard and own:
                whole, own = pa.concat_tables(own), []
                yield whole
                del whole
            shard = number[min(a, len(part) - 1)]
            own.append(part.slice(a, b - a))
    if own:
        yield pa.concat_tables(own)


def _grid(words: int, size: int, tasks: int, shard_words: int, query_bytes: int) -> tuple[int, int]:
    """Into how many groups documents are dealt, and into how many blocks queries of ``size`` bytes.

    Each query goes to all groups and each document to all blocks, so there are
    only as many groups as ``tasks`` keep busy, however many shards each has.
    """
    return max(1, min(tasks, -(-words // shard_words))), max(1, -(-size // query_bytes))


def top_k(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 10,
          shard_words: int = 3_000_000, query_bytes: int = 256 << 20) -> DataFrame:
    """``query_id``, ``rank``, ``id_col`` and ``score`` of each query's ``k`` best documents.

    ``queries`` has the same two columns; repeated and null query ids are
    dropped.  Only documents that share a word with the query are found, so
    empty texts neither find anything nor are found.  Ties go to the smaller
    id, and documents without an id come first among equals.

    A task holds up to about ``query_bytes`` of queries and one shard.
    """
    spark = docs.sparkSession
    buckets = exchange.bucket_count(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = (queries.select(F.col(id_col).cast("long").alias("query"), F.col(text_col).alias("text"))
             .where("query is not null").dropDuplicates(["query"]))
    counts, rows, average = _counts(texts.select("text"), buckets)
    weighted = exchange.stored(_weighted(asked, counts, rows, buckets), "search-queries")
    size = weighted.agg(F.sum(F.length("terms") + F.length("weights"))).first()[0] or 0

    # a task for each group of documents and block of queries
    groups, blocks = _grid(int(rows * average), size, 2 * spark.sparkContext.defaultParallelism, shard_words, query_bytes)
    group, block = F.pmod(F.xxhash64("doc", "text"), F.lit(groups)), F.pmod(F.xxhash64("query"), F.lit(blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("binary")
    passing = texts.select(group.alias("group"), each(blocks).alias("block"), F.lit(1).alias("kind"), F.col("doc").alias("id"), "text",
                           none.alias("terms"), none.alias("weights"))
    wanted = weighted.select(each(groups).alias("group"), block.alias("block"), F.lit(0).alias("kind"), F.col("query").alias("id"),
                             F.lit(None).cast("string").alias("text"), "terms", "weights")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the queries, which come first, then let all documents pass."""
        asked, first = [], None
        for batch in batches:
            n = int(np.searchsorted(batch["kind"].to_numpy(), 1))
            asked.append(pa.Table.from_batches([batch.slice(0, n)]))
            if n < len(batch):
                first = batch.slice(n)
                break
        if first is None or not sum(map(len, asked)):
            return
        best = Wanted(pa.concat_tables(asked), k)
        asked.clear()
        parts = (pa.Table.from_batches([b]).select(["id", "text"]).rename_columns(["doc", "text"]) for b in chain([first], batches))
        for table in _shards(parts, shard_words):
            release_memory()  # of the shard before
            best.compare(Shard(exchange.doc_order(table), table["text"].combine_chunks(), average))
        yield best.found()

    found = (passing.unionByName(wanted).repartitionById(groups * blocks, (F.col("group") * blocks + F.col("block")).cast("int"))
             .sortWithinPartitions("kind").mapInArrow(find, "query_id long, doc long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("doc").alias(id_col), "score"))
