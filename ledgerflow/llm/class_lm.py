"""Text scores from a class-based bigram model (Brown clustering).

A word's probability is that of its class after the previous word's class,
times its share of the class.  Classes are found by exchange clustering: each
word in turn moves to the class that raises the training text's likelihood
most.  The most frequent words start, in several rounds; then every other word
moves to its best class, judged by the classes before and after it.  The end
of a text has a class of its own.

Word counts cover the whole training text.  Only tables whose size is set by
the number of starting words and classes are sent to every task; the counts
and classes of all other words are looked up by exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import exchange
from ledgerflow.llm.textarrays import LOWER, byte_values, distinct, runs, span_hash, text_bytes, word_spans

END, OTHER = 0, 1  # symbols, and classes, of the end of a text and of words that have no class yet
_END_HASH = np.uint64(1)
_BLOCKS = 64
COUNTS = "bucket int, hashes binary, counts binary"
WORDS = COUNTS + ", classes binary"


class ClassModel(NamedTuple):
    tokens: int  # in the training text, ends included
    types: int
    hashes: np.ndarray  # the most frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray  # of the end, of words without a class, and of each of these
    log_next: np.ndarray  # log10 probability of a class (column) after another (row); the last of each is for unseen words
    log_share: np.ndarray  # log10 of what a class's counts, plus one each, add up to


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, each text followed by an end, and tokens per text."""
    data, bounds = text_bytes(column)
    starts, ends, words = word_spans(data, bounds)
    count = np.diff(words)
    out = np.full(len(starts) + len(count), _END_HASH)
    begin = words[:-1] + np.arange(len(count))
    out[runs(begin, count)] = span_hash(byte_values(LOWER[data]), starts, ends)
    return out, count + 1


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    return key[order[begin]], np.add.reduceat(count[order], begin) if len(begin) else count


def _gather(batches: Iterator[pa.RecordBatch], keys_of, buckets: int, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of 64-bit keys, summed within the task and packed by bucket."""
    keys, counts, size = [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        key, count = _summed(keys, counts)
        rows = exchange.requests(0, key, count, buckets).drop(["home"]).rename_columns(["bucket", "hashes", "counts"])
        yield from rows.combine_chunks().to_batches()

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            key, count = np.unique(keys_of(batch.slice(at, 1000).column(0)), return_counts=True)
            keys.append(key), counts.append(count)
            size += len(key)
            if size > most:
                key, count = _summed(keys, counts)
                keys, counts, size = [key], [count], len(key)
                if 2 * size > most:
                    yield from flush()
                    keys, counts, size = [], [], 0
    if size:
        yield from flush()


def _total(table: pa.Table) -> pa.Table:
    """One row with the summed counts of a bucket."""
    key, count = _summed([exchange.hashes_of(table)], [exchange.numbers_of(table, "counts")])
    return pa.table({"bucket": table["bucket"].slice(0, 1), "hashes": pa.array([exchange.pack(key)], pa.binary()),
                     "counts": pa.array([count.tobytes()], pa.binary())})


def _octave(counts: np.ndarray) -> np.ndarray:
    """Eight steps to each doubling of the count."""
    return (8 * np.log2(counts)).astype(np.int64)


def _frequent(words: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Tokens, and the hashes and counts of the ``most`` most frequent words, the end not among them.

    Words are taken by steps of frequency; of the last step, which may hold
    any number of words, those with the smallest hashes are looked at.
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            step, at = np.unique(_octave(count), return_inverse=True)
            yield pa.record_batch([pa.array(step), pa.array(np.bincount(at, minlength=len(step)).astype(np.int64)),
                                   pa.array(np.bincount(at, count, len(step)).astype(np.int64))], names=["step", "types", "tokens"])

    rows = (words.select("counts").mapInArrow(steps, "step long, types long, tokens long")
            .groupBy("step").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).toPandas()
            .sort_values("step", ascending=False))
    before = rows["types"].cumsum() - rows["types"]
    last = rows[before <= most].tail(1)  # one of them may be the end
    least = int(last["step"].sum())
    share = min(1.0, (2 * (most - before[last.index].sum()) + 50) / max(last["types"].sum(), 1))
    below = np.uint64(int(share * (2**64 - 2**12)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.concatenate([exchange.unpack(x) for x in batch.column(0).to_pylist()]).view(np.int64)
            count = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
            step = _octave(count)
            often = ((step > least) | (step == least) & (key.view(np.uint64) <= below)) & (key != _END_HASH.view(np.int64))
            yield pa.record_batch([pa.array(key[often]), pa.array(count[often])], names=["key", "n"])

    top = words.select("hashes", "counts").mapInArrow(pick, "key long, n long").toPandas()
    key, count = top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    top = np.lexsort([key, -count])[:most]
    order = top[np.argsort(key[top])]
    return int(rows["tokens"].sum()), key[order], count[order]


def _symbols(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """END, OTHER, or 2 + the place in ``known``."""
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    return np.where(hashes == _END_HASH, END, np.where(found, at + 2, OTHER))


def _word_pairs(texts: DataFrame, known: np.ndarray, buckets: int) -> DataFrame:
    """One row per block of symbols: every pair with one of them, and its count."""
    size = len(known) + 2
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys(column: pa.Array) -> np.ndarray:
            symbol = _symbols(tokens(column)[0], shared.value)
            # the first token follows an end; high bits spread the pairs over the buckets
            pair = np.append(END, symbol[:-1]) * size + symbol
            return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return _gather(batches, keys, buckets)

    def by_block(table: pa.Table) -> pa.Table:
        key, count = _summed([exchange.hashes_of(table)], [exchange.numbers_of(table, "counts")])
        pair = (key * np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))).astype(np.int64)
        rows = []
        for side in (pair // size, pair % size):
            for block in np.unique(side % _BLOCKS):
                own = side % _BLOCKS == block
                rows.append((int(block), pair[own].tobytes(), count[own].tobytes()))
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary()),
                         "counts": pa.array([r[2] for r in rows], pa.binary())})

    def whole(table: pa.Table) -> pa.Table:
        """A pair of two words of the block came twice; both are the same."""
        pair, at = np.unique(exchange.numbers_of(table, "hashes"), return_index=True)
        count = exchange.numbers_of(table, "counts")[at]
        return pa.table({"bucket": table["bucket"].slice(0, 1), "hashes": pa.array([pair.tobytes()], pa.binary()),
                         "counts": pa.array([count.tobytes()], pa.binary())})

    return exchange.stored(
        texts.mapInArrow(pairs, COUNTS).groupBy("bucket").applyInArrow(by_block, COUNTS)
        .groupBy("bucket").applyInArrow(whole, COUNTS), "word-pairs")


def _table(rows: DataFrame, size: int) -> np.ndarray:
    """The sums of ``n`` by place."""
    rows = rows.groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def _class_pairs(blocks: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class follows each other one."""
    size = len(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_classes**2, np.int64)
        for batch in batches:
            for block, pairs, counts in zip(*(c.to_pylist() for c in batch.columns)):
                pair, n = np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int64)
                own = pair // size % _BLOCKS == block  # each pair once, with its first word
                at = classes[pair[own] // size] * n_classes + classes[pair[own] % size]
                total += np.bincount(at, n[own], n_classes**2).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "n"])

    return _table(blocks.mapInArrow(count, "at long, n long"), n_classes**2).reshape(n_classes, n_classes)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(pairs: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, twice: float) -> int:
    """The class to which a word adds most log-likelihood.

    ``pairs`` and ``sizes`` count the training text without the word;
    ``left`` and ``right`` the classes before and after it, ``twice`` the word
    followed by itself.
    """
    now = _x_log_x(pairs)
    after = _x_log_x(pairs + right) - now
    before = _x_log_x(pairs + left[:, None]) - now
    own = np.arange(len(sizes))
    corner = _x_log_x(pairs[own, own] + left + right + twice) - now[own, own] - after[own, own] - before[own, own]
    total = left.sum() + twice
    gain = after.sum(1) + before.sum(0) + corner - 2 * (_x_log_x(sizes + total) - _x_log_x(sizes))
    gain[[END, OTHER]] = -np.inf
    return int(gain.argmax())


def _exchanged(blocks: DataFrame, classes: np.ndarray, pairs: np.ndarray, turn: int) -> np.ndarray:
    """Classes after half of the words have moved to their best one.

    Tasks move the words of a block one after another, each against the other
    blocks' classes of the last round.
    """
    size, n_classes = len(classes), len(pairs)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                pair, n = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)
                first, second = pair // size, pair % size
                now, table = classes.copy(), pairs.astype(float)
                by_second = np.argsort(second, kind="stable")
                words = np.arange(block, size, _BLOCKS)
                words = words[(words > OTHER) & (words // _BLOCKS % 2 == turn % 2)]
                for word in words:
                    a, b = np.searchsorted(first, [word, word + 1])
                    c, d = np.searchsorted(second, [word, word + 1], sorter=by_second)
                    follow, lead = np.arange(a, b), by_second[c:d]
                    twice = float(n[follow[second[follow] == word]].sum())
                    follow, lead = follow[second[follow] != word], lead[first[lead] != word]
                    right = np.bincount(now[second[follow]], n[follow], n_classes)
                    left = np.bincount(now[first[lead]], n[lead], n_classes)
                    old = now[word]
                    table[old] -= right
                    table[:, old] -= left
                    table[old, old] -= twice
                    new = best_class(np.maximum(table, 0), np.maximum(table.sum(1), 0), left, right, twice)
                    table[new] += right
                    table[:, new] += left
                    table[new, new] += twice
                    now[word] = new
                yield pa.record_batch([pa.array(words), pa.array(now[words])], names=["word", "class"])

    rows = blocks.mapInArrow(move, "word long, class long").toPandas()
    out = classes.copy()
    out[rows["word"].to_numpy(np.int64)] = rows["class"].to_numpy(np.int64)
    return out


def _other_pairs(texts: DataFrame, known: np.ndarray, classes: np.ndarray, n_classes: int, most: int = 2_000_000) -> DataFrame:
    """One row per ``most`` tokens: the words outside ``known``, and every pair with one of them.

    In a pair, a number below ``n_classes`` is the class of a known word, and
    any other one, less ``n_classes``, a place in the row's ``hashes``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((known, classes))

    def row(hashes: np.ndarray, home: int) -> pa.RecordBatch:
        symbol = _symbols(hashes, shared.value[0])
        kind, other = shared.value[1][symbol], symbol == OTHER
        words, at = np.unique(hashes[other], return_inverse=True)
        kind[other] = n_classes + at
        before = np.append(END, kind[:-1])
        own = np.maximum(before, kind) >= n_classes
        pair, count = np.unique(before[own] * (n_classes + len(words)) + kind[own], return_counts=True)
        return pa.record_batch([pa.array([home]), pa.array([exchange.pack(words)], pa.binary()),
                                pa.array([exchange.pack(pair.astype(np.uint64))], pa.binary()),
                                pa.array([count.astype(np.int32).tobytes()], pa.binary())], names=["home", "hashes", "pairs", "counts"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, home = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                parts.append(tokens(batch.slice(at, 1000).column(0))[0])
                size += len(parts[-1])
                if size > most:
                    yield row(np.concatenate(parts), home)
                    parts, size, home = [], 0, home + 1
        if size:
            yield row(np.concatenate(parts), home)

    return exchange.stored(texts.mapInArrow(pairs, "home long, hashes binary, pairs binary, counts binary"), "other-pairs")


def best_classes(pairs: np.ndarray, left: np.ndarray, right: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """:func:`best_class` of many words (rows), each on its own, among the classes that have words."""
    def added(table: np.ndarray, beside: np.ndarray) -> np.ndarray:
        """What each class (column) gains from a word's neighbours; equal counts of a class are worked out once."""
        out = np.zeros(beside.shape)
        word, kind = np.nonzero(beside)
        if len(word):
            cases, case = np.unique(beside[word, kind].astype(np.int64) * len(table) + kind, return_inverse=True)
            count, beside_class = np.divmod(cases, len(table))
            gain = _x_log_x(table[beside_class] + count[:, None]) - _x_log_x(table[beside_class])
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[begin]] = np.add.reduceat(gain[case], begin)
        return out

    sizes, own = pairs.sum(1), np.diag(pairs)
    corner = (_x_log_x(own + left + right + twice[:, None]) + _x_log_x(own) - _x_log_x(own + left) - _x_log_x(own + right))
    total = (left.sum(1) + twice)[:, None]
    gain = added(pairs, left) + added(pairs.T, right) + corner - 2 * (_x_log_x(sizes + total) - _x_log_x(sizes))
    gain[:, sizes == 0] = -np.inf
    gain[:, [END, OTHER]] = -np.inf
    return gain.argmax(1)


def _classified(words: DataFrame, others: DataFrame, known: np.ndarray, classes: np.ndarray, pairs: np.ndarray,
                buckets: int) -> DataFrame:
    """``words`` with every word's class.

    Words outside ``known`` move at once, each to its best class beside the
    known words' classes; neighbours that move too count as one class.
    """
    n_classes = len(pairs)
    itself = n_classes  # stands for the class before a word that follows itself
    bits = np.uint64((2 * n_classes + 1).bit_length())  # the lowest bits of a hash make room for a side and a class
    shared = words.sparkSession.sparkContext.broadcast((known, classes))

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, pair, count in zip(*(c.to_pylist() for c in batch.columns)):
                hashes, pair, count = exchange.unpack(hashes), exchange.unpack(pair).astype(np.int64), np.frombuffer(count, np.int32)
                sides = np.divmod(pair, n_classes + len(hashes))
                keys, counts = [], []
                for side, (word, near) in enumerate([sides[::-1], sides]):
                    own = (word >= n_classes) & ((word != near) | (side == 0))
                    kind = np.where(near < n_classes, near, np.where(near == word, itself, OTHER))[own]
                    keys.append(hashes[word[own] - n_classes] >> bits << bits | (2 * kind + side).astype(np.uint64))
                    counts.append(count[own].astype(np.int64))
                key, count = _summed(keys, counts)
                rows = exchange.requests(0, key, count, buckets).drop(["home"]).rename_columns(["bucket", "hashes", "counts"])
                yield from rows.combine_chunks().to_batches()

    def move(counted: pa.Table, found: pa.Table) -> pa.Table:
        hashes = exchange.hashes_of(counted)
        kinds = shared.value[1][_symbols(hashes, shared.value[0])]
        key, count = _summed([exchange.hashes_of(found)], [exchange.numbers_of(found, "counts")])
        moving = np.flatnonzero((kinds == OTHER) & (hashes != _END_HASH))
        word = np.searchsorted(hashes[moving] >> bits, key >> bits)
        code = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        for at in range(0, len(moving), 2048):
            a, b = np.searchsorted(word, [at, at + 2048])
            size = min(2048, len(moving) - at)
            near = np.bincount(((word[a:b] - at) * 2 + code[a:b] % 2) * (n_classes + 1) + code[a:b] // 2, count[a:b],
                               size * 2 * (n_classes + 1)).reshape(size, 2, n_classes + 1)
            kinds[moving[at:at + size]] = best_classes(pairs, near[:, 0, :-1], near[:, 1, :-1], near[:, 0, itself])
        return counted.append_column("classes", pa.array([kinds.astype(np.int16).tobytes()], pa.binary()))

    return exchange.stored(words.groupBy("bucket").cogroup(
        others.select("hashes", "pairs", "counts").mapInArrow(beside, COUNTS).groupBy("bucket")).applyInArrow(move, WORDS), "word-classes")


def _other_class_pairs(words: DataFrame, others: DataFrame, n_classes: int, buckets: int) -> np.ndarray:
    """How often each class follows each other one in the pairs of ``others``."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                rows = exchange.requests(0, exchange.unpack(hashes), None, buckets).select(["bucket", "hashes"])
                yield from rows.add_column(0, "home", pa.array(np.full(len(rows), home))).combine_chunks().to_batches()

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, kinds = exchange.hashes_of(counted), exchange.numbers_of(counted, "classes", np.int16)
        found = [kinds[np.searchsorted(known, exchange.unpack(h))].tobytes() for h in asked["hashes"].to_pylist()]
        return asked.select(["home", "bucket"]).append_column("classes", pa.array(found, pa.binary()))

    def count(own: pa.Table, answers: pa.Table) -> pa.Table:
        # buckets are ranges of hashes, so in their order the classes are in that of the hashes
        kinds = np.append(np.arange(n_classes), exchange.numbers_of(answers.sort_by("bucket"), "classes", np.int16)).astype(np.int64)
        first, second = np.divmod(exchange.unpack(own["pairs"][0].as_py()).astype(np.int64), len(kinds))
        total = np.bincount(kinds[first] * n_classes + kinds[second], exchange.numbers_of(own, "counts", np.int32), n_classes**2).astype(np.int64)
        at = np.flatnonzero(total)
        return pa.table({"at": pa.array(at), "n": pa.array(total[at])})

    answers = (others.select("home", "hashes").mapInArrow(ask, "home long, bucket int, hashes binary").groupBy("bucket")
               .cogroup(words.groupBy("bucket")).applyInArrow(answer, "home long, bucket int, classes binary"))
    return _table(others.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(count, "at long, n long"), n_classes**2).reshape(n_classes, -1)


def _class_types(words: DataFrame, n_classes: int) -> np.ndarray:
    """How many different words each class has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int16), minlength=n_classes)
            yield pa.record_batch([pa.array(np.arange(n_classes)), pa.array(total.astype(np.int64))], names=["at", "n"])

    return _table(words.select("classes").mapInArrow(count, "at long, n long"), n_classes)


def _fitted(tokens_: int, types: np.ndarray, hashes: np.ndarray, counts: np.ndarray, classes: np.ndarray,
            pairs: np.ndarray, weight: float) -> ClassModel:
    """Probabilities that add up to one, smoothed towards the add-one unigram model.

    A class's add-one mass replaces its plain share of the tokens; what
    follows a class is drawn towards these masses by ``weight`` tokens.  All
    unseen words together have the mass of one word seen zero times.
    """
    n_classes = len(pairs)
    plain = pairs.sum(0).astype(float)
    share, types = plain + types, int(types.sum())
    mass = share / (tokens_ + types + 1)
    unseen = 1 / (tokens_ + types + 1)
    adjusted = pairs * (mass / np.maximum(plain / max(tokens_, 1), 1e-300))
    after = (adjusted * (1 - unseen) + weight * mass) / (adjusted.sum(1, keepdims=True) + weight)
    table = np.full((n_classes + 1, n_classes + 1), unseen)
    table[:-1, :-1], table[-1, :-1] = after, mass
    with np.errstate(divide="ignore"):
        return ClassModel(tokens_, types, hashes, counts, classes, np.log10(table), np.log10(np.append(share, 1.0)))


def train(texts: DataFrame, text_col: str = "text", clustered_words: int = 4096, n_classes: int = 64,
          rounds: int = 8, weight: float = 50.0) -> tuple[ClassModel, DataFrame]:
    """The model, and the table of all words' counts and classes that scoring looks up.

    Null texts count as empty ones.  All words get a class; the
    ``clustered_words`` most frequent ones are the start, and only they are
    held by the model.
    """
    buckets = exchange.bucket_count(texts.sparkSession)
    texts = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gather(batches, lambda column: tokens(column)[0], buckets)

    words = exchange.stored(texts.mapInArrow(count, COUNTS).groupBy("bucket").applyInArrow(_total, COUNTS), "word-counts")
    n_tokens, hashes, counts = _frequent(words, clustered_words)
    blocks = _word_pairs(texts, hashes, buckets)
    classes = np.append([END, OTHER], 2 + np.argsort(np.argsort(-counts, kind="stable")) % n_classes)
    pairs = _class_pairs(blocks, classes, n_classes + 2)
    for turn in range(rounds):
        classes = _exchanged(blocks, classes, pairs, turn)
        pairs = _class_pairs(blocks, classes, n_classes + 2)
    others = _other_pairs(texts, hashes, classes, n_classes + 2)
    words = _classified(words, others, hashes, classes, pairs, buckets)
    pairs[OTHER] = pairs[:, OTHER] = 0
    pairs += _other_class_pairs(words, others, n_classes + 2, buckets)
    return _fitted(n_tokens, _class_types(words, n_classes + 2), hashes, counts, classes, pairs, weight), words


def score(docs: DataFrame, model: ClassModel, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Scores are log10 probabilities of the whole text with its end: ``score``
    by classes, ``base_score`` by add-one smoothed word counts alone.
    """
    buckets = exchange.bucket_count(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    parts = exchange.homes(docs, id_col, text_col).groupBy("home")

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes = distinct(tokens(table["text"])[0])
        return exchange.requests(key[0].as_py(), hashes[_symbols(hashes, shared.value.hashes) == OTHER], None, buckets)

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, count = exchange.hashes_of(counted), exchange.numbers_of(counted, "counts")
        kinds = exchange.numbers_of(counted, "classes", np.int16)
        out = {"home": [], "hashes": [], "counts": [], "classes": []}
        for home, hashes in zip(asked["home"].to_pylist(), asked["hashes"].to_pylist()):
            hashes = exchange.unpack(hashes)
            hit = hashes[exchange.isin(hashes, known)]
            out["home"].append(home)
            out["hashes"].append(exchange.pack(hit))
            at = np.searchsorted(known, hit)
            out["counts"].append(count[at].tobytes())
            out["classes"].append(kinds[at].tobytes())
        return pa.table({"home": pa.array(out["home"], pa.int32()), "hashes": pa.array(out["hashes"], pa.binary()),
                         "counts": pa.array(out["counts"], pa.binary()), "classes": pa.array(out["classes"], pa.binary())})

    def rate(table: pa.Table, answers: pa.Table) -> pa.Table:
        model = shared.value
        hashes, per_text = tokens(table["text"])
        symbol = _symbols(hashes, model.hashes)
        rare, rare_count = exchange.hashes_of(answers), exchange.numbers_of(answers, "counts")
        order = np.argsort(rare)
        rare, rare_count = np.append(rare[order], ~np.uint64(0)), np.append(rare_count[order], 0)
        rare_class = np.append(exchange.numbers_of(answers, "classes", np.int16)[order], OTHER)
        at = np.searchsorted(rare, hashes)
        count = np.where(rare[at] == hashes, rare_count[at], 0)
        count = np.where(symbol > OTHER, np.append([0, 0], model.counts)[symbol], count)
        ends = round(10 ** model.log_share[END]) - 1 if np.isfinite(model.log_share[END]) else 0
        count = np.where(symbol == END, ends, count)
        kind = np.where(symbol == OTHER, rare_class[at], model.classes[symbol])
        kind = np.where(count > 0, kind, len(model.log_share) - 1)
        before = np.append(END, kind[:-1])
        logs = np.log10(count + 1.0) - model.log_share[kind] + model.log_next[before, kind]
        base = np.log10((count + 1.0) / (model.tokens + model.types + 1))
        begin = np.cumsum(per_text) - per_text
        per = lambda values: pa.array(np.add.reduceat(values, begin))
        return pa.table({"doc": table["doc"], "n_tokens": pa.array(per_text.astype(np.int64)),
                         "n_known": per((count > 0).astype(np.int64)), "base_score": per(base), "score": per(logs)})

    answers = (parts.applyInArrow(ask, exchange.REQUEST).groupBy("bucket")
               .cogroup(words.groupBy("bucket")).applyInArrow(answer, "home int, hashes binary, counts binary, classes binary"))
    return (parts.cogroup(answers.groupBy("home"))
            .applyInArrow(rate, "doc long, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("doc", id_col))
