"""Byte-level BPE encoding and decoding by monoid tree reduction.

A piece of text is encoded by halves.  Two encoded halves are joined by
re-encoding a window of tokens around the seam; the window grows while a token
outside it could still merge differently.  That is decided by a property of
BPE: a token sequence is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs.  Decoding joins the tokens' bytes up
the same kind of tree.

A vocabulary file holds one line per token: base64 bytes, a space, the rank.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.textarrays import slices

# Split pattern of the byte-level vocabularies; every match is encoded by itself.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_NEVER = 1 << 60


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class TreeBPE:
    """Encoder and decoder for one vocabulary; keeps a bounded memory of pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 leaf_bytes: int = 8, memory: int = 250_000):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.leaf = max(1, leaf_bytes)
        self.memory = memory
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # by the text after their space
        self.leaves: dict[bytes, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(pattern).findall

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE of a short window: the lowest-ranked pair merges first."""
        rank = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], _NEVER) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < _NEVER:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NEVER)
        return [self.ranks[p] for p in parts]

    def settled(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart when encoded together."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) >= self.memory:
                self.pairs.clear()
            self.pairs[key] = self.merge(self.token[left] + self.token[right]) == [left, right]
        return self.pairs[key]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` followed by those of ``right``."""
        if not left or not right or self.settled(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            inner = self.merge(b"".join(self.token[t] for t in left[-a:] + right[:b]))
            grow_left = a < len(left) and not self.settled(left[-a - 1], inner[0])
            grow_right = b < len(right) and not self.settled(inner[-1], right[b])
            if not (grow_left or grow_right):
                return left[:-a] + inner + right[b:]
            a = min(len(left), 2 * a) if grow_left else a
            b = min(len(right), 2 * b) if grow_right else b

    def reduce(self, data: bytes) -> list[int]:
        if len(data) <= self.leaf:
            ids = self.leaves.get(data)
            if ids is None:
                if len(self.leaves) >= self.memory:
                    self.leaves.clear()
                ids = self.leaves[data] = self.merge(data)
            return ids
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def piece(self, text: str) -> bytes:
        """Little-endian ids of one piece; a piece that is a token is that token."""
        packed = self.pieces.get(text)
        if packed is None:
            data = text.encode("utf-8", "replace")
            ids = [self.ranks[data]] if data in self.ranks else self.reduce(data)
            packed = np.array(ids, "<i4").tobytes()
            self.remember(self.pieces, text, packed)
        return packed

    def remember(self, memory: dict[str, bytes], text: str, packed: bytes) -> None:
        if len(text) <= 48:
            if len(memory) >= self.memory:
                memory.clear()
            memory[text] = packed

    def pack(self, text: str) -> bytes:
        return b"".join(map(self.piece, self.split(text)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text.

        A single space between two other characters always begins a piece, so
        the words between such spaces are encoded, and remembered, one by one.
        A text with white space next to a space is split as a whole.
        """
        first, *rest = text.split(" ")
        packed = list(map(self.words.get, rest))
        if None in packed or not first or first[-1].isspace():
            if any(not w or w[0].isspace() or w[-1].isspace() for w in rest) or not first or first[-1].isspace():
                return np.frombuffer(self.pack(text), "<i4")
            for i, word in enumerate(rest):
                if packed[i] is None:
                    packed[i] = self.pack(" " + word)
                    self.remember(self.words, word, packed[i])
        return np.frombuffer(self.pack(first) + b"".join(packed), "<i4")

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens, joined pairwise up the tree."""
        if len(ids) <= 4096:
            return b"".join(map(self.token.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def _tree(content: bytes, pattern: str) -> TreeBPE:
    return TreeBPE(parse_ranks(content), pattern)


_IDLE_SECONDS = 3
_release: list[Timer] = []


@contextmanager
def _encoder(content: bytes, pattern: str) -> Iterator[TreeBPE]:
    """One encoder for the tasks that a Python worker runs one after another.

    It remembers many words, so it is let go soon after the last of them: the
    worker may go on to other jobs.
    """
    while _release:
        _release.pop().cancel()
    try:
        yield _tree(content, pattern)
    finally:
        _release.append(Timer(_IDLE_SECONDS, _tree.cache_clear))
        _release[-1].daemon = True
        _release[-1].start()


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col`` and ``ids`` (array of int) for every row; a null text has no ids.

    The vocabulary file is read once and sent to the tasks (under 1 MB for
    50,000 tokens; its size doesn't depend on the data).
    """
    with open(ranks_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(content.value, pattern) as bpe:
            for batch in batches:
                for part in slices(batch, 1):
                    ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                    bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                    yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(bounds, flat.astype(np.int32))],
                                          names=["doc", "ids"])

    doc = F.col(id_col)
    kind = docs.select(doc).dtypes[0][1]
    return (docs.select(doc.alias("doc"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"doc {kind}, ids array<int>").withColumnRenamed("doc", id_col))


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` (the UTF-8 bytes) for every row; null ids give no bytes."""
    with open(ranks_path, "rb") as f:
        content = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(content.value, SPLIT_PATTERN) as bpe:
            for batch in batches:
                for begin in range(0, batch.num_rows, 500):
                    part = batch.slice(begin, 500)
                    texts = [bpe.decode(ids or []) for ids in part.column(1).to_pylist()]
                    yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.binary())],
                                          names=["doc", "ids", "decoded"])

    doc = F.col(id_col)
    kind = encoded.select(doc).dtypes[0][1]
    return (encoded.select(doc.alias("doc"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"doc {kind}, ids array<int>, decoded binary").withColumnRenamed("doc", id_col))


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``packed_ids`` and ``decoded`` for every row, encoded and decoded in one pass.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, as
    token files for training do; ``decoded`` holds the bytes read back from them.
    """
    with open(ranks_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(content.value, SPLIT_PATTERN) as bpe:
            for batch in batches:
                for part in slices(batch, 1):
                    ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                    yield pa.record_batch([part.column(0), pa.array([x.tobytes() for x in ids], pa.binary()),
                                           pa.array([bpe.decode(x.tolist()) for x in ids], pa.binary())],
                                          names=["doc", "packed_ids", "decoded"])

    doc = F.col(id_col)
    return (docs.select(doc.alias("doc"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, T.StructType([T.StructField("doc", docs.select(doc).schema[0].dataType),
                                           T.StructField("packed_ids", T.BinaryType()),
                                           T.StructField("decoded", T.BinaryType())]))
            .withColumnRenamed("doc", id_col))
