"""Near-duplicates, repeated passages and copied bytes against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerflow.llm import simhash, substring_dedup, suffix_dedup
from ledgerflow.llm.components import components
from tests.llm.corpus import lower, make_documents, words

LEAST = -2**63


def key(doc):
    return LEAST if doc is None else doc


@pytest.fixture(scope="module")
def docs():
    return make_documents()


@pytest.fixture(scope="module")
def frame(spark, docs):
    # further columns, one of them named like an internal one, have no effect
    return spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, home int, bucket string")


def test_passages_that_occur_earlier_go(docs, frame, length=20):
    first, want = {}, []
    texts = [(key(d), words(t)) for d, t in docs]
    for d, w in texts:
        for i in range(len(w) - length + 1):
            first[tuple(w[i:i + length])] = min(first.get(tuple(w[i:i + length]), (2**63, 0)), (d, i))
    for d, w in texts:
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i:i + length])] < (d, i) for j in range(i, i + length)}
        want.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = sorted((key(r[0]), *r[1:]) for r in substring_dedup.remove_repeats(frame).collect())
    assert got == sorted(want) and sum(r[2] for r in got) > 1000


def test_bytes_that_an_earlier_document_has_go(docs, frame, length=50):
    first, want = {}, []
    texts = [(key(d), (t or "").encode()) for d, t in docs]
    for d, b in texts:
        for i in range(len(b) - length + 1):
            first[b[i:i + length]] = min(first.get(b[i:i + length], 2**63), d)
    for d, b in texts:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        want.append((d, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, g in zip(b, gone) if not g)))
    got = sorted((key(r[0]), *r[1:4], bytes(r[4])) for r in suffix_dedup.remove_copies(frame).collect())
    assert got == sorted(want) and sum(r[2] for r in got) > 1000


def fingerprint(text, n=3):
    w = words(lower(text or ""))
    shingles = [" ".join(w[i:i + n]) for i in range(len(w) - n + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_over_two_bits(docs, frame):
    prints = [(d, fingerprint(t)) for d, t in docs]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(d for (d, _), h in zip(prints, group) if h == g and d is not None) for g in set(group)}
    want = sorted((key(d), f, least[g]) for (d, f), g in zip(prints, group))
    got = sorted((key(r[0]), r[1] % 2**64, r[2]) for r in simhash.near_duplicates(frame).collect())
    assert got == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100), (101, 102), (5, 5)], "a long, b long")
    assert dict(components(links).collect()) == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}


@pytest.mark.parametrize("operator", [simhash.near_duplicates, substring_dedup.remove_repeats, suffix_dedup.remove_copies])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_minimisers_spread_over_all_buckets():
    text = "".join(random.Random(5).choices("abcdefghij klmnop", k=200_000))  # made-up text
    home = suffix_dedup._Home(pa.table({"doc": [1, 2], "text": [text, text[::-1]]}), 50)
    sent = suffix_dedup._stretches(0, home, np.arange(len(home.start)), 20)
    sizes = [len(x) for x in sent["wholes"].to_pylist()]
    assert len(sizes) == 20 and max(sizes) < 1.5 * min(sizes)


def test_a_copy_of_a_very_long_text_goes_whole(spark):
    text = "".join(random.Random(3).choices("abcdefghij klmnop", k=1_500_000))  # made-up text, over one slice
    docs = spark.createDataFrame([(1, text), (2, "0123456789" * 3 + text)], "doc_id long, text string")
    got = {r[0]: r[1:] for r in suffix_dedup.remove_copies(docs).select("doc_id", "n_removed", "n_spans").collect()}
    assert got == {1: (0, 0), 2: (len(text), 1)}
