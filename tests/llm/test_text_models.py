"""Tokens, languages, text probabilities, secrets, URL rules, search and benchmark leaks; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerflow.llm import bpe, class_lm, decontamination, exchange, language_id, search, secret_scan, url_filter
from tests.llm.corpus import lower, make_documents, words

TOKENS = "doc_id long, text string"


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(make_documents(), TOKENS)


@pytest.fixture(scope="module")
def ranks():
    with open(bpe.vocabulary_path(), "rb") as f:
        return bpe.parse_ranks(f.read())


@pytest.mark.parametrize("leaf_bytes", [1, 8])
def test_tree_encoding_equals_the_library(ranks, leaf_bytes):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tree, rng = bpe.TreeBPE(ranks, leaf_bytes=leaf_bytes), random.Random(1)
    for _ in range(3000):
        letters = rng.choice(["ab", "a", " ", "-=", "aeioth n", "éèa ß", ".!?\n \t\r", "\x1c\x85  a​", "0123 ", "😀漢字かな "])
        text = "".join(rng.choice(letters) for _ in range(rng.choice([1, 5, 30, 200])))
        ids = tree.encode(text).tolist()
        assert ids == library.encode_ordinary(text) and tree.decode(ids) == text.encode()
    assert tree.encode("a" * 50_001).tolist() == library.encode_ordinary("a" * 50_001)


def test_round_trip_of_odd_rows(frame, ranks):
    path = bpe.vocabulary_path()
    packed = {(r[0], bytes(r[2])) for r in bpe.round_trip(frame, path).collect()}
    assert packed == {(d, (t or "").encode()) for d, t in frame.collect()}
    assert {(r[0], bytes(r[2])) for r in bpe.decode_ids(bpe.encode_texts(frame, path), path).collect()} == packed


def test_language_of_unseen_texts(spark):
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["éa", "oux", "ç"]}
    rng = random.Random(2)
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    model = language_id.train(spark.createDataFrame([(text(lang, 30), lang) for lang in parts for _ in range(20)] + [(None, "aa"), ("x", None)],
                                                    "text string, lang string"))
    test = [(lang, text(lang, 8)) for lang in parts for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !"), ("bb", text("bb", 90_000))]
    got = language_id.identify(spark.createDataFrame(test, "doc_id string, text string"), model).collect()
    assert all(r.doc_id == r.lang_pred and 0 <= r.score <= 1 for r in got)
    none = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(spark.createDataFrame(test[:2], "doc_id string, text string"), none).first().lang_pred == "und"


def test_text_probabilities(frame):
    model, table = class_lm.train(frame, clustered_words=6, n_classes=3)
    tokens = [[*words(lower(t or "")), None] for _, t in frame.collect()]
    count = Counter(w for t in tokens for w in t)
    n, types = sum(count.values()), len(count)
    base = lambda t: sum(math.log10((count[w] + 1) / (n + types + 1)) for w in t)
    got = class_lm.score(frame, model, table).collect()
    assert (model.tokens, model.types) == (n, types)
    assert sorted(round(r.base_score, 6) for r in got) == sorted(round(base(t), 6) for t in tokens)
    assert (10 ** model.log_next).sum(1) == pytest.approx(1)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_rare_words_join_the_class_of_words_used_alike(spark):
    rng = random.Random(4)
    sides = [[f"{kind}{i}" for i in range(60)] for kind in ("noun", "verb")]
    pick = lambda side: side[rng.randrange(3) if rng.random() < .7 else rng.randrange(60)]
    texts = spark.createDataFrame([(" ".join(pick(sides[i % 2]) for i in range(12)),) for _ in range(800)], "text string")
    model, table = class_lm.train(texts, clustered_words=6, n_classes=2)
    kinds = {}
    for row in table.collect():
        kinds |= dict(zip(exchange.unpack(row["hashes"]).tolist(), np.frombuffer(row["classes"], np.int16).tolist()))
    of = [{kinds[int(class_lm.tokens(pa.array([w]))[0][0])] for w in side} for side in sides]
    assert len(kinds) == 121 and sorted(map(len, of)) == [1, 1] and of[0] | of[1] == {2, 3}
    assert (10 ** model.log_next).sum(1) == pytest.approx(1)


def test_equally_frequent_words_are_clustered(spark):
    model, _ = class_lm.train(spark.createDataFrame([(" ".join(f"w{i}" for i in range(500)),)], "text string"), clustered_words=20, n_classes=3)
    assert len(model.hashes) == 20


def test_best_classes_of_many_words_are_those_of_each():
    rng = np.random.default_rng(6)
    pairs = rng.integers(1, 50, (7, 7))
    left, right = rng.integers(0, 3, (2, 200, 7))
    twice = rng.integers(0, 2, 200)
    want = [class_lm.best_class(pairs, pairs.sum(1), a, b, c) for a, b, c in zip(left, right, twice)]
    assert class_lm.best_classes(pairs, left, right, twice).tolist() == want


def test_secrets_by_owner(spark):
    shared, own = "0123456789abcdef01234567", "zzQ1" * 8
    texts = [f"😀 token = '{shared}'", f"key {shared}", f"PASSWORD:{shared}", f"mine {own}", "token: token: abcdefgh", "AKIA" + "A1" * 9, None, ""]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert got == {0: [("assign", 2, 35, False), ("hex", 11, 35, False)], 1: [("hex", 4, 28, False)],
                   2: [("assign", 0, 33, False), ("hex", 9, 33, False)], 3: [("opaque", 5, 37, True)], 4: [],
                   5: [("access", 0, 22, True)], 6: [], 7: []}
    masked = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert masked == {**dict(enumerate(texts)), 3: "mine [secret]", 5: "[secret]"}


def plain_candidates(text):
    """(start, end, kind) of all spans, found match by match."""
    found = []
    for kind, (pattern, group, least) in enumerate([*secret_scan.PATTERNS.values(), secret_scan.OPAQUE[1:]]):
        for m in re.finditer(pattern, text):
            known = kind == 3 and any(a < m.end() and m.start() < b for a, b, k in found if k < 3)
            if len(m[group]) >= least and not known and (kind < 3 or re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
                found.append((m.start(), m.end(), kind))
    return sorted(found)


def test_secret_candidates_equal_a_plain_scan(spark):
    rng = random.Random(8)
    part = lambda: rng.choice([" ", "=", ": ", "token", "API_key", "'", "é", "AKIA", "".join(rng.choices("0123456789abcdef", k=rng.choice([5, 24, 32]))),
                               "".join(rng.choices("ABCXYZ019+/", k=rng.choice([7, 18, 40]))), "password = "])
    texts = ["".join(part() for _ in range(rng.choice([3, 30, 900]))) for _ in range(60)]
    texts.append("\n".join(f"{rng.getrandbits(128):032x}  file{i}" for i in range(3_000)))  # a long list of checksums
    df = spark.createDataFrame(enumerate(texts), "id int, text string").repartition(8)
    got = {r[0]: sorted((s.start, s.end, s.rank) for s in r[1]) for r in df.select("id", secret_scan.candidates(df.text)).collect()}
    assert got == {i: plain_candidates(t) for i, t in enumerate(texts)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = {None: ("", "", None, "allow"), "abc": ("", "", None, "allow"), "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "x://badexample.net/en/#b": ("badexample.net", "/en/", "net/", "block"), "x://net": ("net", "", None, "allow")}
    got = url_filter.judge(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(urls.values())


def test_cascade_is_exact_over_its_corpus(spark):
    corpus = spark.range(60_000).selectExpr("xxhash64(id) as key")
    cascade = url_filter.build_cascade(spark.range(0, 60_000, 7).selectExpr("xxhash64(id) as key"), corpus)
    keys = [r[0] for r in corpus.collect()]
    assert url_filter.holds(cascade, np.array(keys)).tolist() == [i % 7 == 0 for i in range(60_000)]


def test_search_equals_scoring_everything(frame):
    docs = frame.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {d: Counter(words(lower(t or ""))) for d, t in docs.collect()}
    length, n = {d: sum(c.values()) for d, c in rows.items()}, len(rows)
    held, average = Counter(w for c in rows.values() for w in c), sum(length.values()) / n
    want = []
    for q in (d for d in rows if d % 10 == 0):
        scores = {d: sum(m * math.log(1 + (n - held[w] + .5) / (held[w] + .5)) * c[w] * 2.2 / (c[w] + 1.2 * (.25 + .75 * length[d] / average))
                         for w, m in rows[q].items()) for d, c in rows.items()}
        best = sorted((-round(s, 9), d) for d, s in scores.items() if s > 0)[:5]
        want += [(q, i + 1, d) for i, (_, d) in enumerate(best)]
    got = search.top_k(docs, docs.where("doc_id % 10 = 0"), k=5, shard_words=900).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in got) == sorted(want)
    blocks = search.top_k(docs, docs.where("doc_id % 10 = 0"), k=5, shard_words=300, query_bytes=2_000).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in blocks) == sorted(want)


def test_queries_are_sent_no_more_often_for_a_larger_corpus(spark):
    sent = []
    for copies in (1, 8):
        docs = spark.range(40 * copies).selectExpr("id as doc_id", "concat('made up text ', id % 40) as text")
        found = search.top_k(docs, docs.where("doc_id < 40"), k=1, shard_words=8)
        tasks = found.sparkSession.sparkContext.defaultParallelism * 2
        sent.append(search._grid(160 * copies, 1_000, tasks, 8, 1 << 20)[0])
        assert {(r.query_id, r.doc_id) for r in found.collect()} == {(i, i) for i in range(40)}
    assert sent[0] == sent[1] == tasks


def test_search_finds_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "blue whale"), (1, "blue sky"), (2, "red sky"), (3, None)], TOKENS)
    got = search.top_k(docs, docs.where("doc_id = 1"), shard_words=2).collect()
    assert {(r["rank"], r.doc_id) for r in got} == {(1, 1), (2, None), (3, 2)}
    empty = spark.createDataFrame([], TOKENS)
    assert search.top_k(empty, docs, k=3).count() == search.top_k(docs, empty, k=3).count() == 0


def test_sums_leave_out_blocks_of_zeros(spark):
    shape, block = (9, 10_000), decontamination._BLOCK_VALUES

    def share(batches):
        total = np.zeros(shape)
        for batch in batches:
            for i in batch.column(0).to_pylist():
                total.flat[i * block] += i + 1
        yield decontamination._parts(total)

    parts = spark.range(0, 3, 1, 600).mapInArrow(share, decontamination._PART)
    assert parts.count() == 3
    got = decontamination._summed(parts, shape)
    assert got.shape == shape and {i: v for i, v in enumerate(got.flat) if v} == {0: 1, block: 2, 2 * block: 3}


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    seen, fit = [], decontamination.latent_basis
    monkeypatch.setattr(decontamination, "latent_basis", lambda passages, *rest: seen.append(passages) or fit(passages, *rest))
    docs = spark.range(6_000).selectExpr("id as doc_id", "'one two ' || id as text")
    decontamination.prepare(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string"))
    assert sum(len(r["terms"]) for r in seen[0].collect()) == 4 * (2 * 6_000 + 3)


def test_most_reworded_items_are_found(spark):
    """A fifth of each item's words is replaced, and some are added."""
    rng = random.Random(12)
    stock = ["".join(rng.choices("abcdefghijklmnop", k=rng.choice([3, 5, 8]))) for _ in range(6000)]
    text = lambda n: [stock[rng.randrange(40 if rng.random() < .4 else 6000)] for _ in range(n)]
    items = [text(40) for _ in range(300)]

    def reworded(words):
        out = [w if rng.random() < .8 else rng.choice(stock) for w in words]
        return [x for w in out for x in ([w, rng.choice(stock)] if rng.random() < .1 else [w])]

    docs = [(i, " ".join([*text(rng.randrange(200)), *reworded(item), *text(80)])) for i, item in enumerate(items)]
    docs += [(1000 + i, " ".join(text(200))) for i in range(300)]
    got = decontamination.find_leaks(spark.createDataFrame(docs, TOKENS), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).select("doc_id", "item_id").collect()
    assert sum(r[0] == r[1] for r in got) >= .9 * len(items) and not [r for r in got if r[0] >= 1000]


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.choice([2, 5, 7]))) for _ in range(n))
    items = [(i, text(30)) for i in range(12)]
    reworded = re.sub(r"^(\S+) (\S+) ", r"\1 indeed \2 ", items[2][1])
    docs = [(i, text(200)) for i in range(60)] + [(100 + i, f"{text(70)} {items[i][1].upper()}. {text(50)}") for i in range(12)]
    docs += [(200, reworded), (201, None), (202, ""), (203, " ".join(items[4][1].split()[:8]))]
    got = decontamination.find_leaks(spark.createDataFrame(docs, TOKENS), spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(100 + i, i) for i in range(12)} | {(200, 2)}
