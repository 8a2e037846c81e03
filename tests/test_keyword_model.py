"""Keyword impact, the category model and the agreement of both classifiers, over the odd and a small lake."""

import os
import re
import unicodedata

import pytest

from ledgerflow.functions.text import classifier_text
from ledgerflow.operators import keywords as kw
from ledgerflow.operators.category_model import CategoryModel
from ledgerflow.operators.taxonomy import Category, Taxonomy
from ledgerflow.plans import classification, common, embeddings


def labels(text, categories):
    scores = [sum(w in text for w in c.keywords) for c in categories]
    return [c.name for c, s in zip(categories, scores) if s == max(scores) > 0]


def without(category, word):
    return Category(category.ordinal, category.name, tuple(w for w in category.keywords if w != word))


def impact(texts, categories):
    """Everything by trying it: free occurrences character by character, and labels without each keyword."""
    beside = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    out = {}
    for i, c in enumerate(categories):
        for word in {w for w in c.keywords if w}:
            rows = [t for t in texts if word in t]
            places = lambda t: [m.start() for m in re.finditer(f"(?={re.escape(word)})", t)]
            inside = [t for t in rows if all((p and beside(t[p - 1])) or (p + len(word) < len(t) and beside(t[p + len(word)])) for p in places(t))]
            less = [*categories[:i], without(c, word), *categories[i + 1:]]
            out[c.ordinal, word] = (c.name, len(rows), len(inside), sum(labels(t, less) != labels(t, categories) for t in rows))
    return out


def test_keyword_impact_equals_trying_every_keyword(spark):
    tax = Taxonomy((Category(1, "a", ("car", "fee", "a.b", "car")), Category(2, "b", ("car", "coffee", "", "none")), Category(5, "c", ("fee", "é"))))
    rows = [("Card for car", None), ("car", "card"), ("coffee", "FEE"), ("scar", "x"), ("a.b", "axb"), ("é1", "fee"), ("car_", "é"),
            (None, None), ("coffee", "FEE"), ("fee fee", "٣car"), ("café", "a.bc")]
    df = spark.createDataFrame(rows, "description string, merchant string")
    texts = [r[0] for r in df.select(classifier_text(df.description, df.merchant)).collect()]
    got = {(r[0], r[2]): (r[1], *r[3:]) for r in kw.keyword_impact(df, tax).collect()}
    assert got == impact(texts, tax.categories)


def test_keyword_impact_of_a_lake(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    silver, tax = common.silver(spark, root), common.taxonomy(spark, root)
    texts = [r[0] for r in silver.select(classifier_text(silver.description, silver.merchant)).collect()]
    got = {(r["ordinal"], r["keyword"]): tuple(r)[3:] for r in classification.keyword_impact(spark, root).collect()}
    assert got == {k: v[1:] for k, v in impact(texts, tax.categories).items()}


def test_model_finds_the_categories_of_held_out_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    told = classification.train_category_model(spark, root)
    known = {r["text"]: r["labels"] for r in classification.keyword_labels(spark, root).where("text <> ''").collect()}
    rows = told.collect()
    test = [r for r in rows if r["split"] == "test"]
    assert len(rows) == len({r["text"] for r in rows}) and {r["text"] for r in rows if r["split"] == "unlabelled"} == {t for t, n in known.items() if not n}
    right = sum([r["category"]] == known[r["text"]] for r in test)
    assert len(test) >= 100 and right >= .9 * len(test), (right, len(test))


def test_no_model_without_known_texts(spark):
    assert CategoryModel.train(spark.createDataFrame([], "text string, category string")) is None


@pytest.mark.parametrize("lake", ["odd", "sf0.001"])
def test_agreement_counts_every_text_once(spark, data_dir, lake):
    root = os.path.join(data_dir, lake)
    texts = embeddings.stored_texts(spark, root).select("text")
    own = {r["text"]: r["labels"] for r in kw.keyword_labels(texts, common.taxonomy(spark, root)).collect()}
    near = {r["text"]: r["labels"] for r in embeddings.embedding_labels(spark, root).collect()}
    best = {r["text"]: r["best_category"] for r in embeddings.best_category_score(spark, root).collect()}
    want = {}
    for t, found in own.items():
        n = want.setdefault(((found or ["other"])[0], best[t]), [0, 0])
        n[0] += 1
        n[1] += bool(set(found) & set(near[t]))
    rows = classification.classifier_mode_agreement(spark, root).collect()
    assert {(r[0], r[1]): [r["n_texts"], r["n_overlapping"]] for r in rows} == want
    for first in {r[0] for r in rows}:
        assert sum(r["share"] for r in rows if r[0] == first) == pytest.approx(1)
