"""Keyword classification jobs over landed and validated rows.

Two shapes of work:

* per distinct classifier text (scores, multi-label, single label): the
  texts are deduplicated with a map-side combine first, then scored;
* per row (primary category, unlabeled share): rows are labelled in place,
  which costs a few substring tests and avoids shuffling every row by text.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import category_key
from ledgerflow.functions.text import classifier_text
from ledgerflow.operators.star import label_rows
from ledgerflow.operators.taxonomy import Taxonomy, let, literal_array

OTHER = "other"


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Distinct classifier texts of rows holding description and merchant."""
    return (rows.select(classifier_text(F.col("description"), F.col("merchant")).alias("text"))
                .distinct())


def keyword_scores(texts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """One row per (text, category) with the number of its keywords found."""
    scored = texts.select("text", taxonomy.scores(F.col("text")).alias("_scores"))
    return scored.select("text", F.inline(taxonomy.scores_array(F.col("_scores"))))


def keyword_labels(texts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per text: every category tied at the top positive score, in order."""
    labeled = taxonomy.with_labels(texts.select("text"), F.col("text"))
    return labeled.select("text", "labels", F.size("labels").cast("int").alias("n_labels"))


def single_label(texts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per text: the first multi-label category, or 'other'."""
    labeled = taxonomy.with_labels(texts.select("text"), F.col("text"))
    return labeled.select("text", F.coalesce(F.get("labels", 0), F.lit(OTHER)).alias("category"))


def primary_category(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per Silver row: its first keyword label (or null) and that label's key."""
    rows = silver.select("arrival_seq", "file_path", "transaction_id", "description", "merchant")
    labeled = label_rows(rows, taxonomy)
    first = F.get("labels", 0)
    return labeled.select(
        "arrival_seq", "file_path", "transaction_id",
        first.alias("primary_category"),
        F.when(first.isNotNull(), category_key(first, F.col("merchant"))).alias("category_id"))


def distinct_pairs(silver: DataFrame, *keys: str) -> DataFrame:
    """Distinct raw (description, merchant) pairs, optionally per ``keys``."""
    return silver.select(*keys, "description", "merchant").distinct()


def pair_labels(pairs: DataFrame, taxonomy: Taxonomy, *keys: str) -> DataFrame:
    """Explode each pair's labels into (keys..., category) rows."""
    labeled = label_rows(pairs, taxonomy)
    return labeled.select(*keys, F.explode("labels").alias("category"))


def top_categories(silver: DataFrame, taxonomy: Taxonomy, n: int = 5) -> DataFrame:
    """The ``n`` categories carried by the most distinct (description, merchant) pairs."""
    counts = (pair_labels(distinct_pairs(silver), taxonomy)
              .groupBy("category").agg(F.count(F.lit(1)).alias("n_pairs")))
    return counts.orderBy(F.desc("n_pairs"), F.asc("category")).limit(n)


def category_pair_counts_per_file(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per file and category: distinct pairs of the file carrying the category."""
    return (pair_labels(distinct_pairs(silver, "file_path"), taxonomy, "file_path")
            .groupBy("file_path", "category").agg(F.count(F.lit(1)).alias("n_pairs")))


def unlabeled_share_by_merchant(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per raw merchant: rows, rows with no keyword label, and their share."""
    labeled = label_rows(silver.select("description", "merchant"), taxonomy)
    counts = labeled.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.size("labels") == 0, 1)).alias("n_unlabeled"))
    return counts.withColumn("share", F.col("n_unlabeled") / F.col("n_rows"))


_KEYWORD = "ordinal:int,category:string,place:int,keyword:string,copies:int,alone:string"


def keyword_impact(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per category and keyword: rows that hold it, only inside longer words, and whose labels depend on it.

    A keyword is inside a word if a letter or digit stands next to it.  Labels
    depend on it if they change once the keyword is taken out of this category
    alone.  Each distinct text is judged once.
    """
    entries = [{"ordinal": c.ordinal, "category": c.name, "place": place, "keyword": word, "copies": copies,
                "alone": rf"(?<![\p{{L}}\p{{Nd}}]){re.escape(word)}(?![\p{{L}}\p{{Nd}}])"}
               for place, c in enumerate(taxonomy.categories) for word, copies in Counter(c.keywords).items() if word]
    words = literal_array(entries, _KEYWORD)
    texts = (silver.select(classifier_text(F.col("description"), F.col("merchant")).alias("text"))
             .groupBy("text").agg(F.count(F.lit(1)).alias("n")))
    scored = texts.select("text", "n", taxonomy.scores(F.col("text")).alias("scores"))
    ranked = scored.select("*", F.array_max("scores").alias("top")).select(
        "*", F.size(F.filter("scores", lambda s: s == F.col("top"))).alias("n_top"),
        F.coalesce(F.array_max(F.filter("scores", lambda s: s < F.col("top"))), F.lit(0)).alias("second"))
    hits = ranked.select("*", F.explode(let(words, lambda all_: F.filter(all_, lambda w: F.col("text").contains(w["keyword"])))).alias("word"))
    score = F.get("scores", F.col("word.place"))
    stays_first = (F.col("n_top") == 1) & (score - F.col("word.copies") > F.col("second"))
    counts = hits.groupBy("word.ordinal", "word.keyword").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~F.regexp_like("text", F.col("word.alone")), F.col("n")).otherwise(0)).alias("n_inside_words"),
        F.sum(F.when((score == F.col("top")) & ~stays_first, F.col("n")).otherwise(0)).alias("n_decisive"))
    every = silver.sparkSession.range(1).select(F.inline(words)).select("ordinal", "category", "keyword")
    return every.join(counts, ["ordinal", "keyword"], "left").select(
        "ordinal", "category", "keyword", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_inside_words", "n_decisive")])
