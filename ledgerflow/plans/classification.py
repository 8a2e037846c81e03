"""Classification jobs over a lake root: keyword and embedding labels.

Each function takes ``(spark, root)``, reads the tables it needs under
``root`` and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.keys import hash_key
from ledgerflow.operators import embedding as emb
from ledgerflow.operators import keywords as kw
from ledgerflow.operators.category_model import CategoryModel
from ledgerflow.operators.taxonomy import prototype_texts as _prototype_texts
from ledgerflow.plans import common
from ledgerflow.sources.tables import read_table


def keyword_scores(spark: SparkSession, root: str) -> DataFrame:
    """Keyword hits of every distinct landed text against every category."""
    texts = kw.distinct_texts(common.bronze(spark, root))
    return kw.keyword_scores(texts, common.taxonomy(spark, root))


def keyword_labels(spark: SparkSession, root: str) -> DataFrame:
    """Multi-label keyword classification of every distinct landed text."""
    texts = kw.distinct_texts(common.bronze(spark, root))
    return kw.keyword_labels(texts, common.taxonomy(spark, root))


def single_label(spark: SparkSession, root: str) -> DataFrame:
    """Single keyword category (or 'other') of every distinct landed text."""
    texts = kw.distinct_texts(common.bronze(spark, root))
    return kw.single_label(texts, common.taxonomy(spark, root))


def primary_category(spark: SparkSession, root: str) -> DataFrame:
    """Primary keyword category and its dimension key for every Silver row."""
    return kw.primary_category(common.silver(spark, root), common.taxonomy(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five categories covering the most distinct (description, merchant) pairs."""
    return kw.top_categories(common.silver(spark, root), common.taxonomy(spark, root))


def category_pair_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, distinct pairs carrying each keyword category."""
    return kw.category_pair_counts_per_file(common.silver(spark, root),
                                            common.taxonomy(spark, root))


def unlabeled_share_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Share of each merchant's Silver rows with no keyword category."""
    return kw.unlabeled_share_by_merchant(common.silver(spark, root),
                                          common.taxonomy(spark, root))


def prototype_texts(spark: SparkSession, root: str) -> DataFrame:
    """The text embedded for each category: its name and keywords."""
    return _prototype_texts(read_table(spark, root, "spend_taxonomy"))


def keyword_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each taxonomy keyword does for the Silver rows."""
    return kw.keyword_impact(common.silver(spark, root), common.taxonomy(spark, root))


def train_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn categories from texts with one keyword label; the model's category of every held-out and unlabelled text.

    A fifth of the known texts, chosen by their hash, is held out.
    """
    texts = kw.distinct_texts(common.bronze(spark, root)).where("text <> ''")
    labels = kw.keyword_labels(texts, common.taxonomy(spark, root))
    known = labels.where("n_labels = 1").select("text", F.get("labels", F.lit(0)).alias("category"))
    held_out = hash_key(F.col("text")) % 5 == 0
    model = CategoryModel.train(known.where(~held_out))
    if model is None:
        return spark.createDataFrame([], "text string, split string, category string")
    test = known.where(held_out).select("text", F.lit("test").alias("split"))
    return model.predict(test.unionByName(labels.where("n_labels = 0").select("text", F.lit("unlabelled").alias("split"))))


def classifier_mode_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each keyword category meets each embedding category over the stored texts, and where their labels overlap."""
    taxonomy = common.taxonomy(spark, root)
    protos = emb.Prototypes.from_frame(read_table(spark, root, "category_vectors"))
    texts = emb.distinct_vectors(read_table(spark, root, "text_vectors"))
    near, _ = emb.label_expr(F.col("ranked"), emb.DEFAULT_THRESHOLD, emb.DEFAULT_CAP)
    both = (texts.select(taxonomy.labels(F.col("text")).alias("labels"), emb.ranked(protos.similarities(F.col("vector"))).alias("ranked"))
            .select(F.coalesce(F.get("labels", F.lit(0)), F.lit(kw.OTHER)).alias("keyword_category"),
                    F.element_at("ranked", 1)["category"].alias("embedding_category"),
                    F.arrays_overlap("labels", near).alias("overlaps")))
    pairs = both.groupBy("keyword_category", "embedding_category").agg(
        F.count(F.lit(1)).alias("n_texts"), F.count(F.when(F.col("overlaps"), 1)).alias("n_overlapping"))
    whole = F.sum("n_texts").over(Window.partitionBy("keyword_category"))  # a row for each pair of categories at most
    return pairs.select("keyword_category", "embedding_category", "n_texts", (F.col("n_texts") / whole).alias("share"), "n_overlapping")
