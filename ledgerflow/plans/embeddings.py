"""Embedding-classification jobs over a lake root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import classifier_text
from ledgerflow.operators import embedding as emb
from ledgerflow.operators.encoders import Encoder, hashed_vector
from ledgerflow.operators.keywords import distinct_texts
from ledgerflow.operators.star import label_rows
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.operators.taxonomy import prototype_texts as _prototype_texts
from ledgerflow.plans import common
from ledgerflow.sources.tables import read_table


def stored_texts(spark: SparkSession, root: str) -> DataFrame:
    return emb.distinct_vectors(read_table(spark, root, "text_vectors"))


def prototypes(spark: SparkSession, root: str) -> emb.Prototypes:
    return emb.Prototypes.from_frame(read_table(spark, root, "category_vectors"))


def cosine_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every stored text vector to every category vector."""
    return emb.cosine_scores(stored_texts(spark, root), prototypes(spark, root))


def embedding_labels(spark: SparkSession, root: str) -> DataFrame:
    """Categories above 0.3 similarity, best first, at most three; else the best one."""
    return emb.embedding_labels(stored_texts(spark, root), prototypes(spark, root))


def best_category_score(spark: SparkSession, root: str) -> DataFrame:
    """The most similar category and its similarity for each stored text vector."""
    return emb.best_category(stored_texts(spark, root), prototypes(spark, root))


def top_k_categories(spark: SparkSession, root: str) -> DataFrame:
    """The three most similar categories for each stored text vector."""
    return emb.top_k(stored_texts(spark, root), prototypes(spark, root))


def label_rows_by_vectors(silver: DataFrame, text_labels: DataFrame) -> DataFrame:
    """Each Silver row with the embedding labels of its classifier text, if any.

    A left join on the text: a text shared by a large share of all rows is
    split across tasks by adaptive skew handling, and a small label table is
    broadcast by its measured size.
    """
    rows = silver.select("arrival_seq", "file_path", "transaction_id",
                         classifier_text(F.col("description"), F.col("merchant")).alias("text"))
    return (rows.join(text_labels.select("text", "labels"), "text", "left")
                .select("arrival_seq", "file_path", "transaction_id", "labels"))


def transaction_embedding_labels(spark: SparkSession, root: str) -> DataFrame:
    """Embedding labels of every Silver row through its text's stored vector."""
    labels = emb.embedding_labels(stored_texts(spark, root), prototypes(spark, root))
    return label_rows_by_vectors(common.silver(spark, root), labels)


def encode_texts(texts: DataFrame, protos: DataFrame, encoder: Encoder = hashed_vector) -> DataFrame:
    """(kind, key, text, vector): distinct classifier texts and category prototypes."""
    t = texts.select(F.lit("text").alias("kind"), F.col("text").alias("key"), "text")
    p = protos.select(F.lit("category").alias("kind"), F.col("category").alias("key"),
                      F.col("prototype_text").alias("text"))
    return t.unionByName(p).withColumn("vector", encoder(F.col("text")))


def embed_texts(spark: SparkSession, root: str, encoder: Encoder = hashed_vector) -> DataFrame:
    """Encode each distinct classifier text and each category prototype text."""
    texts = distinct_texts(common.bronze(spark, root))
    protos = _prototype_texts(read_table(spark, root, "spend_taxonomy"))
    return encode_texts(texts, protos, encoder)


def auto_classify_rows(silver: DataFrame, taxonomy: Taxonomy, category_vectors: DataFrame | None,
                       encoder: Encoder | None = None) -> DataFrame:
    """Label Silver rows by embeddings if there is an encoder, else by keywords.

    The mode is chosen once, before any row is processed, and either mode
    labels every row.
    """
    if category_vectors is not None and encoder is not None:
        protos = emb.Prototypes.from_frame(category_vectors)
        vectors = distinct_texts(silver).withColumn("vector", encoder(F.col("text")))
        labels = emb.embedding_labels(vectors, protos)
        out = label_rows_by_vectors(silver, labels).withColumn("mode", F.lit("embedding"))
    else:
        rows = silver.select("arrival_seq", "file_path", "transaction_id", "description", "merchant")
        out = (label_rows(rows, taxonomy).select("arrival_seq", "file_path", "transaction_id", "labels")
               .withColumn("mode", F.lit("keyword")))
    return out.select("arrival_seq", "file_path", "transaction_id", "mode", "labels")


def auto_classify(spark: SparkSession, root: str, encoder: Encoder | None = None) -> DataFrame:
    """Classify every Silver row, by embeddings with ``encoder``, else by keywords."""
    return auto_classify_rows(common.silver(spark, root), common.taxonomy(spark, root),
                              read_table(spark, root, "category_vectors"), encoder)
