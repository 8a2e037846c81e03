"""Prepares the documents of a lake for training, stage by stage.

Each stage takes what the one before it kept, decides, and passes on the
columns of ``documents``; the last one returns token ids.  Stages are written
as Parquet in the session's shared folder and read again.

Every row is a document of its own: ids may be missing or repeated, and what
happens to a row never depends on another one that has the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, language_id, secret_scan, simhash
from ledgerflow.llm.exchange import stored
from ledgerflow.sources.tables import read_table


def _numbered(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, stored so that every reader sees the same one, and that column's name."""
    name = "row_number"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), label), name


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that can be told.

    The model learns from the documents' own labels.  Texts without a letter,
    and those with no language that is likelier than all others together, go.
    """
    return docs.where(language_id.prediction(spark, language_id.train(docs), F.col("text"))["score"] > 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    One without an id is kept only if its group has no other; of rows that
    share the smallest id, one is kept, chosen by its text.
    """
    rows, number = _numbered(docs, "near-duplicate-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), number)
    kept = (simhash.near_duplicates(rows, id_col=number).join(rows.select(number, order.alias("order")), number)
            .groupBy("component_id").agg(F.min("order").alias("first")).select(f"first.{number}"))
    return rows.join(kept, number, "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    rows, number = _numbered(docs, "benchmark-rows")
    leaks = decontamination.find_leaks(rows, read_table(spark, root, "benchmark"), id_col=number)
    return rows.join(leaks.select(number).distinct(), number, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask live-looking secrets in the texts; all documents stay."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed token ids of every document, with whether they decode to its text (a null text counts as empty)."""
    rows = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256")).alias("row"), "text")
    return bpe.round_trip(rows, bpe.vocabulary_path(), id_col="row").select(
        "row.doc_id", "packed_ids", (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("row.sha256")).alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
