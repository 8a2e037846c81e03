"""The operators applied to whole tables under one root, with production parameters.

Every function takes ``(spark, root)``.  Texts and spans are returned as
digests, so that results stay small and can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (bpe, class_lm, conversation_repair, decontamination, language_id, resharding, search,
                            secret_scan, simhash, substring_dedup, suffix_dedup, url_filter)
from ledgerflow.llm import periodic_runs as runs_of_words
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table

# Host, path prefix and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(read_table(spark, root, "pages"), rules)


def nearest_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every fiftieth document's whole text."""
    docs = read_table(spark, root, "documents")
    return search.top_k(docs, docs.where("doc_id % 50 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, and the item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = _fold(3) == 1
    model = language_id.train(docs.where(~held_out))
    folds = docs.select("doc_id", "text", held_out.alias("held_out"))
    return language_id.identify(folds.withColumn("doc_id", F.struct("doc_id", "held_out")), model).select(
        "doc_id.doc_id", "doc_id.held_out", "lang_pred", "score")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    model, words = class_lm.train(docs.where(~F.coalesce(_fold(7) == 2, F.lit(False))))
    return class_lm.score(docs, model, words).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets by kind, and the places of all of them."""
    found = secret_scan.scan(read_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERNS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, root, "documents"), bpe.vocabulary_path()).select(
        "doc_id", (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier."""
    return substring_dedup.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def copied_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one has."""
    return suffix_dedup.remove_copies(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``; those without turns need none."""
    counts, repaired = conversation_repair.repair(turns)
    known = conversations.select(F.col("conv_id").alias("id"))
    same = lambda df: F.col("id").eqNullSafe(df["conv_id"])
    digests = conversation_repair.digests(repaired)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return known.join(counts, same(counts), "left").drop("conv_id").join(digests, same(digests), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most repetitions, and digests of all and of the text without them."""
    found = runs_of_words.find_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards with equally many rows, from 64 that each hold some of the table's files."""
    docs = read_table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    held_by = F.crc32(F.col("_metadata.file_name")) % 64
    docs = docs.select("doc_id", "text", held_by.alias("held_by"))
    sharded = resharding.reshard(docs, F.col("held_by"), size, 40, new_run_dir(spark, "shards"))
    return sharded.select("doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
