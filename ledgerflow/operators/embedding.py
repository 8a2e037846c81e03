"""Embedding classification: cosine similarity of text vectors to category vectors.

Category vectors are a small table that does not grow (one vector per
taxonomy category).  They are read once, checked against a size bound and
embedded in the plan as a literal array, so scoring a text is one JVM
expression per row: no cross join, no shuffle, no Python.  All arithmetic is
in double precision; a zero vector scores 0 against everything.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.vectors import as_doubles, dot, norm
from ledgerflow.operators.taxonomy import let

# All category vectors go to every task.
MAX_VECTOR_VALUES = 4 << 20
DEFAULT_THRESHOLD = 0.3
DEFAULT_CAP = 3


@dataclass(frozen=True)
class Prototypes:
    """(ordinal, category, vector) rows with precomputed norms."""

    rows: tuple[tuple[int, str, tuple[float, ...], float], ...]

    @staticmethod
    def from_frame(df: DataFrame, vector_col: str = "vector") -> "Prototypes":
        values = df.agg(F.sum(F.size(vector_col))).first()[0] or 0
        if values > MAX_VECTOR_VALUES:
            raise ValueError(f"the category vectors have {values} values; at most {MAX_VECTOR_VALUES} fit")
        got = df.select("ordinal", "category", vector_col).orderBy("ordinal").collect()
        rows = []
        for r in got:
            vec = tuple(float(x) for x in (r[vector_col] or []))
            rows.append((int(r["ordinal"]), r["category"], vec, math.sqrt(sum(x * x for x in vec))))
        return Prototypes(tuple(rows))

    def literal(self) -> Column:
        """All prototypes as one literal array, parsed from one JSON text while planning."""
        rows = [{"ordinal": o, "category": c, "vector": v, "norm": n} for o, c, v, n in self.rows]
        return F.from_json(F.lit(json.dumps(rows)),
                           "array<struct<ordinal:int,category:string,vector:array<double>,norm:double>>")

    def similarities(self, vector: Column) -> Column:
        """array<struct<ordinal, category, similarity>> for one text vector."""
        def score(v):
            def with_norm(nv):
                return F.transform(self.literal(), lambda p: F.struct(
                    p["ordinal"].alias("ordinal"), p["category"].alias("category"),
                    F.when((nv == 0) | (p["norm"] == 0), F.lit(0.0))
                     .otherwise(dot(v, p["vector"]) / (nv * p["norm"])).alias("similarity")))
            return let(norm(v), with_norm)
        return let(as_doubles(vector), score)


def ranked(sims: Column) -> Column:
    """Similarities sorted best first, ties to the lower ordinal."""
    keyed = F.transform(sims, lambda s: F.struct((-s["similarity"]).alias("k"),
                                                 s["ordinal"].alias("ordinal"),
                                                 s["category"].alias("category"),
                                                 s["similarity"].alias("similarity")))
    return F.sort_array(keyed)


def distinct_vectors(text_vectors: DataFrame) -> DataFrame:
    """One row per text that has a vector (equal texts carry equal vectors)."""
    return (text_vectors.where(F.col("vector").isNotNull())
                        .groupBy("text").agg(F.any_value("vector").alias("vector")))


def with_ranked(texts: DataFrame, protos: Prototypes) -> DataFrame:
    return texts.withColumn("_ranked", ranked(protos.similarities(F.col("vector"))))


def cosine_scores(texts: DataFrame, protos: Prototypes) -> DataFrame:
    sims = texts.select("text", F.inline(protos.similarities(F.col("vector"))))
    return sims.select("text", "ordinal", "category", "similarity")


def label_expr(ranked_col: Column, threshold: float, cap: int) -> tuple[Column, Column]:
    passing = F.filter(ranked_col, lambda s: s["similarity"] > F.lit(threshold))
    labels = F.when(F.size(passing) > 0, F.transform(F.slice(passing, 1, cap), lambda s: s["category"])) \
              .otherwise(F.array(F.element_at(ranked_col, 1)["category"]))
    return labels, F.size(passing).cast("int")


def embedding_labels(texts: DataFrame, protos: Prototypes, threshold: float = DEFAULT_THRESHOLD,
                     cap: int = DEFAULT_CAP) -> DataFrame:
    r = with_ranked(texts, protos)
    labels, n = label_expr(F.col("_ranked"), threshold, cap)
    return r.select("text", labels.alias("labels"), n.alias("n_candidates"))


def best_category(texts: DataFrame, protos: Prototypes) -> DataFrame:
    best = F.element_at(F.col("_ranked"), 1)
    return with_ranked(texts, protos).select("text", best["category"].alias("best_category"),
                                             best["similarity"].alias("best_similarity"))


def top_k(texts: DataFrame, protos: Prototypes, k: int = 3) -> DataFrame:
    r = with_ranked(texts, protos)
    picked = r.select("text", F.posexplode(F.slice("_ranked", 1, k)).alias("_pos", "_s"))
    return picked.select("text", (F.col("_pos") + 1).cast("int").alias("rank"),
                         F.col("_s.category").alias("category"),
                         F.col("_s.similarity").alias("similarity"))
