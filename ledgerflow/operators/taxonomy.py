"""The spending taxonomy and the keyword classifier as column expressions.

The taxonomy is an ordered table that does not grow with the data.  It is read
once, after a check that it fits in memory, and embedded in the plan as one literal array, so classifying a row is a single
JVM expression: per category, count the keywords found as substrings.  No
join, no shuffle and no Python worker is involved, and the expression stays
the same size whatever the taxonomy holds.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The whole taxonomy goes to every task; a table over this size is no taxonomy.
MAX_TAXONOMY_BYTES = 64 << 20
_LITERAL = "ordinal:int,category:string,keywords:array<string>"


@dataclass(frozen=True)
class Category:
    ordinal: int
    name: str
    keywords: tuple[str, ...]


@dataclass(frozen=True)
class Taxonomy:
    """Ordered categories; lower ordinal wins ties."""

    categories: tuple[Category, ...]

    @staticmethod
    def from_frame(df: DataFrame) -> "Taxonomy":
        """Read a (ordinal, category, keywords) table that fits in memory."""
        rows = df.select("ordinal", "category", "keywords")
        size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        if size > MAX_TAXONOMY_BYTES:
            raise ValueError(f"the taxonomy has {size} bytes; at most {MAX_TAXONOMY_BYTES} fit")
        return Taxonomy(tuple(
            Category(int(r["ordinal"]), r["category"], tuple(k for k in (r["keywords"] or []) if k is not None))
            for r in rows.orderBy("ordinal").collect()))

    # -- expressions ---------------------------------------------------------

    def literal(self) -> Column:
        """The taxonomy as one literal array<struct<ordinal, category, keywords>>."""
        rows = [{"ordinal": c.ordinal, "category": c.name, "keywords": c.keywords} for c in self.categories]
        return literal_array(rows, _LITERAL)

    def _scores_of(self, t: Column) -> Column:
        return F.transform(self.literal(), lambda c: F.size(
            F.filter(c["keywords"], lambda k: t.contains(k))).cast("int"))

    def _labels_of(self, scores: Column) -> Column:
        top = F.array_max(scores)
        picked = F.transform(self.literal(), lambda c, i: F.when(
            (F.element_at(scores, i + 1) == top) & (top > 0), c["category"]))
        return F.filter(picked, lambda x: x.isNotNull())

    def scores(self, text: Column) -> Column:
        """array<int>: per category, how many of its keywords occur in ``text``.

        Keywords are plain substrings (no word boundaries) and each counts once.
        """
        return let(text, self._scores_of)

    def labels(self, text: Column) -> Column:
        """array<string>: every category tied at the top positive score, in order.

        The text and the score array are each bound once, so the optimizer
        cannot re-evaluate them per keyword or per category.
        """
        return let(text, lambda t: let(self._scores_of(t), self._labels_of))

    def with_labels(self, df: DataFrame, text: Column, out: str = "labels") -> DataFrame:
        """Add ``out``: the keyword labels of ``text``."""
        return df.withColumn(out, self.labels(text))

    def scores_array(self, scores: Column) -> Column:
        """array<struct<ordinal, category, score>> over every category."""
        return F.transform(self.literal(), lambda c, i: F.struct(
            c["ordinal"].alias("ordinal"), c["category"].alias("category"),
            F.element_at(scores, i + 1).alias("score")))


def literal_array(rows: list[dict], fields: str) -> Column:
    """``rows`` as one literal array of structs.

    Parsed from one JSON text while planning, which takes one call however
    many rows there are.
    """
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def prototype_texts(taxonomy_df: DataFrame) -> DataFrame:
    """Per category: its name followed by its keywords, joined by single spaces."""
    return taxonomy_df.select(
        "ordinal", "category",
        F.array_join(F.concat(F.array(F.col("category")), F.col("keywords")), " ")
         .alias("prototype_text"))
