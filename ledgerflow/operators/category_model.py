"""A category model learned from the texts that keywords can label.

Texts with exactly one keyword category teach a naive Bayes model which words
and letter sequences go with it.  Training is one pass of counts; the model
has one row per category and one column per hashed feature, whatever the data.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
GRAM = 5  # letters


def features(text: Column) -> Column:
    """The distinct words of a text, and its distinct sequences of ``GRAM`` characters."""
    words = F.split(text, r"[^\p{L}\p{Nd}]+")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.concat(F.lit("~"), F.substring(text, i, F.lit(GRAM))))
    return F.array_distinct(F.concat(F.filter(words, lambda w: w != ""), grams))


def _vectors(texts: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(
        texts.withColumn("words", features(F.col("text"))))


class CategoryModel:
    """Gives any text one of the categories seen in training."""

    def __init__(self, model: NaiveBayesModel, categories: list[str]):
        self.model = model
        self.categories = categories

    @staticmethod
    def train(known: DataFrame) -> CategoryModel | None:
        """Learn from ``text`` and ``category``; None without rows."""
        categories = sorted(r[0] for r in known.select("category").distinct().collect())  # at most the taxonomy's
        if not categories:
            return None
        label = F.array_position(F.array(*map(F.lit, categories)), F.col("category")) - 1
        model = NaiveBayes(smoothing=0.1).fit(_vectors(known).select("features", label.cast("double").alias("label")))
        return CategoryModel(model, categories)

    def predict(self, texts: DataFrame) -> DataFrame:
        """``texts`` with a column ``category``."""
        names = F.array(*map(F.lit, self.categories))
        told = self.model.transform(_vectors(texts))
        return told.select(*texts.columns, F.get(names, F.col("prediction").cast("int")).alias("category"))
