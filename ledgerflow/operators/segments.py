"""Segments of payers with similar spending, by k-means over their category shares.

Payers with the same shares are one weighted point, so the work follows the
number of different profiles.  Only the centres, a few rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100
MOVED = 1e-12  # centres that move by a smaller squared distance have settled

Centres = list[list[float]]


def spending_profiles(fact_categories: DataFrame, categories: Sequence[str]) -> DataFrame:
    """``user_id`` and ``profile``: for each of ``categories``, the share of the payer's facts that have it.

    ``fact_categories`` has a row per transaction_id, user_id and category_type.
    """
    names = F.array(*map(F.lit, categories))
    per_category = fact_categories.groupBy("user_id", "category_type").agg(F.count(F.lit(1)).alias("n"))
    facts = fact_categories.groupBy("user_id").agg(F.count_distinct("transaction_id").alias("n_facts"))
    counts = per_category.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("category_type", "n"))).alias("counts"))
    share = F.transform(names, lambda c: F.coalesce(F.try_element_at("counts", c), F.lit(0)) / F.col("n_facts"))
    return counts.join(facts, "user_id").select("user_id", share.alias("profile"))


def _nearest(profile: Column, centres: Centres) -> Column:
    """The nearest centre as (distance, segment); distance is squared."""
    table = F.array(*[F.array(*map(F.lit, c)) for c in centres])
    return F.array_min(F.transform(table, lambda c, i: F.struct(
        F.aggregate(F.zip_with(profile, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda x, y: x + y).alias("distance"),
        i.alias("segment"))))


def _segments(points: DataFrame, centres: Centres) -> list:
    """Of each segment that has points: its mean profile and the profile farthest from its centre."""
    near = points.withColumn("near", _nearest(F.col("profile"), centres))
    means = F.array(*[F.sum(F.get("profile", F.lit(i)) * F.col("weight")) / F.sum("weight") for i in range(len(centres[0]))])
    return near.groupBy(F.col("near.segment").alias("segment")).agg(
        means.alias("mean_profile"), F.max(F.struct("near.distance", "profile")).alias("farthest")).collect()


def _settle(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Move centres to the means of their segments until they stay; an empty segment starts anew at the farthest profile."""
    for _ in range(MAX_ROUNDS):
        found = _segments(points, centres)
        moved = [list(s["mean_profile"]) for s in found]
        shift = max(sum((a - b) ** 2 for a, b in zip(centres[s["segment"]], s["mean_profile"])) for s in found)
        if len(moved) == k and shift < MOVED:
            break
        if len(moved) < k:
            moved.append(list(max(s["farthest"] for s in found)["profile"]))
        centres = moved
    return centres


def find_centres(profiles: DataFrame, k: int = 8, seeds: Sequence[int] = (1, 2, 3, 4)) -> Centres:
    """Centres of ``k`` segments, the best of several starts; with at most ``k`` different profiles, these."""
    points = profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    few = [list(r[0]) for r in points.select("profile").limit(k + 1).collect()]
    if len(few) > k:
        vectors = points.select(array_to_vector("profile").alias("features"), "weight").persist()
        starts = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=MAX_ROUNDS, tol=1e-6).fit(vectors) for seed in seeds]
        best = min(starts, key=lambda model: model.summary.trainingCost)
        vectors.unpersist()
        few = _settle(points, [c.tolist() for c in best.clusterCenters()], k)
    points.unpersist()
    return few


def with_segment(profiles: DataFrame, centres: Centres) -> DataFrame:
    """``profiles`` with the number of the nearest centre."""
    segment = _nearest(F.col("profile"), centres)["segment"] if centres else F.lit(None)
    return profiles.withColumn("segment", segment.cast("int"))


def describe_segments(segmented: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Size of each segment, and its mean share of each category."""
    means = [F.struct(F.lit(c).alias("category"), F.avg(F.get("profile", F.lit(i))).alias("share")) for i, c in enumerate(categories)]
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("n_payers"), F.array(*means).alias("mean_profile"))
