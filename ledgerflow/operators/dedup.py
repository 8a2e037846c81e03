"""First-row-per-key and row-distinct operators.

"The first row for a key wins" is an aggregation, not a window: ``min_by``
over the ordering columns is combined map-side before the shuffle, so a key
that holds a third of all rows (a hot payer account, an empty id) still
reaches its reducer as one partial row per map task instead of as a third of
the data in a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], extra_aggs: Sequence = ()) -> DataFrame:
    """One row per ``keys``: ``values`` from the row with the smallest ``order``.

    ``order`` columns are compared left to right; they should identify a row
    (e.g. arrival_seq then file_path) so the choice is deterministic.
    ``extra_aggs`` are further aggregate columns computed over the same group.
    """
    pick = F.min_by(F.struct(*[F.col(v) for v in values]),
                    F.struct(*[F.col(o) for o in order])).alias("_first")
    grouped = df.groupBy(*keys).agg(pick, *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in set(keys) | {"_first"}]
    return grouped.select(*keys, *[F.col("_first")[v].alias(v) for v in values], *extra_names)


def first_values_by_key(df: DataFrame, key: str, values: Sequence[str], at: str) -> DataFrame:
    """One row per ``key``, where the key is a hash of ``values``: the values with the smallest ``at``.

    Rows are first grouped by their values, which needs no sort.  Only tuples
    whose keys collide are left to compare, by first arrival and then by value.
    """
    tuples = df.groupBy(key, *values).agg(F.min(at).alias(at))
    first = F.array_min(F.collect_list(F.struct(at, *values))).alias("_first")
    return tuples.groupBy(key).agg(first).select(key, *[F.col("_first")[v].alias(v) for v in values])


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over every column but ``ignore`` (nulls compare equal)."""
    cols = [c for c in df.columns if c not in set(ignore)]
    return df.select(*cols).distinct()
