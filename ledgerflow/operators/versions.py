"""Run-length versioning of an attribute over an ordered key, skew-safe.

A version starts at a key's first row and wherever its attributes differ
from the previous row (nulls compare equal).  A plain window partitioned by
the key would put every row of a hot key (one payer may hold a third of all
rows) into one task.  Instead rows are windowed per (key, chunk of the
order column), where a chunk spans ``chunk_width`` order values and so holds
at most that many rows of any key.  Only one summary row per chunk crosses
chunk borders, through a second, much smaller window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 20


def run_versions(rows: DataFrame, key: str, order: str, attrs: Sequence[str],
                 chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Versions of ``attrs`` per ``key`` in ``order``.

    ``rows`` must hold one row per (key, order).  Output columns: key,
    version (1, 2, ... per key), the attributes, valid_from_seq (order of the
    version's first row) and valid_to_seq (order where the next version
    starts, null for the latest).
    """
    attrs = list(attrs)
    r = (rows.select(key, order, *attrs)
             .withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_width)).cast("bigint"))
             .withColumn("_val", F.struct(*attrs)))

    # Previous row inside the chunk; the first row of a chunk looks at the
    # last row of the key's previous chunk instead.
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    r = r.withColumn("_prev", F.lag("_val").over(in_chunk))
    per_key = Window.partitionBy(key).orderBy("_chunk")
    last_of_chunk = (r.groupBy(key, "_chunk").agg(F.max_by("_val", order).alias("_last"))
                      .withColumn("_before", F.lag("_last").over(per_key))
                      .select(key, "_chunk", "_before"))
    r = r.join(last_of_chunk, [key, "_chunk"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    starts = (r.where(prev.isNull() | ~F.col("_val").eqNullSafe(prev))
               .select(key, order, "_chunk", *attrs))

    # Number the starts: local rank inside the chunk plus the starts of all
    # earlier chunks; a version ends where the next start begins.
    starts = (starts.withColumn("_local", F.row_number().over(in_chunk))
                    .withColumn("_next", F.lead(order).over(in_chunk)))
    per_chunk = (starts.groupBy(key, "_chunk")
                       .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")))
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = (per_chunk.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                          .withColumn("_next_chunk_first", F.lead("_first").over(per_key))
                          .select(key, "_chunk", "_offset", "_next_chunk_first"))
    out = starts.join(per_chunk, [key, "_chunk"])
    return out.select(
        key,
        (F.col("_offset") + F.col("_local")).cast("int").alias("version"),
        *attrs,
        F.col(order).alias("valid_from_seq"),
        F.coalesce(F.col("_next"), F.col("_next_chunk_first")).alias("valid_to_seq"))
