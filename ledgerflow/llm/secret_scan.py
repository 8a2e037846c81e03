"""Secrets in texts, judged by who owns them across the whole corpus.

Candidates are found by pattern.  The hash of each is then counted over
distinct repositories and owners: a key that many owners have is an example
that was copied around, one that a single owner has looks live.  Long tokens
that only mix letters and digits count as secrets if they look live in this
sense.  All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import stored
from ledgerflow.operators.taxonomy import let

# kind: pattern, the group that holds the secret, its least length; in the order used for ties
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
OPAQUE = ("opaque", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
ORDER = [*PATTERNS, OPAQUE[0]]
_CHUNK = 128  # items; long arrays are handled in chunks, as adding to an array copies it
_SPAN = "struct<start:int,end:int,rank:int,value:string>"


def _chunks(items: Column) -> Column:
    """An array cut into arrays of up to ``_CHUNK`` items."""
    return let(items, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _CHUNK).cast("int")),
                                               lambda i: F.slice(all_, i * _CHUNK + 1, F.lit(_CHUNK))))


def _sums_before(sizes: Column) -> Column:
    """For each item of a short array, the sum of those before it."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(sizes, first, lambda done, size: F.struct(
        (done["at"] + size).alias("at"), F.concat(done["sums"], F.array(done["at"])).alias("sums")), lambda done: done["sums"])


def _starts(sizes: Column) -> Column:
    """As :func:`_sums_before`, for an array of any length: first over its chunks, then within each."""
    total = lambda chunk: F.aggregate(chunk, F.lit(0), lambda a, b: a + b)
    return let(_chunks(sizes), lambda chunks: let(_sums_before(F.transform(chunks, total)), lambda before: F.flatten(
        F.transform(chunks, lambda chunk, i: F.transform(_sums_before(chunk), lambda at: at + F.get(before, i))))))


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in characters; the text between matches gives their places."""
    def all_groups(g: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(g))

    def listed(matches: Column, values: Column, gaps: Column) -> Column:
        sizes = F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        return let(_starts(sizes), lambda starts: F.transform(matches, lambda m, i: let(
            F.get(starts, i) + F.length(F.get(gaps, i)), lambda start: F.struct(
                start.alias("start"), (start + F.length(m)).alias("end"), F.lit(rank).alias("rank"), F.get(values, i).alias("value")))))

    # each array is bound once; a column that is named again would be worked out again for every match
    found = let(all_groups(0), lambda matches: let(all_groups(group), lambda values: let(
        F.split(text, pattern, -1), lambda gaps: listed(matches, values, gaps))))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def _apart(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap none of ``known``, which are compared chunk by chunk."""
    chunks = F.transform(_chunks(F.array_sort(known)), lambda chunk: F.struct(
        F.get(chunk, F.lit(0))["start"].alias("start"), F.array_max(F.transform(chunk, lambda k: k["end"])).alias("end"), chunk.alias("spans")))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    return F.when(F.size(known) == 0, spans).otherwise(let(chunks, lambda parts: F.filter(spans, lambda s: ~F.exists(
        parts, lambda part: overlap(part, s) & F.exists(part["spans"], lambda k: overlap(k, s))))))


def candidates(text: Column) -> Column:
    """Array of spans (start, end, rank of the kind, value) in a text that isn't null."""
    opaque = F.filter(_spans(text, len(PATTERNS), *OPAQUE[1:]),
                      lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    return let(F.concat(*[_spans(text, i, *PATTERNS[kind]) for i, kind in enumerate(PATTERNS)]),
               lambda known: F.concat(known, let(opaque, lambda spans: _apart(spans, known))))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repository_col: str | None = None, common_owners: int = 3) -> DataFrame:
    """``id_col``, ``text_hash`` and ``spans`` for every row.

    Each span has ``kind``, ``start``, ``end`` (exclusive), ``value_hash``,
    ``owners``, ``repositories`` and ``live``: whether fewer than
    ``common_owners`` owners have the value.  Spans are sorted by start, then
    kind.  ``opaque`` spans are only reported if live.  Without a
    ``repository_col`` each document is a repository; null owners count as one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(owner_col).alias("owner"),
        F.col(repository_col or id_col).alias("repository"), F.monotonically_increasing_id().alias("row"),
        candidates(text).alias("found")), "secret-candidates")
    spans = (found.select("row", "owner", "repository", F.explode("found").alias("span"))
             .withColumn("value_hash", F.sha2("span.value", 256)))
    owned = (spans.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
             .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    live = F.col("owners") < common_owners
    judged = (spans.join(owned, "value_hash").where(live | (F.col("span.rank") < len(PATTERNS)))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.rank", "span.end", "value_hash", "owners", "repositories", live.alias("live")))).alias("judged")))
    kinds = F.array(*map(F.lit, ORDER))
    named = F.transform(F.coalesce("judged", F.array()), lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["value_hash"].alias("value_hash"), s["owners"].alias("owners"), s["repositories"].alias("repositories"),
        s["live"].alias("live")))
    return found.join(judged, "row", "left").select(F.col("doc").alias(id_col), "text_hash", named.alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every live secret in ``text_col`` replaced by ``mask``; examples stay.

    Takes the options of :func:`scan`.  Null texts stay null.
    """
    live = (scan(docs, id_col, text_col, **options)
            .select(F.col(id_col).alias("_secret_doc"), F.col("text_hash").alias("_secret_hash"),
                    F.filter("spans", lambda s: s["live"]).alias("_secret_spans"))
            .where(F.size("_secret_spans") > 0).dropDuplicates(["_secret_doc", "_secret_hash"]))
    text = F.col(text_col)

    def cover(done: Column, s: Column) -> Column:
        between = text.substr(done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask)))
                        .otherwise(done["text"]).alias("text"))

    masked = F.aggregate("_secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cover,
                         lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.length(text))))
    same = F.col(id_col).eqNullSafe(F.col("_secret_doc")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_secret_hash"))
    return (docs.join(live, same, "left").withColumn(text_col, F.when(F.col("_secret_spans").isNull(), text).otherwise(masked))
            .drop("_secret_doc", "_secret_hash", "_secret_spans"))
