"""Text vectors for the embedding classifier.

Any function from a text column to an ``array<float>`` column can serve as an
encoder, for example a pandas UDF around a sentence model.  The one here needs
no model: it hashes the words and letter triples of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.operators.taxonomy import let

Encoder = Callable[[Column], Column]


def hashed_vector(text: Column, dim: int = 48) -> Column:
    """Unit vector of signed feature counts; zeros for an empty or null text.

    Texts that share words or parts of words get similar vectors, and equal
    texts equal ones.
    """
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    words = F.filter(F.split(padded, r"\s+"), lambda w: w != "")
    triples = let(padded, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t) - 2, F.lit(1))),
                                                lambda i: F.substring(t, i, F.lit(3))))
    hashes = F.when(F.trim(padded) == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.concat(words, triples), lambda token: F.xxhash64(token)))
    counts = let(hashes, lambda all_: F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda place: F.aggregate(
        all_, F.lit(0.0), lambda total, h: total + F.when(F.pmod(h, F.lit(dim)) != place, 0.0).when(h < 0, -1.0).otherwise(1.0))))
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    return let(counts, lambda v: let(length(v), lambda n: F.transform(
        v, lambda x: F.when(n > 0, x / n).otherwise(0.0).cast("float"))))
