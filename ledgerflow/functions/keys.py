"""Deterministic warehouse keys.

Keys are recomputed from row values rather than looked up, so every builder
can derive a foreign key without joining a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*parts: Column) -> Column:
    """Plain concatenation with no separator; a null part is written 'None'."""
    return F.concat(*[F.coalesce(p.cast("string"), F.lit("None")) for p in parts])


def hash_key(text: Column) -> Column:
    """The integer of the first 12 hex digits of the UTF-8 MD5 of ``text``.

    A 48-bit key: H('') = 233223382208256.
    """
    return F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("bigint")


def payment_key(transaction_type: Column, currency: Column, method: Column) -> Column:
    return hash_key(key_text(transaction_type, currency, method))


def category_key(category: Column, merchant: Column) -> Column:
    return hash_key(key_text(category, merchant))


def minute_key(ts: Column) -> Column:
    """yyyyMMddHHmm of a wall-clock timestamp as a number; seconds cut off.

    Taken from the digits of the timestamp's text: functions such as ``hour``
    would first move it into the session's time zone.
    """
    text = ts.cast("string")
    return F.concat(*[F.substring(text, at, size) for at, size in
                      ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]).cast("bigint")


def minute_of_key(date_id: Column) -> Column:
    """The minute (timestamp without zone) a minute key stands for."""
    return F.to_timestamp_ntz(date_id.cast("string"), F.lit("yyyyMMddHHmm"))


def money(amount: Column) -> Column:
    """A double amount as decimal(18,2), rounded half up from its shortest form."""
    return amount.try_cast("decimal(18,2)")
