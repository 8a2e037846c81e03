"""Validation and typing rules for raw transaction fields.

All rules are plain column expressions, so they run inside whole-stage code
generation and work the same in batch and streaming plans.  Regular
expressions gate Spark's casts: Spark alone would accept forms the Silver
rules reject (``12d``, ``2024``, a padded date) and the regexes make the
accepted language explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_edge_space

# An amount, once edge white space is removed: a decimal number with optional
# sign, fraction and exponent, or NaN / Infinity in any letter case.
AMOUNT_PATTERN = (
    r"(?i)^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|infinity)\z"
)

# A transaction date: yyyy-MM-dd, optionally 'T' or one space and HH:mm,
# HH:mm:ss or HH:mm:ss with 1 to 6 fraction digits, then an optional zone
# offset that is ignored.  Group 1 is the date, group 2 the time of day.
DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)


def email_ok(email: Column) -> Column:
    """An email passes when it contains '@'; null fails."""
    return F.coalesce(F.instr(email, "@") > 0, F.lit(False))


def amount_text(amount: Column) -> Column:
    """The raw amount with edge white space removed."""
    return strip_edge_space(amount)


def parse_amount(amount: Column) -> Column:
    """The amount as a double, or null when it is not a number by the rule."""
    text = amount_text(amount)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def amount_ok(parsed_amount: Column) -> Column:
    """A parsed amount passes when it is above zero; NaN counts as above."""
    return F.coalesce(
        (parsed_amount > F.lit(0.0)) | F.isnan(parsed_amount), F.lit(False)
    )


def parse_transaction_date(date: Column) -> Column:
    """The date as a timestamp without zone, or null when it fails the rule.

    Offsets are dropped, keeping the wall time; impossible calendar dates and
    times (Feb 30, hour 24) come back null from the cast.
    """
    day = F.regexp_extract(date, DATE_PATTERN, 1)
    time = F.regexp_extract(date, DATE_PATTERN, 2)
    iso = F.concat(day, F.lit("T"), F.when(time == "", F.lit("00:00")).otherwise(time))
    return F.when(date.rlike(DATE_PATTERN), iso.try_cast("timestamp_ntz"))


def finite_below(amount: Column, limit: float = 1e16) -> Column:
    """True for a finite amount below ``limit`` (the fact table's range)."""
    return (~F.isnan(amount)) & (amount < F.lit(limit)) & (amount > F.lit(float("-inf")))
