"""Text normalisation shared by the classifier and the profiling jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_edge_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner space."""
    return F.trim(text, F.lit(UNICODE_WHITE_SPACE))


def classifier_text(description: Column, merchant: Column) -> Column:
    """The text the classifier sees for a transaction.

    Description and merchant (a null read as ''), joined by one space, edge
    white space removed, then full Unicode lower case.
    """
    joined = F.concat(F.coalesce(description, F.lit("")), F.lit(" "),
                      F.coalesce(merchant, F.lit("")))
    return F.lower(strip_edge_space(joined))


def fold_name(value: Column) -> Column:
    """Edge white space removed and lower-cased: names equal up to case/padding."""
    return F.lower(strip_edge_space(value))
