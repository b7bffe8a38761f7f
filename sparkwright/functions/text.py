"""Text cleaning and typed parsing of dirty text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings accepted as boolean values, matched exactly (case-sensitive).
TRUE_WORDS = ["true", "t", "1", "yes", "on"]
FALSE_WORDS = ["false", "f", "0", "no", "off"]


def parse_flag(col: Column, true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Boolean from text: listed true and false spellings, anything else NULL.

    Spark's own cast accepts 'y' and rejects 'on', so the lists are matched directly.
    """
    return F.when(col.isin(*true_words), F.lit(True)).when(col.isin(*false_words), F.lit(False))


def flag_as_int(col: Column) -> Column:
    """1 for true, 0 for false or NULL."""
    return F.when(col, F.lit(1)).otherwise(F.lit(0))


def to_int_or_null(col: Column) -> Column:
    """Integer from text or number, NULL when it is not an integer."""
    return col.try_cast("int")
