"""Keyword categorisation of free text by lemmas, as joins instead of per-row code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.joins import broadcast_if_small


def categorize_text(df: DataFrame, key: str, text: str, lexicon: DataFrame, rules: DataFrame) -> DataFrame:
    """Category of each row's text: the first rule (lowest priority) whose keyword is one of its lemmas.

    ``lexicon`` maps word forms to lemmas (columns form, lemma); a word without an entry
    is its own lemma. ``rules`` has priority, keyword, category_id and category. Texts are
    lower-cased and split on non-letters; tokens, lemmas and rules are joined, and the
    minimum (priority, category) per key wins. Rows with no match get NULL category.
    """
    tokens = df.select(key, F.explode(F.split(F.lower(F.col(text)), r"[^\p{L}]+")).alias("form")).where(
        F.col("form") != "").distinct()
    lemmas = tokens.join(broadcast_if_small(lexicon.select("form", "lemma")), "form", "left").select(
        key, F.coalesce(F.col("lemma"), F.col("form")).alias("keyword"))
    hits = lemmas.join(broadcast_if_small(rules.select("priority", "keyword", "category_id", "category")), "keyword")
    best = hits.groupBy(key).agg(F.min(F.struct("priority", "category_id", "category")).alias("_b"))
    return df.join(best, key, "left").select(
        *df.columns, F.col("_b.category_id").alias("category_id"), F.col("_b.category").alias("category"))
