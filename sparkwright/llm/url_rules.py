"""Allow and block decisions for web addresses from editorial rules and mined ones.

Editorial rules name a host and the start of a path. The addresses they cover serve as
labels: FP-growth finds the combinations of address tokens that go with either verdict, and
rules pruned by support and confidence judge the addresses that no editorial rule covers.
Mined rules are held in an inverted index under their rarest token, so an address is only
compared with rules that share a telling token with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.joins import broadcast_if_small
from sparkwright.session import cut_lineage
from sparkwright.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# (verdict, host and path start); a host covers its subdomains, the longest fitting rule wins.
EDITORIAL_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
# Verdict of an address that no rule of either kind fits.
DEFAULT = ALLOW

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def editorial_rule(rules: list[tuple[str, str]] = EDITORIAL_RULES) -> Column:
    """The longest rule (rule, verdict) that fits columns ``host`` and ``path``, else null."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def tokens(url: Column) -> Column:
    """Sorted distinct tokens: words of host labels and path parts, the suffix, and query keys; numbers are one token."""
    def tagged(tag: str, parts: Column) -> Column:
        named = F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.regexp_replace(p, r"\d+", "0"))
        return F.transform(named, lambda p: F.concat(F.lit(tag), p))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    return F.array_sort(F.array_distinct(F.concat(
        tagged("host ", F.split("host", r"[.\-:@]")), tagged("suffix ", F.array(F.regexp_extract("host", r"([^.]*)$", 1))),
        tagged("path ", F.split(F.lower("path"), r"[/.\-_]")),
        tagged("query ", F.transform(F.split(query, "&"), lambda p: F.split(p, "=")[0])))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, verdict, confidence, support, lift) from rows of ``tokens`` and ``verdict``.

    A rule stays when at least ``min_support`` of the rows hold its tokens with the verdict and
    at least ``min_confidence`` of the rows with its tokens have it, more than without it.
    """
    verdict = F.concat(F.lit("verdict "), F.col("verdict"))
    baskets = labelled.where("verdict is not null").select(F.array_union("tokens", F.array(verdict)).alias("items"))
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, verdict string, confidence double, support double, lift double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.where(F.col("consequent")[0].startswith("verdict ") & (F.col("lift") > 1))
            .select(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], " ", -1).alias("verdict"),
                    "confidence", "support", "lift"))


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Best rule for every distinct ``tokens`` of ``baskets`` that has one: (tokens, mined).

    Of several fitting rules the one with the highest confidence wins, then the one with more
    tokens, then the better supported; the token text settles what is left.
    """
    distinct = baskets.select("tokens").distinct()
    common = (distinct.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("sets")))
    listed = rules.select("*", F.explode("tokens").alias("token")).join(common, "token")
    index = (listed.groupBy("tokens", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("sets", "token")).alias("token"))
             .select("token", F.struct("confidence", F.size("tokens").alias("size"), "support", "tokens", "verdict").alias("mined")))
    posted = distinct.select("tokens", F.explode("tokens").alias("token")).join(broadcast_if_small(index), "token")
    return (posted.where(F.size(F.array_except("mined.tokens", "tokens")) == 0)
            .groupBy("tokens").agg(F.max("mined").alias("mined")))


def judge(pages: DataFrame, rules: list[tuple[str, str]] = EDITORIAL_RULES, min_support: float = MIN_SUPPORT,
          min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """page_id, host, path, rule, verdict, mined_rule and confidence of every row of ``pages``.

    ``rule`` is the editorial rule that decided, else null; then ``mined_rule`` and
    ``confidence`` tell the mined one, if any fits. Null and malformed addresses have an empty
    host and path and get the default verdict. Repeated rows are kept.
    """
    parsed = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = cut_lineage(parsed.select("page_id", "host", "path", editorial_rule(rules).alias("editorial"), tokens(F.col("url")).alias("tokens")))
    mined = cut_lineage(mine_rules(judged.select("tokens", "editorial.verdict"), min_support, min_confidence))
    open_rows = judged.where("editorial is null")
    best = broadcast_if_small(cut_lineage(match_rules(open_rows, mined)))
    decided = judged.where("editorial is not null").select(
        "page_id", "host", "path", "editorial.rule", "editorial.verdict",
        F.lit(None).cast("string").alias("mined_rule"), F.lit(None).cast("double").alias("confidence"))
    return decided.unionByName(open_rows.join(best, "tokens", "left").select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.coalesce("mined.verdict", F.lit(DEFAULT)).alias("verdict"),
        F.array_join("mined.tokens", " + ").alias("mined_rule"), "mined.confidence"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for the address of every crawled page."""
    return judge(read_table(spark, source_dir, "pages"))
