"""Language of texts by Bayesian fusion of what they say and where they come from.

Four kinds of evidence are multiplied: the likelihood of the text under character trigram
models, how often each language carries the declared one, and a prior for the host, smoothed
towards the prior of its address suffix, which is smoothed towards that of the corpus. Host
and suffix priors are grouped sums of the text posteriors of their rows; a row's own share
is taken out before its host speaks for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.html_text import extract_text
from sparkwright.llm.tokens import chunks
from sparkwright.operators.joins import broadcast_if_small
from sparkwright.session import cut_lineage
from sparkwright.sources.tables import read_table

# Rows with a declared language that the trigram models are fitted on at most (in expectation).
TRAINING_ROWS = 20_000
# Rows a language needs to get a model; in a small corpus this share of the rows is enough.
LANGUAGE_ROWS = 10
LANGUAGE_SHARE = 0.001
BUCKETS = 1 << 13
# A text counts as at most this many independent trigrams, since neighbours overlap and repeat.
TEXT_EVIDENCE = 40.0
# Rows a suffix or the corpus counts for in the prior below it.
PRIOR_ROWS = 10.0
# Language given to texts no evidence decides.
UNKNOWN = "und"
# Below an even chance no language is named; a text half in another language keeps its main one.
MIN_PROBABILITY = 0.5

_SPACE = np.arange(256, dtype=np.uint32)
_SPACE[:65] = _SPACE[91:97] = _SPACE[123:128] = 32


@dataclass
class TrigramModels:
    """Log probabilities of hashed trigrams, one row per language."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte; 0 is kept for runs without letters."""
    letters = _SPACE[data]
    letters = np.r_[letters, [32, 32]].astype(np.uint32)
    packed = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    bucket = (packed * np.uint32(2654435761)) >> np.uint32(32 - 13)
    return np.where(packed == 0x202020, 0, np.maximum(bucket, 1))


def declared_language(value: Column) -> Column:
    """Primary part of a language tag, lower-cased; null when there is none."""
    return F.nullif(F.regexp_extract(F.lower(value), r"^\s*([a-z]{2,8})(?:[-_]|\s*$)", 1), F.lit(""))


def train(rows: DataFrame, max_rows: int = TRAINING_ROWS) -> TrigramModels:
    """Trigram models from the declared languages of at most about ``max_rows`` of ``rows`` (key, text, declared).

    Every language has its own part of the training rows, so that a rare one is learned from all
    its rows however large the corpus is.
    """
    labelled = rows.where("declared is not null")
    declared_rows = cut_lineage(labelled.groupBy("declared").agg(F.count("*").alias("rows")))
    count = declared_rows.agg(F.sum("rows")).first()[0] or 0
    languages = declared_rows.where(F.col("rows") >= min(LANGUAGE_ROWS, LANGUAGE_SHARE * count)).orderBy("rows", "declared").collect()
    names = sorted(r.declared for r in languages)
    if not names:
        return TrigramModels([], np.zeros((0, BUCKETS), dtype=np.float32))
    shares, left = [], float(max_rows)
    for i, language in enumerate(languages):
        # What rare languages do not use is left to the others.
        taken = min(language.rows, left / (len(languages) - i))
        left -= taken
        shares += [F.lit(language.declared), F.lit(int(taken / language.rows * (1 << 40)))]
    drawn = F.pmod(F.xxhash64("key", F.lit("language")), F.lit(1 << 40))
    usable = labelled.where(drawn < F.try_element_at(F.create_map(*shares), "declared")).select("text", "declared")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for declared, group in batch.groupby("declared"):
                total = totals.setdefault(declared, np.zeros(BUCKETS, dtype=np.int64))
                for chunk in chunks(group["text"]):
                    total += np.bincount(_trigrams(chunk.data), minlength=BUCKETS)
        for declared, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"declared": declared, "bucket": found, "seen": total[found]})

    # At most one row per language and bucket.
    table = (usable.mapInPandas(tally, "declared string, bucket int, seen bigint")
             .groupBy("declared", "bucket").agg(F.sum("seen").alias("seen")).toPandas())
    seen = np.zeros((len(names), BUCKETS))
    seen[np.searchsorted(names, table["declared"]), table["bucket"]] = table["seen"]
    seen[:, 0] = 0
    weights = np.log((seen + 0.5) / (seen.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    weights[:, 0] = 0
    return TrigramModels(names, weights.astype(np.float32))


def _text_evidence(models: TrigramModels) -> Column:
    """Log likelihood of the text column under each language, less the greatest."""

    def score(texts: pd.Series) -> pd.Series:
        found = []
        for chunk in chunks(texts):
            bucket = _trigrams(chunk.data)
            starts = chunk.text_starts[:-1]
            sums = np.stack([np.add.reduceat(w[bucket], starts, dtype=np.float64) for w in models.weights], axis=1)
            used = np.add.reduceat((bucket > 0).astype(np.int64), starts)
            sums *= np.minimum(1.0, TEXT_EVIDENCE / np.maximum(used, 1))[:, None]
            found += list(sums - sums.max(axis=1, keepdims=True))
        return pd.Series(found)

    return F.pandas_udf(score, "array<double>")("text")


def _normal(values: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(values)
    weights = F.transform(values, lambda v: F.exp(v - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _sums(probabilities: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(probabilities)[i]) for i in range(size)])


def _smoothed(counts: Column, above: Column) -> Column:
    """Shares of ``counts`` joined by ``PRIOR_ROWS`` rows spread like ``above``."""
    total = F.aggregate(counts, F.lit(PRIOR_ROWS), lambda a, b: a + b)
    return F.zip_with(counts, above, lambda n, p: (n + PRIOR_ROWS * p) / total)


def identify(rows: DataFrame, models: TrigramModels | None = None) -> DataFrame:
    """Language, probability and text_language of every row of ``rows`` (key, text, declared, host, suffix).

    ``text_language`` is what the text alone suggests. A text without letters, or one whose best
    language stays under ``MIN_PROBABILITY``, is ``und``. Null texts count as empty; a null
    declaration, host or suffix is no evidence or counts as a value of its own. Repeated rows are
    kept. Without any declared language there is no model and everything is ``und``.
    """
    models = models or train(rows)
    size = len(models.languages)
    if not size:
        return rows.select("key", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"),
                           F.lit(UNKNOWN).alias("text_language"))
    # Texts are read once; what goes on is a few numbers per row.
    scored = cut_lineage(rows.select("key", "declared", F.coalesce("host", F.lit("")).alias("host"),
                                     F.coalesce("suffix", F.lit("")).alias("suffix"),
                                     F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"),
                                     _text_evidence(models).alias("text"))
                         .withColumn("own", F.when(F.col("has_letters"), _normal(F.col("text")))
                                     .otherwise(F.lit([0.0] * size))))
    hosts = cut_lineage(scored.groupBy("suffix", "host").agg(_sums("own", size).alias("host_counts")))
    suffixes = hosts.groupBy("suffix").agg(_sums("host_counts", size).alias("suffix_counts"))
    corpus = suffixes.agg(_sums("suffix_counts", size)).first()[0] or [0.0] * size
    base = [(n + 1) / (sum(corpus) + size) for n in corpus]
    priors = (hosts.join(broadcast_if_small(suffixes), "suffix")
              .select("suffix", "host", "host_counts", _smoothed(F.col("suffix_counts"), F.lit(base)).alias("above")))
    # P(declared | language), from how the text posteriors of each declaration are spread.
    known = F.when(F.col("declared").isin(models.languages), F.col("declared"))
    spread = {r[0]: r[1] for r in scored.groupBy(known).agg(_sums("own", size)).collect() if r[0]}
    carried = [[(spread.get(d, [0.0] * size)[i] + (2.0 if d == language else 0.5)) for i, language in enumerate(models.languages)]
               for d in models.languages]
    totals = [sum(row[i] for row in carried) for i in range(size)]
    declared = F.create_map(*[c for d, row in zip(models.languages, carried)
                              for c in (F.lit(d), F.lit([float(np.log(n / t)) for n, t in zip(row, totals)]))])
    own_prior = _smoothed(F.zip_with("host_counts", "own", lambda n, p: F.greatest(n - p, F.lit(0.0))), F.col("above"))
    joined = scored.join(broadcast_if_small(priors), ["suffix", "host"])
    fused = F.zip_with(F.zip_with(F.col("text"), own_prior, lambda t, p: t + F.log(p)),
                       F.coalesce(F.try_element_at(declared, "declared"), F.lit([0.0] * size)), lambda a, b: a + b)
    names = F.lit(models.languages)
    chance = F.array_max("chances")
    return (joined.withColumn("chances", _normal(fused))
            .select("key", F.when(F.col("has_letters") & (chance >= MIN_PROBABILITY),
                                  names[F.array_position("chances", chance).cast("int") - 1]).otherwise(UNKNOWN).alias("language"),
                    chance.alias("probability"),
                    F.when(F.col("has_letters"), names[F.array_position("text", F.array_max("text")).cast("int") - 1])
                    .otherwise(UNKNOWN).alias("text_language")))


def document_rows(docs: DataFrame) -> DataFrame:
    """Documents as input of ``identify``: the source plays the host, there is no address."""
    return docs.select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("page_id")).alias("key"),
                       "text", declared_language(F.col("lang")).alias("declared"), F.col("source").alias("host"),
                       F.lit(None).cast("string").alias("suffix"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Pages as input of ``identify``: main text, the html element's lang, host and last part of the host."""
    host = F.lower(F.regexp_extract("url", r"://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    markup = F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z_-]+)", 1)
    return pages.select(F.struct(F.lit(None).cast("bigint").alias("doc_id"), F.col("page_id").cast("bigint").alias("page_id")).alias("key"),
                        extract_text("html").alias("text"), declared_language(markup).alias("declared"), host.alias("host"),
                        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"))


def corpus_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document and every crawled page; one of doc_id and page_id is set."""
    rows = (document_rows(read_table(spark, source_dir, "documents"))
            .unionByName(page_rows(read_table(spark, source_dir, "pages"))))
    return identify(rows).select("key.doc_id", "key.page_id", "language", "probability", "text_language")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an identified language, columns unchanged.

    Rows without doc_id cannot be looked up in the decisions and stay. When no document declares
    a language there is nothing to judge by, and all stay.
    """
    rows = document_rows(docs)
    models = train(rows)
    if not models.languages:
        return docs
    rejected = (identify(rows, models).where((F.col("language") == UNKNOWN) & F.col("key.doc_id").isNotNull())
                .select("key.doc_id").distinct())
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
