"""Sampling documents so that their tokens meet target shares by source, language and topic.

Tokens are summed per cell (source, language, topic). Iterative proportional fitting rakes
the cell weights: it scales them to the target of one marginal after another until all
marginals agree. A document's sampling probability is its cell's weight over its tokens,
scaled to the wanted sample size. Everything runs as DataFrame operations.

Topics are clusters of the word-frequency vectors of all documents.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from sparkwright.session import checkpoint_dir, cut_lineage
from sparkwright.sources.tables import read_table

MARGINALS = ("source", "lang", "topic")
TOPICS = 8
TOPIC_BUCKETS = 1 << 10
# Targets flatten the corpus: a value's share is raised to this power and rescaled.
FLATTEN = 0.7
# Share of all tokens that the sample holds.
KEEP = 0.5
TOLERANCE = 1e-3
# Rakings over all marginals between two looks at the error, and looks at most.
SWEEPS, LOOKS = 3, 12
SEED = 29


def word_counts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with all that later steps need of ``text``, which is dropped.

    Added are tokens (words between white space; 0 for null), ``_counts`` (hashed word
    frequencies) and ``_draw`` (a number from 0 to 1 that hashes id and text). The rows are
    stored, so every text is read once.
    """
    rows = (docs.withColumn("_words", F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
            .withColumn("tokens", F.size(F.array_remove("_words", "")).cast("bigint"))
            .withColumn("_draw", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)))
    hashed = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=TOPIC_BUCKETS).transform(rows)
    stored = f"{checkpoint_dir(docs.sparkSession)}/words-{uuid.uuid4().hex}"
    hashed.drop("_words", "text").write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def topic_model(counted: DataFrame, topics: int = TOPICS) -> PipelineModel | None:
    """Clusters of documents by weighted word frequencies; None when the documents do not differ."""
    counts = counted.select("_counts")
    if counts.isEmpty():
        return None
    features = Pipeline(stages=[IDF(inputCol="_counts", outputCol="_weighted"),
                                Normalizer(inputCol="_weighted", outputCol="_vector")]).fit(counts)
    vectors = features.transform(counts).select("_vector")
    rounded = F.transform(vector_to_array("_vector"), lambda v: F.round(v, 6))

    def different(rows: DataFrame) -> int:
        return rows.select(F.count_distinct(F.xxhash64(rounded))).first()[0]

    # Clusters need as many different vectors; mostly the first rows have them.
    if different(vectors.limit(1000)) < topics:
        topics = min(topics, different(vectors))
    if topics < 2:
        return None
    clusters = KMeans(k=topics, featuresCol="_vector", predictionCol="_topic", seed=SEED, maxIter=10).fit(vectors)
    return PipelineModel([*features.stages, clusters])


def with_topics(counted: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``counted`` with column ``topic``: the number of the nearest cluster."""
    if model is None:
        return counted.withColumn("topic", F.lit(0)).drop("_counts")
    return model.transform(counted).withColumn("topic", F.col("_topic")).drop("_counts", "_weighted", "_vector", "_topic")


def flattened_targets(cells: DataFrame, marginal: str, power: float = FLATTEN) -> DataFrame:
    """(value, share): target shares that lie between the corpus' own and equal ones."""
    sums = cells.groupBy(F.col(marginal).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    return sums.join(F.broadcast(sums.agg(F.sum("part").alias("whole"))), how="inner").select("value", (F.col("part") / F.col("whole")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (marginal columns and tokens) with ``weight``, whose marginal sums meet ``targets``.

    Each target is a (value, share) table; its shares add up to 1 over the values that occur,
    and a value without target gets weight 0. Weights add up to 1. When cells that do not occur
    make the marginals contradict each other, the last raking is returned.
    """
    current = cells
    for name, target in targets.items():
        wanted = target.select(F.col("value").alias("_value"), F.col("share").alias(f"_{name}"))
        current = (current.join(broadcast_if_small(wanted), F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
                   .fillna(0.0, [f"_{name}"]))
    # So few cells are raked in one partition, without a shuffle for every marginal.
    few = cells.count() <= DEFAULT_BROADCAST_ROWS

    def settled(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows).coalesce(1) if few else cut_lineage(rows)

    current = settled(current.withColumn("weight", F.col("tokens").cast("double")))

    def held(name: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(name))

    for _ in range(LOOKS):
        for name in list(targets) * SWEEPS:
            scaled = F.col("weight") * F.col(f"_{name}") / F.nullif(held(name), F.lit(0.0))
            current = current.withColumn("weight", F.coalesce(scaled, F.lit(0.0)))
        current = settled(current)
        gaps = current.select(F.greatest(F.lit(0.0), *[F.abs(held(name) - F.col(f"_{name}")) for name in targets]).alias("gap"))
        if (gaps.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return current.drop(*[f"_{name}" for name in targets])


def sampling_weights(docs: DataFrame, power: float = FLATTEN, keep: float = KEEP) -> DataFrame:
    """(source, lang, topic, tokens, weight, probability) per cell of ``docs``, which has ``topic`` and ``tokens``.

    Probabilities follow weight over tokens and are scaled until the sample holds the share
    ``keep`` of all tokens. Cells that would need more than they have are kept whole.
    """
    cells = cut_lineage(docs.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    raked = rake(cells, {name: flattened_targets(cells, name, power) for name in MARGINALS})
    wanted = F.col("weight") / F.col("tokens")
    budget = keep * (raked.agg(F.sum("tokens")).first()[0] or 0)
    scale, whole = budget, None
    while True:
        # Each round only adds cells to those kept whole, so this ends.
        full = wanted * scale >= 1
        cells_whole, tokens_whole, rest = raked.agg(F.count_if(full), F.sum(F.when(full, F.col("tokens"))),
                                                    F.sum(F.when(~full, F.col("weight")))).first()
        if cells_whole == whole or not rest:
            break
        scale, whole = max(scale, (budget - (tokens_whole or 0)) / rest), cells_whole
    return raked.withColumn("probability", F.least(F.lit(1.0), wanted * scale))


def _with_draw(docs: DataFrame, power: float, keep: float, seed: int) -> DataFrame:
    """``docs`` with topic, probability and whether the document's own draw falls below it."""
    counted = word_counts(docs, seed)
    marked = with_topics(counted, topic_model(counted))
    weights = sampling_weights(marked, power, keep).select(*[F.col(name).alias(f"_{name}") for name in MARGINALS], "probability")
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in MARGINALS])
    return (marked.join(broadcast_if_small(weights), same, "left").drop(*[f"_{name}" for name in MARGINALS])
            .withColumn("probability", F.coalesce("probability", F.lit(0.0))).withColumn("sampled", F.col("_draw") < F.col("probability")))


def calibrated_sample(docs: DataFrame, power: float = FLATTEN, keep: float = KEEP, seed: int = SEED) -> DataFrame:
    """Every document's cell, tokens, sampling probability and whether it is in the sample.

    Columns: doc_id, source, lang, topic, tokens, probability, sampled. The draw hashes id and
    text, so reruns give the same sample and repeated rows share their fate. Null sources and
    languages are values of their own; texts without words have probability 0.
    """
    narrow = docs.select("doc_id", "text", "source", "lang")
    return _with_draw(narrow, power, keep, seed).select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling decision of every document towards flattened source, language and topic shares."""
    return calibrated_sample(read_table(spark, source_dir, "documents"))


def mixed(docs: DataFrame, power: float = FLATTEN, keep: float = KEEP, seed: int = SEED) -> DataFrame:
    """The sampled rows of ``docs`` with their sampling probability as ``sampling_probability``."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "source", "lang")
    return (_with_draw(rows, power, keep, seed).where("sampled")
            .select("_row.*", F.col("probability").alias("sampling_probability")))
