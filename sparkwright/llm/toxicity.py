"""Toxic documents and their offending sentences by multiple-instance learning.

Labels exist for whole documents only, so a document is treated as a bag of sentences: it
is toxic when at least one sentence is. Sentence chances p are combined by noisy-or,
1 - (1 - leak) * prod(1 - p), and the sentence model is trained through that formula from
the document labels. Afterwards the same model points at the sentences that did it.

Sentence evidence is a bounded vocabulary of words and word beginnings that are clearly
more common in toxic training documents; beginnings catch inflected and compounded forms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.labelled import TRAINING_ROWS, held_out, training_documents
from sparkwright.llm.tokens import Chunk, HashSet, chunks, word_hashes
from sparkwright.session import cut_lineage
from sparkwright.sources.tables import read_table

# Bytes of word beginnings used beside whole words.
PREFIXES = (4, 5, 6, 7)
VOCABULARY = 4096
# Nats by which a word's share of toxic documents must surprise, beyond the log of the document count.
SURPRISE = 3.0
STEPS = 400
STEP_SIZE = 0.1
# Weight of the Gaussian prior on the weights, in documents.
RIDGE = 0.3
THRESHOLD = 0.7

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[10, 33, 46, 63]] = True


@dataclass
class SentenceModel:
    """Weights per vocabulary member; an untrained model gives ``leak`` to every document."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _evidence(chunk: Chunk, known: HashSet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (sentence, member) pairs of a chunk, and the byte at which each sentence ends."""
    ends = np.flatnonzero(_ENDS[chunk.data])
    found = []
    for hashes in word_hashes(chunk, PREFIXES):
        word, member = known.find(hashes)
        found.append(np.searchsorted(ends, chunk.starts[word]) * np.int64(len(known.values) + 1) + member)
    sentence, member = np.divmod(np.unique(np.concatenate(found)), len(known.values) + 1)
    return sentence, member, ends


def _vocabulary(docs: DataFrame) -> np.ndarray:
    """Hashes whose document counts speak most clearly for the toxic label."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for chunk in chunks(batch["text"]):
                doc = np.tile(chunk.doc, len(PREFIXES) + 1)
                hashes = np.concatenate(word_hashes(chunk, PREFIXES))
                order = np.lexsort((hashes, doc))
                doc, hashes = doc[order], hashes[order]
                first = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])][:len(hashes)] & (hashes > 0)
                member, place = np.unique(hashes[first], return_inverse=True)
                toxic = np.bincount(place, labels[chunk.first + doc[first]], len(member)).astype(np.int64)
                yield pd.DataFrame({"word": member.view(np.int64), "toxic": toxic,
                                    "clean": np.bincount(place, minlength=len(member)) - toxic})

    total, toxic = docs.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return np.array([], dtype=np.uint64)
    share = toxic / total
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = (F.col("toxic") * F.log(rate / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0))
    members = (docs.mapInPandas(count, "word bigint, toxic bigint, clean bigint")
               .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((rate > share) & (surprise > SURPRISE + math.log(total)))
               .orderBy(surprise.desc(), "word").limit(VOCABULARY).select("word"))
    return members.toPandas()["word"].to_numpy(dtype=np.int64).view(np.uint64)


def _fit(bag: np.ndarray, member: np.ndarray, sentence_bag: np.ndarray, labels: np.ndarray,
         size: int) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the likelihood of bag labels under noisy-or.

    ``bag`` and ``member`` list which sentence holds which member; sentence i belongs to
    ``sentence_bag[i]``. Adam on the full data; no randomness.
    """
    parameters = np.r_[np.full(size, 1.0), -2.0]
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        z = np.bincount(bag, parameters[member], len(sentence_bag)) + parameters[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        survive = np.bincount(sentence_bag, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))
        toxic = np.clip(-np.expm1(survive), 1e-9, 1.0)
        # d log-likelihood / dz: p (1 - P) / P for toxic bags, -p for clean ones.
        slope = p * np.where(labels[sentence_bag] == 1, (1 - toxic[sentence_bag]) / toxic[sentence_bag], -1.0)
        gradient = np.r_[np.bincount(member, slope[bag], size), slope.sum()] - RIDGE * parameters
        gradient /= len(labels)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        parameters += STEP_SIZE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> SentenceModel:
    """Fit on at most about ``max_rows`` labelled documents; the driver sees vocabulary hits only."""
    rows = cut_lineage(training_documents(docs, labels, "toxic", max_rows))
    vocabulary = HashSet(_vocabulary(rows))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                sentence, member, ends = _evidence(chunk, vocabulary)
                doc = np.searchsorted(chunk.text_starts, ends[sentence], side="right") - 1
                kept = pd.DataFrame({"doc": doc, "sentence": sentence, "member": member})
                kept = kept.groupby(["doc", "sentence"])["member"].agg(list).groupby("doc").agg(list)
                kept = kept.reindex(range(chunk.count))
                yield pd.DataFrame({"label": batch["label"].to_numpy()[chunk.first:chunk.first + chunk.count],
                                    "sentences": [s if isinstance(s, list) else [] for s in kept]})

    bags = rows.mapInPandas(hits, "label int, sentences array<array<int>>").toPandas()
    with_hits = bags[bags["sentences"].map(len) > 0]
    without = bags["label"][bags["sentences"].map(len) == 0]
    leak = float((without.sum() + 0.01) / (len(without) + 1))
    # One order for every run, whatever partition answered first.
    found = sorted((label, [list(map(int, s)) for s in sentences])
                   for label, sentences in zip(with_hits["label"], with_hits["sentences"]))
    sentences = [(i, s) for i, (_, group) in enumerate(found) for s in group]
    if not sentences:
        return SentenceModel(vocabulary.values[:0], np.array([]), 0.0, leak)
    weights, bias = _fit(np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences]),
                         np.concatenate([s for _, s in sentences]).astype(np.int64),
                         np.array([i for i, _ in sentences]), np.array([label for label, _ in found]), len(vocabulary.values))
    return SentenceModel(vocabulary.values, weights, bias, leak)


def with_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, score, offending) of every document.

    ``offending`` lists the sentences with any evidence as (sentence, score), in text order
    and lower-cased. Null, empty and wordless texts have none and score the model's leak.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = HashSet(model.vocabulary)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                sentence, member, ends = _evidence(chunk, known)
                distinct, place = np.unique(sentence, return_inverse=True)
                p = 1 / (1 + np.exp(-(np.bincount(place, model.weights[member], len(distinct)) + model.bias)))
                stops = ends[distinct]
                doc = np.searchsorted(chunk.text_starts, stops, side="right") - 1
                survive = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), chunk.count)
                offending: list[list[dict]] = [[] for _ in range(chunk.count)]
                for i, number in enumerate(distinct):
                    start = ends[number - 1] + 1 if number else 0
                    offending[doc[i]].append({"sentence": chunk.text(start, stops[i] + 1).strip(), "score": float(p[i])})
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[chunk.first:chunk.first + chunk.count],
                                    "score": 1 - (1 - model.leak) * np.exp(survive), "offending": offending})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        score, "doc_id bigint, score double, offending array<struct<sentence: string, score: double>>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, with its most offending sentence."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, train(docs, read_table(spark, source_dir, "labels")))
    worst = F.array_max(F.transform("offending", lambda s: F.struct(s["score"].alias("score"), s["sentence"].alias("sentence"))))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), worst["sentence"].alias("worst_sentence"))
