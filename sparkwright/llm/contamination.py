"""Benchmark passages in training documents, exact, edited or paraphrased.

Where a document holds a seed of an item, the words around it are aligned with the item by
Smith-Waterman (match 1, mismatch and gap -1); the score is set against the item's length.
Seeds are word pairs of the item. Each edit costs a point and splits at most one run of equal
words, so an alignment with a score of s points keeps at least s - 1 pairs intact. The rarest
pairs of an item are its seeds, one more than such an alignment can lack: every copy that
reaches the least score holds a seed, whichever words were edited.

Benchmark items are handled in blocks of bounded size, each matched with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tokens import HashSet, chunks, ngram_hashes, word_hashes
from sparkwright.sources.tables import read_table

SEED_WORDS = 2
# Half of a shorter item is two words that many texts hold by chance: it needs three in a row, or all it has.
SHORT_ITEM = 5
SHORT_SEED_WORDS = 3
MIN_SCORE = 0.5
BLOCK_ITEMS = 20_000
# Alignments computed at once.
BATCH = 512

LEAKS = "array<struct<item_id: bigint, score: double, first_word: bigint, last_word: bigint>>"


@dataclass
class Items:
    """Word hashes of benchmark items and the places (item, offset) of their seeds.

    ``slack`` is the number of edits that a copy of each item can have.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    slack: np.ndarray
    seeds: HashSet
    item: np.ndarray
    offset: np.ndarray
    first: np.ndarray


def _grams(words: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams of an item that can be seeds."""
    return ngram_hashes(words, SEED_WORDS if len(words) >= SHORT_ITEM else min(SHORT_SEED_WORDS, len(words)))


def _document_counts(docs: DataFrame, grams: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted distinct ``grams`` occurs."""
    known = HashSet(grams)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(grams), dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                hashes = word_hashes(chunk)[0]
                for size in range(1, SHORT_SEED_WORDS + 1):
                    at, member = known.find(ngram_hashes(hashes, size))
                    inside = chunk.doc[at] == chunk.doc[at + size - 1]
                    pairs = np.unique(chunk.doc[at[inside]] * np.int64(len(grams)) + member[inside])
                    total += np.bincount(pairs % len(grams), minlength=len(grams))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"gram": found, "docs": total[found]})

    counts = (docs.select("text").mapInPandas(count, "gram bigint, docs bigint")
              .groupBy("gram").agg(F.sum("docs").alias("docs")).toPandas())
    total = np.zeros(len(grams), dtype=np.int64)
    total[counts["gram"]] = counts["docs"]
    return total


def prepare(docs: DataFrame, rows: pd.DataFrame, min_score: float = MIN_SCORE) -> Items:
    """Seeds of the items in ``rows`` (item_id, text), by their document counts over all ``docs``."""
    ids, words = [], []
    for chunk in chunks(rows["text"]):
        hashes = word_hashes(chunk)[0]
        for i, own in enumerate(np.split(hashes, np.searchsorted(chunk.doc, np.arange(1, chunk.count)))):
            if len(own):
                ids.append(rows["item_id"].iloc[chunk.first + i])
                words.append(own)
    grams = np.unique(np.concatenate([_grams(w) for w in words])) if words else np.array([], dtype=np.uint64)
    counts = _document_counts(docs, grams) if len(grams) else np.array([], dtype=np.int64)
    # Points that an alignment can lack; each edit costs one.
    slack = np.array([len(own) - max(1, math.ceil(min_score * len(own) - 1e-9)) for own in words], dtype=np.int64)
    places = []
    for i, own in enumerate(words):
        number = np.searchsorted(grams, _grams(own))
        rarest = np.argsort(counts[number], kind="stable")
        places += [(number[o], i, o) for o in (rarest[:slack[i] + 1] if len(own) >= SHORT_ITEM else rarest)]
    places.sort()
    seed, item, offset = (np.array(column, dtype=np.int64) for column in zip(*places)) if places else [np.zeros(0, np.int64)] * 3
    used = np.unique(seed)
    return Items(np.array(ids, dtype=np.int64), words, slack, HashSet(grams[used]), item, offset,
                 np.searchsorted(seed, np.r_[used, len(grams)]))


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its window: rows (score, first word, last word).

    Cells hold the score in the high bits and the reversed start in the low ones, so the
    greater cell is the better score and, among equals, the earlier start.
    """
    rows, columns = max(map(len, items)), max(map(len, windows))
    # Padding words equal nothing: 0 and 1 are never compared with themselves.
    own = np.zeros((len(items), rows), dtype=np.uint64)
    text = np.ones((len(items), columns), dtype=np.uint64)
    for i, (a, b) in enumerate(zip(items, windows)):
        own[i, :len(a)], text[i, :len(b)] = a, b
    point = np.int64(1 << 32)
    place = np.arange(columns, dtype=np.int64)
    fresh = columns - place
    above = np.broadcast_to(fresh, text.shape).copy()
    best = np.zeros_like(above)
    for i in range(rows):
        before = np.concatenate([np.full((len(text), 1), columns, dtype=np.int64), above[:, :-1]], axis=1)
        # A cell without score starts anew at its own column.
        before = np.where(before < point, fresh, before)
        cell = np.maximum(before + np.where(text == own[:, i:i + 1], point, -point), above - point)
        cell = np.maximum.accumulate(np.maximum(cell, 0) + place * point, axis=1) - place * point
        above = np.maximum(cell, 0)
        best = np.maximum(best, above)
    end = (best >> 32).argmax(axis=1)
    top = best[np.arange(len(best)), end]
    return np.stack([top >> 32, columns - (top & (point - 1)), end], axis=1)


def leaks_column(items: Items, min_score: float = MIN_SCORE) -> Column:
    """Leaks of ``items`` in the text column, best alignment per item, as ``LEAKS``.

    ``items`` must be prepared for ``min_score`` or less.
    """

    def search(texts: pd.Series) -> pd.Series:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for chunk in chunks(texts):
            hashes = word_hashes(chunk)[0]
            bounds = np.searchsorted(chunk.doc, np.arange(chunk.count + 1))
            hits = [items.seeds.find(ngram_hashes(hashes, size)) for size in range(1, SHORT_SEED_WORDS + 1)]
            at, seed = (np.concatenate(column) for column in zip(*hits))
            spread = items.first[seed + 1] - items.first[seed]
            entry = np.repeat(items.first[seed] - np.r_[0, np.cumsum(spread)[:-1]], spread) + np.arange(spread.sum())
            at = np.repeat(at, spread)
            doc, item = chunk.doc[at], items.item[entry]
            # Every edit moves an alignment by at most one word against its seed.
            band = (at - items.offset[entry]) // np.maximum(items.slack[item], 1)
            places = np.unique(np.stack([doc, item, band], axis=1), axis=0) if len(at) else np.zeros((0, 3), dtype=np.int64)
            best: dict[tuple[int, int], tuple] = {}
            for low in range(0, len(places), BATCH):
                some = places[low:low + BATCH]
                lengths = np.array([len(items.words[i]) for i in some[:, 1]])
                slack = np.maximum(items.slack[some[:, 1]], 1)
                starts = np.maximum((some[:, 2] - 1) * slack, bounds[some[:, 0]])
                ends = np.minimum((some[:, 2] + 2) * slack + lengths, bounds[some[:, 0] + 1])
                aligned = align([items.words[i] for i in some[:, 1]], [hashes[a:b] for a, b in zip(starts, ends)])
                scores = aligned[:, 0] / lengths
                for k in np.flatnonzero(scores >= min_score):
                    d, i = int(some[k, 0]), int(some[k, 1])
                    start = int(starts[k] - bounds[d])
                    row = (float(scores[k]), -start - int(aligned[k, 1]), start + int(aligned[k, 2]))
                    best[d, i] = max(best.get((d, i), row), row)
            for (d, i), (score, first, last) in sorted(best.items()):
                found[chunk.first + d].append({"item_id": int(items.ids[i]), "score": score, "first_word": -first, "last_word": last})
        return pd.Series(found)

    # Marked nondeterministic so that a filter on its result does not run the search twice.
    return F.pandas_udf(search, LEAKS).asNondeterministic()("text")


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", min_score: float = MIN_SCORE,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs`` with an array of the benchmark items found in each text.

    An entry has item_id, score (alignment score over the item's words, 1 for a whole copy)
    and the first and last aligned word of the text, counted from 0. Items without words or
    id never match, repeated items are reported once each, null texts have no leaks.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    count = math.ceil(items.count() / block_items)
    found = F.array().cast(LEAKS)
    for block in range(count):
        # About block_items rows, whatever the size of the benchmark.
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).orderBy("item_id", "text").toPandas()
        prepared = prepare(docs, rows, min_score)
        if prepared.words:
            found = F.concat(found, leaks_column(prepared, min_score))
    return docs.withColumn(name, found)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document holds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged."""
    name = "_leaks"
    while name in docs.columns:
        name += "_"
    return with_leaks(docs, benchmark, name).where(F.size(name) == 0).select(docs.columns)
