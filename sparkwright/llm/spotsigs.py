"""SpotSigs document fingerprints: word chains that follow common words.

Wherever a function word (an anchor) stands, the next ``CHAIN`` content words after it form
one signature together with the anchor. Running text has many anchors while menus, tables
and link lists have few, so the set of signatures describes the prose of a document. A text
without any complete chain has one signature, its whole text. Two sets are compared by the
Jaccard measure, which their sizes alone bound from above; a search therefore partitions the
sets by length and looks only into partitions that can hold a match.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tokens import HashSet, chunks, mix, word_hash, word_hashes
from sparkwright.llm.words import ALL_STOP_WORDS
from sparkwright.sources.tables import read_table

CHAIN = 2
# Jaccard measure from which two documents count as near duplicates.
LIKENESS = 0.8
# Query documents held in memory at once.
BLOCK_QUERIES = 10_000
_ANCHORS = HashSet(np.array([word_hash(w) for w in ALL_STOP_WORDS], dtype=np.uint64))


def signature_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct 32-bit signatures of every text; never empty."""
    sets = []
    for chunk in chunks(texts):
        hashes = word_hashes(chunk)[0]
        anchor = np.zeros(len(hashes), dtype=bool)
        anchor[_ANCHORS.find(hashes)[0]] = True
        content = np.flatnonzero(~anchor)
        spots = np.flatnonzero(anchor)
        following = np.searchsorted(content, spots)
        complete = following + CHAIN <= len(content)
        spots, following = spots[complete], following[complete]
        complete = chunk.doc[content[following + CHAIN - 1]] == chunk.doc[spots]
        spots, following = spots[complete], following[complete]
        chain = hashes[spots]
        for k in range(CHAIN):
            chain = mix(chain + hashes[content[following + k]])
        doc = chunk.doc[spots].astype(np.uint64)
        packed = np.unique(doc << np.uint64(32) | chain >> np.uint64(32))
        bounds = np.searchsorted(packed >> np.uint64(32), np.arange(chunk.count + 1))
        for i in range(chunk.count):
            own = packed[bounds[i]:bounds[i + 1]].astype(np.uint32)
            if not len(own):
                text = chunk.data[chunk.text_starts[i]:chunk.text_starts[i + 1] - 1]
                own = np.array([xxhash.xxh32_intdigest(text.tobytes())], dtype=np.uint32)
            sets.append(own)
    return sets


def fingerprint(signatures: np.ndarray) -> str:
    """The sorted signatures as hex, eight digits each."""
    return signatures.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard measure of two signature sets; 0 without comparing if sizes rule ``at_least`` out."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if len(small) < at_least * len(large):
        return 0.0
    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[place] == small).sum())
    return shared / (len(a) + len(b) - shared)


def length_band(size: int, threshold: float) -> int:
    """Partition of a set by its size: sets alike by ``threshold`` lie in the same or neighbouring ones."""
    return math.floor(math.log(size) / -math.log(threshold) + 1e-9)


@dataclass
class Partition:
    """Inverted index over the signature sets of one length band."""

    signatures: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    def alike(self, own: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """(id, Jaccard measure) of the sets that reach ``threshold`` with ``own``."""
        low, high = np.searchsorted(self.signatures, own), np.searchsorted(self.signatures, own, side="right")
        spread = high - low
        places = np.repeat(low - np.r_[0, np.cumsum(spread)[:-1]], spread) + np.arange(spread.sum())
        owner, shared = np.unique(self.owners[places], return_counts=True)
        likeness = shared / (len(own) + self.sizes[owner] - shared)
        for i in np.flatnonzero(likeness >= threshold):
            yield int(self.ids[owner[i]]), float(likeness[i])


def _partitions(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> dict[int, Partition]:
    bands = np.array([length_band(len(s), threshold) for s in sets])
    found = {}
    for band in np.unique(bands):
        members = np.flatnonzero(bands == band)
        sizes = np.array([len(sets[i]) for i in members])
        signatures, owners = np.concatenate([sets[i] for i in members]), np.repeat(np.arange(len(members)), sizes)
        order = np.argsort(signatures, kind="stable")
        found[int(band)] = Partition(signatures[order], owners[order], sizes, ids[members])
    return found


def find_alike(docs: DataFrame, queries: DataFrame, threshold: float = LIKENESS, block_rows: int = BLOCK_QUERIES) -> DataFrame:
    """Documents of ``docs`` whose signatures are alike by ``threshold`` to those of a row of ``queries``.

    Rows are (doc_id, query_id, likeness); both inputs have doc_id and text. Queries are taken in
    blocks of about ``block_rows``, partitioned by set length and indexed by signature; each
    document is compared within the partitions its own length allows. Null texts count as
    empty, queries without an id are left out.
    """
    known = queries.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = math.ceil(known.count() / block_rows)
    result = docs.sparkSession.createDataFrame([], "doc_id bigint, query_id bigint, likeness double")
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).toPandas()
        partitions = _partitions(rows["doc_id"].to_numpy(), signature_sets(rows["text"]), threshold)

        def search(batches: Iterator[pd.DataFrame], partitions=partitions) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for doc_id, own in zip(batch["doc_id"], signature_sets(batch["text"])):
                    band = length_band(len(own), threshold)
                    for near in (band - 1, band, band + 1):
                        if near in partitions:
                            found += [(doc_id, *hit) for hit in partitions[near].alike(own, threshold)]
                yield pd.DataFrame(found, columns=["doc_id", "query_id", "likeness"])

        narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        result = result.unionByName(narrow.mapInPandas(search, "doc_id bigint, query_id bigint, likeness double"))
    return result


def _beside_next(docs: DataFrame) -> DataFrame:
    """Rows (bucket, guest, doc_id, text) whose partitions hold runs of descending ids.

    Each bucket is one range of ids and one partition. The first row of the next bucket (of
    the first one after the last) is copied to its end as a guest, so every document finds
    its successor in its own partition. Rows without an id come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("place"), "doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [(i + 1) / parts for i in range(parts - 1)]
    last, inner = rows.agg(F.max("place"), F.percentile_approx("place", cuts or [0.5], 100 * parts)).first()
    tops = sorted({last, *inner}) if last is not None else [0]
    bucket = F.size(F.filter(F.lit(tops), lambda top: top < F.col("place")))
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(((bucket + 1) % len(tops)).alias("bucket"), F.lit(True).alias("guest"))
    spread = rows.select(F.explode(F.when(F.col("place").isin(tops), F.array(own, guest)).otherwise(F.array(own))).alias("at"),
                         "place", "doc_id", "text")
    return (spread.select("at.bucket", "at.guest", "place", "doc_id", "text").repartitionById(len(tops), "bucket")
            .sortWithinPartitions("bucket", "guest", F.desc("place"), "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version of it whose second half comes from the next document.

    The last floor(n / 2) code points of a text of n are replaced by as many first ones of the
    next document in descending id order (the last is followed by the first); a shorter
    neighbour gives all it has. Returned are doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (Jaccard measures against the edited and the
    next text). Null texts count as empty, repeated ids follow each other in text order, rows
    without an id come last, and a lone document is its own neighbour.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = rows.iloc[-1:]
            texts = [t or "" for t in rows["text"]]
            own = np.flatnonzero(~rows["guest"].to_numpy()[:-1])
            if not len(own):
                continue
            keep = [len(texts[i]) - len(texts[i]) // 2 for i in own]
            edited = [texts[i][:k] + texts[i + 1][:len(texts[i]) - k] for i, k in zip(own, keep)]
            sets, edited_sets = signature_sets(texts), signature_sets(edited)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].iloc[own], "n_chars": [len(texts[i]) for i in own],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [fingerprint(sets[i]) for i in own],
                "edited_fingerprint": [fingerprint(s) for s in edited_sets],
                "near_edited": [likeness(sets[i], s) for i, s in zip(own, edited_sets)],
                "near_next": [likeness(sets[i], sets[i + 1]) for i in own]})

    return (_beside_next(docs).select("guest", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SpotSigs fingerprints of every document and of its edited text, with their likeness."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"))
