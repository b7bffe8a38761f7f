"""Near-duplicate documents by SimHash fingerprints at most a few bits apart.

A 64-bit fingerprint is cut into two halves. When two fingerprints differ in at most two
bits, one of the halves differs in at most one, so both fingerprints share that half with
one bit wildcarded. Each distinct fingerprint is indexed under its 64 one-wildcard half
variants, equal variants meet in one shuffle partition, and candidates are verified by
counting the differing bits. Exact copies share one fingerprint and are indexed once.

Variants shared by more than ``crowd`` fingerprints are not compared pair by pair: their
members are indexed once more under all variants with two wildcards in the whole
fingerprint. Everything equal under such a variant is within two bits by construction, so
linking each member to the first is exact and linear in the crowd.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.components import connected_components
from sparkwright.session import cut_lineage
from sparkwright.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
CROWD = 1024
# Shingles hashed before their bits are added up; bounds the memory a long text takes.
SHINGLE_BLOCK = 1 << 15

_ONE = np.uint64(1)
_HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 ``text``: bit k is set when it is set in over half the shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    total = len(words) - length + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        stop = min(start + SHINGLE_BLOCK, total)
        columns = [words[start + k:stop + k] for k in range(length)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*columns))),
                             dtype=np.uint64, count=stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) of every document; simhash is the fingerprint's 64 bits as a bigint."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "simhash"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(score, "doc_id bigint, simhash bigint")


def _half_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index rows (variant, simhash): half number, wildcard position and the half without that bit."""
    wild = np.arange(32, dtype=np.uint64)
    for batch in batches:
        prints = batch["simhash"].to_numpy().view(np.uint64)
        keys = []
        for side, half in enumerate((prints & _HALF, prints >> np.uint64(32))):
            place = (np.uint64(side * 32) + wild) << np.uint64(32)
            keys.append((half[:, None] & ~(_ONE << wild)) | place)
        variants = np.concatenate(keys, axis=1)
        yield pd.DataFrame({"variant": variants.ravel().view(np.int64),
                            "simhash": np.repeat(prints, variants.shape[1]).view(np.int64)})


def _whole_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index rows (place, variant, simhash) with every pair of bits of the fingerprint wildcarded."""
    masks = np.array([(1 << i) | (1 << j) for i, j in combinations(range(64), 2)], dtype=np.uint64)
    for batch in batches:
        for value in batch["simhash"].to_numpy().view(np.uint64):
            yield pd.DataFrame({"place": np.arange(len(masks), dtype=np.int32), "variant": (value & ~masks).view(np.int64),
                                "simhash": np.full(len(masks), value).view(np.int64)})


def _verified(keys: np.ndarray, prints: np.ndarray, crowd: int, max_bits: int) -> pd.DataFrame:
    """Links within runs of equal keys, and the members of runs longer than ``crowd`` (b is null).

    A pair shares many variants; it is reported only under the first one, which is the
    differing bit of the half, or wildcard 0 of the lower half that is equal in both.
    """
    low, high, crowded = [], [], []
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    big = np.repeat(sizes > crowd, sizes)
    crowded.append(prints[big])
    left = np.flatnonzero(~big)
    step = 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        a, b = prints[left], prints[left + step]
        place = keys[left] >> np.uint64(32)
        differs = a ^ b
        lower = differs & _HALF
        own = np.where(place < 32, lower, differs >> np.uint64(32))
        first = (own == 0) & (place % np.uint64(32) == 0) | (own == _ONE << (place % np.uint64(32)))
        fresh = (place < 32) | (np.bitwise_count(lower) > 1)
        link = first & fresh & (np.bitwise_count(differs) <= max_bits)
        low.append(a[link])
        high.append(b[link])
        step += 1
    a, b = np.concatenate([*low, *crowded]), np.concatenate([*high, *crowded])
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup key-sorted batches so that no run of equal keys is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) if not last.any() else int(np.argmax(last))
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values at most ``max_bits`` apart.

    Outside crowded variants every such pair is listed; inside them each member is linked
    to one other, which leaves the same values connected. ``max_bits`` may be 0, 1 or 2.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("half variants with one wildcard find differences of at most 2 bits")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(batches, ["variant"]):
            found = _verified(run["variant"].to_numpy().view(np.uint64), run["simhash"].to_numpy().view(np.uint64),
                              crowd, max_bits)
            if len(found):
                yield found

    def star(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(batches, ["place", "variant"]):
            first = run.groupby(["place", "variant"])["simhash"].transform("first")
            found = pd.DataFrame({"a": run["simhash"], "b": first})[run["simhash"] != first]
            found = found[np.bitwise_count((found["a"] ^ found["b"]).to_numpy().view(np.uint64)) <= max_bits]
            if len(found):
                yield found

    distinct = prints.select("simhash").distinct()
    found = cut_lineage(distinct.mapInPandas(_half_variants, "variant bigint, simhash bigint")
                        .repartition("variant").sortWithinPartitions("variant")
                        .mapInPandas(verify, "a bigint, b bigint"))
    crowded = found.where("a = b").select(F.col("a").alias("simhash")).distinct()
    direct = found.where("a <> b")
    if max_bits < 2 or crowded.isEmpty():
        return direct
    stars = (crowded.mapInPandas(_whole_variants, "place int, variant bigint, simhash bigint")
             .repartition("place", "variant").sortWithinPartitions("place", "variant", "simhash")
             .mapInPandas(star, "a bigint, b bigint"))
    return direct.unionByName(stars.distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          crowd: int = CROWD) -> DataFrame:
    """One row per document: doc_id, simhash (bigint) and component_id.

    ``component_id`` is the least doc_id among all documents reachable through links of at
    most ``max_bits`` differing bits, the document itself included. Null and empty texts have
    fingerprint zero and link like any other; rows without doc_id get the id of their group.
    Repeated rows are kept. Other columns of ``docs`` are not read.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(prints, max_bits, crowd))
    rooted = (firsts.join(roots, F.col("simhash") == F.col("node"), "left")
              .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root")))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(ids, "root").select("simhash", "component_id")
    return prints.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group: that of its least doc_id.

    When that id itself occurs in several rows, one of them stays. Rows without doc_id cannot
    be looked up in the groups and stay.
    """
    groups = near_duplicate_groups(docs)
    keep = cut_lineage(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")))
    kept = docs.join(keep.where("rows = 1"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    repeated = keep.where("rows > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)
