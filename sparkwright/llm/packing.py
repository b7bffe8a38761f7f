"""Packing documents into training sequences beside their lexical neighbours.

Documents are tokenized once and stored. They are then sorted by their main word, so that
shards of consecutive documents share subjects, and a main word that very many documents
have spreads over many shards. Within a shard a BM25 inverted index lists, for the document
that opens a window, the unused documents most like it. They fill the window one after
another; the one that does not fit is cut, and its rest opens the next window. So every
window is full. What remains at the end of a partition is cut into sequences whose lengths
are powers of two, which need no padding either.

Document frequencies and the mean length come from all documents. They take one number for
each entry of the vocabulary, however large the corpus is.
"""

from __future__ import annotations

import functools
import os
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwright.session import checkpoint_dir
from sparkwright.sources.tables import read_table

WINDOW = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
# Tokens whose documents are indexed together; bounds the memory of a task.
SHARD_TOKENS = 1 << 19
# Letters from which a token can be the main word of a document; shorter ones are mostly function words.
MAIN_LETTERS = 6
# The usual BM25 constants: saturation of repeated words, and how far long documents are discounted.
K1, B = 1.2, 0.75
# Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000
# Texts tokenized together, in characters.
BLOCK_CHARS = 1 << 23
# Ending of the tokens that close a word, in vocabularies that mark it.
WORD_END = "</w>"


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers.

    Where the tokenizer treats the words between spaces one by one, the ids of words are
    remembered, so only new words are tokenized.
    """

    def __init__(self, definition: str):
        # Spark's tasks use every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes_word[[i for word, i in vocabulary.items() if word.endswith(WORD_END)]] = True
        self.by_word = self._plain(["One, two\nthree"])[0] == b"".join(self._plain(["One", ",", "two", "three"]))
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = re.escape("".join(mark for mark in string.punctuation if mark not in special))
        # In lower case, İ ends in a combining dot, which belongs to the marks after it.
        self.closing_marks = rf"([^\PLİ]|\pN)([{marks}]+)$"
        self.known: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of every word. Words of letters only go through the tokenizer as one text."""
        simple = [w for w in words if w.isalpha()]
        data = self._plain([" ".join(simple)])[0]
        ends = 4 * np.flatnonzero(self.closes_word[np.frombuffer(data, dtype="<u4")]) + 4
        if len(ends) != len(simple):
            simple, ends = [], ends[:0]
        found = {w: data[a:b] for w, a, b in zip(simple, [0, *ends.tolist()], ends.tolist())}
        rest = [w for w in words if w not in found]
        found.update(zip(rest, self._plain(rest)))
        return found

    def _parts(self, parts: pa.Array) -> pa.Array:
        """Ids of every part, remembered from then on."""
        words = parts.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = self._words([w for w, ids in zip(words, found) if ids is None])
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(new)
        return pa.array([new[w] if ids is None else ids for w, ids in zip(words, found)], pa.binary())

    def _marked(self, words: pa.Array) -> pa.Array:
        """Ids of every word; marks after a letter or digit are tokens of their own."""
        return _by_part(pc.replace_substring_regex(words, self.closing_marks, r"\1 \2"), self._parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, equal to those the tokenizer gives the whole text."""
        if not self.by_word:
            return self._plain(texts)
        return _by_part(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), self._marked).to_pylist()


def _by_part(texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Ids of every text, joined from those of its parts between spaces; ``encode`` gets each different part once."""
    split = pc.split_pattern(texts, " ")
    parts = split.flatten().dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (doc_id, text) in slices of about ``BLOCK_CHARS`` characters."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_CHARS)) + 1
            yield batch.slice(start, stop - start)
            start = stop


def tokenized(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, tokens, main_word) of every document.

    ``ids`` holds the token ids and ``end_id`` as little-endian 32-bit numbers. ``main_word`` is the
    id of the most frequent long token, the greater id on ties, and -1 without one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        words = encoder.tokenizer.get_vocab()
        long_word = np.zeros(max([end_id, *words.values()]) + 1, dtype=bool)
        long_word[[i for word, i in words.items() if len(word.removesuffix(WORD_END)) >= MAIN_LETTERS]] = True
        end = np.array([end_id], dtype="<u4").tobytes()
        for rows in _blocks(batches):
            encoded = [ids + end for ids in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
            main = []
            for data in encoded:
                ids = np.frombuffer(data, dtype="<u4")
                kinds, counts = np.unique(ids[long_word[ids]], return_counts=True)
                main.append(int(kinds[::-1][np.argmax(counts[::-1])]) if len(kinds) else -1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(encoded, pa.binary()), pa.array([len(data) // 4 for data in encoded], pa.int64()),
                 pa.array(main, pa.int32())], ["doc_id", "ids", "tokens", "main_word"])

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(encode, f"doc_id {kind}, ids binary, tokens bigint, main_word int")


@dataclass
class CorpusStatistics:
    """What BM25 needs to know of all documents: their number, mean length and word rarity."""

    documents: int
    mean_tokens: float
    rarity: np.ndarray


def corpus_statistics(encoded: DataFrame) -> CorpusStatistics:
    """Statistics over all rows of ``tokenized``; one document frequency per id reaches the driver."""

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1, dtype=np.int64)
        last = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for data in batch["ids"]:
                ids = np.frombuffer(data, dtype="<u4")
                if ids.max() >= len(counts):
                    more = (0, int(ids.max()) + 1 - len(counts))
                    counts, last = np.pad(counts, more), np.pad(last, more)
                # Only the last place of each id counts, so a document counts once.
                places = np.arange(len(ids))
                last[ids] = places
                counts[ids[last[ids] == places]] += 1
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"id": found, "documents": counts[found]})

    documents, tokens = encoded.agg(F.count("*"), F.sum("tokens")).first()
    rows = (encoded.select("ids").mapInPandas(frequencies, "id bigint, documents bigint")
            .groupBy("id").agg(F.sum("documents").alias("documents")).toPandas())
    held = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1)
    held[rows["id"]] = rows["documents"]
    return CorpusStatistics(documents, (tokens or 0) / max(documents, 1), np.log1p((documents - held + 0.5) / (held + 0.5)))


class Shard:
    """BM25 inverted index over some documents, given as arrays of ids."""

    def __init__(self, docs: list[np.ndarray], corpus: CorpusStatistics):
        self.lengths = np.array([len(ids) for ids in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.uint64), self.lengths)
        terms, counts = np.unique(np.concatenate(docs).astype(np.uint64) << np.uint64(32) | owner, return_counts=True)
        self.owners = (terms & np.uint64(0xFFFFFFFF)).astype(np.int64)
        terms = (terms >> np.uint64(32)).astype(np.int64)
        norm = K1 * (1 - B + B * self.lengths[self.owners] / corpus.mean_tokens)
        self.weights = corpus.rarity[terms] * counts * (K1 + 1) / (counts + norm)
        self.starts = np.searchsorted(terms, np.arange(len(corpus.rarity) + 1))

    def neighbours(self, ids: np.ndarray) -> np.ndarray:
        """All documents of the shard, those most like ``ids`` first."""
        kinds = np.unique(ids)
        low, spread = self.starts[kinds], self.starts[kinds + 1] - self.starts[kinds]
        places = np.repeat(low - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
        scores = np.bincount(self.owners[places], self.weights[places], minlength=len(self.lengths))
        return np.argsort(-scores, kind="stable")


def reading_order(docs: list[np.ndarray], corpus: CorpusStatistics, room: int, window: int = WINDOW) -> list[int]:
    """Order in which documents fill windows, the first of which still has ``room`` tokens."""
    shard = Shard(docs, corpus)
    unused = np.ones(len(docs), dtype=bool)
    order: list[int] = []
    while unused.any():
        if not order or room == window:
            # Nothing reaches into this window, so the next unused document opens it.
            order.append(int(np.argmax(unused)))
            unused[order[-1]] = False
            room -= shard.lengths[order[-1]]
        if room > 0:
            ranked = shard.neighbours(docs[order[-1]])
            ranked = ranked[unused[ranked]]
            taken = ranked[:np.searchsorted(np.cumsum(shard.lengths[ranked]), room) + 1]
            order += taken.tolist()
            unused[taken] = False
            room -= int(shard.lengths[taken].sum())
        if room <= 0:
            room = window - -room % window
    return order


def sequence_ends(total: int, window: int = WINDOW, with_rest: bool = True) -> np.ndarray:
    """Where the sequences of ``total`` tokens end: full windows, then ever smaller powers of two for the rest."""
    rest = total % window if with_rest else 0
    bits = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.cumsum([window] * (total // window) + bits, dtype=np.int64)


PIECE = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def packed(encoded: DataFrame, corpus: CorpusStatistics, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of the documents of ``tokenized`` in sequences of at most ``window`` tokens."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        # Positions count the partition's tokens in reading order. Pieces up to ``done`` are out;
        # ``waiting`` holds the documents of the open window, the first of which starts at ``base``.
        done = base = 0
        waiting = None
        for rows, last in _shards(batches, shard_tokens):
            docs = _ids(rows)
            held = _ids(waiting) if waiting else []
            filled = base + sum(map(len, held)) - done
            order = reading_order(docs, corpus, window - filled, window)
            rows = rows.take(pa.array(order))
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            docs = held + [docs[i] for i in order]
            doc_ends = base + np.cumsum([len(ids) for ids in docs])
            doc_starts = np.r_[base, doc_ends[:-1]]
            ends = done + sequence_ends(int(doc_ends[-1]) - done, window, with_rest=last)
            if len(ends):
                # A piece ends where its document or its sequence does.
                stops = np.union1d(doc_ends, ends)
                stops = stops[(stops > done) & (stops <= ends[-1])]
                starts = np.r_[done, stops[:-1]]
                doc, sequence = np.searchsorted(doc_ends, stops), np.searchsorted(ends, stops)
                first, until = starts - doc_starts[doc], stops - doc_starts[doc]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(doc)).combine_chunks(), pa.array(first), pa.array(stops - starts),
                    pa.array([docs[i][a:b].tobytes() for i, a, b in zip(doc, first, until)], pa.binary()),
                    pa.array([len(docs[i]) for i in doc], pa.int64()), pa.array(first_id + done // window + sequence),
                    pa.array(starts - np.r_[done, ends[:-1]][sequence])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                done = int(ends[-1])
            open_from = int(np.searchsorted(doc_ends, done, side="right"))
            waiting = rows.slice(open_from) if open_from < len(docs) else None
            base = int(doc_starts[open_from]) if waiting else done

    ordered = (encoded.repartitionByRange("main_word", "doc_id", "tokens")
               .sortWithinPartitions("main_word", "doc_id", "ids"))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(pack, f"doc_id {kind}, {PIECE}")


def _ids(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), dtype="<u4") for ids in rows.column("ids")]


def _shards(batches: Iterable[pa.RecordBatch], shard_tokens: int) -> Iterator[tuple[pa.Table, bool]]:
    """Consecutive rows with about ``shard_tokens`` tokens together, and whether they are the last."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        sizes = np.array([len(ids.as_buffer()) // 4 for ids in batch.column("ids")])
        start = 0
        while start < batch.num_rows:
            if size >= shard_tokens:
                yield pa.Table.from_batches(held), False
                held, size = [], 0
            stop = start + int(np.searchsorted(np.cumsum(sizes[start:]), shard_tokens - size)) + 1
            held.append(batch.slice(start, stop - start))
            size += int(sizes[start:stop].sum())
            start = stop
    if held:
        yield pa.Table.from_batches(held), True


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Training sequences of at most ``window`` tokens (a power of two) that together hold every document once.

    Each row is a piece of a document: doc_id, start (its first token within the document),
    length, ids (little-endian 32-bit numbers), doc_tokens, sequence_id and offset within the
    sequence. ``end_id`` closes every document. Null and empty texts consist of ``end_id`` only,
    repeated rows and rows without an id are packed like any other, an empty table gives no
    pieces, and other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    stored = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenized(docs, definition, end_id).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)
    return packed(encoded, corpus_statistics(encoded), window)


def document_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 tokens, with a checksum of their ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return (pack_documents(read_table(spark, source_dir, "documents"), vocabulary)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
