import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkwright.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
WORDS = "river bridge harbour market winter lantern don't 3.5 Straße été a-b ( ... sailors of the and".split()


def made_up_texts(count, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 300))) for _ in range(count)]
    odd = [None, "", " \t\n ", "x" * 3000, "<|endoftext|> <|ENDOFTEXT|>", "tab\tand\x1cseparator space", "İstanbul ΑΣ é é", "same text", "same text"]
    return texts + odd + [" ".join(rng.choices(WORDS, k=9000))]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_remembered_words_give_the_ids_of_the_whole_text():
    texts = [t or "" for t in made_up_texts(50)]
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    assert encoder.by_word
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain_ids(texts)


def test_words_are_remembered_once_whatever_marks_follow():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    texts = ["lantern, lantern. lantern?!", "lantern; don't (lantern)\nlantern"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain_ids(texts)
    assert encoder.known.keys() == {"lantern", ",", ".", "?!", ";", "don't", "(lantern", ")"}


def test_marks_join_the_dot_of_a_closing_capital():
    texts = ["TÜRKİYE'NİN EVİ. İ, evi."]
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain_ids(texts)


def test_tokenizers_that_join_words_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    assert not encoder.by_word
    text = "One, two\nthree  four"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(path).encode(text).ids


@pytest.mark.parametrize("shard_tokens", [1 << 20, 3000])
def test_every_token_lies_in_one_piece_and_nothing_is_padded(spark, shard_tokens):
    texts = made_up_texts(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    with open(VOCABULARY, encoding="utf-8") as file:
        encoded = packing.tokenized(docs, file.read()).persist()
    rows = packing.packed(encoded, packing.corpus_statistics(encoded), window=256, shard_tokens=shard_tokens).collect()
    want = {i: [*ids, packing.END_ID] for i, ids in enumerate(plain_ids(texts))}
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert by_doc.keys() == want.keys()
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want[doc_id]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(want[doc_id])}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert sum(r.length for r in pieces) in {1 << k for k in range(9)}
    encoded.unpersist()


def test_neighbours_are_ranked_by_bm25():
    rng = np.random.default_rng(5)
    docs = [rng.integers(0, 60, rng.integers(5, 40)).astype("<u4") for _ in range(30)]
    held = np.array([sum(t in d for d in docs) for t in range(60)])
    mean = np.mean([len(d) for d in docs])
    rarity = np.log1p((30 - held + 0.5) / (held + 0.5))
    shard = packing.Shard(docs, packing.CorpusStatistics(30, mean, rarity))

    def score(query, doc):
        total = 0.0
        for term in set(query.tolist()):
            count = int((doc == term).sum())
            total += rarity[term] * count * (packing.K1 + 1) / (count + packing.K1 * (1 - packing.B + packing.B * len(doc) / mean))
        return total

    for query in docs[:5]:
        ranked = [score(query, docs[i]) for i in shard.neighbours(query)]
        assert ranked == pytest.approx(sorted((score(query, d) for d in docs), reverse=True))


def test_windows_hold_documents_of_one_subject():
    rng = np.random.default_rng(7)
    docs = [rng.integers(0, 50, 32).astype("<u4") + 50 * (i % 4) for i in range(64)]
    corpus = packing.CorpusStatistics(64, 32.0, np.full(200, 1.0))
    order = packing.reading_order(docs, corpus, room=256, window=256)
    assert sorted(order) == list(range(64))
    assert all(len({i % 4 for i in order[k:k + 8]}) == 1 for k in range(0, 64, 8))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(empty, VOCABULARY).count() == 0
    rows = [(None, None, 1), (5, "again", 2), (5, "again", 2), (2**60 + 1, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    pieces = packing.pack_documents(docs, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.doc_tokens) for r in pieces if r.start == 0) == sorted([("None", 1), ("5", 2), ("5", 2), (str(2**60 + 1), 1)])


def test_checksums_of_the_documents(spark, sf0001):
    rows = packing.document_sequences(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    ids = dict(zip(texts, plain_ids(texts.values())))
    assert {r.doc_id for r in rows} == texts.keys()
    assert sum(r.length for r in rows) == sum(len(i) + 1 for i in ids.values())
    for r in rows:
        own = np.array([*ids[r.doc_id], packing.END_ID][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32


def test_statistics_cover_all_documents(spark):
    docs = [[3, 3, 9], [3], [70_000, 9, 9], [2]]
    encoded = spark.createDataFrame([(bytearray(np.array(d, "<u4").tobytes()), len(d)) for d in docs], "ids binary, tokens bigint")
    corpus = packing.corpus_statistics(encoded)
    assert (corpus.documents, corpus.mean_tokens) == (4, 2.0)
    held = {3: 2, 9: 2, 70_000: 1, 2: 1, 5: 0}
    assert all(corpus.rarity[i] == pytest.approx(np.log(1 + (4 - n + 0.5) / (n + 0.5))) for i, n in held.items())
