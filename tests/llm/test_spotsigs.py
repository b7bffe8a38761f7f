import hashlib
import random
import re

import pytest

from sparkwright.llm import spotsigs
from sparkwright.llm.words import ALL_STOP_WORDS


def plain_chains(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    chains = set()
    for i, word in enumerate(words):
        content = [w for w in words[i + 1:] if w not in ALL_STOP_WORDS][:2]
        if word in ALL_STOP_WORDS and len(content) == 2:
            chains.add((word, *content))
    return chains or {text.lower()}


def jaccard(a, b):
    return len(a & b) / len(a | b)


TEXTS = ["The cat sat on the mat with a big hat and was happy in the sun.", "The cat sat on the rug with a big hat and was glad.",
         "no anchors here", "", "the end", "Der Hund ist in dem Haus und frisst das große Brot", "the of and"]


def test_signatures_are_the_chains_after_anchors():
    sets = spotsigs.signature_sets(TEXTS)
    for text, own in zip(TEXTS, sets):
        assert len(own) == len(plain_chains(text))
    for i, a in enumerate(TEXTS):
        for j, b in enumerate(TEXTS):
            assert spotsigs.likeness(sets[i], sets[j]) == pytest.approx(jaccard(plain_chains(a), plain_chains(b)))
    assert spotsigs.likeness(sets[0], sets[2], at_least=0.5) == 0.0


def plain_rows(rows):
    ordered = sorted(rows, key=lambda r: -r[0])
    for i, (doc_id, text) in enumerate(ordered):
        text, following = text or "", ordered[(i + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        a, b, c = plain_chains(text), plain_chains(edited), plain_chains(following)
        yield doc_id, (len(text), hashlib.sha256(edited.encode()).hexdigest(), jaccard(a, b), jaccard(a, c))


@pytest.mark.parametrize("count", [1, 2, 90])
def test_edited_texts_against_a_plain_walk(spark, count):
    rows = [(7 * i, TEXTS[i % len(TEXTS)] * (i % 4 + 1) if i % 11 else None) for i in range(count)]
    got = spotsigs.edited_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == count
    expected = dict(plain_rows(rows))
    for r in got:
        n_chars, sha, near_edited, near_next = expected[r.doc_id]
        assert (r.n_chars, r.edited_sha256) == (n_chars, sha)
        assert (r.near_edited, r.near_next) == (pytest.approx(near_edited), pytest.approx(near_next))


def test_odd_rows(spark):
    rows = [(1, "é" * 9, 1), (1, "é" * 9, 1), (None, None, 2), (5, "the x y " * 50_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, guest int")
    got = spotsigs.edited_fingerprints(docs).collect()
    assert sorted(r.n_chars for r in got) == [0, 9, 9, 400_000]
    assert len({r.fingerprint for r in got if r.doc_id == 1}) == 1
    assert spotsigs.edited_fingerprints(docs.limit(0)).count() == 0


def test_documents_against_a_plain_walk(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    expected = {doc_id: row[:2] for doc_id, row in plain_rows([(i, (t or "")) for i, t in rows])}
    got = {r.doc_id: (r.n_chars, r.edited_sha256) for r in spotsigs.document_fingerprints(spark, sf0001).collect()}
    assert got == expected


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    words = "the of a is in and".split() + [f"w{i}" for i in range(300)]
    rows = []
    for i in range(240):
        if i % 4:
            text = rows[-1][1].split()
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = [rng.choice(words[:6]) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(3, 90))]
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows + [(None, None), (500, "")], "doc_id bigint, text string")
    queries = docs.where("doc_id % 5 = 0 or doc_id is null")
    chains = {i: plain_chains(t) for i, t in rows} | {500: {""}}
    expected = {(i, j): jaccard(chains[i], chains[j]) for i in chains for j in chains if j % 5 == 0 and jaccard(chains[i], chains[j]) >= 0.8}
    got = spotsigs.find_alike(docs, queries, block_rows=20).where("doc_id is not null").collect()
    assert len(got) == len(expected) > 100 and {(r.doc_id, r.query_id): pytest.approx(r.likeness) for r in got} == expected
    assert spotsigs.find_alike(docs, queries.limit(0)).count() == 0
