import re

import numpy as np

from sparkwright.llm.tokens import HashSet, chunks, ngram_hashes, word_hash, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text, accents):
    text = "".join(c.lower() if c.isascii() else c for c in text)
    return "".join(c.lower() if 0xC0 <= ord(c) <= 0xDE else c for c in text) if accents else text


def test_words_equal_the_pattern():
    texts = ["The Élan, ÀÞ×ß x2!", None, "", "...", "a" * 200 + " b", "日本語 Ωmega", "end"]
    for accents in (True, False):
        found = [[] for _ in texts]
        for chunk in chunks(texts, accents):
            for start, end, doc in zip(chunk.starts, chunk.ends, chunk.doc):
                found[chunk.first + doc].append(chunk.text(start, end))
        assert found == [WORD.findall(lower(t or "", accents)) for t in texts]


def test_chunks_do_not_change_hashes():
    texts = [f"word{i} " * 5000 for i in range(60)] + ["x" * 3_000_000]
    seen = [h for chunk in chunks(texts) for h in word_hashes(chunk)[0][::5000]]
    assert len(seen) == 61 and seen[7] == word_hash("word7") and len(set(seen)) == 61


def test_prefixes_and_members():
    chunk = next(chunks(["insulting insult in"]))
    whole, six = word_hashes(chunk, (6,))
    assert six[0] == six[1] != 0 and six[2] == 0 and len(set(whole)) == 3
    at, member = HashSet(whole[:2]).find(whole)
    assert list(at) == [0, 1] and list(HashSet(whole[:2]).values[member]) == list(whole[:2])
    assert len(HashSet(np.array([], dtype=np.uint64)).find(whole)[0]) == 0
    assert len(set(ngram_hashes(whole, 2))) == 2 and len(ngram_hashes(whole, 4)) == 0
