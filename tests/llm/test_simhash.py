import random
from itertools import combinations

import pytest
import xxhash

from sparkwright.llm import simhash
from sparkwright.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits=2):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(values)), 2):
        if bin(values[i] ^ values[j]).count("1") <= max_bits:
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return [find(i) for i in range(len(values))]


def test_fingerprint_follows_its_definition():
    for text in [None, "", " \t\n", "One", "one Two", "É É\x0bÀ b c", "a b c d " * 50, "Straße ÄB " + "x" * 5000]:
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [1024, 3])
def test_links_connect_what_brute_force_connects(spark, crowd):
    rng = random.Random(5)
    values = []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.append(value)
            for _ in range(rng.choice([0, 1, 2, 3])):
                value ^= 1 << rng.randrange(64)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "simhash bigint"), crowd=crowd)
    pairs = [(r.a & (2**64 - 1), r.b & (2**64 - 1)) for r in found.collect()]
    assert all(bin(a ^ b).count("1") <= 2 for a, b in pairs)
    if crowd == 1024:
        near = {frozenset(p) for p in combinations(values, 2) if bin(p[0] ^ p[1]).count("1") <= 2}
        assert len(pairs) == len(near) and {frozenset(p) for p in pairs} == near
    roots = {r.node: r.root for r in connected_components(found).collect()}
    ours = [roots.get(v, v) for v in signed]
    plain = plain_groups(values)
    assert len(set(zip(ours, plain))) == len(set(ours)) == len(set(plain))


def test_groups_over_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs far away " * 3
    rows = [(5, text, "x"), (3, text.upper(), "y"), (9, None, None), (8, "", "z"), (7, "lone words here now", "x"),
            (7, "lone words here now", "x"), (None, text, "q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, simhash string")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(-1, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 7, 8]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    roots = connected_components(chain).collect()
    assert len(roots) == 199 and {r.root for r in roots} == {0}


def test_documents_match_brute_force(spark, sf0001):
    got = simhash.simhash_near_duplicates(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    ids = sorted(texts)
    values = [plain_fingerprint(texts[i]) for i in ids]
    expected = {(i, f"{v:016x}", ids[g]) for i, v, g in zip(ids, values, plain_groups(values))}
    assert {tuple(r) for r in got} == expected and len(got) == len(ids)
