from collections import Counter
from itertools import combinations

import pytest

from sparkwright.llm import url_rules


def test_addresses_and_editorial_rules(spark):
    urls = {1: "https://WWW.Example.com/en/x?y#z", 2: "http://m.example.com/en/", 3: "https://a.com", 4: "x://b.com?/en/", 5: None,
            6: "no address", 7: "http://shop.net/fr/1://2", 8: "http://notexample.com/en/", 9: "http://example.com/EN/", 10: "://com/"}
    pages = spark.createDataFrame([(k, v, "clash") for k, v in urls.items()], "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages).collect()}
    assert got == {1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/", "example.com/en/", "block"),
                   3: ("a.com", "", None, got[3][3]), 4: ("b.com", "", None, got[4][3]), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("shop.net", "/fr/1://2", "net/fr/", "block"),
                   8: ("notexample.com", "/en/", "com/", "allow"), 9: ("example.com", "/EN/", "com/", "allow"), 10: ("com", "/", "com/", "allow")}


def test_long_parts_are_told_apart_by_their_ends(spark):
    parts = ["a" * 70 + end for end in ("x", "y")]
    frame = spark.createDataFrame([(f"http://b.com/{p}?{p}=1", "b.com", f"/{p}") for p in parts], "url string, host string, path string")
    got = [r[0] for r in frame.select(url_rules.tokens(frame.url)).collect()]
    assert [{f"path {p}", f"query {p}"} <= set(tokens) for p, tokens in zip(parts, got)] == [True, True]


ROWS = [(["a", "b"], "block")] * 6 + [(["a", "c"], "allow")] * 5 + [(["b", "c"], "allow")] * 4 + [(["a", "b", "c"], "block")] + [(["c"], None)]


def plain_rules(rows, min_support, min_confidence):
    rows = [r for r in rows if r[1]]
    sets, with_verdict = Counter(), Counter()
    for tokens, verdict in rows:
        for size in range(1, len(tokens) + 1):
            for combo in combinations(sorted(tokens), size):
                sets[combo] += 1
                with_verdict[combo, verdict] += 1
    share = Counter(v for _, v in rows)
    return {(combo, verdict): n / sets[combo] for (combo, verdict), n in with_verdict.items()
            if n >= min_support * len(rows) and n / sets[combo] >= min_confidence and n / sets[combo] > share[verdict] / len(rows)}


def test_mined_rules_equal_counting(spark):
    labelled = spark.createDataFrame(ROWS, "tokens array<string>, verdict string")
    rules = url_rules.mine_rules(labelled, 0.2, 0.7)
    expected = plain_rules(ROWS, 0.2, 0.7)
    assert expected and {(tuple(r.tokens), r.verdict): pytest.approx(r.confidence) for r in rules.collect()} == expected
    best = {tuple(r.tokens): (r.mined.confidence, len(r.mined.tokens)) for r in url_rules.match_rules(labelled, rules).collect()}
    for tokens in {tuple(r[0]) for r in ROWS}:
        fitting = [(c, len(combo)) for (combo, _), c in expected.items() if set(combo) <= set(tokens)]
        assert best.get(tokens) == (max(fitting) if fitting else None)


def test_empty_and_repeated_rows(spark, sf001):
    pages = spark.createDataFrame([(1, "http://a.org/x")] * 2 + [(None, "http://a.org/x")], "page_id bigint, url string")
    assert url_rules.judge(pages).count() == 3
    assert url_rules.judge(pages.limit(0)).count() == 0
    got = url_rules.page_verdicts(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert got.where("rule is null and mined_rule is not null").count() > 0
