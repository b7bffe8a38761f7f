import random
import re

from sparkwright.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_block(text):
    """Plain comparison of every block of a text with every template."""
    own = words(text)
    for label, template in licenses.TEMPLATES:
        wanted, step = set(words(template)), len(words(template))
        telling, barred = set(words(licenses.TELLING.get(label))) & wanted, set(words(licenses.BARRED.get(label)))
        for start in range(0, len(own), step):
            block = set(own[start:start + 2 * step])
            share = len(block & wanted) / len(wanted)
            if share >= licenses.CONTAINMENT and telling <= block and not barred & block:
                yield label, start, round(share, 9)


def made_up_texts():
    rng = random.Random(4)
    vocabulary = sorted({w for _, t in licenses.TEMPLATES for w in words(t)}) + [f"filler{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(60)]
    for i in range(60):
        _, template = rng.choice(licenses.TEMPLATES)
        notice = [w for w in template.split() if rng.random() > 0.12]
        filler = rng.choices(vocabulary[-60:], k=rng.randrange(90))
        texts.append(" ".join(filler[:40] + notice + filler[40:]))
    return texts


def test_blocks_equal_brute_force(spark):
    texts = [*made_up_texts(), None, "", "!"]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    matched = 0
    for i, text in enumerate(texts):
        expected = sorted(every_block(text))
        assert sorted((b.label, b.word, round(b.containment, 9)) for b in found[i].blocks) == expected
        assert found[i].n_words == len(words(text))
        matched += len(expected)
    assert matched > 50


def test_named_phrases_and_odd_rows(spark, tmp_path):
    rows = [(1, "The MIT License. mit-license, MIT\nLICENSE general public", "a"), (2, "license", "b"), (3, "Licensed under CC BY NC 4", "c"),
            (None, None, "d"), (4, "apache " * 200_000 + "License", "e"), (4, "mit", "e"), (5, "license", "e")]
    spark.createDataFrame(rows, "doc_id bigint, text string, labels string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_words): tuple(r)[2:] for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got[1, 9] == (3, 1, 5, "mit", "mit", 1.0)
    assert got[2, 1] == got[None, 0] == got[4, 1] == got[5, 1] == (0, None, None, "", "", 0.0)
    assert got[3, 6] == (0, None, None, "", "cc-by-nc", 6 / 7)
    assert got[4, 200_001] == (1, 199_999, 199_999, "apache", "apache", 1.0)


def test_notices_name_only_their_own_license(spark):
    others = ["Released under the license", "Licensed under the License, Version 2.0", "Licensed under CC BY 4.0",
              "This work is licensed under the Mozilla Public License, version 3", "Licensed under CC BY-ND 4.0",
              "She studied physics at MIT under a well known professor before she lost the driving license that was released to her"]
    texts = [t for _, t in licenses.TEMPLATES] + others
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    got = {r.doc_id: {b.label for b in r.blocks} for r in found}
    assert got == dict(enumerate([{label} for label, _ in licenses.TEMPLATES] + [set()] * len(others)))


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
