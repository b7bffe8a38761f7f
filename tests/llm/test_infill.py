import hashlib
import random
import re

import pytest

from sparkwright.llm import infill

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    rng = random.Random(11)
    texts = ["".join(rng.choices(["word", "Sea", " ", "\n", "é", "漢", "🌊", "7", "."], k=rng.randrange(1, 4000))) for _ in range(60)]
    return texts + ["", "a", "é", "one" * 5000, "🌊" * 3000, "keeps <S> whole", "a" * 1024 + " b", "é" * 512 + "ab", "<P"]


def plain_example(doc_id, text):
    units = UNIT.findall(text)
    h = [int(sha(f"1:{doc_id}")[k:k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_boundaries_follow_the_units_of_the_text():
    for text in made_up_texts():
        index = infill.TextIndex(text.encode())
        units = UNIT.findall(text)
        assert index.units == len(units)
        for count in {0, 1, len(units) // 2, max(0, len(units) - 1), len(units)} & set(range(len(units) + 1)):
            head = "".join(units[:count])
            assert index.boundary(count) == (len(head.encode()), len(head))


@pytest.mark.parametrize("span", [1, 3])
def test_long_texts_are_indexed_in_spans(monkeypatch, span):
    text = "Sea é 漢字 words 🌊" * 2000
    whole = infill.TextIndex(text.encode())
    monkeypatch.setattr(infill, "SPAN_BLOCKS", span)
    assert (infill.TextIndex(text.encode()).tree == whole.tree).all()


def test_examples_equal_plain_cuts_and_can_be_restored(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = infill.fill_in_middle(docs).withColumn("text", infill.restored(infill.F.col("output"), infill.F.col("form"))).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, texts[r.doc_id])
        assert r.text == texts[r.doc_id]


def test_odd_rows(spark):
    rows = [(None, "no id", 1), (1, None, 2), (2, "twice", 3), (2, "twice", 3)]
    made = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, n int")).collect()
    assert len(made) == 4 and len({r.output for r in made if r.doc_id == 2}) == 1
    assert [(r.n, r.form, r.output) for r in made if r.doc_id == 1] == [(0, "plain", "")]
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_documents_are_restored_exactly(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = infill.document_infills(spark, sf0001).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: sha(t) for i, t in texts.items()}
    assert all(r.output_sha256 == sha(plain_example(r.doc_id, texts[r.doc_id])[-1]) for r in rows)
