import random

import pytest

from sparkwright.llm import toxicity

# Made-up stand-ins for insults.
BAD = ["grobnar", "grobnarling", "flumpet"]


def made_up_documents(count, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        sentences = [" ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40))
                              for _ in range(8)) + "." for _ in range(6)]
        toxic = int(i % 4 == 0)
        if toxic:
            sentences[2] = "You are a " + rng.choice(BAD) + " today."
        rows.append((i, " ".join(sentences), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up_documents(600)
    return toxicity.train(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"),
                          spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int"))


def test_sentences_are_found_from_document_labels(spark, model):
    rows = made_up_documents(80, seed=9)
    got = {r.doc_id: r for r in toxicity.with_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, score int"), model).collect()}
    for doc_id, _, toxic in rows:
        assert (got[doc_id].score >= toxicity.THRESHOLD) == bool(toxic)
        hits = [s.sentence for s in got[doc_id].offending if s.score > 0.5]
        assert len(hits) == toxic and all(h.startswith("you are a ") for h in hits)


def test_score_is_the_noisy_or_of_its_sentences(spark, model):
    text = "A flumpet here. Nothing there. A grobnar too."
    row = toxicity.with_toxicity(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), model).first()
    survive = 1 - model.leak
    for sentence in row.offending:
        survive *= 1 - sentence.score
    assert row.score == pytest.approx(1 - survive) and len(row.offending) >= 2


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "!!"), (3, "clean words " * 100_000), (4, "flumpet"), (4, "flumpet")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = toxicity.with_toxicity(docs, model).collect()
    assert len(got) == 6 and all(r.score == pytest.approx(model.leak) for r in got if r.doc_id != 4)
    empty = toxicity.train(docs.limit(0), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.with_toxicity(docs, empty).where("score between 0 and 1").count() == 6


def test_held_out_documents(spark, data_root):
    source = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, source).join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id")
    held = scored.where("held_out").groupBy("toxic").agg({"predicted": "avg"}).collect()
    rates = {r[0]: r[1] for r in held}
    assert rates[1] > 0.75 and rates[0] < 0.01
