import numpy as np
import pytest

from sparkwright.llm import quality


def auc(scores, labels):
    order = np.argsort(np.r_[scores[labels == 1], scores[labels == 0]], kind="stable")
    ranks = np.empty(len(order))
    ranks[order] = np.arange(1, len(order) + 1)
    n = (labels == 1).sum()
    return (ranks[:n].sum() - n * (n + 1) / 2) / (n * (len(order) - n))


def test_tables_learn_steps_and_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x, y)
    assert (0, 1) in model.pairs and auc(model.score(x), y) > 0.97
    step = quality.fit(x, (x[:, 2] > 0.3).astype(float), pairs=0)
    assert step.score(np.array([[0.5, 0.5, 0.1], [0.5, 0.5, 0.9]])).round() == pytest.approx([0, 1])


def test_untrained_and_one_sided_models():
    x = np.zeros((5, 2))
    assert quality.fit(x[:0], x[:0, 0]).score(x) == pytest.approx([0.5] * 5)
    assert (quality.fit(x, np.ones(5)).score(x) > 0.5).all()


def test_held_out_documents_are_told_apart(spark, sf001):
    scored = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    held = scored[scored.held_out]
    assert len(held) > 50 and auc(held.score.to_numpy(), held.quality.to_numpy()) > 0.95


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, 0.1), (2, "", 0.2), (None, "a b", 0.3), (3, "word " * 100_000, 0.4), (3, "word " * 100_000, 0.4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _quality_score double")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.with_score(docs, quality.train(docs, labels)).where("score = 0.5").count() == 5
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 5
    assert quality.keep_good(docs.limit(0), labels).count() == 0
