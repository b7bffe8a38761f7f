import numpy as np
import pytest

from sparkwright.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, lang string"


def test_raking_equals_plain_proportional_fitting(spark):
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 1000, (4, 3))
    targets = {"source": [0.4, 0.3, 0.2, 0.1], "lang": [0.5, 0.3, 0.2]}
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", int(tokens[i, j])) for i in range(4) for j in range(3)], "source string, lang string, tokens bigint")
    frames = {name: spark.createDataFrame([(f"{name[0]}{i}", s) for i, s in enumerate(shares)], "value string, share double")
              for name, shares in targets.items()}
    weight = tokens.astype(float)
    for _ in range(500):
        weight *= (np.array(targets["source"]) / weight.sum(1))[:, None]
        weight *= np.array(targets["lang"]) / weight.sum(0)
    got = {(r.source, r.lang): r.weight for r in mixing.rake(cells, frames, tolerance=1e-9).collect()}
    assert got == {(f"s{i}", f"l{j}"): pytest.approx(weight[i, j], abs=1e-6) for i in range(4) for j in range(3)}


def test_sample_meets_its_targets(spark):
    rows = [(i, f"word{i % 7} " * (5 + i % 11), f"s{min(i % 10, 3)}", "en" if i % 5 else "de") for i in range(12_000)]
    got = mixing.calibrated_sample(spark.createDataFrame(rows, SCHEMA), keep=0.25).toPandas()
    assert len(got) == 12_000 and got.probability.max() < 1
    sampled = got[got.sampled]
    assert sampled.tokens.sum() == pytest.approx(0.25 * got.tokens.sum(), rel=0.05)
    for name in ("source", "lang", "topic"):
        own = got.groupby(name).tokens.sum() ** mixing.FLATTEN
        share = sampled.groupby(name).tokens.sum() / sampled.tokens.sum()
        assert (share - own / own.sum()).abs().max() < 0.03


def test_scarce_cells_are_kept_whole(spark):
    rows = [(i, "a few words", "rare" if i < 10 else "big", "en") for i in range(5000)]
    got = mixing.calibrated_sample(spark.createDataFrame(rows, SCHEMA), power=0.0).toPandas()
    assert got[got.source == "rare"].sampled.all() and got.sampled.mean() == pytest.approx(0.5, abs=0.05)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "a", "en"), (None, "some words", None, "en"), (3, "some words", "a", None),
            (3, "some words", "a", None), (4, "long " * 200_000, "a", "en")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", topic string")
    got = mixing.calibrated_sample(docs).collect()
    assert len(got) == 6 and all((r.probability > 0) == (r.tokens > 0) for r in got)
    kept = mixing.mixed(docs)
    assert kept.columns == [*docs.columns, "sampling_probability"]
    assert kept.where("topic <> 'clash'").count() == 0 and kept.count() == sum(r.sampled for r in got)
    assert mixing.mixed(docs.limit(0)).count() == mixing.calibrated_sample(docs.limit(0)).count() == 0


def test_topics_are_found_on_all_documents(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('word', id % 50, ' common') as text")
    weights = mixing.topic_model(mixing.word_counts(docs)).stages[0]
    assert weights.numDocs == 12_000 and max(weights.docFreq) == 12_000
