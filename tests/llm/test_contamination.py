import random

import numpy as np

from sparkwright.llm import contamination


def plain_score(item, text):
    best = 0
    above = [0] * (len(text) + 1)
    for a in item:
        row = [0]
        for j, b in enumerate(text):
            row.append(max(0, above[j] + (1 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        best = max(best, *row)
        above = row
    return best


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(2)
    items = [[rng.randrange(2, 9) for _ in range(rng.randrange(1, 20))] for _ in range(300)]
    texts = [[rng.randrange(2, 9) for _ in range(rng.randrange(1, 40))] for _ in range(300)]
    got = contamination.align([np.array(i, dtype=np.uint64) for i in items], [np.array(t, dtype=np.uint64) for t in texts])
    for item, text, (score, first, last) in zip(items, texts, got.tolist()):
        assert score == plain_score(item, text)
        if score:
            assert score == plain_score(item, text[first:last + 1]) and text[first] in item and text[last] in item


def made_up(rng, count):
    return " ".join(rng.choice("the of and to in a is".split()) if rng.random() < 0.3 else f"w{rng.randrange(3000)}" for _ in range(count))


def edit(rng, text, share):
    words = text.split()
    for _ in range(int(len(words) * share)):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
    return " ".join(words)


def test_copies_and_edited_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(7)
    items = [(i, made_up(rng, rng.randrange(15, 60))) for i in range(30)]
    docs, expected = [], set()
    for i in range(200):
        text = made_up(rng, rng.randrange(20, 300))
        if i % 2:
            item_id, passage = items[0] if i % 4 == 1 else rng.choice(items)
            text = f"{text} {edit(rng, passage, 0.1) if i % 3 else passage.upper()} {made_up(rng, 50)}"
            expected.add((i, item_id))
        docs.append((i, text, "x"))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, _leaks string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    leaks = contamination.with_leaks(frame, benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == expected
    for r in leaks:
        if r.doc_id % 3 == 0:
            assert r.score == 1
            words = docs[r.doc_id][1].lower().split()[r.first_word:r.last_word + 1]
            assert " ".join(words) == dict(items)[r.item_id]
    blocks = contamination.with_leaks(frame, benchmark, block_items=7).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in blocks} == expected
    kept = contamination.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == set(range(0, 200, 2))


def test_every_copy_that_reaches_the_least_score_is_found(spark):
    # Made-up words; the edits leave few runs of words whole.
    rng = random.Random(11)
    items = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 8, 15, 20, 40]))] for _ in range(20)]
    docs = []
    for i in range(400):
        copy = list(items[i % 20])
        if i < 40:
            copy[4::5] = ["changed"] * len(copy[4::5])
        elif i < 60:
            copy = [w for k in range(0, len(copy), 3) for w in [*copy[k:k + 3], "added"]]
        else:
            copy = edit(rng, " ".join(copy), rng.choice([0.15, 0.25, 0.35])).split()
        docs.append([f"w{rng.randrange(400)}" for _ in range(rng.randrange(20))] + copy + ["end"] * rng.randrange(9))
    expected = {(d, i): score for d, text in enumerate(docs) for i, item in enumerate(items)
                if (score := plain_score(item, text) / len(item)) >= contamination.MIN_SCORE}
    got = contamination.with_leaks(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id bigint, text string"),
                                   spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id): r.score for r in got.selectExpr("doc_id", "inline(leaks)").collect()} == expected
    assert len(expected) > 250


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "two words"), (3, "x " * 200_000 + "two words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, None), (None, "x x x"), (2, ""), (3, "Two words"), (3, "Two words")], "item_id bigint, text string")
    leaks = contamination.with_leaks(docs, items).selectExpr("doc_id", "inline(leaks)").collect()
    assert sorted((r.doc_id or -1, r.item_id, r.score) for r in leaks) == [(-1, 3, 1.0)] * 2 + [(3, 3, 1.0)] * 2
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == 4
    assert contamination.drop_contaminated(docs.limit(0), items).count() == 0


def test_whole_passages_in_documents(spark, sf001):
    got = {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(spark, sf001).where("score = 1").collect()}
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    inside = {(d.doc_id, i.item_id) for d in docs for i in items if d.text and i.text and i.text in d.text}
    assert inside and inside <= got
