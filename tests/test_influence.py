import numpy as np
import pytest

from sparkwright.plans import influence


def solved(links):
    """Scores from the linear equations, solved directly."""
    users = sorted({u for link in links for u in link[:2]})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    weight = np.zeros((n, n))
    for sender, recipient, messages in links:
        weight[place[recipient], place[sender]] += messages
    written = weight.sum(axis=0)
    moves = np.where(written > 0, weight / np.where(written > 0, written, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_scores_solve_the_equations(spark, sf0001):
    links = influence.message_links(spark.read.parquet(f"{sf0001}/geo_events.parquet"))
    expected = solved([tuple(r) for r in links.collect()])
    got = {r.user_id: r.score for r in influence.message_influence_rank_job(spark, sf0001).collect()}
    assert got == pytest.approx(expected, rel=1e-5)
    assert sum(got.values()) == pytest.approx(1)


def test_links_count_different_messages(spark):
    # Made-up messages: (from, to, id).
    rows = [("message", (1, 2, 10)), ("message", (1, 2, 10)), ("message", (1, 2, 11)), ("message", (3, 3, 12)), ("message", (1, None, 13)),
            ("reaction", (4, 5, 14)), ("message", (2, 1, 15))]
    events = spark.createDataFrame(rows, "event_type string, event struct<message_from: bigint, message_to: bigint, message_id: bigint>")
    links = influence.message_links(events)
    assert sorted(tuple(r) for r in links.collect()) == [(1, 2, 2), (2, 1, 1)]
    assert sorted((r.user_id, r.senders, round(r.score, 6)) for r in influence.influence(links).collect()) == [(1, 1, 0.5), (2, 1, 0.5)]
    assert influence.influence(links.limit(0)).count() == 0


def test_no_step_broadcasts_the_scores(spark, monkeypatch):
    plans, cut = [], influence.cut_lineage

    def watched(table):
        fixed = cut(table)
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return fixed

    monkeypatch.setattr(influence, "cut_lineage", watched)
    # Made-up links: (sender, recipient, messages).
    influence.influence(spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 2, 1)], "sender bigint, recipient bigint, messages bigint"))
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
