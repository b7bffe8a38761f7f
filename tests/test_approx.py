import math

from sparkwright.plans import calls, geo
from tests.oracle import duck


def test_duration_quantiles_within_rank_error(spark, sf001):
    got = {r.operator: r for r in calls.approx_call_duration_quantiles_job(spark, sf001).collect()}
    parsed = calls.calls_parse_job(spark, sf001).where("operator is not null and call_duration is not null")
    by_op = {}
    for r in parsed.select("operator", "call_duration").collect():
        by_op.setdefault(r.operator, []).append(r.call_duration)
    assert got.keys() == by_op.keys()
    for op, values in by_op.items():
        values.sort()
        n = len(values)
        assert got[op].calls == n
        for q, v in ((0.5, got[op].p50), (0.9, got[op].p90), (0.99, got[op].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (op, q, v)
            assert min(abs(r - target) for r in ranks) <= max(1, math.ceil(0.01 * n))


def test_zone_daily_users_within_error(spark, sf001):
    got = {(r.date, r.zone_id): r for r in geo.approx_zone_daily_users_job(spark, sf001).collect()}
    exact = {(d, z): (u, n) for d, z, u, n in duck(sf001, f"""
        SELECT "date", zone_id, count(DISTINCT user_id), count(*) FROM ({geo.EVENT_NEAREST_CITY_SQL})
        WHERE user_id IS NOT NULL GROUP BY 1, 2""")}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k].users_approx - exact[k][0]) <= 0.05 * exact[k][0] for k in got)
    assert close >= 0.95 * len(got)
    assert all(abs(got[k].users_approx - exact[k][0]) <= 0.15 * exact[k][0] for k in got)
    assert all(got[k].events == exact[k][1] for k in got)
