from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkwright.operators.dedup import latest_per_key
from sparkwright.operators.ranking import ntile_scores

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=60), st.integers(2, 7),
       st.integers(1, 5))
def test_ntile_equals_builtin(spark, metric, n, parts):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(metric)], "k long, m int").repartition(parts)
    mine = {r.k: r.s for r in ntile_scores(df, "k", {"s": "m"}, n).collect()}
    ref = {r.k: r.s for r in df.select("k", F.ntile(n).over(Window.orderBy("m", "k")).alias("s")).collect()}
    assert mine == ref


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 9)), min_size=1, max_size=50),
       st.integers(1, 4))
def test_latest_per_key_equals_sorted_pick(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, ts int, v int").repartition(parts)
    got = {r.k: (r.ts, r.v) for r in latest_per_key(df, ["k"], ["ts", "v"]).collect()}
    want = {}
    for k, ts, v in rows:
        want[k] = max(want.get(k, (ts, v)), (ts, v))
    assert got == want
