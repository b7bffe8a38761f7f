import random

from pyspark.sql import functions as F

from sparkwright.operators.keyed import fold_into, read_keyed


def _summed(rows):
    return rows.groupBy("user").agg(F.sum("n").alias("n"))


def _changes(spark, counts):
    return spark.createDataFrame(list(counts.items()), "user string, n bigint")


def test_changes_add_up_and_repeats_count_once(spark, tmp_path):
    rng, path, want = random.Random(3), str(tmp_path / "t"), {}
    for number in range(6):
        counts = {f"u{rng.randrange(40)}": rng.randrange(1, 9) for _ in range(5)}
        touched = [fold_into(path, _changes(spark, counts), ["user"], _summed, number, buckets=16) for _ in range(1 + number % 2)]
        assert all(t == touched[0] and len(t) <= 5 for t in touched)
        for user, n in counts.items():
            want[user] = want.get(user, 0) + n
        assert {r.user: r.n for r in read_keyed(spark, path).collect()} == want


def test_other_buckets_are_not_rewritten(spark, tmp_path):
    path = str(tmp_path / "t")
    fold_into(path, _changes(spark, {f"u{i}": 1 for i in range(200)}), ["user"], _summed, buckets=8)
    before = set(read_keyed(spark, path).inputFiles())
    touched = fold_into(path, _changes(spark, {"u7": 1}), ["user"], _summed)
    after = set(read_keyed(spark, path).inputFiles())
    assert len(touched) == 1
    assert all(f"bucket={touched[0]}/" in file for file in before ^ after)


def test_no_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    assert read_keyed(spark, path) is None
    assert fold_into(path, _changes(spark, {"a": 1}).limit(0), ["user"], _summed) == []
    assert read_keyed(spark, path) is None
    fold_into(path, _changes(spark, {"a": 1}), ["user"], _summed)
    assert read_keyed(spark, path).collect() == [("a", 1)]


def test_growing_tables_get_more_buckets(spark, tmp_path):
    path, want = str(tmp_path / "t"), {}
    for number in range(5):
        counts = {f"u{i}": 1 for i in range(30 * number, 30 * number + 60)}
        for _ in range(2):
            touched = fold_into(path, _changes(spark, counts), ["user"], _summed, number, buckets=2, bucket_rows=20)
        for user in counts:
            want[user] = want.get(user, 0) + 1
        assert {r.user: r.n for r in read_keyed(spark, path).collect()} == want
    assert len(touched) > 2 and len(fold_into(path, _changes(spark, {"u1": 1}), ["user"], _summed, bucket_rows=20)) == 1
