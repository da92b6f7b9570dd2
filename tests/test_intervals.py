"""Covered, shared and uncovered time against sets of single microseconds."""

import random

from pyspark.sql import functions as F

from daybook.operators.intervals import covered_time, micros_after, overlaps, uncovered_time

WIDTH = 10


def moments(rows):
    return {x for low, high in rows for x in range(low, high)}


def test_intervals_equal_sets_of_moments(spark):
    pick = random.Random(1)
    span = lambda: (low := pick.randrange(60), low + pick.choice([0, 1, 3, 10, 25]))
    left = [(user, i, *span()) for i in range(60) for user in (1, 2)]
    right = [(user, *span()) for _ in range(4) for user in (1, 2)] + [(3, 0, 9), (1, 20, 20)]
    intervals = spark.createDataFrame(left, "user long, n long, start long, end long")
    covered = covered_time(spark.createDataFrame(right, "user long, start long, end long"), ["user"], WIDTH)
    stretches = covered.collect()
    taken = {user: moments(x[1:] for x in right if x[0] == user) for user in (1, 2, 3)}
    for user in taken:
        of_user = [(x.start, x.end) for x in stretches if x.user == user]
        assert moments(of_user) == taken[user] and sum(b - a for a, b in of_user) == len(taken[user])
    shared = {(x.user, x.n): x.s for x in overlaps(intervals, covered, ["user"], WIDTH).groupBy("user", "n").agg(F.sum("overlap").alias("s")).collect()}
    rest = uncovered_time(intervals, covered, ["user"], WIDTH).collect()
    for user, n, low, high in left:
        inside = moments([(low, high)])
        assert shared.get((user, n), 0) == len(inside & taken[user])
        assert moments((x.start, x.end) for x in rest if (x.user, x.n) == (user, n)) == inside - taken[user]


def test_durations_that_are_no_time(spark):
    rows = spark.createDataFrame([(x,) for x in (1.5e-6, 2.0, -1.0, float("nan"), float("inf"), None)], "s double")
    assert [x[0] for x in rows.select(micros_after(F.lit(10), F.col("s"))).collect()] == [12, 2_000_010, 10, 10, 10, 10]
