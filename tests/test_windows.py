"""Trailing periods, caps, row frames and top-n per group."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators.windows import capped_activity, newest_per_group, period_start, rolling_row_mean, trailing_period


def test_period_starts(spark):
    df = spark.range(1).select(
        period_start("2025-01-01", "90 days").alias("d"), period_start("2025-01-01", "6 months").alias("m"),
        period_start("2025-01-01", "1 year").alias("y"), period_start("2024-03-31", "1 month").alias("e"))
    r = df.first()
    assert (r.d, r.m, r.y, r.e) == (dt.date(2024, 10, 3), dt.date(2024, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    with pytest.raises(ValueError):
        period_start("2025-01-01", "3 weeks")


def test_trailing_period_is_strict_without_upper_bound(spark):
    rows = [(dt.date(2024, 10, 3),), (dt.date(2024, 10, 4),), (dt.date(2025, 2, 1),)]
    df = spark.createDataFrame(rows, "date date")
    got = sorted(r.date for r in trailing_period(df, "date", "90 days", "2025-01-01").collect())
    assert got == [dt.date(2024, 10, 4), dt.date(2025, 2, 1)]


def test_capped_activity(spark):
    df = spark.createDataFrame([(10,), (11,), (200,)], "v long")
    assert sorted(r.v for r in capped_activity(df, "v", 10, 150).collect()) == [11, 150]


def test_rolling_row_mean_short_leading_frames(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 5)], "u long, t long, v double")
    got = [r.m for r in rolling_row_mean(df, ["u"], "t", "v", "m", rows=2).orderBy("t").collect()]
    assert got == [1.0, 1.5, 2.5, 3.5]


def test_newest_per_group_keeps_n_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(5)] + [("c", 1)], "g string, i long")
    out = newest_per_group(df, ["g"], [F.col("i").desc()], 2, rank_col="rank")
    got = sorted((r.g, r.i, r["rank"]) for r in out.collect())
    assert got == [("a", 3, 2), ("a", 4, 1), ("b", 3, 2), ("b", 4, 1), ("c", 1, 1)]


def test_trailing_mean(spark):
    from daybook.operators.windows import trailing_mean
    rows = [(1, dt.date(2024, 1, 1), 100), (1, dt.date(2024, 12, 1), 10), (1, dt.date(2024, 12, 2), 20),
            (2, dt.date(2023, 1, 1), 5)]
    df = spark.createDataFrame(rows, "u long, date date, steps long")
    got = sorted(tuple(r) for r in trailing_mean(df, "steps", "6 months", "2025-01-01", ["u"]).collect())
    assert got == [(1, 15.0), (2, None)]
