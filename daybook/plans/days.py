"""Days as a whole: all sources side by side, what moves together, and music while coding."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.functions import parse_mdy_date, utc_date
from daybook.operators.incremental import load_daily, read_latest_days
from daybook.operators.intervals import covered_time, micros_after, overlaps
from daybook.plans import activity, contributions, health
from daybook.session import run_folder
from daybook.tables import read_table

METRICS = {"steps": "bigint", "active_minutes": "bigint", "resting_heart_rate": "double", "hrv_sdnn": "double",
           "coding_hours": "double", "contributions": "bigint", "plays": "bigint", "listening_minutes": "double",
           "spent": "decimal(28,2)"}


def join_days(*sources: DataFrame) -> DataFrame:
    """Sources with one row per user and date side by side; a source without a row for a day leaves nulls.

    Rows are stacked and folded in one shuffle, however many sources there are.
    """
    stacked = sources[0]
    for source in sources[1:]:
        stacked = stacked.unionByName(source, allowMissingColumns=True)
    return stacked.groupBy("user_id", "date").agg(*[F.max(c).alias(c) for c in stacked.columns if c not in ("user_id", "date")])


def listening_by_day(plays: DataFrame) -> DataFrame:
    return (plays.groupBy("user_id", utc_date("ts").alias("date"))
            .agg(F.count("*").alias("plays"), (F.sum("ms_played") / F.lit(60000.0)).alias("listening_minutes")))


def spent_by_day(transactions: DataFrame) -> DataFrame:
    """Debits per user and day; repeated rows count once, rows without a readable date not at all."""
    return (transactions.where("transaction_type = 'debit'").distinct().withColumn("date", parse_mdy_date("date"))
            .where("date is not null").groupBy("user_id", "date").agg(F.sum("amount").cast("decimal(28,2)").alias("spent")))


def day_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """All metrics of each user's days, computed from the raw tables."""
    means = health.daily_mean(spark, tables)
    mean = lambda name: means.where(F.col("metric") == name).select("user_id", "date", F.col("value").alias(name))
    joined = join_days(
        health.daily_steps(spark, tables),
        health.daily_active_minutes(spark, tables).withColumnRenamed("mins_active", "active_minutes"),
        mean("resting_heart_rate"), mean("hrv_sdnn"),
        activity.daily_app_hours(spark, tables).withColumnRenamed("hours_coding", "coding_hours"),
        contributions.merge_daily_counts(spark, tables),
        listening_by_day(read_table(spark, tables, "plays")),
        spent_by_day(read_table(spark, tables, "bank_transactions")))
    return joined.select("user_id", "date", *[F.col(c).cast(kind).alias(c) for c, kind in METRICS.items()])


def daily_metrics_table(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write one wide row per user and day from all sources and read the table back; a rerun replaces its days."""
    target = target or run_folder(spark, "daily_metrics")
    load_daily(spark, day_metrics(spark, tables), target, [], [], "user_id", mode="append")
    return read_latest_days(spark, target).select("user_id", "date", *METRICS)


def correlations(days: DataFrame, metrics=tuple(METRICS), min_days: int = 30) -> DataFrame:
    """Pearson correlation per user of each pair of metrics over the days that have both.

    One pass gathers every pair's means and co-moments. ``r`` is null if a metric doesn't change.
    """
    pairs = [F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
             for a, b in combinations(sorted(metrics), 2)]
    both = days.select("user_id", F.inline(F.array(*pairs))).where("x is not null and y is not null")
    changes = (F.max("x") > F.min("x")) & (F.max("y") > F.min("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (both.groupBy("user_id", "metric_a", "metric_b")
            .agg(F.count("*").alias("days"), F.when(changes, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))
            .where(F.col("days") >= min_days))


def metric_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly each pair of a user's daily metrics moves together."""
    return correlations(daily_metrics_table(spark, tables))


def heard_during(plays: DataFrame, events: DataFrame) -> DataFrame:
    """Plays and minutes of each artist that a user heard while an event (``timestamp``, ``duration``) lasted.

    A play ends at ``ts``. Time under several events counts once; a play that meets several
    stretches is one play; plays that overlap each other all count.
    """
    start, end = F.unix_micros("timestamp"), F.unix_micros("ts")
    busy = covered_time(events.select("user_id", start.alias("start"), micros_after(start, F.col("duration")).alias("end")), ["user_id"])
    heard = (plays.where("artist_name is not null").distinct()
             .select("user_id", "artist_name", F.xxhash64(*plays.columns).alias("play"),
                     (end - F.col("ms_played") * 1000).alias("start"), end.alias("end"), end.alias("ended")))
    each = overlaps(heard, busy, ["user_id"]).groupBy("user_id", "artist_name", "ended", "play").agg(F.sum("overlap").alias("overlap"))
    return (each.groupBy("user_id", "artist_name")
            .agg(F.count("*").alias("plays"), (F.sum("overlap") / F.lit(60_000_000.0)).alias("minutes")))


def coding_soundtrack(spark: SparkSession, tables: str) -> DataFrame:
    """Which artists each user hears while coding, and for how long."""
    return heard_during(read_table(spark, tables, "plays"), activity.app_events(read_table(spark, tables, "app_events")))


# DuckDB statements over the raw tables, used to test the jobs above.

DAILY_METRICS_SQL = f"""
WITH m AS (SELECT user_id, date, max(value) FILTER (metric = 'resting_heart_rate') AS resting_heart_rate,
                  max(value) FILTER (metric = 'hrv_sdnn') AS hrv_sdnn FROM ({health.MEAN_BY_DAY_SQL}) GROUP BY 1, 2),
l AS (SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS plays, SUM(ms_played) / 60000.0 AS listening_minutes
      FROM plays GROUP BY 1, 2),
b AS (SELECT user_id, CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) AS date, SUM(amount) AS spent
      FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'debit')
      WHERE try_strptime(trim(date), '%m/%d/%Y') IS NOT NULL GROUP BY 1, 2)
SELECT user_id, date, steps, mins_active AS active_minutes, resting_heart_rate, hrv_sdnn, hours_coding AS coding_hours, contributions,
       plays, listening_minutes, spent
FROM ({health.STEPS_BY_DAY_SQL}) FULL JOIN ({health.ACTIVE_MINUTES_BY_DAY_SQL}) USING (user_id, date)
FULL JOIN m USING (user_id, date) FULL JOIN ({activity.APP_HOURS_BY_DAY_SQL}) USING (user_id, date)
FULL JOIN ({contributions.MERGED_DAILY_COUNTS_SQL}) USING (user_id, date) FULL JOIN l USING (user_id, date)
FULL JOIN b USING (user_id, date)
"""

CODING_SOUNDTRACK_SQL = """
WITH c AS (SELECT DISTINCT user_id, epoch_us("timestamp") AS s, epoch_us("timestamp") + CAST(round(duration * 1000000) AS BIGINT) AS e
           FROM app_events WHERE bucket_id IN (1, 5, 6, 7, 9, 10, 15, 16) AND json_valid(datastr)
             AND json_extract_string(datastr, '$.app') = 'Code' AND "timestamp" >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
             AND isfinite(duration) AND duration > 0),
o AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM c),
g AS (SELECT *, sum(CASE WHEN before IS NULL OR s > before THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY s, e) AS n FROM o),
u AS (SELECT user_id, min(s) AS s, max(e) AS e FROM g GROUP BY user_id, n),
p AS (SELECT row_number() OVER () AS n, user_id, artist_name, epoch_us(ts) - ms_played * 1000 AS s, epoch_us(ts) AS e
      FROM (SELECT DISTINCT * FROM plays WHERE artist_name IS NOT NULL))
SELECT p.user_id, artist_name, COUNT(DISTINCT n) AS plays, SUM(least(p.e, u.e) - greatest(p.s, u.s)) / 60000000.0 AS minutes
FROM p JOIN u ON p.user_id = u.user_id AND p.s < u.e AND p.e > u.s GROUP BY 1, 2
"""
