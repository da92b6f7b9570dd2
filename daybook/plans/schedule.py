"""Scheduled loads of daily counts: what each run loads, the days no run filled, and how long counts still change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybook.functions import utc_date
from daybook.operators.incremental import load_ranges, read_daily
from daybook.plans import contributions, traffic
from daybook.session import run_folder
from daybook.tables import read_table

ACCOUNT, ORDER = ["source", "account"], ["fetched_at", "payload_id"]
LOOKBACK_DAYS = {"contributions": contributions.CONTRIBUTION_LOOKBACK_DAYS, "traffic": traffic.TRAFFIC_LOOKBACK_DAYS}


def fetched_days(payloads: DataFrame) -> DataFrame:
    """Days of both sources with the fetch that reported them: ``source, account, date, value, fetched_at, payload_id``."""
    parts = [rows.select(F.lit(source).alias("source"), "account", "date", F.col(value).cast("long").alias("value"), *ORDER)
             for source, rows, value in (("contributions", contributions.calendar_batch(payloads), "contributions"),
                                         ("traffic", traffic.traffic_batch(payloads), "requests"))]
    return parts[0].unionByName(parts[1])


def load_fetched(spark: SparkSession, payloads: DataFrame, target: str) -> DataFrame:
    """Load what the payloads' scheduled runs have to and read the table back.

    Each run starts at the latest date stored for its source and account minus the source's lookback.
    """
    lookback = F.create_map(*[F.lit(x) for pair in LOOKBACK_DAYS.items() for x in pair])[F.col("source")]
    load_ranges(spark, fetched_days(payloads), target, ACCOUNT, ORDER, lookback)
    return read_daily(spark, target, [*ACCOUNT, "date"], ORDER).select(*ACCOUNT, "date", "value", "payload_id")


def missing_days(daily: DataFrame) -> DataFrame:
    """Runs of days without a row between the first and the last date of each source and account."""
    after = F.lead("date").over(Window.partitionBy(*ACCOUNT).orderBy("date"))
    days = F.date_diff("_next", "date") - 1
    return (daily.select(*ACCOUNT, "date").distinct().withColumn("_next", after).where(days > 0)
            .select(*ACCOUNT, F.date_add("date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
                    days.cast("long").alias("days")))


def revisions(rows: DataFrame) -> DataFrame:
    """Per source and days since the reported date: refetches, those that changed the value, and by how much in all."""
    order = Window.partitionBy(*ACCOUNT, "date").orderBy(*ORDER)
    seen = rows.withColumns({"_before": F.lag("value").over(order), "_nth": F.row_number().over(order)}).where("_nth > 1")
    changed = ~F.col("value").eqNullSafe(F.col("_before"))
    change = F.abs(F.coalesce("value", F.lit(0)) - F.coalesce("_before", F.lit(0)))
    return (seen.groupBy("source", F.date_diff(utc_date("fetched_at"), "date").alias("lag_days"))
            .agg(F.count("*").alias("refetches"), F.count_if(changed).alias("revisions"), F.sum(change).alias("total_change")))


# Jobs over a folder of tables -------------------------------------------

def scheduled_range_loads(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Run all scheduled contribution and traffic loads, each over its own range only."""
    return load_fetched(spark, read_table(spark, tables, "landed_payloads"), target or run_folder(spark, "scheduled_loads"))


def load_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Days between an account's first and last stored date that no load ever filled."""
    payloads = read_table(spark, tables, "landed_payloads")
    daily = [x.select(F.lit(source).alias("source"), "account", "date") for source, x in
             (("contributions", contributions.calendar_daily(payloads)), ("traffic", traffic.traffic_daily(payloads)))]
    return missing_days(daily[0].unionByName(daily[1]))


def revision_lags(spark: SparkSession, tables: str) -> DataFrame:
    """How many days after a date its fetched counts still change."""
    return revisions(fetched_days(read_table(spark, tables, "landed_payloads")))


# DuckDB statements over the raw tables, used to test the jobs above.

FETCHED_DAYS_SQL = f"""
SELECT 'contributions' AS source, account, date, contributions AS value, fetched_at, payload_id FROM ({contributions.CALENDAR_DAYS_SQL})
UNION ALL SELECT 'traffic', account, date, requests, fetched_at, payload_id FROM ({traffic.TRAFFIC_DAYS_SQL})
"""

LOAD_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT source, account, date FROM ({FETCHED_DAYS_SQL})),
s AS (SELECT source, account, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM d GROUP BY 1, 2),
m AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY source, account ORDER BY date) AS INTEGER) AS run FROM s ANTI JOIN d USING (source, account, date))
SELECT source, account, min(date) AS gap_start, max(date) AS gap_end, COUNT(*) AS days FROM m GROUP BY source, account, run
"""

REVISION_LAGS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before FROM ({FETCHED_DAYS_SQL})
           WINDOW w AS (PARTITION BY source, account, date ORDER BY fetched_at, payload_id))
SELECT source, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - date AS lag_days, COUNT(*) AS refetches,
       COUNT(*) FILTER (value IS DISTINCT FROM before) AS revisions, SUM(abs(coalesce(value, 0) - coalesce(before, 0))) AS total_change
FROM r WHERE n > 1 GROUP BY 1, 2
"""
