"""Code-contribution calendars: daily loads, merged counts and the heat map.

Two providers report activity: contribution calendars (weeks of days) and
submission calendars (epoch seconds to counts). Each fetch covers a lookback
window, so successive fetches overlap and the latest fetch of a day wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.operators import payloads as P
from daybook.operators.incremental import latest_per_key, load_daily, lookback_ranges, read_daily
from daybook.operators.windows import capped_activity, trailing_period
from daybook.session import run_folder
from daybook.tables import read_table

CONTRIBUTION_LOOKBACK_DAYS = 30
DEFAULT_AS_OF = "2025-01-01"
CALENDAR_COLUMNS = ["account", "date", "user_id", "contributions"]
DAILY_KEYS = ["account", "date"]
LATEST_FIRST = ["fetched_at", "payload_id"]


def calendar_batch(payloads: DataFrame) -> DataFrame:
    """Calendar days ready to load, with the fetch that produced them."""
    return P.flatten_calendar(payloads).select(*CALENDAR_COLUMNS, *LATEST_FIRST)


def load_calendar(spark: SparkSession, payloads: DataFrame, target: str, mode: str = "replace",
                  as_of=None) -> DataFrame:
    """Load contribution calendars into the daily table at ``target`` and read it back."""
    load_daily(spark, calendar_batch(payloads), target, DAILY_KEYS, LATEST_FIRST,
               entity="account", mode=mode, lookback_days=CONTRIBUTION_LOOKBACK_DAYS, as_of=as_of)
    return read_daily(spark, target, DAILY_KEYS, LATEST_FIRST) if mode == "replace" else read_daily(spark, target)


def calendar_daily(payloads: DataFrame) -> DataFrame:
    """The rows a full load of ``payloads`` into an empty daily table holds:
    the latest fetch of each (account, date), computed without writing."""
    return latest_per_key(calendar_batch(payloads), DAILY_KEYS, LATEST_FIRST) \
        .select(*CALENDAR_COLUMNS)


def epoch_map_latest(payloads: DataFrame) -> DataFrame:
    """Submission-calendar counts reduced to the latest fetch per (account, date)."""
    rows = P.flatten_epoch_map(payloads).select(
        "account", "date", "user_id", F.col("count").alias("contributions"), *LATEST_FIRST)
    return latest_per_key(rows, DAILY_KEYS, LATEST_FIRST).select(*CALENDAR_COLUMNS)


def merged_daily_counts(*calendars: DataFrame) -> DataFrame:
    """Counts per user and date summed over accounts and any number of
    providers' daily tables; days whose counts are all zero stay."""
    rows = None
    for cal in calendars:
        part = cal.select(*CALENDAR_COLUMNS)
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("user_id", "date").agg(F.sum("contributions").alias("contributions"))


def heat_map_days(daily: DataFrame, as_of=DEFAULT_AS_OF, floor: int = 0, cap: int = 5) -> DataFrame:
    """Positive days of the last 90, capped for a heat map."""
    return capped_activity(trailing_period(daily, "date", "90 days", as_of), "contributions", floor, cap)


# Jobs over a folder of tables -------------------------------------------

def _payloads(spark, tables):
    return read_table(spark, tables, "landed_payloads")


def flatten_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Contribution calendar payloads to one row per payload and day."""
    return P.flatten_calendar(_payloads(spark, tables))


def flatten_epoch_map(spark: SparkSession, tables: str) -> DataFrame:
    """Submission calendars to dated rows."""
    return P.flatten_epoch_map(_payloads(spark, tables)).drop("fetched_at")


def contribution_calendar_load(spark: SparkSession, tables: str, target: str | None = None,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load every calendar payload into a daily table; re-fetched days replace earlier ones.

    The next range of each stored account must start by ``as_of``.
    """
    target = target or run_folder(spark, "contribution_daily")
    return load_calendar(spark, _payloads(spark, tables), target, as_of=as_of).select(*CALENDAR_COLUMNS)


def merge_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily activity per user over accounts and both providers."""
    payloads = _payloads(spark, tables)
    return merged_daily_counts(calendar_daily(payloads), epoch_map_latest(payloads))


def capped_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Recent positive contribution days capped at 5."""
    return heat_map_days(merge_daily_counts(spark, tables))


def contribution_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Longest and latest runs of consecutive days with a positive merged count per user."""
    from daybook.plans.listening import day_streaks
    active = merge_daily_counts(spark, tables).filter(F.col("contributions") > 0)
    return day_streaks(active)


def lookback_range(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next range to load per account for both daily tables, as they stand
    after loading every payload."""
    from daybook.plans import traffic
    payloads = _payloads(spark, tables)
    calendar = calendar_daily(payloads)
    daily_traffic = traffic.traffic_daily(payloads)
    a = lookback_ranges(calendar, "account", "date", CONTRIBUTION_LOOKBACK_DAYS, as_of) \
        .withColumn("source", F.lit("contributions"))
    b = lookback_ranges(daily_traffic, "account", "date", traffic.TRAFFIC_LOOKBACK_DAYS, as_of) \
        .withColumn("source", F.lit("traffic"))
    return a.unionByName(b).select("source", "account", "start_date", "end_date", "valid")


# DuckDB statements over the raw tables, used to test the jobs above.

_OK = "source = '{src}' AND http_status = 200 AND json_valid(body)"

CALENDAR_DAYS_SQL = f"""
WITH docs AS (SELECT payload_id, user_id, account, fetched_at, body FROM landed_payloads
              WHERE {_OK.format(src='contribution_calendar')}),
weeks AS (SELECT payload_id, user_id, account, fetched_at,
                 unnest(CAST(json_extract(body, '$.data.user.contributionsCollection.contributionCalendar.weeks') AS JSON[])) AS w
          FROM docs),
days AS (SELECT payload_id, user_id, account, fetched_at,
                unnest(CAST(json_extract(w, '$.contributionDays') AS JSON[])) AS d FROM weeks)
SELECT payload_id, user_id, account, fetched_at,
       CAST(json_extract_string(d, '$.date') AS DATE) AS date,
       CAST(json_extract(d, '$.contributionCount') AS BIGINT) AS contributions
FROM days
"""

CALENDAR_LOAD_SQL = f"""
SELECT account, date, user_id, contributions FROM (
  SELECT *, row_number() OVER (PARTITION BY account, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM ({CALENDAR_DAYS_SQL}) c) WHERE rn = 1
"""

EPOCH_MAP_DAYS_SQL = f"""
WITH docs AS (SELECT payload_id, user_id, account, fetched_at,
                     json_extract_string(body, '$.data.matchedUser.submissionCalendar') AS cal
              FROM landed_payloads WHERE {_OK.format(src='submission_calendar')}),
k AS (SELECT payload_id, user_id, account, fetched_at, cal,
             unnest(json_keys(cal)) AS key, generate_subscripts(json_keys(cal), 1) AS pos
      FROM docs WHERE json_valid(cal))
SELECT payload_id, user_id, account, fetched_at,
       CAST(to_timestamp(CAST(key AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS date,
       arg_max(CAST(json_extract(cal, '$."' || key || '"') AS BIGINT), pos) AS count
FROM k GROUP BY 1, 2, 3, 4, 5
"""

EPOCH_MAP_ROWS_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({EPOCH_MAP_DAYS_SQL}) e"

MERGED_DAILY_COUNTS_SQL = f"""
WITH e AS (SELECT account, date, user_id, count AS contributions FROM (
             SELECT *, row_number() OVER (PARTITION BY account, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
             FROM ({EPOCH_MAP_DAYS_SQL}) x) WHERE rn = 1),
u AS (SELECT * FROM ({CALENDAR_LOAD_SQL}) c UNION ALL SELECT * FROM e)
SELECT user_id, date, SUM(contributions) AS contributions FROM u GROUP BY 1, 2
"""

HEAT_MAP_DAYS_SQL = f"""
SELECT user_id, date, LEAST(contributions, 5) AS contributions FROM ({MERGED_DAILY_COUNTS_SQL}) m
WHERE contributions > 0 AND date > DATE '2025-01-01' - INTERVAL 90 DAY
"""

CONTRIBUTION_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, date FROM ({MERGED_DAILY_COUNTS_SQL}) m WHERE contributions > 0),
n AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, MIN(date) AS s, MAX(date) AS e, COUNT(*) AS days FROM n GROUP BY user_id, island),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, s) AS k FROM r) WHERE k = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY e DESC) AS k FROM r) WHERE k = 1)
SELECT l.user_id, l.days AS longest_days, l.s AS longest_start, l.e AS longest_end,
       t.days AS latest_days, t.s AS latest_start, t.e AS latest_end
FROM l JOIN t USING (user_id)
"""
