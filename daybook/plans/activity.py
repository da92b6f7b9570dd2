"""Device activity: app usage events and screen-time records.

Window, web and idle events from activity watchers are rolled up to hours per
user and day in one app; raw screen-time rows are typed and summed per device,
day and app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.functions import (
    epoch_to_timestamp, json_value, strip_ws, utc_date, utc_instant, utc_timestamp,
)
from daybook.operators.intervals import DAY, HOUR, covered_time, micros_after, uncovered_time
from daybook.operators.windows import period_start, trailing_period
from daybook.session import run_folder
from daybook.tables import read_table, table_path

# Watcher buckets that report foreground windows (the web bucket 11 and the
# idle buckets 2 and 3 are not window events).
WINDOW_BUCKETS = (1, 5, 6, 7, 9, 10, 15, 16)
DEFAULT_APP = "Code"
DEFAULT_SINCE = "2023-01-01"
DEFAULT_AS_OF = "2025-01-01"
DEFAULT_UNTIL = "2025-01-01 00:00:00"

APP_EVENT_COLUMNS = ["id", "device_id", "user_id", "bucket_id", "timestamp", "duration", "datastr"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (device_id, id): re-copied events are identical rows."""
    return events.dropDuplicates(["device_id", "id"])


def app_events(events: DataFrame, buckets=WINDOW_BUCKETS, app: str = DEFAULT_APP,
               since: str = DEFAULT_SINCE, by=("user_id",)) -> DataFrame:
    """Distinct window events in ``app`` that start at or after ``since``."""
    cols = list(dict.fromkeys([*by, "device_id", "id", "bucket_id", "timestamp", "duration", "datastr"]))
    kept = (events.select(*cols)
            .filter(F.col("bucket_id").isin(list(buckets)) & (F.col("timestamp") >= utc_timestamp(since)))
            .filter(F.try_variant_get(json_value("datastr"), "$.app", "string") == F.lit(app)))
    return distinct_events(kept)


def app_hours_by_day(events: DataFrame, buckets=WINDOW_BUCKETS, app: str = DEFAULT_APP,
                     since: str = DEFAULT_SINCE, by=("user_id",)) -> DataFrame:
    """Hours per entity (the user by default) and date in ``app``; an event
    counts wholly to its UTC start date.

    The bucket and date filters reach the Parquet scan; the JSON test runs on
    the surviving rows only.
    """
    return (app_events(events, buckets, app, since, by)
            .groupBy(*by, utc_date("timestamp").alias("date"))
            .agg((F.sum("duration") / F.lit(3600.0)).alias("hours_coding")))


def app_hours_by_hour_of_week(events: DataFrame, buckets=WINDOW_BUCKETS, app: str = DEFAULT_APP,
                              since: str = DEFAULT_SINCE, by=("user_id",)) -> DataFrame:
    """Hours in ``app`` per entity, ISO weekday (1 = Monday) and UTC hour of
    the event's start, for a week heat map; an event counts wholly to its
    start hour."""
    since_ts = utc_timestamp(since)
    cols = list(dict.fromkeys([*by, "device_id", "id", "bucket_id", "timestamp", "duration", "datastr"]))
    kept = (events.select(*cols)
            .filter(F.col("bucket_id").isin(list(buckets)) & (F.col("timestamp") >= since_ts))
            .filter(F.try_variant_get(json_value("datastr"), "$.app", "string") == F.lit(app)))
    micros_of_day = F.pmod(F.unix_micros("timestamp"), F.lit(86_400_000_000))
    hour = F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int")
    weekday = (F.pmod(F.dayofweek(utc_date("timestamp")) + 5, F.lit(7)) + 1).cast("int")
    return (distinct_events(kept).groupBy(*by, weekday.alias("weekday"), hour.alias("hour"))
            .agg((F.sum("duration") / F.lit(3600.0)).alias("hours")))


def active_days_of(daily: DataFrame, as_of=DEFAULT_AS_OF, floor: float = 0.25) -> DataFrame:
    """Days in the trailing 90 with more than ``floor`` hours."""
    return trailing_period(daily, "date", "90 days", as_of).filter(F.col("hours_coding") > floor)


def hours_pace_of(daily: DataFrame, as_of=DEFAULT_AS_OF, by=("user_id",)) -> DataFrame:
    """Per entity: hours in the last 90 days, in the last year and the yearly hours per day."""
    in_90 = F.col("date") > period_start(as_of, "90 days")
    in_year = F.col("date") > period_start(as_of, "1 year")
    return (daily.groupBy(*by)
            .agg(F.sum(F.when(in_90, F.col("hours_coding"))).alias("total_hours"),
                 F.sum(F.when(in_year, F.col("hours_coding"))).alias("previous_year"))
            .withColumn("daily_need", F.col("previous_year") / F.lit(365.0)))


def latest_events(events: DataFrame, n: int = 50, until=DEFAULT_UNTIL) -> DataFrame:
    """Newest ``n`` distinct events per device at or before ``until``; rank 1 is newest.

    ``dense_rank`` over (timestamp, id) gives copies of an event the same rank, so
    the top-n runs before de-duplication and only ~n rows per device reach it.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("device_id").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    ranked = (events.filter(F.col("timestamp") <= utc_timestamp(until))
              .withColumn("rank", F.dense_rank().over(w))
              .filter(F.col("rank") <= n))
    return distinct_events(ranked).select(*APP_EVENT_COLUMNS, "rank")


# Screen-time store -------------------------------------------------------

USAGE_DATE_COLUMNS = ("zcreationdate", "zenddate", "zlocalcreationdate", "zstartdate")


def typed_usage_records(raw: DataFrame) -> DataFrame:
    """Text rows of the screen-time store to typed columns.

    ``z_pk`` becomes a bigint so that 10 sorts above 9; each date becomes
    2001-01-01 UTC plus its seconds, null when the text is not a finite number.
    A key that is not an integer becomes null; such rows cannot be tracked by
    a key mark, and the load leaves them out.
    """
    return raw.select(
        "device_id",
        strip_ws("z_pk").try_cast("bigint").alias("z_pk"),
        "zstreamname", "zvaluestring",
        *[epoch_to_timestamp(c).alias(c) for c in USAGE_DATE_COLUMNS])


def app_seconds_by_day(usage: DataFrame) -> DataFrame:
    """Foreground seconds and sessions per (device_id, date, app); a session
    counts wholly to its UTC start date."""
    kept = usage.filter((F.col("zstreamname") == "/app/usage")
                        & F.col("zvaluestring").isNotNull()
                        & F.col("zstartdate").isNotNull() & F.col("zenddate").isNotNull()
                        & (F.col("zenddate") >= F.col("zstartdate")))
    secs = (F.unix_micros("zenddate") - F.unix_micros("zstartdate")) / F.lit(1_000_000.0)
    return (kept.groupBy("device_id", utc_date("zstartdate").alias("date"),
                         F.col("zvaluestring").alias("app"))
            .agg(F.sum(secs).alias("seconds"), F.count(F.lit(1)).alias("sessions")))


def app_sessions_of(events: DataFrame, buckets=WINDOW_BUCKETS, gap_seconds: float = 300.0) -> DataFrame:
    """Sessions of consecutive window events per device and UTC day.

    Events are ordered by (timestamp, id); a new session starts when the app
    changes or when an event starts more than ``gap_seconds`` after the
    previous one ended. Windows are partitioned by (device, day), so the
    busiest device is spread over its days, and a session running past
    midnight is split there. Events whose JSON has no app are skipped.
    """
    from pyspark.sql import Window
    app = F.try_variant_get(json_value("datastr"), "$.app", "string")
    ev = (distinct_events(events.filter(F.col("bucket_id").isin(list(buckets))))
          .select("device_id", "user_id", "id", "timestamp", "duration", app.alias("app"),
                  utc_date("timestamp").alias("date"))
          .filter(F.col("app").isNotNull()))
    w = Window.partitionBy("device_id", "date").orderBy("timestamp", "id")
    start_us = F.unix_micros("timestamp")
    end_us = start_us + F.round(F.col("duration") * F.lit(1_000_000)).cast("long")
    prev_end = F.lag(end_us).over(w)
    prev_app = F.lag("app").over(w)
    new = (prev_end.isNull() | (F.col("app") != prev_app)
           | ((start_us - prev_end) > F.lit(int(gap_seconds * 1_000_000))))
    flagged = ev.withColumn("_new", new.cast("int")).withColumn("_end", end_us)
    numbered = flagged.withColumn("session_no", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("device_id", "date", "session_no")
            .agg(F.first("user_id").alias("user_id"), F.first("app").alias("app"),
                 F.min("timestamp").alias("start"),
                 F.timestamp_micros(F.max("_end")).alias("end"),
                 F.count(F.lit(1)).alias("events"), F.sum("duration").alias("seconds")))


IDLE_BUCKETS = (2, 3)


def present_hours(events: DataFrame) -> DataFrame:
    """Hours per user, UTC date and app in which the app was in front and its device not idle.

    Time that several events or devices cover counts once. Events are split at midnight.
    """
    start = F.unix_micros("timestamp")
    field = lambda name: F.try_variant_get(json_value("datastr"), f"$.{name}", "string")
    timed = events.select("user_id", "device_id", "bucket_id", "datastr", start.alias("start"),
                          micros_after(start, F.col("duration")).alias("end"))
    is_text = F.schema_of_variant(F.try_variant_get(json_value("datastr"), "$.app", "variant")) == "STRING"
    in_app = (timed.where(F.col("bucket_id").isin(*WINDOW_BUCKETS)).where(is_text).withColumn("app", field("app"))
              .select("user_id", "device_id", "app", "start", "end"))
    idle = covered_time(timed.where(F.col("bucket_id").isin(*IDLE_BUCKETS) & (field("status") == "afk")), ["device_id"])
    present = covered_time(uncovered_time(in_app, idle, ["device_id"]), ["user_id", "app"])
    day = F.date_from_unix_date(F.floor(F.col("start") / F.lit(DAY)).cast("int"))
    return (present.groupBy("user_id", day.alias("date"), "app")
            .agg((F.sum(F.col("end") - F.col("start")) / F.lit(float(HOUR))).alias("hours")))


def active_app_time(spark: SparkSession, tables: str) -> DataFrame:
    """Hours each user spent in each app a day, without the time away from the device."""
    return present_hours(read_table(spark, tables, "app_events"))


ACTIVE_APP_TIME_SQL = """
WITH e AS (SELECT DISTINCT user_id, device_id, bucket_id, epoch_us("timestamp") AS s,
                  epoch_us("timestamp") + CASE WHEN isfinite(duration) AND duration > 0 THEN CAST(round(duration * 1000000) AS BIGINT) ELSE 0 END AS e,
                  CASE WHEN json_valid(datastr) THEN datastr END AS d FROM app_events),
a AS (SELECT user_id, device_id, s, e, json_extract_string(d, '$.app') AS app FROM e
      WHERE bucket_id IN (1, 5, 6, 7, 9, 10, 15, 16) AND json_type(d, '$.app') = 'VARCHAR' AND e > s),
i AS (SELECT DISTINCT device_id, s, e FROM e WHERE bucket_id IN (2, 3) AND json_extract_string(d, '$.status') = 'afk' AND e > s),
-- An app counts from each point where something of it begins or ends to the next, unless its device is idle there.
m AS (SELECT user_id, app, s AS t FROM a UNION SELECT user_id, app, e FROM a
      UNION SELECT user_id, app, unnest([i.s, i.e]) FROM a JOIN i ON a.device_id = i.device_id AND i.s < a.e AND i.e > a.s
      UNION SELECT user_id, app, unnest(generate_series(s // 86400000000 + 1, (e - 1) // 86400000000)) * 86400000000 FROM a),
p AS (SELECT user_id, app, t, lead(t) OVER (PARTITION BY user_id, app ORDER BY t) AS u FROM m),
k AS (SELECT DISTINCT p.user_id, p.app, t, u FROM p JOIN a ON p.user_id = a.user_id AND p.app = a.app AND a.s <= t AND a.e >= u
      WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.device_id = a.device_id AND i.s <= t AND i.e >= u))
SELECT user_id, CAST(make_timestamp(t) AS DATE) AS date, app, SUM(u - t) / 3600000000.0 AS hours FROM k GROUP BY 1, 2, 3
"""


def app_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of consecutive window events per device and day."""
    return app_sessions_of(read_table(spark, tables, "app_events"))


# Jobs over a folder of tables -------------------------------------------

def daily_app_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Hours per user and day in the coding app since 2023."""
    return app_hours_by_day(read_table(spark, tables, "app_events"))


def active_days(spark: SparkSession, tables: str) -> DataFrame:
    """Coding days with more than a quarter hour in the last 90 days."""
    return active_days_of(daily_app_hours(spark, tables))


def hours_pace(spark: SparkSession, tables: str) -> DataFrame:
    """Coding hours in 90 days and in a year, and the needed hours per day."""
    return hours_pace_of(daily_app_hours(spark, tables))


def app_hour_heat_map(spark: SparkSession, tables: str) -> DataFrame:
    """Coding hours per user by weekday and hour of day since 2023."""
    return app_hours_by_hour_of_week(read_table(spark, tables, "app_events"))


def latest_device_events(spark: SparkSession, tables: str) -> DataFrame:
    """Newest 50 events per device up to the cut-off."""
    return latest_events(read_table(spark, tables, "app_events"))


# DuckDB statements over the raw tables, used to test the jobs above.

APP_HOURS_BY_DAY_SQL = """
WITH kept AS (
  SELECT DISTINCT device_id, id, user_id, "timestamp", duration
  FROM app_events
  WHERE bucket_id IN (1, 5, 6, 7, 9, 10, 15, 16)
    AND json_valid(datastr)
    AND json_extract_string(datastr, '$.app') = 'Code'
    AND CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) >= DATE '2023-01-01'
)
SELECT user_id, CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS date,
       SUM(duration) / 3600.0 AS hours_coding
FROM kept GROUP BY 1, 2
"""

ACTIVE_DAYS_SQL = f"""
SELECT * FROM ({APP_HOURS_BY_DAY_SQL}) d
WHERE hours_coding > 0.25 AND date > DATE '2025-01-01' - INTERVAL 90 DAY
"""

HOURS_PACE_SQL = f"""
SELECT user_id,
       SUM(hours_coding) FILTER (WHERE date > DATE '2025-01-01' - INTERVAL 90 DAY) AS total_hours,
       SUM(hours_coding) FILTER (WHERE date > DATE '2025-01-01' - INTERVAL 1 YEAR) AS previous_year,
       SUM(hours_coding) FILTER (WHERE date > DATE '2025-01-01' - INTERVAL 1 YEAR) / 365.0 AS daily_need
FROM ({APP_HOURS_BY_DAY_SQL}) d GROUP BY user_id
"""

LATEST_DEVICE_EVENTS_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT id, device_id, user_id, bucket_id, "timestamp", duration, datastr FROM app_events)
  WHERE "timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
) WHERE rank <= 50
"""


# Incremental copies ------------------------------------------------------

DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"
USAGE_COLUMNS = ["device_id", "z_pk", "zstreamname", "zvaluestring", *USAGE_DATE_COLUMNS]
LEDGER_COLUMNS = ["device_id", "last_row", "rows_loaded", "loaded_at"]


def load_events(spark: SparkSession, events: DataFrame, target: str, ledger: str, as_of=None) -> dict:
    """Append events above each device's id mark to ``target`` and advance the ledger."""
    from daybook.operators.incremental import load_above_marks
    return load_above_marks(spark, events.select(*APP_EVENT_COLUMNS), target, ledger,
                            "device_id", "id", as_of)


def load_event_files(spark: SparkSession, source: str, target: str, ledger: str, as_of=None) -> dict:
    """Like :func:`load_events`, from a folder of event files of which only new ones are read."""
    from daybook.operators.incremental import load_new_files
    return load_new_files(spark, source, target, ledger, "device_id", "id", lambda rows: rows.select(*APP_EVENT_COLUMNS), as_of)


def load_usage_records(spark: SparkSession, raw: DataFrame, target: str, ledger: str, as_of=None) -> dict:
    """Type raw screen-time rows and append those above each device's key mark."""
    from daybook.operators.incremental import load_above_marks
    typed = typed_usage_records(raw).filter(F.col("z_pk").isNotNull())
    return load_above_marks(spark, typed, target, ledger, "device_id", "z_pk", as_of)


def device_events_incremental_load(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Copy all events into a fresh target through the key-mark load; returns the target."""
    from daybook.operators.incremental import read_loaded
    run = run or run_folder(spark, "device_events")
    load_event_files(spark, table_path(tables, "app_events"), f"{run}/target", f"{run}/ledger", utc_instant(DEFAULT_LOAD_TIME))
    return read_loaded(spark, f"{run}/target", APP_EVENT_COLUMNS)


def device_load_ledger(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """The ledger written by one load of all events into an empty target."""
    run = run or run_folder(spark, "device_events")
    load_event_files(spark, table_path(tables, "app_events"), f"{run}/target", f"{run}/ledger", utc_instant(DEFAULT_LOAD_TIME))
    return spark.read.parquet(f"{run}/ledger").select(*LEDGER_COLUMNS)


def usage_records_typed_load(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Type and copy screen-time rows into a fresh target through the key-mark load."""
    from daybook.operators.incremental import read_loaded
    run = run or run_folder(spark, "usage_records")
    load_usage_records(spark, read_table(spark, tables, "usage_records"), f"{run}/target",
                       f"{run}/ledger", utc_instant(DEFAULT_LOAD_TIME))
    return read_loaded(spark, f"{run}/target", USAGE_COLUMNS)


def app_screen_time_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Foreground seconds per device, day and app from the typed screen-time table."""
    return app_seconds_by_day(usage_records_typed_load(spark, tables))


DISTINCT_EVENTS_SQL = """
SELECT DISTINCT id, device_id, user_id, bucket_id, "timestamp", duration, datastr FROM app_events
"""

LOAD_LEDGER_SQL = """
SELECT device_id, MAX(id) AS last_row, COUNT(DISTINCT id) AS rows_loaded,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS loaded_at
FROM app_events GROUP BY device_id
"""

_SECS = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
         "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
         "THEN make_timestamp(CAST(round((TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9)) "
         "+ 978307200) * 1000000) AS BIGINT)) END")

TYPED_USAGE_SQL = f"""
SELECT DISTINCT device_id, CAST(trim(z_pk) AS BIGINT) AS z_pk, zstreamname, zvaluestring,
  {_SECS.format(c='zcreationdate')} AS zcreationdate, {_SECS.format(c='zenddate')} AS zenddate,
  {_SECS.format(c='zlocalcreationdate')} AS zlocalcreationdate, {_SECS.format(c='zstartdate')} AS zstartdate
FROM usage_records
"""

APP_SECONDS_SQL = f"""
SELECT device_id, CAST(zstartdate AS DATE) AS date, zvaluestring AS app,
       SUM(epoch_us(zenddate) - epoch_us(zstartdate)) / 1000000.0 AS seconds, COUNT(*) AS sessions
FROM ({TYPED_USAGE_SQL}) u
WHERE zstreamname = '/app/usage' AND zvaluestring IS NOT NULL AND zstartdate IS NOT NULL
  AND zenddate IS NOT NULL AND zenddate >= zstartdate
GROUP BY 1, 2, 3
"""

APP_SESSIONS_SQL = """
WITH ev AS (
  SELECT DISTINCT device_id, user_id, id, "timestamp", duration,
         json_extract_string(datastr, '$.app') AS app,
         CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS date
  FROM app_events
  WHERE bucket_id IN (1, 5, 6, 7, 9, 10, 15, 16) AND json_valid(datastr)
    AND json_extract_string(datastr, '$.app') IS NOT NULL),
f AS (
  SELECT *, epoch_us("timestamp") + CAST(duration * 1000000 AS BIGINT) AS end_us,
         CASE WHEN lag(app) OVER w IS NULL OR app <> lag(app) OVER w
                   OR epoch_us("timestamp") - lag(epoch_us("timestamp") + CAST(duration * 1000000 AS BIGINT)) OVER w > 300000000
              THEN 1 ELSE 0 END AS is_new
  FROM ev WINDOW w AS (PARTITION BY device_id, date ORDER BY "timestamp", id)),
n AS (SELECT *, SUM(is_new) OVER (PARTITION BY device_id, date ORDER BY "timestamp", id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT device_id, date, session_no, ANY_VALUE(user_id) AS user_id, ANY_VALUE(app) AS app,
       MIN("timestamp") AS start, make_timestamp(MAX(end_us)) AS "end", COUNT(*) AS events,
       SUM(duration) AS seconds
FROM n GROUP BY device_id, date, session_no
"""

APP_HOUR_HEAT_MAP_SQL = """
WITH kept AS (
  SELECT DISTINCT device_id, id, user_id, "timestamp", duration
  FROM app_events
  WHERE bucket_id IN (1, 5, 6, 7, 9, 10, 15, 16) AND json_valid(datastr)
    AND json_extract_string(datastr, '$.app') = 'Code'
    AND CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) >= DATE '2023-01-01')
SELECT user_id, CAST(isodow(("timestamp" AT TIME ZONE 'UTC')) AS INTEGER) AS weekday,
       CAST(hour(("timestamp" AT TIME ZONE 'UTC')) AS INTEGER) AS hour, SUM(duration) / 3600.0 AS hours
FROM kept GROUP BY 1, 2, 3
"""
