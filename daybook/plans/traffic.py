"""Web traffic: daily totals from nested responses, running averages and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybook.operators import payloads as P
from daybook.operators.incremental import load_daily, read_daily
from daybook.operators.windows import trailing_period
from daybook.session import run_folder
from daybook.tables import read_table

TRAFFIC_LOOKBACK_DAYS = 1
DEFAULT_AS_OF = "2025-01-01"
DAILY_COLUMNS = ["account", "date"] + P.TRAFFIC_COLUMNS
DAILY_KEYS = ["account", "date"]
LATEST_FIRST = ["fetched_at", "payload_id"]


def traffic_batch(payloads: DataFrame) -> DataFrame:
    return P.flatten_traffic(payloads).select(*DAILY_COLUMNS, *LATEST_FIRST)


def load_traffic(spark: SparkSession, payloads: DataFrame, target: str, mode: str = "replace",
                 as_of=None) -> DataFrame:
    """Load daily traffic into the table at ``target``; no cap on the days loaded."""
    load_daily(spark, traffic_batch(payloads), target, DAILY_KEYS, LATEST_FIRST,
               entity="account", mode=mode, lookback_days=TRAFFIC_LOOKBACK_DAYS, as_of=as_of)
    return read_daily(spark, target, DAILY_KEYS, LATEST_FIRST) if mode == "replace" else read_daily(spark, target)


def traffic_daily(payloads: DataFrame) -> DataFrame:
    """The rows a full load of ``payloads`` into an empty daily table holds,
    computed without writing."""
    from daybook.operators.incremental import latest_per_key
    return latest_per_key(traffic_batch(payloads), DAILY_KEYS, LATEST_FIRST).select(*DAILY_COLUMNS)


def weighted_running(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Running request average from the newest day backwards, each day's
    summed requests weighted by its number of stored rows."""
    recent = trailing_period(rows, "date", "90 days", as_of)
    per_day = recent.groupBy("account", "date").agg(F.sum("requests").alias("r"),
                                                    F.count(F.lit(1)).alias("w"))
    w = (Window.partitionBy("account").orderBy(F.col("date").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    avg = F.sum(F.col("r") * F.col("w")).over(w) / F.sum("w").over(w)
    return per_day.select("account", "date", avg.cast("double").alias("weighted_rolling_avg"))


def request_range(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Min, mean and max daily requests per account over six months."""
    recent = trailing_period(rows, "date", "6 months", as_of).filter(F.col("requests").isNotNull())
    return recent.groupBy("account").agg(F.min("requests").alias("min_"),
                                         F.avg("requests").alias("avg_"),
                                         F.max("requests").alias("max_"))


def cached_share(daily: DataFrame) -> DataFrame:
    """Cached bytes over all bytes per account; null when there are no bytes."""
    return daily.groupBy("account").agg(
        F.try_divide(F.sum("cached_bytes").cast("double"),
                     F.nullif(F.sum("bytes"), F.lit(0)).cast("double")).alias("cached_fraction"))


def country_shares(payloads: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Share of each country in an account's requests over the trailing days,
    counting each day once from its latest fetch."""
    winners = (P.flatten_traffic(payloads)
               .groupBy("account", "date")
               .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")))
    rows = (P.flatten_traffic_breakdowns(payloads).filter(F.col("dimension") == "country")
            .join(winners, ["payload_id", "account", "date"], "left_semi"))
    recent = trailing_period(rows, "date", f"{days} days", as_of)
    per_country = recent.groupBy("account", F.col("key").alias("country")).agg(
        F.sum("requests").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("account"))
    return per_country.withColumn("share", F.try_divide(F.col("requests").cast("double"),
                                                        F.nullif(total, F.lit(0)).cast("double")))


# Jobs over a folder of tables -------------------------------------------

def _payloads(spark, tables):
    return read_table(spark, tables, "landed_payloads")


def flatten_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic payloads to one row per payload and day."""
    return P.flatten_traffic(_payloads(spark, tables)).drop("user_id")


def flatten_traffic_breakdowns(spark: SparkSession, tables: str) -> DataFrame:
    """The eight per-day breakdowns as one long table."""
    return P.flatten_traffic_breakdowns(_payloads(spark, tables))


def traffic_daily_load(spark: SparkSession, tables: str, target: str | None = None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load all traffic payloads into a daily table, latest fetch winning. The next range of each stored account must start by ``as_of``."""
    target = target or run_folder(spark, "traffic_daily")
    return load_traffic(spark, _payloads(spark, tables), target, as_of=as_of).select(*DAILY_COLUMNS)


def weighted_running_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted running request average over the last 90 days."""
    return weighted_running(P.flatten_traffic(_payloads(spark, tables)))


def traffic_range(spark: SparkSession, tables: str) -> DataFrame:
    """Six-month min, mean and max of daily requests per account."""
    return request_range(P.flatten_traffic(_payloads(spark, tables)))


def traffic_country_share(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per country and their share per account over the last 90 days."""
    return country_shares(_payloads(spark, tables))


def cache_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Share of bytes served from cache per account."""
    return cached_share(traffic_daily(_payloads(spark, tables)))


# DuckDB statements over the raw tables, used to test the jobs above.

TRAFFIC_DAYS_SQL = """
WITH docs AS (SELECT payload_id, account, fetched_at, body FROM landed_payloads
              WHERE source = 'traffic_daily' AND http_status = 200 AND json_valid(body)),
g AS (SELECT payload_id, account, fetched_at,
             unnest(CAST(json_extract(body, '$.data.viewer.accounts[0].httpRequests1dGroups') AS JSON[])) AS g
      FROM docs)
SELECT payload_id, account, fetched_at, CAST(json_extract_string(g, '$.dimensions.date') AS DATE) AS date,
  CAST(json_extract(g, '$.sum.bytes') AS BIGINT) AS bytes,
  CAST(json_extract(g, '$.sum.cachedBytes') AS BIGINT) AS cached_bytes,
  CAST(json_extract(g, '$.sum.cachedRequests') AS BIGINT) AS cached_requests,
  CAST(json_extract(g, '$.sum.encryptedBytes') AS BIGINT) AS encrypted_bytes,
  CAST(json_extract(g, '$.sum.encryptedRequests') AS BIGINT) AS encrypted_requests,
  CAST(json_extract(g, '$.sum.pageViews') AS BIGINT) AS page_views,
  CAST(json_extract(g, '$.sum.requests') AS BIGINT) AS requests,
  CAST(json_extract(g, '$.sum.threats') AS BIGINT) AS threats,
  CAST(json_extract(g, '$.uniq.uniques') AS BIGINT) AS uniques
FROM g
"""

TRAFFIC_LOAD_SQL = f"""
SELECT * EXCLUDE (rn, payload_id, fetched_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY account, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM ({TRAFFIC_DAYS_SQL}) t) WHERE rn = 1
"""

WEIGHTED_RUNNING_SQL = f"""
WITH d AS (SELECT account, date, SUM(requests) AS r, COUNT(*) AS w FROM ({TRAFFIC_DAYS_SQL}) t
           WHERE date > DATE '2025-01-01' - INTERVAL 90 DAY GROUP BY 1, 2)
SELECT account, date,
  CAST(SUM(r * w) OVER (PARTITION BY account ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
  / SUM(w) OVER (PARTITION BY account ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS weighted_rolling_avg
FROM d
"""

REQUEST_RANGE_SQL = f"""
SELECT account, MIN(requests) AS min_, AVG(requests) AS avg_, MAX(requests) AS max_
FROM ({TRAFFIC_DAYS_SQL}) t
WHERE date > DATE '2025-01-01' - INTERVAL 6 MONTH AND requests IS NOT NULL GROUP BY 1
"""

CACHED_SHARE_SQL = f"""
SELECT account, CAST(SUM(cached_bytes) AS DOUBLE) / NULLIF(SUM(bytes), 0) AS cached_fraction
FROM ({TRAFFIC_LOAD_SQL}) t GROUP BY 1
"""

COUNTRY_SHARES_SQL = """
WITH docs AS (SELECT payload_id, account, fetched_at, body FROM landed_payloads
              WHERE source = 'traffic_daily' AND http_status = 200 AND json_valid(body)),
g AS (SELECT payload_id, account, fetched_at,
             unnest(CAST(json_extract(body, '$.data.viewer.accounts[0].httpRequests1dGroups') AS JSON[])) AS g
      FROM docs),
d AS (SELECT payload_id, account, fetched_at, CAST(json_extract_string(g, '$.dimensions.date') AS DATE) AS date,
             json_extract(g, '$.sum.countryMap') AS cm FROM g),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
                     FROM d) WHERE rn = 1),
c AS (SELECT account, date, unnest(CAST(cm AS JSON[])) AS e FROM w
      WHERE cm IS NOT NULL AND date > DATE '2025-01-01' - INTERVAL 90 DAY),
s AS (SELECT account, json_extract_string(e, '$.clientCountryName') AS country,
             SUM(CAST(json_extract(e, '$.requests') AS BIGINT)) AS requests FROM c GROUP BY 1, 2)
SELECT account, country, requests,
       CAST(requests AS DOUBLE) / NULLIF(SUM(requests) OVER (PARTITION BY account), 0) AS share
FROM s
"""
