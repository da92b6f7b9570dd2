"""Streaming jobs over a folder of tables, each run until the files present
are consumed and then read back from its target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.operators.incremental import read_daily
from daybook.plans import activity, contributions, traffic
from daybook.session import run_folder
from daybook.streaming import loads as S
from daybook.tables import table_path


def _await(query):
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_append_events(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Stream device events into a target; each event lands once."""
    run = run or run_folder(spark, "event_stream")
    _await(S.stream_append_events(S.file_stream(spark, table_path(tables, "app_events")),
                                  f"{run}/target", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/target").select(*activity.APP_EVENT_COLUMNS)


def traffic_daily_stream(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Stream traffic payloads into the daily traffic table."""
    run = run or run_folder(spark, "traffic_stream")
    _await(S.stream_refresh_daily(S.file_stream(spark, table_path(tables, "landed_payloads")),
                                  f"{run}/target", f"{run}/checkpoint", traffic.traffic_batch))
    return read_daily(spark, f"{run}/target", traffic.DAILY_KEYS, traffic.LATEST_FIRST).select(*traffic.DAILY_COLUMNS)


def contribution_calendar_stream(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Stream calendar payloads into the daily contribution table."""
    run = run or run_folder(spark, "calendar_stream")
    _await(S.stream_refresh_daily(S.file_stream(spark, table_path(tables, "landed_payloads")),
                                  f"{run}/target", f"{run}/checkpoint", contributions.calendar_batch))
    return read_daily(spark, f"{run}/target", contributions.DAILY_KEYS, contributions.LATEST_FIRST).select(*contributions.CALENDAR_COLUMNS)


def plays_daily_stream(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Stream plays into running per-day counts."""
    run = run or run_folder(spark, "plays_stream")
    _await(S.stream_daily_plays(S.file_stream(spark, table_path(tables, "plays")),
                                f"{run}/target", f"{run}/checkpoint"))
    return S.read_totals(spark, f"{run}/target").select(
        "user_id", "date", "plays", (F.col("ms") / F.lit(60000.0)).alias("minutes"))


DAILY_PLAYS_SQL = """
SELECT user_id, CAST((ts AT TIME ZONE 'UTC') AS DATE) AS date, COUNT(*) AS plays,
       SUM(ms_played) / 60000.0 AS minutes
FROM plays GROUP BY 1, 2
"""
