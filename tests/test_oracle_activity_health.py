"""Activity and health jobs against DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from daybook.plans import activity, health
from tests.compare import assert_same_rows, duck

CASES = [
    (activity.daily_app_hours, activity.APP_HOURS_BY_DAY_SQL),
    (activity.active_days, activity.ACTIVE_DAYS_SQL),
    (activity.hours_pace, activity.HOURS_PACE_SQL),
    (activity.latest_device_events, activity.LATEST_DEVICE_EVENTS_SQL),
    (health.daily_steps, health.STEPS_BY_DAY_SQL),
    (health.daily_active_minutes, health.ACTIVE_MINUTES_BY_DAY_SQL),
    (health.daily_mean, health.MEAN_BY_DAY_SQL),
    (health.rolling_mean_history, health.ROLLING_HISTORY_SQL),
    (health.rolling_mean_recent, health.ROLLING_RECENT_SQL),
    (health.health_reference_lines, health.REFERENCE_LINES_SQL),
    (health.capped_exercise, health.CAPPED_EXERCISE_SQL),
    (health.metric_bands, health.METRIC_BANDS_SQL),
    (health.health_daily_rollup, health.DAILY_ROLLUP_SQL),
    (health.health_sample_validation, health.SAMPLE_PROBLEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


LOAD_CASES = [
    (activity.device_events_incremental_load, activity.DISTINCT_EVENTS_SQL),
    (activity.device_load_ledger, activity.LOAD_LEDGER_SQL),
    (activity.usage_records_typed_load, activity.TYPED_USAGE_SQL),
    (activity.app_screen_time_daily, activity.APP_SECONDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_loads_match_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_sessions(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = activity.app_sessions(spark, tables)
    assert_same_rows(got, duck(tables, activity.APP_SESSIONS_SQL), columns=got.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_hour_heat_map(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(activity.app_hour_heat_map(spark, tables), duck(tables, activity.APP_HOUR_HEAT_MAP_SQL))
