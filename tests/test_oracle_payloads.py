"""Payload flattening and daily loads against DuckDB statements."""

import os

import pytest

from daybook.plans import contributions as C, feeds as FD, traffic as T
from tests.compare import assert_same_rows, duck

CASES = [
    (C.flatten_calendar, C.CALENDAR_DAYS_SQL),
    (C.flatten_epoch_map, C.EPOCH_MAP_ROWS_SQL),
    (C.contribution_calendar_load, C.CALENDAR_LOAD_SQL),
    (C.merge_daily_counts, C.MERGED_DAILY_COUNTS_SQL),
    (C.capped_contributions, C.HEAT_MAP_DAYS_SQL),
    (T.flatten_traffic, T.TRAFFIC_DAYS_SQL),
    (T.traffic_daily_load, T.TRAFFIC_LOAD_SQL),
    (T.weighted_running_mean, T.WEIGHTED_RUNNING_SQL),
    (T.traffic_range, T.REQUEST_RANGE_SQL),
    (T.cache_ratio, T.CACHED_SHARE_SQL),
    (FD.flatten_saved_tracks, FD.SAVED_TRACK_ROWS_SQL),
    (FD.saved_tracks_load, FD.SAVED_TRACK_ROWS_SQL),
    (FD.flatten_scrobbles, FD.SCROBBLE_ROWS_SQL),
    (FD.flatten_top_charts, FD.TOP_CHART_ROWS_SQL),
    (FD.current_or_last_track, FD.CURRENT_OR_LAST_SQL),
    (FD.payload_quarantine, FD.PAYLOAD_PROBLEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_scrobble_history_keys(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = FD.scrobble_history_load(spark, tables)
    cols = ["user_id", "datetime", "artist", "track", "album"]
    assert_same_rows(got.select(*cols), duck(tables, FD.SCROBBLE_HISTORY_SQL), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traffic_country_share(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(T.traffic_country_share(spark, tables), duck(tables, T.COUNTRY_SHARES_SQL))
