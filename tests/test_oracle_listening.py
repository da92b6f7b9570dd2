"""Listening jobs against DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from daybook.plans import listening as L
from tests.compare import assert_same_rows, duck

CASES = [
    (L.monthly_top_track, L.TOP_TRACK_EACH_MONTH_SQL),
    (L.distinct_tracks, L.DISTINCT_TITLES_SQL),
    (L.track_play_spans, L.PLAY_SPANS_SQL),
    (L.frequent_not_saved, L.UNSAVED_FAVOURITES_SQL),
    (L.missing_keys, L.URIS_WITHOUT_FEATURES_SQL),
    (L.top_titles, L.BEST_ARTIST_COUNT_PER_TITLE_SQL),
    (L.top_track_months, L.TITLE_MONTH_COUNTS_SQL),
    (L.plays_per_track, L.PLAYS_BY_TITLE_SQL),
    (L.plays_per_period, L.PLAYS_BY_PERIOD_SQL),
    (L.latest_epoch_union, L.LATEST_PLAY_EPOCHS_SQL),
    (L.latest_plays, L.NEWEST_PLAYS_SQL),
    (L.saved_with_features, L.SAVED_JOINED_FEATURES_SQL),
    (L.saved_by_tempo, L.SAVED_BY_TEMPO_SQL),
    (L.user_taste_profile, L.TASTE_PROFILES_SQL),
    (L.approx_distinct_listeners, L.LISTENERS_PER_TRACK_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_saved_by_tempo_order(spark, data_root):
    rows = L.saved_by_tempo(spark, os.path.join(data_root, "sf0.01")).collect()
    tempos = [r.tempo for r in rows]
    known = [t for t in tempos if t is not None]
    assert known == sorted(known)
    assert all(t is None for t in tempos[len(known):])


def test_plays_column_peek(spark, data_root):
    df = L.plays_column_peek(spark, os.path.join(data_root, "sf0.01"))
    assert df.columns == ["ts", "user_id", "track_uri"]
    assert df.count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listening_streaks(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(L.listening_streaks(spark, tables), duck(tables, L.LISTENING_STREAKS_SQL))


def test_day_streaks_small(spark):
    import datetime as dt
    days = [1, 2, 3, 5, 6, 7, 9]
    df = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in days], "user_id long, date date")
    r = L.day_streaks(df).first()
    assert (r.longest_days, r.longest_start.day, r.longest_end.day) == (3, 1, 3)
    assert (r.latest_days, r.latest_start.day, r.latest_end.day) == (1, 9, 9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listening_sessions(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = L.listening_sessions(spark, tables)
    assert_same_rows(got, duck(tables, L.LISTENING_SESSIONS_SQL), columns=got.columns)
