"""Nearest neighbours and the jobs built on them, merged histories, yearly reviews and merchants."""

import datetime
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.operators import nearest as search
from daybook.operators.nearest import nearest
from daybook.plans import history, places, spending, taste
from daybook.plans.listening import MOOD_FEATURES
from daybook.tables import read_table
from tests.compare import assert_same_rows, duck

CASES = [
    (history.complete_listening_history, history.COMPLETE_HISTORY_SQL),
    (history.listening_year_review, history.YEAR_REVIEW_SQL),
    (spending.merchant_normalization, spending.MERCHANT_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def frame(spark, name, at):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(at)], f"{name} int, at array<double>")


def test_nearest_equals_all_distances(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(300, 3)), np.zeros((200, 3)), rng.normal(size=(300, 3)) * 0.01 + 9])
    queries = np.concatenate([rng.normal(size=(40, 3)), np.zeros((2, 3)), np.full((3, 3), 9.0), [[500.0, 0, 0]]])
    skip = {(q, p) for q in range(len(queries)) for p in rng.choice(800, 30).tolist()} | {(1, p) for p in range(795)}
    found = nearest(frame(spark, "query", queries), frame(spark, "point", points), 3, 7, spark.createDataFrame(sorted(skip), "query int, point int"))
    expected = []
    for q, at in enumerate(queries):
        away = np.sqrt(sum((points[:, i] - at[i]) ** 2 for i in range(3)))
        order = [p for p in np.lexsort((np.arange(800), away)).tolist() if (q, p) not in skip][:7]
        expected += [(q, rank, p) for rank, p in enumerate(order, 1)]
    assert sorted(map(tuple, found.select("query", "rank", "point").collect())) == expected


def test_crowded_cells_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 16)
    queries, points = np.repeat(np.eye(2), 30, 0), np.concatenate([np.zeros((90, 2)), np.full((5, 2), 7.0)])
    skip = spark.createDataFrame([(q, q % 5) for q in range(60)] * 2, "query int, point int")
    found = nearest(frame(spark, "query", queries), frame(spark, "point", points), 2, 4, skip)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().toString()
    want = [(q, rank, p, 1.0) for q in range(60) for rank, p in enumerate([p for p in range(5) if p != q % 5], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_a_block_sends_on_only_the_best_points():
    points = pa.table({"point_no": [5, 3, 9, 4], "at": [[0.0, 1.0], [0.0, 1.0], [0.0, 0.0], [0.0, 5.0]]})
    queries = pa.table({"query_no": [1, 2, 3], "at": [[0.0, 0.0]] * 3, "bound": [np.inf, 1.0, 0.5],
                        "passed": pa.array([[], [9, 3, 8], []], pa.list_(pa.int64()))})
    found = search.best_in_block(2, 2)(queries, points).to_pylist()
    assert [tuple(r.values()) for r in found] == [(1, 9, 0.0), (1, 3, 1.0), (2, 5, 1.0), (3, 9, 0.0)]


def test_nearest_without_points(spark):
    assert nearest(frame(spark, "query", np.zeros((2, 3))), frame(spark, "point", np.zeros((0, 3))), 3).count() == 0


def test_labels_across_the_date_line(spark):
    spots = spark.createDataFrame([("a", 0.0, 179.9), ("a", 0.0, 179.9), ("a", 10.0, -180.0), ("pole", 90.0, 5.0), ("no", float("nan"), 1.0),
                                   ("no", 91.0, 1.0), ("no", None, 1.0)], "place_id string, lat double, lon double")
    labels = spark.createDataFrame([(2, 0, "west", 0.0, -179.9, 20), (1, 1, "east", 0.0, 170.0, 20), (3, 4, "edge", 10.0, 180.0, 16),
                                    (3, 2, "same", 10.0, 180.0, 30), (9, 9, "nowhere", None, 0.0, 99)], places.LABEL_SCHEMA)
    rows = {(r.place_id, r.lat): r for r in places.nearest_labels(spots, labels).collect()}
    assert {k: r.neighbourhood for k, r in rows.items()} == {("a", 0.0): "west", ("a", 10.0): "same", ("pole", 90.0): "same"}
    assert rows["a", 0.0].distance_km == pytest.approx(6371 * np.radians(0.2))
    assert rows["pole", 90.0].distance_km == pytest.approx(6371 * np.radians(80))
    bare = places.nearest_labels(spots, labels.limit(0)).collect()
    assert len(bare) == 3 and all(r.neighbourhood is None and r.distance_km is None for r in bare)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbourhoods_equal_all_distances(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    labels = places.html_place_labels(spark, tables).toPandas()
    labels = labels[labels.latitude.between(-90, 90) & labels.longitude.between(-180, 180)].sort_values(["page_id", "item_no"])
    found = places.place_neighbourhoods(spark, tables).toPandas()
    lat, lon = np.radians(labels.latitude.to_numpy()), np.radians(labels.longitude.to_numpy())
    assert len(found) and len(labels)
    for row in found.itertuples():
        a, b = np.radians(row.lat), np.radians(row.lon)
        half = np.sin((lat - a) / 2) ** 2 + np.cos(lat) * np.cos(a) * np.sin((lon - b) / 2) ** 2
        away = 2 * 6371 * np.arcsin(np.sqrt(half))
        assert row.distance_km == pytest.approx(away.min(), abs=1e-6)
        best = labels[away <= away.min() + 1e-9].iloc[0]
        assert (row.page_id, row.item_no, row.neighbourhood) == (best.page_id, best.item_no, best["name"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_equal_all_distances(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    features = read_table(spark, tables, "audio_features").select("*", *[F.col(c).cast("double").alias(f"{c}_") for c in MOOD_FEATURES]).distinct().toPandas()
    sound = features.groupby("uri")[[f"{c}_" for c in MOOD_FEATURES]].mean()
    sound = (sound - sound.mean()) / sound.std(ddof=0).replace(0, np.inf)
    saved, played = [read_table(spark, tables, t).select("user_id", "track_uri").distinct().toPandas() for t in ("saved_tracks", "plays")]
    expected = []
    for user, own in saved.groupby("user_id"):
        liked = sound[sound.index.isin(own.track_uri)]
        if len(liked):
            rest = sound[~sound.index.isin(own.track_uri) & ~sound.index.isin(played[played.user_id == user].track_uri)]
            away = np.sqrt(((rest - liked.mean()) ** 2).sum(axis=1)).sort_values().head(20)
            expected += [(user, rank, d) for rank, d in enumerate(away, 1)]
    found = sorted((r.user_id, r["rank"], r.distance) for r in taste.track_recommendations(spark, tables).collect())
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose([f[2] for f in found], [e[2] for e in expected])


# Made-up plays: repeated, equal but for a column that no result shows, and equal but for where a null stands.
PLAYS = [
    (1, "2023-12-31 23:59:00", 60000, "Ann", "Song", "t:1", "ios", None, False),
    (1, "2023-12-31 23:59:00", 60000, "Ann", "Song", "t:1", "ios", None, False),
    (1, "2023-12-31 23:59:00", 60000, "Ann", "Song", "t:1", "web", None, False),
    (1, "2023-12-31 23:59:00", 60000, "Ann", "Song", "t:1", "ios", False, None),
    (1, "2024-01-01 00:00:00", 90000, "Ann", "Song", "t:2", "ios", None, False),
    (1, "2024-01-02 00:00:00", 90000, "Bob", None, None, "ios", None, False),
    (None, "2024-01-02 00:00:00", 30000, None, None, None, None, None, None),
    (None, None, 30000, "Ann", None, "t:1", None, None, None),
]
PLAY_TYPES = "user_id long, ts string, ms_played long, artist_name string, track_name string, track_uri string, platform string, skipped boolean, offline boolean"


def odd_plays(spark):
    return spark.createDataFrame(PLAYS, PLAY_TYPES).withColumn("ts", F.col("ts").cast("timestamp"))


def shuffles(df):
    """What the plan of ``df`` shuffles by."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_year_review_of_repeated_and_null_plays(spark):
    found = {(r.user_id, r.year): tuple(r)[2:] for r in history.years_in_review(odd_plays(spark)).collect()}
    day = datetime.date
    assert found == {(1, 2023): (3, 3.0, 1, 1, "Ann", "Song", 1, day(2023, 12, 31)), (1, 2024): (2, 3.0, 1, 2, "Ann", "Song", 1, day(2024, 1, 1)),
                     (None, 2024): (1, 0.5, 0, 0, None, None, 0, day(2024, 1, 2)), (None, None): (None, None, 1, 1, "Ann", None, 0, None)}
    assert history.years_in_review(odd_plays(spark).limit(0)).collect() == []


def test_year_review_shuffles_no_column_that_it_does_not_show(spark):
    by = shuffles(history.years_in_review(odd_plays(spark)))
    assert by and not any("platform" in x or "skipped" in x for x in by)


def test_a_scrobble_within_two_minutes_is_the_exported_play(spark):
    # Made-up plays around one that began at second 1000.
    at = lambda s: F.timestamp_seconds(F.lit(s))
    exported = spark.range(1).select(F.lit(1).alias("user_id"), at(1000).alias("started_at"), F.lit(" Ann ").alias("artist"), F.lit("SONG\t").alias("track"))
    rows = [(1, s, a, t) for s in (879, 880, 1000, 1120, 1121) for a, t in [("ann", "song")]] + [(2, 1000, "ann", "song"), (1, 1000, None, "song"), (1, 1000, "ann", "other")]
    heard = spark.createDataFrame(rows, "user_id int, s int, artist string, track string").withColumn("started_at", F.timestamp_seconds("s"))
    left = history.unexported(heard, exported)
    assert sorted((r.user_id, r.s, r.track) for r in left.collect()) == [(1, 879, "song"), (1, 1000, "other"), (1, 1000, "song"), (1, 1121, "song"), (2, 1000, "song")]


def test_a_scrobble_matches_plays_of_the_next_time_slot(spark):
    # Made-up plays just before and after the end of a slot.
    end = history.SLOT * history.SAME_PLAY_SECONDS
    play = lambda second: (1, second, "Ann", "Song")
    frame = lambda rows: spark.createDataFrame(rows, "user_id int, s int, artist string, track string").withColumn("started_at", F.timestamp_seconds("s"))
    for began in (end - 1, end, end + 119):
        heard = frame([play(began + away) for away in (-121, -120, -1, 0, 1, 120, 121)])
        left = history.unexported(heard, frame([play(began)] * 2)).collect()
        assert sorted(r.s - began for r in left) == [-121, 121]


def test_merged_history_of_repeated_and_null_plays(spark):
    heard = spark.createDataFrame([(1, "2023-12-31 23:58:00", "ann", "song ", "Album"), (1, "2023-12-31 23:50:00", "Ann", "Song", None), (None, "2023-12-31 23:58:00", "Ann", "Song", None)],
                                  "user_id long, datetime string, artist string, track string, album string").withColumn("datetime", F.col("datetime").cast("timestamp"))
    plays = odd_plays(spark).withColumn("album_name", F.lit(None).cast("string"))
    merged = history.merge_histories(plays, heard)
    found = Counter((r.user_id, r.started_at, r.track_uri, r.source) for r in merged.withColumn("started_at", F.date_format("started_at", "HH:mm:ss")).collect())
    assert found == {(1, "23:58:00", "t:1", "export"): 3, (1, "23:58:30", "t:2", "export"): 1, (1, "23:50:00", None, "scrobble"): 1, (None, "23:58:00", None, "scrobble"): 1}
    by = shuffles(merged)
    assert by and not any("platform" in x or "skipped" in x for x in by)


def test_merchant_spellings(spark):
    names = ["Corner Shop #12 ", "CORNER  SHOP", "corner\nshop#7", "Corner Shop #12 #13", "#5", "Shop 24", "É #1"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, d string").select("i", spending.merchant_key("d").alias("k"))
    assert [r.k for r in rows.orderBy("i").collect()] == ["corner shop"] * 3 + ["corner shop #12", "", "shop 24", "é"]
