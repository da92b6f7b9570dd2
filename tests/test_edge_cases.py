"""Operator rules on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators.antijoin import not_in
from daybook.operators.enrich import batch_keys
from daybook.plans import activity, contributions, football, health, listening, spending, traffic

UTC = dt.timezone.utc


def test_not_in_null_rules(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",)], "k string")
    assert sorted(r.k for r in not_in(left, right, "k", "k").collect()) == ["b"]
    right_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert not_in(left, right_null, "k", "k").count() == 0
    empty = spark.createDataFrame([], "k string")
    assert not_in(left, empty, "k", "k").count() == 3


def test_not_in_correlated(spark):
    spans = spark.createDataFrame([(1, "x"), (1, None), (2, "x"), (3, "y")], "user_id long, k string")
    saved = spark.createDataFrame([(1, "z"), (2, "x"), (3, None)], "user_id long, k string")
    got = not_in(spans, saved, "k", "k", by=["user_id"]).collect()
    assert [(r.user_id, r.k) for r in got] == [(1, "x")]


def test_missing_keys_rules(spark):
    plays = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "track_uri string")
    feats = spark.createDataFrame([("a",)], "uri string")
    assert [r.uri for r in listening.uris_without_features(plays, feats).collect()] == ["b"]
    feats_null = spark.createDataFrame([("a",), (None,)], "uri string")
    assert listening.uris_without_features(plays, feats_null).count() == 0


def _plays(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, user_id long, track_name string, artist_name string, track_uri string")


def test_monthly_top_track_keeps_ties(spark):
    t = dt.datetime(2024, 1, 5, tzinfo=UTC)
    rows = [(t, 1, "A", "x", "u"), (t, 1, "A", "x", "u"), (t, 1, "B", "x", "v"), (t, 1, "B", "x", "v"),
            (t, 1, "C", "x", "w")]
    got = sorted((r.song, r.plays) for r in listening.top_track_each_month(_plays(spark, rows)).collect())
    assert got == [("A", 2), ("B", 2)]


def test_top_titles_takes_best_artist_not_sum(spark):
    t = dt.datetime(2024, 1, 5, tzinfo=UTC)
    rows = [(t, 1, "S", "X", "u")] * 3 + [(t, 1, "S", "Y", "u")] * 2
    assert listening.best_artist_count_per_title(_plays(spark, rows)).first().plays == 3


def test_frequent_not_saved(spark):
    t = dt.datetime(2024, 1, 5, tzinfo=UTC)
    rows = ([(t, 1, "Fifteen", "a", "u15")] * 15 + [(t, 1, "Sixteen", "a", "u16")] * 16
            + [(t, 1, "Saved", "a", "u20")] * 20)
    spans = listening.play_spans(_plays(spark, rows))
    saved = spark.createDataFrame([(1, "other-uri", "Saved")], "user_id long, track_uri string, track_name string")
    got = [r.song for r in listening.unsaved_favourites(spans, saved).collect()]
    assert got == ["Sixteen"]


def test_plays_per_period_labels(spark):
    rows = [(dt.datetime(2024, 1, 22, tzinfo=UTC), 1, "T", "a", "u"),   # shifted: 2024-01-15 (Mon)
            (dt.datetime(2024, 1, 23, tzinfo=UTC), 1, "T", "a", "u"),   # shifted: 2024-01-16
            (dt.datetime(2024, 2, 10, tzinfo=UTC), 1, "T", "a", "u")]   # shifted: 2024-02-03
    got = listening.plays_by_period(_plays(spark, rows))
    weeks = sorted(r.period for r in got.filter("grain = 'week'").collect())
    months = sorted(r.period for r in got.filter("grain = 'month'").collect())
    assert weeks == [dt.date(2024, 1, 15), dt.date(2024, 1, 22), dt.date(2024, 2, 5)]
    assert months == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_latest_epoch_union_offsets(spark):
    rows = [(dt.datetime(2024, 7, 1, 12, 0, 0, 600000, tzinfo=UTC), 1, "T", "a", "u")]
    got = {r.zone: r.epoch for r in listening.latest_play_epochs(_plays(spark, rows)).collect()}
    assert got["-06:00"] - got["UTC"] == 21600
    assert got["UTC"] == int(dt.datetime(2024, 7, 1, 12, 0, 1, tzinfo=UTC).timestamp())


def _daily(spark, values, col):
    start = dt.date(2024, 12, 1)
    rows = [(1, start + dt.timedelta(days=2 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"user_id long, date date, {col} double")


def test_rolling_means_count_rows_and_cut_in_order(spark):
    # Eight daily values 2 days apart; only the last two fall in the 90 days before 2025-03-12.
    steps = _daily(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0], "steps")
    recent = health.rolling_recent(steps, as_of="2025-03-12")
    assert [r.rolling_weekly_avg for r in recent.orderBy("date").collect()] == [7.0, 7.5]
    means = _daily(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0], "value").withColumn("metric", F.lit("resting_heart_rate"))
    hist = health.rolling_history(means, as_of="2025-03-12")
    assert [r.avg_ for r in hist.orderBy("date").collect()] == [4.0, 5.0]


def test_weighted_running_mean_example(spark):
    rows = [("a", dt.date(2024, 12, 30), 10), ("a", dt.date(2024, 12, 29), 20),
            ("a", dt.date(2024, 12, 29), 20)]
    df = spark.createDataFrame(rows, "account string, date date, requests long")
    got = [r.weighted_rolling_avg for r in traffic.weighted_running(df).orderBy(F.desc("date")).collect()]
    assert got == [10.0, pytest.approx((10 * 1 + 40 * 2) / 3)]


def test_trailing_period_and_caps(spark):
    as_of = "2025-01-01"
    rows = [(1, dt.date(2024, 10, 3), 10), (1, dt.date(2024, 10, 4), 11), (1, dt.date(2025, 1, 5), 200)]
    df = spark.createDataFrame(rows, "user_id long, date date, contributions long")
    got = sorted((r.date, r.contributions) for r in contributions.heat_map_days(df, as_of).collect())
    assert got == [(dt.date(2024, 10, 4), 5), (dt.date(2025, 1, 5), 5)]


def test_daily_app_hours_counts_whole_event_to_start_date(spark):
    # Made-up events; the last one carries deliberately truncated JSON.
    rows = [(1, 7, 1, 1, dt.datetime(2024, 3, 1, 23, 30, tzinfo=UTC), 7200.0, '{"app": "Code"}'),
            (1, 7, 1, 1, dt.datetime(2024, 3, 1, 23, 30, tzinfo=UTC), 7200.0, '{"app": "Code"}'),
            (2, 7, 1, 1, dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC), 3600.0, '{"app": "code"}'),
            (3, 7, 1, 11, dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC), 3600.0, '{"app": "Code"}'),
            (4, 7, 1, 1, dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC), 3600.0, '{"app": "Co')]
    df = spark.createDataFrame(rows, "id long, device_id long, user_id long, bucket_id long, timestamp timestamp, duration double, datastr string")
    got = activity.app_hours_by_day(df).collect()
    assert [(r.date, r.hours_coding) for r in got] == [(dt.date(2024, 3, 1), 2.0)]


def test_category_spend_is_case_sensitive_on_pattern(spark):
    rows = [(1, "9/1/2023", "d", 60.0, "Groceries"), (1, "9/1/2023", "d", 6.0, "groceries"),
            (1, "9/1/2023", "d", 12.0, "Fast Food"), (1, "9/1/2023", "d", 18.0, "seafood")]
    df = spark.createDataFrame(rows, "user_id long, date string, description string, amount double, category string")
    got = sorted((r.category, r.monthly_avg) for r in spending.category_averages(df).collect())
    assert got == [("Groceries", 10.0), ("groceries", 1.0), ("seafood", 3.0)]


def test_player_value_handles_zero_cost(spark):
    cols = football.PLAYER_COLUMNS
    base = dict(player_id=1, first_name="a", second_name="b", goals_scored=0, assists=0, total_points=30,
                minutes=900, creativity=1.0, influence=1.0, threat=1.0, ict_index=10.0,
                selected_by_percent=1.0, now_cost=5, element_type="GK")
    zero = dict(base, player_id=2, now_cost=0)
    df = spark.createDataFrame([tuple(d[c] for c in cols) for d in (zero, base)],
                               ", ".join(f"{c} {'string' if c in ('first_name', 'second_name', 'element_type') else ('double' if c in ('creativity', 'influence', 'threat', 'ict_index', 'selected_by_percent') else 'long')}" for c in cols))
    got = [r.norm for r in football.value_scores(df).collect()]
    assert got == [pytest.approx(12.0), None]


def test_batch_keys_sizes(spark):
    keys = spark.createDataFrame([(f"k{i:03d}",) for i in range(250)], "uri string")
    got = batch_keys(keys, "uri", 100, shards=7).collect()
    sizes = sorted(len(r["keys"]) for r in got)
    assert sizes == [50, 100, 100]
    assert sorted(r.batch_no for r in got) == [0, 1, 2]
    assert sorted(k for r in got for k in r["keys"]) == sorted(f"k{i:03d}" for i in range(250))
    assert all(list(r["keys"]) == sorted(r["keys"]) for r in got)


def test_calendar_week_without_days_keeps_other_days(spark):
    # A made-up calendar reply; payload 2 is the same body deliberately truncated.
    from daybook.operators.payloads import flatten_calendar
    body = ('{"data": {"user": {"contributionsCollection": {"contributionCalendar": {"weeks": ['
            '{"contributionDays": [{"date": "2024-01-01", "contributionCount": 3}]}, {}, '
            '{"contributionDays": [{"date": "2024-01-08", "contributionCount": 0}]}]}}}}}')
    rows = [(1, "contribution_calendar", 7, "acct", dt.datetime(2024, 1, 9, tzinfo=UTC), 200, body),
            (2, "contribution_calendar", 7, "acct", dt.datetime(2024, 1, 9, tzinfo=UTC), 200, body[:40]),
            (3, "contribution_calendar", 7, "acct", dt.datetime(2024, 1, 9, tzinfo=UTC), 429, None)]
    df = spark.createDataFrame(rows, "payload_id long, source string, user_id long, account string, "
                                     "fetched_at timestamp, http_status long, body string")
    got = sorted((r.payload_id, r.date, r.contributions) for r in flatten_calendar(df).collect())
    assert got == [(1, dt.date(2024, 1, 1), 3), (1, dt.date(2024, 1, 8), 0)]


def test_epoch_map_dates_in_a_zone_and_last_entry_wins(spark):
    from daybook.operators.payloads import flatten_epoch_map
    # A made-up submission calendar: two entries on one UTC date, the later one in the text wins.
    cal = '{\\"1700000000\\": 4, \\"1699990000\\": 9, \\"1700040000\\": 1}'
    body = '{"data": {"matchedUser": {"submissionCalendar": "' + cal + '"}}}'
    df = spark.createDataFrame([(1, "submission_calendar", 7, "a", dt.datetime(2024, 1, 1, tzinfo=UTC), 200, body)],
                               "payload_id long, source string, user_id long, account string, "
                               "fetched_at timestamp, http_status long, body string")
    utc = sorted((r.date, r["count"]) for r in flatten_epoch_map(df).collect())
    assert utc == [(dt.date(2023, 11, 14), 9), (dt.date(2023, 11, 15), 1)]
    ist = sorted((r.date, r["count"]) for r in flatten_epoch_map(df, tz="Asia/Kolkata").collect())
    assert ist == [(dt.date(2023, 11, 15), 1)]


def test_latest_epochs_for_several_offsets(spark):
    rows = [(dt.datetime(2024, 7, 1, 12, tzinfo=UTC), 1, "T", "a", "u")]
    got = {r.zone: r.epoch for r in listening.latest_play_epochs(_plays(spark, rows), ("-06:00", "+05:30")).collect()}
    assert got["-06:00"] - got["UTC"] == 21600 and got["UTC"] - got["+05:30"] == 19800
