"""Loads survive reruns, split runs and replays after a stop."""

import datetime as dt
import os

from pyspark.sql import functions as F

from daybook.operators.incremental import load_above_marks, load_daily, read_daily
from daybook.plans import activity
from daybook.tables import read_table
from tests.compare import assert_same_rows, duck

UTC = dt.timezone.utc


def test_text_keys_compare_as_numbers(spark, scratch):
    raw = spark.createDataFrame([(1, "9", "s", None, None, None, None, None),
                                 (1, "10", "s", None, None, None, None, None)],
                                "device_id long, z_pk string, zstreamname string, zvaluestring string, "
                                "zcreationdate string, zenddate string, zlocalcreationdate string, zstartdate string")
    first = raw.filter("z_pk = '9'")
    activity.load_usage_records(spark, first, f"{scratch}/t", f"{scratch}/l")
    activity.load_usage_records(spark, raw, f"{scratch}/t", f"{scratch}/l")
    activity.load_usage_records(spark, raw, f"{scratch}/t", f"{scratch}/l")
    got = sorted(r.z_pk for r in spark.read.parquet(f"{scratch}/t").collect())
    assert got == [9, 10]


def test_split_runs_and_reruns_equal_one_load(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    events = read_table(spark, tables, "app_events")
    target, ledger = f"{scratch}/t", f"{scratch}/l"
    cut = events.agg(F.percentile_approx("id", 0.5)).first()[0]
    activity.load_events(spark, events.filter(F.col("id") <= cut), target, ledger)
    activity.load_events(spark, events, target, ledger)
    activity.load_events(spark, events, target, ledger)
    got = spark.read.parquet(target).select(*activity.APP_EVENT_COLUMNS)
    assert_same_rows(got, duck(tables, activity.DISTINCT_EVENTS_SQL))


def test_replay_after_stop_before_ledger(spark, scratch):
    rows = [(i, 1, 1, 1, dt.datetime(2024, 1, 1, tzinfo=UTC), 1.0, None) for i in range(5)]
    events = spark.createDataFrame(rows, "id long, device_id long, user_id long, bucket_id long, "
                                         "timestamp timestamp, duration double, datastr string")
    target, ledger = f"{scratch}/t", f"{scratch}/l"
    # A stopped run: the batch folder of version 0 was written, the ledger was not.
    events.write.parquet(f"{target}/load_version=0")
    out = load_above_marks(spark, events, target, ledger, "device_id", "id")
    assert out["version"] == 0
    assert spark.read.parquet(target).count() == 5
    ledger_rows = spark.read.parquet(ledger).collect()
    assert [(r.last_row, r.rows_loaded) for r in ledger_rows] == [(4, 5)]


def test_daily_replace_and_append_modes(spark, scratch):
    def batch(rows):
        return spark.createDataFrame(rows, "account string, date date, contributions long, "
                                           "fetched_at timestamp, payload_id long")
    d = dt.date(2024, 5, 1)
    t1 = dt.datetime(2024, 5, 2, tzinfo=UTC)
    t2 = dt.datetime(2024, 5, 3, tzinfo=UTC)
    keys, order = ["account", "date"], ["fetched_at", "payload_id"]
    first = batch([("a", d, 5, t1, 1), ("b", d, 3, t1, 2)])
    second = batch([("a", d, 7, t2, 3)])
    replace, append = f"{scratch}/r", f"{scratch}/a"
    for mode, target in (("replace", replace), ("append", append)):
        load_daily(spark, first, target, keys, order, "account", mode=mode)
        load_daily(spark, second, target, keys, order, "account", mode=mode)
        load_daily(spark, second, target, keys, order, "account", mode=mode) if mode == "replace" else None
    got = sorted((r.account, r.contributions) for r in read_daily(spark, replace, keys, order).collect())
    assert got == [("a", 7), ("b", 3)]
    got = sorted((r.account, r.contributions) for r in read_daily(spark, append).collect())
    assert got == [("a", 5), ("a", 7), ("b", 3)]


def test_daily_rejects_range_starting_after_end(spark, scratch):
    import pytest
    rows = [("a", dt.date(2025, 3, 1), 1, dt.datetime(2025, 3, 1, tzinfo=UTC), 1)]
    df = spark.createDataFrame(rows, "account string, date date, contributions long, fetched_at timestamp, payload_id long")
    load_daily(spark, df, f"{scratch}/t", ["account", "date"], ["fetched_at", "payload_id"], "account")
    with pytest.raises(ValueError):
        load_daily(spark, df, f"{scratch}/t", ["account", "date"], ["fetched_at", "payload_id"], "account",
                   lookback_days=30, as_of="2025-01-01")


def test_daily_rollup_by_day_partitions_and_rerun_replaces(spark, data_root, scratch):
    import glob
    from daybook.plans import health
    tables = os.path.join(data_root, "odd")
    target = f"{scratch}/rollup"
    first = health.health_daily_rollup(spark, tables, target=target, grain="day")
    n = first.count()
    again = health.health_daily_rollup(spark, tables, target=target, grain="day")
    assert again.count() == n
    folders = glob.glob(f"{target}/load=1/*/month_partition=*")
    assert n and len(folders) >= again.select("date").distinct().count()
    assert len(glob.glob(f"{target}/load=1/*/*/*.parquet")) == len(folders)


def test_rollup_replaces_whole_days(spark, scratch):
    from daybook.plans import health
    day = lambda metric, when, value: (1, metric, dt.datetime(2024, 1, when, 12, tzinfo=UTC), value)
    runs = [[day("step_count", 1, "10"), day("hrv_sdnn", 1, "50"), day("step_count", 2, "5"), day("step_count", 3, "7")],
            [day("step_count", 1, "11"), day("step_count", 2, "unknown")]]
    for i, rows in enumerate(runs):
        samples = spark.createDataFrame(rows, "user_id long, metric string, startdate timestamp, value string")
        samples.write.parquet(f"{scratch}/{i}/health_samples.parquet")
        got = health.health_daily_rollup(spark, f"{scratch}/{i}", target=f"{scratch}/t")
    assert sorted((r.metric, r.date.day, r.value) for r in got.collect()) == [("step_count", 1, 11.0), ("step_count", 3, 7.0)]


def test_a_load_that_stopped_half_way_changes_nothing(spark, scratch):
    import pathlib
    batch = lambda value, fetch: spark.createDataFrame([("a", dt.date(2024, 1, 1), value, fetch)],
                                                       "account string, date date, v long, fetch long")
    keys, order = ["account", "date"], ["fetch"]
    value = lambda: [r.v for r in read_daily(spark, scratch, keys, order).collect()]
    load_daily(spark, batch(1, 1), scratch, keys, order, "account")
    load_daily(spark, batch(2, 2), scratch, keys, order, "account")
    [mark] = pathlib.Path(scratch).glob("load=1/*/_SUCCESS")
    mark.unlink()   # as if the second had stopped before its end
    assert value() == [1]
    assert load_daily(spark, batch(3, 2), scratch, keys, order, "account") == 1
    assert value() == [3]


def test_second_load_reads_new_files_only(spark, data_root, scratch):
    tables, (source, target, ledger) = os.path.join(data_root, "odd"), (f"{scratch}/{x}" for x in ("source", "t", "l"))
    events = read_table(spark, tables, "app_events")
    cut = events.agg(F.percentile_approx("id", 0.5)).first()[0]
    load = lambda: activity.load_event_files(spark, source, target, ledger)
    events.filter(F.col("id") <= cut).repartition(3).write.parquet(source)
    assert load()["files"] == 3
    assert load() == {"version": None, "rows": 0, "files": 0}
    events.filter(F.col("id") > cut).coalesce(1).write.mode("append").parquet(source)
    assert load()["files"] == 1
    assert_same_rows(spark.read.parquet(target).select(*activity.APP_EVENT_COLUMNS), duck(tables, activity.DISTINCT_EVENTS_SQL))
