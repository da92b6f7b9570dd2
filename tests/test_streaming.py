"""Streams, stopped and restarted, end equal to their batch forms."""

import os

from pyspark.sql import functions as F

from daybook.operators.incremental import load_daily, merge_loads, read_daily, write_batch_once, write_load
from daybook.plans import activity, contributions, traffic
from daybook.streaming import loads as S
from daybook.tables import read_table
from tests.compare import assert_same_rows, duck


def _split(df, folder, parts, col):
    """Write a table as several files, one per part, to land in separate triggers."""
    bounds = df.approxQuantile(col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(col) <= edges[i + 1])
        path = f"{folder}/part{i}"
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, paths, landing):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


def test_event_stream_restarts_without_loss_or_repeats(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    events = read_table(spark, tables, "app_events")
    parts = _split(events, f"{scratch}/parts", 3, "id")
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    _land(spark, parts[:2], landing)
    schema = events.schema
    S.stream_append_events(spark.readStream.schema(schema).parquet(landing), target, ckpt).awaitTermination()
    _land(spark, parts[2:], landing)
    _land(spark, parts[:1], landing)      # a re-copied file repeats events
    S.stream_append_events(spark.readStream.schema(schema).parquet(landing), target, ckpt).awaitTermination()
    got = spark.read.parquet(target).select(*activity.APP_EVENT_COLUMNS)
    assert_same_rows(got, duck(tables, activity.DISTINCT_EVENTS_SQL))


def test_daily_refresh_streams_match_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    payloads = read_table(spark, tables, "landed_payloads")
    parts = _split(payloads, f"{scratch}/parts", 3, "payload_id")
    landing = f"{scratch}/landing"
    # Land the newest payloads first: the latest fetch must still win.
    _land(spark, parts[2:], landing)
    schema = payloads.schema
    runs = [(traffic.traffic_batch, f"{scratch}/tt", f"{scratch}/tc"),
            (contributions.calendar_batch, f"{scratch}/ct", f"{scratch}/cc")]
    for to_rows, target, ckpt in runs:
        S.stream_refresh_daily(spark.readStream.schema(schema).parquet(landing), target, ckpt,
                               to_rows).awaitTermination()
    _land(spark, parts[:2], landing)
    for to_rows, target, ckpt in runs:
        S.stream_refresh_daily(spark.readStream.schema(schema).parquet(landing), target, ckpt,
                               to_rows).awaitTermination()
    assert_same_rows(read_daily(spark, f"{scratch}/tt", traffic.DAILY_KEYS, traffic.LATEST_FIRST).select(*traffic.DAILY_COLUMNS),
                     duck(tables, traffic.TRAFFIC_LOAD_SQL))
    assert_same_rows(read_daily(spark, f"{scratch}/ct", contributions.DAILY_KEYS, contributions.LATEST_FIRST).select(*contributions.CALENDAR_COLUMNS),
                     duck(tables, contributions.CALENDAR_LOAD_SQL))


def test_play_counts_stream_updates_late_days(spark, data_root, scratch):
    from daybook.plans import streams
    tables = os.path.join(data_root, "odd")
    plays = read_table(spark, tables, "plays")
    parts = _split(plays, f"{scratch}/parts", 2, "ms_played")   # both parts span all days
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    for p in parts:
        _land(spark, [p], landing)
        S.stream_daily_plays(spark.readStream.schema(plays.schema).parquet(landing), target,
                             ckpt).awaitTermination()
    got = S.read_totals(spark, target).select("user_id", "date", "plays", (F.col("ms") / 60000.0).alias("minutes"))
    assert_same_rows(got, duck(tables, streams.DAILY_PLAYS_SQL))


def test_daily_totals_replay_adds_nothing(spark, scratch):
    import datetime as dt
    partial = spark.createDataFrame([(1, dt.date(2024, 1, 1), 2, 100)], "user_id long, date date, plays long, ms long")
    later = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1, 50), (2, dt.date(2024, 1, 2), 1, 10)],
                                  "user_id long, date date, plays long, ms long")
    write_load(partial, f"{scratch}/t", 0)
    write_load(later, f"{scratch}/t", 1)
    write_load(later, f"{scratch}/t", 1)     # replay of batch 1
    totals = lambda: sorted((r.user_id, r.plays, r.ms) for r in S.read_totals(spark, f"{scratch}/t").collect())
    assert totals() == [(1, 3, 150), (2, 1, 10)]
    merge_loads(spark, f"{scratch}/t", S.read_totals(spark, f"{scratch}/t"))
    assert totals() == [(1, 3, 150), (2, 1, 10)]
    write_load(later, f"{scratch}/t", 1)    # replay after the merge
    write_load(later, f"{scratch}/t", 2)
    assert totals() == [(1, 4, 200), (2, 2, 20)]


def test_batch_loads_streams_and_merges_share_a_table(spark, scratch):
    """Invented fetches: each writer brings an account of its own and revises one that all of them report."""
    import datetime as dt
    day, columns = dt.date(2024, 5, 1), "account string, date date, requests long, fetched_at long, payload_id long"
    keys, order, table = ["account", "date"], ["fetched_at", "payload_id"], f"{scratch}/daily"
    fetch = lambda account, n: spark.createDataFrame([(account, day, n, n, n), ("shared", day, n, n, n)], columns)
    expected = {}

    def stored():
        return {x.account: x.requests for x in read_daily(spark, table, keys, order).collect()}

    def stream(name, n):
        fetch(f"{name}-{n}", n).write.mode("append").parquet(f"{scratch}/{name}")
        S.stream_refresh_daily(spark.readStream.schema(columns).parquet(f"{scratch}/{name}"), table, f"{scratch}/{name}-checkpoint",
                               lambda rows: rows).awaitTermination()
        expected.update({f"{name}-{n}": n, "shared": n})
        assert stored() == expected

    def batch(n):
        load_daily(spark, fetch(f"batch-{n}", n), table, keys, order, "account")
        expected.update({f"batch-{n}": n, "shared": n})
        assert stored() == expected

    def merge():
        merge_loads(spark, table, read_daily(spark, table, keys, order))
        assert stored() == expected

    batch(1)
    stream("one", 2)
    batch(3)
    merge()
    stream("one", 4)
    stream("two", 5)
    before = read_daily(spark, table, keys, order)
    batch(6)
    merge_loads(spark, table, before)     # a load that finished after the rows were read stays
    assert stored() == expected
    merge()
    merge()
    stream("two", 7)


def test_a_batch_of_a_stream_is_stored_once(spark, scratch):
    rows = spark.sql("select 1 as user_id, date'2024-01-01' as date, 2L as plays, 100L as ms")
    assert write_batch_once(rows, scratch, "a", 0) == 1
    assert write_batch_once(rows, scratch, "a", 0) == 0
    merge_loads(spark, scratch, S.read_totals(spark, scratch))
    assert write_batch_once(rows, scratch, "a", 0) == 0
    assert write_batch_once(rows, scratch, "b", 0) == 1
    assert [x.plays for x in S.read_totals(spark, scratch).collect()] == [4]


def test_a_new_checkpoint_keeps_copied_events(spark, scratch):
    events = lambda low, high: spark.range(low, high).selectExpr("id", "id % 2 as device_id")
    for name, low, high in (("one", 0, 6), ("two", 4, 12)):
        events(low, high).write.parquet(f"{scratch}/{name}")
        source = spark.readStream.schema("id long, device_id long").parquet(f"{scratch}/{name}")
        S.stream_append_events(source, f"{scratch}/target", f"{scratch}/{name}-checkpoint").awaitTermination()
    assert sorted(x.id for x in spark.read.parquet(f"{scratch}/target").collect()) == list(range(12))
