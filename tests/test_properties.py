"""Properties: results do not depend on partitioning, and grouped runs equal
one run per entity."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from daybook.plans import health

UTC = dt.timezone.utc

samples = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 23),
              st.one_of(st.none(), st.sampled_from(["", "--", "NaN", " 12", "7.5", "1e2", "abc"]),
                        st.integers(0, 20000).map(str))),
    min_size=1, max_size=40)


def _frame(spark, rows):
    base = dt.datetime(2024, 11, 1, tzinfo=UTC)
    data = [(u, "step_count", "Phone", "count", base + dt.timedelta(days=d, hours=h),
             base + dt.timedelta(days=d, hours=h), base + dt.timedelta(days=d, hours=h), v)
            for u, d, h, v in rows]
    return spark.createDataFrame(data, "user_id long, metric string, source_name string, unit string, "
                                       "startdate timestamp, enddate timestamp, creationdate timestamp, value string")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples, parts=st.integers(1, 5))
def test_rolling_steps_independent_of_partitioning_and_entities(spark, rows, parts):
    df = _frame(spark, rows)
    whole = {tuple(r) for r in health.rolling_recent(health.steps_by_day(df.repartition(parts))).collect()}
    single = {tuple(r) for r in health.rolling_recent(health.steps_by_day(df.coalesce(1))).collect()}
    assert whole == single
    per_user = set()
    for u in {r[0] for r in rows}:
        sub = df.filter(df.user_id == u)
        per_user |= {tuple(r) for r in health.rolling_recent(health.steps_by_day(sub)).collect()}
    assert whole == per_user


def test_by_entity_and_single_person_forms(spark, data_root):
    import os
    from pyspark.sql import functions as F
    from daybook.plans import activity, listening
    from daybook.tables import read_table
    tables = os.path.join(data_root, "odd")
    samples = read_table(spark, tables, "health_samples")
    per_user = health.steps_by_day(samples)
    one_user = per_user.agg(F.min("user_id")).first()[0]
    alone = health.steps_by_day(samples.filter(F.col("user_id") == one_user), by=())
    assert alone.columns == ["date", "steps"]
    assert sorted(alone.collect()) == sorted(per_user.filter(F.col("user_id") == one_user).drop("user_id").collect())
    lines = health.reference_lines(alone, health.rolling_history(
        health.mean_by_day(samples.filter(F.col("user_id") == one_user), by=()), by=()), by=())
    assert lines.count() == 1
    by_device = activity.app_hours_by_day(read_table(spark, tables, "app_events"), by=("device_id",))
    assert by_device.columns == ["device_id", "date", "hours_coding"]
    plays = read_table(spark, tables, "plays")
    assert listening.top_track_each_month(plays, by=()).columns == ["month", "song", "plays"]


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    import os
    from daybook.plans import activity, contributions, listening
    tables = os.path.join(data_root, "odd")
    jobs = [activity.daily_app_hours, listening.plays_per_period, listening.monthly_top_track,
            contributions.flatten_epoch_map, health.weekly_health_summary]
    results = {}
    try:
        for tz in ("UTC", "Asia/Kolkata", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for job in jobs:
                results.setdefault(job.__name__, []).append(sorted(map(str, job(spark, tables).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, runs in results.items():
        assert all(r == runs[0] for r in runs), name


values = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), max_size=6)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=values, right=values)
def test_not_in_matches_sql_three_valued_logic(spark, left, right):
    from daybook.operators.antijoin import not_in
    l_df = spark.createDataFrame([(v,) for v in left], "k string")
    r_df = spark.createDataFrame([(v,) for v in right], "k string")
    got = sorted((r.k for r in not_in(l_df, r_df, "k", "k").collect()), key=str)

    def passes(v):
        if not right:
            return True
        if v is None or None in right:
            return False
        return v not in right
    assert got == sorted((v for v in left if passes(v)), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 260), size=st.integers(1, 120), shards=st.integers(1, 9))
def test_batch_keys_pack_any_count(spark, n, size, shards):
    import math
    from daybook.operators.enrich import batch_keys
    keys = spark.createDataFrame([(f"k{i}",) for i in range(n)], "k string")
    got = batch_keys(keys, "k", size, shards).collect()
    assert len(got) == math.ceil(n / size)
    assert sorted(r.batch_no for r in got) == list(range(len(got)))
    assert sorted(k for r in got for k in r["keys"]) == sorted(f"k{i}" for i in range(n))
    assert all(len(r["keys"]) == size for r in got if r.batch_no < len(got) - 1)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 3), st.integers(0, 9),
                               st.integers(0, 5)), min_size=1, max_size=12),
       cuts=st.lists(st.integers(0, 12), max_size=2), order=st.permutations(range(3)))
def test_daily_loads_in_any_order_keep_latest_fetch(spark, tmp_path_factory, rows, cuts, order):
    from daybook.operators.incremental import load_daily, read_daily
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(acct, dt.date(2024, 1, 1) + dt.timedelta(days=30 * d), value, base + dt.timedelta(hours=fetch), i)
            for i, (acct, d, value, fetch) in enumerate(rows)]
    bounds = sorted(set([0, len(data)] + [min(c, len(data)) for c in cuts]))
    parts = [data[a:b] for a, b in zip(bounds, bounds[1:])]
    target = str(tmp_path_factory.mktemp("daily"))
    schema = "account string, date date, v long, fetched_at timestamp, payload_id long"
    for i in order:
        if i < len(parts) and parts[i]:
            load_daily(spark, spark.createDataFrame(parts[i], schema), target,
                       ["account", "date"], ["fetched_at", "payload_id"], "account")
    got = sorted((r.account, r.date, r.v) for r in read_daily(spark, target, ["account", "date"], ["fetched_at", "payload_id"]).collect())
    best = {}
    for acct, day, value, fetched, pid in data:
        key = (acct, day)
        if key not in best or (fetched, pid) > best[key][1]:
            best[key] = (value, (fetched, pid))
    assert got == sorted((k[0], k[1], v[0]) for k, v in best.items())
