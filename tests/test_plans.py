"""Physical plans: filters reach the scan, columns are pruned, native jobs run
no Python, and top-n per group is limited before the shuffle."""

import os

import pytest

from daybook.plans import activity, contributions, health, listening, spending, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = plan_of(activity.daily_app_hours(spark, tables))
    assert "PushedFilters: [IsNotNull(timestamp), In(bucket_id" in plan
    plan = plan_of(health.daily_steps(spark, tables))
    assert "EqualTo(metric,step_count)" in plan
    assert "ReadSchema: struct<user_id:bigint,metric:string,startdate:timestamp,value:string>" in plan
    plan = plan_of(traffic.flatten_traffic(spark, tables))
    assert "EqualTo(source,traffic_daily)" in plan and "EqualTo(http_status,20" in plan


NATIVE = [activity.daily_app_hours, activity.latest_device_events, activity.app_sessions,
          health.rolling_mean_history, health.metric_bands, listening.monthly_top_track,
          listening.frequent_not_saved, listening.user_taste_profile, listening.plays_per_period,
          contributions.merge_daily_counts, traffic.flatten_traffic_breakdowns,
          spending.spend_by_month_category]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_run_no_python(spark, tables, job):
    plan = plan_of(job(spark, tables))
    for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_top_n_is_limited_before_the_shuffle(spark, tables):
    for job in (listening.latest_plays, activity.latest_device_events, listening.monthly_top_track):
        plan = plan_of(job(spark, tables))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_aggregate_before_the_shuffle(spark, tables):
    plan = plan_of(listening.user_taste_profile(spark, tables))
    assert "partial_count(1)" in plan
    plan = plan_of(listening.missing_keys(spark, tables))
    first_join = plan.index("Join")
    assert plan.index("HashAggregate(keys=[uri") < first_join or "LeftOuter" in plan


def test_play_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(listening.monthly_top_track(spark, tables))
    assert "ReadSchema: struct<ts:timestamp,user_id:bigint,track_name:string>" in plan
    plan = plan_of(listening.missing_keys(spark, tables))
    assert "ReadSchema: struct<track_uri:string>" in plan
