"""The command-line runner finds every job and runs one."""

import os

from daybook import cli


def test_discovers_jobs_by_signature():
    jobs = cli.discover_jobs()
    assert {"daily_app_hours", "monthly_top_track", "traffic_daily_load", "listening_clusters"} <= set(jobs)
    assert "app_hours_by_day" not in jobs          # takes a DataFrame, not (spark, tables)


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    assert cli.main(["run", "daily_steps", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["user_id", "date", "steps"]
