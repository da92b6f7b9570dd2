"""One dashboard row per user across activity, health and contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.plans import activity, contributions, health


def summary(pace: DataFrame, lines: DataFrame, heat: DataFrame) -> DataFrame:
    days = heat.groupBy("user_id").agg(F.count(F.lit(1)).alias("contribution_days"))
    out = pace.join(lines, "user_id", "full").join(days, "user_id", "full")
    return out.select("user_id", "total_hours", "previous_year", "daily_need", "avg_steps_6m", "avg_hr",
                      F.coalesce("contribution_days", F.lit(0)).alias("contribution_days"))


def user_dashboard_summary(spark: SparkSession, tables: str) -> DataFrame:
    """App hours, steps, heart rate and contribution days per user."""
    return summary(activity.hours_pace(spark, tables), health.health_reference_lines(spark, tables),
                   contributions.capped_contributions(spark, tables))


DASHBOARD_SUMMARY_SQL = f"""
WITH p AS ({activity.HOURS_PACE_SQL}), h AS ({health.REFERENCE_LINES_SQL}),
c AS (SELECT user_id, COUNT(*) AS n FROM ({contributions.HEAT_MAP_DAYS_SQL}) x GROUP BY 1),
u AS (SELECT user_id FROM p UNION SELECT user_id FROM h UNION SELECT user_id FROM c)
SELECT u.user_id, p.total_hours, p.previous_year, p.daily_need, h.avg_steps_6m, h.avg_hr,
       COALESCE(c.n, 0) AS contribution_days
FROM u LEFT JOIN p USING (user_id) LEFT JOIN h USING (user_id) LEFT JOIN c USING (user_id)
"""
