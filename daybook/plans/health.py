"""Health samples: daily series, rolling means, reference lines and bands.

Samples carry their value as text; a value counts only when it is a finite
decimal number. Everything is rolled up to one row per user and day before
any window runs, so a window partition holds one user's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.functions import number_text_problem, parse_number, utc_date
from daybook.operators.windows import (
    capped_activity, rolling_row_mean, trailing_mean, trailing_period,
)
from daybook.operators.intervals import covered_time, overlaps
from daybook.operators.incremental import load_daily, read_latest_days
from daybook.sources.sinks import write_quarantine
from daybook.session import run_folder
from daybook.tables import read_table

DEFAULT_AS_OF = "2025-01-01"

# Dashboard bands, half-open [lo, hi): daily steps and resting heart rate.
STEP_BANDS = ((0, 5000, "Lame"), (5000, 10000, "Good"), (10000, 20000, "Great"))
HEART_RATE_BANDS = ((50, 57, "Great"), (57, 65, "Good"), (65, 100, "Bad"))

SAMPLE_COLUMNS = ["user_id", "metric", "source_name", "unit", "startdate", "enddate",
                  "creationdate", "value"]


USER = ("user_id",)


def steps_by_day(samples: DataFrame, by=USER) -> DataFrame:
    """Sum of step counts per entity and date; unusable values are skipped."""
    v = parse_number("value", "decimal(38,6)")
    return (samples.filter(F.col("metric") == "step_count")
            .select(*by, utc_date("startdate").alias("date"), v.alias("v"))
            .filter(F.col("v").isNotNull())
            .groupBy(*by, "date")
            .agg(F.sum("v").cast("bigint").alias("steps")))


def active_minutes_by_day(samples: DataFrame, by=USER) -> DataFrame:
    """Exercise minutes per entity and date as a row count (one row per active minute)."""
    return (samples.filter(F.col("metric") == "exercise_minutes")
            .groupBy(*by, utc_date("startdate").alias("date"))
            .agg(F.count(F.lit(1)).alias("mins_active")))


def mean_by_day(samples: DataFrame, metrics=("resting_heart_rate", "hrv_sdnn"), by=USER) -> DataFrame:
    """Mean of usable values per entity, metric and date."""
    v = parse_number("value", "double")
    return (samples.filter(F.col("metric").isin(list(metrics)))
            .select(*by, "metric", utc_date("startdate").alias("date"), v.alias("v"))
            .filter(F.col("v").isNotNull())
            .groupBy(*by, "metric", "date")
            .agg(F.avg("v").alias("value")))


def rolling_history(daily_mean: DataFrame, as_of=DEFAULT_AS_OF, rows: int = 7,
                    metric: str = "resting_heart_rate", by=USER) -> DataFrame:
    """Row-frame mean over all history, cut to the last 90 days afterwards."""
    series = daily_mean.filter(F.col("metric") == metric).select(*by, "date", "value")
    rolled = rolling_row_mean(series, list(by), "date", "value", "avg_", rows)
    return trailing_period(rolled, "date", "90 days", as_of).select(*by, "date", "avg_")


def rolling_recent(daily_steps: DataFrame, as_of=DEFAULT_AS_OF, rows: int = 7, by=USER) -> DataFrame:
    """Cut to the last 90 days first, then the row-frame mean of steps."""
    recent = trailing_period(daily_steps, "date", "90 days", as_of)
    return (rolling_row_mean(recent, list(by), "date", "steps", "rolling_weekly_avg", rows)
            .select(*by, "date", "rolling_weekly_avg"))


def reference_lines(daily_steps: DataFrame, rolling_hr: DataFrame, as_of=DEFAULT_AS_OF, by=USER) -> DataFrame:
    """Per entity: six-month mean of raw daily steps and mean of the rolling heart rate."""
    steps = trailing_mean(daily_steps, "steps", "6 months", as_of, by, out="avg_steps_6m")
    hr = rolling_hr.groupBy(*by).agg(F.avg("avg_").alias("avg_hr"))
    if not by:
        # Two one-row aggregates side by side.
        return steps.withColumn("avg_hr", hr.select("avg_hr").scalar())
    return steps.join(hr, list(by), "full")


def band_label(value, bands) -> F.Column:
    expr = None
    for lo, hi, label in bands:
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def banded_metrics(rolling_steps: DataFrame, rolling_hr: DataFrame) -> DataFrame:
    """Label rolling steps and rolling heart rate with the dashboard bands."""
    steps = rolling_steps.select("user_id", F.lit("steps").alias("metric"), "date",
                                 F.col("rolling_weekly_avg").alias("value"))
    hr = rolling_hr.select("user_id", F.lit("resting_heart_rate").alias("metric"), "date",
                           F.col("avg_").alias("value"))
    steps = steps.withColumn("band", band_label(F.col("value"), STEP_BANDS))
    hr = hr.withColumn("band", band_label(F.col("value"), HEART_RATE_BANDS))
    return steps.unionByName(hr)


def daily_values(samples: DataFrame) -> DataFrame:
    """One (user_id, metric, date, value) row per series and day with samples, from one pass over them.

    ``value`` is null on a day without a usable sample.
    """
    metric = F.col("metric")
    steps = F.sum(F.when(metric == "step_count", parse_number("value", "decimal(38,6)")))
    return (samples.filter(metric.isin("step_count", "exercise_minutes", "resting_heart_rate", "hrv_sdnn"))
            .groupBy("user_id", "metric", utc_date("startdate").alias("date"))
            .agg(steps.cast("bigint").cast("double").alias("_steps"), F.count(F.lit(1)).cast("double").alias("_rows"),
                 F.avg(parse_number("value", "double")).alias("_mean"))
            .select("user_id", "metric", "date", F.when(metric == "step_count", F.col("_steps"))
                    .when(metric == "exercise_minutes", F.col("_rows")).otherwise(F.col("_mean")).alias("value")))


def daily_rollup(samples: DataFrame) -> DataFrame:
    """All four health series as one (user_id, metric, date, value) table."""
    return daily_values(samples).filter("value is not null")


def sample_problems(samples: DataFrame) -> DataFrame:
    """Every stored sample whose value is not a usable number, with the reason."""
    return (samples.select(*SAMPLE_COLUMNS, number_text_problem("value").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def reconciled_steps(samples: DataFrame, first: str = "Watch") -> DataFrame:
    """Daily steps per user in which a walk recorded by two sources counts once.

    Samples of the source ``first`` count in full. Others have their steps spread evenly over
    their time and count for the share that ``first`` doesn't cover; one without length counts
    unless it lies in covered time. ``removed`` is what doesn't count. Days are those of the start.
    """
    start, value = F.unix_micros("startdate"), parse_number("value", "decimal(38,6)")
    rows = (samples.select(*SAMPLE_COLUMNS).where(F.col("metric") == "step_count").distinct()
            .select("user_id", utc_date("startdate").alias("date"), (F.col("source_name") == first).alias("first"),
                    start.alias("start"), F.unix_micros("enddate").alias("end"), value.cast("double").alias("value"))
            .where("value is not null"))
    covered = covered_time(rows.where("first"), ["user_id"])
    # A sample without length stands for its first microsecond.
    others = rows.where("not first").withColumn("end", F.greatest("end", F.col("start") + 1))
    others = others.withColumn("length", F.col("end") - F.col("start"))
    shared = overlaps(others, covered, ["user_id"])
    removed = shared.select("user_id", "date", F.lit(0.0).alias("value"),
                            (F.col("value") * F.col("overlap") / F.col("length")).alias("removed"))
    return (rows.select("user_id", "date", "value", F.lit(0.0).alias("removed")).unionByName(removed)
            .groupBy("user_id", "date").agg(F.sum("value").alias("all"), F.sum("removed").alias("removed"))
            .select("user_id", "date", (F.col("all") - F.col("removed")).alias("steps"), "removed"))


def weekly_summary(daily: DataFrame) -> DataFrame:
    """Per user and week (starting Monday): step total, mean of the daily
    resting heart rate, active minutes and the number of days with steps,
    from the (user_id, metric, date, value) daily table."""
    metric = F.col("metric")
    return (daily.groupBy("user_id", F.date_trunc("week", "date").cast("date").alias("week_start"))
            .agg(F.sum(F.when(metric == "step_count", F.col("value"))).alias("steps"),
                 F.avg(F.when(metric == "resting_heart_rate", F.col("value"))).alias("resting_hr"),
                 F.sum(F.when(metric == "exercise_minutes", F.col("value"))).alias("active_minutes"),
                 F.count(F.when(metric == "step_count", F.lit(1))).alias("days_with_steps")))


# Jobs over a folder of tables -------------------------------------------

def _samples(spark, tables):
    return read_table(spark, tables, "health_samples")


def daily_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Daily step totals per user."""
    return steps_by_day(_samples(spark, tables))


def daily_active_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Active exercise minutes per user and day."""
    return active_minutes_by_day(_samples(spark, tables))


def daily_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean resting heart rate and heart-rate variability per user."""
    return mean_by_day(_samples(spark, tables))


def rolling_mean_history(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-row mean of daily resting heart rate over all history, last 90 days shown."""
    return rolling_history(daily_mean(spark, tables))


def rolling_mean_recent(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-row mean of daily steps within the last 90 days."""
    return rolling_recent(daily_steps(spark, tables))


def health_reference_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Six-month step mean and recent rolling heart-rate mean per user."""
    return reference_lines(daily_steps(spark, tables), rolling_mean_history(spark, tables))


def capped_exercise(spark: SparkSession, tables: str) -> DataFrame:
    """Days with more than 10 active minutes, capped at 150."""
    return capped_activity(daily_active_minutes(spark, tables), "mins_active", 10, 150)


def metric_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Rolling steps and heart rate labelled with the dashboard bands."""
    return banded_metrics(rolling_mean_recent(spark, tables), rolling_mean_history(spark, tables))


def daily_steps_percentiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each user's daily step totals."""
    q = F.percentile_approx("steps", [0.5, 0.9], accuracy)
    return (daily_steps(spark, tables).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("user_id", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def step_source_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Daily steps per user without counting a walk twice when phone and watch recorded it."""
    return reconciled_steps(_samples(spark, tables))


def weekly_health_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row per user and week with steps, resting heart rate and active minutes."""
    return weekly_summary(daily_rollup(_samples(spark, tables)))


def health_daily_rollup(spark: SparkSession, tables: str, target: str | None = None,
                        grain: str = "month") -> DataFrame:
    """Write the four daily series and read the table back.

    Each run replaces all rows of the days it has samples for; other days stay.
    The table is partitioned by the month of ``date`` (``grain='day'``: by day).
    """
    target = target or run_folder(spark, "health_daily")
    load_daily(spark, daily_values(_samples(spark, tables)), target, [], [], "user_id", mode="append", grain=grain)
    return read_latest_days(spark, target).filter("value is not null").select("user_id", "metric", "date", "value")


def health_sample_validation(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write samples with unusable values to a quarantine table and read it back.

    Good and bad rows are counted on the same pass that writes the bad ones.
    """
    target = target or run_folder(spark, "health_quarantine")
    samples = _samples(spark, tables).select(*SAMPLE_COLUMNS,
                                             number_text_problem("value").alias("reason"))
    write_quarantine(samples, F.col("reason").isNotNull(), target)
    return spark.read.parquet(target)


# DuckDB statements over the raw tables, used to test the jobs above.

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIMMED = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"
_USABLE = f"regexp_matches({_TRIMMED}, '{_NUM}')"
_DAY = "CAST((startdate AT TIME ZONE 'UTC') AS DATE)"

STEPS_BY_DAY_SQL = f"""
SELECT user_id, {_DAY} AS date, CAST(SUM(CAST({_TRIMMED} AS DECIMAL(38,6))) AS BIGINT) AS steps
FROM health_samples WHERE metric = 'step_count' AND {_USABLE}
GROUP BY 1, 2
"""

ACTIVE_MINUTES_BY_DAY_SQL = f"""
SELECT user_id, {_DAY} AS date, COUNT(*) AS mins_active
FROM health_samples WHERE metric = 'exercise_minutes' GROUP BY 1, 2
"""

MEAN_BY_DAY_SQL = f"""
SELECT user_id, metric, {_DAY} AS date, AVG(CAST({_TRIMMED} AS DOUBLE)) AS value
FROM health_samples
WHERE metric IN ('resting_heart_rate', 'hrv_sdnn') AND {_USABLE}
GROUP BY 1, 2, 3
"""

ROLLING_HISTORY_SQL = f"""
SELECT user_id, date, avg_ FROM (
  SELECT user_id, date,
         AVG(value) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_
  FROM ({MEAN_BY_DAY_SQL}) m WHERE metric = 'resting_heart_rate'
) WHERE date > DATE '2025-01-01' - INTERVAL 90 DAY
"""

ROLLING_RECENT_SQL = f"""
SELECT user_id, date,
       AVG(steps) OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_weekly_avg
FROM ({STEPS_BY_DAY_SQL}) s WHERE date > DATE '2025-01-01' - INTERVAL 90 DAY
"""

REFERENCE_LINES_SQL = f"""
WITH s AS (
  SELECT user_id, AVG(steps) FILTER (WHERE date > DATE '2025-01-01' - INTERVAL 6 MONTH) AS avg_steps_6m
  FROM ({STEPS_BY_DAY_SQL}) x GROUP BY user_id),
h AS (SELECT user_id, AVG(avg_) AS avg_hr FROM ({ROLLING_HISTORY_SQL}) y GROUP BY user_id)
SELECT COALESCE(s.user_id, h.user_id) AS user_id, avg_steps_6m, avg_hr
FROM s FULL OUTER JOIN h ON s.user_id = h.user_id
"""

CAPPED_EXERCISE_SQL = f"""
SELECT user_id, date, LEAST(mins_active, 150) AS mins_active
FROM ({ACTIVE_MINUTES_BY_DAY_SQL}) m WHERE mins_active > 10
"""

METRIC_BANDS_SQL = f"""
SELECT user_id, 'steps' AS metric, date, rolling_weekly_avg AS value,
  CASE WHEN rolling_weekly_avg >= 0 AND rolling_weekly_avg < 5000 THEN 'Lame'
       WHEN rolling_weekly_avg >= 5000 AND rolling_weekly_avg < 10000 THEN 'Good'
       WHEN rolling_weekly_avg >= 10000 AND rolling_weekly_avg < 20000 THEN 'Great' END AS band
FROM ({ROLLING_RECENT_SQL}) r
UNION ALL
SELECT user_id, 'resting_heart_rate', date, avg_,
  CASE WHEN avg_ >= 50 AND avg_ < 57 THEN 'Great'
       WHEN avg_ >= 57 AND avg_ < 65 THEN 'Good'
       WHEN avg_ >= 65 AND avg_ < 100 THEN 'Bad' END
FROM ({ROLLING_HISTORY_SQL}) h
"""

DAILY_ROLLUP_SQL = f"""
SELECT user_id, 'step_count' AS metric, date, CAST(steps AS DOUBLE) AS value FROM ({STEPS_BY_DAY_SQL}) a
UNION ALL SELECT user_id, 'exercise_minutes', date, CAST(mins_active AS DOUBLE) FROM ({ACTIVE_MINUTES_BY_DAY_SQL}) b
UNION ALL SELECT user_id, metric, date, value FROM ({MEAN_BY_DAY_SQL}) c
"""

SAMPLE_PROBLEMS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null'
                 WHEN {_TRIMMED} = '' THEN 'empty'
                 WHEN NOT {_USABLE} THEN 'not_numeric' END AS reason
  FROM health_samples) WHERE reason IS NOT NULL
"""

WEEKLY_SUMMARY_SQL = f"""
SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
  SUM(value) FILTER (WHERE metric = 'step_count') AS steps,
  AVG(value) FILTER (WHERE metric = 'resting_heart_rate') AS resting_hr,
  SUM(value) FILTER (WHERE metric = 'exercise_minutes') AS active_minutes,
  COUNT(*) FILTER (WHERE metric = 'step_count') AS days_with_steps
FROM ({DAILY_ROLLUP_SQL}) d GROUP BY 1, 2
"""

RECONCILED_STEPS_SQL = f"""
WITH x AS (SELECT DISTINCT * FROM health_samples WHERE metric = 'step_count' AND {_USABLE}),
r AS (SELECT row_number() OVER () AS n, user_id, source_name = 'Watch' AS watch, epoch_us(startdate) AS s, epoch_us(enddate) AS e,
             CAST(startdate AT TIME ZONE 'UTC' AS DATE) AS date, CAST({_TRIMMED} AS DOUBLE) AS v FROM x),
w AS (SELECT DISTINCT user_id, s, e FROM r WHERE watch AND e > s),
o AS (SELECT *, greatest(e, s + 1) AS f FROM r WHERE NOT watch),
-- Each stretch between two bounds inside a sample is covered by a watch or not.
b AS (SELECT n, s AS t FROM o UNION SELECT n, f FROM o
      UNION SELECT n, unnest([greatest(w.s, o.s), least(w.e, o.f)]) FROM o JOIN w ON o.user_id = w.user_id AND w.s < o.f AND w.e > o.s),
p AS (SELECT n, t, lead(t) OVER (PARTITION BY n ORDER BY t) AS u FROM b),
c AS (SELECT p.n, SUM(u - t) AS covered FROM p JOIN o USING (n)
      WHERE u IS NOT NULL AND EXISTS (SELECT 1 FROM w WHERE w.user_id = o.user_id AND w.s <= t AND w.e >= u) GROUP BY p.n)
SELECT user_id, date, SUM(v * (1 - coalesce(covered / (greatest(e, s + 1) - s), 0))) AS steps,
       SUM(v * coalesce(covered / (greatest(e, s + 1) - s), 0)) AS removed
FROM r LEFT JOIN c USING (n) GROUP BY 1, 2
"""
