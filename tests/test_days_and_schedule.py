"""Jobs over whole days, scheduled loads and the points model."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.operators.features import fit_linear
from daybook.operators.incremental import rows_in_range
from daybook.plans import activity, days, football, health, schedule
from daybook.tables import read_table
from tests.compare import assert_same_rows, duck

CASES = [
    (activity.active_app_time, activity.ACTIVE_APP_TIME_SQL),
    (health.step_source_reconciliation, health.RECONCILED_STEPS_SQL),
    (days.daily_metrics_table, days.DAILY_METRICS_SQL),
    (days.coding_soundtrack, days.CODING_SOUNDTRACK_SQL),
    (schedule.load_gaps, schedule.LOAD_GAPS_SQL),
    (schedule.revision_lags, schedule.REVISION_LAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def simulate(rows):
    """The stored table after one scheduled run after the other."""
    stored, runs = {}, {}
    for row in rows:
        runs.setdefault((row.fetched_at, row.payload_id, row.source, row.account), []).append(row)
    for (fetched, payload, source, account), found in sorted(runs.items()):
        dates = [x[2] for x in stored if x[:2] == (source, account)]
        start = max(dates) - dt.timedelta(schedule.LOOKBACK_DAYS[source]) if dates else dt.date.min
        for row in found:
            if start <= row.date <= fetched.date():
                stored[source, account, row.date] = (row.value, payload)
    return sorted((*key, *value) for key, value in stored.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scheduled_loads_equal_run_after_run(spark, data_root, scratch, folder):
    payloads = read_table(spark, os.path.join(data_root, folder), "landed_payloads")
    expected = simulate(schedule.fetched_days(payloads).collect())
    whole = schedule.load_fetched(spark, payloads, f"{scratch}/whole")
    assert sorted(map(tuple, whole.collect())) == expected
    middle = payloads.select(F.median(F.unix_micros("fetched_at"))).first()[0]
    for part in (F.unix_micros("fetched_at") < middle, F.unix_micros("fetched_at") >= middle):
        split = schedule.load_fetched(spark, payloads.where(part), f"{scratch}/split")
    assert sorted(map(tuple, split.collect())) == expected


def test_a_run_leaves_days_outside_its_range(spark):
    day = lambda n: dt.date(2024, 1, n)
    noon = lambda n: dt.datetime(2024, 1, n, 12, tzinfo=dt.timezone.utc)
    # Invented runs of one account with a lookback of one day.
    rows = [(day(1), noon(5), 1), (day(5), noon(5), 1), (day(6), noon(5), 1), (day(3), noon(6), 2), (day(4), noon(6), 2), (day(6), noon(6), 2),
            (day(2), noon(2), 3), (day(9), noon(8), 4)]
    fetched = spark.createDataFrame([("a", "traffic", d, 0, f, p) for d, f, p in rows],
                                    "account string, source string, date date, value long, fetched_at timestamp, payload_id long")
    kept = rows_in_range(fetched, None, schedule.ACCOUNT, schedule.ORDER, F.lit(1)).collect()
    assert sorted((x.payload_id, x.date.day) for x in kept) == [(1, 1), (1, 5), (2, 4), (2, 6), (3, 2)]
    stored = spark.createDataFrame([("a", "traffic", day(20))], "account string, source string, date date")
    assert rows_in_range(fetched, stored, schedule.ACCOUNT, schedule.ORDER, F.lit(1)).count() == 0


def test_correlations_equal_numpy(spark, data_root):
    table = days.day_metrics(spark, os.path.join(data_root, "odd")).cache()
    extra = spark.sql("select -1L as user_id, date_add(date'2024-01-01', cast(id as int)) as date, id as steps, 5L as plays, 0.1D * id as hrv_sdnn from range(40)")
    table = table.unionByName(extra, allowMissingColumns=True)
    found = {(x.user_id, x.metric_a, x.metric_b): (x.days, x.r) for x in days.correlations(table, min_days=5).collect()}
    wide, expected = table.toPandas(), {}
    for user, rows in wide.groupby("user_id"):
        for a, b in combinations(sorted(days.METRICS), 2):
            both = rows[[a, b]].dropna().astype(float)
            if len(both) >= 5:
                moves = (both.max() > both.min()).all()
                expected[user, a, b] = (len(both), np.corrcoef(both[a], both[b])[0, 1] if moves else None)
    assert found.keys() == expected.keys() and found[-1, "plays", "steps"] == (40, None)
    for key, (n, r) in expected.items():
        assert found[key][0] == n and (found[key][1] is None if r is None else abs(found[key][1] - r) < 1e-9)


def test_daily_metrics_rerun_replaces(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    first = days.daily_metrics_table(spark, tables, target=scratch).count()
    assert days.daily_metrics_table(spark, tables, target=scratch).count() == first


def test_points_model_has_the_least_errors(spark, data_root):
    players = read_table(spark, os.path.join(data_root, "sf0.1"), "player_stats")
    found, rows = football.predicted_points(players), players.toPandas()
    names, latest = list(football.POINT_FEATURES), rows.season.max()
    rows["finite"] = np.isfinite(rows[names].astype(float)).all(axis=1)
    train, test = rows[(rows.season < latest) & rows.finite], rows[rows.season == latest].set_index("player_id")
    matrix = np.column_stack([np.ones(len(train)), train[names].astype(float)])
    weights = np.linalg.lstsq(matrix, train.total_points.astype(float), rcond=None)[0]
    predicted = {x.player_id: x.predicted_points for x in found.collect()}
    assert predicted.keys() == set(test.index)
    for player, row in test.iterrows():
        want = weights[0] + weights[1:] @ row[names].astype(float).to_numpy() if row.finite else None
        assert predicted[player] is None if want is None else abs(predicted[player] - want) < 1e-6
    assert {x.predicted_points for x in football.predicted_points(players.where(F.col("season") == latest)).collect()} == {None}


def test_dependent_columns_reach_the_least_error(spark):
    random = np.random.default_rng(0)
    a, b = random.normal(size=(2, 500))
    data = np.column_stack([a, b * 1e6, a * 2 + 3, np.zeros(500), a + b + random.normal(size=500)])
    frame = spark.createDataFrame(data.tolist(), "a double, b double, c double, d double, y double").repartition(7)
    weights = fit_linear(frame, ["a", "b", "c", "d"], "y")
    matrix = np.column_stack([np.ones(500), data[:, :4]])
    best = np.linalg.lstsq(matrix / np.linalg.norm(matrix, axis=0).clip(1e-9), data[:, 4], rcond=None)[0] / np.linalg.norm(matrix, axis=0).clip(1e-9)
    error = lambda w: ((matrix @ w - data[:, 4]) ** 2).sum()
    assert abs(error(np.array(weights)) - error(best)) < 1e-8 * error(best)
    assert fit_linear(frame.limit(0), ["a"], "y") is None
