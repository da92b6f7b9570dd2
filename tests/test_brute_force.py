"""Queries without a SQL statement, checked against plain-Python versions."""

import json
import math
import os

import numpy as np
import pandas as pd

from daybook.plans import contributions, football, health, listening, taste, traffic
from daybook.operators import documents as D, features as FT
from daybook.operators.payloads import TRAFFIC_BREAKDOWNS
from daybook.tables import read_table
from tests.compare import duck


def _tables(data_root, folder="sf0.01"):
    return os.path.join(data_root, folder)


def test_daily_steps_percentiles_are_close_ranks(spark, data_root):
    tables = _tables(data_root)
    got = health.daily_steps_percentiles(spark, tables).toPandas().set_index("user_id")
    daily = duck(tables, health.STEPS_BY_DAY_SQL)
    for user, grp in daily.groupby("user_id"):
        values = np.sort(grp.steps.to_numpy())
        n = len(values)
        row = got.loc[user]
        assert row.days == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            ranks = np.nonzero(values == row[col])[0] + 1
            assert len(ranks), f"{col} is not an actual daily total"
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_batch_keys_cover_missing_uris_once(spark, data_root):
    tables = _tables(data_root)
    batches = listening.batch_keys(spark, tables).collect()
    missing = set(duck(tables, listening.URIS_WITHOUT_FEATURES_SQL).uri)
    keys = [k for b in batches for k in b["keys"]]
    assert sorted(keys) == sorted(missing)
    assert len(batches) == math.ceil(len(missing) / 100)
    assert sorted(b.batch_no for b in batches) == list(range(len(batches)))
    assert all(0 < len(b["keys"]) <= 100 and list(b["keys"]) == sorted(b["keys"]) for b in batches)


def test_traffic_breakdowns_match_python(spark, data_root):
    tables = _tables(data_root, "odd")
    got = sorted(tuple(r) for r in traffic.flatten_traffic_breakdowns(spark, tables).collect())
    payloads = read_table(spark, tables, "landed_payloads").filter("source = 'traffic_daily'").collect()
    want = []
    for p in payloads:
        if p.http_status != 200 or p.body is None:
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        accounts = ((doc.get("data") or {}).get("viewer") or {}).get("accounts") or []
        if not accounts:
            continue
        for g in accounts[0].get("httpRequests1dGroups") or []:
            day = pd.Timestamp(g["dimensions"]["date"]).date()
            sums = g.get("sum") or {}
            for dim, arr, key, req in TRAFFIC_BREAKDOWNS:
                for pos, e in enumerate(sums.get(arr) or []):
                    k = e.get(key)
                    want.append((p.payload_id, p.account, day, dim, pos, None if k is None else str(k),
                                 e.get(req), e.get("bytes"), e.get("threats")))
    assert got == sorted(want)


def test_known_value_scan_matches_python(spark, data_root):
    # Settings lines made up for the test from document text; not real secrets.
    tables = _tables(data_root)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    sample = docs.orderBy("doc_id").limit(5).collect()
    values = []
    for r in sample:
        words = (r.text or "").split()
        if len(words) > 6:
            values.append(" ".join(words[2:5]))
    lines = [f'VALUE_{i}="{v}"' for i, v in enumerate(values)] + ["EMPTY=''"]
    settings = D.settings_values(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = sorted(tuple(r) for r in D.known_value_scan(docs, settings).collect())
    want = set()
    for r in docs.collect():
        for no, line in enumerate((r.text or "").split("\n")):
            for i, v in enumerate(values):
                if v in line:
                    want.add((r.doc_id, no, f"VALUE_{i}"))
    assert got == sorted(want)


def test_cluster_profiles_match_pandas(spark, data_root):
    tables = _tables(data_root)
    scaled = taste.standardize_features(spark, tables)
    model = FT.fit_kmeans(scaled, listening.MOOD_FEATURES, 4, 42)
    pdf = scaled.withColumn("cluster", model.label()).toPandas()
    got = FT.profiles(spark.createDataFrame(pdf), listening.MOOD_FEATURES).toPandas().set_index("cluster")
    for c, grp in pdf.groupby("cluster"):
        means = grp[listening.MOOD_FEATURES].mean()
        assert got.loc[c, "n"] == len(grp)
        assert np.allclose(got.loc[c, listening.MOOD_FEATURES].astype(float), means)
        assert got.loc[c, "top_feature"] == listening.MOOD_FEATURES[int(np.argmax(means.to_numpy()))]


def test_match_summary_matches_pandas(spark, data_root):
    tables = _tables(data_root)
    log = football.match_log(spark, tables).toPandas()
    got = football.actual_vs_expected(spark, tables).toPandas().set_index("page_id")
    assert set(got.index) == set(log.page_id)
    for pid, grp in log.groupby("page_id"):
        row = got.loc[pid]
        for col in ("goals", "assists", "xg", "npxg", "xag"):
            want = grp[col].sum(min_count=1)
            assert (pd.isna(want) and pd.isna(row[col])) or np.isclose(row[col], want)
        assert np.isclose(row.avg_goals, grp.goals.mean())
        gn = grp.goals.sum(min_count=1) > grp.npxg.sum(min_count=1)
        assert bool(row.goals_above_npxg) == bool(gn)


def test_match_log_rows_come_from_table_cells(spark, data_root):
    tables = _tables(data_root)
    cells = football.html_table_rows(spark, tables).toPandas()
    comp = cells[cells.column == "Competition"]
    want = set(map(tuple, comp[comp.value == "Premier League"][["page_id", "row_no"]].to_numpy()))
    got = set(map(tuple, football.match_log(spark, tables).select("page_id", "row_no").toPandas().to_numpy()))
    assert got == want


def test_lookback_ranges(spark, data_root):
    tables = _tables(data_root)
    got = {(r.source, r.account): (r.start_date, r.end_date, r.valid)
           for r in contributions.lookback_range(spark, tables).collect()}
    cal = duck(tables, contributions.CALENDAR_LOAD_SQL).groupby("account").date.max()
    tra = duck(tables, traffic.TRAFFIC_LOAD_SQL).groupby("account").date.max()
    assert len(got) == len(cal) + len(tra)
    for src, last, days in (("contributions", cal, 30), ("traffic", tra, 1)):
        for account, d in last.items():
            start = (pd.Timestamp(d) - pd.Timedelta(days=days)).date()
            s, e, v = got[(src, account)]
            assert s == start and str(e) == "2025-01-01" and v == (start <= e)
