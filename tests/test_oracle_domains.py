"""Spending, football and places jobs against DuckDB statements."""

import os

import pytest

from daybook.plans import football as FB, places as PL, spending as SP
from tests.compare import assert_same_rows, duck

CASES = [
    (SP.bank_transactions_load, SP.TYPED_TRANSACTIONS_SQL),
    (SP.merchant_monthly_spend, SP.MERCHANT_MONTHS_SQL),
    (SP.category_monthly_spend, SP.CATEGORY_AVERAGES_SQL),
    (SP.overall_monthly_spend, SP.OVERALL_AVERAGE_SQL),
    (SP.spend_by_month_category, SP.MONTH_CATEGORY_TOTALS_SQL),
    (FB.player_value_score, FB.VALUE_SCORES_SQL),
    (FB.top_players_per_position, FB.BEST_PER_POSITION_SQL),
    (PL.place_catalog, PL.CATALOG_SQL),
    (PL.place_markers, PL.MARKERS_SQL),
    (PL.clean_tags_job, PL.PLACE_TAGS_SQL),
    (PL.places_without_tags, PL.WITHOUT_TAGS_SQL),
    (PL.tag_vocabulary, PL.TAG_VOCABULARY_SQL),
    (PL.uncached_place_names, PL.UNCACHED_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_value_scores_order(spark, data_root):
    rows = FB.player_value_score(spark, os.path.join(data_root, "sf0.01")).collect()
    norms = [r.norm for r in rows]
    known = [n for n in norms if n is not None]
    assert known == sorted(known, reverse=True)
    assert all(n is None for n in norms[len(known):])


def test_place_details_cache_one_row_per_place(spark, data_root):
    tables = os.path.join(data_root, "odd")
    cache = PL.place_details_cache(spark, tables)
    assert cache.count() == cache.select("place_id").distinct().count()
    ok = duck(tables, "SELECT COUNT(DISTINCT place_id) AS n FROM place_details WHERE status = 'OK'")
    assert cache.count() == int(ok.n[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_over_month(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(SP.spend_month_over_month(spark, tables), duck(tables, SP.MONTH_OVER_MONTH_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_health_and_contribution_queries(spark, data_root, folder):
    from daybook.plans import contributions as C, health as H
    tables = os.path.join(data_root, folder)
    assert_same_rows(H.weekly_health_summary(spark, tables), duck(tables, H.WEEKLY_SUMMARY_SQL))
    assert_same_rows(C.contribution_streaks(spark, tables), duck(tables, C.CONTRIBUTION_STREAKS_SQL))
