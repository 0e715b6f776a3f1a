"""Physical plans: no pair enumeration, no row-at-a-time Python, filters pushed into scans."""

from __future__ import annotations

import re

import pytest

from marquee.plans import feeds, films, monthly

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

MONTHLY = ["film_month", "market_month", "genre_month", "origin_share", "top_three_concentration",
           "film_cumulative", "actor_year_to_date", "actor_genre_cumulative", "latest_film_totals", "top_films",
           "top_actors", "top_genres", "person_genre_matrix", "online_share_by_season", "origin_share_gap",
           "genre_series", "origin_series", "genre_grid", "province_map", "latest_provinces"]
FEEDS = ["title_keys", "unmatched_titles", "match_summary", "cumulative_to_daily", "market_counts"]
FILMS = ["attach_rating", "film_profile", "prune_rare_credits", "credit_frequencies", "pending_enrichment"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(monthly, n) for n in MONTHLY] + [(feeds, n) for n in FEEDS]
                         + [(films, n) for n in FILMS])
def test_no_pairs_and_no_python(spark, small_root, module, name):
    text = plan_text(getattr(module, name)(spark, small_root))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_competition_features_pair_free(spark, small_root):
    text = plan_text(films.competition_features(spark, small_root))
    for op in FORBIDDEN:
        assert op not in text


def test_competition_features_do_not_shuffle_a_row_per_film_and_rival_cluster(spark, small_root):
    text = plan_text(films.competition_features(spark, small_root))
    assert not re.search(r"hashpartitioning\(movie_name#\d+, cluster#", text)


def test_validity_filter_reaches_the_scan(spark, small_root):
    text = plan_text(monthly.film_month(spark, small_root))
    assert "PushedFilters: [IsNotNull(total_box), IsNotNull(online_box)" in text


def test_top_three_limits_before_the_shuffle(spark, small_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(monthly.top_three_concentration(spark, small_root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text
