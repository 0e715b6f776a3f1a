"""Monthly tables, running totals and reports against their reference SQL."""

from __future__ import annotations

import pytest

from marquee.plans import monthly, monthly_sql
from tests.compare import assert_same_rows, duck

UNORDERED = [
    "valid_sales", "film_month", "genre_month", "origin_share", "province_month", "top_three_concentration",
    "film_cumulative", "actor_year_to_date", "director_genre_cumulative", "actor_genre_cumulative",
    "latest_genre_month", "latest_actor_year", "latest_provinces", "person_genre_matrix",
    "director_genre_matrix", "province_map_legend",
    "online_share_by_season", "origin_share_gap", "genre_series", "origin_series", "genre_grid", "province_map",
]
ORDERED = ["market_month", "latest_film_totals", "latest_director_genre", "latest_actor_genre", "top_films",
           "top_actors", "top_genres"]


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = getattr(monthly, name)(spark, root)
    sql = getattr(monthly_sql, name.upper())
    assert_same_rows(df, duck(root), sql, ordered=name in ORDERED)
