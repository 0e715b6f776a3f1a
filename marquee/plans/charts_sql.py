"""Reference SQL (DuckDB dialect) for the chart frames and dashboard answers."""

from marquee.plans import monthly_sql

# Every month meets every film's rows up to it; the newest of them is the film's state.
CHART_FRAMES = f"""
WITH films AS ({monthly_sql.FILM_CUMULATIVE}), actors AS ({monthly_sql.ACTOR_YEAR_TO_DATE}),
states AS (
  SELECT m.month, f.movie_name AS name, max(f.total_box) AS total_box, arg_max(f.online_box, f.month) AS online_box
  FROM (SELECT DISTINCT month FROM films) m JOIN films f ON f.month <= m.month GROUP BY 1, 2
), rows AS (
  SELECT 'film_box' AS chart, * FROM states
  UNION ALL SELECT 'actor_box', month, actor, total_year_box, online_year_box FROM actors
)
SELECT chart, month, CAST(rank AS INTEGER) AS rank, name, CAST(total_box AS BIGINT) AS total_box, CAST(online_box AS BIGINT) AS online_box
FROM (SELECT *, row_number() OVER (PARTITION BY chart, month ORDER BY total_box DESC, name) AS rank FROM rows)
WHERE rank <= 20
"""

DASHBOARD_ANSWERS = f"""
WITH rows AS (
  SELECT 'film_box' AS chart, month, movie_name AS name, NULL AS type, total_box, online_box, NULL AS percent, NULL AS province_id
  FROM ({monthly_sql.LATEST_FILM_TOTALS})
  UNION ALL SELECT 'director_type_box', month, director, type, total_box, NULL, NULL, NULL FROM ({monthly_sql.LATEST_DIRECTOR_GENRE})
  UNION ALL SELECT 'actor_type_box', month, actor, type, total_box, NULL, NULL, NULL FROM ({monthly_sql.LATEST_ACTOR_GENRE})
  UNION ALL SELECT 'actor_box', month, actor, NULL, total_year_box, online_year_box, NULL, NULL FROM ({monthly_sql.TOP_ACTORS})
  UNION ALL SELECT 'type_box', month, NULL, type, total_month_box, online_month_box, NULL, NULL FROM ({monthly_sql.GENRE_MONTH})
  UNION ALL SELECT 'total_box', month, NULL, NULL, total_month_box, online_month_box, NULL, NULL FROM ({monthly_sql.MARKET_MONTH})
  UNION ALL SELECT 'location_box', month, location, NULL, NULL, NULL, box_percent, NULL FROM ({monthly_sql.ORIGIN_SHARE})
  UNION ALL SELECT 'area_box', month, province, NULL, total_month_box, NULL, NULL, province_id FROM ({monthly_sql.LATEST_PROVINCES})
)
SELECT chart, row_number() OVER (
    PARTITION BY chart
    ORDER BY CASE WHEN chart IN ('type_box', 'total_box', 'location_box', 'area_box') THEN month END NULLS FIRST,
             CASE WHEN chart NOT IN ('type_box', 'total_box', 'location_box', 'area_box') THEN -total_box END NULLS FIRST,
             name NULLS FIRST, type NULLS FIRST) - 1 AS pos,
  month, name, type, CAST(total_box AS BIGINT) AS total_box, CAST(online_box AS BIGINT) AS online_box, percent,
  CAST(province_id AS INTEGER) AS province_id
FROM rows
"""
