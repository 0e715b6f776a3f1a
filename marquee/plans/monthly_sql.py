"""Reference SQL (DuckDB dialect) stating what each monthly job returns.

Each constant runs over the stored tables registered as views under their own
names. Tests compare the Spark jobs in ``marquee.plans.monthly`` with them.
"""

# Valid daily rows with their month, and film-months carrying the first row's attributes.
FILM_MONTHS = """
WITH v AS (
  SELECT *, substr(time, 1, 7) AS month FROM film_daily
  WHERE total_box IS NOT NULL AND online_box IS NOT NULL AND online_box >= 0 AND online_box <= total_box
), firsts AS (
  SELECT movie_name, month, location, coalesce(actors, []::VARCHAR[]) AS actors,
         coalesce(type, []::VARCHAR[]) AS type, coalesce(director, '') AS director
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_name, month ORDER BY time, seq) AS rn FROM v)
  WHERE rn = 1
), fm AS (
  SELECT s.movie_name, s.month, s.total_box, s.online_box, f.location, f.actors, f.type, f.director
  FROM (SELECT movie_name, month, CAST(sum(total_box) AS BIGINT) AS total_box,
               CAST(sum(online_box) AS BIGINT) AS online_box
        FROM v GROUP BY movie_name, month) s
  JOIN firsts f USING (movie_name, month)
), genre_months AS (
  SELECT g AS type, month, CAST(sum(total_box) AS BIGINT) AS total_month_box,
         CAST(sum(online_box) AS BIGINT) AS online_month_box
  FROM (SELECT unnest(type) AS g, month, total_box, online_box FROM fm) GROUP BY g, month
), origin_shares AS (
  SELECT location, month,
         CASE WHEN sum(box) OVER (PARTITION BY month) = 0 THEN NULL
              ELSE box / sum(box) OVER (PARTITION BY month) END AS box_percent,
         CASE WHEN sum(online) OVER (PARTITION BY month) = 0 THEN NULL
              ELSE online / sum(online) OVER (PARTITION BY month) END AS online_percent
  FROM (SELECT location, month, CAST(sum(total_box) AS DOUBLE) AS box, CAST(sum(online_box) AS DOUBLE) AS online
        FROM fm GROUP BY location, month)
), mainland_actor_months AS (
  SELECT actor, month, substr(month, 1, 4) AS year, CAST(sum(total_box) AS BIGINT) AS total_box,
         CAST(sum(online_box) AS BIGINT) AS online_box
  FROM (SELECT unnest(actors) AS actor, month, total_box, online_box FROM fm WHERE location = '中国大陆')
  GROUP BY actor, month
), director_genre_months AS (
  SELECT director, g AS type, month, CAST(sum(total_box) AS BIGINT) AS total_box,
         CAST(sum(online_box) AS BIGINT) AS online_box
  FROM (SELECT director, unnest(type) AS g, month, total_box, online_box FROM fm
        WHERE contains(location, '中国') AND director <> '')
  GROUP BY director, g, month
), actor_genre_months AS (
  SELECT actor, g AS type, month, CAST(sum(total_box) AS BIGINT) AS total_box,
         CAST(sum(online_box) AS BIGINT) AS online_box
  FROM (SELECT actor, unnest(type) AS g, month, total_box, online_box
        FROM (SELECT unnest(actors) AS actor, type, month, total_box, online_box FROM fm
              WHERE contains(location, '中国')))
  GROUP BY actor, g, month
), market AS (
  SELECT month, CAST(sum(total_box) AS BIGINT) AS total_month_box, CAST(sum(online_box) AS BIGINT) AS online_month_box
  FROM v GROUP BY month
)
"""

# Province-months: every area row counts, null box as 0, id from the first row.
PROVINCE_MONTHS = """
WITH a AS (SELECT *, substr(time, 1, 7) AS month FROM area_daily),
pm2 AS (
  SELECT t.province, t.month, coalesce(f.province_id, 0) AS province_id, t.total_month_box
  FROM (SELECT province, month, CAST(sum(coalesce(box, 0)) AS BIGINT) AS total_month_box FROM a
        GROUP BY province, month) t
  JOIN (SELECT province, month, province_id FROM
        (SELECT *, row_number() OVER (PARTITION BY province, month ORDER BY time, seq) AS rn FROM a) WHERE rn = 1) f
  ON t.province IS NOT DISTINCT FROM f.province AND t.month = f.month
)
"""

VALID_SALES = """
SELECT * FROM film_daily
WHERE total_box IS NOT NULL AND online_box IS NOT NULL AND online_box >= 0 AND online_box <= total_box
"""

FILM_MONTH = FILM_MONTHS + "SELECT * FROM fm"

MARKET_MONTH = FILM_MONTHS + "SELECT * FROM market ORDER BY month"

GENRE_MONTH = FILM_MONTHS + "SELECT * FROM genre_months"

ORIGIN_SHARE = FILM_MONTHS + "SELECT * FROM origin_shares"

PROVINCE_MONTH = PROVINCE_MONTHS + "SELECT province, month, province_id, total_month_box FROM pm2"

TOP_THREE_CONCENTRATION = FILM_MONTHS + """
, ranked AS (SELECT month, total_box, row_number() OVER (PARTITION BY month ORDER BY total_box DESC) AS rn FROM fm)
SELECT month,
  CAST(coalesce(sum(total_box) FILTER (WHERE rn = 1), 0) AS BIGINT) AS top1,
  CAST(coalesce(sum(total_box) FILTER (WHERE rn = 2), 0) AS BIGINT) AS top2,
  CAST(coalesce(sum(total_box) FILTER (WHERE rn = 3), 0) AS BIGINT) AS top3,
  CAST(coalesce(sum(total_box) FILTER (WHERE rn <= 3), 0) AS BIGINT) AS top_three_sum,
  CAST(sum(total_box) - coalesce(sum(total_box) FILTER (WHERE rn <= 3), 0) AS BIGINT) AS other_sum
FROM ranked GROUP BY month
"""

FILM_CUMULATIVE = FILM_MONTHS + """
SELECT movie_name, month,
  CAST(sum(total_box) OVER (PARTITION BY movie_name ORDER BY month) AS BIGINT) AS total_box,
  CAST(sum(online_box) OVER (PARTITION BY movie_name ORDER BY month) AS BIGINT) AS online_box
FROM fm
"""

ACTOR_YEAR_TO_DATE = FILM_MONTHS + """
SELECT actor, year, month,
  CAST(sum(total_box) OVER (PARTITION BY actor, year ORDER BY month) AS BIGINT) AS total_year_box,
  CAST(sum(online_box) OVER (PARTITION BY actor, year ORDER BY month) AS BIGINT) AS online_year_box
FROM mainland_actor_months
"""

DIRECTOR_GENRE_CUMULATIVE = FILM_MONTHS + """
SELECT director, type, month,
  CAST(sum(total_box) OVER (PARTITION BY director, type ORDER BY month) AS BIGINT) AS total_box,
  CAST(sum(online_box) OVER (PARTITION BY director, type ORDER BY month) AS BIGINT) AS online_box
FROM director_genre_months
"""

ACTOR_GENRE_CUMULATIVE = FILM_MONTHS + """
SELECT actor, type, month,
  CAST(sum(total_box) OVER (PARTITION BY actor, type ORDER BY month) AS BIGINT) AS total_box,
  CAST(sum(online_box) OVER (PARTITION BY actor, type ORDER BY month) AS BIGINT) AS online_box
FROM actor_genre_months
"""

LATEST_FILM_TOTALS = FILM_MONTHS + """
SELECT movie_name, max(month) AS month, CAST(sum(total_box) AS BIGINT) AS total_box,
       CAST(sum(online_box) AS BIGINT) AS online_box
FROM fm GROUP BY movie_name ORDER BY total_box DESC, movie_name
"""

LATEST_DIRECTOR_GENRE = FILM_MONTHS + """
SELECT director, type, max(month) AS month, CAST(sum(total_box) AS BIGINT) AS total_box
FROM director_genre_months GROUP BY director, type ORDER BY total_box DESC, director, type
"""

LATEST_ACTOR_GENRE = FILM_MONTHS + """
SELECT actor, type, max(month) AS month, CAST(sum(total_box) AS BIGINT) AS total_box
FROM actor_genre_months GROUP BY actor, type ORDER BY total_box DESC, actor, type
"""

LATEST_GENRE_MONTH = FILM_MONTHS + """
SELECT type, month, total_month_box, online_month_box FROM
  (SELECT *, row_number() OVER (PARTITION BY type ORDER BY month DESC) AS rn FROM genre_months)
WHERE rn = 1
"""

LATEST_ACTOR_YEAR = FILM_MONTHS + """
SELECT actor, year, max(month) AS month, CAST(sum(total_box) AS BIGINT) AS total_year_box,
       CAST(sum(online_box) AS BIGINT) AS online_year_box
FROM mainland_actor_months GROUP BY actor, year
"""

TOP_FILMS = FILM_MONTHS + """
SELECT CAST(row_number() OVER (ORDER BY total_box DESC, movie_name) AS INTEGER) AS rank,
       movie_name, total_box, online_box, (SELECT max(month) FROM v) AS as_of
FROM (SELECT movie_name, CAST(sum(total_box) AS BIGINT) AS total_box, CAST(sum(online_box) AS BIGINT) AS online_box
      FROM fm GROUP BY movie_name)
ORDER BY total_box DESC, movie_name LIMIT 20
"""

TOP_ACTORS = FILM_MONTHS + """
, ytd AS (
  SELECT actor, month,
    CAST(sum(total_box) OVER (PARTITION BY actor, year ORDER BY month) AS BIGINT) AS total_year_box,
    CAST(sum(online_box) OVER (PARTITION BY actor, year ORDER BY month) AS BIGINT) AS online_year_box
  FROM mainland_actor_months
)
SELECT CAST(row_number() OVER (ORDER BY total_year_box DESC, actor) AS INTEGER) AS rank,
       actor, month, total_year_box, online_year_box
FROM ytd WHERE month = (SELECT max(month) FROM ytd)
ORDER BY total_year_box DESC, actor LIMIT 20
"""

LATEST_PROVINCES = PROVINCE_MONTHS + """
SELECT province, month, province_id, total_month_box FROM pm2 WHERE month = (SELECT max(month) FROM a)
"""

TOP_GENRES = FILM_MONTHS + """
SELECT CAST(row_number() OVER (ORDER BY total_month_box DESC, type) AS INTEGER) AS rank,
       type, month, total_month_box, online_month_box
FROM genre_months WHERE month = (SELECT max(month) FROM genre_months)
ORDER BY total_month_box DESC, type LIMIT 20
"""

PERSON_GENRE_MATRIX = FILM_MONTHS + """
, cells AS (SELECT actor, type, CAST(sum(total_box) AS BIGINT) AS total_box FROM actor_genre_months GROUP BY actor, type),
people AS (
  SELECT actor, CAST(row_number() OVER (ORDER BY s DESC, actor) - 1 AS INTEGER) AS person_index
  FROM (SELECT actor, sum(total_box) AS s FROM cells GROUP BY actor) ORDER BY s DESC, actor LIMIT 11
)
SELECT c.actor, p.person_index, c.type, c.total_box FROM cells c JOIN people p USING (actor)
WHERE c.type IN ('战争', '动作', '喜剧', '动画', '科幻', '剧情', '爱情')
"""

DIRECTOR_GENRE_MATRIX = FILM_MONTHS + """
, cells AS (SELECT director, type, CAST(sum(total_box) AS BIGINT) AS total_box FROM director_genre_months GROUP BY director, type),
people AS (
  SELECT director, CAST(row_number() OVER (ORDER BY s DESC, director) - 1 AS INTEGER) AS director_index
  FROM (SELECT director, sum(total_box) AS s FROM cells GROUP BY director) ORDER BY s DESC, director LIMIT 11
)
SELECT c.director, p.director_index, c.type, c.total_box FROM cells c JOIN people p USING (director)
WHERE c.type IN ('战争', '动作', '喜剧', '动画', '科幻', '剧情', '爱情')
"""

PROVINCE_MAP_LEGEND = PROVINCE_MONTHS + """
, newest AS (SELECT month, greatest(max(total_month_box), 0) AS m FROM pm2 WHERE month = (SELECT max(month) FROM a) GROUP BY month)
SELECT month, '中国省份票房地图 ' || month, CAST(m AS BIGINT),
       format('{}.{:02d}亿', CAST((m + 500000) // 1000000 // 100 AS BIGINT), CAST((m + 500000) // 1000000 % 100 AS BIGINT)), '0'
FROM newest
"""

ONLINE_SHARE_BY_SEASON = FILM_MONTHS + """
, share AS (SELECT month, CASE WHEN total_month_box = 0 THEN NULL
                               ELSE online_month_box / total_month_box END AS s FROM market),
grid AS (SELECT DISTINCT substr(month, 1, 4) AS year, slot FROM market, (VALUES (0), (1)) t(slot))
SELECT g.year, g.slot,
  CASE WHEN o.month IS NULL THEN 0.0 ELSE o.s END AS off_season_share,
  CASE WHEN h.month IS NULL THEN 0.0 ELSE h.s END AS holiday_share
FROM grid g
LEFT JOIN share o ON o.month = g.year || '-' || ['03', '04'][g.slot + 1]
LEFT JOIN share h ON h.month = g.year || '-' || ['01', '08'][g.slot + 1]
"""

ORIGIN_SHARE_GAP = FILM_MONTHS + """
, gaps AS (
  SELECT month, sum(CASE WHEN location = '中国大陆' THEN coalesce(box_percent, 0) ELSE 0 END)
              - sum(CASE WHEN location = '美国' THEN coalesce(box_percent, 0) ELSE 0 END) AS gap
  FROM origin_shares WHERE month BETWEEN '2012-01' AND '2017-12' GROUP BY month
), grid AS (
  SELECT CAST(y AS VARCHAR) AS year, slot FROM range(2012, 2018) r(y), (VALUES (0), (1), (2), (3)) t(slot)
)
SELECT g.year, g.slot, coalesce(h.gap, 0.0) AS holiday_gap, coalesce(o.gap, 0.0) AS off_season_gap
FROM grid g
LEFT JOIN gaps h ON h.month = g.year || '-' || ['01', '02', '08', '10'][g.slot + 1]
LEFT JOIN gaps o ON o.month = g.year || '-' || ['03', '04', '06', '11'][g.slot + 1]
"""

GENRE_SERIES = FILM_MONTHS + """
, grid AS (SELECT m.month, t.type FROM (SELECT DISTINCT month FROM genre_months) m,
           (VALUES ('剧情'), ('犯罪'), ('动画'), ('动作'), ('科幻'), ('爱情'), ('喜剧')) t(type))
SELECT g.month, g.type, coalesce(gm.total_month_box, 0) AS total_month_box
FROM grid g LEFT JOIN genre_months gm USING (month, type)
"""

ORIGIN_SERIES = FILM_MONTHS + """
, inr AS (SELECT * FROM origin_shares WHERE month BETWEEN '2017-01' AND '2017-12'),
grid AS (SELECT m.month, t.location FROM (SELECT DISTINCT month FROM inr) m,
         (VALUES ('中国大陆'), ('中国香港'), ('美国'), ('印度'), ('日本')) t(location))
SELECT g.month, g.location, CASE WHEN i.month IS NULL THEN 0.0 ELSE i.box_percent END AS box_percent
FROM grid g LEFT JOIN inr i ON i.month = g.month AND i.location = g.location
"""

GENRE_GRID = FILM_MONTHS + """
, genres AS (SELECT * FROM (VALUES ('剧情', 0), ('冒险', 1), ('犯罪', 2), ('惊悚', 3), ('悬疑', 4), ('动画', 5),
             ('动作', 6), ('科幻', 7), ('战争', 8), ('爱情', 9), ('喜剧', 10)) t(type, genre_index)),
dense AS (
  SELECT m.month, g.type, coalesce(gm.total_month_box, 0) AS box, CAST(g.genre_index AS INTEGER) AS genre_index
  FROM (SELECT DISTINCT month FROM genre_months) m CROSS JOIN genres g
  LEFT JOIN genre_months gm ON gm.month = m.month AND gm.type = g.type
)
SELECT month, type, box, genre_index, max(box) OVER () AS max_box FROM dense
"""

PROVINCE_MAP = PROVINCE_MONTHS + """
, newest AS (SELECT * FROM pm2 WHERE month = (SELECT max(month) FROM a)),
joined AS (
  SELECT r.region_id, r.region, (SELECT max(month) FROM a) AS month,
         coalesce(n.total_month_box, 0) AS total_month_box
  FROM province_regions r LEFT JOIN newest n ON n.province = r.feed_name
)
SELECT *, max(total_month_box) OVER () AS max_box FROM joined
"""
