"""Reference SQL (DuckDB dialect) for the feed reconciliation jobs.

The ordered alias rules and stop phrases are folded over each title by
recursive CTEs, one rule per step, reading ``title_rules`` like the jobs do.
"""

# Every title of both feeds, aliased by the rules in order, then keyed.
TITLE_MAP = r"""
WITH RECURSIVE alias_rules AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS i, pattern, coalesce(replacement, '') AS replacement
  FROM title_rules WHERE stage = 'alias'
), stop_rules AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS i, pattern FROM title_rules WHERE stage = 'stop'
), names AS (
  SELECT DISTINCT raw FROM (
    SELECT unnest(film_detail).name AS raw FROM online_day
    UNION ALL SELECT unnest(data_movie).movieName AS raw FROM market_day) WHERE raw IS NOT NULL
), aliasing(raw, i, s) AS (
  SELECT raw, 0, raw FROM names
  UNION ALL
  SELECT a.raw, a.i + 1, regexp_replace(a.s, r.pattern, r.replacement, 'g')
  FROM aliasing a JOIN alias_rules r ON r.i = a.i + 1
), aliased AS (
  SELECT raw, s AS aliased FROM aliasing WHERE i = (SELECT count(*) FROM alias_rules)
), keying(raw, i, k) AS (
  SELECT raw, 0, regexp_replace(lower(aliased), '[!-/:-@\[-`{-~0-9A-Za-z\s]', '', 'g') FROM aliased
  UNION ALL
  SELECT k.raw, k.i + 1, replace(k.k, s.pattern, '') FROM keying k JOIN stop_rules s ON s.i = k.i + 1
), title_map AS (
  SELECT a.raw, a.aliased, k.k AS title_key FROM aliased a
  JOIN keying k ON k.raw = a.raw AND k.i = (SELECT count(*) FROM stop_rules)
), online AS (
  SELECT o.*, t.aliased AS movie_name, t.title_key FROM (
    SELECT snap_id, generate_subscripts(film_detail, 1) - 1 AS pos, time AS snap_day,
           strftime(strptime(time, '%Y%m%d'), '%Y-%m-%d') AS day, unnest(film_detail) AS e
    FROM online_day) o
  LEFT JOIN title_map t ON t.raw = o.e.name
), market AS (
  SELECT m.*, t.aliased AS market_aliased, t.title_key FROM (
    SELECT snap_id, generate_subscripts(data_movie, 1) - 1 AS pos, data_total.time AS day, unnest(data_movie) AS mv
    FROM market_day) m
  JOIN title_map t ON t.raw = m.mv.movieName
  WHERE t.title_key <> ''
)
"""

CONFORM_SALES = """
SELECT snap_id, CAST(pos - 1 AS INTEGER) AS pos, strftime(strptime(time, '%Y%m%d'), '%Y-%m-%d') AS time,
  e.name AS name, e.total_box AS cumulative_box, e.waste AS waste, e.man_time AS man_time, e.duration AS duration,
  coalesce(e.location, '') AS location, coalesce(e.actors, []::VARCHAR[]) AS actors,
  coalesce(e.tag, []::VARCHAR[]) AS type, coalesce(e.director, '') AS director
FROM (SELECT snap_id, time, unnest(film_detail) AS e, generate_subscripts(film_detail, 1) AS pos FROM online_day)
"""

CUMULATIVE_TO_DAILY = TITLE_MAP + """
SELECT snap_id, CAST(pos AS INTEGER) AS pos, movie_name, e.total_box AS cumulative_box,
  e.total_box - coalesce(lag(e.total_box) OVER (PARTITION BY movie_name ORDER BY snap_day, snap_id, pos), 0)
    AS online_box
FROM online
"""

TITLE_KEYS = TITLE_MAP + "SELECT raw AS title, aliased, title_key FROM title_map"

UNMATCHED_TITLES = TITLE_MAP + """
SELECT e.name AS name, day AS time, e.total_box AS online_box FROM online o
WHERE NOT EXISTS (SELECT 1 FROM market m WHERE m.day = o.day AND m.title_key = o.title_key)
"""

MATCH_SUMMARY = TITLE_MAP + """
SELECT count(*) AS processed, count(*) FILTER (WHERE NOT matched) AS missed,
       count(*) FILTER (WHERE matched) AS matched
FROM (SELECT EXISTS (SELECT 1 FROM market m WHERE m.day = o.day AND m.title_key = o.title_key) AS matched
      FROM online o)
"""

# One row per online entry: the preferred same-day market match and the daily online amount.
RECONCILED = TITLE_MAP + """
, picked AS (
  SELECT o.snap_id, o.pos,
         arg_min(m.mv.boxOffice, (m.market_aliased <> o.movie_name, m.snap_id, m.pos)) AS total_box,
         count(m.snap_id) AS n
  FROM online o LEFT JOIN market m ON m.day = o.day AND m.title_key = o.title_key
  GROUP BY o.snap_id, o.pos
), reconciled AS (
  SELECT o.day AS time, o.movie_name, CASE WHEN p.n > 0 THEN p.total_box END AS total_box,
    o.e.total_box - coalesce(lag(o.e.total_box) OVER (PARTITION BY o.movie_name ORDER BY o.snap_day, o.snap_id, o.pos), 0)
      AS online_box,
    coalesce(o.e.location, '') AS location, coalesce(o.e.actors, []::VARCHAR[]) AS actors,
    coalesce(o.e.tag, []::VARCHAR[]) AS type, coalesce(o.e.director, '') AS director
  FROM online o JOIN picked p ON p.snap_id = o.snap_id AND p.pos = o.pos
)
"""

FEED_RECONCILIATION = RECONCILED + "SELECT * FROM reconciled"

RECONCILED_MARKET_MONTH = RECONCILED + """
SELECT substr(time, 1, 7) AS month, CAST(sum(total_box) AS BIGINT) AS total_month_box,
       CAST(sum(online_box) AS BIGINT) AS online_month_box
FROM reconciled
WHERE total_box IS NOT NULL AND online_box IS NOT NULL AND online_box >= 0 AND online_box <= total_box
GROUP BY 1
"""

MARKET_COUNTS = r"""
WITH m AS (
  SELECT snap_id, CAST(generate_subscripts(data_movie, 1) - 1 AS INTEGER) AS pos, data_total.time AS time,
         unnest(data_movie) AS mv
  FROM market_day
)
SELECT snap_id, pos, time, mv.movieName AS movie_name,
  """ + ",\n  ".join(
    f"""CAST(trunc(TRY_CAST(regexp_extract(trim(mv.{src}), '^([0-9]+(\\.[0-9]+)?|\\.[0-9]+)\\s*([千万亿]?)$', 1) AS DECIMAL(38,8))
    * CASE regexp_extract(trim(mv.{src}), '^([0-9]+(\\.[0-9]+)?|\\.[0-9]+)\\s*([千万亿]?)$', 3)
      WHEN '千' THEN 1000 WHEN '万' THEN 10000 WHEN '亿' THEN 100000000 ELSE 1 END) AS BIGINT) AS {dst}"""
    for src, dst in (("seat", "seat"), ("showCount", "show_count"), ("person", "person"), ("tickes", "tickets"))
) + "\nFROM m"
