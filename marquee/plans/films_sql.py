"""Reference SQL (DuckDB dialect) for the catalogue and feature jobs.

The competition features are stated the brute-force way, pairing every film
with every rival entry, which the Spark job deliberately avoids.
"""

CATALOG = """
WITH cat AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn FROM movie_catalog)
  WHERE rn = 1
), complete AS (
  SELECT * FROM cat WHERE len(directors) > 0 AND len(casts) > 0 AND len(editors) > 0 AND len(types) > 0
), items AS (
  SELECT url, 'directors' AS role, unnest(directors) AS item, generate_subscripts(directors, 1) AS pos FROM complete
  UNION ALL SELECT url, 'casts', unnest(casts), generate_subscripts(casts, 1) FROM complete
  UNION ALL SELECT url, 'editors', unnest(editors), generate_subscripts(editors, 1) FROM complete
  UNION ALL SELECT url, 'types', unnest(types), generate_subscripts(types, 1) FROM complete
), freq AS (SELECT role, item, count(*) AS n FROM items GROUP BY role, item)
"""

INSERT_NEW_CATALOG = CATALOG + "SELECT seq, title, url, rate, directors, casts, editors, types FROM cat"

CATALOG_LISTING = "SELECT title, directors, casts, rate, url FROM movie_catalog"

PENDING_ENRICHMENT = CATALOG + """
SELECT url, title, rate, directors, casts FROM cat
WHERE rate <> '' AND url <> '' AND url NOT IN (
  SELECT url FROM web_payloads WHERE kind = 'credits' AND status = 200 AND final_url = url)
"""

CREDIT_FREQUENCIES = CATALOG + "SELECT role, item, n, n > 3 AS frequent FROM freq"

PRUNE_RARE_CREDITS = CATALOG + """
, kept AS (
  SELECT i.url, i.role, list(i.item ORDER BY i.pos) AS items
  FROM items i JOIN freq f ON f.role = i.role AND f.item = i.item WHERE f.n > 3
  GROUP BY i.url, i.role
), lists AS (
  SELECT url,
    max(items) FILTER (WHERE role = 'directors') AS directors, max(items) FILTER (WHERE role = 'casts') AS casts,
    max(items) FILTER (WHERE role = 'editors') AS editors, max(items) FILTER (WHERE role = 'types') AS types
  FROM kept GROUP BY url
)
SELECT c.url, c.title, c.rate, l.directors, l.casts, l.editors, l.types
FROM complete c JOIN lists l USING (url)
WHERE l.directors IS NOT NULL AND l.casts IS NOT NULL AND l.editors IS NOT NULL AND l.types IS NOT NULL
"""

# Earning rows, films with their first row's credits, the vocabulary, features and the ordered split.
FILMS = """
WITH earning AS (SELECT * FROM film_daily WHERE total_box IS NOT NULL AND total_box <> 0),
films AS (
  SELECT f.movie_name, f.box, f.first_seq, coalesce(e.actors, []::VARCHAR[]) AS actors,
         coalesce(e.type, []::VARCHAR[]) AS types, coalesce(e.director, '') AS director
  FROM (SELECT movie_name, CAST(sum(total_box) AS BIGINT) AS box, min(seq) AS first_seq FROM earning
        GROUP BY movie_name) f
  JOIN earning e ON e.seq = f.first_seq
), vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS idx FROM (
    SELECT DISTINCT token FROM (
      SELECT 'a_' || unnest(actors) AS token FROM earning
      UNION ALL SELECT 'd_' || director FROM earning WHERE director IS NOT NULL AND director <> ''
      UNION ALL SELECT 't_' || unnest(type) FROM earning))
), film_tokens AS (
  SELECT movie_name, 'a_' || unnest(actors) AS token FROM films
  UNION ALL SELECT movie_name, 'd_' || director FROM films WHERE director <> ''
  UNION ALL SELECT movie_name, 't_' || unnest(types) FROM films
), feats AS (
  SELECT f.movie_name, coalesce(x.features, []::INTEGER[]) AS features FROM films f
  LEFT JOIN (SELECT movie_name, list_sort(list_distinct(list(v.idx))) AS features
             FROM film_tokens t JOIN vocab v USING (token) GROUP BY movie_name) x USING (movie_name)
), split AS (
  SELECT f.*, x.features, CAST(row_number() OVER (ORDER BY first_seq) - 1 AS BIGINT) AS film_index,
         (row_number() OVER (ORDER BY first_seq) - 1) * 10 < 7 * count(*) OVER () AS is_train
  FROM films f JOIN feats x USING (movie_name)
), sp AS (SELECT *, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split FROM split),
ratings AS (
  SELECT title AS movie_name, TRY_CAST(trim(rate) AS DOUBLE) AS rate FROM
    (SELECT *, row_number() OVER (PARTITION BY title ORDER BY seq) AS rn FROM movie_catalog) WHERE rn = 1
), rated AS (
  SELECT sp.*, r.rate FROM sp JOIN ratings r USING (movie_name) WHERE r.rate IS NOT NULL AND len(sp.features) > 0
), clusters AS (
  SELECT movie_name, split, box, CASE WHEN first_seq % 13 <> 0 AND len(features) > 0 THEN CAST(first_seq % 50 AS INTEGER) END
    AS cluster FROM sp
), entries AS (
  SELECT e.movie_name, e.time AS day, e.total_box, c.split, c.cluster FROM earning e JOIN clusters c USING (movie_name)
), competition AS (
  SELECT c.movie_name, c.split, c.cluster,
    CASE WHEN c.box + coalesce(r.amount, 0) = 0 THEN NULL ELSE c.box / (c.box + coalesce(r.amount, 0)) END
      AS box_percent,
    [CAST(coalesce(list_filter(r.per_cluster, lambda p: p.k = i)[1].v, 0) AS BIGINT) FOR i IN range(50)] AS env_features
  FROM clusters c LEFT JOIN (
    SELECT movie_name, sum(amount) AS amount, list({'k': cluster, 'v': n}) AS per_cluster FROM (
      SELECT f.movie_name, x.cluster, count(*) AS n, sum(x.total_box) AS amount
      FROM (SELECT DISTINCT movie_name, split, day FROM entries) f
      JOIN entries x ON x.split = f.split AND x.day = f.day AND x.movie_name <> f.movie_name AND x.cluster IS NOT NULL
      GROUP BY f.movie_name, x.cluster)
    GROUP BY movie_name) r USING (movie_name)
)
"""

ATTACH_RATING = FILMS + """
SELECT d.movie_name, r.rate, r.movie_name IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT movie_name FROM earning) d LEFT JOIN ratings r USING (movie_name)
"""

FILM_PROFILE = FILMS + """
SELECT f.movie_name, f.box, f.actors, f.director, f.types, f.first_seq, d.dates
FROM films f JOIN (
  SELECT movie_name, list({'day': CAST(time AS DATE), 'box': total_box} ORDER BY CAST(time AS DATE), total_box) AS dates
  FROM earning GROUP BY movie_name) d USING (movie_name)
"""

CREDIT_VOCABULARY = FILMS + "SELECT token, idx FROM vocab"

FILM_FEATURES = FILMS + "SELECT movie_name, features, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS width FROM feats"

ORDERED_SPLIT = FILMS + "SELECT movie_name, film_index, is_train FROM split"

RATING_TRAINING_SET = FILMS + "SELECT movie_name, split, rate AS label, features FROM rated"

CLUSTER_TRAINING_SET = FILMS + """
SELECT movie_name, split, CAST(row_number() OVER (PARTITION BY split ORDER BY first_seq) - 1 AS BIGINT) AS label, features
FROM sp WHERE len(features) > 0
"""

COMPETITION_FEATURES = FILMS + "SELECT * FROM competition"

SHARE_TRAINING_SET = FILMS + """
SELECT c.movie_name, c.split, round(100 * c.box_percent, 2) AS label,
  list_concat([i FOR i IN range(50) IF c.env_features[i + 1] > 0], [CAST(x + 50 AS BIGINT) FOR x IN s.features])
    AS indices,
  list_concat([c.env_features[i + 1] / 50 FOR i IN range(50) IF c.env_features[i + 1] > 0],
              [1.0 FOR x IN s.features]) AS "values",
  CAST(50 + (SELECT count(*) FROM vocab) AS INTEGER) AS size
FROM competition c JOIN sp s USING (movie_name) WHERE len(s.features) > 0
"""

SHARE_BENCHMARK_SET = FILMS + """
SELECT c.movie_name, c.split, round(100 * c.box_percent, 2) AS label, r.features
FROM competition c JOIN rated r USING (movie_name)
"""

MEAN_SHARE_BASELINE = FILMS + """
SELECT count(*) AS n, CASE WHEN count(*) = count(c.box_percent) THEN avg(100 * c.box_percent) END AS mean_share
FROM competition c JOIN rated r USING (movie_name) WHERE r.split = 'test'
"""

ATTACH_CLUSTERS = FILMS + """
SELECT movie_name, CASE WHEN len(features) > 0 THEN CAST(first_seq % 50 AS INTEGER) END AS cluster FROM sp
"""

RATING_LIBSVM_EXPORT = FILMS + """
SELECT split, movie_name,
  CAST(rate AS VARCHAR) || CASE WHEN len(features) = 0 THEN '' ELSE ' ' ||
    array_to_string([CAST(i + 1 AS VARCHAR) || ':1' FOR i IN features], ' ') END AS line
FROM rated
"""
