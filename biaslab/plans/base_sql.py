"""DuckDB SQL of the shared stages, used by the tests to check queries independently.

Each query's own check SQL appends a final SELECT to these common table expressions.
R is the clean log, CAT the typed catalog, E the enriched log, H the holdout split,
U the per-user split, T and V its train and test rows, M the train mean.
"""

# The clean log: valid ratings, latest per (user_id, movie_id).
CLEAN_RATINGS_CTE = """
R AS (
  SELECT user_id, movie_id, rating, make_timestamp(rated_s * 1000000) AS ts
  FROM movie_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND rated_s >= 1 AND rated_s < 4102444800
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_s DESC, ingested_at DESC, rating DESC) = 1
)"""

# The typed catalog: name and year split from the title.
CATALOG_CTE = r"""
CAT AS (
  SELECT movie_id, title,
         CASE WHEN regexp_matches(title, '(?s)^(.*) \(([0-9]{4})\)\z')
              THEN regexp_extract(title, '(?s)^(.*) \(([0-9]{4})\)\z', 1) ELSE title END AS name,
         CASE WHEN regexp_matches(title, '(?s)^(.*) \(([0-9]{4})\)\z')
              THEN CAST(regexp_extract(title, '(?s)^(.*) \(([0-9]{4})\)\z', 2) AS INTEGER) END AS year,
         genres
  FROM movies
)"""

ENRICHED_CTE = """
E AS (
  SELECT R.user_id, R.movie_id, R.rating, R.ts, CAT.title, CAT.name, CAT.year, CAT.genres
  FROM R LEFT JOIN CAT ON R.movie_id = CAT.movie_id
)"""

HOLDOUT_CTE = """
QS AS (SELECT quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS q2,
              quantile_cont(rating, 0.75) AS q3 FROM E),
ST AS (
  SELECT E.*, CASE WHEN rating <= q1 THEN 1 WHEN rating <= q2 THEN 2 WHEN rating <= q3 THEN 3 ELSE 4 END AS stratum,
         md5('1:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)) AS h
  FROM E CROSS JOIN QS
),
CA AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h)
            <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS cand
  FROM ST
),
NCU AS (SELECT DISTINCT user_id FROM CA WHERE NOT cand),
NCM AS (SELECT DISTINCT movie_id FROM CA WHERE NOT cand),
H AS (
  SELECT user_id, movie_id, rating, ts, name, year, genres,
         CASE WHEN cand AND user_id IN (SELECT user_id FROM NCU) AND movie_id IN (SELECT movie_id FROM NCM)
              THEN 'holdout' ELSE 'dev' END AS split,
         cand
  FROM CA
)"""

INNER_SPLIT_CTE = """
D AS (SELECT * FROM H WHERE split = 'dev'),
P AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY md5('2023:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)))
            <= (count(*) OVER (PARTITION BY user_id) + 4) // 5 AS tc
  FROM D
),
TCM AS (SELECT DISTINCT movie_id FROM P WHERE NOT tc),
P2 AS (SELECT *, tc AND movie_id IN (SELECT movie_id FROM TCM) AS tk FROM P),
VKM AS (SELECT DISTINCT movie_id FROM P2 WHERE tk),
U AS (
  SELECT user_id, movie_id, rating, ts, name, year, genres,
         CASE WHEN tk THEN 'test'
              WHEN NOT tc AND movie_id IN (SELECT movie_id FROM VKM) THEN 'train'
              ELSE 'dropped' END AS side
  FROM P2
),
T AS (SELECT * FROM U WHERE side = 'train'),
V AS (SELECT * FROM U WHERE side = 'test'),
M AS (SELECT avg(rating) AS mu FROM T)"""


def with_stages(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN = with_stages(CLEAN_RATINGS_CTE)
CATALOG = with_stages(CATALOG_CTE)
ENRICHED = with_stages(CLEAN_RATINGS_CTE, CATALOG_CTE, ENRICHED_CTE)
HOLDOUT = with_stages(CLEAN_RATINGS_CTE, CATALOG_CTE, ENRICHED_CTE, HOLDOUT_CTE)
SPLIT = with_stages(CLEAN_RATINGS_CTE, CATALOG_CTE, ENRICHED_CTE, HOLDOUT_CTE, INNER_SPLIT_CTE)


def split_with(*ctes: str) -> str:
    """The split stages followed by more common table expressions."""
    return ",".join([SPLIT] + list(ctes))
