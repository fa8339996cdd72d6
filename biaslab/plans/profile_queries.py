"""Profiles and reports of the rating log and the catalog.

Each query takes (spark, data_dir); *_SQL constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import clean as CL
from biaslab.operators import profile as PR
from biaslab.operators import quality as QA
from biaslab.plans import base_sql as B
from biaslab.plans.analysis import analysis_for


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean ratings per rated movie."""
    return PR.ratings_per(analysis_for(spark, data_dir).clean, "movie_id")


RATINGS_PER_MOVIE_SQL = B.CLEAN + " SELECT movie_id, count(*) AS n FROM R GROUP BY movie_id"


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean ratings per user."""
    return PR.ratings_per(analysis_for(spark, data_dir).clean, "user_id")


RATINGS_PER_USER_SQL = B.CLEAN + " SELECT user_id, count(*) AS n FROM R GROUP BY user_id"


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean clean rating per movie."""
    return PR.movie_mean_rating(analysis_for(spark, data_dir).clean)


MOVIE_MEAN_RATING_SQL = B.CLEAN + " SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM R GROUP BY movie_id"


def release_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest release year of rated movies, and the span of rating times."""
    return PR.release_year_range(analysis_for(spark, data_dir).enriched())


RELEASE_YEAR_RANGE_SQL = B.ENRICHED + """
SELECT min(year) AS min_year, max(year) AS max_year, min(ts) AS first_ts, max(ts) AS last_ts FROM E"""


def genre_combo_stats(spark: SparkSession, data_dir: str, min_support: int = 1000) -> DataFrame:
    """Per genre string: n, mean, standard error and two-error band, ranked by mean."""
    return PR.genre_combo_stats(analysis_for(spark, data_dir).enriched(), min_support)


GENRE_COMBO_STATS_SQL = B.ENRICHED + """,
G AS (SELECT genres, count(*) AS n, avg(rating) AS avg,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM E WHERE genres IS NOT NULL GROUP BY genres HAVING count(*) >= 1000)
SELECT genres, n, avg, se, avg - 2 * se AS lo, avg + 2 * se AS hi,
       CAST(row_number() OVER (ORDER BY avg, CAST(genres AS BLOB)) AS INTEGER) AS rank FROM G"""


def single_genre_stats(spark: SparkSession, data_dir: str, min_support: int = 1000) -> DataFrame:
    """The same statistics per single genre; a rating counts once for each of its genres."""
    return PR.single_genre_stats(analysis_for(spark, data_dir).enriched(), min_support)


SINGLE_GENRE_STATS_SQL = B.ENRICHED + """,
X AS (SELECT unnest(string_split(genres, '|')) AS genre, rating FROM E WHERE genres IS NOT NULL),
G AS (SELECT genre, count(*) AS n, avg(rating) AS avg,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM X GROUP BY genre HAVING count(*) >= 1000)
SELECT genre, n, avg, se, avg - 2 * se AS lo, avg + 2 * se AS hi,
       CAST(row_number() OVER (ORDER BY avg, CAST(genre AS BLOB)) AS INTEGER) AS rank FROM G"""


def genre_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rated movies have 1, 2, 3, ... genres."""
    return PR.genre_count_distribution(analysis_for(spark, data_dir).enriched())


GENRE_COUNT_DISTRIBUTION_SQL = B.ENRICHED + """
SELECT CAST(len(genres) - len(replace(genres, '|', '')) + 1 AS INTEGER) AS genre_count, count(*) AS n_movies
FROM (SELECT DISTINCT movie_id, genres FROM E WHERE genres IS NOT NULL) GROUP BY 1"""


def movie_rate(spark: SparkSession, data_dir: str, as_of_year: int = PR.AS_OF_YEAR) -> DataFrame:
    """Ratings per year since release per rated movie: the popularity predictor."""
    return PR.movie_rate(analysis_for(spark, data_dir).enriched(), as_of_year)


MOVIE_RATE_SQL = B.ENRICHED + """
SELECT movie_id, any_value(year) AS year, count(*) AS n, avg(rating) AS avg_rating,
       CAST(2023 - any_value(year) AS INTEGER) AS years,
       CASE WHEN 2023 - any_value(year) > 0 THEN count(*) / (2023 - any_value(year)) END AS rate
FROM E GROUP BY movie_id"""


def round_to_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean rating time with its nearest Sunday 00:00 UTC."""
    r = analysis_for(spark, data_dir).clean
    return r.select("user_id", "movie_id", "ts", C.round_to_week("ts").alias("week"))


_WEEK_SQL = "make_timestamp((floor((epoch(ts) + 43200) / 604800) * 604800 + 259200)::BIGINT * 1000000)"

ROUND_TO_WEEK_SQL = B.CLEAN + f" SELECT user_id, movie_id, ts, {_WEEK_SQL} AS week FROM R"


def weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean clean rating per rounded week."""
    return PR.weekly_mean_rating(analysis_for(spark, data_dir).clean)


WEEKLY_MEAN_RATING_SQL = B.CLEAN + f" SELECT {_WEEK_SQL} AS week, count(*) AS n, avg(rating) AS avg_rating FROM R GROUP BY 1"


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k most-rated movies (ties at the cut kept) with their names."""
    a = analysis_for(spark, data_dir)
    return PR.most_rated_movies(a.clean, a.catalog(), k)


MOST_RATED_MOVIES_SQL = B.CLEAN + "," + B.CATALOG_CTE.strip() + """,
N AS (SELECT movie_id, count(*) AS n FROM R GROUP BY movie_id)
SELECT N.movie_id, CAT.name, N.n, CAST(rank() OVER (ORDER BY N.n DESC) AS INTEGER) AS rank
FROM N LEFT JOIN CAT USING (movie_id)
WHERE N.n >= (SELECT min(n) FROM (SELECT n FROM N ORDER BY n DESC LIMIT 4))"""


def activity_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Log-scale histograms of ratings per movie and per user."""
    return PR.activity_histogram(analysis_for(spark, data_dir).clean, bins)


ACTIVITY_HISTOGRAM_SQL = B.CLEAN + """,
X AS (SELECT 'movie' AS entity, log10(count(*)) AS x FROM R GROUP BY movie_id
      UNION ALL SELECT 'user', log10(count(*)) FROM R GROUP BY user_id),
BO AS (SELECT entity, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 25 AS w FROM X GROUP BY entity),
BX AS (SELECT X.entity, CASE WHEN BO.w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 25) END AS bin
       FROM X JOIN BO USING (entity)),
GR AS (SELECT entity, lo, w, b AS bin FROM BO, range(1, 26) t(b))
SELECT GR.entity, CAST(GR.bin AS INTEGER) AS bin, pow(10, lo + (GR.bin - 1) * w) AS lo_n,
       pow(10, lo + GR.bin * w) AS hi_n, count(BX.bin) AS count
FROM GR LEFT JOIN BX ON BX.entity = GR.entity AND BX.bin = GR.bin
GROUP BY GR.entity, GR.bin, lo, w"""


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of plain movie effects, plain user effects and raw user means."""
    a = analysis_for(spark, data_dir)
    vals = (
        a.movie_effect(0.0).select(F.lit("movie_effect").alias("series"), F.col("b_movie").alias("value"))
        .unionByName(a.user_effect(0.0, 0.0).select(F.lit("user_effect").alias("series"), F.col("b_user").alias("value")))
        .unionByName(a.train().groupBy("user_id").agg(F.avg("rating").alias("value")).select(
            F.lit("user_mean").alias("series"), "value"))
    )
    return PR.effect_histogram(vals)


def clean_display_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display title per movie: the name with its first ', The' removed."""
    return CL.clean_display_title(analysis_for(spark, data_dir).catalog())


CLEAN_DISPLAY_TITLE_SQL = B.CATALOG + """
SELECT movie_id, name, regexp_replace(name, '(?s)^(.*?), The', '\\1') AS display_title FROM CAT"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre piece."""
    return CL.explode_genres(analysis_for(spark, data_dir).movies())


EXPLODE_GENRES_SQL = """
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre, CAST(len(string_split(genres, '|')) AS INTEGER) AS n_genres
FROM movies"""


def rating_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of valid rating times and landing times of the raw log, and weeks of the clean log."""
    a = analysis_for(spark, data_dir)
    return PR.rating_time_range(a.ratings(), a.clean)


RATING_TIME_RANGE_SQL = B.CLEAN + f"""
SELECT (SELECT make_timestamp(min(rated_s) * 1000000) FROM movie_ratings WHERE rated_s >= 1 AND rated_s < 4102444800) AS first_rated,
       (SELECT make_timestamp(max(rated_s) * 1000000) FROM movie_ratings WHERE rated_s >= 1 AND rated_s < 4102444800) AS last_rated,
       (SELECT min(ingested_at) FROM movie_ratings) AS first_ingested,
       (SELECT max(ingested_at) FROM movie_ratings) AS last_ingested,
       (SELECT count(DISTINCT {_WEEK_SQL}) FROM R) AS n_weeks"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and movies, grid cells and density of the clean log."""
    return PR.dataset_profile(analysis_for(spark, data_dir).clean)


DATASET_PROFILE_SQL = B.CLEAN + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) * count(DISTINCT movie_id) AS cells,
       count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) AS density FROM R"""


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and sketched distinct users and movies of the raw log, one pass."""
    return PR.approx_dataset_profile(analysis_for(spark, data_dir).ratings())


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: exact raw rows and sketched distinct raters."""
    return PR.approx_distinct_raters(analysis_for(spark, data_dir).ratings())


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched rating quartiles of the clean log, exact least and greatest."""
    return PR.approx_rating_quartiles(analysis_for(spark, data_dir).clean)


def hot_movie_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Raw rows and share of all rows for the k most-logged movies (ties kept)."""
    return PR.hot_movie_share(analysis_for(spark, data_dir).ratings(), k)


HOT_MOVIE_SHARE_SQL = """
WITH N AS (SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY movie_id)
SELECT movie_id, n, n / (SELECT count(*) FROM movie_ratings) AS share FROM N
WHERE n >= (SELECT min(n) FROM (SELECT n FROM N ORDER BY n DESC LIMIT 20))"""


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each defect kind in the raw rating log."""
    a = analysis_for(spark, data_dir)
    return QA.rating_quality_report(a.ratings(), a.movies())


RATING_QUALITY_REPORT_SQL = """
WITH C AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)) AS off_scale_rating,
         count(*) FILTER (WHERE rated_s IS NULL) AS null_time,
         count(*) FILTER (WHERE rated_s IS NOT NULL AND NOT (rated_s >= 1 AND rated_s < 4102444800)) AS bad_time,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)) AS exact_copies,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)) AS repeated_keys,
         count(*) FILTER (WHERE rated_s >= 1 AND rated_s < 4102444800
                          AND epoch_us(ingested_at) > (rated_s + 86400) * 1000000) AS late_rows,
         count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie
  FROM movie_ratings)
SELECT k AS "check", v AS n, v / rows AS share FROM C,
  (VALUES ('rows'), ('null_rating'), ('off_scale_rating'), ('null_time'), ('bad_time'), ('exact_copies'),
          ('repeated_keys'), ('late_rows'), ('unknown_movie')) t(k),
  LATERAL (SELECT CASE k WHEN 'rows' THEN rows WHEN 'null_rating' THEN null_rating
                         WHEN 'off_scale_rating' THEN off_scale_rating WHEN 'null_time' THEN null_time
                         WHEN 'bad_time' THEN bad_time WHEN 'exact_copies' THEN exact_copies
                         WHEN 'repeated_keys' THEN repeated_keys WHEN 'late_rows' THEN late_rows
                         ELSE unknown_movie END AS v)"""
