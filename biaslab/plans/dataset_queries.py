"""Tables derived from the log and the catalog for further work: features and a catalog without doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biaslab.operators import duplicates
from biaslab.operators import history
from biaslab.plans import base_sql as B
from biaslab.plans.analysis import analysis_for


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with what was known of its user and movie just before it."""
    return history.rating_history_features(analysis_for(spark, data_dir).ratings())


# A valid rating holds from its second until the user's next valid rating of the same movie.
RATING_HISTORY_FEATURES_SQL = B.CLEAN + """,
EV AS (SELECT user_id, movie_id, rating, rated_s FROM movie_ratings
       WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND rated_s >= 1 AND rated_s < 4102444800
       QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_s ORDER BY ingested_at DESC, rating DESC) = 1),
HO AS (SELECT *, lead(rated_s) OVER (PARTITION BY user_id, movie_id ORDER BY rated_s) AS until FROM EV),
RS AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS s FROM R),
HU AS (SELECT RS.user_id, RS.movie_id, count(*) AS n, avg(h.rating) AS mean FROM RS JOIN HO h
       ON h.user_id = RS.user_id AND h.rated_s < RS.s AND (h.until IS NULL OR h.until >= RS.s) GROUP BY ALL),
HM AS (SELECT RS.user_id, RS.movie_id, count(*) AS n, avg(h.rating) AS mean FROM RS JOIN HO h
       ON h.movie_id = RS.movie_id AND h.rated_s < RS.s AND (h.until IS NULL OR h.until >= RS.s) GROUP BY ALL)
SELECT R.user_id, R.movie_id, R.rating, R.ts, coalesce(HU.n, 0) AS user_n, HU.mean AS user_mean,
       coalesce(HM.n, 0) AS movie_n, HM.mean AS movie_mean
FROM R LEFT JOIN HU USING (user_id, movie_id) LEFT JOIN HM USING (user_id, movie_id)"""


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log with the ratings of each movie's doubles moved to one surviving id.

    The map from every catalog id to its survivor and the catalog of survivors are written beside it."""
    a = analysis_for(spark, data_dir)
    survivors = a.ws.stage("movie_survivors", lambda: duplicates.movie_survivors(a.catalog(), a.clean))
    a.ws.stage("surviving_movies", lambda: a.catalog().join(survivors.where("movie_id = survivor"), "movie_id", "left_semi"))
    return duplicates.move_ratings(a.clean, survivors)


MERGE_DUPLICATE_MOVIES_SQL = B.with_stages(B.CLEAN_RATINGS_CTE, B.CATALOG_CTE) + """,
NR AS (SELECT CAT.movie_id, year, count(R.movie_id) AS n,
              regexp_replace(trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), ' +', ' ', 'g') AS plain
       FROM CAT LEFT JOIN R ON R.movie_id = CAT.movie_id GROUP BY ALL),
SV AS (SELECT movie_id, CASE WHEN year IS NULL THEN movie_id
              ELSE first_value(movie_id) OVER (PARTITION BY year, plain ORDER BY n DESC, movie_id) END AS survivor FROM NR)
SELECT user_id, coalesce(survivor, R.movie_id) AS movie_id, rating, ts, R.movie_id AS rated_as
FROM R LEFT JOIN SV ON SV.movie_id = R.movie_id
QUALIFY row_number() OVER (PARTITION BY user_id, coalesce(survivor, R.movie_id) ORDER BY ts DESC, rating DESC, R.movie_id) = 1"""
