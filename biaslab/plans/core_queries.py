"""Queries over the clean log, the splits and the baseline bias effects.

Each query takes (spark, data_dir) and returns a DataFrame; the stages it builds on are
written once per input and reused. The *_SQL constants state the same results in DuckDB
SQL over the input tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import clean as CL
from biaslab.operators import effects as E
from biaslab.operators.relational import top_k_with_ties
from biaslab.plans import base_sql as B
from biaslab.plans.analysis import analysis_for


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rating log, written as a table keyed by user and movie."""
    return analysis_for(spark, data_dir).clean


CLEAN_RATINGS_SQL = B.CLEAN + " SELECT user_id, movie_id, rating, ts FROM R"


def parse_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalog: name and release year split from each title."""
    return analysis_for(spark, data_dir).catalog()


PARSE_MOVIE_TITLES_SQL = B.CATALOG + " SELECT movie_id, title, name, year, genres FROM CAT"


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with its movie's title, name, year and genres."""
    return analysis_for(spark, data_dir).enriched()


ENRICH_RATINGS_SQL = B.ENRICHED + " SELECT * FROM E"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating labelled 'dev' or 'holdout' (stratified tenth, cold starts repaired)."""
    return analysis_for(spark, data_dir).holdout_table.drop("candidate")


HOLDOUT_SPLIT_SQL = B.HOLDOUT + " SELECT user_id, movie_id, rating, ts, name, year, genres, split FROM H"


def per_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dev rating labelled 'train', 'test' or 'dropped'."""
    return analysis_for(spark, data_dir).inner_table


PER_USER_SPLIT_SQL = B.SPLIT + " SELECT * FROM U"


def holdout_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the holdout split and its cold-start repair moved rows."""
    h = analysis_for(spark, data_dir).holdout_table
    is_h = F.col("split") == "holdout"
    return h.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("candidate"), 1)).alias("candidates"),
        F.count(F.when(F.col("candidate") & ~is_h, 1)).alias("moved_to_dev"),
        F.count(F.when(is_h, 1)).alias("holdout_rows"),
        F.count(F.when(~is_h, 1)).alias("dev_rows"),
        F.count_distinct(F.when(~is_h, F.col("user_id"))).alias("dev_users"),
        F.count_distinct(F.when(~is_h, F.col("movie_id"))).alias("dev_movies"),
        F.count_distinct(F.when(is_h, F.col("user_id"))).alias("holdout_users"),
        F.count_distinct(F.when(is_h, F.col("movie_id"))).alias("holdout_movies"),
    ).select(*[F.col(c).cast("long") for c in [
        "rows", "candidates", "moved_to_dev", "holdout_rows", "dev_rows",
        "dev_users", "dev_movies", "holdout_users", "holdout_movies"]])


HOLDOUT_REPAIR_SUMMARY_SQL = B.HOLDOUT + """
SELECT count(*) AS rows, count(*) FILTER (WHERE cand) AS candidates,
       count(*) FILTER (WHERE cand AND split = 'dev') AS moved_to_dev,
       count(*) FILTER (WHERE split = 'holdout') AS holdout_rows,
       count(*) FILTER (WHERE split = 'dev') AS dev_rows,
       count(DISTINCT user_id) FILTER (WHERE split = 'dev') AS dev_users,
       count(DISTINCT movie_id) FILTER (WHERE split = 'dev') AS dev_movies,
       count(DISTINCT user_id) FILTER (WHERE split = 'holdout') AS holdout_users,
       count(DISTINCT movie_id) FILTER (WHERE split = 'holdout') AS holdout_movies
FROM H"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu of the train rows, and the test rmse of predicting mu everywhere."""
    a = analysis_for(spark, data_dir)
    n_train = a.train().count()
    e = F.col("rating") - F.lit(a.mu)
    return a.test().agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.count(F.lit(1)).alias("n_test")).select(
        F.lit(a.mu).cast("double").alias("mu"),
        F.lit(n_train).cast("long").alias("n_train"),
        "rmse",
        F.col("n_test").cast("long"),
    )


GLOBAL_MEAN_SQL = B.SPLIT + """
SELECT (SELECT mu FROM M) AS mu, (SELECT count(*) FROM T) AS n_train,
       sqrt(avg((rating - (SELECT mu FROM M)) ^ 2)) AS rmse, count(*) AS n_test FROM V"""


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain movie bias: mean deviation of each movie's train ratings from mu."""
    return analysis_for(spark, data_dir).movie_effect(0.0)


MOVIE_EFFECT_SQL = B.SPLIT + """
SELECT movie_id, count(*) AS n, avg(rating - (SELECT mu FROM M)) AS b_movie FROM T GROUP BY movie_id"""


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain user bias on residuals after mu and the plain movie bias."""
    return analysis_for(spark, data_dir).user_effect(0.0, 0.0)


_EFFECTS_CTES = """
BM0 AS (SELECT movie_id, count(*) AS n, avg(rating - (SELECT mu FROM M)) AS b_movie FROM T GROUP BY movie_id),
BU0 AS (SELECT T.user_id, count(*) AS n, avg(T.rating - (SELECT mu FROM M) - BM0.b_movie) AS b_user
        FROM T JOIN BM0 USING (movie_id) GROUP BY T.user_id),
BMR AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT mu FROM M)) / (count(*) + 2.3) AS b_movie
        FROM T GROUP BY movie_id),
BUR AS (SELECT T.user_id, count(*) AS n, sum(T.rating - (SELECT mu FROM M) - BMR.b_movie) / (count(*) + 4.8) AS b_user
        FROM T JOIN BMR USING (movie_id) GROUP BY T.user_id)"""

USER_EFFECT_SQL = B.split_with(_EFFECTS_CTES) + " SELECT user_id, n, b_user FROM BU0"


def regularized_movie_effect(spark: SparkSession, data_dir: str, lam: float = E.MOVIE_LAMBDA) -> DataFrame:
    """Shrunk movie bias: sum of deviations over (n + lambda)."""
    return analysis_for(spark, data_dir).movie_effect(lam)


REGULARIZED_MOVIE_EFFECT_SQL = B.split_with(_EFFECTS_CTES) + " SELECT movie_id, n, b_movie FROM BMR"


def regularized_user_effect(
    spark: SparkSession, data_dir: str, lambda_movie: float = E.MOVIE_LAMBDA, lambda_user: float = E.USER_LAMBDA
) -> DataFrame:
    """Shrunk user bias on residuals after the shrunk movie bias."""
    return analysis_for(spark, data_dir).user_effect(lambda_movie, lambda_user)


REGULARIZED_USER_EFFECT_SQL = B.split_with(_EFFECTS_CTES) + " SELECT user_id, n, b_user FROM BUR"


def tune_movie_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rmse of mu + shrunk movie bias at penalties 0.0 .. 10.0, best marked."""
    a = analysis_for(spark, data_dir)
    return E.tune_movie_lambda(a.train(), a.test(), a.mu).select("lambda", "rmse", "best")


TUNE_MOVIE_LAMBDA_SQL = B.split_with("""
G AS (SELECT i / 10.0 AS lam FROM range(0, 101) r(i)),
TS AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT mu FROM M)) AS s FROM T GROUP BY movie_id),
R2 AS (SELECT lam, sqrt(avg((V.rating - (SELECT mu FROM M) - TS.s / (TS.n + lam)) ^ 2)) AS rmse
       FROM V JOIN TS USING (movie_id) CROSS JOIN G GROUP BY lam)""") + """
SELECT lam AS "lambda", rmse, lam = (SELECT arg_min(lam, (rmse, lam)) FROM R2) AS best FROM R2"""


def tune_user_lambda(spark: SparkSession, data_dir: str, lambda_movie: float = E.MOVIE_LAMBDA) -> DataFrame:
    """Test rmse of mu + shrunk movie + shrunk user bias at user penalties 0.0 .. 10.0."""
    a = analysis_for(spark, data_dir)
    return E.tune_user_lambda(a.train(), a.test(), a.mu, lambda_movie)


TUNE_USER_LAMBDA_SQL = B.split_with(_EFFECTS_CTES, """
G AS (SELECT i / 10.0 AS lam FROM range(0, 101) r(i)),
US AS (SELECT T.user_id, count(*) AS n, sum(T.rating - (SELECT mu FROM M) - BMR.b_movie) AS s
       FROM T JOIN BMR USING (movie_id) GROUP BY T.user_id),
R2 AS (SELECT lam,
              sqrt(avg((V.rating - (SELECT mu FROM M) - BMR.b_movie - US.s / (US.n + lam)) ^ 2)) AS rmse,
              count(*) AS n_scored
       FROM V JOIN BMR USING (movie_id) JOIN US USING (user_id) CROSS JOIN G GROUP BY lam)""") + """
SELECT lam AS "lambda", rmse, n_scored, lam = (SELECT arg_min(lam, (rmse, lam)) FROM R2) AS best FROM R2"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of every test row from mu, shrunk movie and shrunk user bias, unclipped."""
    a = analysis_for(spark, data_dir)
    bm = a.movie_effect(E.MOVIE_LAMBDA)
    bu = a.user_effect(E.MOVIE_LAMBDA, E.USER_LAMBDA)
    p = E.predict_biases(a.test(), a.mu, bm, bu)
    return p.select("user_id", "movie_id", "rating", "pred", (F.col("rating") - F.col("pred")).alias("err"))


PREDICT_RATINGS_SQL = B.split_with(_EFFECTS_CTES) + """
SELECT V.user_id, V.movie_id, V.rating, (SELECT mu FROM M) + BMR.b_movie + BUR.b_user AS pred,
       V.rating - ((SELECT mu FROM M) + BMR.b_movie + BUR.b_user) AS err
FROM V LEFT JOIN BMR USING (movie_id) LEFT JOIN BUR USING (user_id)"""


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rmse of the six baseline models, scored in one pass over the test rows."""
    a = analysis_for(spark, data_dir)
    return E.baseline_leaderboard(a.train(), a.test(), a.mu)


BASELINE_LEADERBOARD_SQL = B.split_with(_EFFECTS_CTES, """
PB AS (SELECT V.rating, (SELECT mu FROM M) AS mu, BM0.b_movie AS m0, BMR.b_movie AS mr, BU0.b_user AS u0, BUR.b_user AS ur
      FROM V LEFT JOIN BM0 USING (movie_id) LEFT JOIN BMR USING (movie_id)
             LEFT JOIN BU0 USING (user_id) LEFT JOIN BUR USING (user_id)),
L AS (
  SELECT 'mean' AS method, mu AS pred, rating FROM PB UNION ALL
  SELECT 'movie', mu + m0, rating FROM PB UNION ALL
  SELECT 'movie_user', mu + m0 + u0, rating FROM PB UNION ALL
  SELECT 'reg_movie', mu + mr, rating FROM PB UNION ALL
  SELECT 'reg_movie_user', mu + mr + u0, rating FROM PB UNION ALL
  SELECT 'reg_movie_reg_user', mu + mr + ur, rating FROM PB)""") + """
SELECT method, sqrt(avg((rating - pred) ^ 2)) AS rmse, count(pred) AS n_scored, count(*) AS n_test
FROM L GROUP BY method"""


def small_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose plain train mean exceeds 4.5 on more than one rating, beside their test mean."""
    a = analysis_for(spark, data_dir)
    bm = a.movie_effect(0.0).withColumn("train_mean", F.lit(a.mu) + F.col("b_movie"))
    keep = bm.where((F.col("train_mean") > 4.5) & (F.col("n") > 1))
    test_mean = a.test().groupBy("movie_id").agg(F.avg("rating").alias("test_mean"))
    return (
        keep.join(test_mean, "movie_id", "left")
        .join(a.catalog().select("movie_id", "name"), "movie_id", "left")
        .select("movie_id", "name", "train_mean", F.col("n").cast("long"), "test_mean")
    )


SMALL_SAMPLE_AUDIT_SQL = B.split_with(_EFFECTS_CTES) + """
SELECT BM0.movie_id, CAT.name, (SELECT mu FROM M) + BM0.b_movie AS train_mean, BM0.n,
       (SELECT avg(rating) FROM V WHERE V.movie_id = BM0.movie_id) AS test_mean
FROM BM0 LEFT JOIN CAT USING (movie_id)
WHERE (SELECT mu FROM M) + BM0.b_movie > 4.5 AND BM0.n > 1"""


def top_movies_regularized(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k movies with the largest shrunk bias (ties kept), with name, n and test mean."""
    a = analysis_for(spark, data_dir)
    bm = a.movie_effect(E.MOVIE_LAMBDA)
    top = top_k_with_ties(bm, "b_movie", k)
    test_mean = a.test().groupBy("movie_id").agg(F.avg("rating").alias("test_mean"))
    return (
        top.join(test_mean, "movie_id", "left")
        .join(a.catalog().select("movie_id", "name"), "movie_id", "left")
        .select(
            "movie_id", "name", F.col("n").cast("long"),
            (F.lit(a.mu) + F.col("b_movie")).alias("shrunk_mean"), "test_mean", "rank",
        )
    )


TOP_MOVIES_REGULARIZED_SQL = B.split_with(_EFFECTS_CTES, """
RK AS (SELECT *, rank() OVER (ORDER BY b_movie DESC) AS rnk FROM BMR)""") + """
SELECT RK.movie_id, CAT.name, RK.n, (SELECT mu FROM M) + RK.b_movie AS shrunk_mean,
       (SELECT avg(rating) FROM V WHERE V.movie_id = RK.movie_id) AS test_mean, CAST(RK.rnk AS INTEGER) AS rank
FROM RK LEFT JOIN CAT USING (movie_id)
WHERE RK.b_movie >= (SELECT min(b_movie) FROM (SELECT b_movie FROM BMR ORDER BY b_movie DESC LIMIT 5))"""


def movie_effect_shrinkage(spark: SparkSession, data_dir: str, lam: float = E.MOVIE_LAMBDA) -> DataFrame:
    """Per movie: plain and shrunk bias and the pull between them."""
    a = analysis_for(spark, data_dir)
    r = F.col("rating") - F.lit(a.mu)
    g = a.train().groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"))
    plain = F.col("s") / F.col("n")
    shrunk = F.col("s") / (F.col("n") + F.lit(lam))
    return g.select("movie_id", F.col("n").cast("long"), plain.alias("plain"), shrunk.alias("shrunk"),
                    (plain - shrunk).alias("pull"))


MOVIE_EFFECT_SHRINKAGE_SQL = B.split_with(_EFFECTS_CTES) + """
SELECT movie_id, BM0.n, BM0.b_movie AS plain, BMR.b_movie AS shrunk, BM0.b_movie - BMR.b_movie AS pull
FROM BM0 JOIN BMR USING (movie_id)"""


def cold_start_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose user has no train rows, so additive effects cannot score them."""
    a = analysis_for(spark, data_dir)
    return a.test().join(a.train().select("user_id").distinct(), "user_id", "left_anti").select(
        "user_id", "movie_id", "rating"
    )


COLD_START_TEST_ROWS_SQL = B.SPLIT + """
SELECT user_id, movie_id, rating FROM V WHERE user_id NOT IN (SELECT user_id FROM T)"""


def distinct_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie with train ratings: name, year, genres and its train count."""
    t = analysis_for(spark, data_dir).train()
    return t.groupBy("movie_id").agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.first("year", ignorenulls=True).alias("year"),
        F.first("genres", ignorenulls=True).alias("genres"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )


DISTINCT_RATED_MOVIES_SQL = B.SPLIT + """
SELECT movie_id, any_value(name) AS name, any_value(year) AS year, any_value(genres) AS genres, count(*) AS n
FROM T GROUP BY movie_id"""


def sample_users(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n dev users with the smallest md5('2023:user_id'), with their dev row counts."""
    dev = analysis_for(spark, data_dir).dev()
    counts = dev.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
    return counts.orderBy(C.seeded_md5("2023", "user_id")).limit(n)


SAMPLE_USERS_SQL = B.SPLIT + """
SELECT user_id, count(*) AS n FROM D GROUP BY user_id
ORDER BY md5('2023:' || CAST(user_id AS VARCHAR)) LIMIT 100"""


def incidence_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Rated-or-not grid of the sampled users against up to n movies they rated."""
    a = analysis_for(spark, data_dir)
    dev = a.dev().select("user_id", "movie_id")
    users = sample_users(spark, data_dir, n).select("user_id")
    rated = dev.join(F.broadcast(users), "user_id", "left_semi")
    movie_ids = [
        r[0] for r in rated.select("movie_id").distinct().orderBy(C.seeded_md5("2023", "movie_id")).limit(n).collect()
    ]
    grid = users.select("user_id", F.explode(F.array(*[F.lit(m).cast("long") for m in movie_ids])).alias("movie_id")) \
        if movie_ids else users.select("user_id", F.lit(None).cast("long").alias("movie_id")).where(F.lit(False))
    hits = rated.where(F.col("movie_id").isin(movie_ids)).withColumn("rated", F.lit(True)) if movie_ids else None
    if hits is None:
        return grid.withColumn("rated", F.lit(False))
    return grid.join(hits, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.coalesce(F.col("rated"), F.lit(False)).alias("rated")
    )


INCIDENCE_SAMPLE_SQL = B.split_with("""
SU AS (SELECT user_id FROM D GROUP BY user_id ORDER BY md5('2023:' || CAST(user_id AS VARCHAR)) LIMIT 100),
SM AS (SELECT DISTINCT movie_id FROM D WHERE user_id IN (SELECT user_id FROM SU)
       ORDER BY md5('2023:' || CAST(movie_id AS VARCHAR)) LIMIT 100)""") + """
SELECT SU.user_id, SM.movie_id,
       EXISTS (SELECT 1 FROM D WHERE D.user_id = SU.user_id AND D.movie_id = SM.movie_id) AS rated
FROM SU CROSS JOIN SM"""


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n dev rows by (user_id, movie_id)."""
    return analysis_for(spark, data_dir).dev().orderBy("user_id", "movie_id").limit(n)


PREVIEW_RATINGS_SQL = B.SPLIT + """
SELECT user_id, movie_id, rating, ts, name, year, genres FROM D ORDER BY user_id, movie_id LIMIT 10"""


def top_movies_user_pivot(
    spark: SparkSession, data_dir: str, k: int = 4, first_user: int = 18, last_user: int = 34
) -> DataFrame:
    """Dev ratings of users first_user..last_user for the k most-rated dev movies, long form.

    One row per (user, movie) of the grid; rating is null where the user did not rate the
    movie. Pivot it on display_title for the wide form.
    """
    a = analysis_for(spark, data_dir)
    dev = a.dev()
    counts = dev.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_with_ties(counts, "n", k).select("movie_id")
    movie_ids = [r[0] for r in top.collect()]
    if not movie_ids:
        return spark.createDataFrame([], "user_id bigint, movie_id bigint, display_title string, rating double")
    span = dev.where(F.col("user_id").between(first_user, last_user) & F.col("movie_id").isin(movie_ids))
    users = span.select("user_id").distinct()
    grid = users.select("user_id", F.explode(F.array(*[F.lit(m).cast("long") for m in movie_ids])).alias("movie_id"))
    titles = CL.clean_display_title(a.catalog()).select("movie_id", "display_title")
    return (
        grid.join(span.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "left")
        .join(titles, "movie_id", "left")
        .select("user_id", "movie_id", "display_title", "rating")
    )


TOP_MOVIES_USER_PIVOT_SQL = B.split_with("""
DC AS (SELECT movie_id, count(*) AS n FROM D GROUP BY movie_id),
TM AS (SELECT movie_id FROM DC WHERE n >= (SELECT min(n) FROM (SELECT n FROM DC ORDER BY n DESC LIMIT 4))),
SPAN AS (SELECT * FROM D WHERE user_id BETWEEN 18 AND 34 AND movie_id IN (SELECT movie_id FROM TM)),
SU AS (SELECT DISTINCT user_id FROM SPAN)""") + """
SELECT SU.user_id, TM.movie_id, regexp_replace(CAT.name, '(?s)^(.*?), The', '\\1') AS display_title, SPAN.rating
FROM SU CROSS JOIN TM LEFT JOIN SPAN ON SPAN.user_id = SU.user_id AND SPAN.movie_id = TM.movie_id
LEFT JOIN CAT ON CAT.movie_id = TM.movie_id"""
