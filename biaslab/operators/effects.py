"""Additive bias effects, their penalty sweeps and their test error.

Effects are keyed DataFrames. A residual is always computed by joining earlier effect
tables to the rating rows on their keys; the effect tables are small next to the
ratings and adaptive execution broadcasts them when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biaslab.workspace import written

# Penalties of the final model: movie effect, then user effect.
MOVIE_LAMBDA = 2.3
USER_LAMBDA = 4.8
# The sweep grid: i/10 for i = 0..100.
GRID_STEPS = 100
GRID_DIVISOR = 10.0


def mean_rating(df: DataFrame, col: str = "rating") -> float | None:
    """Mean of a column as a driver-side scalar (one aggregate, combined map-side)."""
    return df.agg(F.avg(col)).first()[0]


def key_effect(df: DataFrame, key: str, residual: Column, lam: float, out: str) -> DataFrame:
    """Per key: n rows and sum(residual) / (n + lam). lam 0 is the plain mean."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(residual).alias("_s"))
        .select(key, "n", (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias(out))
    )


def movie_effect(train: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """b_movie = sum(rating - mu) / (n + lam) per movie.

    Sums of half stars are exact, so movies with equal counts and sums get equal effects.
    """
    g = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_s"))
    return g.select("movie_id", "n", ((F.col("_s") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(float(lam)))).alias("b_movie"))


def user_effect(train: DataFrame, mu: float, movies: DataFrame, lam: float = 0.0) -> DataFrame:
    """b_user = sum(rating - mu - b_movie) / (n + lam) per user."""
    return user_effects(train, mu, movies.select("movie_id", "b_movie"), {"b_user": ("b_movie", lam)})


def user_effects(train: DataFrame, mu: float, movies: DataFrame, effects: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Several user effects in one pass: `effects` maps each to its movie effect, a column of `movies`, and its penalty."""
    r = train.select("user_id", "movie_id", "rating").join(movies, "movie_id", "left")
    sums = [F.sum(F.col("rating") - F.lit(mu) - F.col(movie)).alias(f"_s_{out}") for out, (movie, _) in effects.items()]
    shrunk = [(F.col(f"_s_{out}") / (F.col("n") + F.lit(float(lam)))).alias(out) for out, (_, lam) in effects.items()]
    return r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *sums).select("user_id", "n", *shrunk)


def rmse(df: DataFrame, label: str, pred: Column | str) -> DataFrame:
    """One row: rmse over rows with a prediction, n_scored, and n_rows."""
    p = F.col(pred) if isinstance(pred, str) else pred
    err = F.col(label) - p
    return df.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(err).alias("n_scored"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def with_grid(df: DataFrame) -> DataFrame:
    """Each row once per grid penalty: lambda = 0.0, 0.1, ..., 10.0."""
    i = F.explode(F.sequence(F.lit(0), F.lit(GRID_STEPS))).alias("_i")
    return df.select("*", i).withColumn("lambda", F.col("_i") / F.lit(GRID_DIVISOR)).drop("_i")


def sweep(train_stats: DataFrame, test_moments: DataFrame, key: str) -> DataFrame:
    """Test error of b = s / (n + lambda) at every grid penalty, in one pass over keys.

    train_stats: key, n, s (train count and residual sum). test_moments: key, c, e1, e2
    (test count, residual sum and sum of squares). For a key with effect b the squared
    test error is e2 - 2*b*e1 + c*b*b, so the work is keys x grid rather than rows x grid.
    """
    return grid_errors(train_stats.join(test_moments, key, "inner"))


def grid_errors(sums: DataFrame) -> DataFrame:
    """Error over all rows of `sums` (n, s, c, e1, e2 as in `sweep`) at every grid penalty."""
    b = F.col("s") / (F.col("n") + F.col("lambda"))
    per = with_grid(sums.select("c", "e1", "e2", "n", "s")).select(
        "lambda", "c", (F.col("e2") - F.lit(2.0) * b * F.col("e1") + F.col("c") * b * b).alias("sse")
    )
    res = per.groupBy("lambda").agg(F.sum("sse").alias("sse"), F.sum("c").alias("n_scored"))
    return res.select(
        "lambda", F.sqrt(F.col("sse") / F.col("n_scored")).alias("rmse"), F.col("n_scored").cast("long")
    )


def mark_best(df: DataFrame) -> DataFrame:
    """best is true on the one row of least rmse, the smallest lambda on a tie."""
    # The sweep has one row per grid penalty (101), so one window over it is cheap.
    least = F.min(F.struct("rmse", "lambda")).over(Window.partitionBy(F.lit(0)))
    return df.select(*df.columns, (F.col("lambda") == least["lambda"]).alias("best"))


def moments(df: DataFrame, key: str, residual: Column) -> DataFrame:
    """Per key: count, sum and sum of squares of a residual."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("c"), F.sum(residual).alias("e1"), F.sum(residual * residual).alias("e2")
    )


def sums(df: DataFrame, key: str, residual: Column) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(residual).alias("s"))


def tune_movie_lambda(train: DataFrame, test: DataFrame, mu: float) -> DataFrame:
    """Test rmse of mu + shrunk movie effect at each grid penalty, with the best marked."""
    r = F.col("rating") - F.lit(mu)
    return mark_best(sweep(sums(train, "movie_id", r), moments(test, "movie_id", r), "movie_id"))


def tune_user_lambda(train: DataFrame, test: DataFrame, mu: float, movie_lambda: float = MOVIE_LAMBDA) -> DataFrame:
    """Test rmse of mu + shrunk movie + shrunk user effect at each user penalty.

    Test rows whose user has no train rows cannot be scored and are left out.
    """
    bm = written(movie_effect(train, mu, movie_lambda).select("movie_id", "b_movie"))
    r = F.col("rating") - F.lit(mu) - F.col("b_movie")
    tr = sums(train.join(bm, "movie_id"), "user_id", r)
    te = moments(test.join(bm, "movie_id"), "user_id", r)
    return mark_best(sweep(tr, te, "user_id")).select("lambda", "rmse", "n_scored", "best")


def predict_biases(rows: DataFrame, mu: float, movies: DataFrame, users: DataFrame) -> DataFrame:
    """rows plus pred = mu + b_movie + b_user (null when either effect is missing), unclipped."""
    j = rows.join(movies.select("movie_id", "b_movie"), "movie_id", "left").join(
        users.select("user_id", "b_user"), "user_id", "left"
    )
    return j.withColumn("pred", F.lit(mu) + F.col("b_movie") + F.col("b_user"))


BASELINE_METHODS = ["mean", "movie", "movie_user", "reg_movie", "reg_movie_user", "reg_movie_reg_user"]


def baseline_leaderboard(train: DataFrame, test: DataFrame, mu: float) -> DataFrame:
    """Test rmse of the six baseline models, all scored in one scan of the test rows."""
    plain, shrunk = (movie_effect(train, mu, lam).select("movie_id", F.col("b_movie").alias(out)) for out, lam in (("m0", 0.0), ("mr", MOVIE_LAMBDA)))
    movies = written(plain.join(shrunk, "movie_id"))
    users = written(user_effects(train, mu, movies, {"u0": ("m0", 0.0), "ur": ("mr", USER_LAMBDA)}).drop("n"))
    j = test.select("user_id", "movie_id", "rating").join(movies, "movie_id", "left").join(users, "user_id", "left")
    mu_ = F.lit(mu)
    preds = {
        "mean": mu_,
        "movie": mu_ + F.col("m0"),
        "movie_user": mu_ + F.col("m0") + F.col("u0"),
        "reg_movie": mu_ + F.col("mr"),
        "reg_movie_user": mu_ + F.col("mr") + F.col("u0"),
        "reg_movie_reg_user": mu_ + F.col("mr") + F.col("ur"),
    }
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for name, p in preds.items():
        e = F.col("rating") - p
        aggs += [F.sum(e * e).alias(f"sse_{name}"), F.count(e).alias(f"n_{name}")]
    one = j.agg(*aggs)
    stack = ", ".join(f"'{m}', sse_{m}, n_{m}" for m in BASELINE_METHODS)
    long = one.selectExpr("n_test", f"stack({len(BASELINE_METHODS)}, {stack}) as (method, sse, n_scored)")
    return long.select(
        "method",
        F.sqrt(F.try_divide(F.col("sse"), F.col("n_scored"))).alias("rmse"),
        F.col("n_scored").cast("long"),
        F.col("n_test").cast("long"),
    )
