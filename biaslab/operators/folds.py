"""Both penalties chosen by cross-validation, from totals less each fold's own sums.

One aggregate holds the sums of every fold side by side, so each penalty's stage reads the
ratings once, whatever the number of folds and penalties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import effects as E
from biaslab.workspace import written

FOLDS = 5
SEED = "5"


def fold(folds: int = FOLDS) -> Column:
    """A row's fold: the first eight hex digits of its seeded md5, modulo the number of folds."""
    digits = F.substring(C.seeded_md5(SEED, "user_id", "movie_id"), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), F.lit(folds)).cast("int")


def _by_fold(rows: DataFrame, key: str, residuals: list[Column]) -> DataFrame:
    """(key, fold, n, s, c, e1, e2): outside each fold the count and sum of the fold's residual, and
    inside it the count, sum and sum of squares. Null residuals take no part."""
    sums = []
    for f, residual in enumerate(residuals):
        outside, inside = F.when(F.col("fold") != f, residual), F.when(F.col("fold") == f, residual)
        sums.append(F.struct(
            F.lit(f).alias("fold"), F.count(outside).alias("n"), F.sum(outside).alias("s"),
            F.count(inside).alias("c"), F.sum(inside).alias("e1"), F.sum(inside * inside).alias("e2"),
        ))
    return rows.groupBy(key).agg(F.array(*sums).alias("sums")).select(key, F.inline("sums"))


def fold_sweep(ratings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """penalty, lambda, rmse, n_scored, best: the error over all folds, each predicted from the others.

    The movie penalty is swept first. The user penalty is swept with the best movie penalty."""
    rows = written(ratings.select("user_id", "movie_id", "rating", fold(folds).alias("fold")))
    # One row for each fold.
    own = {r["fold"]: (r["n"], r["s"]) for r in rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).collect()}
    n, s = (sum(x[i] for x in own.values()) for i in (0, 1))
    rest = [(n - own.get(f, (0, 0))[0], s - own.get(f, (0, 0))[1]) for f in range(folds)]
    means = [F.lit(s / n if n else None).cast("double") for n, s in rest]

    movies = written(_by_fold(rows, "movie_id", [F.col("rating") - mu for mu in means]).where("n > 0"))
    by_movie = E.mark_best(E.grid_errors(movies.where("c > 0"))).withColumn("penalty", F.lit("movie"))
    by_movie = written(by_movie)
    best = by_movie.where("best").first()
    best = best["lambda"] if best else E.MOVIE_LAMBDA

    effect = F.col("s") / (F.col("n") + F.lit(best))
    effects = written(movies.groupBy("movie_id").agg(*[F.max(F.when(F.col("fold") == f, effect)).alias(f"b{f}") for f in range(folds)]))
    left = [F.col("rating") - mu - F.col(f"b{f}") for f, mu in enumerate(means)]
    users = _by_fold(rows.join(effects, "movie_id"), "user_id", left).where("n > 0 and c > 0")
    by_user = E.mark_best(E.grid_errors(users)).withColumn("penalty", F.lit("user"))
    return by_movie.unionByName(by_user).select("penalty", "lambda", "rmse", "n_scored", "best")
