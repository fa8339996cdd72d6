"""The bias model as it would have been used: each year predicted from all earlier years.

Sums by movie grow from year to year, so the log is not read again for every year. Only users who
rate again in a later year need a bias for that year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biaslab.operators import effects as E
from biaslab.workspace import written


def yearly_backtest(ratings: DataFrame, movie_lambda: float = E.MOVIE_LAMBDA, user_lambda: float = E.USER_LAMBDA) -> DataFrame:
    """year, n_train, n_test, n_known, rmse_mean, rmse for every year of `ratings` but the first.

    Movies and users without earlier ratings have effect 0."""
    rows = written(ratings.select("user_id", "movie_id", "rating", F.year("ts").alias("year")))
    # One row for each year.
    before = Window.partitionBy(F.lit(0)).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    years = years.select("year", F.sum("n").over(before).alias("n_train"), (F.sum("s").over(before) / F.sum("n").over(before)).alias("mu"))
    years = written(years.where("n_train is not null"))
    last = years.agg(F.max("year")).first()[0]
    rows = rows.where("year is not null")

    # A movie's sums up to a year hold for the years after it, up to its next year with ratings.
    by_year = Window.partitionBy("movie_id").orderBy("year")
    movies = rows.where(F.col("year") < last).groupBy("movie_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    movies = movies.select(
        "movie_id", F.sum("n").over(by_year).alias("n"), F.sum("s").over(by_year).alias("s"),
        F.sequence(F.col("year") + 1, F.coalesce(F.lead("year").over(by_year), F.lit(last))).alias("years"),
    )
    movies = movies.select("movie_id", "n", "s", F.explode("years").alias("year")).join(F.broadcast(years), "year")
    effect = (F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(movie_lambda))
    movies = written(movies.select("movie_id", "year", effect.alias("b_movie")))

    active = written(rows.groupBy("user_id").agg(F.collect_set("year").alias("years")).where(F.size("years") > 1))
    later = F.explode(F.filter("years", lambda y: y > F.col("seen"))).alias("year")
    earlier = rows.withColumnRenamed("year", "seen").join(active, "user_id").select("user_id", "movie_id", "rating", later)
    earlier = earlier.join(movies, ["movie_id", "year"]).join(F.broadcast(years), "year")
    users = earlier.groupBy("user_id", "year").agg(
        (F.sum(F.col("rating") - F.col("mu") - F.col("b_movie")) / (F.count(F.lit(1)) + F.lit(user_lambda))).alias("b_user")
    )

    tested = rows.join(F.broadcast(years), "year").join(movies, ["movie_id", "year"], "left").join(written(users), ["user_id", "year"], "left")
    plain = F.col("rating") - F.col("mu")
    error = plain - F.coalesce("b_movie", F.lit(0.0)) - F.coalesce("b_user", F.lit(0.0))
    return tested.groupBy("year").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("b_movie").isNotNull() & F.col("b_user").isNotNull()).alias("n_known"),
        F.sqrt(F.avg(plain * plain)).alias("rmse_mean"), F.sqrt(F.avg(error * error)).alias("rmse"),
    )
