"""Where a model errs, by kinds of ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C


def error_sums(rating: str = "rating", pred: str = "pred") -> list[Column]:
    """n_rows, n_scored, bias and rmse of a group of ratings; rows without a prediction aren't scored."""
    error = F.col(rating) - F.col(pred)
    return [F.count(F.lit(1)).alias("n_rows"), F.count(pred).alias("n_scored"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse")]


def error_report(scored: DataFrame) -> DataFrame:
    """dimension, segment and the error of its ratings.

    `scored` has rating, ts, genres, pred, and movie_n and user_n, the ratings that the fit had of
    the row's movie and user. A row counts once for each of its genres. Support is grouped by its number of
    digits: '1' for 1 to 9, '2' for 10 to 99.
    """
    def segment(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("segment"))

    one = F.array(
        segment("all", F.lit("all")),
        segment("rating", F.format_string("%.1f", "rating")),
        segment("year", F.year("ts")),
        segment("movie_support", F.length(F.col("movie_n").cast("string"))),
        segment("user_support", F.length(F.col("user_n").cast("string"))),
    )
    genres = F.transform(F.array_distinct(C.split_genres("genres")), lambda g: segment("genre", g))
    every = F.when(F.col("genres").isNull(), one).otherwise(F.concat(one, genres))
    return scored.select("rating", "pred", F.inline(every)).groupBy("dimension", "segment").agg(*error_sums())
