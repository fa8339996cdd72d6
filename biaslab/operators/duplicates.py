"""Catalog entries that are one movie under several ids."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def movie_survivors(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, survivor for every movie of the typed catalog.

    Movies of the same year and name are the same. The case of A to Z and the number of spaces
    don't matter. The most rated one survives, the smallest id on a tie. Movies without a year
    survive as themselves.
    """
    plain = F.regexp_replace(F.trim(F.translate("name", string.ascii_uppercase, string.ascii_lowercase)), " +", " ")
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    movies = catalog.select("movie_id", "year", plain.alias("plain")).join(counts, "movie_id", "left")
    order = F.struct(F.coalesce("n", F.lit(0)), -F.col("movie_id"))
    best = movies.where("year is not null").groupBy("year", "plain").agg(F.max_by("movie_id", order).alias("best"))
    return movies.join(best, ["year", "plain"], "left").select("movie_id", F.coalesce("best", "movie_id").alias("survivor"))


def move_ratings(ratings: DataFrame, survivors: DataFrame) -> DataFrame:
    """The clean log with every rating under its movie's survivor, and `rated_as`, the id it had.

    Of a user's ratings for one survivor the latest stays, then the highest, then that of the
    smallest old id. Movies that `survivors` lacks keep their id.
    """
    moved = ratings.join(survivors, "movie_id", "left")
    last = F.max(F.struct("ts", "rating", (-F.col("movie_id")).alias("old"))).alias("w")
    kept = moved.groupBy("user_id", F.coalesce("survivor", "movie_id").alias("movie_id")).agg(last)
    return kept.select("user_id", "movie_id", "w.rating", "w.ts", (-F.col("w.old")).alias("rated_as"))
