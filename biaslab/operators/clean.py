"""Cleaning and typing of the rating log and the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """The clean log R: valid ratings, one row per (user_id, movie_id), the latest winning.

    A row is valid when its rating is on the half-star scale and rated_s is valid epoch
    seconds. Per key the row with the greatest rated_s wins, then the latest ingested_at,
    then the highest rating; copies and re-deliveries thus collapse to one row. All rows
    of a user are dealt to one task and leave it in order of user and movie. Tables written
    from them are small, and later sums by user are combined before they are shuffled.
    """
    valid = ratings.where(C.is_valid_rating("rating") & C.is_valid_epoch("rated_s"))
    valid = valid.select("user_id", "movie_id", "rating", "rated_s", "ingested_at").repartition("user_id")
    latest = valid.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_s", "ingested_at", "rating")).alias("w")
    )
    return latest.select(
        "user_id",
        "movie_id",
        F.col("w.rating").alias("rating"),
        C.epoch_to_ts("w.rated_s").alias("ts"),
    )


def parse_movie_titles(movies: DataFrame) -> DataFrame:
    """Typed catalog: name and release year split from each title; genres unchanged."""
    return movies.select(
        "movie_id",
        "title",
        C.title_name("title").alias("name"),
        C.title_year("title").alias("year"),
        "genres",
    )


def enrich_ratings(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach title, name, year and genres of each rating's movie, keeping every rating.

    The catalog has one row per movie_id, so the left join never adds rows. Adaptive
    execution broadcasts the catalog when its measured size allows and otherwise splits
    the skewed rating side of the sort-merge join.
    """
    cat = catalog.select("movie_id", "title", "name", "year", "genres")
    return clean.join(cat, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "name", "year", "genres"
    )


def clean_display_title(catalog: DataFrame) -> DataFrame:
    """Display title per movie: the name with its first ', The' removed."""
    return catalog.select("movie_id", "name", C.display_title("name").alias("display_title"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre piece, with its 1-based position and the piece count."""
    pieces = C.split_genres("genres")
    return movies.select(
        "movie_id", F.posexplode(pieces).alias("pos", "genre"), F.size(pieces).alias("n_genres")
    ).select(
        "movie_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "genre",
        F.col("n_genres").cast("int").alias("n_genres"),
    )
