"""Profiles of the clean log: counts, means, ranges, weekly trends, genre statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators.relational import equal_width_histogram, top_k_with_ties

AS_OF_YEAR = 2023


def ratings_per(clean: DataFrame, key: str) -> DataFrame:
    return clean.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def movie_mean_rating(clean: DataFrame) -> DataFrame:
    return clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def dataset_profile(clean: DataFrame) -> DataFrame:
    """Rows, distinct users and movies (exact), grid cells and density."""
    one = clean.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )
    cells = F.col("n_users") * F.col("n_movies")
    return one.select(
        F.col("n_ratings").cast("long"),
        F.col("n_users").cast("long"),
        F.col("n_movies").cast("long"),
        cells.cast("long").alias("cells"),
        F.try_divide(F.col("n_ratings").cast("double"), cells.cast("double")).alias("density"),
    )


def approx_dataset_profile(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count, HyperLogLog++ estimates of distinct users and movies, one pass."""
    one = ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
    )
    return one.select(
        F.col("n_rows").cast("long"),
        F.col("n_users").cast("long"),
        F.col("n_movies").cast("long"),
        F.try_divide(
            F.col("n_rows").cast("double"), (F.col("n_users") * F.col("n_movies")).cast("double")
        ).alias("density_est"),
    )


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per movie: exact raw rows and a HyperLogLog estimate of distinct raters.

    The sketch is merged map-side, so the hot movie costs one sketch, not its row list. A sketch
    grows with the raters it has seen up to a fixed size: the many movies with few raters cost little.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long")
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"), raters.alias("raters"))


def approx_rating_quartiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles by a Greenwald-Khanna sketch (rank error 1/accuracy); exact ends."""
    probs = [0.25, 0.5, 0.75]
    one = clean.agg(
        F.min("rating").alias("p0"),
        F.percentile_approx("rating", probs, accuracy).alias("mid"),
        F.max("rating").alias("p4"),
    )
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit(0.0).alias("p"), F.col("p0").alias("value")),
                *[F.struct(F.lit(p).alias("p"), F.col("mid")[i].alias("value")) for i, p in enumerate(probs)],
                F.struct(F.lit(1.0).alias("p"), F.col("p4").alias("value")),
            )
        ).alias("q")
    ).select(F.col("q.p").cast("double").alias("p"), F.col("q.value").cast("double").alias("value"))


def hot_movie_share(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Raw rows per movie for the k most-logged movies (ties kept), share of all rows."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = ratings.count()
    top = top_k_with_ties(counts, "n", k)
    return top.select("movie_id", "n", (F.col("n") / F.lit(float(total) if total else float("nan"))).alias("share"))


def release_year_range(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def rating_time_range(ratings: DataFrame, clean: DataFrame) -> DataFrame:
    valid_ts = F.when(C.is_valid_epoch("rated_s"), F.col("rated_s"))
    raw = ratings.agg(
        F.timestamp_seconds(F.min(valid_ts)).alias("first_rated"),
        F.timestamp_seconds(F.max(valid_ts)).alias("last_rated"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    n_weeks = clean.select(C.week_start_seconds("ts").alias("w")).distinct().count()
    return raw.withColumn("n_weeks", F.lit(n_weeks).cast("long"))


def stat_band(df: DataFrame, key: str, min_support: int) -> DataFrame:
    """Per key: n, avg, se = stddev_samp / sqrt(n) (null for n = 1), avg -/+ 2 se, ranked by avg.

    The rank window runs over the kept groups only (genre strings or single genres).
    """
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg"), F.stddev_samp("rating").alias("_sd")
    )
    g = g.where(F.col("n") >= F.lit(min_support))
    se = F.when(F.col("n") > 1, F.col("_sd") / F.sqrt(F.col("n")))
    g = g.withColumn("se", se)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("avg"), F.col(key).cast("binary")))
    return g.select(
        key,
        F.col("n").cast("long"),
        "avg",
        "se",
        (F.col("avg") - 2 * F.col("se")).alias("lo"),
        (F.col("avg") + 2 * F.col("se")).alias("hi"),
        rank.cast("int").alias("rank"),
    )


def genre_combo_stats(enriched: DataFrame, min_support: int = 1000) -> DataFrame:
    return stat_band(enriched.where(F.col("genres").isNotNull()), "genres", min_support)


def single_genre_stats(enriched: DataFrame, min_support: int = 1000) -> DataFrame:
    """Per single genre. Ratings are first combined per genre string (a few hundred groups
    at most) and only those partial sums are exploded, never the rating rows."""
    per = enriched.where(F.col("genres").isNotNull()).groupBy("genres").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("s2")
    )
    ex = per.select(F.explode(C.split_genres("genres")).alias("genre"), "c", "s", "s2")
    g = ex.groupBy("genre").agg(F.sum("c").alias("n"), F.sum("s").alias("s"), F.sum("s2").alias("s2"))
    g = g.where(F.col("n") >= F.lit(min_support))
    avg = F.col("s") / F.col("n")
    var = F.greatest(F.lit(0.0), (F.col("s2") - F.col("n") * avg * avg) / (F.col("n") - 1))
    se = F.when(F.col("n") > 1, F.sqrt(var) / F.sqrt(F.col("n")))
    g = g.select("genre", F.col("n").cast("long"), avg.alias("avg"), se.alias("se"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("avg"), F.col("genre").cast("binary")))
    return g.select(
        "genre", "n", "avg", "se",
        (F.col("avg") - 2 * F.col("se")).alias("lo"),
        (F.col("avg") + 2 * F.col("se")).alias("hi"),
        rank.cast("int").alias("rank"),
    )


def genre_count_distribution(enriched: DataFrame) -> DataFrame:
    movies = enriched.where(F.col("genres").isNotNull()).select("movie_id", "genres").distinct()
    return movies.groupBy(C.genre_count("genres").cast("int").alias("genre_count")).agg(
        F.count(F.lit(1)).alias("n_movies")
    )


def movie_rate(enriched: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Per rated movie: n, mean rating, years since release and rate = n / years."""
    g = enriched.groupBy("movie_id").agg(
        F.first("year", ignorenulls=True).alias("year"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
    )
    years = (F.lit(as_of_year) - F.col("year")).cast("int")
    return g.select(
        "movie_id",
        F.col("year").cast("int"),
        F.col("n").cast("long"),
        "avg_rating",
        years.alias("years"),
        F.when(years > 0, F.col("n") / years).alias("rate"),
    )


def weekly_mean_rating(clean: DataFrame) -> DataFrame:
    return clean.groupBy(C.round_to_week("ts").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    )


def most_rated_movies(clean: DataFrame, catalog: DataFrame, k: int = 4) -> DataFrame:
    counts = ratings_per(clean, "movie_id")
    top = top_k_with_ties(counts, "n", k)
    return top.join(catalog.select("movie_id", "name"), "movie_id", "left").select("movie_id", "name", "n", "rank")


def activity_histogram(clean: DataFrame, bins: int = 25) -> DataFrame:
    """log10 of ratings per movie and per user in equal-width bins; bin edges as counts."""
    m = ratings_per(clean, "movie_id").select(F.lit("movie").alias("entity"), F.log10("n").alias("x"))
    u = ratings_per(clean, "user_id").select(F.lit("user").alias("entity"), F.log10("n").alias("x"))
    h = equal_width_histogram(m.unionByName(u), "entity", "x", bins, one_if_equal=False)
    return h.select(
        "entity", "bin", F.pow(F.lit(10.0), "lo").alias("lo_n"), F.pow(F.lit(10.0), "hi").alias("hi_n"), "count"
    )


def sturges_bins(m):
    """ceil(log2(m) + 1), the default bin count of a histogram of m values."""
    return F.ceil(F.log2(m) + F.lit(1.0))


def effect_histogram(series_values: DataFrame) -> DataFrame:
    """series_values: series, value. Sturges bins per series."""
    return equal_width_histogram(series_values, "series", "value", sturges_bins(F.col("_m")))

